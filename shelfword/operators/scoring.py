"""Match phrases to categories by the stems they share with category names.

Every category is eligible for every phrase, but most can be pruned before scoring. The stems of
each name are sorted by ascending document frequency across all names, and a phrase joins to a
category on their rarest shared stem. The word score then depends only on the tail of the list
starting at that stem, or on that stem alone if they share no other. Categories with the same tail
differ only in their prior, the phrase-independent part of the score, so only the top-ranked ones
are kept as candidates. The empty tail joins to every phrase and covers the categories that can
rank highest on size alone.

As a result, a word like "для", which occurs in a fifth of all names, yields only a few candidates,
and the output is identical to scoring every category. Scores are integer thousandths of a point.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfword.config import STEM_ENDINGS, ScoreWeights
from shelfword.errors import UnusableInputError
from shelfword.execution import run_concurrently
from shelfword.functions import text
from shelfword.operators.lookup import Lookup
from shelfword.operators.ranking import top_k

SCORE_SCALE = 1000
# Sentinel join key for the empty tail. No word has an empty stem.
_NO_STEM = ""


def _to_scaled_score(points: float) -> Column:
    return F.lit(round(points * SCORE_SCALE)).cast("bigint")


def _count_occurrences(stems: Column, stem: Column) -> Column:
    return F.size(F.filter(stems, lambda x: x == stem))


def score_components(weights: ScoreWeights) -> dict[str, Column]:
    """Return the additive score components for a ``with_match_counts`` row, in thousandths."""
    return {
        "first_word_points": _to_scaled_score(weights.first_word) * F.col("first_hits"),
        "word_points": _to_scaled_score(weights.any_word) * F.col("word_hits"),
        "size_points": F.least("product_count", _to_scaled_score(weights.size_cap)),
        "length_points": -_to_scaled_score(weights.word_penalty) * F.size("name_stems"),
    }


def prior_score(weights: ScoreWeights) -> Column:
    """Return the phrase-independent part of a category's score."""
    components = score_components(weights)
    return components["size_points"] + components["length_points"]


def with_match_counts(pairs: DataFrame) -> DataFrame:
    """Add counts of ``phrase_stems`` matches against the first and all of ``name_stems``."""
    phrase_stems = F.col("phrase_stems")
    word_hits = F.aggregate(
        "name_stems",
        F.lit(0),
        lambda acc, stem: acc + _count_occurrences(phrase_stems, stem),
    )
    first_hits = _count_occurrences(phrase_stems, F.get("name_stems", 0))
    return pairs.withColumns({"first_hits": first_hits, "word_hits": word_hits})


def score(weights: ScoreWeights) -> Column:
    """Return the total score for a ``with_match_counts`` row, in thousandths."""
    return reduce(add, score_components(weights).values())


def best_match(weights: ScoreWeights) -> Column:
    """Aggregate ``with_match_counts`` rows to the top positive score, breaking ties by name."""
    total_score = score(weights)
    candidate = F.struct(
        (-total_score).alias("order"),
        "category",
        "product_count",
        total_score.alias("score"),
        "word_hits",
    )
    return F.min(F.when(total_score > 0, candidate))


class CategoryScorer:
    """Scores phrase DataFrames against a category index that is prepared once and reused.

    Finds the top ``places`` categories under ``weights`` or any of ``alternatives``. Input rows
    must be unique, for example through an ID column. Each row is scored independently, so a
    frequently repeated phrase does not create a hot key.
    """

    def __init__(
        self,
        index: DataFrame,
        weights: ScoreWeights = ScoreWeights(),
        places: int = 1,
        alternatives: Sequence[ScoreWeights] = (),
        endings: Sequence[str] = STEM_ENDINGS,
    ):
        self.weights = weights
        self.places = places
        self._endings = endings
        name_stems = text.stem_words(text.words("category"), endings)
        self.categories = Lookup(index.withColumn("name_stems", name_stems), "category")
        categories = self.categories.table.select(
            "category", "product_count", "name_stems"
        )
        self.largest: Row | None
        self._contenders, self.largest = run_concurrently(
            index.sparkSession,
            lambda: Lookup(
                _contenders(categories, [weights, *alternatives], places), "stem"
            ),
            categories.orderBy(F.desc("product_count"), "category").first,
        )

    def require_categories(self) -> None:
        if self.largest is None:
            raise UnusableInputError(
                "The category index is empty, so no category can be chosen"
            )

    def phrase_stems(self, phrase_col: str) -> Column:
        """Stem each distinct word, so that two forms of the same word both count."""
        return text.stem_words(F.array_distinct(text.words(phrase_col)), self._endings)

    def matches(self, phrases: DataFrame) -> DataFrame:
        """Join each row of ``phrases`` to each of its candidate categories exactly once."""
        stems = F.array_union("phrase_stems", F.array(F.lit(_NO_STEM)))
        stemmed = phrases.withColumn("phrase_stems", self.phrase_stems("phrase"))
        candidates = self._contenders.join(stemmed.withColumn("stem", F.explode(stems)))
        matches_tail = (F.size("later_stems") == 0) | F.arrays_overlap(
            "phrase_stems", "later_stems"
        )
        matches_outside_tail = F.arrays_overlap("phrase_stems", "other_stems")
        return with_match_counts(candidates.where(matches_tail & ~matches_outside_tail))

    def best(self, phrases: DataFrame) -> DataFrame:
        """Add ``category``, ``product_count``, ``score`` and ``matched_by`` for each ``phrase``.

        ``matched_by`` is ``words`` if the best match shares a stem and ``size`` otherwise. If no
        score is positive it is ``fallback``: the largest category is used and the score is null.
        """
        self.require_categories()
        best_matches = (
            self.matches(phrases)
            .groupBy(*phrases.columns)
            .agg(best_match(self.weights).alias("won"))
        )
        hits = F.col("won.word_hits")
        matched_by = (
            F.when(hits > 0, "words").when(hits == 0, "size").otherwise("fallback")
        )
        return best_matches.select(
            *phrases.columns,
            *[
                F.coalesce(f"won.{name}", F.lit(self.largest[name])).alias(name)
                for name in ("category", "product_count")
            ],
            (F.col("won.score") / SCORE_SCALE).alias("score"),
            matched_by.alias("matched_by"),
        )

    def suggestions(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's top categories scoring above 0, with rank and score breakdown."""
        score_exprs = score_components(self.weights) | {"score": score(self.weights)}
        columns = [
            (value / SCORE_SCALE).alias(name) for name, value in score_exprs.items()
        ]
        scored = self.matches(phrases).select(*phrases.columns, "category", *columns)
        ranked = top_k(
            scored, phrases.columns, [F.desc("score"), "category"], self.places, "place"
        )
        return ranked.where(F.col("score") > 0)


def _contenders(
    categories: DataFrame, weight_sets: Sequence[ScoreWeights], places: int
) -> DataFrame:
    """Return the top categories per tail, with ``stem``, ``later_stems`` and ``other_stems``."""
    category_stems = categories.withColumn(
        "stem", F.explode_outer(F.array_distinct("name_stems"))
    )
    doc_freqs = category_stems.groupBy("stem").agg(F.count("*").alias("names"))
    stem = F.col("stem")
    stem_stats = F.struct(
        "names",
        stem,
        (stem == F.get("name_stems", 0)).alias("is_first"),
        _count_occurrences(F.col("name_stems"), stem).alias("repeats"),
    )
    # This collect_list is bounded by the number of words in one category name.
    rarest_first = F.sort_array(F.collect_list(F.when(stem.isNotNull(), stem_stats)))
    stems_with_freqs = Lookup(doc_freqs, "stem").join(category_stems)
    sorted_stems = stems_with_freqs.groupBy(*categories.columns).agg(
        rarest_first.alias("roles")
    )
    tail_starts = sorted_stems.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("roles") + 1))
    )
    full_tail, single_stem = (
        F.slice("roles", "start", length) for length in (F.size("roles"), 1)
    )
    tails = tail_starts.withColumn(
        "tail", F.explode(F.array_distinct(F.array(full_tail, single_stem)))
    ).select(
        *categories.columns,
        "tail",
        F.coalesce(F.get("tail.stem", 0), F.lit(_NO_STEM)).alias("stem"),
        F.slice("tail.stem", 2, F.size("tail")).alias("later_stems"),
        F.array_except("roles.stem", "tail.stem").alias("other_stems"),
    )
    priors = {
        (weights.size_cap, weights.word_penalty): prior_score(weights)
        for weights in weight_sets
    }
    candidate_dfs = [
        top_k(tails, ["tail"], [prior.desc(), "category"], places, "place").drop(
            "tail", "place"
        )
        for prior in priors.values()
    ]
    return reduce(lambda acc, df: acc.union(df).distinct(), candidate_dfs)
