"""A weakly supervised quality classifier that needs no labelled documents.

The labelling functions in ``weak_labels`` vote on every document, and expectation-maximisation
estimates their accuracies from the corpus-wide count of each vote pattern. The resulting posterior
labels train a linear scorer on hashed features, which generalises to texts on which the labelling
functions abstain or disagree.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfword.execution import workspace
from shelfword.llm.batches import apply_to_texts, broadcast_model
from shelfword.llm.hashing import buckets, mix64
from shelfword.llm.texts import TextBatch, map_characters
from shelfword.llm.training import (
    LogisticRegression,
    SparseRows,
    collect_examples,
    sample_documents,
    softmax,
)
from shelfword.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    apply_labelling_functions,
    estimate_accuracies,
    kind_of,
    compute_posterior,
)

QUALITY_THRESHOLD = 16
THRESHOLD = 0.5
# Added to the word count when normalising features, so two or three words can't decide the score.
PADDING_WORDS = 5
LABELLER_BITS = 1 << np.arange(len(LABELLING_FUNCTIONS))


@dataclass(frozen=True)
class QualitySettings:
    """Training sample limits: at most ``sample_rows`` documents and ``sample_cells`` features."""

    sample_rows: int = 10_000
    sample_cells: int = 3_000_000


@dataclass(frozen=True)
class QualityModel:
    accuracies: dict[str, float]
    scorer: LogisticRegression

    def scores(self, texts: list[str]) -> np.ndarray:
        features = hashed_features(texts)
        return softmax(self.scorer.logits(features))[:, 1] * (
            features.columns.counts > 0
        )


def fit_quality_model(
    docs_df: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a quality model on unlabelled text.

    The labelling functions run on all rows. Only rows with an id and at least one vote can be
    sampled for training.
    """
    pattern = apply_to_texts(_encode_vote_patterns, "bigint", "text")
    polarities = np.array([vote for vote, _ in LABELLING_FUNCTIONS.values()])
    with workspace(docs_df.sparkSession) as materialize:
        votes_df = materialize(
            docs_df.select("doc_id", pattern.alias("pattern"))
        ).where(F.col("pattern") != 0)
        pattern_counts = (
            votes_df.groupBy("pattern").count().toArrow().sort_by("pattern")
        )
        votes = (
            pattern_counts["pattern"].to_numpy()[:, None] & LABELLER_BITS != 0
        ) * polarities
        accuracies = estimate_accuracies(votes, pattern_counts["count"].to_numpy())
        labels = pa.table(
            {
                "pattern": pattern_counts["pattern"],
                "label": compute_posterior(votes, accuracies),
            }
        )
        labelled_df = votes_df.join(
            F.broadcast(docs_df.sparkSession.createDataFrame(labels)), "pattern"
        )
        sample_df = sample_documents(docs_df, labelled_df, settings.sample_rows)
        features, soft_labels = collect_examples(
            sample_df, hashed_features, settings.sample_cells
        )
    targets = np.column_stack([1 - soft_labels, soft_labels])
    scorer = LogisticRegression.fit(
        features, targets, 1 << QUALITY_THRESHOLD, ridge=1e-5
    )
    return QualityModel(dict(zip(LABELLING_FUNCTIONS, accuracies.tolist())), scorer)


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``keep`` (score >= 0.5) to every row.

    Existing columns with these names are replaced and all others are preserved. Texts without
    words, including null and empty ones, score 0. A model fitted on an empty corpus scores all
    other texts 0.5. Duplicate rows are each scored.
    """
    model_broadcast = broadcast_model(docs_df.sparkSession, model)
    score = apply_to_texts(
        lambda texts: pa.array(model_broadcast.value.scores(texts)), "double", "text"
    )
    return docs_df.withColumn("score", score).withColumn(
        "keep", F.col("score") >= THRESHOLD
    )


def _encode_vote_patterns(texts: list[str]) -> pa.Array:
    """Encode which labelling functions voted as a bitmask, giving at most 2**12 patterns."""
    return pa.array(abs(apply_labelling_functions(texts)) @ LABELLER_BITS)


def hashed_features(texts: list[str]) -> SparseRows:
    """Compute hashed word and word-shape frequencies per text, normalised by word count.

    A shape encodes the character classes of the word's first and last characters and of the next
    two characters, plus whether the word repeats either of the two preceding words.
    """
    batch = TextBatch(texts)
    words = batch.words()
    hashes = words.hashes.values
    text_indices = words.hashes.owners()
    positions = words.hashes.places()
    char_classes = map_characters(batch.joined, kind_of, np.uint8)
    lookahead = np.minimum(words.ends + 1, batch.offsets[text_indices + 1])
    shape_features = [
        char_classes[indices]
        for indices in (words.starts, words.ends - 1, words.ends, lookahead)
    ]
    shape_features += [
        (hashes == np.roll(hashes, lag)) & (positions >= lag) for lag in (1, 2)
    ]
    shapes = sum(
        feature.astype(np.int32) << 3 * i for i, feature in enumerate(shape_features)
    )
    feature_indices = buckets(
        np.concatenate([hashes, mix64(shapes)]), QUALITY_THRESHOLD
    )
    counts = SparseRows.counting(np.tile(text_indices, 2), feature_indices, len(batch))
    return counts.divided_by(words.hashes.counts + PADDING_WORDS)
