"""Job settings, with defaults for a Russian-language catalog."""

from dataclasses import dataclass

# Russian inflectional endings that stemming removes, longest first.
STEM_ENDINGS = tuple(
    "ами ями ях ий ый ая ое ые ие ей ой ом ем ую юю ов ев ах ья ье ьи а я ы и у ю о е ь".split()
)

# Endings used to classify a keyword as a Russian adjective.
ADJECTIVE_ENDINGS = ("ый", "ий", "ая", "ое", "ые", "ие")

# Templates for the generated title and for descriptions with and without a cluster.
TITLE_TEMPLATE = "{base} — {picks} | {category}"
CLUSTER_DESCRIPTION_TEMPLATE = (
    "{base} из категории '{category}'. ML-кластеризация (KMeans): кластер #{cluster_id}. "
    "Ключевые слова: {words}."
)
CATEGORY_DESCRIPTION_TEMPLATE = "{base} из категории '{category}' ({product_count} товаров). Характеристики: {words}."


@dataclass(frozen=True)
class KeywordSettings:
    """Minimum keyword length and number of keywords per list."""

    min_length: int = 3
    list_size: int = 10


@dataclass(frozen=True)
class ClusterSettings:
    """Parameters for hashed TF-IDF features and k-means clustering."""

    buckets: int = 500
    min_doc_freq: int = 5
    k: int = 30
    seed: int = 42
    max_iterations: int = 10

    def __post_init__(self) -> None:
        if self.buckets < 1 or self.k < 1:
            raise ValueError("Clustering needs at least one bucket and one cluster")


@dataclass(frozen=True)
class ScoreWeights:
    """Weights for scoring a category against a phrase.

    The score adds ``first_word`` for each phrase word that matches the first word of the category
    name, ``any_word`` for each match with any of its words, and one point per thousand products up
    to ``size_cap``. It subtracts ``word_penalty`` for each word in the category name.
    """

    first_word: float = 10
    any_word: float = 3
    size_cap: float = 5
    word_penalty: float = 0.5

    def __post_init__(self) -> None:
        if self.first_word < 0 or self.any_word < 0:
            raise ValueError("A matching word can't lower a score")


@dataclass(frozen=True)
class SeoCopySettings:
    """Settings for generating SEO titles and descriptions from keywords."""

    candidates: int = 8
    picks: int = 3
    seed: int = 42
    shown_keywords: int = 5
    cluster_description_words: int = 5
    category_description_words: int = 4
    adjective_endings: tuple[str, ...] = ADJECTIVE_ENDINGS
    title: str = TITLE_TEMPLATE
    cluster_description: str = CLUSTER_DESCRIPTION_TEMPLATE
    category_description: str = CATEGORY_DESCRIPTION_TEMPLATE
