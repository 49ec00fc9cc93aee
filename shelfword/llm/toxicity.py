"""Toxicity scoring with a bag-of-subwords classifier (Joulin et al., "Bag of Tricks", 2016).

A text is represented by the mean embedding of its words and their character n-grams, and a linear
softmax layer maps that mean to a probability. Both layers are trained jointly. A misspelling unseen
in training still shares most of its n-grams, and so their embeddings, with the intended word.

Toxic content is often a few words among hundreds. To avoid diluting that signal, only the subwords
most strongly associated with toxic documents get an embedding; all others map to the zero vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfword.execution import cached
from shelfword.llm.batches import (
    apply_to_texts,
    decode_texts,
    broadcast_model,
    iter_row_slices,
    text_bytes,
)
from shelfword.llm.hashing import BASE, buckets
from shelfword.llm.texts import TextBatch
from shelfword.llm.training import (
    SparseRows,
    collect_examples,
    optimise_with_adam,
    sample_documents,
    softmax,
)

BUCKET_BITS = 22
MAX_NGRAM_LENGTH = 6
# Zero vectors added to every bag (about twenty words' worth), so one word can't dominate the score.
PADDING = 300
# The mean is taken per thousand subwords, which keeps the trained embeddings near unit norm.
MEAN_SCALE = 1000
TOXICITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicitySettings:
    """Training reads at most ``sample_rows`` documents and ``sample_cells`` subword counts."""

    sample_rows: int = 20_000
    sample_cells: int = 4_000_000
    vocabulary_size: int = 4096
    dimensions: int = 16
    sparsity: float = 0.015
    steps: int = 600


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier; ``embeddings`` has one row per subword bucket in ``vocabulary``."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: SparseRows) -> np.ndarray:
        """Return P(clean) and P(toxic) per bag. Projecting first is equivalent and cheaper."""
        return softmax(bags.times(self.embeddings @ self.output) + self.bias)

    def scores(self, texts: list[str]) -> np.ndarray:
        return self.probabilities(build_subword_bags(texts, self.vocabulary))[:, 1]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the documents labelled in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null ids and labels are skipped, and conflicting labels resolve to toxic. If the training set
    is empty or has no toxic documents, the model classifies every text as clean.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    with cached(sample_documents(docs, binary_labels, settings.sample_rows)) as sample:
        vocabulary = _select_subword_features(sample, settings.vocabulary_size)
        bags, train_labels = collect_examples(
            sample,
            lambda texts: build_subword_bags(texts, vocabulary),
            settings.sample_cells,
        )
    return _train(vocabulary, bags, train_labels, settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5), based only on each row's text.

    Existing columns with these names are overwritten. Null and empty texts are scored from the
    bias alone; duplicate rows are each scored.
    """
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return docs.withColumn("score", _build_score_column(docs, model)).withColumn(
        "predicted", predicted
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts to be toxic, preserving all columns."""
    return docs.where(_build_score_column(docs, model) < TOXICITY_THRESHOLD)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return apply_to_texts(
        lambda texts: pa.array(model_broadcast.value.scores(texts)), "double", "text"
    )


def build_subword_bags(texts: list[str], vocabulary: np.ndarray) -> SparseRows:
    """Return each text's mean-pooling weights for the buckets in the sorted ``vocabulary``."""
    batch = TextBatch(texts)
    in_vocabulary = np.zeros(1 << BUCKET_BITS, bool)
    in_vocabulary[vocabulary] = True
    bag_sizes = np.full(len(batch), PADDING)
    rows = [np.empty(0, np.int64)]
    columns = [np.empty(0, np.int64)]
    for positions, bucket_ids in _hash_subwords(batch):
        bag_sizes += np.diff(np.searchsorted(positions, batch.offsets))
        matched_indices = np.flatnonzero(in_vocabulary.take(bucket_ids))
        rows.append(batch.owners(positions[matched_indices]))
        columns.append(np.searchsorted(vocabulary, bucket_ids[matched_indices]))
    counts = SparseRows.counting(
        np.concatenate(rows), np.concatenate(columns), len(batch)
    )
    return counts.divided_by(bag_sizes / MEAN_SCALE)


def _hash_subwords(batch: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted positions and their buckets for words, then n-grams including word boundaries."""
    words = batch.words()
    yield words.starts, buckets(words.hashes.values, BUCKET_BITS)
    base = np.uint64(BASE)
    for start, window in batch.folded_windows():
        characters = window + np.uint64(1)
        hashes = (characters[:-1] * base + characters[1:]) * base
        within_word = np.ones(len(hashes), bool)
        for ngram_length in range(3, MAX_NGRAM_LENGTH + 1):
            hashes = (hashes[:-1] + characters[ngram_length - 1 :]) * base
            within_word = within_word[:-1] & (window[ngram_length - 2 : -1] != 0)
            positions = np.flatnonzero(within_word)
            yield positions + start, buckets(hashes.take(positions), BUCKET_BITS)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic documents containing each bucket within a partition."""
    doc_freqs = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"]):
            texts = TextBatch(decode_texts(batch["text"][row_slice]))
            labels = batch["label"][row_slice].to_numpy()
            for positions, bucket_ids in _hash_subwords(texts):
                doc_buckets = SparseRows.counting(
                    texts.owners(positions), bucket_ids, len(texts)
                ).columns
                flat_indices = (
                    np.repeat(labels << BUCKET_BITS, doc_buckets.counts)
                    + doc_buckets.values
                )
                np.add.at(doc_freqs.ravel(), flat_indices, np.int32(1))
    seen = np.flatnonzero(doc_freqs.any(axis=0))
    yield pa.record_batch(
        {"bucket": seen, "clean": doc_freqs[0, seen], "toxic": doc_freqs[1, seen]}
    )


def _select_subword_features(sample: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Select the buckets whose toxic rate most exceeds the sample's base rate, ranked by G-test."""
    row_count, toxic_count = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (toxic_count + 1) / (row_count + 2)
    texts = sample.select(text_bytes("text").alias("text"), "label")
    doc_freqs = texts.mapInArrow(
        _count_document_frequencies, "bucket long, clean int, toxic int"
    )
    clean, toxic = F.sum("clean"), F.sum("toxic")
    rate = (toxic + base_rate) / (toxic + clean + 1)
    g_score = toxic * F.log(rate / base_rate) + clean * F.log(
        (1 - rate) / (1 - base_rate)
    )
    scored = doc_freqs.groupBy("bucket").agg(
        F.when(rate > base_rate, g_score).alias("evidence")
    )
    top_buckets = (
        scored.dropna().orderBy(F.desc("evidence"), "bucket").limit(vocabulary_size)
    )
    return np.array(sorted(row.bucket for row in top_buckets.collect()), np.int64)


def _train(
    vocabulary: np.ndarray,
    bags: SparseRows,
    labels: np.ndarray,
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Minimise cross-entropy with a group lasso penalty that drives unneeded embeddings to zero."""
    penalty = settings.sparsity / np.sqrt(len(bags) + 1)
    model = ToxicityModel(
        vocabulary,
        embeddings=np.zeros((len(vocabulary), settings.dimensions)),
        output=np.random.default_rng(0).normal(0, 0.1, (settings.dimensions, 2)),
        bias=np.array([1.0, -1.0]),
    )

    def compute_gradients(
        batch: SparseRows, batch_targets: np.ndarray
    ) -> list[np.ndarray]:
        errors = (model.probabilities(batch) - batch_targets) / len(batch)
        subword_errors = batch.transposed_times(errors, len(vocabulary))
        norms = np.linalg.norm(model.embeddings, axis=1, keepdims=True) + 1e-3
        return [
            subword_errors @ model.output.T + penalty * model.embeddings / norms,
            model.embeddings.T @ subword_errors + penalty * model.output,
            errors.sum(axis=0),
        ]

    parameters = [model.embeddings, model.output, model.bias]
    optimise_with_adam(
        parameters,
        compute_gradients,
        bags,
        np.eye(2)[labels],
        settings.steps,
        rate=0.02,
    )
    return model
