"""Shared utilities for the small classifiers: bounded sampling, sparse matrices and optimisation."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfword.execution import cached
from shelfword.llm.batches import apply_to_texts, to_struct_array
from shelfword.llm.ragged import RaggedArray

BATCH_ROWS = 1024
# Adam's decay rates for the first and second moments of the gradient.
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: ``columns`` holds each row's column indices, aligned with ``values``."""

    columns: RaggedArray
    values: np.ndarray

    @classmethod
    def counting(cls, rows: np.ndarray, columns: np.ndarray, num_rows: int) -> Self:
        """Build a matrix of occurrence counts from (row, column) index pairs."""
        packed_indices, counts = np.unique(rows << 32 | columns, return_counts=True)
        offsets = np.searchsorted(packed_indices, np.arange(num_rows + 1) << 32)
        return cls(
            RaggedArray(packed_indices.astype(np.int32), offsets),
            counts.astype(np.float32),
        )

    def __len__(self) -> int:
        return len(self.columns)

    def divided_by(self, row_divisors: np.ndarray) -> Self:
        values = self.values / np.repeat(row_divisors, self.columns.counts)
        return type(self)(self.columns, values.astype(np.float32))

    def take(self, row_indices: np.ndarray) -> Self:
        values = self.columns.with_values(self.values).take(row_indices).values
        return type(self)(self.columns.take(row_indices), values)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix."""
        terms = (column[self.columns.values] * self.values for column in weights.T)
        return np.column_stack(
            [self.columns.with_values(term).sums() for term in terms]
        )

    def transposed_times(self, errors: np.ndarray, num_features: int) -> np.ndarray:
        """Multiply the transpose, which has ``num_features`` rows, by a dense matrix."""
        terms = (
            np.repeat(column, self.columns.counts) * self.values for column in errors.T
        )
        return np.column_stack(
            [np.bincount(self.columns.values, term, num_features) for term in terms]
        )


def ticket() -> Column:
    """Hash ``doc_id`` to a deterministic sampling key in [0, 1). The lowest keys are sampled."""
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("bigint")), 11) / 2**53


def is_sample_candidate(sample_size: int, row_count: Column) -> Column:
    """Prefilter ``row_count`` rows to about the ``2 * sample_size`` lowest keys before ranking."""
    return ticket() * row_count <= 2 * sample_size + 100


def sample_documents(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``ticket``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and a numeric ``label``; rows with a null in either are skipped. A
    duplicate id is sampled once, with its highest label. Only ids are ranked and broadcast.
    """
    labels = labels.select("doc_id", "label").dropna()
    candidates = labels.where(
        is_sample_candidate(max_rows, F.lit(labels.count()))
    ).groupBy("doc_id")
    keyed_labels = candidates.agg(F.max("label").alias("label")).withColumn(
        "ticket", ticket()
    )
    sampled_labels = F.broadcast(keyed_labels.orderBy("ticket").limit(max_rows))
    sample = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    repartitioned = sample.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "ticket"
    )
    return repartitioned.groupBy("ticket", "label").agg(F.max("text").alias("text"))


def collect_examples(
    sample: DataFrame, featurise: Callable[[list[str]], SparseRows], max_nonzeros: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels of ``sample_documents`` rows, up to ``max_nonzeros`` entries."""

    def featurise_to_arrow(texts: list[str]) -> pa.Array:
        matrix = featurise(texts)
        values = matrix.columns.with_values(matrix.values)
        return to_struct_array(
            columns=matrix.columns.to_arrow(), values=values.to_arrow()
        )

    features = apply_to_texts(
        featurise_to_arrow, "columns array<int>, values array<float>", "text"
    )
    examples = sample.withColumn("features", features).select(
        "ticket", "label", "features.*"
    )
    with cached(examples):
        sizes = examples.select("ticket", F.size("columns").alias("cells")).toPandas()
        sizes = sizes[sizes.cells <= max_nonzeros].sort_values("ticket")
        overflow_keys = sizes.ticket[sizes.cells.cumsum() > max_nonzeros]
        selected = examples.where(F.size("columns") <= max_nonzeros)
        if len(overflow_keys):
            selected = selected.where(F.col("ticket") < float(overflow_keys.min()))
        table = selected.toArrow().sort_by("ticket")
    columns = RaggedArray.from_arrow(table["columns"])
    values = RaggedArray.from_arrow(table["values"])
    return SparseRows(columns, values.values), table["label"].to_numpy()


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def optimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[SparseRows, np.ndarray], Sequence[np.ndarray]],
    features: SparseRows,
    targets: np.ndarray,
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with mini-batch Adam and linear learning rate decay."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step, batch in enumerate(
        islice(cycle(_iter_mini_batches(features, targets)), steps), start=1
    ):
        bias_correction = np.sqrt(1 - SQUARE_DECAY**step) / (1 - MEAN_DECAY**step)
        step_size = rate * bias_correction * (1 - step / (steps + 1))
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(*batch), first_moments, second_moments
        ):
            m += (1 - MEAN_DECAY) * (gradient - m)
            v += (1 - SQUARE_DECAY) * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-10)


def _iter_mini_batches(
    features: SparseRows, targets: np.ndarray
) -> Iterator[tuple[SparseRows, np.ndarray]]:
    num_batches = -(-len(features) // BATCH_ROWS)
    for batch_index in range(num_batches):
        row_indices = np.arange(batch_index, len(features), num_batches)
        yield features.take(row_indices), targets[row_indices]


@dataclass(frozen=True)
class LogisticRegression:
    """Multinomial logistic regression over sparse features."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        targets: np.ndarray,
        num_features: int,
        ridge: float,
        steps: int = 200,
    ) -> Self:
        """Fit to the per-row class probabilities in ``targets``. Empty input gives a uniform model."""
        model = cls(
            np.zeros((num_features, targets.shape[1])), np.zeros(targets.shape[1])
        )

        def compute_gradients(
            batch: SparseRows, batch_targets: np.ndarray
        ) -> list[np.ndarray]:
            errors = (softmax(model.logits(batch)) - batch_targets) / len(batch)
            return [
                batch.transposed_times(errors, num_features) + ridge * model.weights,
                errors.sum(0),
            ]

        optimise_with_adam(
            [model.weights, model.bias],
            compute_gradients,
            features,
            targets,
            steps,
            rate=0.3,
        )
        return model

    def logits(self, features: SparseRows) -> np.ndarray:
        return features.times(self.weights) + self.bias
