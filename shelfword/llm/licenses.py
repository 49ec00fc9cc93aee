"""Licence notice detection with a trained paragraph classifier.

A logistic regression on word unigrams and bigrams classifies each paragraph as a licence family,
ordinary text, or an unknown class for the terms of any other licence. Its probabilities are
calibrated on a holdout set. A family is reported only if it is likely and the paragraph also
matches one of that family's templates; any other likely notice is reported as unknown.

Training examples are the texts in ``license_texts``, augmented with random word dropout and
combined with corpus paragraphs. On their own, those paragraphs serve as negative examples.
"""

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfword.llm import license_texts
from shelfword.llm.batches import apply_to_texts, broadcast_model, text_bytes
from shelfword.llm.hashing import buckets, hash_ngrams
from shelfword.llm.license_texts import NO_LICENSE, UNKNOWN
from shelfword.llm.ragged import RaggedArray
from shelfword.llm.texts import hash_words
from shelfword.llm.training import (
    LogisticRegression,
    SparseRows,
    sample_documents,
    softmax,
)

# A paragraph ends at a blank line, or at a line break after the end of a sentence. This keeps a
# line-wrapped notice intact, and still isolates a notice in texts with one paragraph per line.
PARAGRAPH_END_PATTERN = re.compile(
    r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r#*/]*\n)\s*"
)
FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "family": pa.string(),
        "license_id": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
    }
)
FINDINGS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, family: string, license_id: string, "
    "probability: double, similarity: double>>"
)
FILTER_BITS = 18
MIN_FAMILY_PROBABILITY = 0.1


@dataclass(frozen=True)
class LicenseSettings:
    """Settings for training the licence model and detecting notices.

    Training reads ``sample_bytes`` from each of at most ``sample_rows`` documents.
    ``min_similarity`` is the fraction of a template's n-grams that a paragraph must contain.
    """

    sample_rows: int = 2000
    sample_bytes: int = 2000
    examples_per_class: int = 300
    min_probability: float = 0.5
    min_similarity: float = 0.75


class TemplateMatcher:
    def __init__(self, min_similarity: float):
        self._min_similarity = min_similarity
        self.templates = license_texts.templates()
        words = hash_words([template.text for template in self.templates])
        self._ngrams = [_ngram_set(words[row]) for row in range(len(words))]

    def confirm(
        self, words: np.ndarray, family: str | None = None
    ) -> tuple[str | None, float]:
        """Return the licence id and similarity of the most specific matching template."""
        ngrams = _ngram_set(words)
        matches = [
            (2 * overlap - len(expected), template.license_id, overlap / len(expected))
            for template, expected in zip(self.templates, self._ngrams)
            if family in (None, template.family)
            and (overlap := len(expected & ngrams))
            >= self._min_similarity * len(expected)
        ]
        return max(matches)[1:] if matches else (None, 0.0)


@dataclass(frozen=True)
class LicenseModel:
    """Paragraph classifier for licence notices.

    ``classes`` starts with ``NO_LICENSE``; ``vocabulary`` holds the sorted n-gram hashes.
    """

    classes: list[str]
    vocabulary: np.ndarray
    regression: LogisticRegression
    matcher: TemplateMatcher
    min_probability: float
    temperature: float = 1.0

    def probabilities(self, paragraphs: RaggedArray) -> np.ndarray:
        logits = self.regression.logits(_extract_features(paragraphs, self.vocabulary))
        return softmax(logits / self.temperature)

    def findings(self, texts: list[str]) -> pa.Array:
        spans = [
            (row, *span)
            for row, text in enumerate(texts)
            for span in iter_paragraph_spans(text)
        ]
        paragraphs = hash_words([texts[row][start:end] for row, start, end in spans])
        probabilities = self.probabilities(paragraphs)
        results: list[list[tuple]] = [[] for _ in texts]
        for index in np.flatnonzero(1 - probabilities[:, 0] >= self.min_probability):
            row, start, end = spans[index]
            results[row].append(
                (start, end, *self._judge(paragraphs[index], probabilities[index]))
            )
        return pa.array(results, pa.list_(FINDING_TYPE))

    def _judge(self, words: np.ndarray, probabilities: np.ndarray) -> tuple:
        """Classify a notice as the most probable family with a matching template, or as unknown.

        Related families share most of their wording, so lower-ranked families are checked too.
        """
        for probability, family in sorted(
            zip(probabilities, self.classes), reverse=True
        ):
            if probability < MIN_FAMILY_PROBABILITY:
                break
            license_id, similarity = self.matcher.confirm(words, family)
            if license_id:
                return family, license_id, probability, similarity
        return UNKNOWN, None, 1 - probabilities[0], 0.0


def fit_license_model(
    docs: DataFrame, settings: LicenseSettings = LicenseSettings()
) -> LicenseModel:
    """Train on synthetic notices, with corpus paragraphs as negatives. The corpus may be empty."""
    matcher = TemplateMatcher(settings.min_similarity)
    negatives = _sample_negative_paragraphs(docs, matcher, settings)
    class_examples = _get_class_examples()
    classes = list(class_examples)
    known_words = hash_words(
        [text for texts in class_examples.values() for text in texts]
    )
    vocabulary = np.union1d(known_words.values, hash_ngrams(known_words, 2).values)

    examples = [(text, 0) for text in negatives] + list(
        _generate_synthetic_examples(class_examples, negatives, settings)
    )
    random.Random(0).shuffle(examples)
    texts, labels = zip(*examples)
    words = hash_words(texts)
    labels = np.array(labels)
    holdout_indices, train_indices = np.split(
        np.arange(len(labels)), [len(labels) // 5]
    )
    features = _extract_features(words.take(train_indices), vocabulary)
    targets = np.eye(len(classes))[labels[train_indices]]
    regression = LogisticRegression.fit(
        features, targets, len(vocabulary), ridge=3e-5, steps=500
    )
    model = LicenseModel(
        classes, vocabulary, regression, matcher, settings.min_probability
    )
    return _calibrate_temperature(
        model, words.take(holdout_indices), labels[holdout_indices]
    )


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Add ``findings``, each row's licence notices in text order, and a document-level summary.

    A finding has its character span, family, licence, probability and template similarity. The
    columns ``family``, ``license_id`` and ``probability`` come from the first confirmed finding,
    with licence grants taking precedence over proprietary notices, or else from the first unknown
    one. Texts without findings, including null and empty ones, get the family ``none`` and
    probability 0. Existing columns with these names are overwritten; others are preserved.
    Duplicate rows are each scanned.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    findings = apply_to_texts(
        lambda texts: model_bc.value.findings(texts), FINDINGS_SCHEMA, "text"
    )
    confirmed = F.filter("findings", lambda finding: finding.family != UNKNOWN)
    grants = F.filter(confirmed, lambda finding: finding.family != "proprietary")
    top_finding = F.get(F.concat(grants, confirmed, "findings"), 0)
    summary_columns = {
        "family": F.coalesce(top_finding.family, F.lit(NO_LICENSE)),
        "license_id": top_finding.license_id,
        "probability": F.coalesce(top_finding.probability, F.lit(0.0)),
    }
    return docs.withColumn("findings", findings).withColumns(summary_columns)


def iter_paragraph_spans(text: str) -> Iterator[tuple[int, int]]:
    start = 0
    for separator in PARAGRAPH_END_PATTERN.finditer(text):
        yield start, separator.start()
        start = separator.end()
    yield start, len(text)


def _ngram_set(words: np.ndarray) -> set:
    return {*words.tolist(), *pairwise(words.tolist())}


def _extract_features(paragraphs: RaggedArray, vocabulary: np.ndarray) -> SparseRows:
    """Return binary n-gram features for each paragraph.

    Out-of-vocabulary words are ignored, so they can't dilute a notice.
    """
    vocab_filter = np.zeros(1 << FILTER_BITS, bool)
    vocab_filter[buckets(vocabulary, FILTER_BITS)] = True
    rows, columns = [], []
    for ngrams in (paragraphs, hash_ngrams(paragraphs, 2)):
        candidates = ngrams.where(
            vocab_filter.take(buckets(ngrams.values, FILTER_BITS))
        )
        indices = np.searchsorted(vocabulary, candidates.values) % len(vocabulary)
        in_vocabulary = vocabulary[indices] == candidates.values
        rows.append(candidates.owners()[in_vocabulary])
        columns.append(indices[in_vocabulary])
    counts = SparseRows.counting(
        np.concatenate(rows), np.concatenate(columns), len(paragraphs)
    )
    return SparseRows(counts.columns, np.ones_like(counts.values))


def _sample_negative_paragraphs(
    docs: DataFrame, matcher: TemplateMatcher, settings: LicenseSettings
) -> list[str]:
    """Sample paragraphs from the corpus, excluding those that match a licence template."""
    excerpt = F.substring(text_bytes("text"), 1, settings.sample_bytes).alias("excerpt")
    sample = sample_documents(
        docs, docs.withColumn("label", F.lit(0)), settings.sample_rows
    )
    sampled_rows = sample.select(excerpt).collect()
    texts = [row.excerpt.decode(errors="ignore") for row in sampled_rows]
    paragraphs = sorted(
        {text[start:end] for text in texts for start, end in iter_paragraph_spans(text)}
    )
    words = hash_words(paragraphs)
    return [
        text
        for row, text in enumerate(paragraphs)
        if not matcher.confirm(words[row])[0]
    ]


def _get_class_examples() -> dict[str, list[str]]:
    """Return the example texts for each class, before augmentation."""

    def format_notices(names: list[str]) -> list[str]:
        return [
            fmt.format(name) for fmt in license_texts.NOTICE_FORMATS for name in names
        ]

    generic_names = [
        "{} License",
        "{} Public License",
        "{} License, Version 2.0",
        "{} license 4.0",
    ]
    unknown_notices = format_notices(
        [*license_texts.OTHER_LICENSE_NAMES, *generic_names]
    )
    class_examples = {
        NO_LICENSE: list(license_texts.HARD_NEGATIVES),
        UNKNOWN: unknown_notices + list(license_texts.OTHER_LICENSE_TERMS) * 5,
    }
    for family, licenses in license_texts.LICENSE_NAMES.items():
        names = [name for names in licenses.values() for name in names]
        class_examples[family] = format_notices(names)
    for template in license_texts.templates():
        class_examples.setdefault(template.family, []).extend([template.text] * 2)
    return class_examples


def _generate_synthetic_examples(
    class_examples: dict[str, list[str]],
    negatives: list[str],
    settings: LicenseSettings,
) -> Iterator[tuple[str, int]]:
    """Yield labelled examples with random word dropout, adding surrounding text to about half.

    Names are never dropped. Random sequences of the examples' words are added as negatives, so that
    individual common words get no weight.
    """
    rng = random.Random(0)
    contexts = [*negatives, "Copyright (c) 2020 The Authors.", "Home | About | Contact"]
    word_pool = " ".join(
        text for texts in class_examples.values() for text in texts
    ).split()
    word_pool = sorted({word for word in word_pool if word.islower()})
    for _ in range(3 * settings.examples_per_class):
        random_words = rng.choices(word_pool, k=rng.randint(2, 12)) + [
            "license"
        ] * rng.randrange(2)
        yield " ".join(rng.sample(random_words, len(random_words))), 0
    for label, texts in enumerate(class_examples.values()):
        for _ in range(settings.examples_per_class):
            words = rng.choice(texts).format(f"name{rng.getrandbits(32)}").split()
            retained = (
                w
                for w in words
                if len(words) < 6 or not w.islower() or rng.random() > 0.1
            )
            parts = [" ".join(retained)]
            if rng.random() < 0.5:
                parts.insert(rng.randrange(2), rng.choice(contexts))
            yield " ".join(parts), label


def _calibrate_temperature(
    model: LicenseModel, paragraphs: RaggedArray, labels: np.ndarray
) -> LicenseModel:
    """Return the model with the temperature that maximises the holdout log-likelihood."""
    logits = model.regression.logits(_extract_features(paragraphs, model.vocabulary))

    def log_likelihood(temperature: float) -> float:
        return np.log(
            softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
        ).sum()

    return replace(
        model, temperature=max(np.geomspace(0.25, 4, 33).tolist(), key=log_likelihood)
    )
