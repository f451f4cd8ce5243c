"""Classify document quality with regularized quadratic discriminant analysis.

Each class is a Gaussian over transformed text statistics. Its covariance is shrunk towards the
pooled covariance and a diagonal matrix (Friedman, "Regularized Discriminant Analysis", 1989), so
few labels are needed. Fitting sums the moments of all labelled rows, and scoring needs no shuffle.
"""

import json
import string
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_prepend, col, lit, posexplode

from flowlantern.llm.batches import concat_utf8, split_words, make_text_udf
from flowlantern.llm.columns import packed, unpack_columns, text_or_empty
from flowlantern.operators.relational import broadcast_join, fits_broadcast
from flowlantern.sources.folders import (
    require_latest_version,
    read_text_file,
    replacement,
    write_text_atomic,
)

THRESHOLD = 0.7
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
WORD_CLASSES = ("repeated_words", "repeated_trigrams", "doubled_words", "short_words")
STATISTICS = ("words", "word_length", *CHARACTER_CLASSES, *WORD_CLASSES)
# Pseudocounts added to the word and byte totals to smooth the ratios of very short texts.
PADDING_WORDS, PADDING_BYTES = 4, 20
SHORT_WORD_BYTES = 3
MIN_VARIANCE = 1e-4


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute each text's ``STATISTICS``: log sizes and arcsine-square-root-transformed ratios."""
    words = split_words(texts)
    buffer, offsets = concat_utf8(texts)

    def count_characters(charset: str) -> np.ndarray:
        is_member = buffer.translate(bytes(chr(code) in charset for code in range(256)))
        return np.add.reduceat(
            np.frombuffer(is_member, np.uint8), offsets[:-1], dtype=np.int32
        )

    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    is_doubled = (words.hashes[1:] == words.hashes[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    is_short = words.ends - words.starts <= SHORT_WORD_BYTES
    n_distinct, n_distinct_trigrams, n_doubled, n_short = (
        np.bincount(rows, minlength=len(texts))
        for rows in (
            words.shingles(1)[0],
            words.shingles(3)[0],
            text_idx[1:][is_doubled],
            text_idx[is_short],
        )
    )
    word_class_counts = [
        words.counts - n_distinct,
        words.counts - 2 - n_distinct_trigrams,
        n_doubled,
        n_short,
    ]
    char_class_counts = [
        count_characters(charset) for charset in CHARACTER_CLASSES.values()
    ]

    n_words = words.counts + PADDING_WORDS
    n_bytes = np.diff(offsets) + PADDING_BYTES
    ratios = np.vstack([char_class_counts / n_bytes, word_class_counts / n_words]).clip(
        0, 1
    )
    return np.vstack(
        [np.log(n_words), np.log(n_bytes / n_words), np.arcsin(np.sqrt(ratios))]
    ).T


def _statistics(text: Column) -> Column:
    def compute_batch(texts: pa.Array) -> pa.ListArray:
        return pa.array(list(compute_text_statistics(texts)), pa.list_(pa.float64()))

    return make_text_udf(compute_batch, "array<double>")(text)


def _labelled_statistics(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return features ``x`` and ``quality`` for labelled documents without shuffling the text."""
    labels = (
        labels.select("doc_id", "quality").dropna().filter(col("quality").isin(0, 1))
    )
    texts = documents.select("doc_id", "text")
    features = _statistics(text_or_empty()).alias("x")
    if fits_broadcast(labels):
        return broadcast_join(texts, labels.distinct(), ["doc_id"]).select(
            features, "quality"
        )
    return texts.select("doc_id", features).join(labels.distinct(), "doc_id")


def _class_moments(rows: DataFrame) -> np.ndarray:
    """Sum the outer products of ``(1, *x)`` per class to get the count, sums and cross products."""
    n_terms = 1 + len(STATISTICS)
    sums = (
        rows.withColumn("x", array_prepend("x", 1.0))
        .select("quality", "x", posexplode("x").alias("term", "value"))
        .groupBy(col("quality").cast("int"), "term")
        .agg(array(*[F.sum(col("value") * col("x")[j]) for j in range(n_terms)]))
    )
    moments = np.zeros((2, n_terms, n_terms))
    for quality, term, products in sums.collect():
        moments[quality, term] = products
    return moments


@dataclass(frozen=True)
class GaussianClassDensity:
    """Class-conditional Gaussian with a precomputed inverse Cholesky factor and log constant."""

    mean: np.ndarray
    whitening: np.ndarray
    log_constant: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> Self:
        """Build the density, factoring the covariance once so scoring is one matrix product."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """Return ``log_constant`` minus half the squared Mahalanobis distance of each row."""
        return self.log_constant - 0.5 * np.square(
            (x - self.mean) @ self.whitening.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityClassifier:
    """Binary text quality classifier. Uses ``constant_score`` if either class has no examples."""

    densities: tuple[GaussianClassDensity, ...] = ()
    constant_score: float | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        pooling: float = 0.5,
        shrinkage: float = 0.05,
    ) -> Self:
        """Fit on all documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

        Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk
        towards the overall variances by ``shrinkage``. Labels with nulls are ignored, duplicates
        count once, and conflicting labels count for both classes. Every score is 1 if there are no
        negative examples, and 0 if there are only negative examples.
        """
        moments = _class_moments(_labelled_statistics(documents, labels))
        counts = moments[:, 0, 0]
        if not counts.all():
            return cls(constant_score=float(counts[0] == 0))

        def compute_covariance(sums: np.ndarray) -> np.ndarray:
            means = sums / sums[0, 0]
            return means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])

        priors = counts / counts.sum()
        pooled = np.average(
            [compute_covariance(sums) for sums in moments], axis=0, weights=priors
        )
        diagonal = np.diag(
            compute_covariance(moments.sum(axis=0)).diagonal() + MIN_VARIANCE
        )

        def fit_density(prior: float, sums: np.ndarray) -> GaussianClassDensity:
            blended = (1 - pooling) * compute_covariance(sums) + pooling * pooled
            shrunk = (1 - shrinkage) * blended + shrinkage * diagonal
            return GaussianClassDensity.of(prior, sums[0, 1:] / sums[0, 0], shrunk)

        return cls(tuple(map(fit_density, priors, moments)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its precomputed factors, replacing any model in ``folder``."""
        model = json.dumps(
            {"statistics": STATISTICS, **asdict(self)}, default=np.ndarray.tolist
        )
        with replacement(spark, folder) as target:
            write_text_atomic(spark, f"{target}/model.json", model)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """The model that was last saved in ``folder``; one over other statistics is an error."""
        model = json.loads(
            read_text_file(spark, f"{require_latest_version(spark, folder)}/model.json")
        )
        if tuple(model["statistics"]) != STATISTICS:
            raise ValueError(f"the model in {folder} was fitted on other statistics")
        densities = tuple(
            GaussianClassDensity(
                np.array(params["mean"]),
                np.array(params["whitening"]),
                params["log_constant"],
            )
            for params in model["densities"]
        )
        return cls(densities, model["constant_score"])

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        features = compute_text_statistics(texts)
        log_negative, log_positive = (
            density.log_density(features) for density in self.densities
        )
        return pa.array(np.exp(log_positive - np.logaddexp(log_negative, log_positive)))

    def _score(self) -> Column:
        if self.constant_score is not None:
            return lit(self.constant_score)
        return make_text_udf(self._probabilities, "double")(text_or_empty())

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score``, the probability that ``text`` is high quality, and a 0/1 ``predicted``.

        Scores at or above the threshold predict 1. A null text is scored as an empty string, which
        gets no special handling. The score depends only on the full text.
        """
        rows = packed(documents, score=self._score())
        return unpack_columns(
            rows, "score", predicted=(col("score") >= threshold).cast("int")
        )

    def keep_good(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the documents that score at or above ``threshold``, unchanged."""
        return unpack_columns(
            packed(documents, score=self._score()).filter(col("score") >= threshold)
        )
