"""Compression-based text quality classifier.

One zstandard dictionary is trained on text labelled good and one on text labelled bad. A document that resembles
the good text compresses better with the first. The difference in compressed size, normalized by document length, is
converted to a probability by logistic calibration on labelled texts held out from both dictionaries.

The difference is near zero for both short texts and repetitive texts, which compress well without a dictionary.
To distinguish the two, the calibration also uses a shortness feature and the compression ratio.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from tagtrail.llm.batches import sliced_udf
from tagtrail.llm.rows import text_bytes
from tagtrail.sources import scratch

BAD, GOOD = 0, 1
COMPRESSION_LEVEL = 3
# Compress texts in blocks of this size. Otherwise, back-references in a long text would outweigh the dictionary.
BLOCK_BYTES = 1024
# Smoothing for short texts, which have few dictionary matches. At this length the size difference gets half weight.
EVIDENCE_BYTES = 400
L2_PENALTY = 1e-3
TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for bad and good text, and logistic regression weights for the ``evidence`` features."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def evidence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Compute features per text: relative savings of the good dictionary, compression ratio, shortness, intercept.

        Features are scaled to vary by about 1 so that the L2 penalty affects all weights equally.
        """
        bad_sizes, good_sizes = (
            _compressed_sizes(texts, dictionary) for dictionary in self.dictionaries
        )
        smoothed_lengths = (
            np.array([len(text) for text in texts], float) + EVIDENCE_BYTES
        )
        features = [
            100 * (bad_sizes - good_sizes) / smoothed_lengths,
            10 * bad_sizes / smoothed_lengths,
            EVIDENCE_BYTES / smoothed_lengths,
        ]
        return np.column_stack([*features, np.ones(len(texts))])

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid((self.evidence(texts.to_pylist()) * self.weights).sum(axis=1))
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 12 << 20,
    dictionary_bytes: int = 1 << 20,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 (bad) or 1 (good) in ``labels``.

    The model is fitted on a hash-based sample of complete, distinct texts, capped at ``sample_rows`` and
    ``sample_bytes`` per class. Half of the sample trains the dictionaries; the other half is reweighted to the
    original class sizes and used for calibration. Null and other labels are ignored, and a text with both labels
    counts in both classes. With no labels, every score is 0.5.
    """
    samples, class_counts = _sample_texts_by_class(
        docs, labels, sample_rows, sample_bytes
    )
    model = QualityModel(
        tuple(_train_dictionary(texts[1::2], dictionary_bytes) for texts in samples)
    )
    held_out = [texts[::2] for texts in samples]
    sizes = np.array([len(texts) for texts in held_out])
    # Smoothed targets keep the weights finite when the classes are separable (Platt, 1999).
    targets = [1 / (sizes[BAD] + 2), (sizes[GOOD] + 1) / (sizes[GOOD] + 2)]
    class_weights = (
        class_counts / max(class_counts.sum(), 1) * sizes.sum() / np.maximum(sizes, 1)
    )
    features = model.evidence([*held_out[BAD], *held_out[GOOD]])
    return replace(
        model,
        weights=_fit_logistic_regression(
            features, np.repeat(targets, sizes), np.repeat(class_weights, sizes)
        ),
    )


def with_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is good. Empty and null texts score like very short ones."""
    return docs.withColumn("score", _make_score_udf(model)(text_bytes()))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.filter(_make_score_udf(model)(text_bytes()) >= threshold)


def _make_score_udf(model: QualityModel) -> Callable[..., Column]:
    return sliced_udf(model.scores, "double", limit=16 << 20)


def _sample_texts_by_class(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[list[bytes]], np.ndarray]:
    """Return the sampled texts and distinct text count for each class. Only the sampled texts are shuffled."""
    digest = xxhash64(text_bytes()).alias("digest")
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        col("quality").isin(BAD, GOOD)
    )
    with scratch.scope():
        labelled = docs.select(
            "doc_id", digest, length(text_bytes()).alias("size")
        ).join(valid_labels, "doc_id")
        labelled = scratch.materialize(labelled.drop("doc_id").distinct(), "labelled")
        class_counts = dict(labelled.groupBy("quality").count().collect())
        bad_docs, good_docs = (
            labelled.filter((col("quality") == label) & (col("size") <= max_bytes))
            .orderBy("digest")
            .limit(max_rows)
            for label in (BAD, GOOD)
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("quality").orderBy("digest")
        )
        sampled_digests = (
            bad_docs.union(good_docs)
            .withColumn("so_far", cumulative_bytes)
            .filter(col("so_far") <= max_bytes)
        )
        texts = docs.select(digest, text_bytes().alias("text")).join(
            broadcast(sampled_digests), "digest"
        )
        sample = sorted(texts.select("digest", "quality", "text").distinct().collect())
    samples = [
        [bytes(row.text) for row in sample if row.quality == label]
        for label in (BAD, GOOD)
    ]
    return samples, np.array([class_counts.get(BAD, 0), class_counts.get(GOOD, 0)])


def _train_dictionary(texts: list[bytes], max_bytes: int) -> bytes:
    """Train a zstandard dictionary, falling back to the concatenated texts if there is too little training data."""
    try:
        size = min(max_bytes, sum(map(len, texts)) // 2)
        return zstandard.train_dictionary(
            size, texts, k=200, d=8, split_point=1.0, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=compression_dict, write_dict_id=False
    )

    def get_compressed_size(text: bytes) -> int:
        return sum(
            len(compressor.compress(text[offset : offset + BLOCK_BYTES]))
            for offset in range(0, len(text), BLOCK_BYTES)
        )

    return np.array(list(map(get_compressed_size, texts)), float)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, ...]:
    """Fit a weighted logistic regression using Newton's method with a step-halving line search."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (probs - targets)) + L2_PENALTY * weights,
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) <= TOLERANCE:
            return tuple(weights.tolist())
        weights = weights - step
