"""An NBSVM (Naive Bayes SVM) quality classifier (Wang and Manning, "Baselines and Bigrams", 2012).

Each text is represented by its set of hashed n-grams, scaled by the log ratio of their document frequencies
in good and bad texts. Frequencies are computed over all labelled documents. A linear hinge-loss model is then
fitted to a bounded sample by dual coordinate descent (Hsieh et al., 2008), and Platt scaling converts its
margin to a probability.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from saldoverk.llm.arrays import (
    slice_by_bytes,
    flatten_bytes,
    ngram_hashes,
    hash_spans,
    is_space,
    lower_ascii_bytes,
    mix64,
    owners,
    random_uint64,
    slice_batches_by_bytes,
    run_starts,
    token_spans,
)
from saldoverk.llm.corpus import null_to_empty, settled, broadcast_model

_BATCH_BYTES = 1 << 18
_MAX_BROADCAST_LABELS = 1_000_000


def _byte_classes() -> np.ndarray:
    """Map each byte to a class: 0 whitespace, 1 punctuation, 2 lowercase, 3 uppercase, 4 digit, 5 non-ASCII."""
    classes = np.where(is_space(np.arange(256, dtype=np.uint8)), 0, 1).astype(np.uint8)
    for class_id, (first, last) in enumerate(["az", "AZ", "09", "\x80\xff"], start=2):
        classes[ord(first) : ord(last) + 1] = class_id
    return classes


_BYTE_CLASSES = _byte_classes()


def text_features(texts: pa.Array, feature_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature) pairs.

    Tokens are runs of alphanumeric characters or of punctuation. Features are token unigrams and bigrams,
    plus 4-grams of token shapes. A shape encodes the class of a token's first byte and whether it repeats
    either of the previous two tokens. Shapes generalise to low-quality text with unseen words or languages.
    """
    data, offsets = flatten_bytes(texts)
    classes = _BYTE_CLASSES.take(data)
    starts, ends = token_spans(np.minimum(classes, 2), offsets)
    tokens = hash_spans(lower_ascii_bytes(data), starts, ends)
    token_offsets = starts.searchsorted(offsets)
    text_indices = owners(token_offsets)
    shapes = classes[starts]
    for lag in (1, 2):
        shapes[lag:] |= (
            (tokens[lag:] == tokens[:-lag])
            & (text_indices[lag:] == text_indices[:-lag])
        ) * np.uint8(4 << lag)

    ngrams = [
        (tokens, token_offsets),
        ngram_hashes(tokens, token_offsets, 2),
        ngram_hashes(mix64(shapes.astype(np.uint64)), token_offsets, 4),
    ]
    keys = [
        owners(ngram_offsets) << feature_bits
        | (hashes >> (64 - feature_bits)).view(np.int64)
        for hashes, ngram_offsets in ngrams
    ]
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_starts(keys)]
    return keys >> feature_bits, keys & ((1 << feature_bits) - 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    feature_bits: int
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text_indices, features = text_features(texts, self.feature_bits)
        values = self.ratios.take(features)
        norms = np.sqrt(1 + np.bincount(text_indices, values * values, len(texts)))
        return _sigmoid(
            np.bincount(text_indices, values * self.weights.take(features), len(texts))
            / norms
            + self.intercept
        )


def log_count_ratios(
    counts: np.ndarray, totals: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute log-count ratios from per-class document frequencies and totals, ordered (bad, good).

    The `smoothing` pseudocount is split in proportion to class size, so an unseen feature has a log ratio of zero.
    """
    rates = counts / (totals[:, None] + 1) + smoothing / (totals.sum() + 2)
    return np.log(rates[1] / rates[0]).astype(np.float32)


def fit_linear_svm(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    width: int,
    cost: float,
    epochs: int = 50,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a linear SVM to sparse (features, values) rows and return its weights and dual coefficients.

    Each step solves exactly for one row's dual coefficient, clipped to [0, `cost`], and updates the weights.
    """
    weights = np.zeros(width)
    duals = np.zeros(len(rows))
    squared_norms = [float(values @ values) for _, values in rows]
    for epoch in range(epochs):
        previous_duals = duals.copy()
        for row in np.argsort(random_uint64(len(rows), epoch)):
            features, values = rows[row]
            gradient = signs[row] * (weights.take(features) @ values) - 1
            delta = (
                min(max(duals[row] - gradient / squared_norms[row], 0), cost)
                - duals[row]
            )
            if delta:
                duals[row] += delta
                weights[features] += delta * signs[row] * values
        if np.abs(duals - previous_duals).max(initial=0) < 0.01 * cost:
            break
    return weights, duals


def fit_platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log odds, using Newton's method on Platt's smoothed labels."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    # Weak L2 regularisation towards the identity mapping stabilises the fit when it is underdetermined.
    l2_penalty, prior = 0.1, np.array([1.0, 0.0])
    for _ in range(50):
        probs = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + l2_penalty * np.eye(2)
        coefs -= np.clip(
            np.linalg.solve(
                hessian, inputs.T @ (probs - targets) + l2_penalty * (coefs - prior)
            ),
            -1,
            1,
        )
    return coefs


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL").groupBy(
        "doc_id"
    )
    majority_labels = settled(
        labels_by_doc.agg(
            (avg(col("label").cast("double")) >= 0.5).cast("int").alias("label")
        )
    )
    majority_labels = (
        broadcast(majority_labels)
        if majority_labels.count() <= _MAX_BROADCAST_LABELS
        else majority_labels
    )
    texts = docs.select("doc_id", null_to_empty().alias("text")).join(
        majority_labels, "doc_id"
    )
    return settled(
        texts.selectExpr(
            "text",
            "label",
            "xxhash64(doc_id, text) AS draw",
            "octet_length(text) AS bytes",
        )
    )


def _count_features(
    batches: Iterable[pa.RecordBatch], feature_bits: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's features by class. An extra feature, present in every text, holds the class totals."""
    counts = np.zeros((2, (1 << feature_bits) + 1), np.int64)
    for batch in slice_batches_by_bytes(batches, "text", _BATCH_BYTES):
        (text_indices, features), labels = (
            text_features(batch["text"], feature_bits),
            batch["label"].to_numpy(),
        )
        np.add.at(counts.ravel(), labels[text_indices] * counts.shape[1] + features, 1)
        counts[:, -1] += np.bincount(labels, minlength=2)
    seen_features = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "feature": seen_features,
            "bad": counts[0, seen_features],
            "good": counts[1, seen_features],
        }
    )


def _feature_counts(labelled_docs: DataFrame, feature_bits: int) -> np.ndarray:
    totals = (
        labelled_docs.mapInArrow(
            partial(_count_features, feature_bits=feature_bits),
            "feature long, bad long, good long",
        )
        .groupBy("feature")
        .sum("bad", "good")
        .toArrow()
    )
    counts = np.zeros((2, (1 << feature_bits) + 1), np.int64)
    counts[:, totals[0].to_numpy()] = totals[1].to_numpy(), totals[2].to_numpy()
    return counts


def _sample(labelled_docs: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect the rows with the lowest `draw` hashes, up to `max_rows` and `max_bytes`."""
    within_budget = col("bytes") <= max_bytes
    candidates = (
        labelled_docs.select("draw", "bytes")
        .filter(within_budget)
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
    )
    sample_keys = candidates.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy("draw"))
    ).filter(within_budget)
    return (
        labelled_docs.join(broadcast(sample_keys), "draw", "left_semi")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    feature_bits: int = 18,
    smoothing: float = 4.0,
    cost: float = 1.0,
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
) -> QualityModel:
    """Train on the text of the documents listed in `labels` (doc_id, label: 1 good, 0 bad).

    The SVM is fitted to a hash-based sample of at most `max_rows` documents and `max_bytes` of text.
    Only that sample and the per-feature counts are collected to the driver.

    Null ids and labels are ignored. Multiple labels are resolved by majority vote, with ties labelled good.
    A duplicate document is counted once per row but sampled only once. Without labels, every score is 0.5.
    """
    labelled_docs = _join_labels(docs, labels)
    counts = _feature_counts(labelled_docs, feature_bits)
    sample = _sample(labelled_docs, max_rows, max_bytes)
    bias_index = 1 << feature_bits

    rows = []
    for batch in slice_batches_by_bytes(sample.to_batches(), "text", _BATCH_BYTES):
        text_indices, features = text_features(batch["text"], feature_bits)
        features_by_doc = np.split(
            features, text_indices.searchsorted(np.arange(1, len(batch)))
        )
        for doc_features, label in zip(features_by_doc, batch["label"].to_pylist()):
            # Use leave-one-out counts to prevent label leakage through rare n-grams.
            one_hot_label = np.array([1 - label, label])
            values = log_count_ratios(
                counts[:, doc_features] - one_hot_label[:, None],
                counts[:, bias_index],
                smoothing,
            )
            values = np.append(values / np.sqrt(1 + values @ values), np.float32(1))
            rows.append((np.append(doc_features, bias_index).astype(np.int32), values))

    is_good = sample["label"].to_numpy() == 1
    signs = np.where(is_good, 1.0, -1.0)
    weights, duals = fit_linear_svm(rows, signs, bias_index + 1, cost)
    # To prevent leakage in calibration too, exclude each text's own contribution to the n-gram weights.
    margins = [
        weights[features] @ values - sign * dual * (values @ values - 1)
        for (features, values), sign, dual in zip(rows, signs, duals)
    ]
    slope, intercept = fit_platt_scaling(np.array(margins), is_good)
    ratios = log_count_ratios(counts[:, :bias_index], counts[:, bias_index], smoothing)
    weights *= slope
    return QualityModel(
        feature_bits,
        ratios,
        weights[:bias_index].astype(np.float32),
        weights[bias_index] + intercept,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that a document is good, based only on its full text.

    Null and empty texts have no features and are scored by the intercept alone. Identical texts get identical
    scores, and empty input gives empty output. Other columns pass through unchanged, including nulls.
    """
    get_model = broadcast_model(docs.sparkSession, model)

    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = get_model().score
        for batch in batches:
            yield pa.array(
                np.concatenate(
                    [score(texts) for texts in slice_by_bytes(batch, _BATCH_BYTES)]
                )
            )

    return docs.withColumn("score", score_batches(null_to_empty()))
