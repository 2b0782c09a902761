"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all training documents. The weights are fitted on a bounded
sample by FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most of them zero.
Scores are calibrated by temperature scaling on a held-out part of the sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tablesync.functions.columns import quoted_col
from tablesync.llm.classifiers import log_softmax
from tablesync.llm.execution import (
    ship_library,
    make_batched_udf,
    slices,
    sanitize_text,
    expand_struct,
)
from tablesync.llm.ngrams import (
    normalized_code_points,
    iter_normalized_chunks,
    ngram_buckets,
)
from tablesync.llm.sampling import SampleLimits, draw_training_sample
from tablesync.llm.segments import (
    SparseRows,
    lengths_to_offsets,
    find_run_offsets,
    segment_sums,
)

UNDETERMINED = "und"

NGRAM_SIZES = range(1, 4)
FEATURE_BITS = 18

_LETTERS = r"[\p{L}\p{M}]"
_ANY_LETTER = regex.compile(r"\p{L}")
_SLICE_BYTES = 1 << 18
_TEMPERATURES = np.geomspace(0.02, 50, 341)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training hyperparameters. Every ``calibrate_every``-th example per language is held out."""

    sample: SampleLimits = SampleLimits(rows=4000, text_bytes=16 << 20)
    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 4
    batch_rows: int = 16
    calibrate_every: int = 5


@dataclass(frozen=True)
class LanguageModel:
    """A sparse classifier. Feature ``f`` uses ``weights[rows[f]]``; most map to all-zero row 0."""

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, vectors: SparseRows) -> np.ndarray:
        active = vectors.where(self.rows[vectors.columns] > 0)
        weight_rows = self.rows[active.columns]
        sums = [
            segment_sums(class_weights[weight_rows] * active.values, active.offsets)
            for class_weights in self.weights.T
        ]
        return np.stack(sums, axis=1).astype(np.float64) / self.temperature

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows_with_letters = np.flatnonzero(
            [bool(_ANY_LETTER.search(text)) for text in texts.to_pylist()]
        )
        if self.languages and len(rows_with_letters):
            probs = np.exp(
                log_softmax(
                    self.logits(tf_idf(self.idf, texts.take(rows_with_letters)))
                )
            )
            languages[rows_with_letters] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[rows_with_letters] = probs.max(axis=1)
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train a language classifier on rows with a non-null language and at least one letter.

    Duplicate texts count as one example. With no examples, the model always predicts ``und``.
    """
    labeled_df = docs.select(
        sanitize_text(text).alias("text"), quoted_col(lang).cast("string").alias("lang")
    )
    labeled_df = labeled_df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    idf = inverse_document_frequencies(labeled_df.select("text"))

    keyed_df = labeled_df.withColumn("doc_id", xxhash64("text"))
    features_udf = make_batched_udf(
        docs.sparkSession,
        partial(_extract_features, idf),
        SparseRows.SCHEMA,
        _SLICE_BYTES,
    )
    sample = draw_training_sample(
        keyed_df, keyed_df.select("doc_id", "lang"), features_udf, config.sample
    )
    vectors = SparseRows.from_arrow(sample.examples)
    labels = sample.labels

    holdout_mask = np.zeros(len(labels), bool)
    for label in range(len(sample.classes)):
        stride = config.calibrate_every
        holdout_mask[np.flatnonzero(labels == label)[stride - 1 :: stride]] = True
    train_indices = np.flatnonzero(~holdout_mask)
    holdout_indices = np.flatnonzero(holdout_mask)
    weight_rows, weights = _fit_ftrl(
        vectors.take(train_indices), labels[train_indices], len(sample.classes), config
    )
    model = LanguageModel(sample.classes, idf, weight_rows, weights)
    if not len(holdout_indices):
        return model
    logits = model.logits(vectors.take(holdout_indices))
    temperature = fit_temperature(
        logits, labels[holdout_indices], sample.weights[holdout_indices]
    )
    return replace(model, temperature=temperature)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add each full text's most likely language (``lang_pred``) and its probability (``score``).

    Text that is null or has no letters gets ``und`` and a score of 0. Ties are broken by language
    name. Duplicate rows are preserved, empty input gives empty output, and input columns with the
    same names as the new ones are replaced. Does not shuffle.
    """
    return_type = "struct<lang_pred: string, score: double>"
    predict_udf = make_batched_udf(docs.sparkSession, model, return_type, _SLICE_BYTES)
    return expand_struct(docs, predict_udf(sanitize_text(text)))


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Return the smoothed IDF of every feature. Counts are pre-aggregated within each task."""
    ship_library(texts.sparkSession)
    partial_counts_df = texts.mapInArrow(
        _document_frequencies, "feature long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    frequencies = np.zeros(1 << FEATURE_BITS)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    # Every normalized text contains a space, so the maximum frequency equals the document count.
    return (1 + np.log((1 + frequencies.max()) / (1 + frequencies))).astype(np.float32)


def term_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams of each text in a slice. A single-text slice can be any length."""
    if len(texts) == 1:
        return chunked_term_counts(texts[0].as_py(), _SLICE_BYTES)
    buckets = ngram_buckets(
        *normalized_code_points(texts, _LETTERS), NGRAM_SIZES, FEATURE_BITS
    )
    keys = np.concatenate(
        [rows.view(np.uint32) << FEATURE_BITS | hashes for rows, hashes in buckets]
    )
    keys.sort()
    run_offsets = find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    )
    features = (keys & (1 << FEATURE_BITS) - 1).view(np.int32)
    return SparseRows(offsets, features, np.diff(run_offsets).astype(np.float32))


def chunked_term_counts(text: str, chunk_size: int) -> SparseRows:
    """Count all n-grams in one text, ``chunk_size`` characters at a time to bound memory use."""
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    overlap = np.empty(0, np.uint32)
    for chunk in iter_normalized_chunks(text, _LETTERS, chunk_size):
        # Overlap captures n-grams that span chunks. Subtract its own to avoid double counting.
        extended_chunk = np.concatenate([overlap, chunk])
        for code_points, sign in ((extended_chunk, 1), (overlap, -1)):
            offsets = lengths_to_offsets([len(code_points)])
            for _, hashes in ngram_buckets(
                code_points, offsets, NGRAM_SIZES, FEATURE_BITS
            ):
                np.add.at(counts, hashes, sign)
        overlap = extended_chunk[-max(NGRAM_SIZES) :]
    features = np.flatnonzero(counts).astype(np.int32)
    return SparseRows(
        lengths_to_offsets([len(features)]),
        features,
        counts[features].astype(np.float32),
    )


def tf_idf(idf: np.ndarray, texts: pa.Array) -> SparseRows:
    """Return L2-normalized TF-IDF vectors with log-scaled term frequencies."""
    counts = term_counts(texts)
    values = (1 + np.log(counts.values)) * idf[counts.columns]
    norms = np.sqrt(segment_sums(values * values, counts.offsets))
    return replace(counts, values=values / np.repeat(norms, np.diff(counts.offsets)))


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> float:
    """Return the softmax temperature that minimizes cross-entropy.

    As in Platt scaling, the targets are smoothed with one pseudo-example. Otherwise a perfectly
    classified sample would drive the temperature to zero and every score to 1.
    """
    n_samples, n_classes = logits.shape
    targets = (
        (np.eye(n_classes)[labels] * n_samples + 1 / n_classes)
        / (n_samples + 1)
        * sample_weights[:, None]
    )
    losses = [
        -(targets * log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _fit_ftrl(
    vectors: SparseRows,
    labels: np.ndarray,
    n_classes: int,
    config: LanguageTrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a model's ``rows`` and ``weights``. Each step updates only the features in its batch."""
    features = np.flatnonzero(np.bincount(vectors.columns))
    z, grad_sq_sum = np.zeros((2, len(features), n_classes), np.float32)

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        thresholded = np.maximum(np.abs(z[indices]) - config.l1, 0)
        inverse_lr = (
            config.smoothing + np.sqrt(grad_sq_sum[indices])
        ) / config.learning_rate
        return -np.sign(z[indices]) * thresholded / (inverse_lr + config.l2)

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), config.batch_rows):
            batch_indices = order[start : start + config.batch_rows]
            batch_features, batch = vectors.take(batch_indices).dense()
            feature_indices = np.searchsorted(features, batch_features)
            weights = compute_weights(feature_indices)
            errors = np.exp(log_softmax(batch @ weights))
            errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
            gradient = batch.T @ errors
            grad_norm_delta = np.sqrt(
                grad_sq_sum[feature_indices] + gradient**2
            ) - np.sqrt(grad_sq_sum[feature_indices])
            z[feature_indices] += (
                gradient - grad_norm_delta / config.learning_rate * weights
            )
            grad_sq_sum[feature_indices] += gradient**2

    weights = compute_weights(slice(None))
    nonzero_mask = weights.any(axis=1)
    weight_rows = np.zeros(1 << FEATURE_BITS, np.int32)
    weight_rows[features[nonzero_mask]] = np.arange(1, nonzero_mask.sum() + 1)
    return weight_rows, np.vstack(
        [np.zeros((1, n_classes), np.float32), weights[nonzero_mask]]
    )


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    frequencies = np.zeros(1 << FEATURE_BITS, np.int64)
    for batch in batches:
        for texts in slices(batch.column(0), _SLICE_BYTES):
            frequencies += np.bincount(
                term_counts(texts).columns, minlength=len(frequencies)
            )
    features = np.flatnonzero(frequencies)
    yield pa.record_batch([features, frequencies[features]], ["feature", "texts"])


def _extract_features(idf: np.ndarray, texts: pa.Array) -> pa.StructArray:
    return tf_idf(idf, texts).to_arrow()
