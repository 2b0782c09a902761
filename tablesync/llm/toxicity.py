"""Toxicity scoring with bag-of-subwords embeddings (Joulin et al., 2016; Bojanowski et al., 2017).

A word is represented by hashes of its character n-grams and of the whole word. A text's vector is
the mean of its subword embeddings, which a linear softmax layer turns into a score. The embeddings
and softmax layer are trained jointly. The model generalises to unseen misspellings because they
share most n-grams with the original word.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablesync.llm.classifiers import log_softmax, sigmoid, with_scores
from tablesync.llm.execution import slices
from tablesync.llm.ngrams import normalized_code_points, ngram_buckets, hash_texts
from tablesync.llm.sampling import SampleLimits, binary_labels, draw_training_sample
from tablesync.llm.segments import (
    DictionaryEncoded,
    SparseRows,
    gather_segments,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 22

_WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
_SLICE_BYTES = 2 << 20
_TRAINING_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Feature selection settings and training hyperparameters.

    At most ``subwords`` hash buckets get an embedding. A bucket qualifies if it occurs in at least
    two toxic texts, is at least ``lift`` times as frequent among the distinct words of toxic texts
    as of other texts, and has a likelihood-ratio statistic of at least ``evidence``. All other
    embeddings are zero, so that the model cannot overfit to rare, harmless words.
    """

    sample: SampleLimits = SampleLimits(rows=6000, text_bytes=24 << 20)
    subwords: int = 1 << 14
    evidence: float = 12.0
    lift: float = 5.0
    dimensions: int = 16
    learning_rate: float = 0.03
    steps: int = 600
    batch_rows: int = 128


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. ``embeddings[i]`` is the vector for hash bucket ``buckets[i]``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    @cached_property
    def _margins(self) -> np.ndarray:
        """Per-bucket toxic logit margins, precomputed since pooling and the output layer are linear."""
        margins = np.zeros(1 << BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.softmax[:, 1] - self.softmax[:, 0]
        )
        return margins

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = DictionaryEncoded.of_parts(pc.ascii_split_whitespace(texts))
        word_ids, buckets = _hash_subwords(words.distinct)
        margins, subword_counts = (
            segment_sums(
                np.bincount(word_ids, weights, len(words.distinct))[words.indices],
                words.offsets,
            )
            for weights in (self._margins[buckets], None)
        )
        logits = margins / np.maximum(subword_counts, 1) + np.diff(self.bias)
        return pa.array(np.where(subword_counts > 0, sigmoid(logits), 0.0))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents labelled 0 or 1 in ``labels``.

    Null keys and labels are ignored, and duplicate texts count as one example. If there are no
    toxic examples, the model classifies every text as non-toxic.
    """
    label_df = binary_labels(labels, key, label)
    sample = draw_training_sample(docs, label_df, lambda x: x, config.sample, key, text)
    targets = np.array(sample.classes, np.int64)[sample.labels]
    return fit_toxicity(sample.examples, targets, sample.weights, config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that each full text is toxic, and ``predicted``, 0 or 1.

    A score equal to the threshold counts as toxic. A text that is null or has no words scores 0.
    Duplicate rows are preserved, an empty input returns no rows, and existing ``score`` and
    ``predicted`` columns are overwritten. No shuffle is required.
    """
    return with_scores(docs, model, threshold, text, _SLICE_BYTES)


def fit_toxicity(
    texts: pa.Array,
    targets: np.ndarray,
    weights: np.ndarray,
    config: ToxicityTrainingConfig,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer with Adam on weighted cross-entropy loss."""
    buckets = _select_informative_buckets(texts, targets, config)
    rng = np.random.default_rng(0)
    model = ToxicityModel(
        buckets,
        embeddings=np.zeros((len(buckets), config.dimensions)),
        softmax=rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)),
        bias=np.log(np.bincount(targets, weights, 2) + [1, 0.5]),
    )
    if not len(buckets):
        return model

    frequencies = _compute_subword_frequencies(texts, buckets)
    # Frequencies are tiny, so rescale them for training, then fold the scale into the embeddings.
    scale = segment_sums(frequencies.values, frequencies.offsets)[targets == 1].mean()
    parameters = [model.embeddings, model.softmax, model.bias]
    optimizer = _AdamOptimizer(parameters)
    for step in range(config.steps):
        batch_ids = rng.choice(
            len(targets), min(config.batch_rows, len(targets)), replace=False
        )
        feature_ids, features = frequencies.take(batch_ids).dense()
        features = features / scale
        hidden = features @ model.embeddings[feature_ids]
        grad_logits = (
            np.exp(log_softmax(hidden @ model.softmax + model.bias))
            - np.eye(2)[targets[batch_ids]]
        )
        grad_logits *= weights[batch_ids, None] / len(batch_ids)
        grad_embeddings = np.zeros_like(model.embeddings)
        grad_embeddings[feature_ids] = features.T @ (grad_logits @ model.softmax.T)
        learning_rate = config.learning_rate * (1 - step / config.steps)
        optimizer.step(
            [grad_embeddings, hidden.T @ grad_logits, grad_logits.sum(axis=0)],
            learning_rate,
        )
    return replace(model, embeddings=model.embeddings / scale)


class _AdamOptimizer:
    """Adam optimizer that updates parameters in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: list[np.ndarray]):
        self.states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self.steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for (param, first_moment, second_moment), gradient in zip(
            self.states, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every subword. Punctuation-only words have none."""
    code_points, offsets = normalized_code_points(words, _WORD_CHARACTERS)
    nonempty_ids = np.flatnonzero(np.diff(offsets) > 1).astype(np.int32)
    whole_words = (
        nonempty_ids,
        hash_texts(code_points, offsets, BUCKET_BITS)[nonempty_ids],
    )
    word_ids, buckets = zip(
        whole_words, *ngram_buckets(code_points, offsets, NGRAM_SIZES, BUCKET_BITS)
    )
    return np.concatenate(word_ids), np.concatenate(buckets)


def _select_informative_buckets(
    texts: pa.Array, targets: np.ndarray, config: ToxicityTrainingConfig
) -> np.ndarray:
    """Select buckets using a likelihood-ratio test (G-test) on their per-class counts."""
    bucket_counts, in_multiple_toxic_docs = _count_buckets_by_class(texts, targets)
    class_proportions = (bucket_counts.sum(axis=1, keepdims=True) + 1) / (
        bucket_counts.sum() + 2
    )
    buckets = np.flatnonzero(in_multiple_toxic_docs)
    observed = bucket_counts[:, buckets]
    expected = observed.sum(axis=0) * class_proportions
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    rates = (observed + 0.5) / class_proportions
    is_informative = (g_statistic >= config.evidence) & (
        rates[1] >= config.lift * rates[0]
    )
    ranking = np.argsort(-g_statistic[is_informative], kind="stable")
    return np.sort(buckets[is_informative][ranking[: config.subwords]])


def _count_buckets_by_class(
    texts: pa.Array, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-class bucket counts and a mask of the buckets found in at least two toxic texts.

    Each distinct word is counted only once per text.
    """
    bucket_counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    doc_offset = 0
    first_toxic_doc = np.full(1 << BUCKET_BITS, len(texts), np.int32)
    last_toxic_doc = np.zeros(1 << BUCKET_BITS, np.int32)
    for chunk in slices(texts, _TRAINING_SLICE_BYTES):
        words, buckets, bag_offsets = _build_subword_bags(chunk)
        pairs = np.unique(
            offsets_to_segment_ids(words.offsets).astype(np.int64) << 32 | words.indices
        )
        doc_ids = (doc_offset + (pairs >> 32)).astype(np.int32)
        word_ids = pairs.astype(np.int32)
        for label in (0, 1):
            doc_freqs = np.bincount(
                word_ids[targets[doc_ids] == label], minlength=len(words.distinct)
            )
            np.add.at(
                bucket_counts[label],
                buckets,
                np.repeat(doc_freqs.astype(np.int32), np.diff(bag_offsets)),
            )
        indices, offsets = gather_segments(bag_offsets, word_ids[targets[doc_ids] == 1])
        toxic_doc_ids = np.repeat(doc_ids[targets[doc_ids] == 1], np.diff(offsets))
        np.minimum.at(first_toxic_doc, buckets[indices], toxic_doc_ids)
        np.maximum.at(last_toxic_doc, buckets[indices], toxic_doc_ids)
        doc_offset += len(chunk)
    return bucket_counts, first_toxic_doc < last_toxic_doc


def _compute_subword_frequencies(
    texts: pa.Array, selected_buckets: np.ndarray
) -> SparseRows:
    """Return the relative frequency of each selected bucket among all subwords of each text."""
    bucket_to_column = np.full(1 << BUCKET_BITS, -1, np.int32)
    bucket_to_column[selected_buckets] = np.arange(len(selected_buckets))
    chunks = []
    for words, buckets, bag_offsets in map(
        _build_subword_bags, slices(texts, _TRAINING_SLICE_BYTES)
    ):
        subword_counts = segment_sums(
            np.diff(bag_offsets)[words.indices], words.offsets
        )
        matches = np.flatnonzero(bucket_to_column[buckets] >= 0)
        indices, offsets = gather_segments(
            np.searchsorted(matches, bag_offsets), words.indices
        )
        flat_indices = offsets_to_segment_ids(offsets[words.offsets]) * np.int64(
            len(selected_buckets)
        )
        flat_indices, counts = np.unique(
            flat_indices + bucket_to_column[buckets[matches[indices]]],
            return_counts=True,
        )
        rows, columns = np.divmod(flat_indices, len(selected_buckets))
        row_offsets = lengths_to_offsets(
            np.bincount(rows, minlength=len(subword_counts))
        )
        frequencies = (counts / subword_counts[rows]).astype(np.float32)
        chunks.append(
            SparseRows(row_offsets, columns.astype(np.int32), frequencies).to_arrow()
        )
    return SparseRows.from_arrow(pa.concat_arrays(chunks))


def _build_subword_bags(
    texts: pa.Array,
) -> tuple[DictionaryEncoded, np.ndarray, np.ndarray]:
    """Return dictionary-encoded words, buckets grouped by distinct word, and the group offsets."""
    words = DictionaryEncoded.of_parts(pc.ascii_split_whitespace(texts))
    word_ids, buckets = _hash_subwords(words.distinct)
    bag_offsets = lengths_to_offsets(
        np.bincount(word_ids, minlength=len(words.distinct))
    )
    return words, buckets[np.argsort(word_ids, kind="stable")], bag_offsets
