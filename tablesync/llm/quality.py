"""Quality scoring with histogram-based gradient-boosted trees over document-level features."""

from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablesync.llm.boosting import BoostingParams, Forest, fit_forest
from tablesync.llm.classifiers import with_scores
from tablesync.llm.execution import make_batched_udf
from tablesync.llm.ngrams import code_points, char_class_mask
from tablesync.llm.sampling import SampleLimits, binary_labels, draw_training_sample
from tablesync.llm.segments import (
    DictionaryEncoded,
    from_lists,
    offsets_to_segment_ids,
    find_run_offsets,
    to_lists,
)

CHARACTER_CLASSES = {
    "letter": r"[\p{L}\p{M}]",
    "capital": r"[\p{Lu}\p{Lt}]",
    "digit": r"\p{N}",
    "space": r"\s",
    "sentence_end": r"[.!?。]",
    "pause": r"[,;:、]",
}

# Later character classes take precedence; a character in none of them is a symbol.
STATISTICS = (
    "characters",
    *(f"{name}_share" for name in ("symbol", *CHARACTER_CLASSES)),
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "distinct_triple_share",
    "words_per_line",
    "distinct_line_share",
)

_SLICE_BYTES = 1 << 20
_SHORT_WORD, _LONG_WORD = 2, 20


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. Only the sample's features, not its texts, leave the executors."""

    sample: SampleLimits = SampleLimits(rows=30_000, text_bytes=256 << 20)
    boosting: BoostingParams = BoostingParams()


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> Forest:
    """Train on a bounded sample of the documents labelled 1 (good) or 0 in ``labels``.

    Null keys and labels are ignored, and texts are deduplicated. With no examples every text
    scores 0.5, and with examples of only one class the model always predicts that class.
    """
    features_udf = make_batched_udf(
        docs.sparkSession, _extract_features, "array<double>", _SLICE_BYTES
    )
    valid_labels = binary_labels(labels, key, label)
    sample = draw_training_sample(
        docs, valid_labels, features_udf, config.sample, key, text
    )
    features = from_lists(sample.examples)[0].reshape(-1, len(STATISTICS))
    targets = np.array(sample.classes, np.int64)[sample.labels]
    return fit_forest(features, targets, sample.weights, config.boosting)


def score_quality(
    docs: DataFrame, model: Forest, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is good, and ``predicted``, 0 or 1.

    A score equal to the threshold counts as good. A null text is scored as an empty string, whose
    features are all 0. Duplicate rows are preserved, empty input produces no rows, and existing
    columns with the output names are overwritten. No shuffle is required.
    """
    return with_scores(
        docs, partial(_score_texts, model), threshold, text, _SLICE_BYTES
    )


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of ``STATISTICS`` for each text. Ratios with a zero denominator are 0."""
    points, offsets = code_points(texts)
    n_classes = len(CHARACTER_CLASSES) + 1
    flat_indices = (
        offsets_to_segment_ids(offsets) * n_classes + _char_class_table()[points]
    )
    class_counts = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    n_chars = np.diff(offsets)

    words = DictionaryEncoded.of_parts(pc.ascii_split_whitespace(texts))
    lines = DictionaryEncoded.of_parts(pc.split_pattern(texts, "\n"))
    text_ids = offsets_to_segment_ids(words.offsets)
    word_ids = words.indices
    n_words = np.diff(words.offsets)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[word_ids]
    count_per_text = partial(np.bincount, minlength=len(texts))
    repeats_previous = (word_ids[1:] == word_ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    in_same_text = text_ids[2:] == text_ids[:-2]
    trigram_hashes = (word_ids[:-2] * np.int32(1_000_003) + word_ids[1:-1]) * np.int32(
        998_244_353
    ) + word_ids[2:]

    distinct_words, top_word_counts = _distinct_and_mode_counts(
        text_ids, word_ids, len(texts)
    )
    distinct_trigrams, _ = _distinct_and_mode_counts(
        text_ids[2:][in_same_text], trigram_hashes[in_same_text], len(texts)
    )
    distinct_lines, _ = _distinct_and_mode_counts(
        offsets_to_segment_ids(lines.offsets), lines.indices, len(texts)
    )
    word_stats = [
        count_per_text(text_ids, word_lengths),
        count_per_text(text_ids[word_lengths <= _SHORT_WORD]),
        count_per_text(text_ids[word_lengths >= _LONG_WORD]),
        distinct_words,
        top_word_counts,
        count_per_text(text_ids[1:][repeats_previous]),
    ]
    return np.column_stack(
        [
            n_chars,
            *(counts / np.maximum(n_chars, 1) for counts in class_counts.T),
            n_words,
            *(counts / np.maximum(n_words, 1) for counts in word_stats),
            distinct_trigrams / np.maximum(n_words - 2, 1),
            *(
                counts / np.maximum(np.diff(lines.offsets), 1)
                for counts in (n_words, distinct_lines)
            ),
        ]
    )


def _distinct_and_mode_counts(
    text_ids: np.ndarray, values: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct values and the count of its most frequent value."""
    keys = np.sort(text_ids.astype(np.int64) << 32 | values.view(np.uint32))
    run_offsets = find_run_offsets(keys)
    run_text_ids = keys[run_offsets[:-1]] >> 32
    mode_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(mode_counts, run_text_ids, np.diff(run_offsets))
    return np.bincount(run_text_ids, minlength=n_texts), mode_counts


@cache
def _char_class_table() -> np.ndarray:
    masks = [char_class_mask(pattern) for pattern in CHARACTER_CLASSES.values()]
    return np.max(
        [mask * np.uint8(class_id) for class_id, mask in enumerate(masks, 1)], axis=0
    )


def _extract_features(texts: pa.Array) -> pa.ListArray:
    features = document_statistics(texts)
    return to_lists(features.ravel(), np.arange(len(features) + 1) * len(STATISTICS))


def _score_texts(model: Forest, texts: pa.Array) -> pa.Array:
    return pa.array(model.predict(document_statistics(texts)))
