"""Character lookup tables and vectorized hashing of character n-grams."""

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tablesync.llm.segments import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    to_lists,
)

BLANK = ord(" ")

# Odd multipliers that mix the bits of a hash.
_STEP = np.uint32(0x9E3779B1)
_FINISH = np.uint32(0x85EBCA6B)


def char_class_mask(pattern: str) -> np.ndarray:
    """Return a boolean mask over all code points for a character class such as ``\\p{L}``."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    mask = np.zeros(len(points), bool)
    for match in regex.finditer(
        f"{pattern}+", points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        mask[match.start() : match.end()] = True
    return mask


def code_points(texts: pa.Array, margin: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Return flat code points and offsets, with each text padded by ``margin`` on both sides."""
    padded = pc.binary_join_element_wise(margin, texts.cast(pa.string()), margin, "")
    concatenated = pc.binary_join(to_lists(padded, [0, len(padded)]), "")[0].as_py()
    points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(padded).to_numpy())


def normalized_code_points(
    texts: pa.Array, keep_pattern: str
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``code_points``, but lowercase and collapse runs outside ``keep_pattern`` to a space.

    Every text begins and ends with a space, so n-grams capture word boundaries.
    """
    points, offsets = code_points(texts, margin=" ")
    points = _normalization_table(keep_pattern)[points]
    keep_mask = points != BLANK
    keep_mask[1:] |= points[:-1] != BLANK
    keep_mask[offsets[:-1]] = True
    return points[keep_mask], lengths_to_offsets(
        segment_sums(keep_mask.astype(np.int32), offsets)
    )


def iter_normalized_chunks(
    text: str, keep_pattern: str, chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield one text's ``normalized_code_points``, reading ``chunk_size`` characters at a time."""
    padded, prev_is_space = f" {text} ", False
    for start in range(0, len(padded), chunk_size):
        points = _normalization_table(keep_pattern)[
            code_points(pa.array([padded[start : start + chunk_size]]))[0]
        ]
        is_space = points == BLANK
        yield points[~(is_space & np.append(prev_is_space, is_space[:-1]))]
        prev_is_space = is_space[-1]


def ngram_buckets(
    points: np.ndarray, offsets: np.ndarray, sizes: range, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield every n-gram's text index and ``bits``-bit hash bucket."""
    text_ids = offsets_to_segment_ids(offsets)
    state = np.ones(len(points), np.uint32)
    for size in range(1, min(sizes.stop, len(points) + 1)):
        state = _mix_hash(state[: len(points) - size + 1], points[size - 1 :])
        if size in sizes:
            in_same_text = text_ids[: len(state)] == text_ids[size - 1 :]
            yield text_ids[: len(state)][in_same_text], _hash_to_bucket(
                state[in_same_text], bits
            )


def hash_texts(points: np.ndarray, offsets: np.ndarray, bits: int) -> np.ndarray:
    """Return one ``bits``-bit hash per text."""
    positions = np.arange(len(points)) - np.repeat(offsets[:-1], np.diff(offsets))
    char_hashes = _mix_hash(_mix_hash(positions.astype(np.uint32), _FINISH), points)
    return _hash_to_bucket(segment_sums(char_hashes, offsets), bits)


def _mix_hash(state: np.ndarray, points: np.ndarray) -> np.ndarray:
    state = (state ^ points) * _STEP
    return state ^ state >> np.uint32(15)


def _hash_to_bucket(state: np.ndarray, bits: int) -> np.ndarray:
    return state * _FINISH >> np.uint32(32 - bits)


@cache
def _normalization_table(keep_pattern: str) -> np.ndarray:
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for point in np.flatnonzero(char_class_mask(r"[\p{Lu}\p{Lt}]")):
        points[point] = ord(chr(point).lower()[0])
    return np.where(char_class_mask(keep_pattern), points, np.uint32(BLANK))
