"""Ragged array utilities: variable-length segments stored as a flat array plus offsets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment; empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=values.dtype)
    return sums


def gather_segments(
    offsets: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element indices of the selected segments, and their new offsets."""
    lengths = offsets[segment_ids + 1] - offsets[segment_ids]
    new_offsets = lengths_to_offsets(lengths)
    return (
        np.repeat(offsets[segment_ids] - new_offsets[:-1], lengths)
        + np.arange(new_offsets[-1]),
        new_offsets,
    )


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of numeric lists, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


@dataclass(frozen=True)
class DictionaryEncoded:
    """Dictionary-encoded tokens: text ``i`` is ``distinct[indices[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> DictionaryEncoded:
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def of_parts(cls, lists: pa.ListArray) -> DictionaryEncoded:
        """Dictionary-encode lists of strings, dropping empty strings."""
        tokens = lists.flatten()
        offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        n_dropped_before = np.searchsorted(np.flatnonzero(~non_empty), offsets)
        return cls.of(tokens.filter(non_empty), offsets - n_dropped_before)


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    SCHEMA: ClassVar[str] = "struct<columns: array<int>, values: array<float>>"

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> SparseRows:
        columns, offsets = from_lists(rows.field("columns"))
        return cls(offsets, columns, from_lists(rows.field("values"))[0])

    def to_arrow(self) -> pa.StructArray:
        lists = [
            to_lists(self.columns, self.offsets),
            to_lists(self.values, self.offsets),
        ]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    def take(self, row_indices: np.ndarray) -> SparseRows:
        entry_indices, offsets = gather_segments(self.offsets, row_indices)
        return SparseRows(
            offsets, self.columns[entry_indices], self.values[entry_indices]
        )

    def where(self, mask: np.ndarray) -> SparseRows:
        """Keep the entries selected by ``mask``, preserving the number of rows."""
        entry_indices = np.flatnonzero(mask)
        offsets = np.searchsorted(entry_indices, self.offsets)
        return SparseRows(
            offsets, self.columns[entry_indices], self.values[entry_indices]
        )

    def dense(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the columns in use and a dense matrix of just those, summing duplicate entries."""
        used_columns, column_indices = np.unique(self.columns, return_inverse=True)
        shape = (len(self.offsets) - 1, len(used_columns))
        flat_indices = (
            offsets_to_segment_ids(self.offsets) * np.int64(len(used_columns))
            + column_indices
        )
        return used_columns, np.bincount(
            flat_indices, self.values, shape[0] * shape[1]
        ).reshape(shape)
