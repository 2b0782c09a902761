"""BPE encoding and decoding using batched merge rounds.

Each task flattens the symbols of the distinct words in a batch of texts into one array. Each round
merges the lowest-ranked pair in every word and refreshes only the ranks of pairs adjacent to a
merge, using binary search on the sorted pair keys. No shuffle is required.

A word needs one round per merge rule it uses, so words are first split at byte boundaries that no
merge can cross. This yields the same tokens and avoids thousands of passes over very long words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tablesync.functions.columns import quoted_col
from tablesync.llm.execution import make_batched_udf, sanitize_text, expand_struct
from tablesync.llm.pretokens import flat_bytes
from tablesync.llm.segments import lengths_to_offsets, find_run_offsets, to_lists
from tablesync.llm.vocabulary import Vocabulary

_NO_MERGE = np.iinfo(np.int32).max


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add a ``token_ids`` column matching the ``tokenizers`` library's encoding of each text.

    No BOS or EOS token is added, and there is no truncation or padding. Special token strings in
    the text are encoded as those tokens. Null and empty texts yield no IDs. Rows are encoded
    independently, so duplicates are preserved and empty input yields empty output. Ties between
    pairs in a word merge leftmost first. An existing ``token_ids`` column is replaced.
    """
    encode_udf = make_batched_udf(
        docs.sparkSession, partial(encode_texts, vocabulary), "array<int>"
    )
    return expand_struct(
        docs, struct(encode_udf(sanitize_text(text)).alias("token_ids"))
    )


def decode(
    rows: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column matching the ``tokenizers`` library's decoding of each ID list.

    Special tokens are included in the output. Null and unknown IDs are skipped, a null or empty
    list yields an empty string, and invalid UTF-8 is replaced with U+FFFD. Rows and other columns
    are handled as in ``encode``.
    """
    decode_udf = make_batched_udf(
        rows.sparkSession, partial(decode_ids, vocabulary), "string"
    )
    return expand_struct(rows, struct(decode_udf(quoted_col(ids)).alias("decoded")))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in one UDF, equivalent to ``encode`` then ``decode``."""
    schema = "struct<token_ids: array<int>, decoded: string>"
    round_trip_udf = make_batched_udf(
        docs.sparkSession, partial(_encode_and_decode, vocabulary), schema
    )
    return expand_struct(docs, round_trip_udf(sanitize_text(text)))


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    pretokens = vocabulary.splitter.split(texts)
    encoded = encode_words(vocabulary, pretokens.distinct).take(pretokens.indices)
    return to_lists(encoded.values, encoded.offsets.to_numpy()[pretokens.offsets])


def decode_ids(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.StringArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.spellings.take(
        pa.array(ids, mask=(ids < 0) | (ids >= vocabulary.size))
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    if tokens.null_count:
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    joined = pc.binary_join(to_lists(tokens.drop_null(), offsets), vocabulary.separator)
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def encode_words(vocabulary: Vocabulary, words: pa.BinaryArray) -> pa.ListArray:
    """Return the token IDs for each pre-token."""
    symbols, segment_ids, word_offsets = _initial_symbols(vocabulary, words)
    ranks = _get_merge_ranks(vocabulary, symbols, segment_ids, np.arange(len(symbols)))
    finished = [(symbols[:0], segment_ids[:0])]
    while len(symbols):
        offsets = find_run_offsets(segment_ids)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
        )
        active = min_ranks != _NO_MERGE
        finished.append((symbols[~active], segment_ids[~active]))

        positions = _without_overlaps(np.flatnonzero(active & (ranks == min_ranks)))
        symbols[positions] = vocabulary.merged_ids[ranks[positions]]
        ranks[positions] = ranks[positions - 1] = -1
        active[positions + 1] = False
        symbols = symbols[active]
        segment_ids = segment_ids[active]
        ranks = ranks[active]
        stale_positions = np.flatnonzero(ranks < 0)
        ranks[stale_positions] = _get_merge_ranks(
            vocabulary, symbols, segment_ids, stale_positions
        )

    symbols, segment_ids = map(np.concatenate, zip(*finished))
    segment_offsets = lengths_to_offsets(
        np.bincount(segment_ids, minlength=word_offsets[-1])
    )
    return to_lists(
        symbols[np.argsort(segment_ids, kind="stable")], segment_offsets[word_offsets]
    )


def _initial_symbols(
    vocabulary: Vocabulary, words: pa.BinaryArray
) -> tuple[np.ndarray, ...]:
    """Return the initial symbols, their segment IDs, and each word's offset into the segments.

    Each byte becomes one symbol, except for special tokens, which each become a single symbol.
    """
    data, offsets = flat_bytes(words)
    is_segment_end = np.ones(len(data), bool)
    is_segment_end[:-1] = ~vocabulary.joinable[data[:-1], data[1:]]
    is_segment_end[offsets[1:] - 1] = True
    segment_ids = lengths_to_offsets(is_segment_end).astype(np.int32)

    symbols = vocabulary.byte_ids[data]
    last_positions = offsets[1:] - 1
    symbols[last_positions] = vocabulary.last_byte_ids[data[last_positions]]
    is_special = pc.is_in(words, pa.array(list(vocabulary.special_ids), pa.binary()))
    for word_index in np.flatnonzero(is_special):
        symbols[offsets[word_index] : offsets[word_index + 1]] = -1
        symbols[offsets[word_index]] = vocabulary.special_ids[words[word_index].as_py()]
    return symbols[symbols >= 0], segment_ids[:-1][symbols >= 0], segment_ids[offsets]


def _get_merge_ranks(
    vocabulary: Vocabulary,
    symbols: np.ndarray,
    segment_ids: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Return the merge rank of the pair starting at each position."""
    next_pos = np.minimum(positions + 1, len(symbols) - 1)
    pairs = np.flatnonzero(
        (next_pos > positions) & (segment_ids[next_pos] == segment_ids[positions])
    )
    keys = (
        symbols[positions[pairs]].astype(np.int64) * vocabulary.size
        + symbols[next_pos[pairs]]
    )
    key_indices = np.searchsorted(vocabulary.pair_keys, keys)
    has_merge = key_indices < len(vocabulary.pair_keys)
    has_merge[has_merge] = (
        vocabulary.pair_keys[key_indices[has_merge]] == keys[has_merge]
    )
    ranks = np.full(len(positions), _NO_MERGE, np.int32)
    ranks[pairs[has_merge]] = vocabulary.pair_ranks[key_indices[has_merge]]
    return ranks


def _without_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping merges, as in "aaaa", keeping every other position from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _encode_and_decode(vocabulary: Vocabulary, texts: pa.Array) -> pa.StructArray:
    ids = encode_texts(vocabulary, texts)
    return pa.StructArray.from_arrays(
        [ids, decode_ids(vocabulary, ids)], ["token_ids", "decoded"]
    )
