"""Split texts into pre-tokens: the words, numbers and symbols within which BPE merges apply.

Both supported split patterns depend only on the classes of adjacent characters, so the boundaries
for a whole batch of texts are found with vectorized operations instead of one regex match per word.
"""

import re
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers, pre_tokenizers

from tablesync.llm.segments import DictionaryEncoded, lengths_to_offsets

OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Text without these characters is already in NFC, and Python lowercases it character by character.
_NON_LATIN = re.compile(r"[^\x00-\u02ff\u2010-\u2027]")
_SURROGATES = slice(0xD800, 0xE000)


@dataclass(frozen=True)
class PreTokenizer:
    """The pre-tokenization rules of a tokenizer.

    Without a ``normalizer``, whitespace is kept and a space attaches to the following word. With
    one, texts are NFC-normalized and lowercased, whitespace is dropped and digits are split
    individually. A ``special`` token is always preserved verbatim as a single pre-token.
    """

    classes: np.ndarray
    special: re.Pattern
    normalizer: normalizers.Normalizer | None

    def split(self, texts: pa.Array) -> DictionaryEncoded:
        parts, special_indices, part_counts = [], [], []
        for text in texts.to_pylist():
            first, *rest = self.special.split(text)
            parts.append(self._normalized(first))
            for special_token, plain_text in zip(rest[::2], rest[1::2]):
                special_indices.append(len(parts))
                parts += [special_token.encode(), self._normalized(plain_text)]
            part_counts.append(1 + len(rest))
        part_offsets = lengths_to_offsets([len(part) for part in parts])
        data = np.frombuffer(b"".join(parts), np.uint8)
        classes = self._byte_classes(data)
        is_start = self._starts(data, classes, part_offsets)
        for part in special_indices:
            is_start[part_offsets[part] + 1 : part_offsets[part + 1]] = False

        token_offsets = np.flatnonzero(is_start).astype(np.int32)
        buffers = [None, pa.py_buffer(token_offsets), pa.py_buffer(data)]
        pretokens = pa.Array.from_buffers(pa.binary(), len(token_offsets) - 1, buffers)
        token_offsets = token_offsets[:-1]
        if self.normalizer:
            keep_mask = classes[token_offsets] != SPACE
            pretokens = pretokens.filter(keep_mask)
            token_offsets = token_offsets[keep_mask]
        return DictionaryEncoded.of(
            pretokens,
            np.searchsorted(
                token_offsets, part_offsets[lengths_to_offsets(part_counts)]
            ),
        )

    def _normalized(self, text: str) -> bytes:
        if self.normalizer is None:
            return text.encode()
        if _NON_LATIN.search(text):
            return self.normalizer.normalize_str(text).encode()
        return text.lower().encode()

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Map each UTF-8 byte to the class of the character it belongs to."""
        classes = self.classes[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        classes[non_ascii] = self.classes[points][
            np.cumsum(~_is_continuation_byte(data[non_ascii])) - 1
        ]
        return classes

    def _starts(
        self, data: np.ndarray, classes: np.ndarray, part_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask marking the first byte of every pre-token and the end of the data."""
        is_part_boundary = np.zeros(len(data) + 1, bool)
        is_part_boundary[part_offsets] = True
        is_start = is_part_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        if self.normalizer:
            is_start[:-1] |= (classes == NUMBER) & ~_is_continuation_byte(data)
        else:
            # Split off the last whitespace character before a word; if it is " ", it joins the word.
            last_spaces = np.flatnonzero(
                (classes == SPACE) & is_start[1:] & ~is_part_boundary[1:]
            )
            is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
            while (is_continuation := _is_continuation_byte(data[last_spaces])).any():
                last_spaces -= is_continuation
            is_start[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_part_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start


def flat_bytes(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all words as a flat array, along with the word offsets."""
    if not len(words):
        return np.empty(0, np.uint8), lengths_to_offsets([])
    _, offset_buffer, data_buffer = words.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[words.offset :][: len(words) + 1]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@cache
def character_classes() -> np.ndarray:
    """Classify every code point with the regex engine of ``tokenizers``.

    Python may use a different Unicode version, and would then split newer letters differently.
    """
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    points[_SURROGATES] = 0
    classes = np.full(len(points), OTHER, np.uint8)
    for plane, plane_classes in zip(
        points.reshape(-1, 1 << 16), classes.reshape(-1, 1 << 16)
    ):
        characters = plane.tobytes().decode("utf-32-le")
        for char_class, pattern in (
            (LETTER, r"\p{L}+"),
            (NUMBER, r"\p{N}+"),
            (SPACE, r"\s+"),
        ):
            splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
            for _, (start, stop) in splitter.pre_tokenize_str(characters):
                plane_classes[start:stop] = char_class
    return classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80
