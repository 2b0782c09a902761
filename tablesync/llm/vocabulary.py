"""Load a byte-level BPE tokenizer file into lookup arrays."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tablesync.errors import TableSyncError
from tablesync.llm.pretokens import PreTokenizer, character_classes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The two supported preprocessing pipelines, as they are serialized in tokenizer files.
_SPACE_PRESERVING_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_SPACE_DROPPING_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_SPECIAL_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class UnsupportedTokenizerError(TableSyncError):
    """Raised when a tokenizer file uses a feature that this encoder would handle incorrectly."""


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer stored as arrays. Its size depends on the tokenizer file, not the corpus."""

    splitter: PreTokenizer
    byte_ids: np.ndarray  # token ID of each byte inside a word
    last_byte_ids: np.ndarray  # token ID of each byte at the end of a word
    pair_keys: np.ndarray  # left * size + right for every merge, sorted
    pair_ranks: np.ndarray  # merge rank of each entry in pair_keys
    merged_ids: np.ndarray  # token ID produced by each merge, indexed by rank
    joinable: np.ndarray  # [left, right] is True if any merge joins these two bytes
    special_ids: dict[bytes, int]
    spellings: pa.BinaryArray  # decoded bytes of each token ID
    separator: bytes  # inserted between tokens when decoding

    @property
    def size(self) -> int:
        return len(self.spellings)

    @staticmethod
    def load(name: str, directory: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file.

        A relative ``name`` is resolved against ``directory`` or $TOKENIZER_DIR. Only the driver
        needs access to the file.
        """
        path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        return _parse_vocabulary(path.read_text(encoding="utf-8"))


@lru_cache(maxsize=4)
def _parse_vocabulary(content: str) -> Vocabulary:
    tokenizer = Tokenizer.from_str(content)
    config = json.loads(tokenizer.to_str())
    _check_supported(config)
    ids = tokenizer.get_vocab()
    model = config["model"]
    size = max(ids.values()) + 1
    merges = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], np.int64
    )
    left, right, merged = merges.reshape(-1, 3).T
    _check_merge_order(left, right, merged, size)
    keys = left * size + right
    ranks = np.argsort(keys).astype(np.int32)

    alphabet = _byte_alphabet()
    word_suffix = model["end_of_word_suffix"] or ""
    if any(char not in ids or char + word_suffix not in ids for char in alphabet):
        raise UnsupportedTokenizerError("not every byte has a token")
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len
    )
    special_regex = "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
    return Vocabulary(
        PreTokenizer(
            character_classes(), re.compile(f"({special_regex})"), tokenizer.normalizer
        ),
        byte_ids=np.array([ids[char] for char in alphabet], np.int32),
        last_byte_ids=np.array(
            [ids[char + word_suffix] for char in alphabet], np.int32
        ),
        pair_keys=keys[ranks],
        pair_ranks=ranks,
        merged_ids=merged.astype(np.int32),
        joinable=_build_mergeable_byte_matrix(model["merges"]),
        special_ids={token.encode(): ids[token] for token in special_tokens},
        spellings=_build_decode_table(
            ids, size, as_bytes=config["decoder"] is not None
        ),
        separator=b"" if config["decoder"] else b" ",
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or any(model[option] for option in _MODEL_OPTIONS):
        raise UnsupportedTokenizerError("only plain BPE models are supported")
    steps = _flatten_steps(config["normalizer"]) + _flatten_steps(
        config["pre_tokenizer"]
    )
    if steps not in (_SPACE_PRESERVING_STEPS, _SPACE_DROPPING_STEPS):
        raise UnsupportedTokenizerError(f"texts cannot be prepared by {steps}")
    if decoder and decoder["type"] != "ByteLevel":
        raise UnsupportedTokenizerError(
            f"the decoder {decoder['type']} is not supported"
        )
    for token in config["added_tokens"]:
        if not token["special"] or any(token[option] for option in _SPECIAL_OPTIONS):
            raise UnsupportedTokenizerError(
                f"the added token {token['content']} is not a plain special"
            )


def _flatten_steps(component: dict | None) -> list[dict]:
    if component is None:
        return []
    if component["type"] == "Sequence":
        children = component.get("normalizers") or component.get("pretokenizers") or []
        return [step for child in children for step in _flatten_steps(child)]
    return [
        {name: value for name, value in component.items() if name != "trim_offsets"}
    ]


def _check_merge_order(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray, size: int
) -> None:
    """Check that no merge uses a token produced by a later merge.

    Merging all occurrences of a pair in one pass is only correct under this condition.
    """
    ranks = np.arange(len(merged))
    producer_ranks = np.full(size, -1)
    np.maximum.at(producer_ranks, merged, ranks)
    if (np.maximum(producer_ranks[left], producer_ranks[right]) > ranks).any():
        raise UnsupportedTokenizerError("a merge uses a token that a later merge makes")


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _build_mergeable_byte_matrix(merges: list[list[str]]) -> np.ndarray:
    boundary_pairs = {left[-1] + right[0] for left, right in merges}
    alphabet = _byte_alphabet()
    return np.array(
        [[left + right in boundary_pairs for right in alphabet] for left in alphabet]
    )


def _build_decode_table(
    ids: dict[str, int], size: int, as_bytes: bool
) -> pa.BinaryArray:
    char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
    decoded = [None] * size
    for token, token_id in ids.items():
        in_alphabet = as_bytes and char_to_byte.keys() >= set(token)
        decoded[token_id] = (
            bytes(map(char_to_byte.get, token)) if in_alphabet else token.encode()
        )
    return pa.array(decoded, pa.binary())
