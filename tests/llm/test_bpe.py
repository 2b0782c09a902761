"""Tests for BPE encoding, decoding and token counting, with ``tokenizers`` as the reference."""

import hashlib
import json
import os
import random
import string
import sys
from functools import cache
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablesync.llm import bpe, jobs, token_counts
from tablesync.llm.bpe import decode, decode_ids, encode, encode_texts, round_trip
from tablesync.llm.token_counts import (
    TokenCountTable,
    TokenCounter,
    count_tokens,
    build_token_count_table,
)
from tablesync.llm.vocabulary import UnsupportedTokenizerError, Vocabulary
from tests.helpers import assert_rows_equal, get_query_plan
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    prose,
    with_conflicting_columns,
)

TOKENIZER_NAMES = [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER]
parametrize_tokenizers = pytest.mark.parametrize("name", TOKENIZER_NAMES)

EDGE_CASE_FRAGMENTS = [
    *"ab 'stredvml\n\t\x1c\x85\xa0　.!12٣éΣİ中😀́",
    "'ll",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join), min_size=1
)

vocabulary = cache(Vocabulary.load)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


def expected_ids(name: str, texts: list) -> list[list[int]]:
    encodings = library(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def expected_texts(name: str, ids: list[list[int]]) -> list[str]:
    return library(name).decode_batch(ids, skip_special_tokens=False)


@parametrize_tokenizers
@settings(deadline=None, max_examples=300)
@given(texts=edge_case_texts | st.lists(st.text(), min_size=1))
def test_encode_and_decode_match_reference(name, texts):
    ids = encode_texts(vocabulary(name), pa.array(texts))
    assert ids.to_pylist() == expected_ids(name, texts)
    assert decode_ids(vocabulary(name), ids).to_pylist() == expected_texts(
        name, ids.to_pylist()
    )


@parametrize_tokenizers
def test_unicode_splitting_and_lowercasing_match_reference(name):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 61),
    ]
    texts = [
        "a".join(map(chr, code_points[start : start + 32]))
        for start in range(0, len(code_points), 32)
    ]
    assert encode_texts(vocabulary(name), pa.array(texts)).to_pylist() == expected_ids(
        name, texts
    )


@parametrize_tokenizers
def test_encodes_edge_case_and_long_texts_without_truncation(spark, name):
    long_word = "".join(random.Random(1).choices(string.ascii_lowercase, k=20_000))
    texts = [*EDGE_CASE_TEXTS, long_word, prose(1, words=200_000)]
    ids = expected_ids(name, texts)
    round_trip_df = round_trip(make_documents(spark, texts), vocabulary(name))
    assert collect_by_doc_id(round_trip_df, "token_ids", "decoded") == list(
        zip(ids, expected_texts(name, ids))
    )
    counts_df = count_tokens(make_documents(spark, texts), vocabulary(name))
    expected_counts = [
        (len((text or "").encode()), len(token_ids))
        for text, token_ids in zip(texts, ids)
    ]
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens") == expected_counts


@parametrize_tokenizers
def test_long_word_needs_far_fewer_merge_rounds_than_distinct_tokens(name):
    word = "".join(random.Random(2).choices(string.ascii_lowercase, k=200_000))
    with patch.object(
        bpe, "_without_overlaps", wraps=bpe._without_overlaps
    ) as merge_round:
        ids = encode_texts(vocabulary(name), pa.array([word])).to_pylist()
    assert ids == expected_ids(name, [word])
    assert 10 * merge_round.call_count < len(set(ids[0]))


def test_byte_level_round_trip_is_lossless_and_avoids_shuffle(spark):
    vocab = vocabulary(jobs.BYTE_TOKENIZER)
    decoded_df = decode(encode(make_documents(spark, EDGE_CASE_TEXTS), vocab), vocab)
    assert collect_by_doc_id(decoded_df, "decoded") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert "Exchange" not in get_query_plan(decoded_df)


def test_decode_handles_nulls_unknown_ids_and_partial_characters(frame):
    partial_char_ids = expected_ids(jobs.BYTE_TOKENIZER, ["😀"])[0][:1]
    id_lists = [None, [], [64, None, -1, 10**7, 65], partial_char_ids]
    df = frame("doc_id int, token_ids array<bigint>", enumerate(id_lists)).coalesce(1)
    assert collect_by_doc_id(
        decode(df, vocabulary(jobs.BYTE_TOKENIZER)), "decoded"
    ) == ["", "", "ab", "�"]


@pytest.mark.parametrize(
    ("operator", "added"),
    [
        (round_trip, {"token_ids": [64], "decoded": "a"}),
        (count_tokens, {"n_bytes": 1, "n_tokens": 1}),
    ],
)
def test_handles_duplicate_rows_null_ids_column_conflicts_and_empty_input(
    frame, operator, added
):
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, [(None, "a")] * 2), "record", *map(str.upper, added)
    )
    result_df = operator(docs_df, vocabulary(jobs.BYTE_TOKENIZER))
    assert result_df.columns == ["doc_id", "text", "record", "a.b", "a.b", *added]
    assert (
        list(map(tuple, result_df.collect()))
        == [(None, "a", *["mine"] * 3, *added.values())] * 2
    )
    assert_rows_equal(operator(docs_df.limit(0), vocabulary(jobs.BYTE_TOKENIZER)), [])


def test_invalid_utf8_becomes_replacement_character(spark):
    # Synthetic input: the text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 0 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert collect_by_doc_id(
        round_trip(docs_df, vocabulary(jobs.BYTE_TOKENIZER)), "decoded"
    ) == ["a�"]


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config.update(normalizer={"type": "NFKC"}),
        lambda config: config["pre_tokenizer"].update(add_prefix_space=True),
        lambda config: config["added_tokens"][0].update(lstrip=True),
        lambda config: config["model"]["merges"].reverse(),
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    config = json.loads(library(jobs.BYTE_TOKENIZER).to_str())
    change(config)
    Path(tmp_path, "other.json").write_text(json.dumps(config))
    with pytest.raises(UnsupportedTokenizerError):
        Vocabulary.load("other.json", str(tmp_path))


@given(
    st.sets(st.binary(min_size=1, max_size=18)),
    st.sets(st.binary(min_size=1, max_size=18)),
)
def test_count_table_matches_only_stored_short_words(stored_words, other_words):
    words = sorted(stored_words)
    table = TokenCountTable.of(
        pa.array(words, pa.binary()), np.array([len(word) for word in words])
    )
    lookup_words = sorted(
        stored_words | other_words | {word + b"\0" for word in stored_words}
    )
    expected = [
        len(word) * (word in stored_words and len(word) <= 15) for word in lookup_words
    ]
    assert table.look_up(pa.array(lookup_words, pa.binary())).tolist() == expected


@pytest.mark.parametrize("merged_at_once", [2, 1000], ids=["in a tree", "collected"])
def test_count_table_keeps_most_frequent_words_across_partitions(
    spark, monkeypatch, merged_at_once
):
    monkeypatch.setattr(token_counts, "MERGED_AT_ONCE", merged_at_once)
    texts = [
        f" zqzq zqzq kxkx kxkx own{letter * 3}" for letter in string.ascii_lowercase
    ]
    docs_df = make_documents(spark, texts).repartition(5)
    vocab = vocabulary(jobs.BYTE_TOKENIZER)
    table = build_token_count_table(docs_df, vocab, entries=2)
    assert table.look_up(pa.array([b" zqzq", b" kxkx", b" ownaaa"])).tolist() == [
        4,
        4,
        0,
    ]
    assert "Exchange" not in get_query_plan(
        count_tokens(make_documents(spark, texts), vocab, table=table)
    )


def test_counts_remain_exact_on_cache_overflow(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE_ENTRIES", 50)
    empty_table = TokenCountTable.of(pa.array([], pa.binary()), np.array([]))
    counter = TokenCounter(vocabulary(jobs.BYTE_TOKENIZER), empty_table)
    for texts in (
        [prose(seed % 3, word_count)] for seed in range(6) for word_count in (20, 200)
    ):
        [ids] = expected_ids(jobs.BYTE_TOKENIZER, texts)
        assert counter(pa.array(texts)).field("n_tokens").to_pylist() == [len(ids)]
        assert 0 < len(counter.cache) <= 50


def test_jobs_match_reference_on_sample_data(spark, sample_dir):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = collect_by_doc_id(jobs.read(spark, sample_dir, "documents"), "text")
    ids = expected_ids(jobs.WORD_TOKENIZER, texts)
    assert collect_by_doc_id(
        jobs.encoding_digests(spark, sample_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == [
        (len(token_ids), hash_text(" ".join(map(str, token_ids))), hash_text(decoded))
        for token_ids, decoded in zip(ids, expected_texts(jobs.WORD_TOKENIZER, ids))
    ]
    expected_counts = [
        (len(token_ids), len(token_ids) > 512)
        for token_ids in expected_ids(jobs.BYTE_TOKENIZER, texts)
    ]
    assert (
        collect_by_doc_id(
            jobs.document_token_counts(spark, sample_dir), "n_tokens", "over_limit"
        )
        == expected_counts
    )
