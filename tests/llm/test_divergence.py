"""Check the base filter rules against SQL and Jensen-Shannon distances against the formula."""

from dataclasses import replace
from math import log2, sqrt

import pytest
from pyspark.sql.functions import avg, col

from tablesync.llm import jobs
from tablesync.llm.divergence import (
    LanguageReference,
    FilterRules,
    apply_rules,
    build_language_references,
)
from tests.comparison import assert_matches_sql
from tests.helpers import assert_rows_equal, make_frame, get_query_plan
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    prose,
    with_conflicting_columns,
)

SCHEMA = f"{DOCS_SCHEMA}, lang string"
BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def jensen_shannon_distance(counts: list[int], reference_probs: list[float]) -> float:
    pairs = [
        (count / sum(counts), prob)
        for count, prob in zip(counts, reference_probs, strict=True)
    ]
    return sqrt(
        sum(x * log2(2 * x / (p + q)) for p, q in pairs for x in (p, q) if x) / 2
    )


@pytest.fixture
def in_language(frame):
    return lambda lang, *texts: frame(
        SCHEMA, [(n, text, lang) for n, text in enumerate(texts)]
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [(n, prose(n, 400, lang), lang) for n in range(10) for lang in ("aa", "bb")]
    return build_language_references(
        make_frame(spark, SCHEMA, [*rows, (0, "too few words", "cc")])
    )


def test_reference_aggregates_character_classes_and_common_words_across_texts(frame):
    rows = [
        (1, "b b a Z1. c", "xx"),
        (2, "b\n#😀", "xx"),
        (3, None, "xx"),
        (4, "unknown", None),
    ]
    [reference] = build_language_references(
        with_conflicting_columns(frame(SCHEMA, rows), "words"), 2, min_words=1
    )
    class_probs = [count / 15 for count in (5, 5, 1, 1, 1, 1, 1)]
    assert reference == LanguageReference(
        "xx", class_probs, ["a", "b"], [1 / 7, 3 / 7, 3 / 7]
    )
    assert reference.far == pytest.approx(
        jensen_shannon_distance([0, 0, 1], reference.shares)
    )


def test_distances_match_jensen_shannon_formula(in_language):
    reference = LanguageReference(
        "xx", [0.2, 0.7, 0.1, 0, 0, 0, 0], ["a", "b"], [0.3, 0.2, 0.5]
    )
    result = apply_rules(in_language("xx", "a a A 7"), [reference]).first()
    assert result.word_distance == pytest.approx(
        jensen_shannon_distance([2, 0, 2], reference.shares)
    )
    class_counts = [3, 2, 1, 1, 0, 0, 0]
    assert result.class_distance == pytest.approx(
        jensen_shannon_distance(class_counts, reference.classes)
    )


@pytest.mark.parametrize("lang", ["aa", "bb", "unheard of", None])
def test_keeps_prose_and_rejects_junk_regardless_of_language_label(
    in_language, references, lang
):
    words = prose(99, 600).split()
    without_common_words = " ".join(word for word in words if len(word) > 5)
    with_numeric_suffixes = " ".join(
        word + str(n * 7919) * (len(word) > 5) for n, word in enumerate(words)
    )
    docs = in_language(
        lang, " ".join(words), without_common_words, with_numeric_suffixes
    )
    result = apply_rules(docs, references)
    assert collect_by_doc_id(result, "base_failed", "kept") == [
        (False, True),
        (False, False),
        (False, False),
    ]
    assert collect_by_doc_id(result, "reference_lang")[0] == "aa"


def test_skips_divergence_checks_for_short_texts(in_language, references):
    docs = in_language("aa", " ".join(map(str, range(60))))
    rules = FilterRules()
    assert collect_by_doc_id(apply_rules(docs, references, rules), "kept") == [True]
    stricter_rules = replace(rules, judged_from_characters=100)
    assert collect_by_doc_id(apply_rules(docs, references, stricter_rules), "kept") == [
        False
    ]


def test_thresholds_are_inclusive_and_base_rules_apply_without_references(in_language):
    def make_text(n_unique: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_unique)), *["x"] * n_repeated])

    docs = in_language(
        "aa", make_text(50, 0), make_text(49, 0), make_text(25, 25), make_text(25, 26)
    )
    assert collect_by_doc_id(apply_rules(docs, []), "kept") == [
        True,
        False,
        True,
        False,
    ]


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(
    frame, references
):
    conflicting_names = ["words", "original", "outcome", "nearest", "KEPT"]
    docs = with_conflicting_columns(
        frame(SCHEMA, [(None, None, None)] * 2), *conflicting_names
    )
    null_text_result = (0, 0, 0, 0, 0, True, False, None, None, None)
    assert_rows_equal(
        apply_rules(docs, references),
        [(None, None, None, *["mine"] * 6, *null_text_result)] * 2,
    )
    assert build_language_references(docs.limit(0)) == []
    assert_rows_equal(apply_rules(docs.limit(0), references), [])


def test_base_counts_match_sql_for_edge_case_and_long_texts(
    spark, in_language, tmp_path
):
    multiline_text = "a b\n\n \na b\na b \n\r\n\r\nx\r\nx\r\na b"
    repetitive_texts = ["a a a", "a a a a", "a b c d a b c e b c d"]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        multiline_text,
        "<#>|&",
        prose(1, 20_000),
    ]
    in_language("aa", *texts).write.parquet(f"{tmp_path}/documents.parquet")
    verdicts = jobs.rule_verdicts(spark, str(tmp_path))
    assert_matches_sql(
        verdicts.select(BASE_COLUMNS), jobs.BASE_RULES_SQL, str(tmp_path)
    )


def test_runtime_is_not_quadratic_in_text_length(in_language, references):
    text = "\n".join(prose(n % 20_000, 8) for n in range(40_000))
    result = apply_rules(in_language("aa", text).repartition(1), references).first()
    assert (result.n_words, result.n_dup_lines, result.n_repeat_words) == (
        320_000,
        20_000,
        320_000,
    )


def test_job_matches_sql_keeps_high_quality_documents_and_uses_no_python_udfs(
    spark, sample_dir
):
    verdicts = jobs.rule_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts.select(BASE_COLUMNS), jobs.BASE_RULES_SQL, sample_dir)
    assert not any(
        keyword in get_query_plan(verdicts)
        for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
    labels = jobs.read(spark, sample_dir, "labels")
    labelled_verdicts = verdicts.where("NOT base_failed").join(labels, "doc_id")
    retention_by_quality = dict(
        labelled_verdicts.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_by_quality[1] > 0.98 and retention_by_quality[0] < 0.5
