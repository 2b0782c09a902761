"""Test the pipeline stages, from raw documents to batches, on sample data and edge cases."""

import pytest
from pyspark.sql.functions import desc

import corpus_pipeline
from tablesync.llm import jobs
from tests.helpers import assert_rows_equal, values
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FIRST_INJECTED_ID = 10**6


def test_drops_injected_documents_and_packs_clean_ones(
    spark, frame, sample_dir, tmp_path
):
    docs, labels = (
        jobs.read(spark, sample_dir, name) for name in ("documents", "labels")
    )
    clean_docs = docs.join(
        labels.where("quality = 1 AND toxic = 0"), "doc_id", "left_semi"
    )
    base_rows = (
        clean_docs.where("lang = 'en'").orderBy(desc("n_chars")).limit(3).collect()
    )
    # Synthetic cases: toxic text, low-quality text, an exact duplicate and a near duplicate.
    texts = [
        base_rows[0].text[:900] + " stupid worthless idiot trash",
        base_rows[1].text.replace(" ", "### "),
        base_rows[2].text,
        base_rows[2].text + " the end",
    ]
    texts_with_ids = enumerate(texts, FIRST_INJECTED_ID)
    injected_docs = frame(
        SCHEMA, [(doc_id, text, "en", None, None) for doc_id, text in texts_with_ids]
    )
    docs.union(injected_docs).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    packed_ids = set(values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id"))
    assert max(packed_ids) < FIRST_INJECTED_ID
    canonical_docs = jobs.near_duplicates(spark, sample_dir).where(
        "doc_id = component_id"
    )
    expected_ids = set(
        values(clean_docs.join(canonical_docs, "doc_id", "left_semi"), "doc_id")
    )
    assert len(expected_ids & packed_ids) >= 0.97 * len(expected_ids)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, frame, sample_dir, name, stage
):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000)]
    rows = [(n or None, text, None, None, None) for n, text in enumerate(texts)]
    docs = frame(SCHEMA, rows * 2).coalesce(2)
    docs = with_conflicting_columns(docs, "score", "predicted", "document", "n_tokens")
    result = stage(spark, docs, sample_dir)
    if name == "packing":
        assert result.where("token_start = 0").count() == 2 * len(rows)
    else:
        output_rows = result.collect()
        assert result.dtypes == docs.dtypes and set(output_rows) <= set(docs.collect())
        assert len(output_rows) == len(set(output_rows)) * (
            1 if name == "simhash_near_dedup" else 2
        )
    assert_rows_equal(stage(spark, docs.limit(0), sample_dir), [])
