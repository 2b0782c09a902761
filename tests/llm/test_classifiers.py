"""Language, toxicity and quality classifiers: held-out accuracy, training data and edge cases."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, upper, when

from tablesync.llm import jobs
from tablesync.llm.boosting import BoostingParams, fit_forest
from tablesync.llm.classifiers import log_softmax, sigmoid
from tablesync.llm.language import (
    LanguageTrainingConfig,
    fit_temperature,
    identify_language,
    inverse_document_frequencies,
    term_counts,
    term_counts,
    chunked_term_counts,
    train_language_model,
)
from tablesync.llm.quality import (
    STATISTICS,
    document_statistics,
    score_quality,
    train_quality_model,
)
from tablesync.llm.sampling import SampleLimits, draw_training_sample
from tablesync.llm.toxicity import score_toxicity, train_toxicity_model
from tests.helpers import assert_rows_equal, make_frame, get_query_plan
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    make_documents,
    prose,
    with_conflicting_columns,
)

LANGUAGES = list(SYLLABLES)

# These insults are made up for the tests.
INSULTS = ["grumblewort", "snivelpox", "blathergunk"]


def insulting(seed: int, insults: list[str] = INSULTS) -> str:
    return f"{prose(seed)} {' '.join(random.Random(seed).choices(insults, k=3))}"


def junk(seed: int) -> str:
    words = prose(seed).split()
    return "$$$ ".join(words) if seed % 2 else " ".join(words[:6] * 20)


def make_labelled_documents(
    spark, make_positive, make_negative, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return 180 documents (every third one positive) and their labels, plus edge-case rows."""
    docs = make_documents(
        spark,
        [make_negative(n) if n % 3 else make_positive(n) for n in range(180)] + [None],
    )
    label_rows = [(n, int(n % 3 == 0)) for n in range(180)]
    edge_case_rows = [(0, 1), (1, None), (None, 1), (2, 7), (999, 1)]
    labels = make_frame(
        spark, f"doc_id bigint, {label_col} int", label_rows + edge_case_rows
    )
    return with_conflicting_columns(
        docs, "label", "key", "digest"
    ), with_conflicting_columns(labels, "text")


@pytest.fixture(scope="module")
def language_docs(spark):
    rows = [(prose(n, 40, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(90)]
    edge_case_rows = [(None, "aa"), ("123", "digits"), (prose(0), None), rows[0]]
    docs = make_frame(spark, "text string, lang string", rows + edge_case_rows)
    return with_conflicting_columns(docs.coalesce(2), "doc_id")


@pytest.fixture(scope="module")
def models(spark, language_docs):
    return {
        identify_language: train_language_model(language_docs),
        score_toxicity: train_toxicity_model(
            *make_labelled_documents(spark, insulting, prose, "toxic")
        ),
        score_quality: train_quality_model(
            *make_labelled_documents(spark, prose, junk, "quality")
        ),
    }


def test_identifies_language_of_unseen_texts_and_returns_und_without_letters(
    spark, models
):
    texts = [
        *(prose(500, 12, lang).upper() for lang in LANGUAGES),
        None,
        "",
        "12 - 34 ́",
    ]
    identified = identify_language(
        make_documents(spark, texts), models[identify_language]
    )
    predictions = collect_by_doc_id(identified, "lang_pred", "score")
    assert [lang for lang, score in predictions if score > 0.5] == LANGUAGES
    assert predictions[3:] == [("und", 0.0)] * 3


def test_stronger_l1_penalty_gives_sparser_model(language_docs, models):
    sparse_model = train_language_model(language_docs, LanguageTrainingConfig(l1=1.0))
    assert 1 < len(sparse_model.weights) < len(models[identify_language].weights) / 2


def test_document_frequencies_count_texts_not_occurrences(spark):
    idf = inverse_document_frequencies(
        make_documents(spark, ["a a a", "A!", "b"]).select("text")
    )
    counts = term_counts(pa.array(["a, a"]))
    assert sorted(counts.values) == [1, 2, 2, 2, 2, 3]
    doc_frequencies = 4 / np.exp(idf[counts.columns] - 1) - 1
    assert sorted(doc_frequencies.round()) == [1, 2, 2, 2, 2, 3]


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_chunked_term_counts_match_unchunked_counts(size):
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *(prose(1, lang=lang) for lang in SYLLABLES),
    ]
    chunked_counts = [
        chunked_term_counts(text, size).to_arrow()[0].as_py() for text in texts
    ]
    assert chunked_counts == term_counts(pa.array(texts)).to_arrow().to_pylist()


def test_calibration_recovers_temperature_of_overconfident_logits():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, (5000, 3))
    labels = rng.multinomial(1, np.exp(log_softmax(logits))).argmax(axis=1)
    assert fit_temperature(3 * logits, labels, np.ones(5000)) == pytest.approx(
        3, rel=0.1
    )


def test_detects_insults_even_when_misspelled(spark, models):
    misspelled = ["grumblewortt", "SNIVVELPOX", "bl4thergunk!!"]
    texts = [
        make_text(seed) for make_text in (prose, insulting) for seed in range(500, 510)
    ]
    texts += [insulting(seed, misspelled) for seed in range(500, 510)]
    scored = score_toxicity(
        make_documents(spark, [*texts, None, "", "?!"]), models[score_toxicity]
    )
    assert collect_by_doc_id(scored, "predicted") == [0] * 10 + [1] * 20 + [0] * 3


def test_toxicity_scoring_does_not_truncate_long_texts(spark, models):
    text_with_toxic_suffix = prose(1, 60_000) + " snivelpox" * 3000
    scored = score_toxicity(
        make_documents(spark, [text_with_toxic_suffix]), models[score_toxicity]
    )
    assert collect_by_doc_id(scored, "predicted") == [1]


def test_quality_model_separates_unseen_junk_from_prose(spark, models):
    texts = [make_text(seed) for make_text in (prose, junk) for seed in range(500, 510)]
    scored = score_quality(make_documents(spark, texts), models[score_quality])
    assert collect_by_doc_id(scored, "predicted") == [1] * 10 + [0] * 10


def test_document_statistics_for_short_empty_and_blank_texts():
    empty_stats, text_stats, blank_stats = document_statistics(
        pa.array(["", "Go go go 12$.\n\nGo go go 12$.", " "])
    )
    actual = dict(zip(STATISTICS, text_stats, strict=True))
    assert not empty_stats.any()
    nonzero_blank_stats = {
        name for name, value in zip(STATISTICS, blank_stats) if value
    }
    assert nonzero_blank_stats == {"characters", "space_share", "distinct_line_share"}
    assert actual == pytest.approx(
        dict.fromkeys(["symbol_share", "capital_share", "sentence_end_share"], 2 / 28)
        | {
            "characters": 28,
            "letter_share": 10 / 28,
            "digit_share": 4 / 28,
            "space_share": 8 / 28,
        }
        | {
            "pause_share": 0,
            "words": 8,
            "mean_word_length": 2.5,
            "short_word_share": 6 / 8,
        }
        | {"long_word_share": 0, "distinct_word_share": 3 / 8, "top_word_share": 4 / 8}
        | {"echoed_word_share": 2 / 8, "distinct_triple_share": 4 / 6}
        | {"words_per_line": 4, "distinct_line_share": 1 / 2}
    )


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    rows = np.random.default_rng(1).normal(size=(3000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > -0.3)).astype(int)
    forest = fit_forest(
        rows[:2500], labels[:2500], np.ones(2500), BoostingParams(depth=3)
    )
    assert np.mean((forest.predict(rows[2500:]) > 0.5) == labels[2500:]) > 0.97

    def traverse_tree(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse_tree(row, tree, 2 * node + 1 + goes_right)

    logits = [
        forest.base + sum(traverse_tree(row, tree) for tree in range(60))
        for row in rows[:20]
    ]
    assert forest.predict(rows[:20]) == pytest.approx(sigmoid(np.array(logits)))


@pytest.mark.parametrize("score", [identify_language, score_toxicity, score_quality])
def test_scores_edge_case_duplicate_and_long_texts_without_shuffle(
    frame, models, score
):
    texts = [*EDGE_CASE_TEXTS, prose(1, 150_000)]
    docs = with_conflicting_columns(
        frame(DOCS_SCHEMA, [(None, text) for text in texts * 2]), "SCORE", "predicted"
    )
    scored = score(docs.coalesce(2), models[score])
    scores = [row.score for row in scored.collect()]
    assert all(0 <= value <= 1 for value in scores)
    assert scores[: len(texts)] == scores[len(texts) :]
    assert scored.columns.count("a.b") == 2
    assert "Exchange" not in get_query_plan(scored)
    assert get_query_plan(scored.where("score > 0.5")).count(") ArrowEvalPython") == 1
    assert_rows_equal(score(docs.limit(0), models[score]), [])


def test_models_trained_on_empty_data_return_default_predictions(spark, frame):
    empty_df = frame(f"{DOCS_SCHEMA}, lang string, toxic int, quality int", [])
    docs = make_documents(spark, ["some words"])
    assert collect_by_doc_id(
        identify_language(docs, train_language_model(empty_df)), "lang_pred"
    ) == ["und"]
    assert collect_by_doc_id(
        score_toxicity(docs, train_toxicity_model(empty_df, empty_df)), "predicted"
    ) == [0]
    forest = train_quality_model(empty_df, empty_df)
    assert collect_by_doc_id(
        score_quality(docs, forest, threshold=0.5), "score", "predicted"
    ) == [(0.5, 1)]


def test_training_sample_is_bounded_balanced_and_deduplicated(spark, frame):
    docs = make_documents(spark, [f"text {min(n, 400):03}" for n in range(1000)])
    labels = frame("doc_id bigint, label int", [(n, int(n < 10)) for n in range(1000)])
    limits = SampleLimits(rows=60, text_bytes=10**6)
    sample = draw_training_sample(docs, labels, upper, limits)
    assert np.bincount(sample.labels).tolist() == [50, 10]
    assert np.bincount(sample.labels, sample.weights) / 60 == pytest.approx(
        [391 / 401, 10 / 401]
    )

    smaller_sample = draw_training_sample(
        docs.repartition(5), labels, upper, replace(limits, text_bytes=160)
    )
    assert len(smaller_sample.examples) == 20
    assert set(smaller_sample.examples.to_pylist()) < set(sample.examples.to_pylist())


@pytest.mark.parametrize(
    ("job", "table", "truth", "held_out", "floor"),
    [
        (
            jobs.document_languages,
            "documents",
            "lang",
            jobs.held_out_of_languages,
            0.98,
        ),
        (jobs.toxicity_scores, "labels", "toxic", jobs.held_out_of_labels, 0.9),
        (jobs.quality_scores, "labels", "quality", jobs.held_out_of_labels, 0.97),
    ],
    ids=["language", "toxicity", "quality"],
)
def test_jobs_are_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path, job, table, truth, held_out, floor
):
    for name in ("documents", "labels"):
        df = jobs.read(spark, sample_dir, name)
        training_label = when(~held_out(), col(truth))
        masked_df = df.withColumn(truth, training_label) if name == table else df
        masked_df.write.parquet(f"{tmp_path}/{name}.parquet")
    result = job(spark, sample_dir)
    assert_rows_equal(job(spark, str(tmp_path)), result.collect())

    prediction_col = "lang_pred" if truth == "lang" else "predicted"
    held_out_df = result.where("held_out").join(
        jobs.read(spark, sample_dir, table), "doc_id"
    )
    assert (
        held_out_df.agg(avg((col(prediction_col) == col(truth)).cast("int"))).first()[0]
        >= floor
    )
