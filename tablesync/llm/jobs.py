"""Jobs that run the operators on a directory of corpus tables, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lower, lpad, sha2, size

from tablesync.llm.boosting import Forest
from tablesync.llm.bpe import round_trip
from tablesync.llm.divergence import apply_rules, build_language_references
from tablesync.llm.language import identify_language, train_language_model
from tablesync.llm.neighbours import nearest_neighbours
from tablesync.llm.packing import pack_documents
from tablesync.llm.quality import score_quality, train_quality_model
from tablesync.llm.simhash import near_duplicate_groups
from tablesync.llm.token_counts import count_tokens
from tablesync.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tablesync.llm.vocabulary import Vocabulary

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MAX_CONTEXT_TOKENS = 512
QUERY_ID_MODULUS = 20


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out_of_languages() -> Column:
    """Flag the 25% of documents held out from language identification training."""
    return (_doc_id_checksum() % 4 == 2).alias("held_out")


def held_out_of_labels() -> Column:
    """Flag the 20% of documents whose labels are held out from training."""
    return (_doc_id_checksum() % 5 == 0).alias("held_out")


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return train_toxicity_model(*_read_docs_and_labels(spark, data_dir))


def fit_quality_model(spark: SparkSession, data_dir: str) -> Forest:
    return train_quality_model(*_read_docs_and_labels(spark, data_dir))


def tokenize_and_pack(docs: DataFrame) -> DataFrame:
    """Count the tokens in each document and pack the documents into batches."""
    return pack_documents(
        count_tokens(docs.select("doc_id", "text"), Vocabulary.load(BYTE_TOKENIZER))
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all tokens of all documents into batches, minimizing padding."""
    return tokenize_and_pack(read(spark, data_dir, "documents"))


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests for comparing runs."""
    round_trip_df = round_trip(
        read(spark, data_dir, "documents"), Vocabulary.load(WORD_TOKENIZER)
    )
    token_ids_str = concat_ws(" ", col("token_ids").cast("array<string>"))
    return round_trip_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_str, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in every document, and flag those over ``MAX_CONTEXT_TOKENS``."""
    counts_df = count_tokens(
        read(spark, data_dir, "documents"), Vocabulary.load(BYTE_TOKENIZER)
    )
    over_limit = (col("n_tokens") > MAX_CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from its text alone."""
    docs = read(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out_of_languages()))
    predictions_df = identify_language(docs, model)
    return predictions_df.select(
        "doc_id", held_out_of_languages(), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scored_df = score_toxicity(
        read(spark, data_dir, "documents"), fit_toxicity_model(spark, data_dir)
    )
    return scored_df.select("doc_id", held_out_of_labels(), "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    scored_df = score_quality(
        read(spark, data_dir, "documents"), fit_quality_model(spark, data_dir)
    )
    return scored_df.select("doc_id", held_out_of_labels(), "score", "predicted")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose ID is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.where(col("vec_id") % QUERY_ID_MODULUS == 0), embeddings
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the base rules and its language's reference distributions."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return apply_rules(docs, build_language_references(docs)).drop("text", "lang")


# DuckDB equivalent of the counts and the ``base_failed`` flag from ``rule_verdicts``.
BASE_RULES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, place, [word, lead(word) OVER in_order, lead(word, 2) OVER in_order] AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
twins AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT word_no) AS n
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS word_no FROM twins) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(len(list_aggr(words, 'string_agg', '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (SELECT *, regexp_extract_all(whole, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines FROM split)
LEFT JOIN repeats USING (doc_id)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    groups_df = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _doc_id_checksum() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary"))


def _read_docs_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = read(spark, data_dir, "labels").where(~held_out_of_labels())
    return read(spark, data_dir, "documents"), labels
