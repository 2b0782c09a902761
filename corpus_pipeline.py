"""Build training batches from raw documents: filter by toxicity and quality, deduplicate, pack.

Each stage consumes the output of the previous one. Both classifiers are trained on the
``documents`` and ``labels`` tables in ``sf_dir``, so a document's score does not depend on the
rest of the stage's input. Every stage returns an empty DataFrame for empty input, and the
filters preserve all input columns, regardless of their names.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tablesync.llm import jobs
from tablesync.llm.quality import score_quality
from tablesync.llm.simhash import drop_near_duplicates
from tablesync.llm.toxicity import score_toxicity
from tablesync.session import ScratchTable, build_session, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher.

    Null and empty texts are treated as non-toxic and kept. Rows are not deduplicated.
    """
    model = jobs.fit_toxicity_model(spark, sf_dir)
    return _filter_by_prediction(docs, lambda df: score_toxicity(df, model), 0)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.3.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    model = jobs.fit_quality_model(spark, sf_dir)
    return _filter_by_prediction(docs, lambda df: score_quality(df, model), 1)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group.

    Null, empty and blank texts form one group. Exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each token sequence a batch and slot.

    Long texts are split into several sequences. A null or empty text yields a row with no batch.
    """
    return jobs.tokenize_and_pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_poor),
    ("simhash_near_dedup", keep_one_of_each),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = jobs.read(spark, sf_dir, "documents")
    *filters, (_, final_stage) = STAGES
    with ScratchTable() as scratch_table:
        for _, stage in filters:
            docs = scratch_table.replace(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _filter_by_prediction(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], keep_label: int
) -> DataFrame:
    scored_df = score_fn(docs.select(struct("*").alias("document"), "text"))
    return scored_df.where(col("predicted") == keep_label).select("document.*")


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("batches", help="new folder for the place of every sequence")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.batches)


if __name__ == "__main__":
    main()
