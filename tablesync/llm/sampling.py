"""Bounded, stratified sampling of labelled texts for classifier training."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    map_from_arrays,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tablesync.functions.columns import quoted_col
from tablesync.llm.execution import sanitize_text
from tablesync.session import collect_small, materialized, create_small_df

MAX_CLASSES = 1000


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a training sample's row count, total text bytes and bytes per text."""

    rows: int
    text_bytes: int
    longest_text: int = 1 << 20


@dataclass(frozen=True)
class TrainingSample:
    """Training examples in a pseudorandom order that depends only on their texts.

    ``labels`` are indices into ``classes``. The ``weights`` have mean 1 and restore the class
    distribution of the full labelled dataset.
    """

    examples: pa.Array
    classes: list
    labels: np.ndarray
    weights: np.ndarray


def draw_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[[Column], Column],
    limits: SampleLimits,
    key: str = "doc_id",
    text: str = "text",
) -> TrainingSample:
    """Draw a roughly class-balanced sample of full texts and apply ``featurize`` to them.

    ``labels`` has two columns, a key and a class; rows with a null in either are ignored. Texts
    are deduplicated within each class. Sampling runs on hashes and the sampled keys are
    broadcast, so the corpus text is never shuffled.
    """
    texts = docs.select(quoted_col(key).alias("key"), sanitize_text(text).alias("text"))
    texts = texts.withColumn("digest", xxhash64("text"))
    candidates = (
        texts.select("key", "digest", octet_length("text").alias("size"))
        .distinct()
        .join(labels.toDF("key", "label").dropna().distinct(), "key")
        .groupBy("label", "digest", "size")
        .agg(F.min("key").alias("key"))
    )
    with materialized(candidates) as materialized_df:
        class_sizes = dict(
            collect_small(
                materialized_df.groupBy("label").count(), "classes", MAX_CLASSES
            )
        )
        sampled_rows = (
            _draw_stratified(materialized_df, class_sizes, limits)
            if class_sizes
            else []
        )

    sampled_keys_df = create_small_df(
        docs.sparkSession, map(Row.asDict, sampled_rows), candidates.schema
    )
    sample = (
        texts.join(broadcast(sampled_keys_df), ["key", "digest"])
        .select("digest", "label", featurize(col("text")).alias("example"))
        .dropDuplicates(["digest", "label"])
        .toArrow()
        .sort_by([("digest", "ascending"), ("label", "ascending")])
    )
    classes, class_indices, sample_counts = np.unique(
        np.array(sample["label"].to_pylist(), object),
        return_inverse=True,
        return_counts=True,
    )
    population_counts = np.array([class_sizes[label] for label in classes])
    weights = (
        population_counts
        / max(population_counts.sum(), 1)
        * len(sample)
        / sample_counts
    )[class_indices]
    return TrainingSample(
        sample["example"].combine_chunks(), classes.tolist(), class_indices, weights
    )


def binary_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    """Return the keys and labels of the rows that are labelled 0 or 1, or false or true."""
    numeric_labels = labels.select(
        quoted_col(key).alias("key"),
        quoted_col(label).try_cast("double").alias("label"),
    )
    return numeric_labels.where("label IN (0, 1)").withColumn(
        "label", col("label").cast("int")
    )


def _draw_stratified(
    candidates: DataFrame, class_sizes: dict, limits: SampleLimits
) -> list[Row]:
    """Select candidates by expected rank in a random ordering of their class, within ``limits``."""
    class_size_map = map_from_arrays(
        lit(list(class_sizes)), lit(list(class_sizes.values()))
    )
    uniform = shiftrightunsigned(xxhash64("digest"), 11) / 2**53
    expected_rank = uniform * class_size_map[col("label")]
    eligible_df = candidates.where(
        (expected_rank < 2 * limits.rows) & (col("size") <= limits.longest_text)
    )
    sampled_rows = []
    remaining_bytes = limits.text_bytes
    for row in (
        eligible_df.orderBy(expected_rank, "digest", "label")
        .limit(limits.rows)
        .collect()
    ):
        if row.size <= remaining_bytes:
            sampled_rows.append(row)
            remaining_bytes -= row.size
    return sampled_rows
