"""Shared utilities for text classifiers."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tablesync.llm.execution import make_batched_udf, sanitize_text, expand_struct


def with_scores(
    docs: DataFrame,
    model: Callable[[pa.Array], pa.Array],
    threshold: float,
    text: str,
    batch_size: int,
) -> DataFrame:
    """Add each text's model ``score`` and a ``predicted`` label (1 if ``score >= threshold``)."""
    score = make_batched_udf(docs.sparkSession, model, "double", batch_size)(
        sanitize_text(text)
    )
    scored = expand_struct(docs, struct(score.alias("score"))).drop("predicted")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
