"""Test corpus. All texts are synthetic, and the unusual ones are deliberate edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_frame

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  2024\n\n we'll 'tis ΟΔΟΣ İ ǅ é 　中文 😀\x00 ½ ",
    "a<|endoftext|> <|startoftext|>b <|ENDOFTEXT|>",
    "123 456 ... ###",
    "a" * 5001,
]

SYLLABLES = {
    "aa": "ka lo mi tu ra ne so".split(),
    "bb": "sch ung ter ein ach ber ös".split(),
    "cc": "да не ко ли ст во ра".split(),
}


def prose(seed: int, words: int = 120, lang: str = "aa") -> str:
    """Generate sentences in a synthetic language in which short words are the most frequent."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3, 4])) for _ in range(words)
    )
    return " ".join(
        "".join(syllables) + "." * (rng.random() < 0.08) for syllables in word_syllables
    )


def make_documents(spark: SparkSession, texts: list) -> DataFrame:
    """Build a two-partition DataFrame of texts, using each list index as the ``doc_id``."""
    return make_frame(spark, DOCS_SCHEMA, enumerate(texts)).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns and two ``a.b`` columns to simulate name conflicts in user data."""
    return df.select("*", *(lit("mine").alias(name) for name in (*names, "a.b", "a.b")))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect columns in ``doc_id`` order, as tuples or, for a single column, as scalars."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row.doc_id)
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
