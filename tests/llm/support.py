"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "size",
    "score",
    "digest",
    "count",
    "token",
    "document",
    "draw",
    "identity",
    "text_hash",
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\n"),
    (-2, "One\u00a0word"),
    (-1, "ÄÖ ü 日本語 \U0001f600 nul\x00byte " + "x" * 100),
    (900, random_text(900, 30)),
    (900, random_text(900, 30)),
    (900, random_text(901, 30)),
    (None, random_text(902, 30)),
    (None, None),
    (2**62, random_text(903, 120_000)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame from ``rows`` and add the ``CLASHING_COLUMNS``."""
    return (
        create_df(spark, schema, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("mine")))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
