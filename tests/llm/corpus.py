"""Small synthetic corpora and shared helpers for the tests."""

import random
import re
import string
import zlib
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from flowlantern.operators.relational import create_constant_table

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "ONE",
    "ÉCOLE école İstanbul ß K",
    "no break here\x1c\x85 nul\x00inside \x00",
    "😀 astral 𝒳 letters 😀",
    "12345 !!! ...",
    "x" * 70 + " " + "x" * 71,
    "tail\r\n",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: object, length: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def hash_bucket(doc_id: int, num_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_buckets


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_constant_table(spark, rows, "doc_id long, text string")


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_with_ids(spark, enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and some that operators use internally, each set to its own name."""
    extra_columns = ["input", "_group", "_salt", "a.b", *names]
    return df.select("*", *[lit(name).alias(name) for name in extra_columns])


def assert_extra_columns_preserved(rows: list[Row], *names: str) -> None:
    assert rows
    assert all(
        row[name] == name for row in rows for name in ("input", "_group", "a.b", *names)
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.orderBy("doc_id").select(*columns).collect()]


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
