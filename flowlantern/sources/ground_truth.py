"""Read ground-truth attack intervals from a capture folder's ``flows/**/*.gt`` CSV files.

Column order varies between files, which Spark's CSV reader cannot handle in a single scan.
The files are therefore read as lines, and each line is joined with its own file's header.
"""

import io
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    min_by,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField

from flowlantern.functions.network import parse_integer
from flowlantern.operators.relational import join_lookup_table
from flowlantern.runtime import materialize, estimate_num_partitions
from flowlantern.schema import TRUTH_SCHEMA
from flowlantern.sources.folders import resolve_arrow_path
from flowlantern.sources.listing import split_into_byte_ranges, list_files

ATTACK_LIST_FOLDER = "flows"
ATTACK_LIST_SUFFIX = ".gt"
RANGE_BYTES = 4 << 20
RANGES_PER_TASK = 16

# Matches one field and its trailing comma: either quoted with doubled inner quotes, or unquoted.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+),'


class AttackLists(NamedTuple):
    """The parsed ``intervals``, and the ``rejected`` lines with their path and rejection reason."""

    intervals: DataFrame
    rejected: DataFrame


def _fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quotes are unbalanced."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated_line = concat(line, lit(","))
    fields = transform(
        regexp_extract_all(terminated_line, lit(_CSV_FIELD_PATTERN)), unquote
    )
    return when(terminated_line.rlike(rf"\A(?:{_CSV_FIELD_PATTERN})++\z"), fields)


def list_attack_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return a materialized listing of a capture folder's attack list files."""
    return list_files(spark, folder, ATTACK_LIST_SUFFIX, tree=ATTACK_LIST_FOLDER)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the lines that start within each byte range into a single ``content`` string."""
    for part in (row for batch in batches for row in batch.to_pylist()):
        fs, path = resolve_arrow_path(part["location"])
        with io.BufferedReader(fs.open_input_file(path)) as file:
            if part["start"]:
                file.seek(part["start"] - 1)
                file.readline()
            content = file.read(max(0, part["stop"] - file.tell()))
            if content and not content.endswith(b"\n"):
                content += file.readline()
        text = content.decode(
            "utf-8" if part["start"] else "utf-8-sig", errors="replace"
        )
        yield pa.record_batch(
            {"path": [part["path"]], "start": [part["start"]], "content": [text]}
        )


def _read_lines(files_df: DataFrame) -> DataFrame:
    """Read the non-blank lines of the listed files, with ``place`` as a per-file sort key."""
    ranges_df = split_into_byte_ranges(files_df, RANGE_BYTES)
    return (
        ranges_df.repartition(estimate_num_partitions(ranges_df, RANGES_PER_TASK))
        .mapInArrow(_read_ranges, "path string, start long, content string")
        .select(
            "*", posexplode(split("content", r"\r?\n|\r\z")).alias("number", "line")
        )
        .select("path", "line", struct("start", "number").alias("place"))
        .filter(col("line").rlike(r"\S"))
    )


def _parse_field(field: StructField) -> Column:
    raw_value = get("fields", (array_position("header", field.name) - 1).cast("int"))
    if isinstance(field.dataType, StringType):
        return nullif(raw_value, lit(""))
    return parse_integer(raw_value, field.dataType.simpleString())


def read_attack_lists(spark: SparkSession, folder: str) -> AttackLists:
    """Find and parse all attack lists under ``folder``."""
    return parse_attack_lists(list_attack_lists(spark, folder))


def parse_attack_lists(files_df: DataFrame) -> AttackLists:
    """Parse the listed files, quarantining malformed lines instead of failing the job.

    A line is valid if it has as many fields as its header, and its timestamps, ports and protocol
    are integers that fit their types. Duplicates, reversed intervals and out-of-range ports are
    passed through unchanged.
    """
    lines_df = materialize(
        _read_lines(files_df).withColumn("fields", _fields(col("line")))
    )
    headers_df = lines_df.groupBy("path").agg(
        F.min("place").alias("header_place"),
        transform(min_by("fields", "place"), lambda name: trim(name)).alias("header"),
    )
    numeric_columns = [
        field.name
        for field in TRUTH_SCHEMA
        if not isinstance(field.dataType, StringType)
    ]
    rejection_reason = coalesce(
        when(col("fields").isNull(), "unbalanced quotes"),
        when(array_size("fields") != array_size("header"), "wrong number of fields"),
        *[
            when(col(name).isNull(), f"{name} is not an integer")
            for name in numeric_columns
        ],
    )
    parsed_df = (
        join_lookup_table(lines_df, headers_df, ["path"])
        .filter(col("place") != col("header_place"))
        .withColumns({field.name: _parse_field(field) for field in TRUTH_SCHEMA})
        .withColumn("reason", rejection_reason)
    )
    return AttackLists(
        intervals=parsed_df.filter(col("reason").isNull()).select(
            "path", *TRUTH_SCHEMA.names
        ),
        rejected=parsed_df.filter(col("reason").isNotNull()).select(
            "path", "line", "reason"
        ),
    )
