"""List input files as a DataFrame, using the same discovery rule for every reader.

Spark's file sources skip names that begin with ``.`` or ``_`` and fail on some others.
This module selects files by suffix only. The listing is built on an executor and materialized,
so it never passes through the driver.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowlantern.runtime import materialize_columnar
from flowlantern.sources.folders import resolve_arrow_path, qualify_path

FILE_SCHEMA = pa.schema(
    {"path": pa.string(), "location": pa.string(), "file_bytes": pa.int64()}
)
_ENTRY_SCHEMA = FILE_SCHEMA.append(pa.field("modified_ns", pa.int64()))
_ENTRIES_PER_BATCH = 10_000


def list_files(
    spark: SparkSession, folder: str, suffix: str, tree: str | None = None
) -> DataFrame:
    """List ``path``, ``location``, ``file_bytes`` and ``modified_ns`` for files with ``suffix``.

    Lists the files directly in ``folder`` or, if ``tree`` is given, recursively under that
    subfolder, which may be missing. Paths are relative to ``folder``.
    """
    root = qualify_path(spark, folder)

    def list_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_arrow_path(root)
        selector = pyarrow.fs.FileSelector(base_path)
        if tree:
            selector = pyarrow.fs.FileSelector(
                f"{base_path}/{tree}", True, recursive=True
            )
        matches = (
            f
            for f in fs.get_file_info(selector)
            if f.is_file and f.path.endswith(suffix)
        )
        for batch in batched(matches, _ENTRIES_PER_BATCH):
            paths = [file.path.removeprefix(f"{base_path}/") for file in batch]
            sizes = [file.size for file in batch]
            mtimes = [file.mtime_ns for file in batch]
            yield pa.record_batch(
                [paths, [f"{root}/{p}" for p in paths], sizes, mtimes], _ENTRY_SCHEMA
            )

    single_task_df = spark.range(1, numPartitions=1)
    return materialize_columnar(
        single_task_df.mapInArrow(list_entries, from_arrow_schema(_ENTRY_SCHEMA))
    )


def compute_fingerprint(files_df: DataFrame) -> str:
    """Compute a fingerprint of the listed files' paths, sizes and modification times."""
    digest = bit_xor(xxhash64("path", "file_bytes", "modified_ns"))
    return "{}:{}".format(*files_df.agg(count("*"), digest).first())


def split_into_byte_ranges(files_df: DataFrame, range_bytes: int) -> DataFrame:
    """Return one row per ``[start, stop)`` byte range of each file. Empty files get one row."""
    size = col("file_bytes")
    start_offsets = sequence(lit(0), greatest(size - 1, lit(0)), lit(range_bytes))
    ranges_df = files_df.select(
        *FILE_SCHEMA.names, explode(start_offsets).alias("start")
    )
    return ranges_df.withColumn("stop", least(col("start") + range_bytes, size))
