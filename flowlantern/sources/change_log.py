"""A Parquet table updated in numbered batches with exactly-once semantics."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exists, from_json, lit, row_number
from pyspark.sql.types import StructType

from flowlantern.functions.arithmetic import floor_to
from flowlantern.operators.relational import create_constant_table
from flowlantern.runtime import repartition_for_write
from flowlantern.sources.folders import (
    iter_complete_versions,
    find_latest_version,
    new_version,
    list_folder_numbers,
    read_version_metadata,
)

HOUR_MS = 3_600_000
MERGED_AT_ONCE = 8


def build_hour_partition_filter(rows: DataFrame, start: Column, end: Column) -> Column:
    """Build a ``ChangeLog.read`` filter for the hour partitions overlapping the rows' intervals.

    Collects one row per distinct start hour to the driver.
    """
    start_hour = floor_to(start, HOUR_MS)
    end_hour = floor_to(end, HOUR_MS)
    hour_ranges = (
        rows.filter(start <= end).groupBy(start_hour).agg(F.max(end_hour)).collect()
    )
    ranges_col = from_json(lit(json.dumps(hour_ranges)), "array<array<long>>")
    return exists(ranges_col, lambda bounds: col("hour").between(bounds[0], bounds[1]))


class _Segment(NamedTuple):
    """A ``folder`` holding the changes up to ``batch`` at a given compaction ``level``."""

    batch: int
    folder: str
    level: int


class ChangeLog:
    """A merge-on-read table: batches store only upserts, and reads return the latest row per key.

    A batch is invisible until committed, and commits are idempotent, so a job can replay its last
    batch after a restart. Without a ``key`` the table is append-only. With a ``time_column``,
    which must be immutable for each key, files are partitioned by hour. Concurrent writers are
    not supported.

    Compaction is tiered: every ``MERGED_AT_ONCE`` segments of one level are merged into one at the
    next. This keeps read and write amplification low, even in long-running jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        time_column: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.time_column = time_column

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return (
            find_latest_version(self.spark, f"{self.path}/batch={batch_id}") is not None
        )

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch unless it is already committed. Batch IDs must be increasing."""
        if self.has(batch_id):
            return
        segments = self._segments()
        if segments and segments[-1].batch > batch_id:
            raise ValueError(f"{self.path} already holds a batch after {batch_id}")
        level = 0
        while True:
            segments.append(self._write(batch_id, rows, level, earlier=segments))
            to_merge = [segment for segment in segments if segment.level <= level]
            if len(to_merge) < MERGED_AT_ONCE:
                return
            rows, level, segments = (
                self._current(to_merge),
                level + 1,
                segments[: -len(to_merge)],
            )

    def changes(self, batch_id: int) -> DataFrame:
        """Return a batch's original rows, even after compaction; empty if it is uncommitted."""
        versions = list(
            iter_complete_versions(self.spark, f"{self.path}/batch={batch_id}")
        )
        return self._files(versions[-1:]).select(*self.schema.names)

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, if any."""
        return max((segment.batch for segment in self._segments()), default=None)

    def read(self, predicate: Column | str = "true") -> DataFrame:
        """Read the current rows. ``predicate`` is pushed down, so its columns must be immutable."""
        return self._current(self._segments(), predicate)

    def compact(self, keep: Column | str = "true") -> None:
        """Merge all segments into one, retaining only the current rows that match ``keep``."""
        segments = self._segments()
        if len(segments) > 1:
            rows = self._current(segments).filter(keep)
            self._write(segments[-1].batch, rows, segments[0].level + 1, earlier=[])

    def _segments(self) -> list[_Segment]:
        """Return the active segments, oldest first, using the latest segment's metadata."""
        for batch_id in list_folder_numbers(self.spark, self.path, "batch"):
            if version := find_latest_version(
                self.spark, f"{self.path}/batch={batch_id}"
            ):
                level, earlier = json.loads(read_version_metadata(self.spark, version))
                latest_segment = _Segment(
                    batch_id, version.removeprefix(self.path), level
                )
                return [*map(_Segment._make, earlier), latest_segment]
        return []

    def _current(
        self, segments: list[_Segment], predicate: Column | str = "true"
    ) -> DataFrame:
        rows = self._files([self.path + segment.folder for segment in segments]).filter(
            predicate
        )
        if self.key and len(segments) > 1:
            dedup_window = Window.partitionBy(*self.key).orderBy(desc("batch"))
            rows = rows.withColumn("_age", row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return rows.select(*self.schema.names)

    def _files(self, versions: list[str]) -> DataFrame:
        read_schema = (
            StructType(list(self.schema)).add("batch", "long").add("hour", "long")
        )
        if not versions:
            return create_constant_table(self.spark, [], read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*versions)
        )

    def _write(
        self, batch_id: int, rows: DataFrame, level: int, earlier: list[_Segment]
    ) -> _Segment:
        rows = rows.select(*self.schema.names).to(self.schema)
        writer = rows.write
        if self.time_column:
            rows = rows.withColumn("hour", floor_to(col(self.time_column), HOUR_MS))
            writer = repartition_for_write(rows, ["hour"]).write.partitionBy("hour")
        metadata = json.dumps([level, earlier])
        with new_version(
            self.spark, f"{self.path}/batch={batch_id}", metadata
        ) as version_path:
            writer.parquet(version_path)
        return _Segment(batch_id, version_path.removeprefix(self.path), level)
