"""Read packet capture files into DataFrames.

Files are split into byte ranges, so one large capture is read in parallel like many small ones.
The offset of a range's first record depends on all preceding records. Each range therefore
guesses that offset and counts its records in parallel. A single pass over this small metadata
then validates that each range starts where the previous one ended, and rereads any that do not.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, nullif, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from flowlantern.schema import PACKET_SCHEMA
from flowlantern.sources.folders import resolve_arrow_path, make_folder, qualify_path
from flowlantern.sources.listing import FILE_SCHEMA, split_into_byte_ranges, list_files
from flowlantern.sources.pcap import (
    FILE_HEADER_BYTES,
    MAX_PACKET_SIZE,
    Capture,
    decode_ip_packets,
)

CAPTURE_SUFFIX = ".pcap"
RANGE_BYTES = 32 << 20

_RANGE_SCHEMA = pa.schema(
    [*FILE_SCHEMA, *[(name, pa.int64()) for name in ("start", "stop", "packet_no")]]
)
_GUESSED_RANGE_SCHEMA = pa.schema(
    [*_RANGE_SCHEMA, ("end", pa.int64()), ("records", pa.int64())]
)
_SUMMARY_COLUMNS = (
    "file_bytes",
    "records",
    "wire_bytes",
    "first_ts_ms",
    "last_ts_ms",
    "clipped_records",
)
# Scan output contains packet rows (null status) and one summary row per byte range (non-null status).
_SCAN_SCHEMA = pa.schema(
    [
        *to_arrow_schema(PACKET_SCHEMA),
        ("status", pa.string()),
        *[(name, pa.int64()) for name in _SUMMARY_COLUMNS],
    ]
)


def list_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Return a materialized ``list_files`` table of the ``.pcap`` files directly in ``folder``."""
    return list_files(spark, folder, CAPTURE_SUFFIX)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


@contextmanager
def _open_capture(part: dict) -> Iterator[Capture]:
    filesystem, path = resolve_arrow_path(part["location"])
    with filesystem.open_input_file(path) as file:
        yield Capture(file, part["file_bytes"])


def _guess_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _iter_rows(batches):
        with _open_capture(part) as capture:
            if capture.readable:
                if part["start"] > FILE_HEADER_BYTES:
                    part["start"] = capture.guess_record_start(part["start"])
                records = capture.records(part["start"], part["stop"])
                part |= {"end": records.end, "records": len(records)}
        yield pa.RecordBatch.from_pylist([part], _GUESSED_RANGE_SCHEMA)


def _confirm_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_path = None
    for part in _iter_rows(batches):
        if part["path"] != current_path:
            current_path = part["path"]
            expected_start = FILE_HEADER_BYTES
            packet_no = 1
        if part["records"] is not None:
            if part["start"] != expected_start:
                with _open_capture(part) as capture:
                    records = capture.records(expected_start, part["stop"])
                part |= {
                    "start": expected_start,
                    "end": records.end,
                    "records": len(records),
                }
            part["packet_no"] = packet_no
            packet_no += part["records"]
            is_truncated = part["end"] < part["stop"]
            expected_start = part["file_bytes"] if is_truncated else part["end"]
        yield pa.RecordBatch.from_pylist([part], _RANGE_SCHEMA)


def _compute_record_ranges(captures_df: DataFrame, range_bytes: int) -> DataFrame:
    """Split files into byte ranges, each with the ``start`` and ``packet_no`` of its first record."""
    file_size = col("file_bytes")
    total_bytes, max_file_bytes = captures_df.agg(
        zeroifnull(F.sum(file_size)), zeroifnull(F.max(file_size))
    ).first()
    num_partitions = max(
        captures_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // (4 * range_bytes),
    )
    ranges_df = split_into_byte_ranges(captures_df, range_bytes).withColumns(
        {
            "start": greatest("start", lit(FILE_HEADER_BYTES)),
            "packet_no": lit(1).cast("long"),
        }
    )
    if max_file_bytes > range_bytes:
        aligned_df = (
            ranges_df.where(file_size > range_bytes)
            .repartition(num_partitions)
            .mapInArrow(_guess_starts, from_arrow_schema(_GUESSED_RANGE_SCHEMA))
            .repartition("path")
            .sortWithinPartitions("path", "stop")
            .mapInArrow(_confirm_starts, from_arrow_schema(_RANGE_SCHEMA))
        )
        ranges_df = ranges_df.where(file_size <= range_bytes).unionByName(aligned_df)
    return ranges_df.repartition(num_partitions)


def _scan_range(part: dict, decode: bool) -> Iterator[pa.RecordBatch]:
    summary = {"capture_id": part["path"], "file_bytes": part["file_bytes"]}
    with _open_capture(part) as capture:
        records = (
            capture.records(part["start"], part["stop"]) if capture.readable else None
        )
    if records is None:
        summary |= {"status": "unreadable", "records": 0, "wire_bytes": 0}
    else:
        summary["status"] = "truncated" if records.end < part["stop"] else "ok"
        summary |= {"records": len(records), "wire_bytes": records.wire_bytes.sum()}
        summary["clipped_records"] = (records.wire_bytes > MAX_PACKET_SIZE).sum()
    if records:
        summary |= {
            "first_ts_ms": records.ts_ms.min(),
            "last_ts_ms": records.ts_ms.max(),
        }
    yield pa.RecordBatch.from_pylist([summary], _SCAN_SCHEMA)
    if records and decode:
        columns = decode_ip_packets(records, part["packet_no"])
        packet_count = len(columns["packet_no"])
        columns["capture_id"] = pa.repeat(part["path"], packet_count)
        null_columns = {
            field.name: pa.nulls(packet_count, field.type) for field in _SCAN_SCHEMA
        }
        yield pa.RecordBatch.from_pydict(null_columns | columns, _SCAN_SCHEMA)


def scan_captures(
    captures_df: DataFrame, decode: bool = True, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Scan the listed files once, for use by both ``extract_packets`` and ``build_inventory``.

    Unreadable and truncated files are reported without failing the scan.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _iter_rows(batches):
            yield from _scan_range(part, decode)

    return _compute_record_ranges(captures_df, range_bytes).mapInArrow(
        scan_partition, from_arrow_schema(_SCAN_SCHEMA)
    )


def extract_packets(scan_df: DataFrame) -> DataFrame:
    """Return a scan's IP packets. ``packet_no`` is the 1-based index among all records in a file."""
    return scan_df.where(col("status").isNull()).select(*PACKET_SCHEMA.names)


def build_inventory(scan_df: DataFrame) -> DataFrame:
    """Return one row per scanned file with its size, status, complete record count and time range.

    ``clipped_records`` counts records whose declared length overflows an ``int``; their packet
    size is clamped to the maximum ``int`` value.
    """
    return (
        scan_df.where(col("status").isNotNull())
        .groupBy(col("capture_id").alias("path"), "file_bytes")
        .agg(
            coalesce(F.max(nullif("status", lit("ok"))), lit("ok")).alias("status"),
            F.sum("records").alias("records"),
            F.sum("wire_bytes").alias("wire_bytes"),
            F.min("first_ts_ms").alias("first_ts_ms"),
            F.max("last_ts_ms").alias("last_ts_ms"),
            zeroifnull(F.sum("clipped_records")).alias("clipped_records"),
        )
    )


def read_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the captures in ``folder`` into a single DataFrame of packet headers.

    Write the result to Parquet before joining it, as Spark has no size statistics until then.
    """
    return extract_packets(scan_captures(list_captures(spark, folder)))


def read_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inventory of the captures in ``folder`` without decoding packets."""
    scan_df = scan_captures(list_captures(spark, folder), decode=False)
    return build_inventory(scan_df).drop("clipped_records")


def restore_files(archive: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its relative ``path`` under ``folder``, on the executors."""
    root = qualify_path(archive.sparkSession, folder)
    make_folder(archive.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_path(root)
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                relative_path = PurePosixPath(path.as_py())
                if relative_path.is_absolute() or ".." in relative_path.parts:
                    raise ValueError(f"{relative_path} would leave the folder")
                filesystem.create_dir(str((base_path / relative_path).parent))
                with filesystem.open_output_stream(
                    str(base_path / relative_path), compression=None
                ) as file:
                    file.write(content.as_buffer())
            yield batch.select(["path"])

    written_df = archive.select("path", "content").mapInArrow(
        write_partition, "path string"
    )
    written_df.write.format("noop").mode("append").save()
