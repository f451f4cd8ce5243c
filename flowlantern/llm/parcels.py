"""Count and look up 64-bit keys in bulk, avoiding the overhead of one Spark row per key.

Keys are hash-partitioned into buckets and shuffled as *packed rows* (parcels), each holding one
batch's keys for one bucket. The bucket count scales with the key count to keep buckets bounded.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flowlantern.llm.batches import mix
from flowlantern.operators.relational import union_all

BUCKET_KEYS = 1 << 19

Columns = Sequence[np.ndarray]
Batches = Iterator[pa.RecordBatch]


def required_bucket_count(keys: int) -> int:
    """Return the number of buckets needed for the given number of keys."""
    return 1 + keys // BUCKET_KEYS


def _hash_keys(keys: Columns) -> np.ndarray:
    return reduce(lambda acc, key: mix(acc + key.view(np.uint64)), keys, np.uint64(1))


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def sum_by_key(*columns: np.ndarray) -> list[np.ndarray]:
    """Sum the last column, grouping by the 64-bit hash of the other columns."""
    *keys, values = columns
    hashes = _hash_keys(keys)
    order = hashes.argsort()
    starts = _run_starts(hashes.take(order))
    first_idx = order.take(starts)
    return [
        *(key.take(first_idx) for key in keys),
        np.add.reduceat(values.take(order), starts),
    ]


def packed_schema(width: int) -> str:
    """Return the DDL schema for packed rows with ``width`` data columns."""
    return ", ".join(["bucket long", *(f"column_{n} binary" for n in range(width))])


def pack_by_bucket(bucket: np.ndarray, columns: Columns) -> pa.RecordBatch:
    """Pack 8-byte columns into one row per bucket, given each input row's bucket ID."""
    order = bucket.astype(np.min_scalar_type(bucket.max(initial=0))).argsort(
        kind="stable"
    )
    starts = _run_starts(bucket.take(order))
    offsets = pa.py_buffer(8 * np.append(starts, len(order)).astype(np.int32))
    fields = {"bucket": bucket[order[starts]].astype(np.int64)}
    for n, column in enumerate(columns):
        buffers = [None, offsets, pa.py_buffer(column.take(order))]
        fields[f"column_{n}"] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(fields)


def packed(columns: Columns, n_buckets: int, keys: int = 1) -> pa.RecordBatch:
    """Hash-partition on the first ``keys`` columns and pack each bucket into one row."""
    return pack_by_bucket((_hash_keys(columns[:keys]) >> 32) * n_buckets >> 32, columns)


def unpack_arrays(packed_rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Unpack the data columns as int64 arrays. Callers must view float columns as floats again."""
    names = [name for name in packed_rows.column_names if name.startswith("column_")]
    return [
        np.frombuffer(b"".join(packed_rows[name].to_pylist()), np.int64)
        for name in names
    ]


def pack_table(
    rows: DataFrame, pack_fn: Callable[[Columns], pa.RecordBatch]
) -> DataFrame:
    """Pack a DataFrame of 8-byte columns, combining small batches to fill the packed rows."""

    def pack_partition(batches: Batches) -> Batches:
        for first_batch in batches:
            buffered, n_rows = [first_batch], len(first_batch)
            while (
                n_rows < BUCKET_KEYS and (next_batch := next(batches, None)) is not None
            ):
                buffered.append(next_batch)
                n_rows += len(next_batch)
            yield pack_fn(
                [
                    column.to_numpy()
                    for column in pa.Table.from_batches(buffered).columns
                ]
            )

    return rows.mapInArrow(pack_partition, packed_schema(len(rows.columns)))


def lookup_packed_keys(
    requests: DataFrame,
    lookup_table: DataFrame,
    n_buckets: int,
    build_result: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Look up the first column of ``requests``, which must be ``packed`` into ``n_buckets``.

    ``lookup_table`` has a key column and a double column; values of duplicate keys are summed.
    ``build_result`` receives the columns of the matched requests, followed by their values. Each
    task holds one bucket of the table in memory and streams the requests, so a key can be
    requested any number of times.
    """

    def lookup_partition(batches: Batches) -> Batches:
        current_bucket = None
        table_chunks = []
        values_by_key = None
        for batch in batches:
            run_ids = 2 * batch["bucket"].to_numpy() + batch["asks"].to_numpy()
            for start, stop in pairwise([*_run_starts(run_ids), len(run_ids)]):
                (bucket, is_request), run = divmod(run_ids[start], 2), batch[start:stop]
                if bucket != current_bucket:
                    current_bucket = bucket
                    table_chunks = []
                    values_by_key = None
                if not is_request:
                    table_chunks.append(
                        unpack_arrays(run.select(["column_0", "column_1"]))
                    )
                elif table_chunks:
                    if values_by_key is None:
                        keys, raw_values = map(
                            np.concatenate, zip(*table_chunks, strict=True)
                        )
                        values_by_key = pd.Series(raw_values.view(float), keys)
                        if not values_by_key.index.is_unique:
                            values_by_key = values_by_key.groupby(level=0).sum()
                    columns = unpack_arrays(run)
                    lookup_idx = values_by_key.index.get_indexer(columns[0])
                    matched_idx = np.flatnonzero(lookup_idx >= 0)
                    matched_columns = [column.take(matched_idx) for column in columns]
                    yield build_result(
                        *matched_columns,
                        values_by_key.to_numpy().take(lookup_idx.take(matched_idx)),
                    )

    entries = pack_table(lookup_table, lambda columns: packed(columns, n_buckets))
    return (
        union_all(
            rows.withColumn("asks", lit(n))
            for n, rows in enumerate([entries, requests])
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket", "asks")
        .mapInArrow(lookup_partition, schema)
    )
