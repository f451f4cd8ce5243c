"""A Bloom filter over a table's keys, used to drop rows that cannot match before a shuffle."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowlantern.llm.parcels import Columns, pack_table, pack_by_bucket, unpack_arrays
from flowlantern.runtime import Workspace

KEYS_PER_CELL = 6
# 64 MB. Exceeding this capacity raises the false positive rate but never causes false negatives.
MOST_CELLS = 1 << 23

# A key's low 32 bits select a 64-bit cell; three groups of six high bits select the bits to set.
_LOW_32_BITS_MASK = (1 << 32) - 1
_SHIFTS = (46, 52, 58)
# Number of contiguous cells built together in one bucket.
_STRETCH = 1 << 16


def _cell_indices(keys: np.ndarray, cells: int) -> np.ndarray:
    return (keys & _LOW_32_BITS_MASK) * cells >> 32


def _bit_masks(keys: np.ndarray) -> np.ndarray:
    return reduce(np.bitwise_or, (1 << (keys >> shift & 63) for shift in _SHIFTS))


def build_bloom_filter(table: DataFrame) -> np.ndarray:
    """Build a Bloom filter from a materialized table's ``key`` column of uniform 64-bit hashes."""
    num_cells = min(MOST_CELLS, 1 + table.count() // KEYS_PER_CELL)
    bucket_size = _STRETCH

    def partition_keys(columns: Columns) -> pa.RecordBatch:
        return pack_by_bucket(
            _cell_indices(columns[0], num_cells) // bucket_size, columns
        )

    def build_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_cells = np.zeros(bucket_size, np.int64)
        for batch in batches:
            (keys,), start = (
                unpack_arrays(batch),
                batch["bucket"][0].as_py() * bucket_size,
            )
            np.bitwise_or.at(
                bucket_cells, _cell_indices(keys, num_cells) - start, _bit_masks(keys)
            )
        yield pa.record_batch(
            {"start": [start], "bits": [bucket_cells[: num_cells - start].tobytes()]}
        )

    buckets = pack_table(table.select("key"), partition_keys).groupBy("bucket")
    bitmaps = buckets.applyInArrow(build_bucket, "start long, bits binary")
    cells = np.zeros(num_cells, np.int64)
    with Workspace(table.sparkSession) as workspace:
        for start, bits in workspace.keep(bitmaps).collect():
            cells[start : start + bucket_size] = np.frombuffer(bits, np.int64)
    return cells


def might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership; false positives are possible, but false negatives are not."""
    masks = _bit_masks(keys)
    return cells.take(_cell_indices(keys, len(cells))) & masks == masks
