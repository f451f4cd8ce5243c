"""Remove lines duplicated across many documents without shuffling unique lines.

Each task adds its lines to two Bloom filters, "seen" and "seen at least twice", which are merged
per shard. Only lines that match the second filter are shuffled and counted exactly by SHA-256,
so a false positive costs one shuffled row and does not affect the result.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    inline,
    lit,
    posexplode,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from flowlantern.llm.batches import (
    configure_arrow_batch_size,
    build_list_array,
    make_text_udf,
    iter_text_slices,
)
from flowlantern.llm.columns import (
    index_range,
    let,
    packed,
    unpack_columns,
    text_or_empty,
)
from flowlantern.operators.relational import join_lookup_table
from flowlantern.runtime import Workspace, materialize_columnar

# Each line sets four bits of one 64-bit cell. Four lines per cell gives 0.5% false positives.
LINES_PER_CELL = 4
# At this many lines per cell, the false positive rate reaches 99.9%.
SATURATION_LINES_PER_CELL = 128
MAX_FILTER_BYTES = 128 << 20
SHARD_CELLS = 1 << 14
# Number of text slices a task processes before emitting its partial filters.
SLICES_PER_PART = 16

_PARTIAL_FILTER_SCHEMA = (
    "shard long, cells array<int>, once array<long>, twice array<long>"
)
_CANDIDATES_TYPE = pa.list_(
    pa.struct([("key", pa.binary()), ("line_nos", pa.list_(pa.int32()))])
)


class DuplicateBloomFilter:
    """Two Bloom filters over the same cells, tracking bits set at least once and at least twice."""

    def __init__(self, size: int):
        self.once = np.zeros(size, np.int64)
        self.twice = np.zeros(size, np.int64)

    def merge(self, cells: np.ndarray, once: np.ndarray, twice: np.ndarray) -> None:
        """Merge cells from another filter pair. The indices in ``cells`` must be distinct."""
        self.twice[cells] |= twice | (self.once[cells] & once)
        self.once[cells] |= once


def bloom_cells_and_masks(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to a cell index below ``size`` and a mask with one bit per 16-bit block."""
    masks = sum(
        np.uint64(1) << (16 * block + (hashes >> 4 * block & 15)) for block in range(4)
    )
    return ((hashes >> 16) % size).view(np.int64), masks.view(np.int64)


def _extract_line_keys(texts: pa.Array, min_length: int) -> pa.Table:
    """Return ``row``, ``line_no``, ``key`` and ``hash`` for line keys that meet ``min_length``."""
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    row_idx = pc.list_parent_indices(lines).to_numpy()
    encoded = keys.cast(pa.large_binary())
    columns = {
        "row": row_idx,
        "line_no": np.arange(len(row_idx)) - lines.offsets.to_numpy()[row_idx],
        "key": encoded,
        "hash": np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.to_pylist()), np.uint64
        ),
    }
    return pa.table(columns).filter(pc.greater_equal(pc.utf8_length(keys), min_length))


def _build_partial_filters(hashes: np.ndarray, size: int) -> pa.RecordBatch:
    """Build sparse partial filters, one row per shard. Only cells that are set use memory."""
    hashes, counts = np.unique(hashes, return_counts=True)
    cells, masks = bloom_cells_and_masks(hashes, size)
    used_cells, cell_idx = np.unique(cells, return_inverse=True)
    bloom = DuplicateBloomFilter(len(used_cells))
    pending = np.stack([cell_idx, masks, np.where(counts > 1, masks, 0)])
    while pending.size:
        first_per_cell = np.unique(pending[0], return_index=True)[1]
        bloom.merge(*pending[:, first_per_cell])
        pending = np.delete(pending, first_per_cell, axis=1)

    shards, shard_idx = np.unique(used_cells // SHARD_CELLS, return_inverse=True)
    columns = {
        "cells": (used_cells % SHARD_CELLS).astype(np.int32),
        "once": bloom.once,
        "twice": bloom.twice,
    }
    list_columns = {
        name: build_list_array(values, shard_idx, len(shards))
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shards, **list_columns})


def _merge_shard(
    key: tuple, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merged = DuplicateBloomFilter(SHARD_CELLS)
    for batch in parts:
        for partial_filter in zip(
            batch["cells"], batch["once"], batch["twice"], strict=True
        ):
            merged.merge(*(column.values.to_numpy() for column in partial_filter))
    yield pa.record_batch(
        {"shard": [key[0].as_py()], "twice": [merged.twice.tobytes()]}
    )


def build_duplicate_filter(
    texts: DataFrame, min_length: int, max_bytes: int
) -> np.ndarray:
    """Build a Bloom filter of all duplicate keys, sized by line count and capped at ``max_bytes``.

    If the filter would be saturated, skip the build and return one cell that matches every key.
    """
    n_lines = texts.agg(F.sum(F.size(split("text", "\n")))).first()[0] or 0
    size = max(1, min(n_lines // LINES_PER_CELL, max_bytes // 8))
    if n_lines > SATURATION_LINES_PER_CELL * size:
        return np.full(1, -1, np.int64)
    n_shards = -(-size // SHARD_CELLS)

    def build_partition_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            text_slice
            for batch in batches
            for text_slice in iter_text_slices(batch["text"])
        )
        hashes = (
            _extract_line_keys(text_slice, min_length)["hash"].to_numpy()
            for text_slice in slices
        )
        for hash_arrays in batched(hashes, SLICES_PER_PART):
            yield _build_partial_filters(np.concatenate(hash_arrays), size)

    configure_arrow_batch_size(texts.sparkSession)
    partial_filters = texts.select("text").mapInArrow(
        build_partition_filters, _PARTIAL_FILTER_SCHEMA
    )
    merged = partial_filters.groupBy("shard").applyInArrow(
        _merge_shard, "shard long, twice binary"
    )
    duplicate_filter = np.zeros((n_shards, SHARD_CELLS), np.int64)
    for shard, cells in merged.collect():
        duplicate_filter[shard] = np.frombuffer(cells, np.int64)
    return duplicate_filter.ravel()[:size]


def _find_duplicate_candidates(
    texts: pa.Array, twice: np.ndarray, min_length: int
) -> pa.ListArray:
    """For each text, return the digest and line numbers of each key that matches the filter."""
    lines = _extract_line_keys(texts, min_length)
    cells, masks = bloom_cells_and_masks(lines["hash"].to_numpy(), len(twice))
    matches = lines.filter(twice[cells] & masks == masks).to_pydict()
    candidates = [defaultdict(list) for _ in range(len(texts))]
    for row, line_no, key, _ in zip(*matches.values(), strict=True):
        candidates[row][hashlib.sha256(key).digest()].append(line_no)
    return pa.array(
        [list(lines_by_digest.items()) for lines_by_digest in candidates],
        _CANDIDATES_TYPE,
    )


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(index_range(lit(0), F.size(lines)), line_nos)
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``n_lines`` (original count) and ``n_dropped``.

    A line's key is the line trimmed of whitespace, with ASCII letters lowercased. A line is removed
    if its key has at least ``min_length`` code points and occurs in at least ``min_documents``
    rows. ``keep_first`` retains the first occurrence in the lowest ``doc_id``. If the filter is
    capped by ``max_filter_bytes``, false positives increase but the result stays exact.

    A null or empty text counts as one empty line and is left unchanged. Duplicate rows count as
    separate documents and get identical results. Null IDs sort last, and the text hash breaks ties.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is one that at least two documents hold")
    spark = documents.sparkSession
    id_columns = ["doc_id", "text_hash"]
    rows = packed(documents, doc_id=col("doc_id"), text=text_or_empty())
    rows = rows.withColumn("text_hash", xxhash64("text"))

    broadcast_filter = spark.sparkContext.broadcast(
        build_duplicate_filter(rows, min_length, max_filter_bytes)
    )
    candidates_udf = make_text_udf(
        lambda texts: _find_duplicate_candidates(
            texts, broadcast_filter.value, min_length
        ),
        "array<struct<key: binary, line_nos: array<int>>>",
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *id_columns)
    with Workspace(spark) as workspace:
        candidates = rows.select(*id_columns, candidates_udf("text").alias("suspects"))
        candidates = workspace.keep(candidates.select(*id_columns, inline("suspects")))
        broadcast_filter.destroy()
        key_counts = candidates.groupBy("key").agg(
            count("*").alias("n"), F.min(sort_key).alias("first")
        )
        repeated_keys = workspace.keep(key_counts.filter(col("n") >= min_documents))
        should_keep = lit(keep_first) & (sort_key == col("first")) & (col("place") == 0)
        lines_to_drop = materialize_columnar(
            join_lookup_table(candidates, repeated_keys, ["key"])
            .select("*", posexplode("line_nos").alias("place", "line_no"))
            .filter(~should_keep)
            .groupBy(*id_columns)
            .agg(collect_set("line_no").alias("dropped"))
        )

    dropped = col("dropped")
    return unpack_columns(
        join_lookup_table(rows, lines_to_drop, id_columns, "left"),
        text=when(dropped.isNull(), col("input.text")).otherwise(
            _remove_lines(col("text"), dropped)
        ),
        n_lines=F.size(split("text", "\n")).cast("long"),
        n_dropped=zeroifnull(array_size(dropped)).cast("long"),
    )
