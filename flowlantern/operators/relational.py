"""Relational helpers and join strategies shared by the other operators."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StructType

from flowlantern.runtime import get_max_tasks

Join = Callable[..., DataFrame]
HotKeys = dict[int, list[int]]

BROADCAST_LIMIT_BYTES = 64 << 20
# A key is salted if it exceeds HOT_KEY_ROWS rows and is among the MAX_HOT_KEYS most frequent.
HOT_KEY_ROWS = 5_000
MAX_HOT_KEYS = 1_000
SALTS_PER_TASK = 4
ROW_ID_COLUMNS = ("flow_id", "first_packet_no", "packet_no")


def create_constant_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a parameter grid, whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle. Requires a flat schema.

    On a stream, ``dropDuplicates`` does no partial aggregation before its shuffle. Running this
    first keeps a heavily duplicated row from overloading the task that handles its key.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)


def join_null_safe(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the ``by`` columns, treating null keys as equal."""

    def pack_join_key(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_group", struct(*by)).drop(*by)

    return (
        pack_join_key(left)
        .join(pack_join_key(right), "_group", how)
        .select("_group.*", "*")
        .drop("_group")
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated size of ``rows``, strings included, fits the broadcast limit."""
    row_bytes = lit(8 * len(rows.columns) + 32)
    for field in rows.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType)):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_join(
    rows: DataFrame, table: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe broadcast join. ``table`` must be small enough to broadcast."""
    return join_null_safe(rows, broadcast(table), by, how)


def find_hot_keys(rows: DataFrame, by: Sequence[str]) -> HotKeys:
    """Return the hashes of hot keys, grouped by the number of salts they need.

    Sampling is sufficient because the choice of hot keys never affects join results.
    """
    fraction = min(1.0, 100 / HOT_KEY_ROWS)
    sample = rows.select(xxhash64(*by).alias("key")).sample(fraction, seed=0)
    key_loads = sample.groupBy("key").agg(
        (F.count("*") / (fraction * HOT_KEY_ROWS)).alias("load")
    )
    skewed_keys = (
        key_loads.where(col("load") > 1).orderBy(desc("load")).limit(MAX_HOT_KEYS)
    )
    max_salts = SALTS_PER_TASK * get_max_tasks(rows.sparkSession)
    hot_keys = defaultdict(list)
    for key, load in skewed_keys.collect():
        hot_keys[min(max_salts, 1 << math.ceil(math.log2(load)))].append(key)
    return dict(hot_keys)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    by: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a null-safe inner or left join, salting each hot key of ``rows`` by its frequency.

    Only hot-key rows of ``table`` are replicated. Salting is skipped if there are no hot keys.
    """
    hot = find_hot_keys(rows, by) if hot is None else hot
    if not hot:
        return join_null_safe(rows, table, by, how)
    key_hash = xxhash64(*by)
    num_salts = coalesce(
        *[when(key_hash.isin(keys), count) for count, keys in hot.items()], lit(1)
    )
    # The salt must be deterministic so that a retried task sends each row to the same partition.
    row_hash = xxhash64(
        spark_partition_id(), *(name for name in ROW_ID_COLUMNS if name in rows.columns)
    )
    left = rows.withColumn("_salt", pmod(row_hash, num_salts).cast("int"))
    right = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(left, right, [*by, "_salt"], how).drop("_salt")


def choose_join_strategy(table: DataFrame) -> Join:
    """Return ``broadcast_join`` if ``table`` fits the broadcast limit, else ``salted_join``."""
    return broadcast_join if fits_broadcast(table) else salted_join


def join_lookup_table(
    rows: DataFrame, table: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup ``table`` of any size with few rows per key, handling skew in ``rows``."""
    return choose_join_strategy(table)(rows, table, by, how)


def align_group_counts(dfs: Iterable[DataFrame], by: Sequence[str]) -> DataFrame:
    """Combine per-group count tables with a full outer join, filling missing counts with 0."""
    aligned = reduce(lambda left, right: join_null_safe(left, right, by, "full"), dfs)
    return aligned.fillna(0, [name for name in aligned.columns if name not in by])
