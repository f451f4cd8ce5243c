"""Running totals and ranks over groups of any size.

A window function processes a whole group in one task. To avoid that, each group is first split
into *slices*: contiguous ranges of its sort order, identified by a non-decreasing ``SLICE_COLUMN``.
Windows run within slices, and only one aggregate row per slice is combined across the group.
A slice can be a time bucket, a hash prefix, or a range from ``assign_range_slices``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

SLICE_COLUMN = "_slice"
_PARTITION_COLUMN = "_part"

Order = Sequence[str | Column]


def assign_range_slices(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Range-partition rows into slices of roughly equal size, regardless of their distribution.

    Spark samples the boundaries, so materialize the result before passing it to anything that
    reads it twice, such as ``with_running_sums`` or ``with_running_minimum``.
    """
    return df.repartitionByRange(*by, *order).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def preceding_slices_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over the preceding slices of the same group. Expects one row per slice."""
    return (
        Window.partitionBy(*by)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _cumulative_slice_window(order: Order) -> WindowSpec:
    return (
        Window.partitionBy(_PARTITION_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_running_sums(
    df: DataFrame, by: Sequence[str], order: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add the inclusive running sum ``<name>_so_far`` and group sum ``<name>_total`` per amount."""
    slice_key = struct(*by, SLICE_COLUMN).alias(_PARTITION_COLUMN)
    slice_sums = df.groupBy(*by, SLICE_COLUMN).agg(
        *[F.sum(x).alias(name) for name, x in amounts.items()]
    )
    offsets = slice_sums.select(
        slice_key,
        *[
            F.sum(name).over(preceding_slices_window(by)).alias(f"{name}_so_far")
            for name in amounts
        ],
        *[
            F.sum(name).over(Window.partitionBy(*by)).alias(f"{name}_total")
            for name in amounts
        ],
    )
    running_sums = {
        f"{name}_so_far": zeroifnull(f"{name}_so_far")
        + F.sum(x).over(_cumulative_slice_window(order))
        for name, x in amounts.items()
    }
    return (
        df.select("*", slice_key)
        .join(offsets, _PARTITION_COLUMN)
        .withColumns(running_sums)
        .drop(_PARTITION_COLUMN, SLICE_COLUMN)
    )


def with_running_minimum(
    df: DataFrame, by: Sequence[str], order: Order, column: str
) -> DataFrame:
    """Replace ``column`` with its running minimum within the group, including the current row."""
    slice_key = struct(*by, SLICE_COLUMN).alias(_PARTITION_COLUMN)
    preceding_minimums = (
        df.groupBy(*by, SLICE_COLUMN)
        .agg(F.min(column).alias(column))
        .select(
            slice_key, F.min(column).over(preceding_slices_window(by)).alias("_carried")
        )
    )
    return (
        df.select("*", slice_key)
        .join(preceding_minimums, _PARTITION_COLUMN)
        .withColumn(
            column,
            least("_carried", F.min(column).over(_cumulative_slice_window(order))),
        )
        .drop(_PARTITION_COLUMN, SLICE_COLUMN, "_carried")
    )


def with_positions(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``."""
    running_counts = with_running_sums(df, by, order, {"_rows": lit(1)})
    return running_counts.withColumns(
        {"position": col("_rows_so_far") - 1, "group_size": col("_rows_total")}
    ).drop("_rows_so_far", "_rows_total")
