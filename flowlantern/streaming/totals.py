"""Running totals per key, maintained incrementally in a table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from flowlantern.operators.relational import join_null_safe
from flowlantern.runtime import materialize
from flowlantern.sources.change_log import ChangeLog, build_hour_partition_filter


class RunningTotals:
    """Totals stored in a table rather than streaming state, so a key can be updated at any time.

    ``aggregations`` must be counts or integer sums. If set, ``time_column`` must be a non-null
    column of ``key``; each batch then reads only the hourly partitions it updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: StructType,
        aggregations: Mapping[str, Column],
        time_column: str | None = None,
    ):
        self.amounts = aggregations
        schema = StructType(
            [*key, *(StructField(name, LongType()) for name in aggregations)]
        )
        self.log = ChangeLog(spark, path, schema, key.names, time_column)

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Aggregate a batch by key and upsert the updated totals. Idempotent per ``batch_id``."""
        key = self.log.key
        time_column = self.log.time_column
        agg_exprs = [expr.alias(name) for name, expr in self.amounts.items()]
        batch_totals = materialize(df.groupBy(*key).agg(*agg_exprs))
        partition_filter = (
            build_hour_partition_filter(
                batch_totals, col(time_column), col(time_column)
            )
            if time_column
            else lit(True)
        )
        existing_totals = self.log.read(partition_filter)
        updated_totals = (
            join_null_safe(existing_totals, batch_totals, key, "left_semi")
            .unionByName(batch_totals)
            .groupBy(*key)
            .agg(*[F.sum(name).alias(name) for name in self.amounts])
        )
        self.log.commit(batch_id, updated_totals)
