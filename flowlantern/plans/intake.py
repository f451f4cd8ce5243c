"""Ingest metered flows: quarantine invalid records and merge new loads into the enriched table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, explode, lit, struct

from flowlantern.functions.arithmetic import floor_to
from flowlantern.operators.fan import WINDOW_S, half_window_ms, with_fan_counts
from flowlantern.operators.quality import VALIDATION_FLAGS, with_validation_flags
from flowlantern.operators.relational import join_lookup_table
from flowlantern.runtime import materialize, materialize_columnar
from flowlantern.schema import FAN_COUNTS, FIRST_SEEN, FLOW_SCHEMA, build_schema
from flowlantern.sources.change_log import (
    HOUR_MS,
    ChangeLog,
    build_hour_partition_filter,
)
from flowlantern.sources.tables import write_table

DAY_MS = 24 * HOUR_MS


def validate_flows(flows: DataFrame, output_folder: str) -> DataFrame:
    """Write valid flows to ``accepted`` and invalid flows, with their flags, to ``quarantine``.

    Returns all flows with their validation results.
    """
    validated = with_validation_flags(flows)
    write_table(
        validated.filter("accepted").select(*flows.columns), f"{output_folder}/accepted"
    )
    invalid_flows = validated.filter("NOT accepted").select(
        *flows.columns, *VALIDATION_FLAGS
    )
    write_table(invalid_flows, f"{output_folder}/quarantine")
    return validated


class EnrichedFlowTable:
    """An incrementally updated flow table whose fan counts stay exact for any arrival order.

    A new flow can change the counts of existing flows with nearby start times. Each load reads
    only the time ranges around its own flows, recomputes the counts there, and upserts the new
    and changed flows. ``revised`` marks rows updated by a later load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = tuple(FLOW_SCHEMA.names),
        window_s: float = WINDOW_S,
        key: Sequence[str] = ("flow_id",),
    ):
        self.columns = columns
        self.window_s = window_s
        schema = build_schema((*columns, *FAN_COUNTS)).add("revised", "boolean")
        self.log = ChangeLog(spark, path, schema, key, time_column=FIRST_SEEN)

    def read(self) -> DataFrame:
        """Return all ingested flows with their current fan counts."""
        return self.log.read()

    def merge(self, load_id: int, flows: DataFrame) -> None:
        """Merge a load of new flows, skipping it if it is already committed."""
        if self.log.has(load_id):
            return
        counts = struct(*FAN_COUNTS)
        existing = self._stored_near(flows).select(
            *self.columns, "affected", counts.alias("before")
        )
        combined = materialize(
            flows.select(*self.columns).unionByName(existing, allowMissingColumns=True)
        )
        is_new = col("before").isNull()
        upserts = with_fan_counts(combined, self.window_s).filter(
            is_new | (col("affected") & (counts != col("before")))
        )
        self.log.commit(load_id, upserts.withColumn("revised", ~is_new))

    def _stored_near(self, flows: DataFrame) -> DataFrame:
        """Read stored flows within two half-window time buckets of a new flow.

        Flows within one bucket are marked ``affected``; the rest are needed to recompute the
        affected flows' counts.
        """
        bucket_ms = max(half_window_ms(self.window_s), 1)
        bucket = floor_to(col(FIRST_SEEN), bucket_ms).alias("cell")
        buckets = materialize(
            flows.select(bucket, explode(lit([-2, -1, 0, 1, 2])).alias("step"))
            .groupBy((col("cell") + col("step") * bucket_ms).alias("cell"))
            .agg((F.min(F.abs("step")) <= 1).alias("affected"))
        )
        existing = self.log.read(
            build_hour_partition_filter(buckets, col("cell"), col("cell") + bucket_ms)
        )
        return join_lookup_table(existing.select("*", bucket), buckets, ["cell"])


def merge_daily_loads(flows: DataFrame, path: str) -> DataFrame:
    """Merge flows into the table at ``path`` in order, one load per UTC day of ``received_ms``."""
    table = EnrichedFlowTable(flows.sparkSession, path)
    day = call_function("div", floor_to(col("received_ms"), DAY_MS), lit(DAY_MS))
    flows_by_day = materialize_columnar(
        flows.withColumn("day", day), partition_by=["day"]
    )
    for (epoch_day,) in sorted(flows_by_day.select("day").distinct().collect()):
        table.merge(epoch_day, flows_by_day.filter(col("day") == epoch_day))
    return table.read()
