"""Streaming enrichment of flow records: fan counts, labels and attack totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, try_subtract
from pyspark.sql.types import StructType

from flowlantern.functions.arithmetic import floor_to
from flowlantern.operators.labels import (
    PORT_KEYS,
    REPORT_END,
    REPORT_START,
    REPORTED_FROM,
    filter_candidate_flows,
    filter_valid_reports,
    with_earliest_report_start,
    with_label,
)
from flowlantern.plans.intake import EnrichedFlowTable
from flowlantern.runtime import materialize
from flowlantern.schema import (
    APPLICATION,
    BYTES,
    FAN_COUNTS,
    FIRST_SEEN,
    FLOW_SCHEMA,
    LAST_SEEN,
    TRUTH_SCHEMA,
    build_schema,
)
from flowlantern.sources.change_log import ChangeLog, build_hour_partition_filter
from flowlantern.streaming.job import StreamJob
from flowlantern.streaming.totals import RunningTotals

ALLOWED_LATENESS_MS = 600_000


class FanCounter(StreamJob):
    """Maintain exact fan counts for on-time flows and route late flows to the ``late`` table.

    Lateness is based on each record's ``received_ms`` rather than a watermark, so it does not
    depend on batch boundaries. A flow's counts are final once the allowed lateness has elapsed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lateness_ms: int = ALLOWED_LATENESS_MS
    ):
        super().__init__(spark, folder)
        self.lateness_ms = lateness_ms
        self.late = ChangeLog(spark, f"{folder}/late", FLOW_SCHEMA)
        self.counts = EnrichedFlowTable(
            spark,
            f"{folder}/counts",
            columns=("flow_id", "src_ip", "dst_ip", FIRST_SEEN),
        )

    def watch(self, input_dir: str) -> DataFrame:
        return self.watch_parquet(input_dir, FLOW_SCHEMA)

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        is_late = col("received_ms") - col(FIRST_SEEN) > self.lateness_ms
        self.late.commit(batch_id, rows.filter(is_late))
        self.counts.merge(batch_id, rows.filter(~is_late))

    def read(self) -> DataFrame:
        return self.counts.read().select("flow_id", *FAN_COUNTS)


class AttackCounter(StreamJob):
    """Label incoming flows and maintain traffic and attack totals per minute and application.

    Each flow is counted in the minute it started, regardless of how late it arrives.
    """

    def __init__(self, spark: SparkSession, folder: str, truth: DataFrame):
        super().__init__(spark, folder)
        self.truth = truth
        key_schema = StructType().add("minute_ms", "long").add(APPLICATION, "string")
        aggregations = {
            "flows": count("*"),
            "bytes": F.sum(BYTES),
            "attack_flows": F.sum("label"),
            "attack_bytes": F.sum(col("label") * col(BYTES)),
        }
        self.totals = RunningTotals(
            spark, f"{folder}/totals", key_schema, aggregations, "minute_ms"
        )

    def watch(self, input_dir: str) -> DataFrame:
        return self.watch_parquet(input_dir, FLOW_SCHEMA)

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        start, end = map(lit, rows.agg(F.min(FIRST_SEEN), F.max(LAST_SEEN)).first())
        overlapping_reports = self.truth.filter(
            (col(REPORT_END) >= start) & (col(REPORT_START) <= end)
        )
        labelled_flows = with_label(
            rows, materialize(filter_candidate_flows(overlapping_reports, rows))
        )
        minute = floor_to(col(FIRST_SEEN), 60_000)
        self.totals.add(batch_id, labelled_flows.withColumn("minute_ms", minute))

    def read(self) -> DataFrame:
        return self.totals.log.read()


class Relabeller(StreamJob):
    """Relabel stored flows as attacks when matching reports arrive, upserting only changed rows."""

    # All of these columns form the table key, so Spark can filter on them before merging batches.
    FLOW_COLUMNS = ("flow_id", *PORT_KEYS, FIRST_SEEN, LAST_SEEN)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = build_schema((*self.FLOW_COLUMNS, "label", REPORTED_FROM))
        self.flows = ChangeLog(
            spark, f"{folder}/flows", schema, self.FLOW_COLUMNS, FIRST_SEEN
        )
        time_bounds_schema = StructType.fromDDL(
            "earliest_ms long, latest_ms long, longest_ms long"
        )
        self.extent = ChangeLog(spark, f"{folder}/extent", time_bounds_schema)

    def store_flows(self, flows: DataFrame) -> None:
        """Store flows labelled as normal. Call before the first report; later calls are no-ops."""
        default_labels = {"label": lit(0), REPORTED_FROM: lit(None).cast("long")}
        self.flows.commit(-1, flows.withColumns(default_labels))
        duration = col(LAST_SEEN) - col(FIRST_SEEN)
        time_bounds = self.flows.changes(-1).agg(
            F.min(FIRST_SEEN), F.max(FIRST_SEEN), F.max(duration)
        )
        self.extent.commit(-1, time_bounds.toDF(*self.extent.schema.names))

    def flows_near(self, reports: DataFrame) -> DataFrame:
        """Read the hourly partitions that could contain flows overlapping any of the reports."""
        min_start, max_start, max_duration = map(
            lit, self.extent.read().first() or (None,) * 3
        )
        start = greatest(try_subtract(REPORT_START, max_duration), min_start)
        return self.flows.read(
            build_hour_partition_filter(reports, start, least(REPORT_END, max_start))
        )

    def watch(self, input_dir: str) -> DataFrame:
        return filter_valid_reports(self.watch_parquet(input_dir, TRUTH_SCHEMA))

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        flows_in_range = self.flows_near(rows)
        candidate_flows = materialize(
            filter_candidate_flows(flows_in_range, rows).withColumnRenamed(
                REPORTED_FROM, "before"
            )
        )
        has_earlier_report = col(REPORTED_FROM) < col("before")
        changed_flows = with_earliest_report_start(candidate_flows, rows).filter(
            col(REPORTED_FROM).isNotNull()
            & (col("before").isNull() | has_earlier_report)
        )
        self.flows.commit(batch_id, changed_flows.withColumn("label", lit(1)))

    def read(self) -> DataFrame:
        return self.flows.read().select("flow_id", "label", REPORTED_FROM)
