"""Incrementally assemble flows from capture files or a packet stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from flowlantern.operators.assembly import FLOW_COLUMNS, Timeouts, assemble_flows
from flowlantern.operators.conversations import (
    CONVERSATION_KEY,
    is_ip_packet,
    with_conversation_key,
)
from flowlantern.operators.relational import (
    fits_broadcast,
    join_lookup_table,
    union_all,
)
from flowlantern.plans.preparation import extract_flows
from flowlantern.runtime import materialize, materialize_columnar
from flowlantern.schema import (
    CAPTURE_FLOW_KEY,
    CAPTURE_FLOW_SCHEMA,
    FIRST_SEEN,
    LAST_SEEN,
    PACKET_SCHEMA,
    build_schema,
)
from flowlantern.sources.captures import list_captures
from flowlantern.sources.change_log import ChangeLog, build_hour_partition_filter
from flowlantern.sources.listing import FILE_SCHEMA
from flowlantern.streaming.job import StreamJob


class CaptureIngest(StreamJob):
    """Append the flows of each new capture file, once per path, and report each file's status.

    Spark's file source skips some file names, so the stream only triggers micro-batches, and
    each one lists the folder as the batch job does. The selected files are committed before
    processing, so a retried batch ingests the same files. Files must appear atomically, for
    example by being moved into the folder.
    """

    batch_files = 10_000

    def __init__(self, spark: SparkSession, folder: str, services: DataFrame):
        super().__init__(spark, folder)
        self.services = services
        self.taken = ChangeLog(spark, f"{folder}/taken", from_arrow_schema(FILE_SCHEMA))
        self.flows = ChangeLog(spark, f"{folder}/flows", CAPTURE_FLOW_SCHEMA)
        report_ddl = (
            "path string, status string, records long, clipped_records long, flows long"
        )
        self.report = ChangeLog(
            spark, f"{folder}/capture_report", StructType.fromDDL(report_ddl)
        )
        self._inbox, self._caught_up = None, False

    def watch(self, input_dir: str) -> DataFrame:
        self._inbox = input_dir
        return self.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        if not self.taken.has(batch_id):
            all_files = list_captures(self.spark, self._inbox)
            pending_files = materialize(
                all_files.join(self.taken.read(), "path", "left_anti")
            )
            num_pending = pending_files.count()
            self._caught_up = num_pending <= self.batch_files
            if not num_pending:
                return
            self.taken.commit(
                batch_id,
                pending_files.orderBy("modified_ns", "path").limit(self.batch_files),
            )
        self.ingest(self.taken.changes(batch_id), batch_id)

    def ingest(self, captures: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one batch of capture files."""
        if not self.flows.has(batch_id):
            flows, report = extract_flows(captures, self.services)
            self.report.commit(batch_id, report)
            self.flows.commit(batch_id, flows)

    def catch_up(self, input_dir: str) -> None:
        self._caught_up = False
        while not self._caught_up:
            super().catch_up(input_dir)

    def read(self) -> DataFrame:
        return self.flows.read()


class FlowMeter(StreamJob):
    """Sessionize a packet stream into the same flows as ``assemble_flows``, even with late data.

    A late packet can shift every subsequent active-timeout boundary up to its conversation's next
    idle gap, so running totals are not enough. Instead, packets are stored in hourly partitions
    and each batch reassembles the time ranges its packets can affect. A flow is ``open`` until its
    capture's latest event time passes a timeout, then ``finished``, and ``withdrawn`` if a late
    packet supersedes it. Each batch reads only the affected partitions and upserts changed flows.
    """

    # A range initially extends this many timeouts past its last new packet. Each further
    # extension grows by the same factor.
    LOOK_AHEAD = 8

    def __init__(
        self, spark: SparkSession, folder: str, timeouts: Timeouts = Timeouts()
    ):
        if timeouts.active_ms is None:
            raise ValueError("a live meter needs an active timeout")
        super().__init__(spark, folder)
        self.timeouts = timeouts
        self.packets = ChangeLog(
            spark, f"{folder}/packets", PACKET_SCHEMA, time_column="ts_ms"
        )
        flow_schema = build_schema(FLOW_COLUMNS).add("state", "string")
        self.flows = ChangeLog(
            spark, f"{folder}/flows", flow_schema, CAPTURE_FLOW_KEY, FIRST_SEEN
        )
        clock_schema = StructType.fromDDL("capture_id string, clock_ms long")
        self.clocks = ChangeLog(spark, f"{folder}/clocks", clock_schema, ["capture_id"])

    def watch(self, input_dir: str) -> DataFrame:
        return self.watch_parquet(input_dir, PACKET_SCHEMA).where(is_ip_packet())

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.packets.commit(batch_id, rows)
        conversation_ranges = materialize_columnar(
            with_conversation_key(rows)
            .groupBy(*CONVERSATION_KEY)
            .agg(F.min("ts_ms").alias("from_ms"), F.max("ts_ms").alias("until_ms"))
        )
        clocks = materialize_columnar(
            conversation_ranges.groupBy("capture_id")
            .agg(F.max("until_ms").alias("until_ms"))
            .join(
                self.clocks.read().toDF("capture_id", "before_ms"), "capture_id", "left"
            )
            .withColumn("clock_ms", greatest("before_ms", "until_ms"))
        )
        # Micro-batches use even batch IDs in the flow table; odd IDs are reserved for ``close``.
        if not self.flows.has(2 * batch_id):
            self.flows.commit(
                2 * batch_id, self._changed_flows(rows, conversation_ranges, clocks)
            )
        self.clocks.commit(batch_id, clocks)

    def _changed_flows(
        self, new_packets: DataFrame, conversation_ranges: DataFrame, clocks: DataFrame
    ) -> DataFrame:
        """Return the flows that are new, superseded or timed out as event time advances."""
        join_keys = list(CAPTURE_FLOW_KEY)
        previous_clock = col("before_ms")
        state = col("state")
        rebuild_ranges, stale_flows = self._stretches(conversation_ranges)
        packets = self._history(new_packets, rebuild_ranges)
        rebuilt_flows = materialize_columnar(assemble_flows(packets, self.timeouts))

        recent_flows = self.flows.read(
            build_hour_partition_filter(
                clocks, previous_clock - self.timeouts.active_ms, previous_clock
            )
        )
        open_flows = recent_flows.where(state == "open").join(
            stale_flows, join_keys, "left_anti"
        )
        is_timed_out = col("clock_ms") >= least(
            col(LAST_SEEN) + self.timeouts.idle_ms,
            col(FIRST_SEEN) + self.timeouts.active_ms,
        )
        changed_flows = (
            join_lookup_table(
                union_all([rebuilt_flows, open_flows]), clocks, ["capture_id"]
            )
            .where(state.isNull() | is_timed_out)
            .withColumn("state", when(is_timed_out, "finished").otherwise("open"))
        )
        withdrawn_flows = stale_flows.join(
            rebuilt_flows, join_keys, "left_anti"
        ).withColumn("state", lit("withdrawn"))
        return union_all([changed_flows, withdrawn_flows])

    def _history(self, new_packets: DataFrame, rebuild_ranges: DataFrame) -> DataFrame:
        """Return all packets within ``rebuild_ranges``.

        A range that reopens no flow contains only ``new_packets``, which can skip the range join
        and materialization. Conversations are identified by a hash; a collision only sends both
        conversations down the slow path.
        """
        bounds = (col("from_ms"), col("until_ms"))
        conversation_hash = xxhash64(*CONVERSATION_KEY).alias("talk")
        reopened_hashes = rebuild_ranges.where(col("reopened_ms").isNotNull()).select(
            conversation_hash
        )
        stored_packets = with_conversation_key(
            self.packets.read(build_hour_partition_filter(rebuild_ranges, *bounds))
        )
        packet_dfs = []
        if fits_broadcast(reopened_hashes):

            def join_reopened(rows: DataFrame, how: str) -> DataFrame:
                return (
                    rows.select("*", conversation_hash)
                    .join(broadcast(reopened_hashes), "talk", how)
                    .drop("talk")
                )

            packet_dfs.append(
                join_reopened(with_conversation_key(new_packets), "anti").select(
                    *PACKET_SCHEMA.names
                )
            )
            stored_packets = join_reopened(stored_packets, "semi")
            rebuild_ranges = join_reopened(rebuild_ranges, "semi")
        packets_in_range = join_lookup_table(
            stored_packets, rebuild_ranges, CONVERSATION_KEY
        ).where(col("ts_ms").between(*bounds))
        return union_all(
            [
                *packet_dfs,
                materialize_columnar(packets_in_range.select(*PACKET_SCHEMA.names)),
            ]
        )

    def _stretches(self, conversation_ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the time range to rebuild per conversation and the existing flows within it.

        A packet cannot affect a flow that started at least one active timeout earlier, nor one
        that follows a later idle gap, so each range is extended until it ends in an idle gap.
        """
        idle_ms = self.timeouts.idle_ms
        active_ms = self.timeouts.active_ms
        start = col("from_ms") - active_ms + 1
        end = col("until_ms")
        conversation_ranges = conversation_ranges.withColumn("unsettled", lit(True))
        step_ms = max(idle_ms, active_ms)
        while True:
            step_ms *= self.LOOK_AHEAD
            extended_end = when(col("unsettled"), end + step_ms).otherwise(end)
            conversation_ranges = conversation_ranges.select(
                *CONVERSATION_KEY, "from_ms", extended_end.alias("until_ms")
            )
            existing_flows = self.flows.read(
                build_hour_partition_filter(conversation_ranges, start, end)
            )
            stale_flows = materialize_columnar(
                with_conversation_key(existing_flows.where("state <> 'withdrawn'"))
                .join(conversation_ranges, list(CONVERSATION_KEY))
                .where(col(FIRST_SEEN).between(start, end))
            )
            conversation_ranges = materialize_columnar(
                union_all([conversation_ranges, stale_flows])
                .groupBy(*conversation_ranges.columns)
                .agg(
                    F.min(FIRST_SEEN).alias("reopened_ms"),
                    F.max(col(LAST_SEEN) > end - idle_ms).alias("unsettled"),
                )
            )
            if not conversation_ranges.where("unsettled").count():
                return (
                    conversation_ranges.withColumn(
                        "from_ms", least("from_ms", "reopened_ms")
                    ),
                    stale_flows,
                )

    def close(self) -> None:
        """Mark the remaining open flows as finished at end of stream, and compact the table."""
        last_batch_id = self.clocks.last_batch()
        if last_batch_id is not None:
            open_flows = self.flows.read().where("state = 'open'")
            self.flows.commit(
                2 * last_batch_id + 1, open_flows.withColumn("state", lit("finished"))
            )
            self.flows.compact(keep="state <> 'withdrawn'")

    def read(self) -> DataFrame:
        return self.flows.read().where("state = 'finished'").drop("state")
