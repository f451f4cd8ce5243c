"""Streaming detection: rule-based alerts, model scoring and detector error monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowlantern.evaluation.errors import is_scored, flag_errors
from flowlantern.models.detector import Detector
from flowlantern.models.flow_detector import FlowDetector
from flowlantern.models.matrix import build_feature_matrix
from flowlantern.operators.encoding import with_duration, with_indicators
from flowlantern.operators.fan import with_fan_counts
from flowlantern.operators.features import (
    MEAN_PACKET_SIZE_COLUMNS,
    RULE_MEASURES,
    RULE_PERCENTILES,
    Thresholds,
    rule_flags,
)
from flowlantern.operators.quantiles import compute_exact_thresholds
from flowlantern.operators.relational import deduplicate_within_batches
from flowlantern.operators.scaling import Scaler
from flowlantern.plans.intake import EnrichedFlowTable
from flowlantern.plans.studies import SCORE_COLUMNS
from flowlantern.runtime import materialize, session_settings
from flowlantern.schema import (
    APPLICATION,
    CAPTURE_FLOW_KEY,
    CAPTURE_FLOW_SCHEMA,
    FEATURE_SCHEMA,
    FIRST_SEEN,
    FLOW_SCHEMA,
    SCORE_SCHEMA,
    build_schema,
)
from flowlantern.sources.change_log import ChangeLog, build_hour_partition_filter
from flowlantern.sources.tables import read_table, write_table
from flowlantern.streaming.job import StreamJob
from flowlantern.streaming.metering import CaptureIngest
from flowlantern.streaming.totals import RunningTotals

ALERT_RULES = (
    "potential_scan",
    "potential_ddos",
    "potential_exfiltration",
    "potential_broadcast_attack",
    "suspicious_port_protocol",
)


def save_rule_thresholds(flows: DataFrame, path: str) -> None:
    """Save the percentile thresholds and scaler fitted on ``flows`` for use by ``RuleAlerts``."""
    measures = with_duration(with_fan_counts(flows)).select(
        *RULE_MEASURES, *MEAN_PACKET_SIZE_COLUMNS
    )
    measures = materialize(measures)
    write_table(
        compute_exact_thresholds(measures, RULE_PERCENTILES), f"{path}/thresholds"
    )
    write_table(
        Scaler.fit(measures, MEAN_PACKET_SIZE_COLUMNS).to_table(flows.sparkSession),
        f"{path}/scaler",
    )


class RuleAlerts(StreamJob):
    """Append one alert per flow and triggered rule, using thresholds from ``save_rule_thresholds``.

    A new flow can push an earlier flow's fan count over a threshold, so updated flows are
    re-evaluated. Counts never decrease, so alerts never need to be retracted.
    """

    def __init__(self, spark: SparkSession, folder: str, rules_path: str):
        super().__init__(spark, folder)
        self.thresholds = Thresholds.from_table(
            read_table(spark, f"{rules_path}/thresholds")
        )
        self.scaler = Scaler.from_table(read_table(spark, f"{rules_path}/scaler"))
        self.flows = EnrichedFlowTable(spark, f"{folder}/flows")
        schema = StructType.fromDDL(
            f"flow_id long, rule string, src_ip string, dst_ip string, {FIRST_SEEN} long"
        )
        self.alerts = ChangeLog(
            spark, f"{folder}/alerts", schema, time_column=FIRST_SEEN
        )

    def watch(self, input_dir: str) -> DataFrame:
        return self.watch_parquet(input_dir, FLOW_SCHEMA)

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.flows.merge(batch_id, rows)
        changed_flows = self.flows.log.changes(batch_id)
        flags = rule_flags(self.thresholds)
        triggered_rules = array_compact(
            array(*[when(flags[rule] == 1, rule) for rule in ALERT_RULES])
        )
        encoded_flows = with_indicators(self.scaler.apply(with_duration(changed_flows)))
        existing_alerts = self.alerts.read(
            build_hour_partition_filter(changed_flows, col(FIRST_SEEN), col(FIRST_SEEN))
        )
        alerts = encoded_flows.withColumn("rule", explode(triggered_rules))
        self.alerts.commit(
            batch_id, alerts.join(existing_alerts, ["flow_id", "rule"], "left_anti")
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


class ModelScoring(StreamJob):
    """Score incoming feature rows with a saved detector and append the predictions."""

    def __init__(self, spark: SparkSession, folder: str, detector_path: str):
        super().__init__(spark, folder)
        self.detector = Detector.load(spark, detector_path)
        self.scores = ChangeLog(spark, f"{folder}/scores", build_schema(SCORE_COLUMNS))

    def watch(self, input_dir: str) -> DataFrame:
        return self.watch_parquet(input_dir, FEATURE_SCHEMA)

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.scores.commit(batch_id, self.detector.score(build_feature_matrix(rows)))

    def read(self) -> DataFrame:
        return self.scores.read()


class CaptureDetection(CaptureIngest):
    """Maintain a saved ``FlowDetector``'s predictions for all flows in a watched capture folder.

    Fan counts span all captures, so a new file can change the features of existing flows. Only
    the affected flows are rescored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, services: DataFrame, detector_path: str
    ):
        super().__init__(spark, folder, services)
        self.detector = FlowDetector.load(spark, detector_path)
        self.enriched = EnrichedFlowTable(
            spark, f"{folder}/enriched", CAPTURE_FLOW_SCHEMA.names, key=CAPTURE_FLOW_KEY
        )
        metadata_schema = build_schema(
            (*CAPTURE_FLOW_KEY, "src_ip", "dst_ip", FIRST_SEEN, APPLICATION)
        )
        prediction_schema = StructType.fromDDL(
            "features array<double>, score double, prediction int"
        )
        schema = StructType([*metadata_schema, *prediction_schema])
        self.verdicts = ChangeLog(
            spark, f"{folder}/verdicts", schema, CAPTURE_FLOW_KEY, FIRST_SEEN
        )

    def ingest(self, captures: DataFrame, batch_id: int) -> None:
        super().ingest(captures, batch_id)
        self.enriched.merge(batch_id, self.flows.changes(batch_id))
        self.verdicts.commit(
            batch_id, self.detector.score(self.enriched.log.changes(batch_id))
        )

    def read(self) -> DataFrame:
        return self.verdicts.read()


class ErrorMonitor(StreamJob):
    """Deduplicate a score log and maintain error counts per run and application.

    Duplicates can arrive arbitrarily late, so keys are never evicted from state. Since unbounded
    state would outgrow the heap, it is kept in RocksDB, on executor disks and in the checkpoint.
    ``state_partitions`` is fixed when the query first starts and cannot be changed later.
    """

    _ROCKSDB = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )

    def __init__(self, spark: SparkSession, folder: str, state_partitions: int):
        super().__init__(spark, folder)
        self.settings = {
            "spark.sql.shuffle.partitions": str(state_partitions),
            "spark.sql.streaming.stateStore.providerClass": self._ROCKSDB,
        }
        aggregations = {
            "failed": count_if(~is_scored()),
            "scored": count_if(is_scored()),
            "attacks": count_if(is_scored() & (col("label") == 1)),
            "errors": count_if(is_scored() & col("is_error")),
            "false_negatives": count_if(is_scored() & col("is_false_negative")),
        }
        key_schema = build_schema(("run_id", APPLICATION))
        self.totals = RunningTotals(spark, f"{folder}/counts", key_schema, aggregations)

    def watch(self, input_dir: str) -> DataFrame:
        scores = deduplicate_within_batches(self.watch_parquet(input_dir, SCORE_SCHEMA))
        return scores.dropDuplicates(["flow_id", "run_id"])

    def start(self, input_dir: str, **trigger: str | bool) -> StreamingQuery:
        # A streaming query copies the session config at startup.
        with session_settings(self.spark, self.settings):
            return super().start(input_dir, **trigger)

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.totals.add(batch_id, flag_errors(rows))

    def read(self) -> DataFrame:
        miss_rate = try_divide(100 * col("false_negatives"), "attacks")
        return self.totals.log.read().withColumn("miss_rate", miss_rate)
