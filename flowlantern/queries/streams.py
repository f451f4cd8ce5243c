"""Queries that replay a stored table through a streaming job and return the final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowlantern.models.detector import Detector
from flowlantern.models.flow_detector import FlowDetector
from flowlantern.operators.splits import is_train
from flowlantern.queries.datasets import load_training_set, load_full_matrix
from flowlantern.queries.features import STAGES_SQL
from flowlantern.queries.traffic import FAN_COUNTS_TEMPLATE_SQL, LABEL_SQL, MATCH_SQL
from flowlantern.runtime import new_shared_path, estimate_num_partitions
from flowlantern.sources.captures import restore_files
from flowlantern.sources.tables import load_table
from flowlantern.streaming.detection import (
    ALERT_RULES,
    CaptureDetection,
    ErrorMonitor,
    ModelScoring,
    RuleAlerts,
    save_rule_thresholds,
)
from flowlantern.streaming.enrichment import AttackCounter, FanCounter, Relabeller
from flowlantern.streaming.metering import CaptureIngest, FlowMeter
from flowlantern.streaming.replay import replay


def stream_capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all capture files from a watched directory and return the raw flow table."""
    services = load_table(spark, data_dir, "port_services")
    job = CaptureIngest(spark, new_shared_path(spark, "capture-ingest"), services)
    replay(
        job,
        load_table(spark, data_dir, "capture_files"),
        F.hash("path"),
        deliver=restore_files,
    )
    return job.read()


def stream_capture_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify flows from a watched directory using a detector pretrained on metered flows."""
    flows, ground_truth, services, capture_files = (
        load_table(spark, data_dir, name)
        for name in ("flows", "ground_truth", "port_services", "capture_files")
    )
    job_dir = new_shared_path(spark, "capture-detection")
    FlowDetector.fit(flows, ground_truth).save(f"{job_dir}/detector")
    job = CaptureDetection(spark, job_dir, services, f"{job_dir}/detector")
    replay(job, capture_files, F.hash("path"), deliver=restore_files)
    return job.read()


def stream_flow_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble flows from a packet stream and return them once the stream ends."""
    job = FlowMeter(spark, new_shared_path(spark, "flow-meter"))
    replay(job, load_table(spark, data_dir, "packets"), col("packet_no"))
    job.close()
    return job.read()


def stream_fan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fan counts over a flow stream, excluding flows more than ten minutes late."""
    job = FanCounter(spark, new_shared_path(spark, "fan-counter"))
    replay(job, load_table(spark, data_dir, "flows"), col("received_ms"))
    return job.read()


_ON_TIME_SQL = "{0}.received_ms - {0}.bidirectional_first_seen_ms <= 600000"
TIMELY_FAN_METRICS_SQL = f"""
SELECT flow_id, {FAN_COUNTS_TEMPLATE_SQL.format(reach=5000, counted=_ON_TIME_SQL.format("w"))}
FROM flows f WHERE {_ON_TIME_SQL.format("f")}"""


def stream_attack_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate traffic and attack totals per minute and application."""
    ground_truth = load_table(spark, data_dir, "ground_truth")
    job = AttackCounter(spark, new_shared_path(spark, "attack-counter"), ground_truth)
    replay(job, load_table(spark, data_dir, "flows"), col("received_ms"))
    return job.read()


ATTACKS_PER_MINUTE_SQL = f"""
SELECT floor(bidirectional_first_seen_ms / 60000)::BIGINT * 60000 AS minute_ms, application_name,
       count(*) AS flows, sum(bidirectional_bytes)::BIGINT AS bytes,
       sum(label)::BIGINT AS attack_flows, sum(label * bidirectional_bytes)::BIGINT AS attack_bytes
FROM (SELECT *, {LABEL_SQL} AS label FROM flows f) GROUP BY ALL"""


def stream_truth_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel stored flows from late-arriving attack reports and return the final labels."""
    job = Relabeller(spark, new_shared_path(spark, "relabeller"))
    job.store_flows(load_table(spark, data_dir, "flows"))
    ground_truth = load_table(spark, data_dir, "ground_truth")
    replay(job, ground_truth, F.hash(*ground_truth.columns))
    return job.read()


FIRST_REPORTS_SQL = f"""
SELECT flow_id, (count(first_timestamp_ms) > 0)::INT AS label,
       min(first_timestamp_ms) AS reported_from_ms
FROM flows f LEFT JOIN ground_truth g ON {MATCH_SQL} GROUP BY flow_id"""


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the five alert rules to a flow stream using precomputed thresholds."""
    flows = load_table(spark, data_dir, "flows")
    job_dir = new_shared_path(spark, "rule-alerts")
    save_rule_thresholds(flows, f"{job_dir}/rules")
    job = RuleAlerts(spark, job_dir, f"{job_dir}/rules")
    replay(job, flows, col("received_ms"))
    return job.read()


RULE_ALERTS_SQL = f"""{STAGES_SQL}
SELECT flow_id, rule, src_ip, dst_ip, bidirectional_first_seen_ms
FROM (FROM flags UNPIVOT (fired FOR rule IN ({", ".join(ALERT_RULES)})))
JOIN flows USING (flow_id) WHERE fired = 1"""


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of all feature rows with the saved forest model and add each row's split."""
    features = load_full_matrix(spark, data_dir)
    job_dir = new_shared_path(spark, "model-scoring")
    Detector.fit(features.filter(is_train())).save(f"{job_dir}/detector")
    job = ModelScoring(spark, job_dir, f"{job_dir}/detector")
    replay(job, load_training_set(spark, data_dir), col("bidirectional_last_seen_ms"))
    return (
        job.read()
        .join(features.select("flow_id", "split"), "flow_id")
        .select("flow_id", "split", "label", "score", "prediction")
    )


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors and false negatives per run and application from a stream of scores."""
    scores = load_table(spark, data_dir, "flow_scores")
    num_partitions = estimate_num_partitions(scores, rows_per_task=50_000)
    job = ErrorMonitor(spark, new_shared_path(spark, "error-monitor"), num_partitions)
    replay(job, scores, col("flow_id"))
    return job.read()


ERROR_COUNTS_SQL = """
SELECT run_id, application_name, count(*) FILTER (NOT ok) AS failed, count(*) FILTER (ok) AS scored,
       count(*) FILTER (ok AND label = 1) AS attacks,
       count(*) FILTER (ok AND label <> prediction) AS errors,
       count(*) FILTER (ok AND label > prediction) AS false_negatives,
       100 * false_negatives / nullif(attacks, 0) AS miss_rate
FROM (SELECT DISTINCT *, score IS NOT NULL AND prediction IS NOT NULL AS ok FROM flow_scores)
GROUP BY run_id, application_name"""
