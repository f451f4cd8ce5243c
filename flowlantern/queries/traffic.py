"""Queries over flow records: fan counts, attack labels, and the hosts involved in attacks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from flowlantern.operators.fan import (
    fan_aggregates,
    compute_host_peaks,
    with_fan_counts,
)
from flowlantern.operators.incidents import (
    compute_attack_chain_depths,
    find_host_components,
)
from flowlantern.operators.labels import (
    ADDRESS_KEYS,
    compute_report_coverage,
    with_label,
)
from flowlantern.operators.quality import select_flow_columns
from flowlantern.operators.relational import union_all
from flowlantern.plans.intake import merge_daily_loads
from flowlantern.plans.preparation import preview_labelled
from flowlantern.runtime import materialize, new_shared_path
from flowlantern.schema import APPLICATION, BYTES, FAN_COUNTS, FIRST_SEEN, RAW_FIELDS
from flowlantern.sources.tables import load_table

SWEPT_WINDOWS_S = (2, 10, 60)
SLOW_SCAN_WINDOW_S = 600

# Fan-in and fan-out for both endpoints of flow ``f``, over the flows ``w`` that start within
# ``reach`` ms of it and satisfy the ``counted`` predicate.
FAN_COUNTS_TEMPLATE_SQL = ", ".join(
    f"""(SELECT count(DISTINCT w.{peer_col}) FROM flows w
         WHERE w.{host_col} = f.{endpoint}_ip AND {{counted}}
           AND w.{FIRST_SEEN} BETWEEN f.{FIRST_SEEN} - {{reach}} AND f.{FIRST_SEEN} + {{reach}}
        ) AS fan_{direction}_{endpoint}"""
    for endpoint in ("src", "dst")
    for direction, host_col, peer_col in (
        ("in", "dst_ip", "src_ip"),
        ("out", "src_ip", "dst_ip"),
    )
)
FAN_COUNTS_SQL = FAN_COUNTS_TEMPLATE_SQL.format(reach=5000, counted="true")

# Join condition between attack report ``g`` and flow ``f``, and the label derived from it.
MATCH_SQL = """
    g.src_port = f.src_port AND g.dst_port = f.dst_port AND g.protocol = f.protocol
    AND g.first_timestamp_ms <= f.bidirectional_last_seen_ms
    AND g.last_timestamp_ms >= f.bidirectional_first_seen_ms"""
LABEL_SQL = f"(EXISTS (SELECT 1 FROM ground_truth g WHERE {MATCH_SQL}))::INT"

_FAN_SUMMARY_SQL = ", ".join(
    f"{function}({name}) AS {prefix}_{name}"
    for prefix, function in (("mean", "avg"), ("max", "max"))
    for name in FAN_COUNTS
)


def _load_labelled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = load_table(spark, data_dir, "flows")
    return with_label(flows, load_table(spark, data_dir, "ground_truth"))


def _load_enriched_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = select_flow_columns(load_table(spark, data_dir, "flows"))
    ground_truth = load_table(spark, data_dir, "ground_truth")
    return with_label(with_fan_counts(flows), ground_truth, looked_up=flows)


def fan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct peers for both endpoints of each flow in a centred ten-second window."""
    return with_fan_counts(load_table(spark, data_dir, "flows")).select(
        "flow_id", *FAN_COUNTS
    )


FAN_METRICS_SQL = f"SELECT flow_id, {FAN_COUNTS_SQL} FROM flows f"


def approx_fan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fan counts over a ten-minute window to detect slow scans.

    Approximate counts would suffice, but the cost of exact counts barely depends on window size.
    """
    flows = load_table(spark, data_dir, "flows")
    return with_fan_counts(flows, SLOW_SCAN_WINDOW_S).select("flow_id", *FAN_COUNTS)


TEN_MINUTE_FAN_METRICS_SQL = f"""
SELECT flow_id, {FAN_COUNTS_TEMPLATE_SQL.format(reach=300000, counted="true")} FROM flows f"""


def fan_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fan counts of attack and normal flows across three window sizes."""
    flows = materialize(
        _load_labelled_flows(spark, data_dir).select(
            "src_ip", "dst_ip", FIRST_SEEN, "label"
        )
    )
    fan_counts = union_all(
        with_fan_counts(flows, window_s).withColumn("window_s", lit(window_s))
        for window_s in SWEPT_WINDOWS_S
    )
    return fan_counts.groupBy("window_s", "label").agg(
        count("*").alias("flows"), *fan_aggregates()
    )


FAN_WINDOW_SWEEP_SQL = " UNION ALL ".join(
    f"""SELECT {window_s} AS window_s, label, count(*) AS flows, {_FAN_SUMMARY_SQL}
        FROM (SELECT {LABEL_SQL} AS label,
                     {FAN_COUNTS_TEMPLATE_SQL.format(reach=500 * window_s, counted="true")}
              FROM flows f)
        GROUP BY label""" for window_s in SWEPT_WINDOWS_S
)


def host_fan_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each host's peak fan-in and fan-out, with times, to spot scanners and flood victims."""
    return compute_host_peaks(load_table(spark, data_dir, "flows"))


HOST_FAN_PEAKS_SQL = f"""
WITH counted AS (SELECT src_ip, dst_ip, {FIRST_SEEN} AS t, {FAN_COUNTS_SQL} FROM flows f),
roles (host_ip, sent, t, fan_in, fan_out) AS (
    SELECT src_ip, true, t, fan_in_src, fan_out_src FROM counted
    UNION ALL SELECT dst_ip, false, t, fan_in_dst, fan_out_dst FROM counted)
SELECT host_ip, count(*) FILTER (sent) AS flows_sent, count(*) FILTER (NOT sent) AS flows_received,
       max(fan_in) AS peak_fan_in, first(t ORDER BY fan_in DESC, t) AS peak_fan_in_ms,
       max(fan_out) AS peak_fan_out, first(t ORDER BY fan_out DESC, t) AS peak_fan_out_ms
FROM roles GROUP BY host_ip"""


def merge_flow_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily flow loads and return the fan counts, flagging those revised by a later load."""
    merged = merge_daily_loads(
        load_table(spark, data_dir, "flows"), new_shared_path(spark, "enriched")
    )
    return merged.select("flow_id", *FAN_COUNTS, "revised")


_RECEIVED_BY_LOAD_DAY_SQL = (
    "floor(w.received_ms / 86400000) <= floor(f.received_ms / 86400000)"
)
MERGED_LOADS_SQL = f"""
WITH at_last AS ({FAN_METRICS_SQL}),
at_first AS (
    SELECT flow_id, {FAN_COUNTS_TEMPLATE_SQL.format(reach=5000, counted=_RECEIVED_BY_LOAD_DAY_SQL)}
    FROM flows f)
SELECT *, flow_id IN (SELECT flow_id FROM (FROM at_last EXCEPT FROM at_first)) AS revised
FROM at_last"""


def label_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label flows as attack or normal by matching ground truth on ports, protocol and time."""
    return _load_labelled_flows(spark, data_dir).select("flow_id", "label")


FLOW_LABELS_SQL = f"SELECT flow_id, {LABEL_SQL} AS label FROM flows f"


def label_flows_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label flows with and without IPs in the join key to flag possibly spurious matches."""
    flows, ground_truth = (
        load_table(spark, data_dir, name) for name in ("flows", "ground_truth")
    )
    port_labelled = with_label(flows, ground_truth, name="port_label")
    return with_label(
        port_labelled, ground_truth, ADDRESS_KEYS, "address_label", looked_up=flows
    ).selectExpr(
        "flow_id",
        "port_label",
        "address_label",
        "port_label <> address_label AS doubtful",
    )


ADDRESS_LABELS_SQL = f"""
SELECT *, port_label <> address_label AS doubtful
FROM (SELECT flow_id, {LABEL_SQL} AS port_label,
             (EXISTS (SELECT 1 FROM ground_truth g WHERE {MATCH_SQL}
                      AND g.src_ip = f.src_ip AND g.dst_ip = f.dst_ip))::INT AS address_label
      FROM flows f)"""


def truth_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching flows per attack report to find unmatched or overly broad reports."""
    flows = load_table(spark, data_dir, "flows")
    return compute_report_coverage(flows, load_table(spark, data_dir, "ground_truth"))


TRUTH_COVERAGE_SQL = f"""
SELECT g.*, count(flow_id) AS matched_flows,
       coalesce(sum(bidirectional_bytes), 0)::BIGINT AS matched_bytes
FROM (SELECT *, count(*) AS copies FROM ground_truth GROUP BY ALL) g
LEFT JOIN flows f ON {MATCH_SQL}
GROUP BY ALL"""


def preview_labelled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five flows, with fan counts and labels computed from the full tables."""
    flows = load_table(spark, data_dir, "flows")
    return preview_labelled(flows, load_table(spark, data_dir, "ground_truth"))


LABELLED_PREVIEW_SQL = f"""
SELECT flow_id, {", ".join(RAW_FIELDS)}, {FAN_COUNTS_SQL}, {LABEL_SQL} AS label
FROM flows f ORDER BY flow_id LIMIT 5"""


def attack_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic volume and fan counts between attack and normal flows per application."""
    return (
        _load_enriched_flows(spark, data_dir)
        .groupBy(APPLICATION, "label")
        .agg(count("*").alias("flows"), F.sum(BYTES).alias("bytes"), *fan_aggregates())
    )


ATTACK_PROFILE_SQL = f"""
SELECT application_name, label, count(*) AS flows, sum(bidirectional_bytes)::BIGINT AS bytes,
       {_FAN_SUMMARY_SQL}
FROM (SELECT *, {LABEL_SQL} AS label, {FAN_COUNTS_SQL} FROM flows f)
GROUP BY ALL"""


def attack_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into connected components of the attack graph to show each incident's scope."""
    return find_host_components(
        _load_labelled_flows(spark, data_dir).filter("label = 1")
    )


ATTACK_HOST_GROUPS_SQL = f"""
WITH RECURSIVE attacks AS (SELECT src_ip, dst_ip FROM flows f WHERE {LABEL_SQL} = 1),
links (host_ip, peer) AS (FROM attacks UNION SELECT dst_ip, src_ip FROM attacks),
reached (host_ip, origin) AS (
    SELECT host_ip, host_ip FROM links
    UNION SELECT peer, origin FROM reached JOIN links USING (host_ip)),
members AS (
    SELECT host_ip, min(origin) AS group_ip, count(*) AS group_hosts FROM reached GROUP BY ALL),
totals AS (
    SELECT group_ip, count(*) AS group_flows
    FROM attacks JOIN members ON src_ip = host_ip GROUP BY ALL)
SELECT host_ip, group_ip, group_hosts, group_flows FROM members JOIN totals USING (group_ip)"""


def attack_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's hop count from the nearest originating attacker in the attack graph."""
    return compute_attack_chain_depths(
        _load_labelled_flows(spark, data_dir).filter("label = 1")
    )


ATTACK_CHAIN_DEPTH_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT DISTINCT src_ip, dst_ip FROM flows f WHERE {LABEL_SQL} = 1 AND src_ip <> dst_ip),
reached (host_ip, hops, origin_ip) USING KEY (host_ip) AS (
    SELECT DISTINCT src_ip, 0, src_ip FROM steps WHERE src_ip NOT IN (SELECT dst_ip FROM steps)
    UNION ALL
    SELECT dst_ip, min(hops) + 1, min(origin_ip) FROM reached JOIN steps ON host_ip = src_ip
    WHERE dst_ip NOT IN (SELECT host_ip FROM recurring.reached) GROUP BY dst_ip)
SELECT host_ip, hops, origin_ip
FROM (SELECT src_ip AS host_ip FROM steps UNION SELECT dst_ip FROM steps)
LEFT JOIN reached USING (host_ip)"""
