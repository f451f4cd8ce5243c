"""Queries over decoded packets: conversations, sessions and flows."""

from pyspark.sql import DataFrame, SparkSession

from flowlantern.operators import assembly, conversations
from flowlantern.operators.applications import with_application
from flowlantern.plans.preparation import label_packets
from flowlantern.queries.traffic import FAN_COUNTS_SQL, LABEL_SQL
from flowlantern.runtime import new_shared_path
from flowlantern.schema import APPLICATION, RAW_FIELDS
from flowlantern.sources.tables import load_table, write_table

_KEYED_SQL = """
sent AS (
    SELECT capture_id, protocol, packet_no, ts_ms, size,
           {'ip': src_ip, 'port': coalesce(src_port, 0)} AS src,
           {'ip': dst_ip, 'port': coalesce(dst_port, 0)} AS dst
    FROM packets WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND protocol IS NOT NULL),
keyed AS (
    SELECT *, least(src, dst) AS a, greatest(src, dst) AS b,
           dense_rank() OVER (
               ORDER BY capture_id, protocol, least(src, dst), greatest(src, dst)) AS conversation
    FROM sent)"""

_SESSIONS_SQL = f"""{_KEYED_SQL},
moments AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY conversation ORDER BY ts_ms) AS silence
    FROM (SELECT DISTINCT conversation, ts_ms FROM keyed)),
sessions AS (
    SELECT *, max(ts_ms) FILTER (silence IS NULL OR silence >= 60000)
              OVER (PARTITION BY conversation ORDER BY ts_ms) AS session_start
    FROM moments)"""

_ASSIGNED_SQL = f"""{_SESSIONS_SQL},
starts AS (
    SELECT conversation, session_start, ts_ms AS flow_start,
           if(silence IS NULL, 'first', 'idle') AS reason
    FROM sessions WHERE ts_ms = session_start
    UNION ALL
    SELECT conversation, session_start, min(ts_ms), 'active'
    FROM starts JOIN sessions USING (conversation, session_start)
    WHERE ts_ms >= flow_start + 120000 GROUP BY conversation, session_start),
oriented AS (
    SELECT k.*, flow_start, reason, first(packet_no) OVER flow AS first_packet_no,
           first(src) OVER flow AS flow_src, first(dst) OVER flow AS flow_dst,
           src = first(src) OVER flow AS forward, ts_ms - lag(ts_ms) OVER flow AS gap
    FROM keyed k ASOF JOIN starts s ON k.conversation = s.conversation AND ts_ms >= flow_start
    WINDOW flow AS (PARTITION BY k.conversation, flow_start ORDER BY ts_ms, packet_no)),
assigned AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (
               PARTITION BY conversation, flow_start, forward ORDER BY ts_ms) AS one_way_gap
    FROM oriented)"""

_STATISTICS_SQL = ", ".join(
    f"coalesce({function}({value}) FILTER ({predicate}), 0) AS {direction}_{statistic}_{measure}"
    for measure, two_way_col, one_way_col in (
        ("ps", "size", "size"),
        ("piat_ms", "gap", "one_way_gap"),
    )
    for direction, predicate, value in (
        ("bidirectional", "true", two_way_col),
        ("src2dst", "forward", one_way_col),
        ("dst2src", "NOT forward", one_way_col),
    )
    for statistic, function in (("mean", "avg"), ("stddev", "stddev_samp"))
)

_SERVICE_SQL = """(
    SELECT min(s.application_name) FROM port_services s
    WHERE s.protocol = f.protocol AND s.port = f.{})"""


def conversation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by bidirectional conversation key, without applying timeouts."""
    return conversations.aggregate_conversations(load_table(spark, data_dir, "packets"))


CONVERSATION_TOTALS_SQL = f"""
WITH {_KEYED_SQL}
SELECT capture_id, protocol, a.ip AS a_ip, a.port AS a_port, b.ip AS b_ip, b.port AS b_port,
       count(*) FILTER (src = a) AS a_packets, sum(if(src = a, size, 0))::BIGINT AS a_bytes,
       count(*) FILTER (src <> a) AS b_packets, sum(if(src <> a, size, 0))::BIGINT AS b_bytes,
       min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM keyed GROUP BY ALL"""


def idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize conversations by a 60 s idle timeout only, so long connections are not split."""
    return assembly.sessionize_by_idle_timeout(load_table(spark, data_dir, "packets"))


IDLE_SESSIONS_SQL = f"""
WITH {_SESSIONS_SQL},
totals AS (
    SELECT capture_id, protocol, first(packet_no ORDER BY ts_ms, packet_no) AS first_packet_no,
           first(src ORDER BY ts_ms, packet_no) AS src, first(dst ORDER BY ts_ms, packet_no) AS dst,
           count(*) AS packets, sum(size)::BIGINT AS bytes,
           min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
    FROM keyed JOIN sessions USING (conversation, ts_ms)
    GROUP BY capture_id, protocol, conversation, session_start)
SELECT capture_id, first_packet_no, src.ip AS src_ip, dst.ip AS dst_ip, src.port AS src_port,
       dst.port AS dst_port, protocol, packets, bytes, first_ts_ms, last_ts_ms
FROM totals"""


def assemble_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble bidirectional flows and their statistics (60 s idle, 120 s active timeout)."""
    return assembly.assemble_flows(load_table(spark, data_dir, "packets"))


ASSEMBLED_FLOWS_SQL = f"""
WITH RECURSIVE {_ASSIGNED_SQL}
SELECT capture_id, first_packet_no, flow_src.ip AS src_ip, flow_dst.ip AS dst_ip,
       flow_src.port AS src_port, flow_dst.port AS dst_port, protocol,
       count(*) AS bidirectional_packets, sum(size)::BIGINT AS bidirectional_bytes,
       min(ts_ms) AS bidirectional_first_seen_ms, max(ts_ms) AS bidirectional_last_seen_ms,
       {_STATISTICS_SQL}
FROM assigned GROUP BY ALL"""


def assign_packets_to_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each packet a flow and direction, to trace suspicious flows back to their packets."""
    return assembly.assign_packets(load_table(spark, data_dir, "packets"))


PACKET_ASSIGNMENT_SQL = f"""
WITH RECURSIVE {_ASSIGNED_SQL}
SELECT capture_id, packet_no, first_packet_no, if(forward, 'src2dst', 'dst2src') AS direction,
       max(gap) FILTER (packet_no <> first_packet_no) AS gap_ms
FROM assigned GROUP BY ALL"""


def flows_per_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packets and flows per capture, including the flows started by each timeout type."""
    return assembly.count_flows_per_capture(load_table(spark, data_dir, "packets"))


FLOWS_PER_CAPTURE_SQL = f"""
WITH RECURSIVE {_ASSIGNED_SQL},
everything AS (SELECT capture_id, count(*) AS total FROM packets GROUP BY ALL)
SELECT capture_id, total AS packets, total - count(packet_no) AS skipped_packets,
       count(DISTINCT first_packet_no) AS flows,
       count(DISTINCT first_packet_no) FILTER (reason = 'first') AS opened_first,
       count(DISTINCT first_packet_no) FILTER (reason = 'idle') AS opened_idle,
       count(DISTINCT first_packet_no) FILTER (reason = 'active') AS opened_active
FROM everything LEFT JOIN assigned USING (capture_id) GROUP BY capture_id, total"""


def tag_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's application name, filling nulls from the port lookup table."""
    flows, services = (
        load_table(spark, data_dir, name) for name in ("flows", "port_services")
    )
    return with_application(flows, services).select(
        "flow_id", APPLICATION, "name_source"
    )


APPLICATION_TAGS_SQL = f"""
SELECT flow_id, coalesce(supplied, by_dst, by_src, 'Unknown') AS application_name,
       CASE WHEN supplied IS NOT NULL THEN 'supplied' WHEN by_dst IS NOT NULL THEN 'dst_port'
            WHEN by_src IS NOT NULL THEN 'src_port' ELSE 'none' END AS name_source
FROM (SELECT flow_id, f.application_name AS supplied, {_SERVICE_SQL.format("dst_port")} AS by_dst,
             {_SERVICE_SQL.format("src_port")} AS by_src
      FROM flows f)"""


def packets_to_labelled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble packets into flows and write them with application names, fan counts and labels."""
    table_names = ("packets", "port_services", "ground_truth")
    labelled = label_packets(
        *(load_table(spark, data_dir, name) for name in table_names)
    )
    return write_table(labelled, new_shared_path(spark, "labelled-flows"))


LABELLED_PACKET_FLOWS_SQL = f"""
WITH flows AS (
    SELECT *, coalesce({_SERVICE_SQL.format("dst_port")}, {_SERVICE_SQL.format("src_port")},
                       'Unknown') AS application_name
    FROM ({ASSEMBLED_FLOWS_SQL}) f)
SELECT capture_id, first_packet_no, {", ".join(RAW_FIELDS)}, {FAN_COUNTS_SQL}, {LABEL_SQL} AS label
FROM flows f"""
