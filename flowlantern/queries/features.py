"""Queries that encode and scale flow records and derive the detection features."""

from pyspark.sql import DataFrame, SparkSession

from flowlantern.functions.vectors import feature_array
from flowlantern.operators import features
from flowlantern.operators.encoding import with_duration, with_indicators
from flowlantern.operators.fan import with_fan_counts
from flowlantern.operators.features import (
    MEAN_PACKET_SIZE_COLUMNS,
    RULE_MEASURES,
    RULE_PERCENTILES,
    Thresholds,
)
from flowlantern.operators.quantiles import (
    compute_approximate_thresholds,
    compute_exact_thresholds,
)
from flowlantern.operators.scaling import Scaler
from flowlantern.plans.preparation import build_features
from flowlantern.queries.traffic import FAN_COUNTS_SQL, LABEL_SQL
from flowlantern.runtime import materialize, new_shared_path
from flowlantern.schema import (
    APPLICATION,
    BYTES,
    CATEGORIES,
    DERIVED_MEASURES,
    DURATION,
    FAN_COUNTS,
    FEATURES,
    FIVE_TUPLE,
    IDENTIFIERS,
    INDICATORS,
    MEASURES,
    PACKETS,
    STATISTICS,
)
from flowlantern.sources.tables import load_table

FEATURE_LIST_SQL = f"[{', '.join(f'{name}::DOUBLE' for name in FEATURES)}]"

_OCTET_SQL = "try_cast(regexp_extract(split_part({}, '.', 1), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)"
_IP_CLASS_SQL = """
    CASE WHEN {0} < 0 THEN 'unknown' WHEN {0} < 128 THEN 'a' WHEN {0} < 192 THEN 'b'
         WHEN {0} < 224 THEN 'c' WHEN {0} < 240 THEN 'd' WHEN {0} < 256 THEN 'e'
         ELSE 'unknown' END"""
_PORT_CLASS_SQL = """
    CASE WHEN {0} < 0 THEN 'unknown' WHEN {0} < 1024 THEN 'well_known'
         WHEN {0} < 49152 THEN 'registered' WHEN {0} < 65536 THEN 'dynamic' ELSE 'unknown' END"""
_INDICATORS_SQL = ", ".join(
    f"{name}::TEXT = '{value}' AS {name}_{value}"
    for name, values in CATEGORIES.items()
    for value in values
)
_Z_SCORES_SQL = ", ".join(
    f"""if(min({name}) OVER () = max({name}) OVER (), {name} * 0e0,
           ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS {name}"""
    for name in MEASURES
)
_DERIVED_SQL = """
    fan_out_src / nullif(fan_in_src + 1e-6, 0) AS fan_ratio_src,
    fan_out_dst / nullif(fan_in_dst + 1e-6, 0) AS fan_ratio_dst,
    (fan_in_src + fan_out_src)::DOUBLE AS fan_total_src,
    (fan_in_dst + fan_out_dst)::DOUBLE AS fan_total_dst,
    abs(fan_total_src - fan_total_dst) AS connection_asymmetry,
    fan_total_src * fan_total_dst AS connection_intensity,
    src2dst_mean_piat_ms / nullif(dst2src_mean_piat_ms + 1e-6, 0) AS piat_ratio_src2dst,
    bidirectional_stddev_piat_ms / nullif(bidirectional_mean_piat_ms + 1e-6, 0)
        AS piat_ratio_stddev,
    1 - piat_ratio_stddev AS timing_regularity,
    bidirectional_packets / nullif(bidirectional_duration_ms + 1e-6, 0) AS burst_factor,
    src2dst_mean_ps / nullif(dst2src_mean_ps + 1e-6, 0) AS ps_ratio_src2dst,
    bidirectional_stddev_ps / nullif(bidirectional_mean_ps + 1e-6, 0) AS ps_variation_ratio,
    bidirectional_bytes / nullif(bidirectional_packets + 1e-6, 0) AS flow_efficiency,
    1 - ps_variation_ratio AS flow_regularity"""
_PERCENTILE_SQL = "(SELECT quantile_cont({}::DOUBLE, {} / 100) FROM measured)"
_ABOVE_SQL = "m.{0} > " + _PERCENTILE_SQL.format("{0}", "{1}")
_BELOW_SQL = "m.{0} < " + _PERCENTILE_SQL.format("{0}", "{1}")

STAGES_SQL = f"""
WITH timed AS (
    SELECT *, bidirectional_last_seen_ms - bidirectional_first_seen_ms AS {DURATION} FROM flows),
measured AS (SELECT *, {FAN_COUNTS_SQL} FROM timed f),
scaled AS (SELECT flow_id, {_Z_SCORES_SQL} FROM measured),
derived AS (SELECT flow_id, {_DERIVED_SQL} FROM scaled),
classes AS (
    SELECT flow_id, if(protocol IN (1, 6, 17, 89, 132), protocol, 0) AS protocol,
           {_IP_CLASS_SQL.format(_OCTET_SQL.format("src_ip"))} AS src_ip_class,
           {_IP_CLASS_SQL.format(_OCTET_SQL.format("dst_ip"))} AS dst_ip_class,
           {_PORT_CLASS_SQL.format("src_port")} AS src_port_class,
           {_PORT_CLASS_SQL.format("dst_port")} AS dst_port_class
    FROM flows),
indicators AS (SELECT flow_id, {_INDICATORS_SQL} FROM classes),
tests AS (
    SELECT flow_id, src_ip_class || dst_ip_class IN ('ac', 'ca') AS ip_class_mismatch,
           dst_ip_class = 'd' AND {_ABOVE_SQL.format(PACKETS, 95)} AS potential_broadcast_attack,
           m.protocol = 17 AND dst_port_class = 'well_known' AND {_BELOW_SQL.format(PACKETS, 10)}
               AS suspicious_port_protocol,
           m.protocol NOT IN (6, 17) AS protocol_anomaly,
           {_ABOVE_SQL.format("fan_out_dst", 95)} AND {_BELOW_SQL.format(PACKETS, 5)}
               AND {_BELOW_SQL.format(DURATION, 5)} AS potential_scan,
           {_ABOVE_SQL.format("fan_in_dst", 95)} AND {_ABOVE_SQL.format(PACKETS, 95)}
               AND {_BELOW_SQL.format("bidirectional_mean_piat_ms", 5)} AS potential_ddos,
           {_ABOVE_SQL.format(BYTES, 95)} AND z.dst2src_mean_ps < 1e-1 * z.src2dst_mean_ps
               AS potential_exfiltration
    FROM measured m JOIN scaled z USING (flow_id) JOIN classes USING (flow_id)),
flags AS (SELECT flow_id, coalesce(COLUMNS(* EXCLUDE flow_id)::INT, 0) FROM tests)"""


def _load_flows_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_duration(load_table(spark, data_dir, "flows"))


def _load_flows_with_fan_counts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load flows with fan-in/fan-out counts, materializing ``columns`` to avoid recomputation."""
    return materialize(
        with_fan_counts(_load_flows_with_duration(spark, data_dir)).select(*columns)
    )


def encode_flow_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's duration and one-hot encoded IP classes, protocol and port ranges."""
    return with_indicators(_load_flows_with_duration(spark, data_dir)).select(
        "flow_id", DURATION, *INDICATORS
    )


FLOW_CATEGORIES_SQL = f"""{STAGES_SQL}
SELECT flow_id, {DURATION}, i.* EXCLUDE flow_id FROM timed JOIN indicators i USING (flow_id)"""


def standardize_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each flow's 19 numeric measures to z-scores computed over the whole table."""
    flows = _load_flows_with_fan_counts(spark, data_dir, "flow_id", *MEASURES)
    return Scaler.fit(flows, MEASURES).apply(flows)


STANDARDIZED_FLOWS_SQL = f"{STAGES_SQL} SELECT * FROM scaled"


def rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact percentile thresholds used by the detection rules."""
    return compute_exact_thresholds(
        _load_flows_with_fan_counts(spark, data_dir, *RULE_MEASURES), RULE_PERCENTILES
    )


RULE_THRESHOLDS_SQL = STAGES_SQL + " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, {percentile} AS percentile, count({measure}) AS value_count,
               quantile_cont({measure}::DOUBLE, {percentile} / 100) AS threshold FROM measured"""
    for measure, percentile in RULE_PERCENTILES
)


def approx_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the rule thresholds in one pass, with a relative rank error of at most 1e-4."""
    return compute_approximate_thresholds(
        with_fan_counts(_load_flows_with_duration(spark, data_dir)), RULE_PERCENTILES
    )


def connection_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each flow's connection features from scaled fan counts and IP address classes."""
    flows = _load_flows_with_fan_counts(
        spark, data_dir, "flow_id", *FIVE_TUPLE, PACKETS, *FAN_COUNTS
    )
    thresholds = Thresholds.fit(flows, [(PACKETS, 95)])
    columns = features.connection_measures() | features.connection_flags(thresholds)
    encoded = with_indicators(Scaler.fit(flows, FAN_COUNTS).apply(flows))
    return encoded.withColumns(columns).select("flow_id", *columns)


CONNECTION_FEATURES_SQL = f"""{STAGES_SQL}
SELECT flow_id, fan_ratio_src, fan_ratio_dst, fan_total_src, fan_total_dst, connection_asymmetry,
       connection_intensity, ip_class_mismatch, potential_broadcast_attack
FROM derived JOIN flags USING (flow_id)"""


def timing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive timing features from scaled inter-arrival times, packet counts and durations."""
    flows = _load_flows_with_duration(spark, data_dir)
    columns = features.timing_measures()
    input_cols = [
        PACKETS,
        DURATION,
        *(name for name in STATISTICS if name.endswith("_piat_ms")),
    ]
    return (
        Scaler.fit(flows, input_cols)
        .apply(flows)
        .withColumns(columns)
        .select("flow_id", *columns)
    )


TIMING_FEATURES_SQL = f"""{STAGES_SQL}
SELECT flow_id, piat_ratio_src2dst, piat_ratio_stddev, timing_regularity, burst_factor
FROM derived"""


def protocol_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag very small UDP flows to well-known ports, and flows with unusual protocols."""
    flows = load_table(spark, data_dir, "flows")
    columns = features.protocol_flags(Thresholds.fit(flows, [(PACKETS, 10)]))
    return with_indicators(flows).withColumns(columns).select("flow_id", *columns)


PROTOCOL_FEATURES_SQL = f"""{STAGES_SQL}
SELECT flow_id, suspicious_port_protocol, protocol_anomaly FROM flags"""


def packet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive packet size features from scaled size statistics, packet counts and byte counts."""
    flows = load_table(spark, data_dir, "flows")
    columns = features.packet_measures()
    input_cols = [
        PACKETS,
        BYTES,
        *(name for name in STATISTICS if name.endswith("_ps")),
    ]
    return (
        Scaler.fit(flows, input_cols)
        .apply(flows)
        .withColumns(columns)
        .select("flow_id", *columns)
    )


PACKET_FEATURES_SQL = f"""{STAGES_SQL}
SELECT flow_id, ps_ratio_src2dst, ps_variation_ratio, flow_efficiency, flow_regularity
FROM derived"""


def behavior_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag potential scans, DDoS attacks and data exfiltration using whole-table percentiles."""
    flows = _load_flows_with_fan_counts(
        spark, data_dir, "flow_id", *RULE_MEASURES, *MEAN_PACKET_SIZE_COLUMNS
    )
    columns = features.behavior_flags(Thresholds.fit(flows))
    scaled = Scaler.fit(flows, MEAN_PACKET_SIZE_COLUMNS).apply(flows)
    return scaled.withColumns(columns).select("flow_id", *columns)


BEHAVIOR_FLAGS_SQL = f"""{STAGES_SQL}
SELECT flow_id, potential_scan, potential_ddos, potential_exfiltration FROM flags"""


def unscaled_flow_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 derived measures from unscaled values, preserving their physical meaning."""
    flows = with_fan_counts(_load_flows_with_duration(spark, data_dir))
    return flows.withColumns(features.derived_measures()).select(
        "flow_id", *DERIVED_MEASURES
    )


UNSCALED_RATIOS_SQL = f"{STAGES_SQL} SELECT flow_id, {_DERIVED_SQL} FROM measured"


def build_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich, label and encode flow records and derive all features, persisting each stage."""
    flows, ground_truth = (
        load_table(spark, data_dir, name) for name in ("flows", "ground_truth")
    )
    return build_features(
        flows, ground_truth, new_shared_path(spark, "features")
    ).select(
        "flow_id", *IDENTIFIERS, APPLICATION, "label", feature_array().alias("features")
    )


FLOW_FEATURES_SQL = f"""{STAGES_SQL},
labelled AS (
    SELECT flow_id, {", ".join(IDENTIFIERS)}, application_name, {LABEL_SQL} AS label FROM flows f)
SELECT labelled.*, {FEATURE_LIST_SQL} AS features
FROM labelled JOIN scaled USING (flow_id) JOIN indicators USING (flow_id)
JOIN derived USING (flow_id) JOIN flags USING (flow_id)"""
