"""Column names and schemas of the tables that the jobs read and write."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PACKETS = "bidirectional_packets"
BYTES = "bidirectional_bytes"
FIRST_SEEN = "bidirectional_first_seen_ms"
LAST_SEEN = "bidirectional_last_seen_ms"
DURATION = "bidirectional_duration_ms"
APPLICATION = "application_name"

ENDPOINTS = ("src_ip", "dst_ip", "src_port", "dst_port")
FIVE_TUPLE = (*ENDPOINTS, "protocol")
IDENTIFIERS = (*ENDPOINTS, FIRST_SEEN, LAST_SEEN)
CAPTURE_FLOW_KEY = ("capture_id", "first_packet_no")

# "ps" is packet size in bytes; "piat_ms" is packet inter-arrival time in milliseconds.
STATISTICS = tuple(
    f"{direction}_{statistic}_{metric}"
    for metric in ("ps", "piat_ms")
    for direction in ("bidirectional", "src2dst", "dst2src")
    for statistic in ("mean", "stddev")
)
RAW_FIELDS = (
    *FIVE_TUPLE,
    APPLICATION,
    PACKETS,
    BYTES,
    FIRST_SEEN,
    LAST_SEEN,
    *STATISTICS,
)
FAN_COUNTS = ("fan_in_src", "fan_out_src", "fan_in_dst", "fan_out_dst")
MEASURES = (PACKETS, BYTES, DURATION, *STATISTICS, *FAN_COUNTS)

# Classful IPv4 ranges by first octet, IANA port ranges, and the IP protocols
# that have their own indicator column: ICMP, TCP, UDP, OSPF and SCTP.
IP_CLASSES = {
    "a": (0, 127),
    "b": (128, 191),
    "c": (192, 223),
    "d": (224, 239),
    "e": (240, 255),
}
PORT_CLASSES = {
    "well_known": (0, 1023),
    "registered": (1024, 49151),
    "dynamic": (49152, 65535),
}
COMMON_PROTOCOLS = (1, 6, 17, 89, 132)
OTHER_PROTOCOL = 0
UNKNOWN_CLASS = "unknown"

# The values of each categorical column, one-hot encoded as "<column>_<value>".
CATEGORIES = {
    "src_ip_class": (*IP_CLASSES, UNKNOWN_CLASS),
    "dst_ip_class": (*IP_CLASSES, UNKNOWN_CLASS),
    "protocol": (OTHER_PROTOCOL, *COMMON_PROTOCOLS),
    "src_port_class": (*PORT_CLASSES, UNKNOWN_CLASS),
    "dst_port_class": (*PORT_CLASSES, UNKNOWN_CLASS),
}
INDICATORS = tuple(
    f"{name}_{value}" for name, values in CATEGORIES.items() for value in values
)

DERIVED_MEASURES = (
    "fan_ratio_src",
    "fan_ratio_dst",
    "fan_total_src",
    "fan_total_dst",
    "connection_asymmetry",
    "connection_intensity",
    "piat_ratio_src2dst",
    "piat_ratio_stddev",
    "timing_regularity",
    "burst_factor",
    "ps_ratio_src2dst",
    "ps_variation_ratio",
    "flow_efficiency",
    "flow_regularity",
)
RULE_FLAGS = (
    "ip_class_mismatch",
    "potential_broadcast_attack",
    "suspicious_port_protocol",
    "protocol_anomaly",
    "potential_scan",
    "potential_ddos",
    "potential_exfiltration",
)
FEATURES = (*MEASURES, *INDICATORS, *DERIVED_MEASURES, *RULE_FLAGS)

_TYPES: dict[str, DataType] = {
    **dict.fromkeys(("capture_id", "src_ip", "dst_ip", APPLICATION), StringType()),
    **dict.fromkeys(("src_port", "dst_port", "protocol", "size"), IntegerType()),
    **dict.fromkeys(("label", "prediction", "fold", *RULE_FLAGS), IntegerType()),
    **dict.fromkeys(("flow_id", "run_id", "packet_no", "first_packet_no"), LongType()),
    **dict.fromkeys((FIRST_SEEN, LAST_SEEN, "ts_ms", "received_ms"), LongType()),
    **dict.fromkeys(
        ("first_timestamp_ms", "last_timestamp_ms", "reported_from_ms"), LongType()
    ),
    **dict.fromkeys((PACKETS, BYTES, DURATION, *FAN_COUNTS), LongType()),
    **dict.fromkeys((*STATISTICS, *DERIVED_MEASURES, "score"), DoubleType()),
    **dict.fromkeys(INDICATORS, BooleanType()),
}


def build_schema(columns: Iterable[str], scaled: bool = False) -> StructType:
    """Build the schema for the given columns. If ``scaled``, all measures are doubles."""
    return StructType(
        [
            StructField(
                name, DoubleType() if scaled and name in MEASURES else _TYPES[name]
            )
            for name in columns
        ]
    )


PACKET_SCHEMA = build_schema(("capture_id", "packet_no", "ts_ms", *FIVE_TUPLE, "size"))
FLOW_SCHEMA = build_schema(("flow_id", *RAW_FIELDS, "received_ms"))
CAPTURE_FLOW_SCHEMA = build_schema((*CAPTURE_FLOW_KEY, *RAW_FIELDS))
TRUTH_SCHEMA = build_schema(("first_timestamp_ms", "last_timestamp_ms", *FIVE_TUPLE))
FEATURE_SCHEMA = build_schema(
    ("flow_id", *IDENTIFIERS, APPLICATION, "label", *FEATURES), scaled=True
)
SCORE_SCHEMA = build_schema(
    ("flow_id", "run_id", APPLICATION, "fold", "label", "prediction", "score")
)
