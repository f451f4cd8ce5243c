"""Derived measures and rule flags, grouped into five feature families.

The input is encoded flows that already have duration, indicator and fan count columns. Both raw
values and z-scores are supported, as long as the thresholds were fitted on the same scale.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flowlantern.functions.arithmetic import flag, smoothed_ratio
from flowlantern.operators.quantiles import Percentile, compute_exact_thresholds
from flowlantern.operators.relational import create_constant_table
from flowlantern.schema import BYTES, DURATION, PACKETS

MEAN_GAP = "bidirectional_mean_piat_ms"

# The global percentiles used as rule thresholds.
RULE_PERCENTILES = (
    (PACKETS, 5),
    (PACKETS, 10),
    (PACKETS, 95),
    (BYTES, 95),
    ("fan_in_dst", 95),
    ("fan_out_dst", 95),
    (DURATION, 5),
    (MEAN_GAP, 5),
)
RULE_MEASURES = tuple(dict.fromkeys(measure for measure, _ in RULE_PERCENTILES))
# A large flow is flagged as exfiltration if its mean reply packet size is below this fraction of
# its mean forward packet size. This is the only rule whose flags differ on z-scores and raw values.
EXFILTRATION_REPLY_RATIO = 0.1
MEAN_PACKET_SIZE_COLUMNS = ("src2dst_mean_ps", "dst2src_mean_ps")


@dataclass(frozen=True)
class Thresholds:
    """Fitted percentile thresholds. Comparisons are strict and never true for a null threshold."""

    values: Mapping[Percentile, float | None]

    @classmethod
    def fit(
        cls, flows: DataFrame, percentiles: Sequence[Percentile] = RULE_PERCENTILES
    ) -> "Thresholds":
        """Compute exact percentile thresholds from ``flows``."""
        return cls.from_table(compute_exact_thresholds(flows, percentiles))

    @classmethod
    def from_table(cls, table: DataFrame) -> "Thresholds":
        """Load exact or approximate thresholds from a table with one row per percentile."""
        return cls(
            {(row.measure, row.percentile): row.threshold for row in table.collect()}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the fitted thresholds to a DataFrame for storage."""
        rows = [
            (*percentile, threshold) for percentile, threshold in self.values.items()
        ]
        return create_constant_table(
            spark, rows, "measure string, percentile int, threshold double"
        )

    def above(self, measure: str, percentile: int) -> Column:
        """Return whether ``measure`` is above the given percentile."""
        return col(measure) > self._threshold(measure, percentile)

    def below(self, measure: str, percentile: int) -> Column:
        """Return whether ``measure`` is below the given percentile."""
        return col(measure) < self._threshold(measure, percentile)

    def _threshold(self, measure: str, percentile: int) -> Column:
        return lit(self.values[measure, percentile]).cast("double")


FeatureFamily = Callable[[Thresholds], dict[str, Column]]


def connection_measures() -> dict[str, Column]:
    """Return measures of each endpoint's peer counts and the asymmetry between endpoints."""
    total_src = (col("fan_in_src") + col("fan_out_src")).cast("double")
    total_dst = (col("fan_in_dst") + col("fan_out_dst")).cast("double")
    return {
        "fan_ratio_src": smoothed_ratio("fan_out_src", "fan_in_src"),
        "fan_ratio_dst": smoothed_ratio("fan_out_dst", "fan_in_dst"),
        "fan_total_src": total_src,
        "fan_total_dst": total_dst,
        "connection_asymmetry": F.abs(total_src - total_dst),
        "connection_intensity": total_src * total_dst,
    }


def timing_measures() -> dict[str, Column]:
    """Return measures of inter-arrival time variation and packet rate."""
    variation = smoothed_ratio("bidirectional_stddev_piat_ms", MEAN_GAP)
    return {
        "piat_ratio_src2dst": smoothed_ratio(
            "src2dst_mean_piat_ms", "dst2src_mean_piat_ms"
        ),
        "piat_ratio_stddev": variation,
        "timing_regularity": 1 - variation,
        "burst_factor": smoothed_ratio(PACKETS, DURATION),
    }


def packet_measures() -> dict[str, Column]:
    """Return packet size measures: directional ratio, variation and bytes per packet."""
    variation = smoothed_ratio("bidirectional_stddev_ps", "bidirectional_mean_ps")
    return {
        "ps_ratio_src2dst": smoothed_ratio("src2dst_mean_ps", "dst2src_mean_ps"),
        "ps_variation_ratio": variation,
        "flow_efficiency": smoothed_ratio(BYTES, PACKETS),
        "flow_regularity": 1 - variation,
    }


def derived_measures() -> dict[str, Column]:
    """Return all 14 derived measures."""
    return connection_measures() | timing_measures() | packet_measures()


def connection_flags(thresholds: Thresholds) -> dict[str, Column]:
    """Flag traffic between class A and class C networks, and high-volume multicast flows."""
    a_to_c = col("src_ip_class_a") & col("dst_ip_class_c")
    c_to_a = col("src_ip_class_c") & col("dst_ip_class_a")
    return {
        "ip_class_mismatch": flag(a_to_c | c_to_a),
        "potential_broadcast_attack": flag(
            col("dst_ip_class_d") & thresholds.above(PACKETS, 95)
        ),
    }


def protocol_flags(thresholds: Thresholds) -> dict[str, Column]:
    """Flag very small UDP flows to well-known ports, and flows that are neither TCP nor UDP."""
    is_tcp = col("protocol_6")
    is_udp = col("protocol_17")
    is_well_known_udp = is_udp & col("dst_port_class_well_known")
    return {
        "suspicious_port_protocol": flag(
            is_well_known_udp & thresholds.below(PACKETS, 10)
        ),
        "protocol_anomaly": flag(~(is_tcp | is_udp)),
    }


def behavior_flags(
    thresholds: Thresholds, scan_fan_col: str = "fan_out_dst"
) -> dict[str, Column]:
    """Flag potential scans, DDoS attacks and data exfiltration.

    By default the scan rule uses the destination's fan-out, so it flags responses to a scanner.
    To flag the probes, pass ``scan_fan_col="fan_out_src"`` and fit that column's 95th percentile.
    """
    above, below = thresholds.above, thresholds.below
    is_asymmetric = col("dst2src_mean_ps") < EXFILTRATION_REPLY_RATIO * col(
        "src2dst_mean_ps"
    )
    return {
        "potential_scan": flag(
            above(scan_fan_col, 95) & below(PACKETS, 5) & below(DURATION, 5)
        ),
        "potential_ddos": flag(
            above("fan_in_dst", 95) & above(PACKETS, 95) & below(MEAN_GAP, 5)
        ),
        "potential_exfiltration": flag(above(BYTES, 95) & is_asymmetric),
    }


def rule_flags(thresholds: Thresholds) -> dict[str, Column]:
    """Return all seven rule flags."""
    return (
        connection_flags(thresholds)
        | protocol_flags(thresholds)
        | behavior_flags(thresholds)
    )


def with_derived_features(
    encoded_flows: DataFrame,
    thresholds: Thresholds,
    extra_families: Sequence[FeatureFamily] = (),
) -> DataFrame:
    """Add all derived measures, rule flags and ``extra_families`` columns in one projection.

    If two families define the same column name, the first takes precedence.
    """
    columns = derived_measures() | rule_flags(thresholds)
    for family in extra_families:
        for name, column in family(thresholds).items():
            columns.setdefault(name, column)
    return encoded_flows.withColumns(columns)
