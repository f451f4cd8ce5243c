"""Fan-in and fan-out: exact counts of a host's distinct peers in a centred sliding window.

Contacts from one host to another are grouped into *sessions*, split wherever the gap between
two contacts exceeds the window size. A window contains a peer if and only if it overlaps one of
that peer's sessions, and it can overlap at most one. So the distinct count at time ``t`` is::

    (sessions started by the window's end) - (sessions ended before the window's start)

This needs only two running sums and avoids self-joins, flow pairs and collecting peer sets.

Time is partitioned into periods that are processed independently, with contacts near a boundary
replicated into the adjacent period. This bounds skew: each group has at most one row per
millisecond of one period, however much traffic a flood victim receives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_set,
    count_if,
    explode,
    get,
    inline,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from flowlantern.functions.arithmetic import floor_to
from flowlantern.operators.relational import find_hot_keys, salted_join
from flowlantern.schema import FAN_COUNTS, FIRST_SEEN

WINDOW_S = 10
MIN_PERIOD_MS = 120_000


def half_window_ms(window_s: float) -> int:
    """Return the half-width of a centred window in milliseconds."""
    return int(window_s * 1000) // 2


def _distinct_contacts(flows: DataFrame, radius_ms: int, period_ms: int) -> DataFrame:
    """Return distinct (period, src_ip, dst_ip, at_ms) rows with session start and end flags."""
    start = col(FIRST_SEEN)
    periods = array(
        floor_to(start - radius_ms, period_ms), floor_to(start + radius_ms, period_ms)
    )

    def mark_boundaries(ts: Column, index: Column) -> Column:
        def gap_flag(neighbour_index: Column) -> Column:
            same_session = F.abs(get("times", neighbour_index) - ts) <= 2 * radius_ms
            return when(same_session, 0).otherwise(1)

        return struct(
            ts.alias("at_ms"),
            gap_flag(index - 1).alias("begins"),
            gap_flag(index + 1).alias("ends"),
        )

    return (
        flows.withColumn("period", explode(array_distinct(periods)))
        .groupBy("period", "src_ip", "dst_ip")
        .agg(sort_array(collect_set(start)).alias("times"))
        .select(
            "period", "src_ip", "dst_ip", inline(transform("times", mark_boundaries))
        )
    )


def host_fan_timeline(flows: DataFrame, window_s: float = WINDOW_S) -> DataFrame:
    """Return ``fan_in`` and ``fan_out`` per ``host_ip`` and flow start time (``at_ms``)."""
    radius_ms = half_window_ms(window_s)
    period_ms = max(MIN_PERIOD_MS, 2 * radius_ms + 1)
    endpoints = posexplode(array("dst_ip", "src_ip")).alias("outbound", "host_ip")
    outbound = col("outbound")
    inbound = 1 - col("outbound")
    boundary_counts = (
        _distinct_contacts(flows, radius_ms, period_ms)
        .select("period", "at_ms", "begins", "ends", endpoints)
        .groupBy("period", "host_ip", "at_ms")
        .agg(
            F.sum(inbound * col("begins")).alias("in_begins"),
            F.sum(inbound * col("ends")).alias("in_ends"),
            F.sum(outbound * col("begins")).alias("out_begins"),
            F.sum(outbound * col("ends")).alias("out_ends"),
        )
    )
    time_window = Window.partitionBy("period", "host_ip").orderBy("at_ms")
    through_window_end = time_window.rangeBetween(Window.unboundedPreceding, radius_ms)
    before_window_start = time_window.rangeBetween(
        Window.unboundedPreceding, -radius_ms - 1
    )

    def count_peers(direction: str) -> Column:
        ended = zeroifnull(F.sum(f"{direction}_ends").over(before_window_start))
        return (F.sum(f"{direction}_begins").over(through_window_end) - ended).alias(
            f"fan_{direction}"
        )

    return (
        boundary_counts.select(
            "period", "host_ip", "at_ms", count_peers("in"), count_peers("out")
        )
        .filter(col("period") == floor_to(col("at_ms"), period_ms))
        .drop("period")
    )


def with_fan_counts(flows: DataFrame, window_s: float = WINDOW_S) -> DataFrame:
    """Add fan-in and fan-out counts for each flow's source and destination hosts.

    The window is centred on the flow's first packet, has inclusive bounds, and includes the flow
    itself. ``flows`` is read three times, so materialize it first if it is expensive to compute.
    """
    timeline = host_fan_timeline(flows, window_s)
    # Duplicate records share their hosts and timestamp, so even this join key can be skewed.
    join_keys = flows.select(
        explode(array("src_ip", "dst_ip")).alias("host_ip"), FIRST_SEEN
    )
    enriched = flows
    hot_keys = find_hot_keys(join_keys, join_keys.columns)
    for side in ("src", "dst"):
        host_counts = timeline.toDF(
            f"{side}_ip", FIRST_SEEN, f"fan_in_{side}", f"fan_out_{side}"
        )
        enriched = salted_join(
            enriched, host_counts, [f"{side}_ip", FIRST_SEEN], "left", hot_keys
        )
    return enriched.select(*flows.columns, *FAN_COUNTS)


def fan_aggregates() -> list[Column]:
    """Return mean and maximum aggregate expressions for each fan count."""
    means = [avg(name).alias(f"mean_{name}") for name in FAN_COUNTS]
    return means + [F.max(name).alias(f"max_{name}") for name in FAN_COUNTS]


def compute_host_peaks(flows: DataFrame, window_s: float = WINDOW_S) -> DataFrame:
    """Return each host's flow counts, peak fan-in and fan-out, and each peak's earliest time."""
    endpoints = flows.select(
        posexplode(array("dst_ip", "src_ip")).alias("outbound", "host_ip")
    )
    combined = endpoints.unionByName(
        host_fan_timeline(flows, window_s), allowMissingColumns=True
    )

    def earliest_peak(column: str) -> Column:
        return F.max(struct(column, (-col("at_ms")).alias("earliness")))

    return combined.groupBy("host_ip").agg(
        count_if(col("outbound") == 1).alias("flows_sent"),
        count_if(col("outbound") == 0).alias("flows_received"),
        earliest_peak("fan_in")["fan_in"].alias("peak_fan_in"),
        (-earliest_peak("fan_in")["earliness"]).alias("peak_fan_in_ms"),
        earliest_peak("fan_out")["fan_out"].alias("peak_fan_out"),
        (-earliest_peak("fan_out")["earliness"]).alias("peak_fan_out_ms"),
    )
