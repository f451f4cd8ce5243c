"""Assemble packets into bidirectional flows.

Within a conversation ordered by (ts_ms, packet_no), a packet starts a new flow if it is the
first, if the preceding gap reaches the idle timeout, or if the current flow has reached the
active timeout. That packet's sender is the flow's source.

Packets are first pre-aggregated into *segments*: a conversation's packets within one time block,
divided at the block's active timeout split if it has one. A block is too short to contain an
idle timeout, so a segment always belongs to a single flow. Spark partially aggregates segments
before the shuffle. Flows are then built from at most two segments per block, so even a heavily
skewed conversation adds only two rows per minute to its window partition.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    lag,
    last,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flowlantern.functions.arithmetic import floor_to, sample_stddev, divide_or_zero
from flowlantern.operators.active_timeout import find_active_timeout_splits
from flowlantern.operators.conversations import (
    CONVERSATION_KEY,
    is_ip_packet,
    with_conversation_key,
)
from flowlantern.operators.relational import join_lookup_table
from flowlantern.runtime import materialize
from flowlantern.schema import (
    BYTES,
    CAPTURE_FLOW_KEY,
    FIRST_SEEN,
    FIVE_TUPLE,
    LAST_SEEN,
    PACKETS,
    STATISTICS,
)

FLOW_COLUMNS = (
    *CAPTURE_FLOW_KEY,
    *FIVE_TUPLE,
    PACKETS,
    BYTES,
    FIRST_SEEN,
    LAST_SEEN,
    *STATISTICS,
)
FLOW_START_REASONS = ("first", "idle", "active")

# Aggregates are computed over all packets and separately for each sending endpoint.
_SENDERS = ("all", "a", "b")
# Spark sorts by the first grouping column before comparing the others, so lead with a hash.
_HASHED_CONVERSATION_KEY = ("_talk", *CONVERSATION_KEY)


@dataclass(frozen=True)
class Timeouts:
    """Idle and active flow timeouts. With ``active_ms=None``, flow duration is unlimited."""

    idle_ms: int = 60_000
    active_ms: int | None = 120_000

    def __post_init__(self) -> None:
        if self.idle_ms <= 0 or (self.active_ms is not None and self.active_ms <= 0):
            raise ValueError("timeouts must be positive")

    @property
    def block_ms(self) -> int:
        """The largest block size that contains no idle timeout and at most one active timeout."""
        return min(self.idle_ms, self.active_ms or self.idle_ms)


def _with_segment_key(packets: DataFrame, timeouts: Timeouts) -> DataFrame:
    """Add the segment key: the conversation key, the time ``block`` and the ``after_cut`` flag."""
    keyed_packets = with_conversation_key(packets)
    bucketed = keyed_packets.withColumn(
        "block", floor_to(col("ts_ms"), timeouts.block_ms)
    )
    if timeouts.active_ms is None:
        return bucketed.withColumn("after_cut", lit(False))
    splits = find_active_timeout_splits(
        keyed_packets, timeouts.idle_ms, timeouts.active_ms
    )
    splits = materialize(
        splits.withColumn("block", floor_to(col("cut_ms"), timeouts.block_ms))
    )
    return join_lookup_table(
        bucketed, splits, [*CONVERSATION_KEY, "block"], "left"
    ).withColumn("after_cut", coalesce(col("ts_ms") >= col("cut_ms"), lit(False)))


def _sender_aggregates(sender: str, predicate: str) -> list[Column]:
    """Build one sender's aggregates. Distinct timestamps suffice, as duplicates add gaps of 0."""
    return [
        expr(f"count_if({predicate}) AS {sender}_packets"),
        expr(f"sum(if({predicate}, size, 0)) AS {sender}_bytes"),
        expr(f"sum(if({predicate}, double(size) * size, 0)) AS {sender}_size_squares"),
        expr(
            f"sort_array(collect_set(if({predicate}, ts_ms, NULL))) AS {sender}_times"
        ),
    ]


def _segment_timing(sender: str) -> dict[str, Column]:
    """Reduce a segment's timestamps to the first, the last and the sum of squared gaps."""
    times = f"{sender}_times"
    squared_gaps = (
        f"transform({times}, (t, i) -> if(i = 0, 0D, pow(t - {times}[i - 1], 2)))"
    )
    return {
        f"{sender}_first": array_min(times),
        f"{sender}_last": array_max(times),
        f"{sender}_gap_squares": expr(
            f"aggregate({squared_gaps}, 0D, (total, x) -> total + x)"
        ),
    }


def _aggregate_segments(keyed_packets: DataFrame) -> DataFrame:
    """Aggregate packets into one fixed-size row per segment."""
    totals = {
        f"all_{metric}": col(f"a_{metric}") + col(f"b_{metric}")
        for metric in ("packets", "bytes", "size_squares")
    }
    return (
        keyed_packets.withColumn("_talk", xxhash64(*CONVERSATION_KEY))
        .groupBy(*_HASHED_CONVERSATION_KEY, "block", "after_cut")
        .agg(
            F.min(struct("ts_ms", "packet_no", "from_a")).alias("first_packet"),
            *_sender_aggregates("a", "from_a"),
            *_sender_aggregates("b", "NOT from_a"),
        )
        .withColumns(totals | {"all_times": sort_array(concat("a_times", "b_times"))})
        .withColumns(
            _segment_timing("all") | _segment_timing("a") | _segment_timing("b")
        )
        .drop("all_times", "a_times", "b_times")
    )


def _assign_segments_to_flows(
    keyed_packets: DataFrame, timeouts: Timeouts
) -> DataFrame:
    """Tag each segment with its flow's ``opener`` and, if it starts the flow, ``opened_by``."""
    time_window = Window.partitionBy(*_HASHED_CONVERSATION_KEY).orderBy("all_first")
    prior_rows = time_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    start_reason = (
        when(col("all_previous").isNull(), "first")
        .when(col("all_first") - col("all_previous") >= timeouts.idle_ms, "idle")
        .when(col("after_cut"), "active")
    )
    start_packet = when(col("opened_by").isNotNull(), col("first_packet"))
    return (
        _aggregate_segments(keyed_packets)
        .withColumns(
            {f"{s}_previous": F.max(f"{s}_last").over(prior_rows) for s in _SENDERS}
        )
        .withColumn("opened_by", start_reason)
        .withColumn("opener", last(start_packet, ignorenulls=True).over(running_window))
    )


def _flow_sums(sender: str) -> Column:
    """Aggregate a flow's segments, including the gaps both within and between segments."""
    first_ts = col(f"{sender}_first")
    prev_ts = col(f"{sender}_previous")
    gap_sq = zeroifnull(
        when(prev_ts >= col("opener.ts_ms"), F.pow(first_ts - prev_ts, 2))
    )
    return struct(
        F.sum(f"{sender}_packets").alias("packets"),
        F.sum(f"{sender}_bytes").alias("bytes"),
        F.sum(f"{sender}_size_squares").alias("size_squares"),
        (F.max(f"{sender}_last") - F.min(first_ts)).alias("span"),
        F.sum(col(f"{sender}_gap_squares") + gap_sq).alias("gap_squares"),
    ).alias(sender)


def _direction_statistics(direction: str) -> dict[str, Column]:
    sums = col(direction)
    packet_count = sums["packets"]
    gap_count = greatest(sums["packets"] - 1, lit(0))
    return {
        f"{direction}_mean_ps": divide_or_zero(sums["bytes"], packet_count),
        f"{direction}_stddev_ps": sample_stddev(
            packet_count, sums["bytes"], sums["size_squares"]
        ),
        f"{direction}_mean_piat_ms": divide_or_zero(sums["span"], gap_count),
        f"{direction}_stddev_piat_ms": sample_stddev(
            gap_count, sums["span"], sums["gap_squares"]
        ),
    }


def assemble_flows(packets: DataFrame, timeouts: Timeouts = Timeouts()) -> DataFrame:
    """Return one row per flow, with counters and packet size and inter-arrival time statistics.

    Uses the sample standard deviation. A statistic is 0 if there are too few packets to compute it.
    """

    def select_by_initiator(if_a: str, if_b: str) -> Column:
        return when(col("opener.from_a"), col(if_a)).otherwise(col(if_b))

    flows = (
        _assign_segments_to_flows(_with_segment_key(packets, timeouts), timeouts)
        .groupBy(*_HASHED_CONVERSATION_KEY, "opener")
        .agg(*map(_flow_sums, _SENDERS))
        .withColumns(
            {
                "first_packet_no": col("opener.packet_no"),
                "src_ip": select_by_initiator("a_ip", "b_ip"),
                "dst_ip": select_by_initiator("b_ip", "a_ip"),
                "src_port": select_by_initiator("a_port", "b_port"),
                "dst_port": select_by_initiator("b_port", "a_port"),
                "bidirectional": col("all"),
                "src2dst": select_by_initiator("a", "b"),
                "dst2src": select_by_initiator("b", "a"),
                PACKETS: col("all.packets"),
                BYTES: col("all.bytes"),
                FIRST_SEEN: col("opener.ts_ms"),
                LAST_SEEN: col("opener.ts_ms") + col("all.span"),
            }
        )
    )
    statistics = (
        _direction_statistics("bidirectional")
        | _direction_statistics("src2dst")
        | _direction_statistics("dst2src")
    )
    return flows.withColumns(statistics).select(*FLOW_COLUMNS)


def sessionize_by_idle_timeout(
    packets: DataFrame, idle_ms: int = Timeouts.idle_ms
) -> DataFrame:
    """Split conversations on the idle timeout only, so a long-lived connection stays one row."""
    return assemble_flows(packets, Timeouts(idle_ms, active_ms=None)).select(
        *CAPTURE_FLOW_KEY,
        *FIVE_TUPLE,
        col(PACKETS).alias("packets"),
        col(BYTES).alias("bytes"),
        col(FIRST_SEEN).alias("first_ts_ms"),
        col(LAST_SEEN).alias("last_ts_ms"),
    )


def assign_packets(packets: DataFrame, timeouts: Timeouts = Timeouts()) -> DataFrame:
    """Return each distinct packet's flow, direction and inter-arrival time within the flow.

    Only the first packet of each millisecond (the leader) is windowed, which bounds the partition
    size. Other packets in that millisecond belong to the same flow and have a gap of 0.
    """
    segment_key = [*CONVERSATION_KEY, "block", "after_cut"]
    ts_key = [*CONVERSATION_KEY, "ts_ms"]
    keyed_packets = _with_segment_key(packets, timeouts)
    prev_ts = lag("ts_ms").over(Window.partitionBy(*segment_key).orderBy("ts_ms"))
    prev_segment_end = when(col("opened_by").isNull(), col("all_previous"))
    gap = col("ts_ms") - coalesce(prev_ts, prev_segment_end)
    leaders = materialize(
        keyed_packets.groupBy(*segment_key, "ts_ms")
        .agg(
            F.min("packet_no").alias("packet_no"),
            min_by("from_a", "packet_no").alias("from_a"),
            (F.max("packet_no") > F.min("packet_no")).alias("is_followed"),
        )
        .join(_assign_segments_to_flows(keyed_packets, timeouts), segment_key)
        .select(
            *ts_key, "packet_no", "from_a", "is_followed", "opener", gap.alias("gap_ms")
        )
    )
    ts_ties = leaders.filter("is_followed").selectExpr(
        *ts_key, "opener", "packet_no AS leader_no"
    )
    tied_packets = (
        join_lookup_table(with_conversation_key(packets), ts_ties, ts_key)
        .filter(col("packet_no") != col("leader_no"))
        .withColumn("gap_ms", lit(0))
    )
    is_forward = col("from_a") == col("opener.from_a")
    columns = (
        "capture_id",
        "packet_no",
        col("opener.packet_no").alias("first_packet_no"),
        when(is_forward, "src2dst").otherwise("dst2src").alias("direction"),
        "gap_ms",
    )
    return leaders.select(*columns).union(tied_packets.select(*columns).distinct())


def count_flows_per_capture(
    packets: DataFrame, timeouts: Timeouts = Timeouts()
) -> DataFrame:
    """Count packets, skipped non-IP packets and flows by start reason for each capture."""
    conditions = {
        f"opened_{reason}": col("opened_by") == reason for reason in FLOW_START_REASONS
    }
    flow_counts = (
        _assign_segments_to_flows(_with_segment_key(packets, timeouts), timeouts)
        .groupBy("capture_id")
        .agg(
            count("opened_by").alias("flows"),
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
    return (
        packets.groupBy("capture_id")
        .agg(
            count("*").alias("packets"),
            count_if(~is_ip_packet()).alias("skipped_packets"),
        )
        .join(flow_counts, "capture_id", "left")
        .fillna(0, ["flows", *conditions])
    )
