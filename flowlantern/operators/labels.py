"""Match flows against reported attack intervals without a pairwise range join.

A report matches a flow if their keys are equal, the report starts at or before the flow's end,
and it ends at or after the flow's start. Nulls never match, and reversed intervals are evaluated
as is. Protocols without ports skew both tables heavily towards one join key, so a direct join
would be quadratic. Instead, flows and reports are unioned into one timeline per key and scanned
with running aggregates, which are partitioned by time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    call_function,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from flowlantern.functions.arithmetic import flag
from flowlantern.operators.relational import (
    fits_broadcast,
    find_hot_keys,
    salted_join,
    union_all,
)
from flowlantern.operators.running import (
    SLICE_COLUMN,
    with_running_minimum,
    with_running_sums,
)
from flowlantern.runtime import materialize
from flowlantern.schema import BYTES, FIRST_SEEN, LAST_SEEN, TRUTH_SCHEMA

PORT_KEYS = ("src_port", "dst_port", "protocol")
ADDRESS_KEYS = (*PORT_KEYS, "src_ip", "dst_ip")
REPORT_START = "first_timestamp_ms"
REPORT_END = "last_timestamp_ms"
REPORTED_FROM = "reported_from_ms"
SLICE_MS = 600_000


def filter_valid_reports(
    ground_truth: DataFrame, keys: Sequence[str] = PORT_KEYS
) -> DataFrame:
    """Drop reports with a null join key or timestamp, since they can never match."""
    return ground_truth.dropna(subset=[*keys, REPORT_START, REPORT_END])


def filter_candidate_flows(
    flows: DataFrame, reports: DataFrame, keys: Sequence[str] = PORT_KEYS
) -> DataFrame:
    """Semi-join flows to the report keys if those can be broadcast; otherwise drop null keys."""
    report_keys = reports.select(*keys).distinct()
    if fits_broadcast(report_keys):
        return flows.join(broadcast(report_keys), list(keys), "left_semi")
    return flows.dropna(subset=list(keys))


def with_earliest_report_start(
    flows: DataFrame,
    ground_truth: DataFrame,
    keys: Sequence[str] = PORT_KEYS,
    looked_up: DataFrame | None = None,
) -> DataFrame:
    """Add ``reported_from_ms``: the earliest start among the matching reports, or null.

    A running minimum in reverse time order gives the earliest start of a key's reports ending at
    or after a flow's start. A match exists if and only if that start is not after the flow's end.

    Building the timeline rereads the flows' keys and timestamps. If ``flows`` is expensive to
    compute, pass a cheaper DataFrame of the same flows as ``looked_up``.
    """
    reports = filter_valid_reports(ground_truth, keys).select(
        *keys, col(REPORT_END).alias("at_ms"), col(REPORT_START).alias(REPORTED_FROM)
    )
    looked_up = flows if looked_up is None else looked_up
    flow_starts = filter_candidate_flows(looked_up, reports, keys).select(
        *keys, col(FIRST_SEEN).alias("at_ms"), LAST_SEEN
    )
    timeline = materialize(
        union_all([reports, flow_starts])
        .groupBy(*keys, "at_ms")
        .agg(
            F.min(REPORTED_FROM).alias(REPORTED_FROM), F.max(LAST_SEEN).alias(LAST_SEEN)
        )
        .withColumn(SLICE_COLUMN, -expr(f"at_ms div {SLICE_MS}"))
    )
    starts_by_flow_end = col(REPORTED_FROM) <= col(LAST_SEEN)
    matches = (
        with_running_minimum(timeline, keys, [desc("at_ms")], REPORTED_FROM)
        .filter(starts_by_flow_end)
        .select(*keys, col("at_ms").alias(FIRST_SEEN), REPORTED_FROM)
    )
    join_keys = [*keys, FIRST_SEEN]
    return salted_join(
        flows, matches, join_keys, "left", find_hot_keys(looked_up, join_keys)
    ).select(
        *flows.columns,
        when(starts_by_flow_end, col(REPORTED_FROM)).alias(REPORTED_FROM),
    )


def with_label(
    flows: DataFrame,
    ground_truth: DataFrame,
    keys: Sequence[str] = PORT_KEYS,
    name: str = "label",
    looked_up: DataFrame | None = None,
) -> DataFrame:
    """Add a label: 1 if any report matches the flow on ``keys`` and time, else 0."""
    matched = with_earliest_report_start(flows, ground_truth, keys, looked_up)
    return matched.withColumn(name, flag(col(REPORTED_FROM).isNotNull())).drop(
        REPORTED_FROM
    )


# Counting matches uses several timelines per key, identified by ``level`` and ``cell``.
_STARTS, _ENDS = -1, -2
_TIMELINE_KEY = ("level", "cell")


def _timeline_event(
    level: int | Column, cell: int | Column, ts: Column, sign: int = 1
) -> Column:
    return struct(
        lit(level).alias("level"),
        lit(cell).cast("long").alias("cell"),
        ts.alias("at_ms"),
        lit(sign).alias("sign"),
    )


def _time_cell(ts: Column, level: Column) -> Column:
    """Return the 2**level ms cell containing ``ts``. Flipping the sign bit preserves ordering."""
    return call_function("shiftrightunsigned", ts.bitwiseXOR(lit(-(1 << 63))), level)


def _filter_levels(predicate: Callable[[Column], Column]) -> Column:
    return F.filter(sequence(lit(0), lit(63)), predicate)


def _spanning_flow_events() -> Column:
    """Emit an event at each level where a flow starts in an even cell and extends into the next.

    ``start < x`` if and only if, at exactly one level, ``start`` is in an even cell and ``x`` is
    in the next one. This reduces a predicate on two timestamps to a running count over one.
    """
    start, end = col(FIRST_SEEN), col(LAST_SEEN)
    levels = _filter_levels(
        lambda level: (_time_cell(start, level).bitwiseAND(1) == 0)
        & (_time_cell(start, level) != _time_cell(end, level))
    )
    return transform(
        levels,
        lambda level: _timeline_event(
            level, _time_cell(start, level) + 1, bitwise_not(end)
        ),
    )


def _report_events() -> Column:
    """Return the timeline events whose signed running totals sum to a report's matches."""
    start = col(REPORT_START)
    end = col(REPORT_END)
    boundary_events = array(
        _timeline_event(_STARTS, 0, end), _timeline_event(_ENDS, 0, start, sign=-1)
    )
    spanning_events = transform(
        _filter_levels(lambda level: _time_cell(end + 1, level).bitwiseAND(1) == 1),
        lambda level: _timeline_event(
            level, _time_cell(end + 1, level), bitwise_not(start)
        ),
    )
    return when(start <= end, boundary_events).otherwise(spanning_events)


def compute_report_coverage(flows: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return each distinct report with its ``copies``, ``matched_flows`` and ``matched_bytes``.

    A report matches the flows that start by its end, minus those that end before its start. A
    reversed report matches only flows that span it, counted over dyadic (power-of-two) time cells.
    """
    columns = TRUTH_SCHEMA.names
    event_key = [*PORT_KEYS, *_TIMELINE_KEY, "at_ms"]
    valid_reports = filter_valid_reports(ground_truth)
    reports = ground_truth.groupBy(*columns).agg(count("*").alias("copies"))
    query_points = filter_valid_reports(reports).select(
        *columns, inline(_report_events())
    )

    bounds = array(
        _timeline_event(_STARTS, 0, col(FIRST_SEEN)),
        _timeline_event(_ENDS, 0, col(LAST_SEEN) + 1),
    )
    reversed_reports = valid_reports.filter(col(REPORT_START) > col(REPORT_END))
    flow_events = [
        filter_candidate_flows(flows, subset).select(*PORT_KEYS, BYTES, inline(events))
        for subset, events in (
            (valid_reports, bounds),
            (reversed_reports, _spanning_flow_events()),
        )
    ]
    timelines = materialize(
        union_all(
            [*flow_events, query_points.select(*event_key, lit(True).alias("asked"))]
        )
        .groupBy(*event_key)
        .agg(
            count("sign").alias("flows"),
            zeroifnull(F.sum(BYTES)).alias("bytes"),
            F.max("asked").alias("asked"),
        )
        .withColumn(SLICE_COLUMN, expr(f"at_ms div {SLICE_MS}"))
    )
    metrics = {"flows": col("flows"), "bytes": col("bytes")}
    running_totals = with_running_sums(
        timelines, [*PORT_KEYS, *_TIMELINE_KEY], ["at_ms"], metrics
    ).filter("asked")

    def sum_matched(metric: str) -> Column:
        total = F.sum(col("sign") * col(f"{metric}_so_far"))
        return zeroifnull(total).alias(f"matched_{metric}")

    return (
        union_all([reports, salted_join(query_points, running_totals, event_key)])
        .groupBy(*columns)
        .agg(
            F.max("copies").alias("copies"), sum_matched("flows"), sum_matched("bytes")
        )
    )
