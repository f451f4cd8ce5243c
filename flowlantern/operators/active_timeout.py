"""Find active timeout splits in long conversations without scanning a whole one in a single task.

Each split depends on the previous one, which a window function cannot express. However, the only
state a time period needs from earlier periods is which of its leading packets starts its first
flow. This allows a three-step algorithm:

1. For each period and each candidate first flow start, compute where the last flow would start.
2. Scan these small transition tables in time order to resolve each period's first flow start.
3. Compute each period's splits independently from that start.

Periods store distinct millisecond timestamps, so their size is bounded regardless of packet rate.
Only periods overlapping a session at least as long as the active timeout are processed, since no
others can contain a split.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    element_at,
    explode,
    get,
    lag,
    pandas_udf,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from flowlantern.functions.arithmetic import floor_to
from flowlantern.operators.conversations import CONVERSATION_KEY
from flowlantern.operators.relational import fits_broadcast
from flowlantern.runtime import materialize

TIMEOUTS_PER_PERIOD = 15
_PERIOD_KEY = [*CONVERSATION_KEY, "period"]


def _next_flow_start_indices(
    times: np.ndarray, idle_ms: int, active_ms: int
) -> np.ndarray:
    """For a flow starting at each sorted time, return the next start index, or ``len(times)``."""
    idle_boundaries = np.append(
        np.flatnonzero(np.diff(times) >= idle_ms) + 1, len(times)
    )
    next_idle_boundary = idle_boundaries[
        idle_boundaries.searchsorted(np.arange(len(times)), side="right")
    ]
    return np.minimum(next_idle_boundary, times.searchsorted(times + active_ms))


def _compute_period_transitions(
    periods: DataFrame, idle_ms: int, active_ms: int
) -> DataFrame:
    """Step 1: map each candidate first flow start ``head[i]`` to the last, ``last_starts[i]``."""

    def compute_last_starts(times: np.ndarray) -> np.ndarray:
        next_indices = _next_flow_start_indices(times, idle_ms, active_ms)
        start_indices = np.arange(min(next_indices[0] + 1, len(times)))
        while (has_next := next_indices[start_indices] < len(times)).any():
            start_indices[has_next] = next_indices[start_indices[has_next]]
        return times[start_indices]

    @pandas_udf("array<long>")
    def last_starts_udf(times: pd.Series) -> pd.Series:
        return times.map(compute_last_starts)

    return periods.withColumn("last_starts", last_starts_udf("times")).select(
        *_PERIOD_KEY,
        F.slice("times", 1, size("last_starts")).alias("head"),
        "last_starts",
        element_at("times", -1).alias("last_ms"),
    )


def _resolve_first_flow_starts(
    transitions: DataFrame, idle_ms: int, active_ms: int
) -> DataFrame:
    """Step 2: resolve the index of each period's first flow start as ``opener``.

    ``continues`` indicates whether the period continues an earlier flow.
    """

    def propagate_flow_state(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        previous_key, previous_ms, flow_start = None, 0, 0
        for batch in batches:
            start_indices, continuation_flags = [], []
            for *conversation_key, _, head, last_starts, last_ms in batch.itertuples(
                index=False
            ):
                is_continuation = (
                    conversation_key == previous_key and head[0] - previous_ms < idle_ms
                )
                start_index = 0
                if is_continuation:
                    is_idle_gap = np.diff(head, prepend=previous_ms) >= idle_ms
                    starts_flow = is_idle_gap | (head >= flow_start + active_ms)
                    start_index = int(starts_flow.argmax()) if starts_flow.any() else -1
                if start_index >= 0:
                    flow_start = last_starts[start_index]
                previous_key = conversation_key
                previous_ms = last_ms
                start_indices.append(start_index)
                continuation_flags.append(is_continuation)
            yield batch[_PERIOD_KEY].assign(
                opener=start_indices, continues=continuation_flags
            )

    schema = StructType(list(transitions.select(*_PERIOD_KEY).schema))
    return (
        transitions.repartition(*CONVERSATION_KEY)
        .sortWithinPartitions(*_PERIOD_KEY)
        .mapInPandas(
            propagate_flow_state,
            schema.add("opener", "integer").add("continues", "boolean"),
        )
        .where(col("opener") >= 0)
    )


def _find_long_session_periods(
    keyed_packets: DataFrame, idle_ms: int, active_ms: int
) -> DataFrame:
    """Return the sorted ``times`` for each conversation period that overlaps a long session.

    Sessionization uses the first and last timestamps of buckets too short to contain an idle gap.
    It groups by a hash of the conversation key; a collision can only make a session look longer.
    """
    period_ms = TIMEOUTS_PER_PERIOD * max(idle_ms, active_ms)
    ts_ms = col("ts_ms")
    first_ms = col("first")
    last_ms = col("last")
    conversation_hash = xxhash64(*CONVERSATION_KEY).alias("talk")
    conversation_window = Window.partitionBy("talk").orderBy("first")
    session_window = Window.partitionBy("talk", "session")
    candidate_periods = materialize(
        keyed_packets.groupBy(conversation_hash, floor_to(ts_ms, idle_ms))
        .agg(F.min(ts_ms).alias("first"), F.max(ts_ms).alias("last"))
        .withColumn(
            "after_silence",
            first_ms - lag(last_ms).over(conversation_window) >= idle_ms,
        )
        .withColumn("session", count_if("after_silence").over(conversation_window))
        .withColumn(
            "length",
            F.max(last_ms).over(session_window) - F.min(first_ms).over(session_window),
        )
        .where(col("length") >= active_ms)
        .select("talk", explode(array(first_ms, last_ms)).alias("ts_ms"))
        .select("talk", floor_to(ts_ms, period_ms).alias("period"))
        .distinct()
    )

    def collect_period_times(df: DataFrame) -> DataFrame:
        return df.groupBy(*_PERIOD_KEY, "talk").agg(
            sort_array(collect_set(ts_ms)).alias("times")
        )

    packets = keyed_packets.select(
        "*", conversation_hash, floor_to(ts_ms, period_ms).alias("period")
    )
    if fits_broadcast(candidate_periods):
        return collect_period_times(
            packets.join(
                broadcast(candidate_periods), candidate_periods.columns, "left_semi"
            )
        )
    return collect_period_times(packets).join(
        candidate_periods, candidate_periods.columns, "left_semi"
    )


def _period_split_times(idle_ms: int, active_ms: int) -> Column:
    """Step 3: compute a period's split times by scanning forward from its first flow start."""
    times = col("times")
    start_index = col("opener")
    start_ms = times[start_index]
    is_split = coalesce(
        start_ms - get(times, start_index - 1) < idle_ms, col("continues")
    )

    def make_state(
        flow_start: Column, previous_ms: Column, split_times: Column
    ) -> Column:
        return struct(
            flow_start.alias("start"),
            previous_ms.alias("previous"),
            split_times.alias("cuts"),
        )

    def update_state(acc: Column, ts_ms: Column) -> Column:
        split_state = make_state(ts_ms, ts_ms, array_append(acc.cuts, ts_ms))
        return (
            when(ts_ms - acc.previous >= idle_ms, make_state(ts_ms, ts_ms, acc.cuts))
            .when(ts_ms - acc.start >= active_ms, split_state)
            .otherwise(make_state(acc.start, ts_ms, acc.cuts))
        )

    initial_state = make_state(
        start_ms, start_ms, when(is_split, array(start_ms)).otherwise(array())
    )
    return aggregate(
        F.slice(times, start_index + 2, size(times)), initial_state, update_state
    ).cuts


def find_active_timeout_splits(
    keyed_packets: DataFrame, idle_ms: int, active_ms: int
) -> DataFrame:
    """Return the conversation key and ``cut_ms`` of each flow started by an active timeout."""
    periods = materialize(_find_long_session_periods(keyed_packets, idle_ms, active_ms))
    first_starts = _resolve_first_flow_starts(
        _compute_period_transitions(periods, idle_ms, active_ms), idle_ms, active_ms
    )
    split_times = explode(_period_split_times(idle_ms, active_ms)).alias("cut_ms")
    return periods.join(first_starts, _PERIOD_KEY).select(
        *CONVERSATION_KEY, split_times
    )
