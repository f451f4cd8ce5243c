import random

import pytest

from flowlantern.operators.active_timeout import (
    TIMEOUTS_PER_PERIOD,
    _find_long_session_periods,
)
from flowlantern.operators.assembly import (
    Timeouts,
    assemble_flows,
    assign_packets,
    count_flows_per_capture,
)
from flowlantern.operators.conversations import with_conversation_key
from flowlantern.operators.relational import create_constant_table
from flowlantern.schema import FIRST_SEEN, PACKET_SCHEMA
from tests.brute_force import split_into_flows, flow_row
from tests.building import make_random_packets
from tests.comparing import assert_rows_equal


def test_flows_split_at_exact_timeout_boundaries(spark):
    timestamps = {
        "idle": [0, 59_999, 119_999],
        "active": range(0, 300_001, 50_000),
        "edge": [0, 59_000, 118_000, 119_999, 120_000],
        "both": [0, 59_000, 120_000],
    }
    rows = [
        (name, i, ts, "a", "b", 1, 2, 6, 60)
        for name in timestamps
        for i, ts in enumerate(timestamps[name])
    ]
    packets = create_constant_table(
        spark, [*rows, ("no IP", 1, 0, *[None] * 5, 60)], PACKET_SCHEMA
    )
    starts = {
        "idle": [119_999],
        "active": [150_000, 300_000],
        "edge": [120_000],
        "both": [120_000],
    }
    assert_rows_equal(
        assemble_flows(packets).select("capture_id", FIRST_SEEN),
        [(name, start) for name in starts for start in (0, *starts[name])],
    )
    assert_rows_equal(
        count_flows_per_capture(packets),
        [
            ("idle", 3, 0, 2, 1, 1, 0),
            ("active", 7, 0, 3, 1, 0, 2),
            ("edge", 5, 0, 2, 1, 0, 1),
            ("both", 3, 0, 2, 1, 1, 0),
            ("no IP", 1, 1, 0, 0, 0, 0),
        ],
    )


@pytest.mark.parametrize("idle_ms, active_ms", [(6, 12), (5, 23), (9, 4), (6, None)])
def test_flows_match_sequential_reference(spark, as_if_large, idle_ms, active_ms):
    rows = make_random_packets(random.Random(idle_ms), idle_ms)
    packets = create_constant_table(spark, rows, PACKET_SCHEMA)
    expected = split_into_flows(rows, idle_ms, active_ms or float("inf"))
    assert_rows_equal(
        assemble_flows(packets, Timeouts(idle_ms, active_ms)), map(flow_row, expected)
    )


def test_packets_are_assigned_flow_direction_and_interarrival_time(spark):
    rows = make_random_packets(random.Random(3), 6)
    expected = [
        (
            *packet[:2],
            flow[0][1],
            "src2dst" if packet[3] == flow[0][3] else "dst2src",
            packet[2] - flow[i - 1][2] if i else None,
        )
        for flow in split_into_flows(set(rows), 6, 12)
        for i, packet in enumerate(flow)
    ]
    packets = create_constant_table(spark, rows, PACKET_SCHEMA)
    assert_rows_equal(assign_packets(packets, Timeouts(6, 12)), expected)


def test_only_long_sessions_are_searched_for_active_timeout_splits(spark):
    boundary = 120_000 * TIMEOUTS_PER_PERIOD
    timestamps = {
        "short, across an edge": [boundary - 50_000, boundary, boundary + 59_999],
        "two short ones": [0, 59_000, 119_000, 178_000],
        "long": [boundary - 80_000, boundary - 40_000, boundary, boundary + 40_000],
    }
    rows = [
        (name, 0, ts, "a", "b", 1, 2, 6, 60)
        for name in timestamps
        for ts in timestamps[name]
    ]
    keyed_df = with_conversation_key(create_constant_table(spark, rows, PACKET_SCHEMA))
    periods = _find_long_session_periods(keyed_df, 60_000, 120_000).select(
        "capture_id", "period"
    )
    assert_rows_equal(periods, [("long", 0), ("long", boundary)])


def test_empty_input_returns_no_flows(spark):
    assert assemble_flows(create_constant_table(spark, [], PACKET_SCHEMA)).isEmpty()


def test_timeouts_must_be_positive():
    with pytest.raises(ValueError):
        Timeouts(idle_ms=0)
