"""Test fan counts, labels and the attack graph on boundary cases and dense random traffic."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from flowlantern.operators.fan import with_fan_counts
from flowlantern.operators.incidents import (
    compute_attack_chain_depths,
    find_host_components,
)
from flowlantern.operators.labels import with_earliest_report_start, with_label
from flowlantern.operators.relational import create_constant_table
from flowlantern.queries import streams, traffic
from flowlantern.runtime import Workspace
from flowlantern.schema import BYTES, FAN_COUNTS, TRUTH_SCHEMA
from tests.building import write_data_folder, make_flow, make_flow_table
from tests.comparing import assert_matches_sql, assert_rows_equal

EDGES_SCHEMA = "src_ip string, dst_ip string"


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Write traffic with few keys, one hot host, and positive and negative timestamps at window boundaries."""
    rng = random.Random(5)

    def random_timestamp() -> int:
        boundary_offset_ms = rng.randrange(-30, 30) * 2500 + rng.randrange(-1, 2)
        return rng.choice([0, 600_000, 86_400_000]) + boundary_offset_ms

    def random_host() -> str:
        return rng.choice(
            ["victim", "", f"h{rng.randrange(9)}", f"g{rng.randrange(400)}"]
        )

    def random_port() -> int | None:
        return rng.choice([0, 0, None, rng.randrange(6)])

    flows = []
    for start in (random_timestamp() for _ in range(900)):
        endpoints = {
            "src_ip": random_host(),
            "dst_ip": random_host(),
            "src_port": random_port(),
            "dst_port": random_port(),
        }
        extra_fields = {
            BYTES: rng.randrange(9999),
            "received_ms": start + rng.choice([0, 10**8]),
        }
        duration = rng.choice([0, 1, 2500, 40_000, 10**6])
        flows.append(make_flow(start, start + duration, **endpoints, **extra_fields))
    reports = []
    for start in (random_timestamp() for _ in range(120)):
        end = start + rng.choice([0, 2500, -1, -2, -2500, -30_000, -700_000])
        reports.append(
            (
                start,
                end,
                random_host(),
                rng.choice([random_host(), None]),
                random_port(),
                random_port(),
                6,
            )
        )
    unbounded_report = (-(2**63), 2**63 - 1, None, None, 1, 0, 6)
    reports += [*reports[:9], unbounded_report, (None, 5, "", "", 0, 0, 6)]
    return write_data_folder(
        tmp_path_factory.mktemp("crowded"),
        flows=make_flow_table(spark, flows + flows[:20]),
        ground_truth=create_constant_table(spark, reports, TRUTH_SCHEMA),
    )


DENSE_TRAFFIC_CASES = {
    traffic.fan_metrics: traffic.FAN_METRICS_SQL,
    traffic.approx_fan_metrics: traffic.TEN_MINUTE_FAN_METRICS_SQL,
    traffic.host_fan_peaks: traffic.HOST_FAN_PEAKS_SQL,
    traffic.merge_flow_loads: traffic.MERGED_LOADS_SQL,
    traffic.label_flows_by_address: traffic.ADDRESS_LABELS_SQL,
    traffic.truth_coverage: traffic.TRUTH_COVERAGE_SQL,
    traffic.attack_host_groups: traffic.ATTACK_HOST_GROUPS_SQL,
    traffic.attack_chain_depth: traffic.ATTACK_CHAIN_DEPTH_SQL,
}


@pytest.mark.parametrize("query", DENSE_TRAFFIC_CASES, ids=lambda query: query.__name__)
def test_dense_traffic_matches_reference_sql(spark, crowded, as_if_large, query):
    assert_matches_sql(query(spark, crowded), DENSE_TRAFFIC_CASES[query], crowded)


def test_report_start_comes_from_earliest_matching_report(spark, crowded):
    flows, truth = (
        spark.read.parquet(f"{crowded}/{t}.parquet") for t in ("flows", "ground_truth")
    )
    actual_df = with_earliest_report_start(flows, truth).select(
        "flow_id", "reported_from_ms"
    )
    assert_matches_sql(
        actual_df, f"SELECT * EXCLUDE label FROM ({streams.FIRST_REPORTS_SQL})", crowded
    )


def test_duplicate_flows_are_distributed_across_partitions(spark, as_if_large):
    flows = make_flow_table(
        spark, [make_flow(7)] * 8000 + [make_flow(i * 20_000) for i in range(1, 100)]
    )
    flows = flows.repartition(8)
    truth = create_constant_table(
        spark, [(0, 9, None, None, 40_000, 80, 6)], TRUTH_SCHEMA
    )
    for enriched_df in (with_fan_counts(flows), with_label(flows, truth)):
        partition_sizes = [
            count
            for _, count in enriched_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 8099 and max(partition_sizes) < 4000


def test_fan_window_bounds_are_inclusive(spark):
    connections = [
        (0, "A", "B"),
        (0, "A", "B"),
        (5000, "A", "C"),
        (5000, "B", "A"),
        (5001, "A", "D"),
    ]
    flows = make_flow_table(
        spark,
        [make_flow(start, src_ip=src, dst_ip=dst) for start, src, dst in connections],
    )
    assert_rows_equal(
        with_fan_counts(flows).select("flow_id", *FAN_COUNTS),
        [
            (0, 1, 2, 1, 1),
            (1, 1, 2, 1, 1),
            (2, 1, 3, 1, 0),
            (3, 1, 1, 1, 3),
            (4, 1, 2, 1, 0),
        ],
    )


def test_touching_intervals_match_but_swapped_ports_do_not(spark):
    flows = make_flow_table(
        spark, [make_flow(100, 200, src_port=port) for port in range(6)]
    )
    intervals = [(200, 300), (0, 100), (201, 300), (160, 140), (250, 150)]
    reports = [
        (*interval, "x", None, port, 80, 6) for port, interval in enumerate(intervals)
    ]
    truth = create_constant_table(
        spark, [*reports * 2, (0, 999, None, None, 80, 5, 6)], TRUTH_SCHEMA
    )
    assert_rows_equal(
        with_label(flows, truth).select("flow_id", "label"),
        enumerate([1, 1, 0, 1, 0, 0]),
    )


def test_attack_graph_handles_long_chains_cycles_and_self_loops(spark):
    chain = [f"c{number:04}" for number in random.Random(2).sample(range(9000), 9000)]
    other_edges = [
        ("x", "y"),
        ("y", "x"),
        ("y", "z"),
        ("self", "self"),
        ("b", "m"),
        ("a", "m"),
    ]
    attacks = create_constant_table(
        spark, [*zip(chain, chain[1:]), *other_edges, ("a", "m")], EDGES_SCHEMA
    )
    assert_rows_equal(
        find_host_components(attacks),
        [(host, "c0000", 9000, 8999) for host in chain]
        + [(host, "x", 3, 3) for host in "xyz"]
        + [(host, "a", 3, 3) for host in "abm"]
        + [("self", "self", 1, 1)],
    )
    assert_rows_equal(
        compute_attack_chain_depths(attacks),
        [(host, hops, chain[0]) for hops, host in enumerate(chain)]
        + [(host, None, None) for host in "xyz"]
        + [("a", 0, "a"), ("b", 0, "b"), ("m", 1, "a")],
    )


def test_empty_attack_graph_returns_no_hosts(spark):
    empty_df = create_constant_table(spark, [], EDGES_SCHEMA)
    assert find_host_components(empty_df).isEmpty()
    assert compute_attack_chain_depths(empty_df).isEmpty()


def test_long_bidirectional_chain_converges_with_few_materializations(
    spark, monkeypatch
):
    keep_calls, original_keep = [], Workspace.keep
    monkeypatch.setattr(
        Workspace, "keep", lambda *args: keep_calls.append(1) or original_keep(*args)
    )
    chain = [f"c{number:03}" for number in random.Random(3).sample(range(500), 500)]
    cycle_edges = [("r1", "r2"), ("r2", "r3"), ("r3", "r1")]
    undirected_edges = [*zip(chain, chain[1:]), (chain[200], "twig"), *cycle_edges]
    edges = [
        ("origin", chain[0]),
        *undirected_edges,
        *[edge[::-1] for edge in undirected_edges],
    ]
    assert_rows_equal(
        compute_attack_chain_depths(create_constant_table(spark, edges, EDGES_SCHEMA)),
        [(host, hops, "origin") for hops, host in enumerate(["origin", *chain])]
        + [("twig", 202, "origin"), *[(host, None, None) for host, _ in cycle_edges]],
    )
    assert len(keep_calls) <= 25


def test_preview_pushes_down_host_and_time_filters(spark, data_dir, capsys):
    traffic.preview_labelled_flows(spark, data_dir).explain("formatted")
    scans = [
        section
        for section in capsys.readouterr().out.split("\n\n")
        if "flows.parquet" in section
    ]
    assert scans
    assert all(
        "GreaterThanOrEqual(bidirectional_first_seen_ms" in scan for scan in scans
    )
    assert all("In(src_ip" in scan for scan in scans)
