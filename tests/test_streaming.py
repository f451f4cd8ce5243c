"""Check that streaming jobs match batch results despite late data, duplicates and mid-batch failures."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, when

from flowlantern.models.flow_detector import FlowDetector
from flowlantern.models.forest import ForestSettings
from flowlantern.operators.assembly import Timeouts
from flowlantern.operators.fan import with_fan_counts
from flowlantern.operators.labels import with_label
from flowlantern.operators.relational import create_constant_table
from flowlantern.queries import captures, streams
from flowlantern.runtime import materialize, get_shared_folder
from flowlantern.schema import (
    FEATURES,
    FIRST_SEEN,
    PACKET_SCHEMA,
    SCORE_SCHEMA,
    TRUTH_SCHEMA,
)
from flowlantern.sources import change_log
from flowlantern.sources.captures import restore_files
from flowlantern.sources.change_log import HOUR_MS
from flowlantern.sources.tables import load_table
from flowlantern.streaming import metering
from flowlantern.streaming.detection import (
    ALERT_RULES,
    CaptureDetection,
    ErrorMonitor,
    RuleAlerts,
    save_rule_thresholds,
)
from flowlantern.streaming.enrichment import AttackCounter, FanCounter, Relabeller
from flowlantern.streaming.metering import CaptureIngest, FlowMeter
from flowlantern.streaming.replay import append_parquet, replay
from tests.brute_force import auc, split_into_flows, flow_row
from tests.building import (
    make_capture,
    write_data_folder,
    make_flow,
    make_flow_table,
    make_flows_triggering_all_rules,
    make_frame,
    make_random_packets,
)
from tests.comparing import assert_matches_sql, assert_rows_equal

SERVICES_SCHEMA = "port int, protocol int, application_name string"


def files_opened(scan):
    """Run a simple scan and return the number of files read, from Spark's ``numFiles`` metric."""
    scan.collect()
    scan_node = scan._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan_node.metrics().apply("numFiles").value()


def process_with_interruption(job, df, stop_after=None, write=append_parquet):
    """Process ``df``. If ``stop_after`` is set, fail once right after that table commits, then restart."""
    input_dir = f"{job.folder}/inbox"
    write(df, input_dir)
    if stop_after is not None:
        original_commit = stop_after.commit

        def commit_and_fail(*args):
            original_commit(*args)
            raise RuntimeError("stopped on purpose")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(stop_after, "commit", commit_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job.catch_up(input_dir)
    job.catch_up(input_dir)


def test_streaming_capture_ingest_matches_batch(spark, data_dir):
    ingested_df = streams.stream_capture_ingest(spark, data_dir)
    assert_rows_equal(ingested_df, captures.extract_capture_flows(spark, data_dir))


def test_captures_with_special_filenames_are_ingested_exactly_once(spark, tmp_path):
    def make_capture_files(*names):
        rows = [(name, make_capture([(0, make_frame())])) for name in names]
        return create_constant_table(spark, rows, "path string, content binary")

    job = CaptureIngest(
        spark, str(tmp_path), create_constant_table(spark, [], SERVICES_SCHEMA)
    )
    job.batch_files = 2
    names = ["_b.pcap", ".c.pcap", "day 12:00.pcap"]
    process_with_interruption(
        job,
        make_capture_files(*names, "sub/d.pcap", "e.PCAP"),
        job.taken,
        restore_files,
    )
    scratch_dirs = set(
        Path(get_shared_folder(spark).removeprefix("file:")).glob("scratch-*")
    )
    process_with_interruption(job, make_capture_files("_b.pcap"), write=restore_files)
    assert (
        set(Path(get_shared_folder(spark).removeprefix("file:")).glob("scratch-*"))
        == scratch_dirs
    )
    assert_rows_equal(job.read().select("capture_id"), zip(names))


def test_later_capture_rescores_earlier_flows_without_refitting_scaler(spark, tmp_path):
    def make_capture_file(name, src_ip):
        rows = [(name, make_capture([(0, make_frame(src_ip))]))]
        return create_constant_table(spark, rows, "path string, content binary")

    train_flows = [
        make_flow(0, src_ip="a"),
        make_flow(1, src_ip="b"),
        make_flow(99_000),
        make_flow(199_000),
    ]
    truth = create_constant_table(
        spark, [(0, 10, None, None, 40_000, 80, 6)], TRUTH_SCHEMA
    )
    detector = FlowDetector.fit(
        make_flow_table(spark, train_flows), truth, ForestSettings(trees=2)
    )
    detector.save(f"{tmp_path}/model")
    services = create_constant_table(spark, [], SERVICES_SCHEMA)
    job = CaptureDetection(spark, f"{tmp_path}/job", services, f"{tmp_path}/model")

    def read_features():
        indices = [
            FEATURES.index(name) for name in ("fan_in_dst", "bidirectional_bytes")
        ]
        return job.read().select(
            "capture_id", *[col("features")[index] for index in indices]
        )

    process_with_interruption(
        job, make_capture_file("one.pcap", "10.0.0.7"), write=restore_files
    )
    assert_rows_equal(read_features(), [("one.pcap", -1.0, 0.0)])
    process_with_interruption(
        job, make_capture_file("two.pcap", "10.0.0.8"), job.enriched.log, restore_files
    )
    assert_rows_equal(read_features(), [("one.pcap", 1.0, 0.0), ("two.pcap", 1.0, 0.0)])


def test_streaming_capture_detection_matches_batch(spark, data_dir):
    streamed_df = streams.stream_capture_detection(spark, data_dir)
    flows = with_fan_counts(
        materialize(captures.extract_capture_flows(spark, data_dir))
    )
    detector = FlowDetector.fit(
        *(load_table(spark, data_dir, t) for t in ("flows", "ground_truth"))
    )
    labelled_df = with_label(
        materialize(flows), captures.read_ground_truth(spark, data_dir)
    )
    scored_df = materialize(detector.score(labelled_df))
    assert_rows_equal(streamed_df, scored_df.select(*streamed_df.columns))
    assert auc(scored_df.select("label", "score").collect()) >= 0.85


def test_backlog_is_metered_in_batches_with_hour_partition_pruning(
    spark, tmp_path, monkeypatch
):
    timestamps = [hour * HOUR_MS + 600_000 for hour in range(0, 12, 2)] + [630_000]
    rows = [
        ("tap", n, ts_ms, "a", "b", 1, 2, 6, 60) for n, ts_ms in enumerate(timestamps)
    ]
    for row in rows:
        append_parquet(
            create_constant_table(spark, [row], PACKET_SCHEMA), f"{tmp_path}/inbox"
        )
    meter, scans = FlowMeter(spark, str(tmp_path)), []
    meter.batch_bytes, original_read = 1, meter.packets.read
    monkeypatch.setattr(change_log, "MERGED_AT_ONCE", 3)
    monkeypatch.setattr(
        meter.packets,
        "read",
        lambda hours: scans.append(original_read(hours)) or scans[-1],
    )
    meter.catch_up(f"{tmp_path}/inbox")
    meter.close()
    assert_rows_equal(meter.read(), map(flow_row, split_into_flows(rows)))
    assert list(map(files_opened, scans)) == [1, 1, 1, 1, 1, 1, 2]


def test_late_packet_shifts_flow_boundaries_until_next_idle_gap(spark, tmp_path):
    timestamps = [*range(5, 900, 5), *range(2000, 2030, 5), 1]
    rows = [
        ("tap", n, ts_ms, "a", "b", 1, 2, 6, 60) for n, ts_ms in enumerate(timestamps)
    ]
    meter = FlowMeter(spark, str(tmp_path), Timeouts(6, 12))
    for batch in (rows[:-1], rows[-1:]):
        process_with_interruption(
            meter, create_constant_table(spark, batch, PACKET_SCHEMA)
        )
    meter.close()
    assert_rows_equal(meter.read(), map(flow_row, split_into_flows(rows, 6, 12)))


def test_assembly_materializes_only_packets_of_reopened_flows(
    spark, tmp_path, monkeypatch
):
    ports = [1, 2, 1, *range(3, 20)]
    rows = [
        ("tap", n, 1000 * n, "a", "b", port, 80, 6, 60) for n, port in enumerate(ports)
    ]
    meter = FlowMeter(spark, str(tmp_path))
    packet_counts = []
    original_materialize = metering.materialize_columnar

    def count_and_materialize(df):
        if df.columns == PACKET_SCHEMA.names:
            packet_counts.append(df.count())
        return original_materialize(df)

    monkeypatch.setattr(metering, "materialize_columnar", count_and_materialize)
    for batch in (rows[:2], rows[2:]):
        process_with_interruption(
            meter, create_constant_table(spark, batch, PACKET_SCHEMA)
        )
    meter.close()
    assert_rows_equal(meter.read(), map(flow_row, split_into_flows(rows)))
    assert packet_counts == [0, 2]


def test_relabeller_reads_only_hour_partitions_that_can_match_reports(spark, tmp_path):
    job = Relabeller(spark, str(tmp_path))
    job.store_flows(
        make_flow_table(
            spark, [make_flow(n * HOUR_MS, (n + 1) * HOUR_MS) for n in range(20)]
        )
    )
    rows = [
        (hour * HOUR_MS, hour * HOUR_MS, "", "", 40_000, 80, 6) for hour in (2, 17, 999)
    ]
    candidate_flows = job.flows_near(create_constant_table(spark, rows, TRUTH_SCHEMA))
    assert_rows_equal(candidate_flows.select("flow_id"), zip([1, 2, 16, 17]))
    assert files_opened(candidate_flows) == 4


def test_late_packet_replaces_completed_flows(spark, tmp_path):
    def make_packets(*seconds):
        rows = [
            ("tap", second, 1000 * second, "a", "b", 1, 2, 6, 60) for second in seconds
        ]
        return create_constant_table(spark, rows, PACKET_SCHEMA)

    def get_start_seconds():
        return sorted(row[FIRST_SEEN] // 1000 for row in meter.read().collect())

    meter = FlowMeter(spark, str(tmp_path))
    process_with_interruption(meter, make_packets(0, 100, 150, 200, 250))
    assert get_start_seconds() == [0, 100]
    process_with_interruption(meter, make_packets(50), stop_after=meter.flows)
    meter.close()
    assert get_start_seconds() == [0, 150]


def test_out_of_order_packets_match_sequential_flow_assembly(spark, tmp_path):
    rows = make_random_packets(random.Random(6), 6)
    meter = FlowMeter(spark, str(tmp_path), Timeouts(6, 12))
    arrival_time = col("ts_ms") + when(col("packet_no") % 50 == 0, 150).otherwise(0)
    replay(meter, create_constant_table(spark, rows, PACKET_SCHEMA), arrival_time)
    meter.close()
    assert_rows_equal(meter.read(), map(flow_row, split_into_flows(rows, 6, 12)))


def test_fan_counts_include_later_batches_and_exclude_late_flows(spark, tmp_path):
    arrivals = [(0, "a", 0), (5000, "b", 605_000), (4999, "c", 605_000)]
    flows = make_flow_table(
        spark,
        [make_flow(start, src_ip=src, received_ms=ms) for start, src, ms in arrivals],
    )
    job = FanCounter(spark, str(tmp_path))
    process_with_interruption(job, flows.filter("flow_id = 0"))
    process_with_interruption(job, flows.filter("flow_id > 0"), stop_after=job.late)
    assert_rows_equal(job.read().select("flow_id", "fan_in_dst"), [(0, 2), (1, 2)])
    assert_rows_equal(job.late.read(), flows.filter("flow_id = 2"))


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    truth = create_constant_table(
        spark, [(0, 10, None, None, 40_000, 80, 6)], TRUTH_SCHEMA
    )
    job = AttackCounter(spark, str(tmp_path), truth)
    process_with_interruption(
        job, make_flow_table(spark, [make_flow(5), make_flow(60_000)])
    )
    process_with_interruption(
        job, make_flow_table(spark, [make_flow(59_999)]), stop_after=job.totals.log
    )
    assert_rows_equal(
        job.read(), [(0, None, 2, 2000, 1, 1000), (60_000, None, 1, 1000, 0, 0)]
    )


def test_relabeller_preserves_attack_labels_and_keeps_earliest_report_start(
    spark, tmp_path
):
    def make_reports(*intervals):
        rows = [(*interval, "", "", 40_000, 80, 6) for interval in intervals]
        return create_constant_table(spark, rows, TRUTH_SCHEMA)

    job = Relabeller(spark, str(tmp_path))
    job.store_flows(
        make_flow_table(spark, [make_flow(10, 20), make_flow(100, 110), make_flow(999)])
    )
    process_with_interruption(job, make_reports((15, 16), (90, 100)))
    process_with_interruption(
        job, make_reports((5, 10), (105, 106)), stop_after=job.flows
    )
    process_with_interruption(job, make_reports((None, 1000)))
    assert_rows_equal(job.read(), [(0, 1, 5), (1, 1, 90), (2, 0, None)])


def test_later_flows_trigger_alert_on_earlier_flow_exactly_once(spark, tmp_path):
    flows = make_flow_table(spark, make_flows_triggering_all_rules())
    save_rule_thresholds(flows, f"{tmp_path}/rules")
    job = RuleAlerts(spark, f"{tmp_path}/job", f"{tmp_path}/rules")
    process_with_interruption(job, flows.filter("src_ip <> 'scanner'"))
    assert {row.rule for row in job.read().collect()} == set(ALERT_RULES) - {
        "potential_scan"
    }
    process_with_interruption(
        job, flows.filter("src_ip = 'scanner'"), stop_after=job.flows.log
    )
    assert {row.rule for row in job.read().collect()} == set(ALERT_RULES)
    assert_matches_sql(
        job.read(), streams.RULE_ALERTS_SQL, write_data_folder(tmp_path, flows=flows)
    )


def test_scores_are_deduplicated_across_batches_and_restarts(spark, tmp_path):
    false_negative = (1, 7, None, 0, 1, 0, 0.1)
    null_prediction = (2, 7, None, None, 1, None, 0.3)
    true_positive = (3, 7, None, 1, 1, 1, 0.9)
    job = ErrorMonitor(spark, str(tmp_path), state_partitions=2)
    process_with_interruption(
        job,
        create_constant_table(spark, [false_negative, false_negative], SCORE_SCHEMA),
    )
    process_with_interruption(
        job,
        create_constant_table(spark, [null_prediction], SCORE_SCHEMA),
        stop_after=job.totals.log,
    )
    process_with_interruption(
        job,
        create_constant_table(
            spark, [false_negative, null_prediction, true_positive], SCORE_SCHEMA
        ),
    )
    assert_rows_equal(job.read(), [(7, None, 1, 2, 2, 1, 1, 50.0)])
