import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit, raise_error, sequence

from flowlantern.operators.relational import create_constant_table
from flowlantern.plans.intake import validate_flows
from flowlantern.runtime import Workspace
from flowlantern.schema import APPLICATION, FIRST_SEEN, build_schema
from flowlantern.sources import change_log
from flowlantern.sources.change_log import (
    HOUR_MS,
    ChangeLog,
    build_hour_partition_filter,
)
from flowlantern.sources.documents import export_documents, read_documents
from flowlantern.sources.folders import require_latest_version
from flowlantern.sources.stages import StagedRun, read_stage, write_stage
from flowlantern.sources.tables import read_table
from tests.building import ODD_NAMES, make_flow, make_flow_table
from tests.comparing import assert_rows_equal


@pytest.fixture
def named(spark):
    rows = [
        (name, 2**62 + i, 0.1 * i if i % 3 else None)
        for i, name in enumerate(ODD_NAMES)
    ]
    return create_constant_table(
        spark, rows, f"{APPLICATION} string, flow_id long, value double"
    )


def with_failing_column(df):
    return df.withColumn("flow_id", raise_error(lit("stopped on purpose")).cast("long"))


def test_csv_stage_round_trips_and_overwrites_previous_version(spark, named, tmp_path):
    write_stage(named.limit(2), str(tmp_path))
    write_stage(named, str(tmp_path))
    assert_rows_equal(
        read_stage(spark, str(tmp_path), named.schema), named, tolerance=0
    )


def test_read_stage_rejects_mismatched_columns(spark, named, tmp_path):
    write_stage(named.withColumnRenamed("value", "other"), str(tmp_path))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_stage(spark, str(tmp_path), named.schema).collect()


def test_export_documents_fills_all_but_last_batch_per_file(spark, named, tmp_path):
    df = named.withColumn("copy", explode(sequence(lit(1), lit(25)))).coalesce(1)
    export_documents(df, str(tmp_path), "odd", batch_size=3)
    exported_rows = read_documents(spark, str(tmp_path)).collect()
    document_counts = Counter(
        tuple(json.loads(row.document).items()) for row in exported_rows
    )
    assert document_counts == Counter(
        tuple(row.asDict().items()) for row in df.collect()
    )
    assert Counter(Counter(row.batch_id for row in exported_rows).values()) == {
        3: 108,
        1: 1,
    }
    for file in Path(require_latest_version(spark, str(tmp_path))).glob("part-*"):
        assert set(file.read_bytes().splitlines()[::2]) == {
            b'{"index": {"_index": "odd"}}'
        }


def test_every_flow_is_either_accepted_or_quarantined(spark, tmp_path):
    invalid_flows = [
        make_flow(dst_ip="n/a"),
        make_flow(src_port=None),
        make_flow(dst2src_mean_ps=None),
    ]
    flows_df = make_flow_table(spark, [make_flow(), *invalid_flows])
    validate_flows(flows_df, str(tmp_path))
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/accepted"), flows_df.filter("flow_id = 0")
    )
    flagged_df = flows_df.selectExpr("*", "flow_id = 1", "flow_id = 2", "flow_id = 3")
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/quarantine"), flagged_df.filter("flow_id > 0")
    )


def test_validate_flows_rejects_missing_or_mistyped_columns(spark, tmp_path):
    flows_df = (
        make_flow_table(spark, [make_flow()])
        .drop("protocol")
        .withColumn("src_port", lit("80"))
    )
    with pytest.raises(
        ValueError, match="src_port is string, not int; protocol is missing"
    ):
        validate_flows(flows_df, str(tmp_path))


def test_resumed_run_does_not_reuse_stale_stages(spark, tmp_path):
    def run(value, resume, stages="abc", inputs=""):
        staged_run = StagedRun(spark, str(tmp_path), resume, inputs)
        schema = build_schema(["flow_id"])
        df = create_constant_table(spark, [(value,)], schema)
        return [staged_run.csv(name, schema, lambda: df).first()[0] for name in stages]

    assert run(1, resume=True) == [1, 1, 1]
    assert run(2, resume=False, stages="a") == [2]
    assert run(3, resume=True) == [2, 3, 3]
    assert run(4, resume=True, inputs="changed") == [4, 4, 4]


def test_change_log_commits_are_idempotent(spark, tmp_path):
    schema = build_schema(["flow_id", FIRST_SEEN, "label"])
    log = ChangeLog(spark, str(tmp_path), schema, ["flow_id"], FIRST_SEEN)
    assert log.read().isEmpty()
    log.commit(0, create_constant_table(spark, [], schema))
    assert log.read().isEmpty()
    log.commit(1, create_constant_table(spark, [(1, -5, 0), (2, HOUR_MS, 0)], schema))
    update_df = create_constant_table(spark, [(2, HOUR_MS, 1)], schema)
    with pytest.raises(Exception, match="stopped on purpose"):
        log.commit(10, with_failing_column(update_df))
    assert log.last_batch() == 1
    log.commit(10, update_df)
    log.commit(10, update_df.withColumn("label", lit(7)))
    with pytest.raises(ValueError, match="after 5"):
        log.commit(5, update_df)
    for _ in range(2):
        assert_rows_equal(log.read(), [(1, -5, 0), (2, HOUR_MS, 1)])
        assert_rows_equal(
            log.read(
                build_hour_partition_filter(update_df, col(FIRST_SEEN), lit(2**62))
            ),
            update_df,
        )
        assert_rows_equal(log.changes(10), update_df)
        log.compact()


def test_change_log_merges_segments_to_limit_read_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "MERGED_AT_ONCE", 3)
    schema = build_schema(["flow_id", "label"])
    upsert_log, append_log = (
        ChangeLog(spark, f"{tmp_path}/{n}", schema, ["flow_id"][:n]) for n in (1, 0)
    )
    for batch_id in range(11):
        for log in (upsert_log, append_log):
            log.commit(
                batch_id,
                create_constant_table(spark, [(batch_id % 4, batch_id)], schema),
            )
            assert len({Path(file).parent for file in log.read().inputFiles()}) <= 4
    assert_rows_equal(
        upsert_log.read(), [(batch_id % 4, batch_id) for batch_id in range(7, 11)]
    )
    assert_rows_equal(
        append_log.read(), [(batch_id % 4, batch_id) for batch_id in range(11)]
    )
    assert_rows_equal(upsert_log.changes(8), [(0, 8)])


def test_workspace_deletes_tables_on_release_and_exit(spark, named):
    with Workspace(spark) as workspace:
        first_df = workspace.keep(named)
        second_df = workspace.keep(named)
        files = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (first_df, second_df)
        ]
        workspace.release(first_df, named)
        assert [file.exists() for file in files] == [False, True]
        assert_rows_equal(second_df, named)
    assert not files[1].exists()
