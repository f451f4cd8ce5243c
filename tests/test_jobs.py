"""End-to-end tests for multi-stage jobs: output correctness and resuming after an interruption."""

import pytest
from pyspark.sql.functions import concat_ws

from flowlantern import cli
from flowlantern.queries import captures, features
from flowlantern.schema import CAPTURE_FLOW_KEY, TRUTH_SCHEMA
from flowlantern.sources.documents import read_documents
from flowlantern.sources.tables import read_table
from tests.building import write_data_folder, make_flow, make_flow_table, table
from tests.comparing import assert_matches_sql


def test_prepared_dataset_matches_features_of_extracted_flows(
    spark, data_dir, tmp_path
):
    def with_flow_id(df):
        flow_id = concat_ws("#", *CAPTURE_FLOW_KEY).alias("flow_id")
        return df.select(flow_id, "*").drop(*CAPTURE_FLOW_KEY)

    extracted_dir = write_data_folder(
        tmp_path,
        flows=with_flow_id(captures.extract_capture_flows(spark, data_dir)),
        ground_truth=captures.read_ground_truth(spark, data_dir),
    )
    prepared_df = with_flow_id(captures.prepare_flow_dataset(spark, data_dir))
    assert_matches_sql(prepared_df, features.FLOW_FEATURES_SQL, extracted_dir)


def test_cli_builds_publishes_and_exports_features(spark, tmp_path, capsys):
    report = make_flow() | {"first_timestamp_ms": 0, "last_timestamp_ms": 5}
    flows = make_flow_table(spark, [make_flow(0), make_flow(10), make_flow(20)])
    write_data_folder(tmp_path, flows=flows, truth=table(spark, [report], TRUTH_SCHEMA))
    for command in (
        "features @/flows.parquet @/truth.parquet @/stages",
        "publish @/stages/final @/store",
        "export @/store flows @/bulk",
    ):
        cli.main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        assert "|1    |1    |" in capsys.readouterr().out
    assert read_documents(spark, f"{tmp_path}/bulk").count() == 3
