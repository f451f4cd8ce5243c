"""Test model queries on a small synthetic dataset with nulls, unusual names, duplicates and outliers."""

import random
from dataclasses import replace
from itertools import product

import pytest

from flowlantern.plans import studies
from flowlantern.queries import detectors, streams
from flowlantern.schema import (
    APPLICATION,
    DERIVED_MEASURES,
    FEATURE_SCHEMA,
    FEATURES,
    INDICATORS,
    MEASURES,
    RULE_FLAGS,
)
from tests.brute_force import auc
from tests.building import (
    ODD_NAMES,
    write_data_folder,
    make_flow,
    make_flow_table,
    table,
)
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Write edge-case data with attacks shifted by four standard deviations in every measure."""
    rng = random.Random(9)

    def make_row(index: int) -> dict:
        label = int(index % 9 == 0)
        return {
            **make_flow(index),
            APPLICATION: rng.choice(["HTTP", rng.choice(ODD_NAMES)]),
            "label": label,
            **{name: rng.gauss(4 * label) for name in (*MEASURES, *DERIVED_MEASURES)},
            **{name: name.endswith("_a") and rng.random() < 0.5 for name in INDICATORS},
            **dict.fromkeys(RULE_FLAGS, 0),
            **dict.fromkeys(rng.sample(FEATURES, 2)),
        }

    rows = [make_row(index) for index in range(300)]
    rows += [rows[1] | {APPLICATION: "HTTP"}] * 30
    rows += [rows[2] | dict.fromkeys(FEATURES), rows[3] | {"burst_factor": 1e9}]
    rows_with_ids = [row | {"flow_id": index - 5} for index, row in enumerate(rows)]
    new_flows = [
        make_flow(application_name=name, src_ip="n/a", src_port=None)
        for name in ODD_NAMES
    ]
    unseen_app_flow = make_flow(application_name="new", src2dst_mean_ps=None)
    return write_data_folder(
        tmp_path_factory.mktemp("odd-features"),
        flow_features=table(spark, rows_with_ids, FEATURE_SCHEMA),
        flows=make_flow_table(spark, [*new_flows * 2, unseen_app_flow]),
    )


@pytest.mark.parametrize(
    "query",
    [detectors.mlp_classify, detectors.isolation_scores, detectors.forest_out_of_fold],
    ids=lambda query: query.__name__,
)
def test_detects_synthetic_attacks(spark, odd_dir, query):
    rows = query(spark, odd_dir).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert auc(rows) > 0.98


def test_streaming_scores_match_batch_scores(spark, odd_dir):
    stream_scores = streams.stream_model_scoring(spark, odd_dir)
    test_scores = stream_scores.filter("split = 'test'").drop("split")
    assert stream_scores.count() == 332
    assert_rows_equal(test_scores, detectors.forest_classify(spark, odd_dir))


def test_edge_case_flows_are_scored_and_duplicates_get_equal_scores(spark, odd_dir):
    scored_df = detectors.score_new_flows(spark, odd_dir).filter(
        "score BETWEEN 0 AND 1"
    )
    assert scored_df.count() == 2 * len(ODD_NAMES) + 1
    assert scored_df.drop("flow_id").distinct().count() == len(ODD_NAMES) + 1


def test_per_application_forests_require_non_null_name_and_min_rows_per_class(
    spark, tmp_path
):
    counts = {
        "Web": (3, 3),
        "wEB": (2, 2),
        "É": (5, 5),
        "é": (5, 4),
        "": (10, 5),
        None: (9, 9),
    }
    samples = [
        (name, label)
        for name in counts
        for label in (0, 1)
        for _ in range(counts[name][label])
    ]
    rows = [
        {"flow_id": flow_id, APPLICATION: name, "label": label}
        for flow_id, (name, label) in enumerate(samples)
    ]
    folder = write_data_folder(
        tmp_path, flow_features=table(spark, rows, FEATURE_SCHEMA)
    )
    result = detectors.per_application_forests(spark, folder)
    assert_rows_equal(
        result.select("application", "train_rows", "test_rows", "test_attacks"),
        [("web", 8, 2, 1), ("É", 8, 2, 1), ("", 12, 3, 1)],
    )


def test_trains_one_forest_per_application_across_multiple_batches(spark, tmp_path):
    applications = range(studies.FORESTS_AT_ONCE + 2)
    # Attacks have a high feature value in even-numbered applications and a low one in the rest.
    rows = [
        {
            "flow_id": n,
            APPLICATION: str(app),
            "label": label,
            MEASURES[0]: (app + label) % 2.0,
        }
        for n, (app, label) in enumerate(product(applications, [0, 1] * 15))
    ]
    features = table(spark, rows, FEATURE_SCHEMA)
    settings = replace(
        studies.RECOMMENDED_SETTINGS, trees=3, max_features=len(FEATURES)
    )
    result = studies.study_each_application(features, str(tmp_path), settings)
    expected = [(str(app), 24, 6, 1.0) for app in applications]
    assert_rows_equal(
        result.select("application", "train_rows", "test_rows", "auc"), expected
    )
