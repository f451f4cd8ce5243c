"""Test random forests trained as node DataFrames against directly computed results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from flowlantern.models import forest, tuning
from flowlantern.models.forest import ForestSettings, fit_forest, random_forest
from flowlantern.queries import detectors
from flowlantern.schema import APPLICATION, FEATURE_SCHEMA, MEASURES
from tests.building import write_data_folder, make_matrix, table
from tests.comparing import assert_rows_equal

DEEP_FOREST = ForestSettings(trees=4)


@pytest.fixture(scope="module")
def noisy(spark):
    """Return a feature matrix with two informative features out of four and 5% label noise."""
    rng = np.random.default_rng(0)
    points = rng.integers(0, [20, 20, 2, 1], (300, 4))
    return make_matrix(
        spark, points, (points[:, 0] + points[:, 1] > 22) ^ (rng.random(300) < 0.05)
    )


@pytest.fixture(scope="module")
def traffic(spark, tmp_path_factory):
    """Write synthetic HTTP and SMTP flows with attacks well separated in every measure."""
    rng = np.random.default_rng(1)
    rows = [
        {"flow_id": n, APPLICATION: ("HTTP", "SMTP")[n % 2], "label": int(n < 60)}
        | {name: rng.normal(9 * (n < 60)) for name in MEASURES}
        for n in range(160)
    ]
    features = table(spark, rows, FEATURE_SCHEMA)
    return write_data_folder(tmp_path_factory.mktemp("traffic"), flow_features=features)


@pytest.fixture
def without_mllib(monkeypatch):
    monkeypatch.setattr(
        forest, "_Trainer", lambda **_: pytest.fail("MLlib holds the whole forest")
    )


def test_deep_forest_handles_single_class_and_rejects_empty_input(spark):
    df = make_matrix(spark, [[1, 2], [3, 4]], [1, 1])
    assert_rows_equal(
        random_forest(df, df, DEEP_FOREST).select("score", "prediction"), [(1.0, 1)] * 2
    )
    with pytest.raises(ValueError):
        fit_forest(df.limit(0), DEEP_FOREST)


def test_feature_importances_average_normalized_gains_across_trees(spark, noisy):
    nodes = fit_forest(noisy, DEEP_FOREST)
    gains = nodes.toPandas().pivot_table("gain", "tree", "feature", "sum", fill_value=0)
    gains = gains[gains.sum(axis=1) > 0]
    importances = gains.div(gains.sum(axis=1), axis=0).mean()
    expected = [
        (name, float(importances.get(index, 0))) for index, name in enumerate("abcd")
    ]
    assert_rows_equal(
        forest.top_features(spark, nodes, "abcd").drop("importance_rank"), expected
    )


def test_http_model_study_uses_distributed_forest(spark, traffic, without_mllib):
    result = detectors.http_model_study(spark, traffic).where("model = 'random_forest'")
    assert_rows_equal(result.select("train_rows", "test_rows", "auc"), [(64, 16, 1.0)])


def test_forest_tuning_roc_uses_distributed_forests(spark, traffic, without_mllib):
    endpoints = detectors.forest_tuning_roc(spark, traffic).where("tpr = 1 AND fpr = 1")
    assert_rows_equal(endpoints.select("tp", "fp"), [(24, 40)] * 12)


def test_forest_sweep_uses_all_rows_without_mllib(noisy, without_mllib):
    summary = tuning.forest_sweep(noisy, [5, 20]).summary
    result = summary.select("trees", "train_rows", col("pooled_auc") > 0.8)
    assert_rows_equal(result, [(5, 300, True), (20, 300, True)])


def test_smtp_model_study_uses_distributed_forest(spark, traffic, without_mllib):
    result = detectors.smtp_model_study(spark, traffic).where("model = 'random_forest'")
    assert_rows_equal(result.select("train_rows", "test_rows", "auc"), [(64, 16, 1.0)])
