"""Test model queries that have no SQL equivalent using holdout metrics on the sample tables."""

from collections import Counter

import numpy as np
import pytest
from flowlantern.models.matrix import CODED_FEATURES
from flowlantern.plans import studies
from flowlantern.queries import detectors, streams, traffic
from flowlantern.queries.datasets import load_http_matrix, load_full_matrix
from flowlantern.queries.detectors import NEIGHBOUR_VOTES_SQL, SMOOTHING_TUNING_SQL
from flowlantern.sources.tables import read_table
from tests.brute_force import auc
from tests.comparing import connect_duckdb


@pytest.fixture(scope="module")
def everything(spark, data_dir):
    return load_full_matrix(spark, data_dir).toPandas().set_index("flow_id")


@pytest.fixture(scope="module")
def http(spark, data_dir):
    return load_http_matrix(spark, data_dir).toPandas().set_index("flow_id")


def assert_detection_quality(rows, expected_ids, min_auc):
    assert sorted(row.flow_id for row in rows) == sorted(expected_ids)
    assert all(
        0 <= row.score <= 1 and row.prediction == (row.score > 0.5) for row in rows
    )
    assert auc(rows) >= min_auc


def test_forest_classify(spark, data_dir, everything):
    rows = detectors.forest_classify(spark, data_dir).collect()
    assert_detection_quality(rows, everything.query("split == 'test'").index, 0.85)


def test_mlp_classify(spark, data_dir, http):
    rows = detectors.mlp_classify(spark, data_dir).collect()
    assert_detection_quality(rows, http.query("split == 'test'").index, 0.8)


def test_forest_out_of_fold(spark, data_dir, everything):
    rows = detectors.forest_out_of_fold(spark, data_dir).collect()
    assert_detection_quality(rows, everything.index, 0.85)
    for label in (0, 1):
        fold_sizes = Counter(row.fold for row in rows if row.label == label)
        assert (
            len(fold_sizes) == 5
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )


def test_stream_model_scoring(spark, data_dir, everything):
    rows = streams.stream_model_scoring(spark, data_dir).collect()
    assert_detection_quality(rows, everything.index, 0.85)
    assert auc(row for row in rows if row.split == "test") >= 0.85


def test_score_new_flows(spark, data_dir):
    labels = traffic.label_flows(spark, data_dir)
    rows = detectors.score_new_flows(spark, data_dir).join(labels, "flow_id").collect()
    assert_detection_quality(rows, [row.flow_id for row in labels.collect()], 0.75)


def test_forest_top_features(spark, data_dir):
    result = detectors.forest_top_features(spark, data_dir).toPandas()
    assert list(result.importance_rank) == list(range(1, 21))
    assert result.feature.is_unique and set(result.feature) <= set(CODED_FEATURES)
    assert (
        result.importance.is_monotonic_decreasing
        and 20 / 67 <= result.importance.sum() <= 1
    )


def test_approx_nearest_flows(spark, data_dir, everything):
    result = detectors.approx_nearest_flows(spark, data_dir).toPandas()
    train = np.stack(everything.query("split == 'train'").features)
    test = everything.query("split == 'test'").features
    kth_distance = test.map(
        lambda point: np.sort(np.linalg.norm(train - point, axis=1))[8]
    )
    vectors = (
        np.stack(everything.features[result[column]])
        for column in ("flow_id", "neighbour_id")
    )
    assert result.distance.to_numpy() == pytest.approx(
        np.linalg.norm(np.subtract(*vectors), axis=1)
    )
    assert result.groupby("flow_id").neighbour_id.nunique().to_dict() == dict.fromkeys(
        test.index, 9
    )
    assert (
        np.mean(
            result.distance.to_numpy() <= kth_distance[result.flow_id].to_numpy() + 1e-9
        )
        >= 0.95
    )


def test_knn_mean_roc(spark, data_dir):
    curves = detectors.knn_mean_roc(spark, data_dir).toPandas().sort_values("point_no")
    expected = (
        connect_duckdb(data_dir).sql(detectors.NEIGHBOUR_TUNING_SQL).df().set_index("k")
    )
    auc_by_k = {
        k: np.trapezoid(curve.mean_tpr, curve.fpr) for k, curve in curves.groupby("k")
    }
    assert auc_by_k == pytest.approx(
        expected.mean_auc[[1, 2, 3, 4]].to_dict(), abs=0.01
    )


def test_isolation_scores(spark, data_dir, http):
    result = detectors.isolation_scores(spark, data_dir).toPandas()
    assert sorted(result.flow_id) == sorted(http.index)
    threshold = result.query("split == 'train'").score.quantile(0.93)
    assert (result.prediction == (result.score > threshold)).all()


def test_tune_isolation(spark, data_dir, http):
    grid = (
        detectors.tune_isolation(spark, data_dir)
        .toPandas()
        .sort_values("contamination")
    )
    assert len(grid) == 25 and set(grid.train_rows) == {sum(http.split == "train")}
    assert (abs(grid.flagged - grid.contamination * grid.train_rows) <= 2).all()
    for _, group in grid.groupby("trees"):
        assert group.auc.nunique() == 1 and group.auc.min() >= 0.6
        assert group.recall.is_monotonic_increasing


@pytest.mark.parametrize(
    "query, settings, judged, least_auc",
    [(detectors.tune_forest, 7, min, 0.85), (detectors.tune_mlp, 4, max, 0.8)],
)
def test_cross_validation_selects_single_best_setting(
    spark, data_dir, http, query, settings, judged, least_auc
):
    result = query(spark, data_dir).toPandas()
    assert len(result) == settings and set(result.train_rows) == {
        sum(http.split == "train")
    }
    assert list(result[result.is_best].mean_auc) == pytest.approx(
        [result.mean_auc.max()]
    )
    assert judged(result.mean_auc) >= least_auc


def compute_auc_by_group(curves, group_cols):
    points = curves.toPandas().sort_values("point_no")
    return {
        key: np.trapezoid(curve.tpr, curve.fpr)
        for key, curve in points.groupby(group_cols)
    }


def test_knn_and_naive_bayes_roc_curves_match_tuning_auc(spark, data_dir):
    sql_by_model = {
        "knn": f"SELECT k, k, pooled_auc FROM ({detectors.NEIGHBOUR_TUNING_SQL})",
        "naive_bayes": f"SELECT grid_position, alpha, pooled_auc FROM ({SMOOTHING_TUNING_SQL})",
    }
    expected = {
        (model, position, setting): pooled_auc
        for model, sql in sql_by_model.items()
        for position, setting, pooled_auc in connect_duckdb(data_dir)
        .sql(sql)
        .fetchall()
    }
    curves = detectors.knn_bayes_tuning_roc(spark, data_dir)
    assert compute_auc_by_group(
        curves, ["model", "grid_position", "setting"]
    ) == pytest.approx(expected)


def test_forest_roc_curves_match_tuning_auc(spark, data_dir):
    forest_results = detectors.tune_forest(spark, data_dir).collect()
    expected = {("random_forest", row.trees): row.pooled_auc for row in forest_results}
    isolation_results = detectors.tune_isolation(spark, data_dir).collect()
    expected |= {("isolation_forest", row.trees): row.auc for row in isolation_results}
    curves = detectors.forest_tuning_roc(spark, data_dir)
    assert compute_auc_by_group(curves, ["model", "trees"]) == pytest.approx(
        expected, abs=1e-12
    )


def test_forest_validation_curves(spark, data_dir):
    result = detectors.forest_validation_curves(spark, data_dir).toPandas()
    curves = result.set_index(["parameter", "value"]).sort_index()
    assert len(curves) == 30
    assert (
        curves.loc["trees"].train_auc.min() >= 0.9
        and curves.loc["trees"].test_auc.min() >= 0.7
    )
    assert curves.train_auc["max_depth", 1] < curves.train_auc["max_depth", 10]
    assert (
        curves.loc[[("trees", 100), ("min_split", 2), ("min_leaf", 1)]]
        .nunique()
        .eq(1)
        .all()
    )


def test_per_application_forests(spark, data_dir, everything, monkeypatch):
    monkeypatch.setattr(studies, "FORESTS_AT_ONCE", 3)
    result = (
        detectors.per_application_forests(spark, data_dir)
        .toPandas()
        .set_index("application")
    )
    counts = (
        everything.groupby([everything.application_name.str.lower(), "label"])
        .size()
        .unstack()
    )
    eligible_counts = counts[(counts >= 5).all(axis=1)]
    assert (result.train_rows + result.test_rows).to_dict() == eligible_counts.sum(
        axis=1
    ).to_dict()
    assert (result.tp + result.fn).to_dict() == (
        eligible_counts[1] / 5
    ).round().to_dict()
    assert result.auc["http"] >= 0.85
