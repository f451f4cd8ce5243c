"""Test detectors against brute-force references and synthetic signals on small feature matrices."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from flowlantern.evaluation.roc import compute_classification_metrics
from flowlantern.models import forest
from flowlantern.models.detector import Detector
from flowlantern.models.forest import ForestSettings, random_forest, top_features
from flowlantern.models.perceptron import mlp_classify
from flowlantern.models.tuning import score_out_of_fold
from flowlantern.schema import APPLICATION
from tests.building import make_matrix
from tests.comparing import assert_rows_equal

SMALL_FOREST = ForestSettings(trees=12, max_depth=4)


@pytest.fixture(scope="module")
def planted(spark):
    """Return train and test sets where only the first of four features predicts the attack label."""
    features = np.random.default_rng(0).normal(size=(400, 4)) * [1, 1, 1000, 0]
    labels = features[:, 0] > 0.8
    return make_matrix(spark, features[:300], labels[:300]), make_matrix(
        spark, features[300:], labels[300:], 300
    )


@pytest.mark.parametrize(
    "scorer",
    [
        partial(random_forest, settings=SMALL_FOREST),
        partial(mlp_classify, names="abcd"),
    ],
    ids=["forest", "perceptron"],
)
def test_classifiers_learn_synthetic_signal(planted, scorer):
    metrics = compute_classification_metrics(scorer(*planted)).first()
    assert metrics.auc > 0.97
    assert metrics.accuracy > 0.9


def test_saved_detector_reproduces_scores_and_handles_unseen_applications(
    spark, planted, tmp_path
):
    application_col = when(col("fold") > 0, col("flow_id").cast("string"))
    train_df, test_df = (df.withColumn(APPLICATION, application_col) for df in planted)
    detector = Detector.fit(train_df, SMALL_FOREST)
    detector.save(str(tmp_path))
    scores = Detector.load(spark, str(tmp_path)).score(test_df)
    assert scores.filter("score BETWEEN 0 AND 1").count() == 100
    assert_rows_equal(
        scores,
        Detector.fit(train_df.repartition(3), SMALL_FOREST).score(test_df),
        tolerance=0,
    )
    ranked_features = top_features(spark, detector.forest, "abcde").collect()
    assert ranked_features[0].feature == "a"
    assert sum(row.importance for row in ranked_features) == pytest.approx(1)


def test_out_of_fold_scoring_excludes_scored_rows_from_training(planted):
    def with_training_ids(train_df, test_df):
        return test_df.withColumn(
            "trained_on", lit([row.flow_id for row in train_df.collect()])
        )

    scored_rows = score_out_of_fold(planted[0], with_training_ids).collect()
    assert sorted(row.flow_id for row in scored_rows) == list(range(300))
    assert all(
        row.flow_id not in row.trained_on and len(row.trained_on) == 240
        for row in scored_rows
    )
