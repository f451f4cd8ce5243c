"""Queries that train, tune and compare detectors on the prepared training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from flowlantern.evaluation.roc import METRICS, mean_roc
from flowlantern.evaluation.selection import with_grid_position
from flowlantern.models import neighbours, perceptron, tuning
from flowlantern.models.detector import Detector
from flowlantern.models.isolation import isolation_verdicts
from flowlantern.models.matrix import build_feature_matrix, get_train_test_splits
from flowlantern.operators.relational import union_all
from flowlantern.operators.splits import is_train
from flowlantern.plans import studies
from flowlantern.plans.detection import score_flows
from flowlantern.plans.studies import HTTP, SMTP
from flowlantern.plans.tuning import tune_application
from flowlantern.queries.datasets import (
    HTTP_SPLIT_SQL,
    SPLIT_SQL,
    load_http_matrix,
    load_training_set,
    load_full_matrix,
)
from flowlantern.queries.scores import METRICS_TEMPLATE_SQL
from flowlantern.queries.storage import published_store
from flowlantern.runtime import map_in_parallel, new_shared_path
from flowlantern.schema import APPLICATION
from flowlantern.sources.tables import load_table

PREDICTION_COLUMNS = ("flow_id", "label", "score", "prediction")

_METRIC_STATS_SQL = ", ".join(
    f'avg("{m}") AS mean_{m}, stddev_pop("{m}") AS std_{m}' for m in METRICS
)
_TUNING_TEMPLATE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY round(mean_auc, 9) DESC NULLS LAST, {{by}}) = 1 AS is_best
FROM (SELECT {{by}}, {_METRIC_STATS_SQL}
      FROM {METRICS_TEMPLATE_SQL.format(rows="out_of_fold", by="{by}, fold")} GROUP BY {{by}})
JOIN (SELECT {{by}}, auc AS pooled_auc
      FROM {METRICS_TEMPLATE_SQL.format(rows="out_of_fold", by="{by}")}) USING ({{by}})"""


def _load_http_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_http_matrix(spark, data_dir).filter(is_train())


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the HTTP test flows with exact k-nearest neighbours (k = 9)."""
    train, test = get_train_test_splits(load_http_matrix(spark, data_dir))
    return neighbours.knn_classify(train, test, HTTP.neighbours).select(
        *PREDICTION_COLUMNS
    )


NEIGHBOUR_VOTES_SQL = f"""
WITH {HTTP_SPLIT_SQL},
nearest AS (
    SELECT q.flow_id, q.label, t.label AS vote
    FROM matrix q JOIN matrix t ON q.split = 'test' AND t.split = 'train'
    QUALIFY row_number() OVER (
        PARTITION BY q.flow_id ORDER BY list_distance(q.features, t.features), t.flow_id) <= 9)
SELECT flow_id, label, avg(vote) AS score, (avg(vote) > 0.5)::INT AS prediction
FROM nearest GROUP BY flow_id, label"""


def approx_nearest_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test flow's nine approximate nearest training flows, across all applications."""
    train, test = get_train_test_splits(load_full_matrix(spark, data_dir))
    return neighbours.nearest_rows(train, test, HTTP.neighbours, exact=False)


def tune_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate k-NN on HTTP training flows, for k from 1 to 10."""
    return tuning.knn_sweep(_load_http_training_rows(spark, data_dir)).summary.drop(
        "train_rows"
    )


NEIGHBOUR_TUNING_SQL = f"""
WITH {HTTP_SPLIT_SQL},
nearest AS (
    SELECT q.flow_id, q.label, q.fold, t.label AS vote, row_number() OVER (
        PARTITION BY q.flow_id ORDER BY list_distance(q.features, t.features), t.flow_id) AS nth
    FROM matrix q JOIN matrix t ON q.fold <> t.fold QUALIFY nth <= 10),
out_of_fold AS (
    SELECT k::INT AS k, fold, label, avg(vote) AS score, (avg(vote) > 0.5)::INT AS prediction
    FROM (SELECT *, unnest(range(nth, 11)) AS k FROM nearest) GROUP BY flow_id, k, fold, label)
{_TUNING_TEMPLATE_SQL.format(by="k")}"""


def knn_mean_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-NN ROC curve on HTTP flows, averaged over the folds, for k from 1 to 4."""
    return mean_roc(
        neighbours.knn_out_of_fold(
            _load_http_training_rows(spark, data_dir), range(1, 5)
        ),
        ["k"],
    )


def naive_bayes_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test flows of all applications with multinomial naive Bayes."""
    scored = studies.score_test_set_with_bayes(load_full_matrix(spark, data_dir))
    return scored.select("flow_id", "label", "log_odds", "score", "prediction")


NAIVE_BAYES_SCORES_SQL = f"""
WITH {SPLIT_SQL},
shifted AS (
    SELECT flow_id, label, split, j,
           greatest(x - min(x) FILTER (split = 'train') OVER (PARTITION BY j), 0) AS x
    FROM (FROM cells
          UNION ALL SELECT flow_id, label, split, fold, 67, application_code FROM coded)),
weights AS (
    SELECT 2 * label - 1 AS side, j, ln(count(*)) AS prior,
           ln((sum(x) + 1e-40) / (sum(sum(x)) OVER (PARTITION BY label) + 67e-40)) AS weight
    FROM shifted WHERE split = 'train' GROUP BY label, j)
SELECT flow_id, label,
       if(min(side) < max(side), sum(side * (prior / 67 + x * weight)), NULL) AS log_odds,
       coalesce(1 / (1 + exp(-log_odds)), (max(side) + 1) / 2) AS score,
       (coalesce(log_odds, max(side)) > 0)::INT AS prediction
FROM shifted JOIN weights USING (j) WHERE split = 'test' GROUP BY flow_id, label"""


def tune_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate naive Bayes on HTTP training flows, over nine smoothing values."""
    summary = tuning.naive_bayes_sweep(
        _load_http_training_rows(spark, data_dir)
    ).summary
    return with_grid_position(summary, "alpha").drop("train_rows")


SMOOTHING_TUNING_SQL = f"""
WITH {HTTP_SPLIT_SQL},
shifted AS (
    SELECT flow_id, label, fold, j, x - min(x) OVER (PARTITION BY j) AS x
    FROM cells WHERE split = 'train'),
sums AS (
    SELECT held_out, label AS class, j, count(*) AS n, sum(x) AS own,
           sum(sum(x)) OVER (PARTITION BY held_out, label) AS total
    FROM (SELECT *, unnest(range(5)) AS held_out FROM shifted)
    WHERE fold <> held_out GROUP BY held_out, label, j),
weights AS (
    SELECT held_out AS fold, j, grid_position, alpha, count(*) = 2 AS both_classes,
           max(class) AS only_class, sum((2 * class - 1) * ln(n)) AS prior,
           sum((2 * class - 1) * ln((own + alpha) / (total + 66 * alpha))) AS weight
    FROM (SELECT *, unnest(range(1, 10))::INT AS grid_position,
                 unnest({list(tuning.ALPHAS)}) AS alpha FROM sums)
    GROUP BY ALL),
out_of_fold AS (
    SELECT grid_position, alpha, fold, label,
           if(both_classes, prior + sum(x * weight ORDER BY j), 0) AS score,
           if(both_classes, (score > 0)::INT, only_class) AS prediction
    FROM shifted JOIN weights USING (fold, j)
    GROUP BY flow_id, grid_position, alpha, fold, label, both_classes, only_class, prior)
{_TUNING_TEMPLATE_SQL.format(by="grid_position, alpha")}"""


def forest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the recommended forest, then score all applications' test flows."""
    train, test = get_train_test_splits(load_full_matrix(spark, data_dir))
    path = new_shared_path(spark, "detector")
    Detector.fit(train).save(path)
    return Detector.load(spark, path).score(test).select(*PREDICTION_COLUMNS)


def forest_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended forest's top 20 features by importance."""
    return Detector.fit(
        load_full_matrix(spark, data_dir).filter(is_train())
    ).top_features()


def forest_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold random forest scores for every flow, for unbiased error analysis."""
    scored = studies.cross_validate_forest(load_training_set(spark, data_dir))
    return scored.select("flow_id", APPLICATION, "fold", "label", "score", "prediction")


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate random forests of seven sizes on HTTP training flows."""
    return tuning.forest_sweep(_load_http_training_rows(spark, data_dir)).summary


def forest_validation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's training and test metrics, varying one hyperparameter at a time."""
    matrix = studies.with_training_codes(load_full_matrix(spark, data_dir))
    return tuning.compute_validation_curves(matrix).drop(
        "train_score_auc", "test_score_auc"
    )


def per_application_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a separate forest for each application with enough rows of both labels."""
    output_folder = new_shared_path(spark, "application-forests")
    return studies.study_each_application(
        load_training_set(spark, data_dir), output_folder
    )


def score_new_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a detector, then score new, unlabelled flow records with the saved model."""
    folder = new_shared_path(spark, "scoring")
    Detector.fit(build_feature_matrix(load_training_set(spark, data_dir))).save(
        f"{folder}/detector"
    )
    flows = load_table(spark, data_dir, "flows")
    return score_flows(flows, f"{folder}/detector", f"{folder}/scores")


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score HTTP flows with an unsupervised isolation forest and flag the most anomalous 7%."""
    matrix = load_http_matrix(spark, data_dir)
    scored = isolation_verdicts(matrix, HTTP.isolation_trees, HTTP.contamination)
    return scored.select("flow_id", "split", "label", "score", "prediction")


def tune_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search isolation forest size and contamination on HTTP training flows."""
    return tuning.isolation_sweep(_load_http_training_rows(spark, data_dir)).summary


def knn_bayes_tuning_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated ROC curves for each k and smoothing value on HTTP training flows."""
    train = _load_http_training_rows(spark, data_dir)
    sweeps = {
        "knn": (tuning.knn_sweep, tuning.NEIGHBOUR_COUNTS),
        "naive_bayes": (tuning.naive_bayes_sweep, tuning.ALPHAS),
    }

    def compute_roc_curves(model: str) -> DataFrame:
        sweep, param_grid = sweeps[model]
        points = sweep(train, param_grid).curves()
        param_col, *coordinate_cols = map(col, points.columns)
        return points.select(
            lit(model).alias("model"),
            array_position(lit(list(param_grid)), param_col)
            .cast("int")
            .alias("grid_position"),
            param_col.cast("double").alias("setting"),
            *coordinate_cols,
        )

    return union_all(map_in_parallel(spark, compute_roc_curves, sweeps))


def forest_tuning_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC curves for each random and isolation forest size on HTTP training flows."""
    train = _load_http_training_rows(spark, data_dir)
    sweeps = {
        "random_forest": tuning.forest_sweep,
        "isolation_forest": tuning.isolation_sweep,
    }

    def compute_roc_curves(model: str) -> DataFrame:
        return sweeps[model](train).curves().select(lit(model).alias("model"), "*")

    return union_all(map_in_parallel(spark, compute_roc_curves, sweeps))


def tune_application_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search four detector types on SMTP flows and mark the best configuration of each."""
    store = published_store(spark, data_dir)
    return tune_application(
        spark, store, SMTP.application, new_shared_path(spark, "smtp-tuning")
    )


def mlp_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the HTTP test flows with a multilayer perceptron."""
    return perceptron.mlp_classify(
        *get_train_test_splits(load_http_matrix(spark, data_dir))
    ).select(*PREDICTION_COLUMNS)


def tune_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate MLPs on HTTP training flows, over hidden layer count and width."""
    return tuning.tune_mlp(_load_http_training_rows(spark, data_dir))


def http_model_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train four detector types on HTTP flows and compare them on the same test set."""
    store = published_store(spark, data_dir)
    return studies.study_application(
        spark, store, HTTP, new_shared_path(spark, "http-study")
    )


def smtp_model_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train four detector types on SMTP flows and compare them on the same test set."""
    store = published_store(spark, data_dir)
    return studies.study_application(
        spark, store, SMTP, new_shared_path(spark, "smtp-study")
    )


def all_application_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes and the forest on all applications, and cross-validate the forest."""
    store = published_store(spark, data_dir)
    return studies.study_all_applications(spark, store, new_shared_path(spark, "study"))
