"""Model studies: train detectors from the feature store, compare them, and write the reports."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from math import isqrt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, translate

from flowlantern.evaluation.anomalies import score_histogram
from flowlantern.evaluation.confusion import (
    CONFUSION_CELLS,
    RATE_METRICS,
    classification_report,
)
from flowlantern.evaluation.errors import error_report, top_error_groups_per_metric
from flowlantern.evaluation.roc import (
    METRICS,
    compute_classification_metrics,
    roc_points,
)
from flowlantern.models.detector import Detector
from flowlantern.models.forest import (
    RECOMMENDED_SETTINGS,
    ForestSettings,
    fit_forest,
    fit_mllib_forest,
    score_forest,
    top_features,
)
from flowlantern.models.isolation import isolation_verdicts
from flowlantern.models.matrix import (
    classify,
    build_feature_matrix,
    build_split_matrix,
    get_train_test_splits,
    with_application_code,
)
from flowlantern.models.naive_bayes import naive_bayes, ranked_by_log_odds
from flowlantern.models.neighbours import knn_classify
from flowlantern.models.tuning import ALPHAS, naive_bayes_sweep, score_out_of_fold
from flowlantern.operators.encoding import Vocabulary
from flowlantern.operators.relational import create_constant_table, union_all
from flowlantern.operators.splits import NUM_FOLDS, is_train, with_folds, with_split
from flowlantern.runtime import (
    map_in_parallel,
    materialize,
    materialize_columnar,
    run_in_parallel,
)
from flowlantern.schema import APPLICATION, FEATURES, build_schema
from flowlantern.sources.folders import replacement
from flowlantern.sources.store import scan_application, scan_features
from flowlantern.sources.tables import read_table, write_table

SCORE_COLUMNS = ("flow_id", APPLICATION, "label", "score", "prediction")
FORESTS_AT_ONCE = 64


@dataclass(frozen=True)
class StudySettings:
    """Hyperparameters of the four detectors for one application."""

    application: str
    neighbours: int
    isolation_trees: int
    contamination: float
    alphas: Sequence[float] = ALPHAS
    forest: ForestSettings = ForestSettings(trees=200)


HTTP = StudySettings("HTTP", neighbours=9, isolation_trees=200, contamination=0.07)
SMTP = StudySettings(
    "SMTP",
    neighbours=3,
    isolation_trees=300,
    contamination=0.021,
    alphas=(1e-50, *ALPHAS),
)


def summarize_evaluations(
    scored: DataFrame, evaluations: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return row counts and metrics per evaluation, including those with an empty test set.

    ``evaluations`` holds the ``by`` columns and ``rows``, the row count before the split.
    """
    return (
        evaluations.join(compute_classification_metrics(scored, by), list(by), "left")
        .fillna(0, [*CONFUSION_CELLS, *RATE_METRICS])
        .selectExpr(
            *by,
            "rows - (tp + fp + fn + tn) AS train_rows",
            "tp + fp + fn + tn AS test_rows",
            "tp + fn AS test_attacks",
            *CONFUSION_CELLS,
            *METRICS,
        )
    )


def study_application(
    spark: SparkSession, store: str, settings: StudySettings, output_folder: str
) -> DataFrame:
    """Compare four detector types on one application's test set and return one row per model.

    Writes ``alpha_tuning``, ``test_scores``, ``class_report``, ``roc_points``, ``top_features``
    and ``isolation_histogram``.
    """
    matrix = build_split_matrix(scan_application(spark, store, settings.application))
    train, test = get_train_test_splits(matrix)

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{output_folder}/{name}")

    def run_naive_bayes() -> DataFrame:
        tuning = write_output(
            "alpha_tuning", naive_bayes_sweep(train, settings.alphas).summary
        )
        return ranked_by_log_odds(
            naive_bayes(train, test, tuning.filter("is_best").first().alpha)
        )

    def run_random_forest() -> DataFrame:
        model = fit_forest(train, settings.forest)
        write_output("top_features", top_features(spark, model, FEATURES))
        return score_forest(model, test)

    def run_isolation_forest() -> DataFrame:
        scored = isolation_verdicts(
            matrix, settings.isolation_trees, settings.contamination
        )
        test_scores = scored.filter(~is_train())
        # The histogram reports both the model's threshold and the cut-off of the test scores.
        histogram = score_histogram(test_scores, ["threshold"], settings.contamination)
        write_output("isolation_histogram", histogram)
        return test_scores

    models = {
        "knn": lambda: knn_classify(train, test, settings.neighbours),
        "naive_bayes": run_naive_bayes,
        "random_forest": run_random_forest,
        "isolation_forest": run_isolation_forest,
    }

    def run_model(model: str) -> DataFrame:
        return materialize(
            models[model]().select(lit(model).alias("model"), *SCORE_COLUMNS)
        )

    scores = write_output(
        "test_scores", union_all(map_in_parallel(spark, run_model, models))
    )
    run_in_parallel(
        spark,
        lambda: write_output("class_report", classification_report(scores, ["model"])),
        lambda: write_output("roc_points", roc_points(scores, ["model"])),
    )
    evaluations = create_constant_table(
        spark, product(models, [matrix.count()]), "model string, rows long"
    )
    return summarize_evaluations(scores, evaluations, ["model"])


def with_training_codes(matrix: DataFrame) -> DataFrame:
    """Append the application code as a feature, fitting the encoding on the training split."""
    return with_application_code(
        matrix, Vocabulary.fit(matrix.filter(is_train()), APPLICATION)
    )


def score_test_set_with_bayes(matrix: DataFrame) -> DataFrame:
    """Score the test split with naive Bayes, using the application code as an extra feature."""
    return naive_bayes(*get_train_test_splits(with_training_codes(matrix)))


def cross_validate_forest(
    features: DataFrame, settings: ForestSettings = RECOMMENDED_SETTINGS
) -> DataFrame:
    """Assign each row a ``fold`` and score it with a detector fitted on the other folds."""
    matrix = materialize(with_folds(build_feature_matrix(features)))
    return score_out_of_fold(
        matrix, lambda train, test: Detector.fit(train, settings).score(test)
    )


def study_all_applications(
    spark: SparkSession, store: str, output_folder: str
) -> DataFrame:
    """Evaluate naive Bayes and a random forest on the whole store, and cross-validate the forest.

    Writes ``detector``, ``scores``, ``class_report``, ``roc_points`` and ``top_features``, plus
    ``error_report`` and ``top_errors``, which are computed from the out-of-fold scores.
    """
    features = scan_features(spark, store)
    matrix = build_split_matrix(features)
    train, test = get_train_test_splits(matrix)
    by = ["model", "evaluation"]

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{output_folder}/{name}")

    def tag_scores(
        scored: DataFrame, model: str, evaluation: str | Column = "test"
    ) -> DataFrame:
        tag_columns = {"model": lit(model), "evaluation": lit(evaluation)}
        return scored.withColumns(tag_columns).select(*by, *SCORE_COLUMNS)

    def run_random_forest() -> DataFrame:
        detector = Detector.fit(train)
        detector.save(f"{output_folder}/detector")
        write_output("top_features", detector.top_features())
        return detector.score(test)

    def write_error_reports() -> None:
        out_of_fold = scores.filter(col("evaluation") != "test")
        report = write_output("error_report", error_report(out_of_fold, ["model"]))
        write_output("top_errors", top_error_groups_per_metric(report, ["model"]))

    score_dfs = run_in_parallel(
        spark,
        lambda: tag_scores(
            ranked_by_log_odds(score_test_set_with_bayes(matrix)), "naive_bayes"
        ),
        lambda: tag_scores(run_random_forest(), "random_forest"),
        lambda: tag_scores(
            cross_validate_forest(features), "random_forest", expr("'fold_' || fold")
        ),
    )
    scores = write_output("scores", union_all(score_dfs))
    run_in_parallel(
        spark,
        lambda: write_output("class_report", classification_report(scores, by)),
        lambda: write_output("roc_points", roc_points(scores, by)),
        write_error_reports,
    )
    evaluation_keys = [("naive_bayes", "test"), ("random_forest", "test")]
    evaluation_keys += [("random_forest", f"fold_{fold}") for fold in range(NUM_FOLDS)]
    evaluations = create_constant_table(
        spark, evaluation_keys, "model string, evaluation string"
    )
    return summarize_evaluations(
        scores, evaluations.withColumn("rows", lit(matrix.count())), by
    )


def study_each_application(
    features: DataFrame,
    output_folder: str,
    settings: ForestSettings = RECOMMENDED_SETTINGS,
    min_rows_per_label: int = 5,
) -> DataFrame:
    """Train and evaluate one random forest per application that has enough rows of both labels.

    The rows are split once and stored partitioned by application. Each forest is a distributed fit
    over its own partition directory, so the largest application never has to fit into one task.
    Each batch of forests shares one job to count rows and one to score and add to ``test_scores``.
    """
    spark = features.sparkSession
    matrix = build_feature_matrix(features.dropna(subset=APPLICATION)).withColumn(
        "application", translate(APPLICATION, ascii_uppercase, ascii_lowercase)
    )
    application_counts = materialize(
        matrix.groupBy("application")
        .agg(count("*").alias("rows"), F.sum("label").alias("attacks"))
        .filter(least("attacks", col("rows") - col("attacks")) >= min_rows_per_label)
    )
    vocabulary = Vocabulary.fit(application_counts, "application")
    eligible_df = vocabulary.encode(matrix, "application", "group").filter(
        col("group") < vocabulary.size
    )
    split_df = materialize_columnar(
        with_split(eligible_df, ["group", "label"]), partition_by=["group"]
    )

    schema = build_schema(SCORE_COLUMNS).add("application", "string")
    path = f"{output_folder}/test_scores"
    settings = replace(
        settings, max_features=settings.max_features or isqrt(len(FEATURES))
    )

    def fit_and_score(group: Row) -> DataFrame:
        train, test = get_train_test_splits(
            split_df.filter(col("group") == group.group)
        )
        return classify(fit_mllib_forest(train, settings, group["count"]), test).select(
            *schema.names
        )

    with replacement(spark, path, note=schema.json()) as target:
        for start in range(0, vocabulary.size, FORESTS_AT_ONCE):
            batch_df = split_df.filter(
                col("group").between(start, start + FORESTS_AT_ONCE - 1)
            )
            train_counts = (
                batch_df.filter(is_train()).groupBy("group").count().collect()
            )
            scores = union_all(map_in_parallel(spark, fit_and_score, train_counts))
            scores.write.parquet(f"{target}/wave={start}")

    return summarize_evaluations(
        read_table(spark, path), application_counts, ["application"]
    ).drop(*RATE_METRICS)
