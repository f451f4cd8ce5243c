"""Queries that evaluate detectors from their logged scores.

In ``flow_scores``, ``fold`` is set for cross-validation rows and null for test set rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, when

from flowlantern.evaluation import anomalies, confusion, errors, roc, selection
from flowlantern.evaluation.roc import METRICS
from flowlantern.models.tuning import ISOLATION_SIZES
from flowlantern.operators.relational import join_lookup_table
from flowlantern.plans.studies import HTTP
from flowlantern.schema import APPLICATION
from flowlantern.sources.tables import load_table

IN_FOLDS = "fold IS NOT NULL"
HELD_OUT = "fold IS NULL"

_SCORE_LOG_SQL = """
scored AS (
    SELECT *, if(fold IS NULL, 'test', 'cv') AS split
    FROM flow_scores WHERE score IS NOT NULL AND prediction IS NOT NULL),
in_folds AS (FROM scored WHERE split = 'cv'),
held_out AS (FROM scored WHERE split = 'test'),
isolated AS (
    FROM flow_scores JOIN model_runs USING (run_id)
    WHERE model = 'isolation_forest' AND score IS NOT NULL)"""

# Confusion counts and metrics for ``rows``, grouped on ``by``. AUC uses mid-ranks (Mann-Whitney).
METRICS_TEMPLATE_SQL = """(
    SELECT {by}, count(*) FILTER (label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (label = 0 AND prediction = 0) AS tn,
           (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS precision,
           tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
           (avg(mid_rank) FILTER (label = 1) - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mid_rank
          FROM {rows})
    GROUP BY {by})"""

_CURVE_TEMPLATE_SQL = """(
    SELECT {by}, row_number() OVER falling - 1 AS point_no, score AS threshold,
           sum(attacks) OVER falling::BIGINT AS tp, sum(normals) OVER falling::BIGINT AS fp,
           sum(attacks) OVER whole AS all_attacks, sum(normals) OVER whole AS all_normals
    FROM (SELECT {by}, score, sum(label) AS attacks, sum(1 - label) AS normals
          FROM {rows} GROUP BY ALL
          UNION ALL SELECT DISTINCT {by}, NULL, 0, 0 FROM {rows})
    WINDOW whole AS (PARTITION BY {by}),
           falling AS (PARTITION BY {by} ORDER BY score DESC NULLS FIRST)
    QUALIFY all_attacks > 0 AND all_normals > 0)"""

_PERCENT_TEMPLATE_SQL = "round_even(10000 * {} / nullif({}, 0), 0) / 100"
_BY_METRIC_SQL = """
    UNPIVOT INCLUDE NULLS (value FOR metric IN (accuracy, "precision", recall, f1, auc))"""


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows with a non-null score and prediction, and add ``split`` (``cv`` or ``test``)."""
    scores = load_table(spark, data_dir, "flow_scores").filter(errors.is_scored())
    return scores.withColumn("split", when(expr(HELD_OUT), "test").otherwise("cv"))


def _load_isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load isolation forest scores, joined with each run's hyperparameters."""
    runs = load_table(spark, data_dir, "model_runs").filter(
        col("model") == "isolation_forest"
    )
    scores = load_table(spark, data_dir, "flow_scores").dropna(subset="score")
    return join_lookup_table(
        scores, runs.select("run_id", "trees", "contamination"), ["run_id"]
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix on the test set."""
    return confusion.confusion_matrix(
        _load_scores(spark, data_dir).filter(HELD_OUT), ["run_id"]
    )


CONFUSION_COUNTS_SQL = f"""
WITH {_SCORE_LOG_SQL},
cells AS (
    SELECT DISTINCT run_id, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
    FROM held_out)
SELECT run_id, label, prediction, count(flow_id) AS flows
FROM cells LEFT JOIN held_out USING (run_id, label, prediction) GROUP BY ALL"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and hard-label AUC per run and split."""
    return confusion.compute_binary_metrics(
        _load_scores(spark, data_dir), ["run_id", "split"]
    )


BINARY_METRICS_SQL = f"""
WITH {_SCORE_LOG_SQL}, verdicts AS (SELECT * REPLACE (prediction AS score) FROM scored)
SELECT * RENAME (auc AS hard_label_auc)
FROM {METRICS_TEMPLATE_SQL.format(rows="verdicts", by="run_id, split")}"""


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and averaged precision, recall, F1 and support on each run's test set."""
    return confusion.classification_report(
        _load_scores(spark, data_dir).filter(HELD_OUT), ["run_id"]
    )


CLASS_REPORT_SQL = f"""
WITH {_SCORE_LOG_SQL},
counts AS (
    SELECT run_id, class, count(*) FILTER (label = class AND prediction = class) AS hits,
           count(*) FILTER (prediction = class) AS called,
           count(*) FILTER (label = class) AS support,
           avg((label = prediction)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM held_out) GROUP BY ALL),
classes AS (
    SELECT run_id, class::TEXT AS line, hits / greatest(called, 1) AS precision,
           hits / greatest(support, 1) AS recall, 2 * hits / greatest(called + support, 1) AS f1,
           support, accuracy
    FROM counts)
FROM classes
UNION ALL
SELECT run_id, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id"""


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC curve for the pooled folds and for the test set."""
    return roc.roc_points(_load_scores(spark, data_dir), ["run_id", "split"])


ROC_POINTS_SQL = f"""
WITH {_SCORE_LOG_SQL}
SELECT run_id, split, point_no, threshold, tp, fp, fp / all_normals AS fpr, tp / all_attacks AS tpr
FROM {_CURVE_TEMPLATE_SQL.format(rows="scored", by="run_id, split")}"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC for the pooled folds and for the test set."""
    return roc.roc_auc(_load_scores(spark, data_dir), ["run_id", "split"])


ROC_AUC_SQL = f"""
WITH {_SCORE_LOG_SQL}
SELECT run_id, split, tp + fn AS attack_rows, fp + tn AS normal_rows, auc
FROM {METRICS_TEMPLATE_SQL.format(rows="scored", by="run_id, split")}"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per run and application to show where a detector underperforms.

    An approximation would suffice, but fixed-width bins are inaccurate when scores cluster near
    0 and 1, so this computes the exact AUC.
    """
    return roc.roc_auc(_load_scores(spark, data_dir), ["run_id", APPLICATION])


APPLICATION_AUC_SQL = f"""
WITH {_SCORE_LOG_SQL}
SELECT run_id, application_name, tp + fn AS attack_rows, fp + tn AS normal_rows, auc
FROM {METRICS_TEMPLATE_SQL.format(rows="scored", by="run_id, application_name")}"""


def mean_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's ROC curve across folds, interpolated at 100 false positive rates."""
    return roc.mean_roc(_load_scores(spark, data_dir), ["run_id"])


MEAN_ROC_SQL = f"""
WITH {_SCORE_LOG_SQL},
segments AS (
    SELECT *, lead(fp) OVER curve AS next_fp, lead(tp) OVER curve AS next_tp
    FROM {_CURVE_TEMPLATE_SQL.format(rows="in_folds", by="run_id, fold")}
    WINDOW curve AS (PARTITION BY run_id, fold ORDER BY point_no)),
readings AS (
    SELECT run_id, i, (tp + (next_tp - tp) * (i * all_normals / 99 - fp) / (next_fp - fp))
                      / all_attacks AS tpr
    FROM (SELECT *, unnest(range(100)) AS i FROM segments)
    WHERE 99 * fp <= i * all_normals AND (next_fp IS NULL OR i * all_normals < 99 * next_fp))
SELECT run_id, i::INT AS point_no, i / 99 AS fpr,
       CASE i WHEN 0 THEN 0 WHEN 99 THEN 1 ELSE avg(tpr) END AS mean_tpr, count(*)::INT AS folds
FROM readings GROUP BY run_id, i"""


def recall_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select thresholds for 90%, 95% and 99% CV recall and evaluate them on the test set."""
    scores = load_table(spark, data_dir, "flow_scores").dropna(subset="score")
    return roc.recall_operating_points(
        scores.filter(IN_FOLDS), scores.filter(HELD_OUT), ["run_id"]
    )


OPERATING_POINTS_SQL = """
WITH attacks AS (
    SELECT run_id, score, count(*) OVER (PARTITION BY run_id ORDER BY score DESC) AS caught,
           count(*) OVER (PARTITION BY run_id) AS total
    FROM flow_scores WHERE score IS NOT NULL AND fold IS NOT NULL AND label = 1),
cut_offs AS (
    SELECT run_id, target_percent, max(score) AS threshold
    FROM (SELECT *, unnest([90, 95, 99]) AS target_percent FROM attacks)
    WHERE 100 * caught >= target_percent * total GROUP BY ALL)
SELECT run_id, target_percent, threshold,
       count(*) FILTER (score >= threshold AND label = 1) AS tp,
       count(*) FILTER (score >= threshold AND label = 0) AS fp,
       count(*) FILTER (score < threshold AND label = 1) AS fn,
       count(*) FILTER (score < threshold AND label = 0) AS tn,
       tp / greatest(tp + fn, 1) AS recall, tp / greatest(tp + fp, 1) AS precision,
       fp / greatest(fp + tn, 1) AS false_alarm_rate
FROM cut_offs LEFT JOIN (FROM flow_scores WHERE fold IS NULL) USING (run_id)
GROUP BY run_id, target_percent, threshold"""


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag test set anomalies using a threshold fitted on training scores at 7% contamination."""
    scores = _load_isolation_scores(spark, data_dir)
    test_scores = (
        scores.filter(HELD_OUT).select("run_id", "flow_id", "score").distinct()
    )
    train_scores = scores.filter(IN_FOLDS)
    flagged = anomalies.flag_anomalies(
        test_scores, train_scores, ["run_id"], HTTP.contamination
    )
    return flagged.withColumnRenamed("prediction", "anomaly")


ANOMALY_FLAGS_SQL = f"""
WITH {_SCORE_LOG_SQL},
cut_offs AS (
    SELECT run_id, quantile_cont(score, 93e-2) AS threshold
    FROM isolated WHERE fold IS NOT NULL GROUP BY run_id)
SELECT DISTINCT run_id, flow_id, score, threshold, if(score > threshold, 1, 0) AS anomaly
FROM isolated LEFT JOIN cut_offs USING (run_id) WHERE fold IS NULL"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each isolation forest's 50-bin test score histogram and contamination threshold."""
    test_scores = _load_isolation_scores(spark, data_dir).filter(HELD_OUT)
    keys = ["run_id", "contamination"]
    return anomalies.score_histogram(test_scores, keys, col("contamination")).drop(
        "contamination"
    )


SCORE_HISTOGRAM_SQL = f"""
WITH {_SCORE_LOG_SQL},
runs AS (
    SELECT run_id, list(score ORDER BY score) AS scores, count(*) AS n,
           if(min(score) = max(score), 5e-1, 0) AS margin, min(score) - margin AS low,
           (max(score) + margin - low) / 50 AS width, (n - 1) * (1 - max(contamination)) AS place
    FROM isolated WHERE fold IS NULL GROUP BY run_id)
SELECT run_id, bin::INT AS bin, low + bin * width AS bin_start, bin_start + width AS bin_end,
       len([s FOR s IN scores IF least(floor((s - low) / width), 49) = bin]) AS flows,
       flows / (n * width) AS density,
       scores[floor(place)::INT + 1] * (1 - place % 1) + scores[ceil(place)::INT + 1] * (place % 1)
           AS cutoff
FROM (SELECT *, unnest(range(50)) AS bin FROM runs)"""


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and classification metrics per run and cross-validation fold."""
    return selection.fold_metrics(_load_scores(spark, data_dir), ["run_id"])


FOLD_METRICS_SQL = f"""
WITH {_SCORE_LOG_SQL} SELECT * FROM {METRICS_TEMPLATE_SQL.format(rows="in_folds", by="run_id, fold")}"""


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's stability as the mean and standard deviation of its fold metrics."""
    return selection.cv_summary(fold_metrics(spark, data_dir), ["run_id"])


CV_SUMMARY_SQL = f"""
SELECT run_id, metric, count(value)::INT AS folds, avg(value) AS mean_value,
       stddev_pop(value) AS std_value
FROM ({FOLD_METRICS_SQL}) {_BY_METRIC_SQL} GROUP BY ALL"""


def best_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's best run by mean CV AUC and the run chosen after manual overrides."""
    model = col("model")
    manual_override = ((model == "knn") & (col("k") == HTTP.neighbours)) | (
        (model == "random_forest") & (col("trees") == HTTP.forest.trees)
    )
    mean_auc = (
        fold_metrics(spark, data_dir).groupBy("run_id").agg(avg("auc").alias("auc"))
    )
    runs = mean_auc.join(load_table(spark, data_dir, "model_runs"), "run_id")
    return selection.best_runs(runs, "auc", override=manual_override)


BEST_SETTINGS_SQL = f"""
SELECT model, count(*) AS runs, first(run_id ORDER BY round(auc, 9) DESC, run_id) AS best_run_id,
       first(auc ORDER BY round(auc, 9) DESC, run_id) AS best_auc,
       coalesce(min(run_id) FILTER (model = 'knn' AND k = 9
                                    OR model = 'random_forest' AND trees = 200),
                best_run_id) AS chosen_run_id
FROM (SELECT run_id, avg(auc) AS auc FROM ({FOLD_METRICS_SQL}) GROUP BY run_id)
JOIN model_runs USING (run_id) WHERE auc IS NOT NULL GROUP BY model"""


def isolation_metric_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each isolation forest metric into a grid of contamination by number of trees."""
    scores = _load_isolation_scores(spark, data_dir).dropna(
        subset=["fold", "prediction", "contamination"]
    )
    metrics = roc.compute_classification_metrics(scores, ["contamination", "trees"])
    return selection.metric_grid(metrics, "contamination", "trees", ISOLATION_SIZES)


ISOLATION_GRID_SQL = f"""
WITH {_SCORE_LOG_SQL},
pooled AS (
    FROM isolated WHERE fold IS NOT NULL AND prediction IS NOT NULL AND contamination IS NOT NULL)
SELECT metric, contamination,
       {", ".join(f"max(value) FILTER (trees = {n}) AS trees_{n}" for n in ISOLATION_SIZES)}
FROM {METRICS_TEMPLATE_SQL.format(rows="pooled", by="contamination, trees")} {_BY_METRIC_SQL}
GROUP BY ALL"""


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs by test set recall, F1 and AUC to help select one for deployment."""
    metrics = roc.compute_classification_metrics(
        _load_scores(spark, data_dir).filter(HELD_OUT), ["run_id"]
    )
    runs = metrics.join(load_table(spark, data_dir, "model_runs"), "run_id")
    return selection.with_ranks(runs.select("run_id", "model", *METRICS))


MODEL_RANKS_SQL = f"""
WITH {_SCORE_LOG_SQL}
SELECT run_id, model, accuracy, precision, recall, f1, auc,
       rank() OVER (ORDER BY round(recall, 9) DESC)::INT AS recall_rank,
       rank() OVER (ORDER BY round(f1, 9) DESC)::INT AS f1_rank,
       if(auc IS NULL, NULL, rank() OVER (ORDER BY round(auc, 9) DESC NULLS LAST))::INT AS auc_rank
FROM {METRICS_TEMPLATE_SQL.format(rows="held_out", by="run_id")} JOIN model_runs USING (run_id)"""


def misclassified_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's misclassified flows, with the number of runs that misclassify each."""
    return errors.find_misclassified(_load_scores(spark, data_dir))


MISCLASSIFIED_FLOWS_SQL = f"""
WITH {_SCORE_LOG_SQL},
per_flow AS (
    SELECT flow_id, count(DISTINCT run_id) AS runs_scored,
           count(DISTINCT run_id) FILTER (prediction <> label) AS runs_wrong
    FROM scored GROUP BY flow_id)
SELECT DISTINCT run_id, flow_id, application_name, score,
       if(label = 1, 'false_negative', 'false_positive') AS error_kind, runs_scored, runs_wrong
FROM scored JOIN per_flow USING (flow_id) WHERE prediction <> label"""


def application_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold error rate, miss rate and error share per run and application."""
    return errors.error_report(
        _load_scores(spark, data_dir).filter(IN_FOLDS), ["run_id"]
    )


ERROR_REPORT_SQL = f"""
WITH {_SCORE_LOG_SQL},
counts AS (
    SELECT run_id, application_name, count(*) AS flows, count(*) FILTER (label = 1) AS attacks,
           count(*) FILTER (label <> prediction) AS errors,
           count(*) FILTER (label > prediction) AS false_negatives
    FROM in_folds GROUP BY ALL),
totals AS (
    SELECT run_id, sum(errors)::BIGINT AS total_errors,
           sum(false_negatives)::BIGINT AS total_false_negatives
    FROM counts GROUP BY run_id)
SELECT counts.*, {_PERCENT_TEMPLATE_SQL.format("errors", "flows")} AS error_rate,
       {_PERCENT_TEMPLATE_SQL.format("false_negatives", "attacks")} AS miss_rate,
       coalesce({_PERCENT_TEMPLATE_SQL.format("errors", "total_errors")}, 0) AS error_share,
       total_errors, total_false_negatives
FROM counts JOIN totals USING (run_id)"""


def top_error_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top ten applications for each of error rate, miss rate and error share."""
    return errors.top_error_groups_per_metric(
        application_error_report(spark, data_dir), ["run_id"]
    )


TOP_ERROR_APPLICATIONS_SQL = f"""
SELECT run_id, ranking,
       row_number() OVER (PARTITION BY run_id, ranking
                          ORDER BY value DESC NULLS LAST, application_name NULLS LAST
       )::INT AS position,
       application_name, value
FROM ({ERROR_REPORT_SQL})
UNPIVOT INCLUDE NULLS (value FOR ranking IN (error_rate, miss_rate, error_share))
QUALIFY position <= 10"""


def worst_applications_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top ten applications by error rate, with miss rate and error share."""
    return errors.top_groups_by_error_rate(
        application_error_report(spark, data_dir), ["run_id"]
    )


WORST_APPLICATIONS_SQL = f"""
SELECT run_id,
       row_number() OVER (PARTITION BY run_id
                          ORDER BY errors / flows DESC, application_name NULLS LAST
       )::INT AS position,
       application_name, 100 * errors / flows AS error_rate,
       100 * false_negatives / greatest(attacks, 1) AS miss_rate,
       100 * errors / greatest(total_errors, 1) AS error_share
FROM ({ERROR_REPORT_SQL})
QUALIFY position <= 10"""
