"""Error analysis: misclassified flows and error rates per application."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    row_number,
    when,
    zeroifnull,
)

from flowlantern.functions.arithmetic import (
    fraction_sort_key,
    percentage,
    divide_or_zero,
)
from flowlantern.operators.relational import join_null_safe
from flowlantern.schema import APPLICATION

RANKING_METRICS = ("error_rate", "miss_rate", "error_share")


def is_scored() -> Column:
    """Return false where scoring failed and left a null score or prediction."""
    return col("score").isNotNull() & col("prediction").isNotNull()


def flag_errors(scored: DataFrame) -> DataFrame:
    """Add the ``is_error`` and ``is_false_negative`` (undetected attack) columns."""
    is_error = col("prediction") != col("label")
    return scored.withColumns(
        {"is_error": is_error, "is_false_negative": is_error & (col("label") == 1)}
    )


def find_misclassified(scored: DataFrame) -> DataFrame:
    """Return each run's errors, with the number of runs that scored and misclassified the flow.

    Rows are deduplicated first, so each flow's window partition has one row per run.
    """
    columns = ("run_id", "flow_id", APPLICATION, "score")
    flow_window = Window.partitionBy("flow_id")
    error_kind = when(col("is_false_negative"), "false_negative").otherwise(
        "false_positive"
    )
    return (
        flag_errors(scored.select(*columns, "label", "prediction").distinct())
        .withColumns(
            {
                "runs_scored": count("*").over(flow_window),
                "runs_wrong": count_if("is_error").over(flow_window),
            }
        )
        .filter("is_error")
        .select(*columns, error_kind.alias("error_kind"), "runs_scored", "runs_wrong")
    )


def error_report(
    scored: DataFrame, group_cols: Sequence[str], key: str = APPLICATION
) -> DataFrame:
    """Report errors and false negatives per ``key`` within each group, as counts and percentages.

    ``error_rate`` is relative to the key's rows, ``miss_rate`` to its attacks (null if there are
    none), and ``error_share`` to the group's total errors.
    """
    counts = (
        flag_errors(scored)
        .groupBy(*group_cols, key)
        .agg(
            count("*").alias("flows"),
            count_if(col("label") == 1).alias("attacks"),
            count_if("is_error").alias("errors"),
            count_if("is_false_negative").alias("false_negatives"),
        )
    )
    totals = counts.groupBy(*group_cols).agg(
        F.sum("errors").alias("total_errors"),
        F.sum("false_negatives").alias("total_false_negatives"),
    )
    return join_null_safe(counts, totals, group_cols).select(
        *counts.columns,
        percentage(col("errors"), col("flows")).alias("error_rate"),
        percentage(col("false_negatives"), col("attacks")).alias("miss_rate"),
        zeroifnull(percentage(col("errors"), col("total_errors"))).alias("error_share"),
        "total_errors",
        "total_false_negatives",
    )


def top_error_groups_per_metric(
    report: DataFrame,
    group_cols: Sequence[str],
    key: str = APPLICATION,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` worst keys of an ``error_report`` for each ranking metric."""
    rank_window = Window.partitionBy(*group_cols, "ranking").orderBy(
        desc_nulls_last("value"), asc_nulls_last(key)
    )
    return (
        report.unpivot([*group_cols, key], list(RANKING_METRICS), "ranking", "value")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(*group_cols, "ranking", "position", key, "value")
    )


def top_groups_by_error_rate(
    report: DataFrame,
    group_cols: Sequence[str],
    key: str = APPLICATION,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` keys of an ``error_report`` by error rate, in wide format.

    The three percentage columns are unrounded, and are 0 where the denominator is zero.
    """
    errors, flows = col("errors"), col("flows")
    rank_window = Window.partitionBy(*group_cols).orderBy(
        fraction_sort_key(errors, flows).desc(), asc_nulls_last(key)
    )
    return report.select(
        *group_cols,
        row_number().over(rank_window).alias("position"),
        key,
        divide_or_zero(100 * errors, flows).alias("error_rate"),
        divide_or_zero(100 * col("false_negatives"), col("attacks")).alias("miss_rate"),
        divide_or_zero(100 * errors, col("total_errors")).alias("error_share"),
    ).filter(col("position") <= top_n)
