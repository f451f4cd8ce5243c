"""Threshold anomaly scores into predictions and summarize score distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, least, lit, sequence, when

from flowlantern.functions.arithmetic import flag
from flowlantern.operators.quantiles import compute_exact_quantiles
from flowlantern.operators.relational import join_null_safe, join_lookup_table
from flowlantern.runtime import materialize

HISTOGRAM_BINS = 50


def compute_anomaly_thresholds(
    scored: DataFrame,
    group_cols: Sequence[str],
    contamination: float | Column,
    name: str = "threshold",
) -> DataFrame:
    """Compute each group's threshold as the ``1 - contamination`` quantile of its scores."""
    quantiles = compute_exact_quantiles(
        scored, group_cols, "score", [1 - contamination]
    )
    return quantiles.select(*group_cols, col("quantile").alias(name))


def flag_anomalies(
    scored: DataFrame,
    train_df: DataFrame,
    group_cols: Sequence[str],
    contamination: float | Column,
) -> DataFrame:
    """Add a per-group ``threshold`` from the training scores; ``prediction`` is 1 above it."""
    thresholds = materialize(
        compute_anomaly_thresholds(train_df, group_cols, contamination)
    )
    return join_lookup_table(scored, thresholds, group_cols, "left").withColumn(
        "prediction", flag(col("score") > col("threshold"))
    )


def score_histogram(
    scored: DataFrame,
    group_cols: Sequence[str],
    contamination: float | Column,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Build an equal-width score histogram per group, including empty bins and the ``cutoff``."""
    min_score = F.min("score")
    max_score = F.max("score")
    margin = when(min_score == max_score, 0.5).otherwise(0.0)
    ranges = materialize(
        scored.groupBy(*group_cols).agg(
            (min_score - margin).alias("low"),
            (((max_score + margin) - (min_score - margin)) / bins).alias("width"),
        )
    )
    bin_index = least(floor((col("score") - col("low")) / col("width")), lit(bins - 1))
    binned_scores = join_lookup_table(scored, ranges, group_cols).select(
        *ranges.columns, bin_index.cast("int").alias("bin"), "score"
    )
    all_bins = ranges.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    bin_start = col("low") + col("bin") * col("width")
    rows_in_group = F.sum("flows").over(Window.partitionBy(*group_cols))
    histogram = (
        binned_scores.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*all_bins.columns)
        .agg(count("score").alias("flows"))
        .select(
            *group_cols,
            "bin",
            bin_start.alias("bin_start"),
            (bin_start + col("width")).alias("bin_end"),
            "flows",
            (col("flows") / (rows_in_group * col("width"))).alias("density"),
        )
    )
    cutoffs = compute_anomaly_thresholds(
        scored, group_cols, contamination, name="cutoff"
    )
    return join_null_safe(histogram, cutoffs, group_cols, "left")
