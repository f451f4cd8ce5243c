"""Exact ROC curves and AUC.

Rows are pre-aggregated by score to avoid skew from ties. The distinct scores are then
range-partitioned into slices, so no curve is ever sorted or summed in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from flowlantern.evaluation.confusion import (
    CONFUSION_CELLS,
    RATE_METRICS,
    confusion_counts,
    rate_metrics,
)
from flowlantern.functions.arithmetic import divide_or_zero
from flowlantern.operators.quantiles import compute_value_ranks
from flowlantern.operators.relational import join_lookup_table
from flowlantern.operators.running import (
    SLICE_COLUMN,
    preceding_slices_window,
    assign_range_slices,
    with_running_sums,
)
from flowlantern.runtime import materialize

METRICS = (*RATE_METRICS, "auc")
GRID_POINTS = 100
RECALL_TARGETS = (90, 95, 99)


def compute_classification_metrics(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion counts, rate metrics and exact ``auc`` per group in a single scan.

    The AUC is the probability that an attack row scores higher than a normal row, with ties
    counted as half. It is null if either class is missing.
    """
    positives = col("tp") + col("fn")
    negatives = (col("fp") + col("tn")).cast("double")
    totals = [zeroifnull(F.sum(cell)).alias(cell) for cell in CONFUSION_CELLS]
    score_window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy("score")
    running_negatives = F.sum(negatives).over(
        score_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    slice_totals = (
        assign_range_slices(
            scored.groupBy(*group_cols, "score").agg(*confusion_counts()),
            group_cols,
            ["score"],
        )
        .withColumn("wins", positives * (running_negatives - negatives / 2))
        .groupBy(*group_cols, SLICE_COLUMN)
        .agg(*totals, F.sum("wins").alias("wins"))
    )
    preceding_negatives = zeroifnull(
        F.sum(negatives).over(preceding_slices_window(group_cols))
    )
    return (
        slice_totals.withColumn("wins", col("wins") + positives * preceding_negatives)
        .groupBy(*group_cols)
        .agg(*totals, F.sum("wins").alias("wins"))
        .withColumns(
            rate_metrics() | {"auc": try_divide("wins", positives * negatives)}
        )
        .drop("wins")
    )


def roc_auc(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``attack_rows``, ``normal_rows`` and exact ``auc`` per group; ignores predictions."""
    return compute_classification_metrics(
        scored.withColumn("prediction", lit(1)), group_cols
    ).select(
        *group_cols,
        col("tp").alias("attack_rows"),
        col("fp").alias("normal_rows"),
        "auc",
    )


def _cumulative_counts_by_score(
    scored: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute cumulative counts by descending score, for groups that contain both classes."""
    counts = scored.groupBy(*group_cols, "score").agg(
        count_if(col("label") == 1).alias("attacks"),
        count_if(col("label") == 0).alias("normals"),
    )
    order_by = [desc("score")]
    sum_exprs = {"points": lit(1), "attacks": col("attacks"), "normals": col("normals")}
    cumulative_counts = with_running_sums(
        materialize(assign_range_slices(counts, group_cols, order_by)),
        group_cols,
        order_by,
        sum_exprs,
    )
    return cumulative_counts.filter("attacks_total > 0 AND normals_total > 0")


def roc_points(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each group's ROC curve: the origin, then one point per distinct score, descending."""
    fields = {
        "point_no": ("points_so_far", 0),
        "threshold": ("score", None),
        "tp": ("attacks_so_far", 0),
        "fp": ("normals_so_far", 0),
    }
    point = struct(
        *[col(source_col).alias(name) for name, (source_col, _) in fields.items()]
    )
    origin = struct(
        *[lit(origin_value).alias(name) for name, (_, origin_value) in fields.items()]
    )
    points = when(col("points_so_far") == 1, array(origin, point)).otherwise(
        array(point)
    )
    return (
        _cumulative_counts_by_score(scored, group_cols)
        .select("*", inline(points))
        .select(
            *group_cols,
            *fields,
            (col("fp") / col("normals_total")).alias("fpr"),
            (col("tp") / col("attacks_total")).alias("tpr"),
        )
    )


def mean_roc(
    scored: DataFrame, group_cols: Sequence[str] = (), num_points: int = GRID_POINTS
) -> DataFrame:
    """Average the per-fold ROC curves on an evenly spaced grid of false positive rates.

    Each non-vertical segment is interpolated at the grid points it covers, which are found with
    integer arithmetic. Segments are left-inclusive, so a vertical step takes its highest TPR.
    The curve's endpoints are fixed at 0 and 1.
    """
    max_index = num_points - 1
    negatives = col("normals")
    total_negatives = col("normals_total")
    fp_end = col("normals_so_far")
    point_no = col("point_no")
    fp_start = fp_end - negatives

    def ceil_to_grid_index(false_positives: Column) -> Column:
        return call_function(
            "div", false_positives * max_index + total_negatives - 1, total_negatives
        )

    start_index = ceil_to_grid_index(fp_start)
    end_index = when(fp_end == total_negatives, max_index).otherwise(
        ceil_to_grid_index(fp_end) - 1
    )
    grid_indices = when(
        (negatives > 0) & (start_index <= end_index), sequence(start_index, end_index)
    )
    segment_fraction = (point_no * total_negatives - fp_start * max_index) / (
        negatives * max_index
    )
    tpr = (col("attacks_so_far") - col("attacks") * (1 - segment_fraction)) / col(
        "attacks_total"
    )
    grid_tpr = when(point_no == 0, 0.0).when(point_no == max_index, 1.0).otherwise(tpr)
    # The running maximum only corrects floating-point error along horizontal segments.
    monotonic_tpr = F.max("mean_tpr").over(
        Window.partitionBy(*group_cols).orderBy("point_no")
    )
    return (
        _cumulative_counts_by_score(
            scored.filter(col("fold").isNotNull()), [*group_cols, "fold"]
        )
        .withColumn("point_no", explode(grid_indices))
        .groupBy(*group_cols, "point_no")
        .agg(avg(grid_tpr).alias("mean_tpr"), count("*").cast("int").alias("folds"))
        .withColumn("mean_tpr", monotonic_tpr)
        .select(
            *group_cols,
            point_no.cast("int"),
            (point_no / max_index).alias("fpr"),
            "mean_tpr",
            "folds",
        )
    )


def recall_operating_points(
    validation_df: DataFrame,
    test_df: DataFrame,
    group_cols: Sequence[str],
    targets: Sequence[int] = RECALL_TARGETS,
) -> DataFrame:
    """Find the highest thresholds with ``targets`` percent validation recall; evaluate on test."""
    max_false_negatives = expr("value_count * (100 - target_percent) div 100")
    thresholds = materialize(
        compute_value_ranks(
            validation_df.filter(col("label") == 1), group_cols, "score"
        )
        .withColumn("target_percent", explode(lit(list(targets))))
        .filter(max_false_negatives.between(col("first_rank"), col("last_rank")))
        .select(*group_cols, "target_percent", col("score").alias("threshold"))
    )
    test_with_thresholds = join_lookup_table(
        test_df.select(*group_cols, "label", "score"), thresholds, group_cols
    )
    return (
        test_with_thresholds.unionByName(thresholds, allowMissingColumns=True)
        .groupBy(*thresholds.columns)
        .agg(*confusion_counts(col("score") >= col("threshold")))
        .withColumns(
            rate_metrics()
            | {"false_alarm_rate": divide_or_zero(col("fp"), col("fp") + col("tn"))}
        )
        .select(
            *thresholds.columns,
            *CONFUSION_CELLS,
            "recall",
            "precision",
            "false_alarm_rate",
        )
    )
