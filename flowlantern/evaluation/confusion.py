"""Confusion matrix counts and derived metrics. Attacks are the positive class (label 1)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from flowlantern.functions.arithmetic import divide_or_zero
from flowlantern.schema import RULE_FLAGS

# The (label, prediction) of each cell of the confusion matrix.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
RATE_METRICS = ("accuracy", "precision", "recall", "f1")


def confusion_counts(predicted_positive: Column | None = None) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, using ``prediction`` by default."""
    if predicted_positive is None:
        predicted_positive = col("prediction") == 1
    return [
        count_if(
            (col("label") == label) & (predicted_positive == bool(prediction))
        ).alias(cell)
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def rate_metrics() -> dict[str, Column]:
    """Derive accuracy, precision, recall and F1 from confusion counts; 0 on division by zero."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    return {
        "accuracy": divide_or_zero(tp + tn, tp + fp + fn + tn),
        **_class_metrics(tp, fp, fn),
    }


def hard_label_auc() -> Column:
    """Return the AUC of 0/1 predictions (balanced accuracy), or null if a class is missing."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    return (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2


def compute_binary_metrics(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion counts, rate metrics and ``hard_label_auc`` per group."""
    counts = scored.groupBy(*group_cols).agg(*confusion_counts())
    return counts.withColumns(rate_metrics() | {"hard_label_auc": hard_label_auc()})


def confusion_matrix(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return four ``(label, prediction, flows)`` rows per group, including empty cells."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            col(cell).alias("flows"),
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return (
        scored.groupBy(*group_cols)
        .agg(*confusion_counts())
        .select(*group_cols, inline(array(*cells)))
    )


def classification_report(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return four rows per group: one per class, plus macro and support-weighted averages."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    normal_metrics = _class_metrics(tn, fn, fp)
    attack_metrics = _class_metrics(tp, fp, fn)
    negatives, positives = tn + fp, tp + fn
    total = negatives + positives
    macro_avg = {
        name: (normal_metrics[name] + attack_metrics[name]) / 2
        for name in attack_metrics
    }
    weighted_avg = {
        name: divide_or_zero(
            normal_metrics[name] * negatives + attack_metrics[name] * positives, total
        )
        for name in attack_metrics
    }

    def build_row(name: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = [value.alias(metric) for metric, value in metrics.items()]
        return struct(lit(name).alias("line"), *metric_cols, support.alias("support"))

    rows = array(
        build_row("0", normal_metrics, negatives),
        build_row("1", attack_metrics, positives),
        build_row("macro", macro_avg, total),
        build_row("weighted", weighted_avg, total),
    )
    counts = scored.groupBy(*group_cols).agg(*confusion_counts())
    return counts.select(
        *group_cols, inline(rows), rate_metrics()["accuracy"].alias("accuracy")
    )


def evaluate_rules(features: DataFrame, rules: Sequence[str] = RULE_FLAGS) -> DataFrame:
    """Compute confusion counts, precision and recall for each rule flag and ``any`` of them."""
    conditions = {rule: col(rule).eqNullSafe(1) for rule in rules}
    conditions["any"] = array_contains(array(*conditions.values()), True)
    rows = [
        struct(lit(rule).alias("rule"), *confusion_counts(condition))
        for rule, condition in conditions.items()
    ]
    counts = features.agg(array(*rows).alias("rules")).select(inline("rules"))
    return counts.withColumns(rate_metrics()).select(
        "rule", *CONFUSION_CELLS, "precision", "recall"
    )
