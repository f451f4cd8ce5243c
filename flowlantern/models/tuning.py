"""Cross-validation and hyperparameter sweeps for each detector type.

Each sweep scores all folds and settings into one DataFrame and evaluates it in one query plan.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, element_at, lit, when

from flowlantern.evaluation.confusion import hard_label_auc
from flowlantern.evaluation.roc import (
    METRICS,
    compute_classification_metrics,
    roc_points,
)
from flowlantern.evaluation.selection import tuning_summary
from flowlantern.functions.arithmetic import flag
from flowlantern.models.forest import ForestSettings, score_variants
from flowlantern.models.isolation import isolation_scores
from flowlantern.models.naive_bayes import naive_bayes_out_of_fold
from flowlantern.models.neighbours import knn_out_of_fold
from flowlantern.models.perceptron import mlp_classify
from flowlantern.operators.quantiles import compute_exact_quantiles
from flowlantern.operators.relational import create_constant_table, union_all
from flowlantern.operators.splits import NUM_FOLDS, is_train
from flowlantern.runtime import map_in_parallel, materialize

Scorer = Callable[[DataFrame, DataFrame], DataFrame]

# Default hyperparameter grids.
NEIGHBOUR_COUNTS = tuple(range(1, 11))
ALPHAS = (1e-40, 1e-30, 1e-20, 1e-10, 0.001, 0.01, 0.1, 0.5, 1.0)
FOREST_SIZES = (10, 50, 100, 200, 300, 400, 500)
FOREST_SWEEPS = {
    "trees": (64, 100, 150, 200),
    "max_depth": range(1, 11),
    "min_split": (2, 4, 6, 8),
    "min_leaf": range(1, 6),
    "max_features": range(1, 62, 10),
}
ISOLATION_SIZES = (100, 200, 300, 400, 500)
CONTAMINATIONS = (0.01, 0.05, 0.1, 0.15, 0.2)
HIDDEN_LAYER_COUNTS = (1, 2)
HIDDEN_UNITS = (16, 32)


def score_out_of_fold(
    matrix: DataFrame, scorer: Scorer, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Score each row that has a ``fold`` using a model fitted on the other folds."""

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        return materialize(
            scorer(matrix.filter(~is_held_out), matrix.filter(is_held_out))
        )

    return union_all(map_in_parallel(matrix.sparkSession, score_fold, range(num_folds)))


class SweepResult(NamedTuple):
    """Training row ``scores`` and a ``summary`` row per grid point, keyed by ``setting``."""

    scores: DataFrame
    setting: list[str]
    summary: DataFrame

    def curves(self) -> DataFrame:
        """Return the full ROC curve for each setting, pooled across folds."""
        return roc_points(self.scores, self.setting)


def _build_cv_sweep(
    scores: DataFrame, param_values: Iterable, schema: str
) -> SweepResult:
    """Summarize out-of-fold scores per parameter value. ``schema`` is DDL, such as ``k int``."""
    grid = create_constant_table(scores.sparkSession, zip(param_values), schema)
    return SweepResult(scores, grid.columns, tuning_summary(scores, grid))


def knn_sweep(train: DataFrame, ks: Sequence[int] = NEIGHBOUR_COUNTS) -> SweepResult:
    """Cross-validate the number of neighbours."""
    return _build_cv_sweep(materialize(knn_out_of_fold(train, ks)), ks, "k int")


def naive_bayes_sweep(
    train: DataFrame, alphas: Sequence[float] = ALPHAS
) -> SweepResult:
    """Cross-validate the naive Bayes smoothing parameter."""
    alpha = element_at(lit(list(alphas)), col("grid_position"))
    scores = naive_bayes_out_of_fold(train, alphas).withColumn("alpha", alpha)
    return _build_cv_sweep(scores, alphas, "alpha double")


def forest_sweep(train: DataFrame, sizes: Sequence[int] = FOREST_SIZES) -> SweepResult:
    """Cross-validate the number of trees, with one fit per fold."""
    variants = [ForestSettings(trees=size) for size in sizes]
    scored = score_out_of_fold(train, partial(score_variants, variants=variants))
    scores = scored.withColumn("trees", lit(list(sizes))[col("variant")])
    return _build_cv_sweep(scores, sizes, "trees int")


def tune_mlp(
    train: DataFrame,
    layer_counts: Sequence[int] = HIDDEN_LAYER_COUNTS,
    unit_counts: Sequence[int] = HIDDEN_UNITS,
) -> DataFrame:
    """Cross-validate the number and width of an MLP's hidden layers."""
    spark = train.sparkSession
    architectures = list(product(layer_counts, unit_counts))

    def score_architecture(architecture: tuple[int, int]) -> DataFrame:
        layers, units = architecture
        scored = score_out_of_fold(
            train, partial(mlp_classify, hidden_layers=[units] * layers)
        )
        return scored.withColumns({"hidden_layers": lit(layers), "units": lit(units)})

    grid = create_constant_table(spark, architectures, "hidden_layers int, units int")
    return tuning_summary(
        union_all(map_in_parallel(spark, score_architecture, architectures, at_once=2)),
        grid,
    )


def compute_validation_curves(
    matrix: DataFrame,
    param_ranges: Mapping[str, Sequence[int]] = FOREST_SWEEPS,
    base_settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute a forest's train and test AUC, varying one parameter of ``base_settings`` at a time.

    ``train_auc`` and ``test_auc`` use predicted labels; a widening gap between them indicates
    overfitting. The ``*_score_auc`` columns use predicted probabilities instead.
    """
    grid_points = [
        (parameter, value)
        for parameter, values in param_ranges.items()
        for value in values
    ]
    variants = [
        replace(base_settings, **{parameter: value}) for parameter, value in grid_points
    ]
    grid = create_constant_table(
        matrix.sparkSession,
        [(variant, *point) for variant, point in enumerate(grid_points)],
        "variant int, parameter string, value int",
    )
    scored = score_variants(matrix.filter(is_train()), matrix, variants)
    auc_exprs = [
        F.max(when(col("split") == split, auc)).alias(f"{split}_{name}")
        for name, auc in (("auc", hard_label_auc()), ("score_auc", col("auc")))
        for split in ("train", "test")
    ]
    results = compute_classification_metrics(scored, ["variant", "split"]).join(
        grid, "variant"
    )
    return results.groupBy("parameter", "value").agg(*auc_exprs)


def isolation_sweep(
    train: DataFrame,
    sizes: Sequence[int] = ISOLATION_SIZES,
    contaminations: Sequence[float] = CONTAMINATIONS,
) -> SweepResult:
    """Evaluate isolation forests on their training data, by tree count and contamination.

    Contamination only affects the decision threshold, so scores and curves are keyed by tree count.
    """
    scored = materialize(
        isolation_scores(train, train, sizes).select("trees", "label", "score")
    )
    grid = create_constant_table(
        train.sparkSession,
        [(rate, 1 - rate) for rate in contaminations],
        "contamination double, fraction double",
    )
    thresholds = compute_exact_quantiles(
        scored, ["trees"], "score", [1 - rate for rate in contaminations]
    )
    # Safe to broadcast: the threshold table has only one row per grid point.
    predictions = scored.join(
        broadcast(thresholds.join(grid, "fraction")), "trees"
    ).withColumn("prediction", flag(col("score") > col("quantile")))
    summary = compute_classification_metrics(
        predictions, ["trees", "contamination"]
    ).selectExpr(
        "trees",
        "contamination",
        "tp + fp + fn + tn AS train_rows",
        "tp + fn AS train_attacks",
        "tp + fp AS flagged",
        *METRICS,
    )
    return SweepResult(scored, ["trees"], summary)
