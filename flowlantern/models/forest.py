"""Random forests, represented as MLlib models when shallow and as node tables when deep.

A deep forest's size scales with its training set, so it cannot be held in a single process
like an MLlib model.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil, isqrt

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, size

from flowlantern.models.gini import Splitter
from flowlantern.models.growth import BinnedRows, bin_rows, grow_forest
from flowlantern.models.matrix import (
    classify,
    prepare_training_vectors,
    with_prediction,
)
from flowlantern.models.trees import Subforest, numbered, with_subforest_means
from flowlantern.operators.relational import create_constant_table, union_all
from flowlantern.operators.splits import SEED
from flowlantern.runtime import (
    map_in_parallel,
    materialize,
    new_scratch_path,
    get_shared_folder,
)

# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30
# Up to this depth, trees are small and traversing them again is cheaper than caching node IDs.
_MAX_SHALLOW_DEPTH = 8
MAX_CONCURRENT_FITS = 4

FittedForest = RandomForestClassificationModel | DataFrame


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for bagged Gini trees. ``max_features`` defaults to sqrt(feature count)."""

    trees: int = 100
    max_depth: int = MAX_TREE_DEPTH
    min_split: int = 2
    min_leaf: int = 1
    max_features: int | None = None
    seed: int = SEED

    @property
    def leaf_rows(self) -> int:
        """Effective minimum number of rows per leaf.

        Training has no minimum split size, so leaves must hold at least half of ``min_split``
        instead. This is equivalent whenever ``min_split`` is at most twice ``min_leaf``.
        """
        return max(self.min_leaf, ceil(self.min_split / 2))


RECOMMENDED_SETTINGS = ForestSettings(trees=150, max_depth=5, min_split=4, min_leaf=4)


class _LazyForest(RandomForestClassificationModel):
    """Wraps its trees lazily. PySpark wraps them eagerly, which takes seconds per forest."""

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        return super().trees


class _Trainer(RandomForestClassifier):
    def _create_model(self, java_model: JavaObject) -> _LazyForest:
        return _LazyForest(java_model)


def fit_mllib_forest(
    train: DataFrame,
    settings: ForestSettings = RECOMMENDED_SETTINGS,
    rows: int | None = None,
) -> RandomForestClassificationModel:
    """Fit an MLlib forest on the full matrix. Pass the row count as ``rows`` to skip counting.

    The model can be saved and can score a stream, but must fit in the memory of one process.
    """
    get_shared_folder(train.sparkSession)
    vectors = prepare_training_vectors(train, rows)
    max_features = settings.max_features or isqrt(
        train.select(size("features")).first()[0]
    )
    return _Trainer(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.leaf_rows,
        featureSubsetStrategy=str(max_features),
        impurity="gini",
        seed=settings.seed,
        cacheNodeIds=settings.max_depth > _MAX_SHALLOW_DEPTH,
    ).fit(vectors)


def _fit_deep_forest(train: BinnedRows, settings: ForestSettings) -> DataFrame:
    num_features = len(train.edges)
    max_features = settings.max_features or isqrt(num_features)
    if (
        min(settings.trees, max_features, settings.leaf_rows) < 1
        or settings.max_depth > MAX_TREE_DEPTH
    ):
        raise ValueError(
            f"a forest needs positive settings and at most {MAX_TREE_DEPTH} levels"
        )
    splitter = Splitter(
        num_features,
        max_features,
        settings.max_depth,
        settings.leaf_rows,
        settings.seed,
    )
    return grow_forest(train, settings.trees, splitter)


def fit_forest(
    train: DataFrame, settings: ForestSettings = RECOMMENDED_SETTINGS
) -> FittedForest:
    """Fit a forest on the full matrix, returning an MLlib model if shallow, else a node table."""
    if settings.max_depth <= _MAX_SHALLOW_DEPTH:
        return fit_mllib_forest(train, settings)
    return _fit_deep_forest(bin_rows(train, settings.seed), settings)


def score_forest(model: FittedForest, matrix: DataFrame) -> DataFrame:
    """Replace ``features`` with the full forest's ``score`` and ``prediction``."""
    if not isinstance(model, DataFrame):
        return classify(model, matrix)
    full_forest = Subforest(model.filter("node = 0").count())
    scored = with_subforest_means(numbered(matrix), model, [full_forest])
    return with_prediction(scored, col("means")[0]).drop("means")


def random_forest(
    train: DataFrame, test: DataFrame, settings: ForestSettings = RECOMMENDED_SETTINGS
) -> DataFrame:
    """Fit on ``train`` and score ``test``."""
    return score_forest(fit_forest(train, settings), test)


def _feature_importances(model: FittedForest, num_features: int) -> list[float]:
    """Return each feature's normalized impurity decrease, averaged over trees with a split."""
    if not isinstance(model, DataFrame):
        return model.featureImportances.toArray().tolist()
    # Sum as decimals so the result does not depend on aggregation order.
    total_gain = F.sum(col("gain").cast("decimal(38, 18)")).cast("double")
    gains_by_tree = defaultdict(lambda: np.zeros(num_features))
    for row in sorted(
        model.filter("gain > 0").groupBy("tree", "feature").agg(total_gain).collect()
    ):
        gains_by_tree[row.tree][row.feature] = row[2]
    tree_importances = [gains / gains.sum() for gains in gains_by_tree.values()]
    return np.mean(tree_importances or [np.zeros(num_features)], axis=0).tolist()


def top_features(
    spark: SparkSession, model: FittedForest, names: Sequence[str], count: int = 20
) -> DataFrame:
    """Return the top ``count`` features, ranked by mean decrease in impurity."""
    importances = zip(names, _feature_importances(model, len(names)), strict=True)
    ranked = sorted(importances, key=lambda feature: (-feature[1], feature[0]))[:count]
    rows = [(rank, *feature) for rank, feature in enumerate(ranked, start=1)]
    return create_constant_table(
        spark, rows, "importance_rank int, feature string, importance double"
    )


def node_table(spark: SparkSession, model: FittedForest) -> DataFrame:
    """Return one row per tree node, with the node's fraction of attacks as ``value``."""
    if isinstance(model, DataFrame):
        return model
    model_path = new_scratch_path(spark)
    model.save(model_path)
    return spark.read.parquet(f"{model_path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id AS node",
        "nodeData.split.featureIndex AS feature",
        "zeroifnull(get(nodeData.split.leftCategoriesOrThreshold, 0)) AS threshold",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.rawCount AS rows",
        "zeroifnull(try_divide(nodeData.impurityStats[1], nodeData.rawCount)) AS value",
    )


def score_variants(
    train: DataFrame, matrix: DataFrame, variants: Sequence[ForestSettings]
) -> DataFrame:
    """Score each row of ``matrix`` once per variant; ``variant`` is the index into ``variants``.

    A forest with fewer trees, less depth or a larger ``min_split`` is a subforest of a larger one.
    Variants that differ only in these parameters therefore share one fit and are scored from its
    trees, regardless of size. Deep fits share their binned rows. Each fit's scores are materialized
    so its model can be released. Returns an empty DataFrame if ``train`` is empty.
    """
    spark = train.sparkSession
    if train.isEmpty():
        empty_df = (
            matrix.filter(lit(False)).drop("features").withColumn("variant", lit(0))
        )
        return with_prediction(empty_df, lit(0.0))
    indexed_matrix = numbered(matrix)
    variant_groups: dict[ForestSettings, dict[int, Subforest]] = {}
    for index, variant in enumerate(variants):
        shared_settings = replace(variant, trees=0, max_depth=0, min_split=2)
        subforest = Subforest(variant.trees, variant.max_depth, variant.min_split)
        variant_groups.setdefault(shared_settings, {})[index] = subforest
    seeds = {
        variant.seed for variant in variants if variant.max_depth > _MAX_SHALLOW_DEPTH
    }
    binned = {seed: bin_rows(train, seed) for seed in seeds}

    def score_group(shared_settings: ForestSettings) -> DataFrame:
        indices = list(variant_groups[shared_settings])
        subforests = list(variant_groups[shared_settings].values())
        num_trees, max_depth, min_split = map(max, zip(*subforests, strict=True))
        settings = replace(shared_settings, trees=num_trees, max_depth=max_depth)
        is_deep = max_depth > _MAX_SHALLOW_DEPTH
        model = (
            _fit_deep_forest(binned[shared_settings.seed], settings)
            if is_deep
            else fit_forest(train, settings)
        )
        if (
            not is_deep
            and len(subforests) == 1
            and min_split <= 2 * shared_settings.min_leaf
        ):
            scored = classify(model, indexed_matrix.drop("_row"))
            return materialize(scored.withColumn("variant", lit(indices[0])))
        scored = with_subforest_means(
            indexed_matrix, node_table(spark, model), subforests
        )
        scored = scored.select("*", posexplode("means").alias("variant", "score"))
        scored = scored.withColumn("variant", lit(indices)[col("variant")])
        return with_prediction(scored, col("score")).drop("means")

    return union_all(
        map_in_parallel(spark, score_group, variant_groups, MAX_CONCURRENT_FITS)
    )
