"""Stratified splits and folds with exact sizes, reproducible on any cluster.

Rows are ordered by the MD5 of ``<seed>:<id>`` and numbered within their stratum. The hash is
uniform, so its prefix divides even the largest stratum into slices of equal size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    col,
    concat,
    count,
    explode,
    expr,
    grouping,
    inline,
    lit,
    md5,
    sequence,
    struct,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from flowlantern.operators.running import (
    SLICE_COLUMN,
    assign_range_slices,
    with_positions,
)
from flowlantern.runtime import materialize, get_max_tasks

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5


def is_train() -> Column:
    """Return a predicate that matches the training rows of ``with_split``."""
    return col("split") == "train"


def _with_shuffled_positions(
    df: DataFrame, strata: Sequence[str], seed: int, key: str
) -> DataFrame:
    """Add ``position`` and ``group_size`` per stratum, ordering rows by a seeded hash."""
    # At least 16 slices per task; the result does not depend on the slice count.
    prefix_length = len(f"{get_max_tasks(df.sparkSession):x}") + 1
    hashed = df.withColumn(
        "_draw", md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    )
    sliced = hashed.withColumn(SLICE_COLUMN, substring("_draw", 1, prefix_length))
    return with_positions(sliced, strata, ["_draw", key]).drop("_draw")


def held_out_count(
    stratum_size: Column, test_fraction: float = TEST_FRACTION
) -> Column:
    """Return the number of test rows for a stratum of the given size."""
    return F.round(stratum_size * test_fraction).cast("long")


def with_split(
    df: DataFrame,
    strata: Sequence[str] = ("label",),
    test_fraction: float = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
    key: str = "flow_id",
) -> DataFrame:
    """Add ``split`` (``test`` or ``train``) and, for training rows, a ``fold``.

    The first rows of each shuffled stratum are held out; the rest are assigned folds round-robin.
    """
    train_position = col("position") - held_out_count(col("group_size"), test_fraction)
    return _with_shuffled_positions(df, strata, seed, key).select(
        *df.columns,
        when(train_position < 0, "test").otherwise("train").alias("split"),
        when(train_position >= 0, train_position % num_folds).cast("int").alias("fold"),
    )


def with_folds(
    df: DataFrame,
    strata: Sequence[str] = ("label",),
    num_folds: int = NUM_FOLDS,
    shuffle: bool = True,
    seed: int = SEED,
    key: str = "flow_id",
) -> DataFrame:
    """Add a ``fold`` to every row. Unshuffled folds are consecutive ranges of ``key``."""
    if shuffle:
        numbered = _with_shuffled_positions(df, strata, seed, key)
        fold = col("position") % num_folds
    else:
        numbered = with_positions(
            materialize(assign_range_slices(df, strata, [key])), strata, [key]
        )
        fold = expr(f"position * {num_folds} div group_size")
    return numbered.select(*df.columns, fold.cast("int").alias("fold"))


def build_fold_training_sets(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Replicate each row that has a fold once per ``held_out_fold`` other than its own."""
    other_folds = array_remove(sequence(lit(0), lit(num_folds - 1)), col("fold"))
    return df.withColumn("held_out_fold", explode(other_folds))


def compute_subset_sizes(df: DataFrame) -> DataFrame:
    """Count the rows of a split dataset with a rollup over ``label``, ``split`` and ``fold``.

    ``split`` and ``fold`` are null in the totals.
    """
    is_total_or_fold = (grouping("fold") == 1) | col("fold").isNotNull()
    counts = df.rollup("label", "split", "fold").agg(count("*").alias("rows"))
    return counts.filter(is_total_or_fold)


def compute_class_balance(
    df: DataFrame, test_fraction: float = TEST_FRACTION, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Count normal and attack rows in each subset of a label-stratified ``with_split``.

    Subset sizes are derived from the class counts, so no rows need to be ranked.
    """
    class_size = col("count")
    test_size = held_out_count(class_size, test_fraction)
    train_size = class_size - test_size
    fold_sizes = [
        call_function("div", train_size + (num_folds - 1 - i), lit(num_folds))
        for i in range(num_folds)
    ]
    sizes = {
        "all": class_size,
        "test": test_size,
        "train": train_size,
        **{f"fold_{i}": size for i, size in enumerate(fold_sizes)},
        **{f"without_fold_{i}": train_size - size for i, size in enumerate(fold_sizes)},
    }
    subsets = [
        struct(
            lit(name).alias("subset"),
            zeroifnull(F.sum(when(col("label") == 0, size))).alias("normal_rows"),
            zeroifnull(F.sum(when(col("label") == 1, size))).alias("attack_rows"),
        )
        for name, size in sizes.items()
    ]
    return (
        df.groupBy("label")
        .count()
        .agg(array(*subsets).alias("subsets"))
        .select(inline("subsets"))
        .withColumn("total_rows", col("normal_rows") + col("attack_rows"))
        .withColumn("attack_share", try_divide("attack_rows", "total_rows"))
    )
