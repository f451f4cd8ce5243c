"""Exact and approximate quantiles.

Spark's built-in ``percentile`` holds every distinct value of a group in one buffer. The exact
implementations here avoid that: ``compute_exact_quantiles`` ranks any number of groups across the
cluster, and ``compute_exact_thresholds`` refines histograms to locate a few ranks of whole columns.
"""

from collections.abc import Collection, Sequence
from fractions import Fraction
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    log2,
    percentile_approx,
    rint,
    signum,
    struct,
    when,
)

from flowlantern.operators.relational import create_constant_table
from flowlantern.operators.running import assign_range_slices, with_running_sums
from flowlantern.runtime import materialize

Percentile = tuple[str, int]

_BINS_PER_DOUBLING = 32
_SUBDIVISIONS = 8192


def compute_value_ranks(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with that value's rank range.

    ``first_rank`` and ``last_rank`` are zero-based in ascending order; ``value_count`` is the
    number of non-null values in the group.
    """
    counts = df.filter(col(column).isNotNull()).groupBy(*by, column).count()
    sliced = materialize(assign_range_slices(counts, by, [column]))
    return with_running_sums(sliced, by, [column], {"values": col("count")}).select(
        *by,
        column,
        (col("values_so_far") - col("count")).alias("first_rank"),
        (col("values_so_far") - 1).alias("last_rank"),
        col("values_total").alias("value_count"),
    )


def compute_exact_quantiles(
    df: DataFrame, by: Sequence[str], column: str, fractions: Sequence[float | Column]
) -> DataFrame:
    """Compute linearly interpolated quantiles per group.

    Returns the ``by`` columns, ``fraction``, ``value_count`` and ``quantile``. A fraction may be
    an expression over the ``by`` columns. Groups with no non-null values are omitted.
    """
    fraction_structs = [
        struct(fraction.alias("fraction"), F.round(fraction, 12).alias("rounded"))
        for fraction in map(lit, fractions)
    ]
    position = (col("value_count") - 1) * col("rounded")
    # A position such as (1 - 0.07) * 100 must be 93 exactly, or strict comparisons would flip.
    is_integer = F.abs(position - rint(position)) <= position * 1e-15
    low, high = F.min(column), F.max(column)
    return (
        compute_value_ranks(df, by, column)
        .select("*", inline(array(*fraction_structs)))
        .withColumn("at", when(is_integer, rint(position)).otherwise(position))
        .filter(
            (col("last_rank") >= F.floor("at")) & (col("first_rank") <= F.ceil("at"))
        )
        .groupBy(*by, "fraction", "value_count", "at")
        .agg((low + (high - low) * (col("at") - F.floor("at"))).alias("quantile"))
        .drop("at")
    )


class _Bin(NamedTuple):
    """A histogram bin of ``measure``: observed minimum ``low``, maximum ``high`` and row count."""

    measure: str
    low: float
    high: float
    rows: int


def _collect_histogram(values: DataFrame, *bin_key: Column) -> list[_Bin]:
    histogram = values.groupBy("measure", *bin_key).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("rows"),
    )
    return [_Bin(*row) for row in histogram.select(*_Bin._fields).collect()]


def _subdivide_bins(values: DataFrame, coarse_bins: Collection[_Bin]) -> list[_Bin]:
    value = col("value")
    sub_bin_keys = [
        when(
            (col("measure") == measure) & value.between(low, high),
            struct(lit(low), F.floor((value - low) / (high - low) * _SUBDIVISIONS)),
        )
        for measure, low, high, _ in coarse_bins
    ]
    binned = values.withColumn("bin", coalesce(*sub_bin_keys)).dropna(subset="bin")
    return _collect_histogram(binned, col("bin"))


def _find_value_at_rank(bins: Sequence[_Bin], measure: str, rank: int) -> float | _Bin:
    """Return the value at ``rank`` if the sorted bins determine it, else the bin containing it."""
    for candidate in (bin_ for bin_ in bins if bin_.measure == measure):
        if rank == 0:
            return candidate.low
        if rank < candidate.rows:
            is_bin_max = rank == candidate.rows - 1 or candidate.low == candidate.high
            return candidate.high if is_bin_max else candidate
        rank -= candidate.rows
    raise ValueError(f"the values of {measure} changed between two passes")


def compute_exact_thresholds(
    df: DataFrame, percentiles: Sequence[Percentile]
) -> DataFrame:
    """Compute exact whole-table percentiles without sorting the data.

    Returns ``measure``, ``percentile``, ``value_count`` and ``threshold``. The first pass builds
    a logarithmic histogram; each further pass subdivides only the bins with an unresolved rank.
    Three or four passes suffice for a trillion rows, and only histograms of bounded size are
    shuffled and collected.
    """
    measures = list(dict.fromkeys(measure for measure, _ in percentiles))
    numeric_df = df.select(*[col(name).cast("double") for name in measures])
    values = numeric_df.unpivot([], measures, "measure", "value").dropna(subset="value")
    magnitude = F.floor(log2(F.abs("value")) * _BINS_PER_DOUBLING)
    bins = sorted(_collect_histogram(values, signum("value"), magnitude))

    counts = {
        name: sum(bin_.rows for bin_ in bins if bin_.measure == name)
        for name in measures
    }
    positions = {
        (m, p): Fraction((counts[m] - 1) * p, 100) for m, p in percentiles if counts[m]
    }
    ranks = {
        (m, round_fn(pos))
        for (m, _), pos in positions.items()
        for round_fn in (floor, ceil)
    }
    while True:
        lookups = {rank: _find_value_at_rank(bins, *rank) for rank in ranks}
        unresolved_bins = {
            result for result in lookups.values() if isinstance(result, _Bin)
        }
        if not unresolved_bins:
            break
        bins = sorted(
            [*(set(bins) - unresolved_bins), *_subdivide_bins(values, unresolved_bins)]
        )

    thresholds = dict.fromkeys(percentiles)
    for (measure, percentile), pos in positions.items():
        low = lookups[measure, floor(pos)]
        high = lookups[measure, ceil(pos)]
        thresholds[measure, percentile] = low + (high - low) * float(pos % 1)
    return create_constant_table(
        df.sparkSession,
        [(m, p, counts[m], threshold) for (m, p), threshold in thresholds.items()],
        "measure string, percentile int, value_count long, threshold double",
    )


def compute_approximate_thresholds(
    df: DataFrame, percentiles: Sequence[Percentile], rank_error: float = 1e-4
) -> DataFrame:
    """Approximate ``compute_exact_thresholds`` in one pass, within a relative ``rank_error``."""
    estimates = [
        struct(
            lit(measure).alias("measure"),
            lit(percentile).alias("percentile"),
            count(measure).alias("value_count"),
            percentile_approx(
                col(measure).cast("double"), percentile / 100, round(1 / rank_error)
            ).alias("threshold"),
        )
        for measure, percentile in percentiles
    ]
    return df.agg(array(*estimates).alias("estimates")).select(inline("estimates"))
