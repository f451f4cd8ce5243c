"""Column expressions for feature vectors stored as arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, zip_with

from flowlantern.schema import FEATURES


def feature_array(
    columns: Sequence[str] = FEATURES, nulls_as_zero: bool = False
) -> Column:
    """Assemble the columns into an array of doubles, casting true to 1 and false to 0."""
    template = "coalesce(double(`{}`), 0D)" if nulls_as_zero else "double(`{}`)"
    return expr(f"array({', '.join(template.format(name) for name in columns)})")


def double_array(values: Sequence[float]) -> Column:
    """Build an array literal of doubles."""
    elements = ", ".join(f"double('{float(value)!r}')" for value in values)
    return expr(f"array({elements})")


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product, summing in element order so the result is deterministic."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
