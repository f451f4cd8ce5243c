"""Z-score standardization with separate fit and apply steps."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowlantern.operators.relational import create_constant_table


@dataclass(frozen=True)
class Scaler:
    """Standardizes columns using their mean and *population* standard deviation.

    MLlib's scaler uses the sample standard deviation instead. Constant columns are only centered,
    so the fitted rows map to exactly 0. Nulls are preserved.
    """

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit a scaler on the non-null values of ``columns`` in one pass."""
        template = "array(min({0}), max({0}), avg({0}), stddev_pop({0}))"
        summaries = df.selectExpr(
            *[template.format(f"double(`{name}`)") for name in columns]
        ).first()
        return cls.from_summaries(columns, summaries)

    @classmethod
    def from_summaries(
        cls, columns: Sequence[str], summaries: Sequence[Sequence]
    ) -> "Scaler":
        """Build a scaler from each column's minimum, maximum, mean and standard deviation."""
        return cls(
            {
                name: (low or 0.0, 0.0) if low == high else (mean, stddev)
                for name, (low, high, mean, stddev) in zip(
                    columns, summaries, strict=True
                )
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its z-score."""
        return df.withColumns(
            {
                name: (col(name) - mean) / (stddev or 1.0)
                for name, (mean, stddev) in self.moments.items()
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the fitted statistics to a DataFrame with one row per column."""
        rows = [(name, *moments) for name, moments in self.moments.items()]
        return create_constant_table(
            spark, rows, "measure string, mean double, deviation double"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scaler":
        """Restore a scaler from the output of ``to_table``."""
        return cls({row.measure: (row.mean, row.deviation) for row in table.collect()})
