"""One-hot and ordinal encoding of categorical columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowlantern.functions.network import (
    first_octet,
    flow_duration,
    octet_class,
    port_class,
    protocol_bucket,
)
from flowlantern.operators.relational import create_constant_table, join_lookup_table
from flowlantern.operators.running import assign_range_slices, with_positions
from flowlantern.runtime import materialize
from flowlantern.schema import CATEGORIES, DURATION

FEW_NAMES = 2_000


def one_hot_encode(
    rows: DataFrame, column: str, categories: Sequence[str | int]
) -> DataFrame:
    """Replace a column with one boolean ``<column>_<category>`` per category, observed or not."""
    indicators = {
        f"{column}_{value}": col(column).eqNullSafe(value) for value in categories
    }
    return rows.withColumns(indicators).drop(column)


def with_duration(flows: DataFrame) -> DataFrame:
    """Add each flow's duration in milliseconds."""
    return flows.withColumn(DURATION, flow_duration())


def with_indicators(flows: DataFrame) -> DataFrame:
    """Add the 26 one-hot columns for address class, protocol and port range; drop ``protocol``."""
    sides = ("src", "dst")
    # Extract the octets into temporary columns so that each address is parsed only once.
    octets = {f"{side}_octet": first_octet(col(f"{side}_ip")) for side in sides}
    classes = {
        **{f"{side}_ip_class": octet_class(col(f"{side}_octet")) for side in sides},
        **{f"{side}_port_class": port_class(col(f"{side}_port")) for side in sides},
        "protocol": protocol_bucket(col("protocol")),
    }
    encoded = flows.withColumns(octets).withColumns(classes).drop(*octets)
    for column, categories in CATEGORIES.items():
        encoded = one_hot_encode(encoded, column, categories)
    return encoded


class Vocabulary:
    """An ordinal encoder backed by a ``name`` to ``code`` lookup table of any size.

    Codes are assigned from 0 in code point order. Null and unseen names map to the code ``size``.
    """

    def __init__(self, table: DataFrame):
        self.table = table.select("name", "code")
        self.size = table.count()

    @classmethod
    def fit(cls, rows: DataFrame, column: str) -> "Vocabulary":
        """Index the distinct non-null values of ``column``, on the driver if cardinality is low."""
        names = rows.select(col(column).alias("name")).dropna().distinct()
        collected_names = names.limit(FEW_NAMES + 1).toArrow()["name"].to_pylist()
        if len(collected_names) <= FEW_NAMES:
            codes = enumerate(sorted(collected_names))
            return cls(
                create_constant_table(rows.sparkSession, codes, "code int, name string")
            )
        ranked = with_positions(
            materialize(assign_range_slices(names, [], ["name"])), [], ["name"]
        )
        return cls(
            materialize(
                ranked.select("name", col("position").cast("int").alias("code"))
            )
        )

    def encode(self, rows: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Encode the names in ``input_col`` as integer codes in ``output_col``."""
        encoded = join_lookup_table(
            rows, self.table.toDF(input_col, output_col), [input_col], "left"
        )
        return encoded.fillna(self.size, [output_col]).select(*rows.columns, output_col)

    def decode(self, rows: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Decode ``input_col`` into ``output_col``; the out-of-vocabulary code maps to null."""
        decoded = join_lookup_table(
            rows, self.table.toDF(output_col, input_col), [input_col], "left"
        )
        return decoded.select(*rows.columns, output_col)
