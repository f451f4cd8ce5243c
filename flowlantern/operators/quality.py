"""Data quality checks and profiling for input flow tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from flowlantern.functions.network import usable_address, is_valid_port
from flowlantern.schema import RAW_FIELDS, STATISTICS, build_schema

VALIDATION_FLAGS = ("bad_address", "bad_port", "missing_statistics")


def require_columns(df: DataFrame, expected_schema: StructType) -> None:
    """Raise ``ValueError`` if any expected column is missing or has the wrong type."""
    dtypes = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {dtypes.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if dtypes.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError("; ".join(mismatches))


def select_flow_columns(
    flows: DataFrame, key: tuple[str, ...] = ("flow_id",)
) -> DataFrame:
    """Select the key and the 22 raw fields in schema order, cast to their declared types."""
    fields = build_schema((*key, *RAW_FIELDS))
    return flows.select(*[col(field.name).cast(field.dataType) for field in fields])


def with_validation_flags(flows: DataFrame) -> DataFrame:
    """Add a failure flag per validation check, and ``accepted`` for flows that pass them all."""
    require_columns(flows, build_schema(RAW_FIELDS))
    return flows.withColumns(
        {
            "bad_address": ~(
                usable_address(col("src_ip")) & usable_address(col("dst_ip"))
            ),
            "bad_port": ~(
                is_valid_port(col("src_port")) & is_valid_port(col("dst_port"))
            ),
            "missing_statistics": greatest(*map(isnull, STATISTICS)),
        }
    ).withColumn("accepted", ~greatest(*VALIDATION_FLAGS))


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and non-null count in a single scan."""
    column_profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(name).alias("non_null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_profiles).alias("columns")).select(inline("columns"))


def preview(df: DataFrame, num_rows: int = 5, key: str = "flow_id") -> DataFrame:
    """Return the first ``num_rows`` rows ordered by ``key``."""
    return df.orderBy(key).limit(num_rows)
