"""Parquet I/O for input tables and versioned job outputs."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowlantern.sources.folders import (
    require_latest_version,
    replacement,
    read_version_metadata,
)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame backed by the written files."""
    with replacement(df.sparkSession, path, note=df.schema.json()) as version_path:
        df.write.partitionBy(*partition_by).parquet(version_path)
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def read_stored_schema(spark: SparkSession, version_path: str) -> StructType:
    """Read the schema from the metadata of a table or stage version."""
    return StructType.fromJson(json.loads(read_version_metadata(spark, version_path)))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version committed by ``write_table`` at ``path``."""
    version_path = require_latest_version(spark, path)
    return spark.read.schema(read_stored_schema(spark, version_path)).parquet(
        version_path
    )
