"""Lossless CSV stage I/O and resumable multi-stage pipeline runs."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowlantern.runtime import materialize_columnar
from flowlantern.sources.folders import (
    require_latest_version,
    find_latest_version,
    read_text_file,
    replacement,
    write_text_atomic,
)
from flowlantern.sources.tables import read_stored_schema

# RFC 4180 quoting. Null is written as an empty field, and an empty string as a pair of quotes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap their size.
ROWS_PER_FILE = 250_000
_LINEAGE_FILE = "_BUILT_FROM"


def write_stage(df: DataFrame, path: str) -> None:
    """Overwrite the stage at ``path`` with ``df``, as CSV files with a header."""
    with replacement(df.sparkSession, path, note=df.schema.json()) as version_path:
        df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
            version_path
        )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed row."""
    # Spark reads an unquoted empty field as ``nullValue``, then converts every field with that
    # value to null. A random sentinel keeps "" and "NULL" distinct from null.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, **strict_options, multiLine=True)
        .csv(path)
    )


def read_stage(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the latest committed version of a stage, using its stored schema by default."""
    version_path = require_latest_version(spark, path)
    return read_csv(
        spark, version_path, schema or read_stored_schema(spark, version_path)
    )


class StagedRun:
    """A sequence of pipeline stages in one output folder, each built from the previous one.

    With ``resume``, a stage is skipped if it is complete and was built from the current version
    of its upstream stage. The first stage is checked against ``inputs``, a fingerprint that
    changes whenever the run's input does. An interrupted run therefore resumes where it stopped
    and never reuses a stale stage from an earlier run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, resume: bool = False, inputs: str = ""
    ):
        self.spark = spark
        self.folder = folder
        self.resume = resume
        self._upstream = inputs

    def step(self, name: str, write: Callable[[str], object]) -> str:
        """Call ``write`` to add a stage version unless one is reusable; return the stage path."""
        path = f"{self.folder}/{name}"
        version_path = find_latest_version(self.spark, path) if self.resume else None
        if (
            version_path is None
            or read_text_file(self.spark, f"{version_path}/{_LINEAGE_FILE}")
            != self._upstream
        ):
            write(path)
            version_path = require_latest_version(self.spark, path)
            write_text_atomic(
                self.spark, f"{version_path}/{_LINEAGE_FILE}", self._upstream
            )
        self._upstream = version_path.removeprefix(self.folder)
        return path

    def csv(
        self,
        name: str,
        schema: StructType,
        build: Callable[[], DataFrame],
        columnar: bool = False,
    ) -> DataFrame:
        """Run a step that writes ``build()`` as a CSV stage, and return the stored rows.

        With ``columnar``, a newly built stage is returned from a materialized columnar copy,
        which is cheaper to scan repeatedly than the CSV.
        """
        materialized_df = None

        def write(path: str) -> None:
            nonlocal materialized_df
            df = build().select(*schema.names)
            if columnar:
                df = materialized_df = materialize_columnar(df.to(schema))
            write_stage(df, path)

        path = self.step(name, write)
        return (
            read_stage(self.spark, path, schema)
            if materialized_df is None
            else materialized_df
        )
