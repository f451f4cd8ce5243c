"""Run checkpointed corpus stages so an interrupted job resumes after its last completed stage."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from flowlantern.sources.listing import compute_fingerprint
from flowlantern.sources.stages import StagedRun
from flowlantern.sources.tables import load_table, read_table, write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _list_input_files(table: DataFrame) -> DataFrame:
    """List the files containing a table's rows without reading any data columns."""
    return table.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_size").alias("file_bytes"),
        (1000 * unix_micros("_metadata.file_modification_time")).alias("modified_ns"),
    ).distinct()


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    checkpoint_dir: str,
    side_tables: Sequence[str] = (),
) -> DataFrame:
    """Apply the named stages to ``documents``, writing each result to ``<checkpoint_dir>/<name>``.

    A checkpoint is reused until the ``documents`` files, the ``side_tables`` files or the upstream
    stages change. Checkpoints are keyed by stage name, so rename a stage when its code or config
    changes. Empty results are checkpointed too. Not safe for concurrent writers.
    """

    def write_stage(stage: Stage, docs: DataFrame, path: str) -> None:
        write_table(stage(spark, docs, data_dir), path)

    docs, *side_dfs = (
        load_table(spark, data_dir, name) for name in ("documents", *side_tables)
    )
    fingerprint = " ".join(
        compute_fingerprint(_list_input_files(table)) for table in (docs, *side_dfs)
    )
    run = StagedRun(spark, checkpoint_dir, resume=True, inputs=fingerprint)
    for name, stage in stages:
        docs = read_table(spark, run.step(name, partial(write_stage, stage, docs)))
    return docs
