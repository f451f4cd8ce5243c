"""Spark session setup, shared storage, and execution helpers used by all jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from flowlantern.sources.folders import resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

WRITERS_PER_PARTITION = 8
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Build a session with the library defaults; ``spark-submit`` sets the master and resources."""
    config = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("flowlantern").config(map=config).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    with ExitStack() as stack:
        for key, value in settings.items():
            if (previous_value := spark.conf.get(key, None)) == value:
                # Another thread may have applied the same override and will restore it itself.
                continue
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder, which is shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="flowlantern-")
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, deleted when its ``scratch_scope`` or the application exits."""
    folder = new_shared_path(spark, "scratch")
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (scope := _SCRATCH_SCOPE.get()) is not None:
        scope.callback(fs.cancelDeleteOnExit, hadoop_path)
        scope.callback(fs.delete, hadoop_path, True)
    return f"{folder}/data"


@contextmanager
def scratch_scope() -> Iterator[ExitStack]:
    """Track the scratch folders this thread creates in the block and delete them on exit."""
    with ExitStack() as scope:
        token = _SCRATCH_SCOPE.set(scope)
        try:
            yield scope
        finally:
            _SCRATCH_SCOPE.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so that each output partition gets a few well-sized files.

    Salting spreads a skewed partition over several tasks, which Spark splits further by size.
    """
    salted_df = rows.withColumn("_salt", spark_partition_id() % WRITERS_PER_PARTITION)
    return salted_df.hint("rebalance", *partition_by, "_salt").drop("_salt")


def materialize_columnar(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``rows`` as Parquet, which supports pruning and has accurate size statistics.

    Iterative algorithms need those statistics. A checkpoint inherits its plan's size estimate,
    which every join multiplies, so after a dozen iterations Spark stalls on estimates with
    millions of digits.
    """
    folder = new_scratch_path(rows.sparkSession)
    if partition_by:
        rows = repartition_for_write(rows, partition_by)
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class Workspace:
    """Context manager for an operator's intermediate tables in the shared folder.

    Materialized tables survive executor loss, so their shuffle files are cleaned up immediately.
    Peak disk usage is then that of the largest step rather than the sum of all steps. The tables
    are deleted on exit, so store the operator's result with ``materialize_columnar``.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._removals: dict[DataFrame, ExitStack] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._removals)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in the workspace and return the stored table."""
        with scratch_scope() as scope, session_settings(
            self._spark, {SHUFFLE_CLEANUP_KEY: "true"}
        ):
            table = materialize_columnar(rows)
            self._removals[table] = scope.pop_all()
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``keep``, ignoring others. They must no longer be in use."""
        for table in tables:
            if table in self._removals:
                self._removals.pop(table).close()


def get_max_tasks(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_num_partitions(rows: DataFrame, rows_per_task: int) -> int:
    """Estimate the partition count for a step whose cost Spark cannot infer from input size."""
    return min(get_max_tasks(rows.sparkSession), 1 + rows.count() // rows_per_task)


def map_in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run ``job`` on each item concurrently, so small Spark jobs still saturate the cluster."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent zero-argument jobs concurrently using ``map_in_parallel``."""
    return map_in_parallel(spark, lambda job: job(), jobs)
