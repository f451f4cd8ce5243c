"""Base class for checkpointed streaming jobs with idempotent micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowlantern.runtime import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder.

    On restart, Spark may replay the last micro-batch with the same batch ID. Tables are change
    logs that commit each batch exactly once, so no rows are lost or duplicated.
    """

    # Approximate input size limit per micro-batch when processing a backlog.
    batch_bytes = 16 << 30

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def watch(self, input_dir: str) -> DataFrame:
        """Return the source stream for ``input_dir``, with any streaming transformations."""

    @abstractmethod
    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def watch_parquet(self, input_dir: str, schema: StructType) -> DataFrame:
        """Stream Parquet files from ``input_dir`` in size-limited micro-batches."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", self.batch_bytes)
        return reader.schema(schema).parquet(input_dir)

    def start(self, input_dir: str, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="1 minute"``."""

        def apply_batch_with_cleanup(rows: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply_batch(rows, batch_id)

        return (
            self.watch(input_dir)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(apply_batch_with_cleanup)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_dir: str) -> None:
        """Process all available input, then stop."""
        self.start(input_dir, availableNow=True).awaitTermination()
