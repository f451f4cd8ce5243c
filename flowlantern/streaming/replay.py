"""Replay stored traffic through a streaming job for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx

from flowlantern.streaming.job import StreamJob

NUM_REPLAY_BATCHES = 3


def append_parquet(rows: DataFrame, inbox: str) -> None:
    """Append ``rows`` to the ``inbox`` directory as Parquet files."""
    rows.write.mode("append").parquet(inbox)


def split_into_batches(
    rows: DataFrame, order_by: Column, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``rows`` into ``num_batches`` consecutive ranges of a numeric, non-null ``order_by``."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        rows.agg(percentile_approx(order_by, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batches, remaining_df = [], rows
    for boundary in boundaries or []:
        batches.append(remaining_df.filter(order_by <= boundary))
        remaining_df = rows.filter(order_by > boundary)
    return [*batches, remaining_df]


def replay(
    job: StreamJob,
    rows: DataFrame,
    order_by: Column,
    deliver: Callable[[DataFrame, str], None] = append_parquet,
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Replay ``rows`` in ordered batches, resuming the job from its checkpoint after each write."""
    inbox = f"{job.folder}/inbox"
    for batch_df in split_into_batches(rows, order_by, num_batches):
        deliver(batch_df, inbox)
        job.catch_up(inbox)
