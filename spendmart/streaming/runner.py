"""Read incoming files as streams and apply each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from spendmart.sources import files
from spendmart.sources.feeds import STANDARD_FEEDS, Feeds, FeedSpec
from spendmart.sources.folders import INBOX_SCHEMA, INBOX_TABLE, RAW_SCHEMA, table_path
from spendmart.sources.warehouse import Snapshot, Warehouse

FILES_PER_BATCH = 1000


def stream_feeds(
    spark: SparkSession,
    folder: str,
    specs: Iterable[FeedSpec] = STANDARD_FEEDS,
    files_per_batch: int = FILES_PER_BATCH,
) -> Feeds:
    """Read each raw feed's Parquet folder as a streaming DataFrame."""
    return {
        spec: _stream_table(spark, folder, spec.raw_table, RAW_SCHEMA, files_per_batch)
        for spec in specs
    }


def stream_inbox(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the inbox of delivered lines as a streaming DataFrame."""
    return _stream_table(spark, folder, INBOX_TABLE, INBOX_SCHEMA, files_per_batch)


def build_stream_writer(
    df: DataFrame, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    """Build a writer with trigger interval ``every`` (e.g. ``"5 minutes"``) or ``availableNow``."""
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    df: DataFrame,
    target: Warehouse,
    job: str,
    process_batch: Callable[[Snapshot, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each micro-batch and publishes the result.

    Spark may replay the last batch after a crash. The batch ID is committed atomically with the
    data, so replays are detected and skipped. A new or restored checkpoint would reuse batch IDs
    for different rows, so the query fails if started from one.
    """
    checkpoint_dir = f"{target.root}/_checkpoints/{job}"
    checkpoint_key = f"{job}_checkpoint"
    last_batch_key = f"{job}_last_batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        checkpoint_metadata = files.read_text(
            target.spark, f"{checkpoint_dir}/metadata"
        )
        with target.next_release() as release:
            if (
                release.notes.setdefault(checkpoint_key, checkpoint_metadata)
                != checkpoint_metadata
            ):
                raise RuntimeError(
                    f"the tables of {job} were fed from another checkpoint"
                )
            last_batch_id = release.notes.get(last_batch_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the checkpoint of {job} is older than the tables it feeds"
                )
            if batch_id > last_batch_id:
                process_batch(release, batch)
                release.notes[last_batch_key] = batch_id

    return (
        build_stream_writer(df, checkpoint_dir, every)
        .foreachBatch(commit_batch)
        .start()
    )


def _stream_table(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: StructType,
    files_per_batch: int,
) -> DataFrame:
    # By default, Spark ignores new files modified more than a week before the latest file.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(table_path(folder, table))
