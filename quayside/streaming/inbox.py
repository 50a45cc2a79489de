"""Helpers for streaming Parquet files from an inbox directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quayside.runtime import temporary_steps, create_writer


def read_inbox(
    spark: SparkSession, folder: str, schema: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream the files in ``folder`` using ``schema``, in batches of about ``batch_bytes``."""
    # By default Spark ignores files modified more than a week before the newest one.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(folder)


def build_foreach_batch_writer(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], checkpoint: str
) -> DataStreamWriter:
    """Build a writer that runs ``process_batch`` per batch, then frees materialized results."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", checkpoint
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    batches: Iterable[DataFrame],
    folder: str,
    schema: str,
    writer_factory: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Backfill a streaming query by appending each batch to its inbox and processing it."""
    for batch_df in batches:
        create_writer(batch_df).mode("append").parquet(folder)
        run_available_now(
            writer_factory(read_inbox(batch_df.sparkSession, folder, schema))
        )
