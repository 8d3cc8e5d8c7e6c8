"""Helpers for reading raw file streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelake.sources.lake import Lake
from farelake.sources.schemas import SCHEMAS
from farelake.sources.scratch import scratch_scope


def read_file_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` recursively, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "recursiveFileLookup", "true"
    )
    # Do not skip files that were copied in with an old modification time.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def for_each_batch(
    stream: DataFrame,
    lake: Lake,
    stream_name: str,
    process_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a run id that is stable across replays.

    Checkpoints are stored in the lake under ``stream_name``. With a trigger ``interval`` such as
    ``"1 minute"``, the query runs until stopped. Otherwise it processes available data and stops.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(lake.spark):
            process_batch(batch, f"{stream_name}-{batch_id}")

    writer = stream.writeStream.option(
        "checkpointLocation", f"{lake.root}/streams/{stream_name}"
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).foreachBatch(handle_batch).start()
