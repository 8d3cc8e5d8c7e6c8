"""Stream raw file bytes into tasks from any storage that Spark can read.

Spark's binary reader loads each file fully into memory. Its text reader streams, and leaves the
bytes unchanged if Hadoop's pass-through codec is registered for the file's suffix. The codec also
prevents the file from being split across tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from farelake.llm.batches import configure_arrow_batch_size, texts_to_buffer
from farelake.operators.joins import union_all


def read_file_chunks(
    spark: SparkSession, path: str, suffixes: Sequence[str]
) -> DataFrame:
    """Read each file under a path as consecutive chunks, in rows of ``path``, ``size``, ``piece``.

    Files with one of the suffixes are streamed and may be any size; a leading byte order mark is
    skipped. Any other file is one chunk of up to 2 GB. Pass the rows unshuffled to ``iter_files``.
    """
    configure_arrow_batch_size(spark)
    file_name = col("_metadata.file_name")

    def select_chunks(df: DataFrame, chunk: Column) -> DataFrame:
        with_metadata = df.select("_metadata.file_path", "_metadata.file_size", chunk)
        return with_metadata.toDF("path", "size", "piece")

    def stream_files(suffix: str) -> DataFrame:
        passthrough_options = {
            "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
            "io.compress.passthrough.extension": suffix,
            # The shaded Hadoop client bundled with Spark reads the setting from this key.
            "org.apache.hadoop.shaded.io.compress.passthrough.extension": suffix,
        }
        lines = spark.read.options(**passthrough_options).text(path, lineSep="\n")
        line = concat(col("value").cast("binary"), lit(b"\n"))
        return select_chunks(lines.filter(file_name.endswith(suffix)), line)

    other_files = spark.read.format("binaryFile").load(path)
    for suffix in suffixes:
        other_files = other_files.filter(~file_name.endswith(suffix))
    return union_all(
        [*map(stream_files, suffixes), select_chunks(other_files, col("content"))]
    )


def iter_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield each file's path and a lazy byte iterator from a task's ``read_file_chunks`` rows."""
    for (path, size), group in groupby(_concat_chunks_by_file(batches), itemgetter(0)):
        yield path, _truncate_to_size(map(itemgetter(1), group), size)


def _concat_chunks_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield ``(path, size)`` and the concatenated chunks for each file in each batch."""
    for batch in batches:
        data, offsets = texts_to_buffer(batch["piece"])
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["path"]).run_ends.to_pylist()]
        ):
            file_key = (batch["path"][start].as_py(), batch["size"][start].as_py())
            yield file_key, data[offsets[start] : offsets[end]].tobytes()


def _truncate_to_size(chunks: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Truncate to the file size, since the last line gets a newline even if it had none."""
    for chunk in chunks:
        yield chunk[:size]
        size -= len(chunk)
