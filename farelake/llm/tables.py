"""Read the corpus tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.sizing import estimated_bytes

_BYTES_PER_CORE = 8 << 20

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents`` or ``pages`` table from ``<data_dir>/<table>.parquet``.

    Text processing costs far more than a shuffle, so a table with only a few small files is
    repartitioned across all cores.
    """
    df = spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    if (
        estimated_bytes(df) < n_cores * _BYTES_PER_CORE
        and len(df.inputFiles()) < n_cores
    ):
        return df.repartition(n_cores)
    return df


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training data: ``item_id`` (any type) and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")
