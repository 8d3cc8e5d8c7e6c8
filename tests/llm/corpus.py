"""Helpers for building small test corpora. All texts, URLs and pages are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farelake.llm.tables import SCHEMAS
from farelake.sources.readers import records_to_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ÉCOLE école Σίσυφος İ ß",
    "no\u00a0break\u2003em\x1cfile\x85next",
    "\x00nul\x00 😀😀 𝔘 中文字符",
    "  lead and trail  \n\n",
]

# Names that collide with the operators' intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "row",
    "document",
    "page",
    "key",
    "site",
    "root",
    "hits",
    "word",
    "count",
    "_salt",
)


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(_word(rng.randrange(vocab_size)) for _ in range(num_words))


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Build a ``documents`` DataFrame with three partitions. IDs count from 0 by default."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "n_chars": text and len(text) or 0,
        }
        for doc_id, text in zip(ids or range(len(texts)), texts, strict=True)
    ]
    return records_to_dataframe(spark, records, SCHEMAS["documents"]).repartition(3)


def pages(
    spark: SparkSession, contents: list[tuple], ids: list | None = None
) -> DataFrame:
    """Build a ``pages`` DataFrame with three partitions from (url, html) pairs."""
    records = [
        {"page_id": page_id, "url": url, "html": html}
        for page_id, (url, html) in zip(
            ids or range(len(contents)), contents, strict=True
        )
    ]
    return records_to_dataframe(spark, records, SCHEMAS["pages"]).repartition(3)


def benchmark(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    return documents(spark, texts, ids).selectExpr("doc_id AS item_id", "text")


def collect_sorted(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, sorted by the first column with nulls last."""
    return df.toArrow().sort_by(df.columns[0]).to_pylist()


def run_corpus_sql(query: str, corpus_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in a directory."""
    with duckdb.connect() as connection:
        for table in (*SCHEMAS, "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def _word(word_id: int) -> str:
    return "".join("bacedifogu"[int(digit)] for digit in str(word_id))
