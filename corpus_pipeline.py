"""Pipeline that turns raw documents into sampled token ids for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last preserve the input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from farelake.llm.decontamination import drop_contaminated
from farelake.llm.piece_sampling import sample_segmentations
from farelake.llm.pieces import PieceVocabulary
from farelake.llm.repetition import drop_repetitive
from farelake.llm.secret_scan import REDACTED, redact_secrets
from farelake.llm.simhash import drop_near_duplicates
from farelake.llm.tables import read_benchmark, read_corpus
from farelake.sources.scratch import materialize_result, release_materialized


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including all with null or empty text."""
    return drop_repetitive(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words come from benchmark passages."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for redacted documents. No rows are dropped."""
    redacted_length = when(col("text").contains(REDACTED), length("text"))
    return redact_secrets(docs).withColumn(
        "n_chars", coalesce(redacted_length, "n_chars")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as distinct sampled segmentations, seeded by its id."""
    return sample_segmentations(docs, PieceVocabulary())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("secret_scan", remove_secrets),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    only recomputes work from one stage. Those files are deleted once the next stage is written.
    """
    docs = source_docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        if previous_docs is not source_docs:
            release_materialized(previous_docs)
    return docs
