"""Queries that run each corpus operator on a full table in a folder, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from farelake.llm.decontamination import find_contamination
from farelake.llm.licenses import scan_licenses
from farelake.llm.piece_sampling import sample_segmentations
from farelake.llm.pieces import PieceVocabulary
from farelake.llm.repetition import judge_repetition
from farelake.llm.secret_scan import GENERIC_RULES, find_secrets
from farelake.llm.simhash import near_duplicate_groups
from farelake.llm.style_tree import extract_main_text
from farelake.llm.tables import read_benchmark, read_corpus
from farelake.llm.token_counts import count_tokens
from farelake.llm.url_filter import ALLOW, BLOCK, UrlRule, build_lexicon, classify_urls
from farelake.llm.warc import extract_page_id, read_archives, write_archives
from farelake.sources.scratch import new_scratch_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count unigram tokens per document, to plan a training run's token budget and data mix."""
    counts_df = count_tokens(read_corpus(spark, folder, "documents"), PieceVocabulary())
    return counts_df.select("doc_id", "lang", "source", "n_tokens", "log_likelihood")


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return judge_repetition(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to the words in it."""
    pages = read_corpus(spark, folder, "pages")
    classified_df = classify_urls(
        pages.select("page_id", "url"), build_lexicon(pages), URL_RULES
    )
    host_words = array_join("host_words", " ").alias("host_words")
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", host_words, "block_log_odds"
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and read them back. Corrupt ranges have ``problem`` set."""
    archive_path = new_scratch_path(spark, "archives")
    write_archives(read_corpus(spark, folder, "pages"), archive_path)
    return read_archives(spark, archive_path).select(
        extract_page_id(col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id(col("refers_to")).alias("refers_to"),
        "problem",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id among its near-duplicates."""
    groups_df = near_duplicate_groups(read_corpus(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample distinct segmentations of each document, with a round-trip decoding check."""
    return sample_segmentations(
        read_corpus(spark, folder, "documents"), PieceVocabulary()
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the generic rules."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(_format_spans(_filter_secrets_by_kind(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets")).alias("spans"),
        _format_spans(col("secrets"), start="value_start").alias("value_spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination metrics and a digest of matched item ids."""
    documents = read_corpus(spark, folder, "documents")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, read_benchmark(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best-matching license, if any, and all detected licenses."""
    scanned_df = scan_licenses(read_corpus(spark, folder, "documents"))
    license_names = array_join("licenses.license", ",").alias("licenses")
    return scanned_df.select("doc_id", "license", "dice", license_names)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, removing site boilerplate."""
    extracted_df = extract_main_text(read_corpus(spark, folder, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column, start: str = "start") -> Column:
    parts = transform(
        spans, lambda span: concat_ws(":", span["kind"], span[start], span["end"])
    )
    return array_join(parts, ",")
