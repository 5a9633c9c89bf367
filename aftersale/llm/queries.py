"""Queries that run each corpus operator with production parameters on a directory's ``documents`` or ``pages``.

Large outputs are reported as digests, which are enough to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from aftersale.llm.corpus import read_documents, read_pages
from aftersale.llm.hamming import as_hex
from aftersale.llm.mixing import plan_mixture
from aftersale.llm.near_duplicates import cluster_near_duplicates
from aftersale.llm.packing import pack_documents
from aftersale.llm.quality import MEASURES, judge_quality
from aftersale.llm.secret_scan import PATTERNS, scan_secrets
from aftersale.llm.substrings import remove_repeats
from aftersale.llm.token_store import read_token_store, write_token_store
from aftersale.llm.tokens import default_tokenizer_path
from aftersale.llm.warc import read_archives, write_archives
from aftersale.llm.wrappers import extract_articles
from aftersale.session import new_staging_path


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 20-word sequences and return each document's word counts and a digest of the remaining text."""
    deduped_df = remove_repeats(read_documents(spark, sf_dir), window=20)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_articles(read_pages(spark, sf_dir)).withColumn(
        "n_chars", length("text").cast("long")
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(
        read_documents(spark, sf_dir), shingle=3, radius=2
    )
    return clusters_df.withColumn("fingerprint", as_hex("fingerprint"))


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all token ids to seekable shards, then read them back and summarise each document."""
    store_dir = new_staging_path(spark, "token-store")
    write_token_store(
        read_documents(spark, sf_dir), store_dir, default_tokenizer_path(), end_id=2
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics and filter result. ``base_failed`` flags text that is too short or repetitive."""
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words").alias(
        "base_failed"
    )
    return judge_quality(read_documents(spark, sf_dir)).select(
        "doc_id", *MEASURES, base_failed, "kept"
    )


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a sampling plan for a near-uniform mixture the size of the corpus, with at most four epochs per source."""
    return plan_mixture(
        read_documents(spark, sf_dir), target_entropy=0.999, max_epochs=4.0, budget=1.0
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of up to 2,048 tokens."""
    return training_pieces(read_documents(spark, sf_dir)).drop("ids")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each chunk with its token ids and their checksum."""
    chunks_df = pack_documents(docs, default_tokenizer_path(), end_id=1).withColumn(
        "ids_crc32", crc32("ids")
    )
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
        "ids",
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and summarise each record."""
    warc_dir = new_staging_path(spark, "warc")
    write_archives(read_pages(spark, sf_dir), warc_dir, min_revisit_bytes=0)
    return read_archives(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret pattern match counts, a digest of the matches, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    return scan_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
