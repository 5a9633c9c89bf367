"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage's output is materialized as Parquet in shared storage and read back by the next stage, so losing an executor
only recomputes part of one stage. Every stage accepts empty input and processes long texts without truncation.
Columns outside the ``documents`` schema are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from aftersale.llm.corpus import read_documents, materialize
from aftersale.llm.mixing import apply_mixture, plan_mixture
from aftersale.llm.near_duplicates import drop_near_duplicates
from aftersale.llm.quality import keep_quality
from aftersale.llm.queries import training_pieces
from aftersale.llm.secret_scan import redact_secrets

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return keep_quality(docs.select(COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest doc_id per cluster of exact and near duplicates. Drop rows with a null doc_id."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle=3, radius=2)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return redact_secrets(docs.select(COLUMNS)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to a near-uniform source distribution, using the corpus token count as the budget.

    Balanced sources are kept in full. Otherwise large sources are downsampled and small ones are upsampled for up to
    four epochs, so a doc_id may repeat. A null source counts as a separate source, and texts without words are skipped.
    """
    return apply_mixture(
        docs.select(COLUMNS),
        plan_mixture(docs, target_entropy=0.999, max_epochs=4.0, budget=1.0),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and return the training sequence pieces with their IDs."""
    return training_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
