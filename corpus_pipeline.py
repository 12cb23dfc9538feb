"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve the input columns. Handling of nulls, empty texts and duplicate rows
is defined by each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftally.llm.contamination import drop_contaminated
from shelftally.llm.packing import pack_documents
from shelftally.llm.quality import filter_by_quality
from shelftally.llm.queries import END_OF_DOCUMENT, read_table
from shelftally.llm.secret_examples import generate_synthetic_findings
from shelftally.llm.secret_scan import fit_secret_filter, redact_secrets
from shelftally.llm.simhash import drop_near_duplicates
from shelftally.storage.scratch import temporary_folder, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row for the document with the lowest id in each SimHash group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact_secrets(
        docs, fit_secret_filter(generate_synthetic_findings(spark)), path="source"
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return token id chunks with their positions in 2,048-token sequences."""
    return pack_documents(docs, END_OF_DOCUMENT).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing intermediates to Parquet.

    Intermediate tables are stored in the checkpoint directory and deleted once packing has written
    its token ids.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with temporary_folder(spark) as temp_dir:
        for name, stage in cleaning_stages:
            docs = write_table(stage(spark, docs, sf_dir), f"{temp_dir}/{name}")
        return last_stage(spark, docs, sf_dir)
