"""Entry points that take (spark, data_dir) and run each corpus operator with production settings.

``data_dir`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftally.llm.contamination import find_contamination
from shelftally.llm.language import (
    documents_as_pages,
    fit_text_model,
    identify_languages,
)
from shelftally.llm.licenses import scan_licenses
from shelftally.llm.packing import pack_documents
from shelftally.llm.quality import BASE_RULES, assess_quality
from shelftally.llm.repeated_spans import remove_repeated_spans
from shelftally.llm.secret_examples import generate_synthetic_findings
from shelftally.llm.secret_scan import fit_secret_filter, scan_secrets
from shelftally.llm.simhash import find_near_duplicates
from shelftally.llm.token_counts import count_tokens
from shelftally.llm.toxicity import learn_lexicon, score_toxicity

END_OF_DOCUMENT = 1
TOKEN_LIMIT = 1024

_HOLDOUT_SQL = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their positions."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document with a random forest trained on synthetic findings."""
    forest = fit_secret_filter(generate_synthetic_findings(spark))
    return scan_secrets(read_table(spark, data_dir, "documents"), forest, path="source")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans, and passages of over 50 words, that occur earlier in the corpus."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the 20% ``held_out`` split are not trained on."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {_HOLDOUT_SQL}")
    )
    return score_toxicity(docs, lexicon).selectExpr(
        "doc_id",
        f"{_HOLDOUT_SQL} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "n_hits",
        "terms",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint, in hex, and its near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and rule results; ``base_failed`` flags short or repetitive text."""
    leading_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_rule_names = ", ".join(f"'{rule.name}'" for rule in BASE_RULES)
    return assess_quality(read_table(spark, data_dir, "documents")).selectExpr(
        *leading_cols,
        f"arrays_overlap(failed_rules, array({base_rule_names})) AS base_failed",
        "kept",
        f"* EXCEPT ({', '.join(leading_cols)}, kept)",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), END_OF_DOCUMENT
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging documents that exceed ``TOKEN_LIMIT``."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.selectExpr("*", f"n_tokens > {TOKEN_LIMIT} AS over_limit")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page (``page_id``) and each document (``doc_id``).

    The text model is trained on all labelled documents. A document's own label does not affect
    its prediction, so the result can be used to fill in missing labels or flag incorrect ones.
    """
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    all_pages = pages.select("page_id", "url", "html").unionByName(
        documents_as_pages(docs), allowMissingColumns=True
    )
    keyed_pages = all_pages.selectExpr(
        "struct(doc_id, page_id) AS page_id", "url", "html"
    )
    predictions = identify_languages(keyed_pages, fit_text_model(docs))
    return predictions.selectExpr("page_id.*", "* EXCEPT (page_id)")
