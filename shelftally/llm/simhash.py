"""Near-duplicate detection using SimHash fingerprints and a Gray-order index."""

from __future__ import annotations

from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelftally.llm.blocks import NON_BLANK, TokenizedTexts, lengths_to_offsets
from shelftally.llm.corpus import filter_by_key, map_texts, select_key_and_text
from shelftally.llm.gray_index import link_fingerprints
from shelftally.operators.graph import connected_components
from shelftally.operators.joins import join_skewed
from shelftally.storage.scratch import materialize, temporary_folder

# Matches the seed of Spark's xxhash64 so fingerprints can be reproduced in SQL.
_SEED = 42


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and cluster ``component_id`` of each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each fingerprint bit is a majority vote
    over the shingle hashes, with ties set to zero. A text shorter than a shingle is treated as one
    shingle, and null or blank text has fingerprint zero. Documents are linked when the Hamming
    distance between their fingerprints is at most ``max_distance``. ``component_id`` is the
    cluster's minimum ``doc_id``, or null if all its ids are null. Duplicate rows are preserved,
    and sharing an id does not by itself link documents.
    """
    fingerprints, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    return join_skewed(
        fingerprints, representatives, ["fingerprint"], salt_by=["key"]
    ).selectExpr(
        "key.doc_id", "fingerprint", "coalesce(leader, key).doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` cluster, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties between texts with the same id are
    broken by hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    fingerprints, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    members = join_skewed(
        fingerprints, representatives, ["fingerprint"], "inner", salt_by=["key"]
    )
    key_counts = members.groupBy("key", F.expr("key = leader").alias("leads")).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT leads OR count > 1").drop("count")
    )
    unique_docs = filter_by_key(docs, duplicate_keys, "left_anti")
    repeated_representatives = duplicate_keys.filter("leads")
    if repeated_representatives.isEmpty():
        return unique_docs
    repeated_docs = filter_by_key(docs, repeated_representatives, "left_semi")
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and a mapping from fingerprint to representative (``leader``).

    The mapping covers only clusters with multiple rows. A partial aggregation deduplicates exact
    copies, so each fingerprint is indexed once.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 16:
        raise ValueError("expected shingle_words >= 1 and 0 <= max_distance <= 16")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    fingerprints = materialize(
        map_texts(select_key_and_text(docs), fingerprint_fn, "fingerprint bigint")
    )
    with temporary_folder(docs.sparkSession) as temp_dir:
        min_key = F.expr("min(struct(key.doc_id IS NULL AS nameless, key))").alias(
            "first"
        )
        distinct = fingerprints.groupBy("fingerprint").agg(
            min_key, F.count("*").alias("copies")
        )
        distinct = materialize(distinct, temp_dir)
        components = connected_components(
            link_fingerprints(distinct, max_distance, temp_dir)
        )
        roots = components.selectExpr(
            "explode(array(node, root)) AS fingerprint", "root"
        ).distinct()
        clustered = materialize(
            distinct.join(roots, "fingerprint", "left")
            .filter("root IS NOT NULL OR copies > 1")
            .selectExpr("fingerprint", "coalesce(root, fingerprint) AS root", "first"),
            temp_dir,
        )
        representatives = clustered.groupBy("root").agg(
            F.min("first")["key"].alias("leader")
        )
        assignments = join_skewed(
            clustered, representatives, ["root"], "inner", salt_by=["fingerprint"]
        )
        return fingerprints, materialize(assignments.select("fingerprint", "leader"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = TokenizedTexts(texts, NON_BLANK)
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    offsets = lengths_to_offsets(shingle_counts)
    starts = np.arange(offsets[-1]) + np.repeat(
        words.bounds[:-1] - offsets[:-1], shingle_counts
    )
    shingles = words.phrases(starts, starts + np.repeat(shingle_sizes, shingle_counts))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(shingles)
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    bit_counts = np.array(
        [bits[start:end].sum(0, np.uint32) for start, end in pairwise(offsets)]
    )
    return [np.packbits(bit_counts > shingle_counts[:, None] // 2).view(np.int64)]
