"""Link 64-bit fingerprints within a Hamming distance threshold using a Gray-order index.

Neighbours in Gray order share most leading bits. Each node of a tree over the sorted fingerprints
stores the bits common to all its descendants, so a pair of subtrees can be pruned when their common
bits already exceed the distance threshold (Tang et al., EDBT 2015).

Spark first assigns the fingerprints to buckets of bounded size, so that every pair within the
threshold shares at least one bucket. Tasks then build and search the trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftally.operators.joins import join_skewed
from shelftally.storage.scratch import materialize

BUCKET_ROWS = 4096

_PAIR_BATCH_SIZE = 1 << 15


class _TreeLevel(NamedTuple):
    """One tree level, holding the common bits and bucket range of each node."""

    mask: np.ndarray
    pattern: np.ndarray
    first_bucket: np.ndarray
    last_bucket: np.ndarray


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    scratch_dir: str,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    Expects distinct ``fingerprint`` values. Each bucket emits a spanning forest, so it has fewer
    edges than rows. The result reads tables under ``scratch_dir``. ``bucket_rows`` only affects
    how the work is partitioned.
    """
    return (
        _buckets(
            fingerprints_df,
            max_distance,
            scratch_dir,
            max(bucket_rows, 2**max_distance),
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket", gray_rank(F.col("fingerprint")))
        .mapInArrow(
            partial(_link_buckets, max_distance), "fingerprint bigint, linked bigint"
        )
    )


def gray_rank(code: Column) -> Column:
    """Return the rank of a 64-bit code in the reflected Gray sequence as a signed integer."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _buckets(
    fingerprints_df: DataFrame, max_distance: int, scratch_dir: str, bucket_rows: int
) -> DataFrame:
    """Assign fingerprints to buckets, splitting repeatedly until none exceeds ``bucket_rows``.

    The bits that vary within a bucket are split into ``max_distance + 1`` blocks. A pair within
    the threshold matches on at least one whole block, so it shares that block's sub-bucket. Every
    split fixes more bits, which also breaks up dense clusters of near-duplicates.
    """
    pending_df = fingerprints_df.select("fingerprint", F.lit(0).alias("bucket"))
    pending_df = pending_df.withColumn("blocks", _fixed_block_masks(max_distance + 1))
    completed_dfs = []
    while True:
        bucketed_df = pending_df.selectExpr(
            "fingerprint", "bucket", "explode(blocks) AS block"
        ).selectExpr(
            "xxhash64(bucket, block, fingerprint & block) AS bucket", "fingerprint"
        )
        varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)")
        stats_df = bucketed_df.groupBy("bucket").agg(
            F.count("*").alias("n"), varying_bits.alias("varying")
        )
        oversized_df = stats_df.filter(F.col("n") > bucket_rows)
        oversized_df = materialize(
            oversized_df.select("bucket", _varying_block_masks(max_distance + 1)),
            scratch_dir,
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, bucketed_df)
        joined_df = materialize(
            join_skewed(bucketed_df, oversized_df, ["bucket"]), scratch_dir
        )
        completed_dfs.append(joined_df.filter("blocks IS NULL").drop("blocks"))
        pending_df = joined_df.filter("blocks IS NOT NULL")


def _fixed_block_masks(num_blocks: int) -> Column:
    """Distribute all 64 bits round-robin across ``num_blocks`` masks."""
    masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return F.lit(np.array(masks, np.uint64).view(np.int64))


def _varying_block_masks(num_blocks: int) -> Column:
    """Distribute the bits set in ``varying`` round-robin across ``num_blocks`` masks."""
    return F.expr(f"""transform(sequence(0, {num_blocks - 1}), block -> aggregate(
        filter(filter(sequence(0, 63), bit -> getbit(varying, bit) = 1),
            (bit, turn) -> turn % {num_blocks} = block),
        0L, (mask, bit) -> mask | shiftleft(1L, bit))) AS blocks""")


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for buckets, fingerprints in _iter_complete_buckets(batches):
        roots = np.arange(len(fingerprints))
        for left, right in _find_close_pairs(
            _build_tree(buckets, fingerprints), max_distance
        ):
            roots = _union_sets(roots, left, right)
        is_linked = fingerprints[roots] != fingerprints
        columns = [fingerprints[is_linked], fingerprints[roots[is_linked]]]
        yield pa.record_batch(columns, names=["fingerprint", "linked"])


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield sorted rows in chunks aligned to bucket boundaries, buffering incomplete buckets."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        split_index = np.searchsorted(buffer[0], batch["bucket"][0].as_py())
        if split_index:
            yield buffer[:, :split_index]
        buffer = np.hstack(
            [buffer[:, split_index:], [batch["bucket"], batch["fingerprint"]]]
        )
    if buffer.size:
        yield buffer


def _build_tree(buckets: np.ndarray, fingerprints: np.ndarray) -> list[_TreeLevel]:
    """Build levels bottom-up by pairing adjacent nodes. A level's last node may have one child."""
    patterns = fingerprints.view(np.uint64)
    levels = [_TreeLevel(~np.zeros_like(patterns), patterns, buckets, buckets)]
    while (num_nodes := len(levels[-1].mask)) > 1:
        children = levels[-1]
        left = np.arange(0, num_nodes, 2)
        right = np.minimum(left + 1, num_nodes - 1)
        mask = (
            children.mask[left]
            & children.mask[right]
            & ~(children.pattern[left] ^ children.pattern[right])
        )
        pattern = children.pattern[left] & mask
        levels.append(
            _TreeLevel(
                mask, pattern, children.first_bucket[left], children.last_bucket[right]
            )
        )
    return levels


def _find_close_pairs(levels: list[_TreeLevel], max_distance: int) -> Iterator[tuple]:
    """Self-join the tree top-down, processing node pairs in batches of bounded size."""
    root = np.zeros(1, np.int64)
    stack = [(len(levels) - 1, root, root)]
    while stack:
        height, left, right = stack.pop()
        if height == 0:
            yield left, right
            continue
        nodes = levels[height - 1]
        left = (2 * left[:, None] + [0, 0, 1, 1]).ravel()
        right = (2 * right[:, None] + [0, 1, 0, 1]).ravel()
        is_valid = (left <= right) & (right < len(nodes.mask))
        left, right = left[is_valid], right[is_valid]
        # A child's mask is a superset of its parent's, so the distance never decreases with depth.
        common_mask = nodes.mask[left] & nodes.mask[right]
        min_distances = np.bitwise_count(
            (nodes.pattern[left] ^ nodes.pattern[right]) & common_mask
        )
        shares_bucket = nodes.last_bucket[left] >= nodes.first_bucket[right]
        candidates = np.flatnonzero(shares_bucket & (min_distances <= max_distance))
        for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
            batch = candidates[start : start + _PAIR_BATCH_SIZE]
            stack.append((height - 1, left[batch], right[batch]))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. ``roots`` maps each element to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    return roots
