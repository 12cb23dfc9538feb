"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted with the minimum n-gram hash of each window. A shared
window has the same n-grams, and therefore the same fingerprint, on both sides, so a join on the
fingerprint finds it. Each candidate is then expanded to its surrounding windows, which count as hits
only if they exactly match an item's words.

Documents are joined to distinct fingerprints and distinct windows, never to individual items. An
instruction shared by thousands of items and documents therefore costs O(items + documents) rather
than O(items * documents).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.llm.blocks import (
    ALPHANUMERIC,
    TokenizedTexts,
    find_segment_ids,
    group_records_by_text,
    winnow,
)
from shelftally.llm.corpus import (
    TEXT_SQL,
    filter_by_key,
    let,
    map_texts,
    select_key_and_text,
)
from shelftally.operators.joins import join_skewed
from shelftally.storage.scratch import materialize, temporary_folder

# Each ``marks`` entry is a fingerprint and its context: the words of all windows containing its n-gram.
_FINGERPRINTS_SCHEMA = """n_words bigint,
    marks array<struct<fingerprint: bigint, origin: bigint, width: int, context: string>>"""
_WINDOWS_SQL = let(
    {"words": "split(context, ' ')"},
    """transform(sequence(0, size(words) - width), i -> struct(
        origin + i AS start, origin + i + width AS stop,
        concat_ws(' ', slice(words, i + 1, width)) AS phrase))""",
)
# A 128-bit hash that identifies a set of distinct item ids without collecting them into a list.
_ITEM_SET_HASH_SQL = (
    "hex(bit_xor(xxhash64(0, item_id))) || '-' || hex(bit_xor(xxhash64(1, item_id)))"
)
_HIT_WORDS_SQL = """sort_array(array_distinct(flatten(
    transform(collect_set(struct(start, stop)), hit -> sequence(hit.start, hit.stop - 1)))))"""
_HIT_SPANS_SQL = """zip_with(
    filter(hit_words, (word, i) -> NOT get(hit_words, i - 1) <=> word - 1),
    filter(hit_words, (word, i) -> NOT get(hit_words, i + 1) <=> word + 1),
    (low, high) -> struct(low AS start, high + 1 AS stop))"""


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds and tuning parameters for contamination detection.

    A word is a hit if it is part of a match of ``window`` consecutive words of an item, or of an
    entire shorter item. A document is contaminated if it has hits and they make up at least
    ``percent`` percent of its words. The n-gram size (``gram``) and the prefilter size
    (``2 ** filter_bits`` bits) affect only performance.
    """

    window: int = 13
    percent: int = 5
    gram: int = 8
    filter_bits: int = 26

    def __post_init__(self):
        if not 1 <= self.gram <= self.window or not 6 <= self.filter_bits <= 30:
            raise ValueError("expected 1 <= gram <= window and 6 <= filter_bits <= 30")


class _NGrams(NamedTuple):
    """Hashed n-grams of ``size`` words, used as fingerprints for windows of ``width`` words."""

    size: int
    width: int
    places: np.ndarray
    hashes: np.ndarray

    def only(self, indexer: np.ndarray) -> _NGrams:
        return self._replace(places=self.places[indexer], hashes=self.hashes[indexer])


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Measure each document's overlap with ``benchmark`` (columns ``item_id`` and ``text``).

    For each row, returns ``doc_id``, ``n_words``, ``n_hit``, the matched word ranges as ``spans``,
    the sorted ``item_ids`` as strings, and ``contaminated``. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased. Null text has no words, and an item without words
    never matches. Item ids are deduplicated; items with a null id can match but are not listed.
    Null document ids and duplicate documents are preserved.
    """
    with temporary_folder(docs.sparkSession) as temp_dir:
        item_fingerprints = materialize(
            _build_item_fingerprints(benchmark, overlap), temp_dir
        )
        doc_fingerprints = materialize(
            _build_document_fingerprints(docs, item_fingerprints, overlap)
        )
        windows, members = _windows_by_item_set(item_fingerprints, temp_dir)
        hits = (
            _find_matching_windows(doc_fingerprints, item_fingerprints, windows)
            .groupBy("key")
            .agg(
                F.expr(_HIT_WORDS_SQL).alias("hit_words"),
                F.sort_array(F.collect_set("item_set")).alias("item_sets"),
            )
        )
        hits = hits.selectExpr(
            "key", "size(hit_words) n_hit", f"{_HIT_SPANS_SQL} spans", "item_sets"
        )
        hits = materialize(
            _with_item_ids(materialize(hits, temp_dir), members, temp_dir)
        )
    return doc_fingerprints.join(hits, "key", "left").selectExpr(
        "key.doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
        f"{_is_contaminated(overlap)} AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    with temporary_folder(docs.sparkSession) as temp_dir:
        item_fingerprints = materialize(
            _build_item_fingerprints(benchmark, overlap), temp_dir
        )
        doc_fingerprints = materialize(
            _build_document_fingerprints(docs, item_fingerprints, overlap).filter(
                "size(marks) > 0"
            ),
            temp_dir,
        )
        windows = materialize(
            _expand_to_windows(item_fingerprints).select("phrase").distinct(), temp_dir
        )
        hits = _find_matching_windows(
            doc_fingerprints, item_fingerprints, windows
        ).groupBy("key", "n_words")
        hit_counts = hits.agg(F.size(F.expr(_HIT_WORDS_SQL)).alias("n_hit"))
        contaminated_keys = materialize(
            hit_counts.filter(_is_contaminated(overlap)).select("key")
        )
    return filter_by_key(docs, contaminated_keys, "left_anti")


def _is_contaminated(overlap: OverlapConfig) -> str:
    return f"coalesce(100L * n_hit >= {overlap.percent} * n_words, false)"


def _build_item_fingerprints(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    items = benchmark.selectExpr("string(item_id) AS item_id", f"{TEXT_SQL} AS text")
    fingerprints = map_texts(
        items, partial(_fingerprint_item_batch, overlap), _FINGERPRINTS_SCHEMA
    )
    return fingerprints.selectExpr("item_id", "inline(marks)")


def _build_document_fingerprints(
    docs: DataFrame, item_fingerprints: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Fingerprint documents, applying a fixed-size prefilter in the scan to avoid shuffling texts."""
    prefilter = docs.sparkSession.sparkContext.broadcast(
        _build_prefilter(item_fingerprints, overlap)
    )
    return map_texts(
        select_key_and_text(docs),
        partial(_fingerprint_document_batch, overlap, prefilter),
        _FINGERPRINTS_SCHEMA,
    )


def _build_prefilter(
    item_fingerprints: DataFrame, overlap: OverlapConfig
) -> tuple[np.ndarray, list[int]]:
    """Return a bitmap of item fingerprints and the word counts of items shorter than a window."""
    bit_index_sql = f"(fingerprint & {2**overlap.filter_bits - 1})"
    sparse_bitmap = (
        item_fingerprints.groupBy(
            F.expr(f"shiftright({bit_index_sql}, 6)").alias("cell")
        )
        .agg(F.expr(f"bit_or(shiftleft(1L, int({bit_index_sql} & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(2 ** (overlap.filter_bits - 6), np.int64)
    bitmap[sparse_bitmap["cell"].to_numpy()] = sparse_bitmap["bits"].to_numpy()
    short_item_sizes = (
        item_fingerprints.filter(F.col("width") < overlap.window)
        .agg(F.collect_set("width"))
        .first()[0]
    )
    return bitmap, short_item_sizes


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into its surrounding windows (``start``, ``stop``, ``phrase``)."""
    return fingerprints.selectExpr(
        "* EXCEPT (fingerprint, origin, width, context)", f"inline({_WINDOWS_SQL})"
    )


def _find_matching_windows(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame, windows: DataFrame
) -> DataFrame:
    """Join on fingerprint, expand the candidates, and keep those that appear in ``windows``."""
    exploded_df = doc_fingerprints.selectExpr("key", "n_words", "inline(marks)")
    distinct_fingerprints = item_fingerprints.select("fingerprint").distinct()
    candidates = join_skewed(
        exploded_df,
        distinct_fingerprints,
        ["fingerprint"],
        "left_semi",
        salt_by=["key", "origin"],
    )
    return join_skewed(
        _expand_to_windows(candidates),
        windows,
        ["phrase"],
        "inner",
        salt_by=["key", "start"],
    )


def _windows_by_item_set(
    item_fingerprints: DataFrame, temp_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ``item_set`` of each distinct ``phrase``, and the member item ids of each set."""
    phrase_items = materialize(
        _expand_to_windows(item_fingerprints).select("phrase", "item_id").distinct(),
        temp_dir,
    )
    windows = materialize(
        phrase_items.groupBy("phrase").agg(
            F.expr(_ITEM_SET_HASH_SQL).alias("item_set")
        ),
        temp_dir,
    )
    members = join_skewed(phrase_items, windows, ["phrase"], "inner").select(
        "item_set", "item_id"
    )
    return windows, materialize(members.distinct(), temp_dir)


def _with_item_ids(hits: DataFrame, members: DataFrame, temp_dir: str) -> DataFrame:
    """Resolve ``item_sets`` to ``item_ids``, once per distinct combination of sets."""
    hits = hits.withColumn("mix", F.sha2(F.concat_ws(" ", "item_sets"), 256))
    combinations = hits.select(
        "mix", F.explode("item_sets").alias("item_set")
    ).distinct()
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    combination_items = join_skewed(combinations, members, ["item_set"], "inner")
    item_ids_lookup = materialize(
        combination_items.groupBy("mix").agg(item_ids), temp_dir
    )
    return join_skewed(hits, item_ids_lookup, ["mix"], salt_by=["key"]).drop(
        "mix", "item_sets"
    )


def _fingerprint_item_batch(overlap: OverlapConfig, texts: pa.Array) -> tuple:
    """Fingerprint long items by winnowing, and each short item as a single n-gram."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    ngram_groups = [_winnowed_ngrams(words, overlap)]
    for size in set(words.counts.tolist()).intersection(range(1, overlap.window)):
        ngram_groups.append(
            _all_ngrams(words, size, size).only(words.bounds[:-1][words.counts == size])
        )
    return words.counts, _build_fingerprint_records(words, ngram_groups)


def _fingerprint_document_batch(
    overlap: OverlapConfig, wanted: Broadcast, texts: pa.Array
) -> tuple:
    """Fingerprint the winnowed n-grams and all short-item-length n-grams that pass the prefilter."""
    bitmap, short_item_sizes = wanted.value

    def apply_prefilter(ngrams: _NGrams) -> _NGrams:
        bit_indices = ngrams.hashes.view(np.int64) & (2**overlap.filter_bits - 1)
        return ngrams.only((bitmap[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1)

    words = TokenizedTexts(texts, ALPHANUMERIC)
    short_ngrams = [
        apply_prefilter(_all_ngrams(words, size, size)) for size in short_item_sizes
    ]
    return words.counts, _build_fingerprint_records(
        words, [apply_prefilter(_winnowed_ngrams(words, overlap)), *short_ngrams]
    )


def _all_ngrams(words: TokenizedTexts, ngram_size: int, window_size: int) -> _NGrams:
    hashes = words.gram_hashes(ngram_size)
    return _NGrams(ngram_size, window_size, np.arange(len(hashes)), hashes)


def _winnowed_ngrams(words: TokenizedTexts, overlap: OverlapConfig) -> _NGrams:
    ngrams = _all_ngrams(words, overlap.gram, overlap.window)
    return ngrams.only(winnow(ngrams.hashes, overlap.window - overlap.gram + 1))


def _build_fingerprint_records(
    words: TokenizedTexts, ngram_groups: list[_NGrams]
) -> pa.ListArray:
    """Build each text's fingerprint records from the n-grams that fit within one of its windows."""
    counts = [len(ngrams.places) for ngrams in ngram_groups]
    sizes, widths, positions, hashes = zip(*ngram_groups)
    sizes = np.repeat(sizes, counts)
    widths = np.repeat(widths, counts)
    positions = np.concatenate(positions)
    hashes = np.concatenate(hashes)
    text_indices = find_segment_ids(positions, words.bounds)
    starts = np.maximum(positions + sizes - widths, words.bounds[text_indices])
    stops = np.minimum(positions + widths, words.bounds[text_indices + 1])
    order = np.argsort(text_indices)
    order = order[((positions + sizes <= stops) & (starts + widths <= stops))[order]]
    return group_records_by_text(
        text_indices[order],
        len(words.counts),
        fingerprint=hashes[order].view(np.int64),
        origin=starts[order] - words.bounds[text_indices[order]],
        width=widths[order],
        context=pa.array(words.phrases(starts[order], stops[order]), pa.string()),
    )
