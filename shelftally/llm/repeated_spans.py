"""Substring deduplication using sliding sentence spans and word windows."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shelftally.llm.blocks import (
    TokenizedTexts,
    build_translation_table,
    find_segment_ids,
    group_records_by_text,
    winnow,
)
from shelftally.llm.corpus import (
    TEXT_SQL,
    document_key,
    let,
    map_texts,
    select_key_and_text,
)
from shelftally.operators.keys import dedup_first_wins
from shelftally.operators.skew import HotKeys
from shelftally.storage.scratch import materialize, temporary_folder

_AS_WRITTEN = build_translation_table(rb"[^\x20\x09-\x0D]", lower=False)
_STOPS = list(b".!?")
_CLOSERS = list(b"\"')]")
# Longer sentences are split into chunks short enough that any 51 consecutive words contain a span.
_RUN_ON_WORDS, _PIECE_WORDS = 50, 8
# Duplicates at least a window long are fully removed. Only windows sharing an anchor are compared.
_WINDOW_WORDS, _ANCHOR_WORDS = 51, 16

_SPAN_FIELDS = "high: bigint, low: bigint, start: int, stop: int"
_SPANS = f"spans array<struct<{_SPAN_FIELDS}>>"
_STRETCHES = f"spans array<struct<{_SPAN_FIELDS}, anchor: bigint>>"

_EXCERPTS = let(
    {"bytes": "cast(text AS binary)"},
    """transform(places, place -> struct(
        place.start AS origin,
        cast(substring(bytes, place.start + 1, place.stop - place.start) AS string) AS text))""",
)
# With starts and stops sorted separately, text is kept only between a stop and the next start.
_WITHOUT_CUTS = let(
    {
        "bytes": f"cast({TEXT_SQL} AS binary)",
        "opens": "sort_array(cuts.start)",
        "closes": "sort_array(cuts.stop)",
        "starts": "filter(opens, (start, i) -> i = 0 OR start > get(closes, i - 1))",
        "stops": "filter(closes, (stop, i) -> coalesce(stop < get(opens, i + 1), true))",
        "remaining": """concat_ws('', zip_with(
            concat(array(0), stops), concat(starts, array(length(bytes))),
            (low, high) -> cast(substring(bytes, low + 1, high - low) AS string)))""",
    },
    """struct(
        if(cuts IS NULL, text, remaining) AS text,
        bigint(if(cuts IS NULL, 0, length(text) - length(remaining))) AS n_removed_chars,
        coalesce(zip_with(starts, stops, (start, stop) -> struct(start, stop)), array()) AS removed
    )""",
)


@dataclass(frozen=True)
class SpanConfig:
    """Span size settings: ``sentences`` consecutive sentences, adjusted by word count.

    Runs of very short sentences repeat by chance, so a span is extended until it has ``min_words``.
    Long sentences are distinctive on their own, so a span ends early once it has ``enough_words``.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence, and 1 <= min_words <= enough_words"
            )


def remove_repeated_spans(
    docs: DataFrame, shape: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove every sentence span and 51-word window that occurs earlier in the corpus.

    A sentence ends at a line break, or at ``.``, ``!`` or ``?`` followed by an optional closing
    quote or bracket and whitespace. Sentences over 50 words, as in transcripts, are split with
    content-defined chunking, so that duplicates are split at the same positions.

    Every sentence starts a span and ends one, so a repeated run of sentences is removed in full.
    Spans match if their words are equal. Occurrences are ordered by ``doc_id``, then by position,
    so duplicates within a document are removed too. A duplicate of over 50 words is removed in
    full, even if it starts or ends mid-sentence.

    Returns ``doc_id``, the remaining ``text``, ``n_removed_chars`` and the ``removed`` UTF-8 byte
    ranges (including trailing whitespace) for each row. Texts that are null or shorter than a span
    are unchanged; a later duplicate of any other text has all its words removed. Null ids sort
    first, and ties on id are broken by a hash. Rows with the same id and text are treated as one
    document and get the same result.
    """
    texts = select_key_and_text(docs)
    with temporary_folder(docs.sparkSession) as folder:
        passages = _find_repeated_passages(texts, folder)
        spans = map_texts(texts, partial(_hash_spans, shape), _SPANS)
        spans = materialize(spans.selectExpr("key", "inline(spans)"), folder)
        duplicate_ranges = materialize(
            _collect_byte_ranges("cuts", passages, _find_duplicate_occurrences(spans))
        )
    return (
        docs.select(document_key(docs).alias("key"), F.col("text").cast("string"))
        .join(duplicate_ranges, "key", "left")
        .selectExpr("key.doc_id", f"inline(array({_WITHOUT_CUTS}))")
    )


def _union_byte_ranges(*span_dfs: DataFrame) -> DataFrame:
    """Union the document keys and byte ranges of ``span_dfs``."""
    return reduce(
        lambda a, b: a.union(b), (df.select("key", "start", "stop") for df in span_dfs)
    )


def _collect_byte_ranges(name: str, *span_dfs: DataFrame) -> DataFrame:
    """Collect each document's distinct byte ranges from ``span_dfs`` into the column ``name``."""
    return (
        _union_byte_ranges(*span_dfs)
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "stop")).alias(name))
    )


def _find_repeated_passages(texts: DataFrame, folder: str) -> DataFrame:
    """Return byte ranges covering exactly the duplicate windows, materialized in ``folder``.

    To avoid shuffling one row per word, adjacent windows with the same anchor are merged into a
    run, and duplicate runs are removed whole. Any other duplicate window and its first occurrence
    lie in runs with the same anchor but different content. Only those runs are expanded into
    windows, along with the first occurrence of each run whose anchor is a hot key.
    """
    digest = F.struct("high", "low")
    by_anchor = Window.partitionBy("anchor")
    rank = F.rank().over(
        Window.partitionBy("anchor", "high", "low").orderBy("key", "start")
    )
    digests_differ = F.min(digest).over(by_anchor) != F.max(digest).over(by_anchor)
    with temporary_folder(texts.sparkSession) as temp_dir:
        runs = map_texts(texts, _hash_anchor_runs, _STRETCHES)
        runs = materialize(runs.selectExpr("key", "inline(spans)"), temp_dir)
        hot_keys = HotKeys(runs, ["anchor"])
        candidate_runs = materialize(
            runs.filter(~hot_keys.is_hot)
            .repartition("anchor")
            .select(
                "key",
                "start",
                "stop",
                (rank > 1).alias("is_copy"),
                digests_differ.alias("varies"),
            )
            .filter("is_copy OR varies"),
            temp_dir,
        )
        duplicates = [candidate_runs.filter("is_copy")]
        originals = [candidate_runs.filter("NOT is_copy")]
        if hot_keys:
            hot_runs = materialize(
                runs.filter(hot_keys.is_hot).drop("anchor"), temp_dir
            )
            duplicates.append(_find_duplicate_occurrences(hot_runs))
            originals.append(
                dedup_first_wins(hot_runs, ["high", "low"], ["key", "start"])
            )
        ranges_to_expand = _collect_byte_ranges("places", *originals)
        excerpts = texts.join(ranges_to_expand, "key").selectExpr(
            "key", f"inline({_EXCERPTS})"
        )
        windows = materialize(
            map_texts(excerpts, _hash_windows, _SPANS)
            .selectExpr("key", "origin", "inline(spans)")
            .selectExpr(
                "key", "high", "low", "origin + start AS start", "origin + stop AS stop"
            ),
            temp_dir,
        )
        return materialize(
            _union_byte_ranges(*duplicates, _find_duplicate_occurrences(windows)),
            folder,
        )


def _find_duplicate_occurrences(spans: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each 128-bit digest.

    Most digests are ranked in a single shuffle. Hot keys skip it to avoid skew: their first
    positions are partially aggregated and broadcast. There are at most four per shuffle partition.
    """
    digest_cols = ["high", "low"]
    position = F.struct("key", "start")
    rank = F.rank().over(Window.partitionBy(digest_cols).orderBy("key", "start"))
    hot_keys = HotKeys(spans, digest_cols)
    duplicates = (
        spans.filter(~hot_keys.is_hot)
        .withColumn("rank", rank)
        .filter("rank > 1")
        .drop("rank")
    )
    if not hot_keys:
        return duplicates
    hot_spans = spans.filter(hot_keys.is_hot)
    first_positions = hot_spans.groupBy(digest_cols).agg(F.min(position).alias("first"))
    joined = hot_spans.join(F.broadcast(first_positions), digest_cols)
    return duplicates.unionByName(
        joined.filter(position > F.col("first")).drop("first")
    )


def _hash_spans(shape: SpanConfig, texts: pa.Array) -> list[pa.Array]:
    words = TokenizedTexts(texts, _AS_WRITTEN)
    start, stop = _span_ranges(
        _split_long_sentences(words, _sentence_breaks(words)), shape
    )
    text_ids = find_segment_ids(start, words.bounds)
    in_bounds = stop <= words.bounds[text_ids + 1]
    return [_digests_by_text(words, start[in_bounds], stop[in_bounds])]


def _hash_windows(texts: pa.Array) -> list[pa.Array]:
    words = TokenizedTexts(texts, _AS_WRITTEN)
    start = _window_starts(words)
    return [_digests_by_text(words, start, start + _WINDOW_WORDS)]


def _hash_anchor_runs(texts: pa.Array) -> list[pa.Array]:
    """Hash each run of windows sharing an anchor (minimizer): the leftmost lowest-hash n-gram."""
    words = TokenizedTexts(texts, _AS_WRITTEN)
    start = _window_starts(words)
    if not len(start):
        return [_digests_by_text(words, start, start, anchor=start)]
    hashes = words.gram_hashes(_ANCHOR_WORDS).view(np.int64)
    anchors = sliding_window_view(hashes, _WINDOW_WORDS - _ANCHOR_WORDS + 1).min(
        axis=1
    )[start]
    # Also end a run when an identical n-gram becomes the anchor, so no run has duplicate windows.
    is_boundary = (
        (np.diff(start) > 1)
        | (anchors[1:] != anchors[:-1])
        | (hashes[start] == anchors)[:-1]
    )
    is_run_start = np.append(True, is_boundary)
    is_run_end = np.append(is_boundary, True)
    stop = start[is_run_end] + _WINDOW_WORDS
    return [
        _digests_by_text(words, start[is_run_start], stop, anchor=anchors[is_run_start])
    ]


def _window_starts(words: TokenizedTexts) -> np.ndarray:
    """Return the starting word index of every window that fits within its text."""
    text_stops = np.repeat(words.bounds[1:], words.counts)
    return np.flatnonzero(np.arange(len(text_stops)) + _WINDOW_WORDS <= text_stops)


def _digests_by_text(
    words: TokenizedTexts, start: np.ndarray, stop: np.ndarray, **fields
) -> pa.ListArray:
    """Return the digest, byte range and extra ``fields`` of each word range, grouped by text."""
    text_ids = find_segment_ids(start, words.bounds)
    digests = np.frombuffer(
        b"".join(map(xxh3_128_digest, words.phrases(start, stop))), "<i8"
    )
    text_start = words.text_starts[text_ids]
    text_end = words.text_starts[text_ids + 1] - 1
    next_word_start = np.append(words.starts, len(words.source))[stop]
    return group_records_by_text(
        text_ids,
        len(words.counts),
        high=digests[0::2],
        low=digests[1::2],
        start=words.starts[start] - text_start,
        stop=np.minimum(next_word_start, text_end) - text_start,
        **fields,
    )


def _span_ranges(
    breaks: np.ndarray, shape: SpanConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted word ranges of the shortest spans starting and ending at each break."""
    indices = np.arange(len(breaks))
    last_index = len(breaks) - 1
    span_ends = _find_span_ends(breaks, shape)
    span_starts = last_index - _find_span_ends(-breaks[::-1], shape)[::-1]
    # If forward spans already end at a break, they include the shortest span that ends there.
    forward_mask = span_ends <= last_index
    backward_mask = (span_starts >= 0) & ~np.isin(indices, span_ends)
    start = np.concatenate([indices[forward_mask], span_starts[backward_mask]])
    stop = np.concatenate([span_ends[forward_mask], indices[backward_mask]])
    order = np.argsort(start, kind="stable")
    return breaks[start[order]], breaks[stop[order]]


def _find_span_ends(breaks: np.ndarray, shape: SpanConfig) -> np.ndarray:
    """Return the end break index of the span starting at each break; out of range if none fits."""
    return np.clip(
        np.arange(len(breaks)) + shape.sentences,
        np.searchsorted(breaks, breaks + shape.min_words),
        np.searchsorted(breaks, breaks + shape.enough_words),
    )


def _split_long_sentences(words: TokenizedTexts, breaks: np.ndarray) -> np.ndarray:
    """Return ``breaks`` plus split points in long sentences, chosen by winnowing word hashes."""
    long_sentences = np.flatnonzero(np.diff(breaks) > _RUN_ON_WORDS)
    all_breaks = [breaks]
    for positions in map(np.arange, breaks[long_sentences], breaks[long_sentences + 1]):
        hashes = np.fromiter(
            map(xxh3_64_intdigest, words.phrases(positions, positions + 1)), np.uint64
        )
        all_breaks.append(positions[winnow(hashes, _PIECE_WORDS)])
    return np.unique(np.concatenate(all_breaks))


def _sentence_breaks(words: TokenizedTexts) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    source = np.frombuffer(words.source, np.uint8)
    has_closing_char = np.isin(source[words.ends - 1], _CLOSERS)
    is_sentence_start = np.append(
        True, np.isin(source[words.ends - 1 - has_closing_char], _STOPS)
    )
    is_sentence_start[
        np.searchsorted(words.starts, np.flatnonzero(source == ord("\n")))
    ] = True
    is_sentence_start[words.bounds] = True
    return np.flatnonzero(is_sentence_start)
