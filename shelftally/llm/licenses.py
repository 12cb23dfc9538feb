"""Detect licences with MinHash LSH over sliding windows, verifying candidates by containment.

A template matches when a span of text, at most 25% longer than the template, contains a given
fraction of its distinct word shingles. Templates are grouped by size. A group's windows overlap
enough that every such span fits entirely in one, which gives a lower bound on the Jaccard similarity
of that window and the template. The group's number of bands is derived from that bound.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelftally.llm.blocks import ALPHANUMERIC, TokenizedTexts, find_segment_ids
from shelftally.llm.corpus import WorkerSingleton, map_texts, select_id_and_text
from shelftally.llm.license_templates import TEMPLATES

# Limit the catalogue size because it is broadcast.
MAX_CATALOGUE_CHARS = 4_000_000

_ROWS_PER_BAND = 2
_STRIDES_PER_WINDOW = 3
_FILTER_SLOTS = 1 << 22
# Typographic quotes, dashes, spaces and symbols, which must be treated as word separators.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"
_MATCHES_SCHEMA = (
    "matches array<struct<license: string, containment: double, start: int, stop: int>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Match settings: ``containment`` is the required fraction of a template's shingles.

    Each shingle has ``shingle_words`` words. ``miss_rate`` is the maximum LSH false negative
    probability for a match at the containment threshold.
    """

    shingle_words: int = 3
    containment: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not (
            0 < self.containment <= 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError("expected shingle_words >= 1, and two shares above 0")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses``, and ``matches`` in text order.

    ``templates`` are (licence, text) pairs. Case, punctuation and line breaks are ignored. Each
    match includes its containment and character range. Among overlapping matches, the one with the
    highest score (matched minus missing shingles) is kept, including all ties. Null or empty text
    has no matches. Null ids and duplicate rows are preserved. Does not shuffle.
    """
    template_texts = [template_text for _, template_text in templates]
    if sum(map(len, template_texts)) > MAX_CATALOGUE_CHARS:
        raise ValueError(
            f"scan for at most {MAX_CATALOGUE_CHARS} characters of templates at once"
        )
    if (
        _tokenize_words(pa.array(template_texts, pa.string())).counts
        < config.shingle_words
    ).any():
        raise ValueError(f"a template needs at least {config.shingle_words} words")
    catalogue = WorkerSingleton(
        docs.sparkSession, partial(_Catalogue, config), list(templates)
    )
    matches_df = map_texts(
        select_id_and_text(docs),
        lambda texts: [catalogue.get().scan(texts)],
        _MATCHES_SCHEMA,
    )
    return matches_df.selectExpr(
        "doc_id", "sort_array(array_distinct(matches.license)) AS licenses", "matches"
    )


def bands_needed(similarity: float, miss_rate: float) -> int:
    """Return the fewest bands that keep false negatives within ``miss_rate`` at ``similarity``."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**_ROWS_PER_BAND)))


class _Template(NamedTuple):
    license: str
    shingles: frozenset[bytes]
    hashes: np.ndarray
    needed: int
    reach: int


class _Match(NamedTuple):
    """A template match spanning word indices ``first`` (inclusive) to ``stop`` (exclusive)."""

    first: int
    stop: int
    license: str
    containment: float
    merit: int


class _BandIndex:
    """MinHash LSH index of the templates that fit within two strides plus one shingle."""

    def __init__(self, stride: int, templates: list[_Template], miss_rate: float):
        self.stride = stride
        self.width = _STRIDES_PER_WINDOW * stride
        self.hashes = np.unique(
            np.concatenate([template.hashes for template in templates])
        )
        self.needed = min(template.needed for template in templates)
        min_similarity = min(
            t.needed / (self.width + len(t.shingles) - t.needed) for t in templates
        )
        shape = (bands_needed(min_similarity, miss_rate), _ROWS_PER_BAND, 1)
        self._permutations = (
            np.random.default_rng(stride).integers(0, 2**64, shape, np.uint64) | 1
        )
        self._templates = templates
        self._buckets = defaultdict(list)
        for template_id, template in enumerate(templates):
            for band in self._bands(template.hashes):
                self._buckets[band].append(template_id)

    def retrieve(self, hashes: np.ndarray) -> list[_Template]:
        """Return the candidate templates that share a band with a window."""
        candidate_ids = {
            template_id
            for band in self._bands(hashes)
            for template_id in self._buckets.get(band, ())
        }
        return [self._templates[template_id] for template_id in candidate_ids]

    def _bands(self, hashes: np.ndarray) -> list[int]:
        return (self._permutations * hashes).min(axis=2).sum(axis=1).tolist()


class _Catalogue:
    def __init__(self, config: MatchConfig, templates: list[tuple[str, str]]):
        self._size = config.shingle_words
        templates_by_stride = defaultdict(list)
        for license_name, template_text in templates:
            words = _tokenize_words(pa.array([template_text]))
            hashes = words.gram_hashes(self._size)
            shingles = frozenset(self._shingles(words, range(len(hashes))))
            min_shingles = math.ceil(round(config.containment * len(shingles), 9))
            max_span = len(hashes) + len(hashes) // 4
            stride = 1 << (max(max_span // 2, 1) - 1).bit_length()
            templates_by_stride[stride].append(
                _Template(license_name, shingles, hashes, min_shingles, max_span)
            )
        self._indexes = [
            _BandIndex(*group, config.miss_rate)
            for group in templates_by_stride.items()
        ]
        self._familiar = np.zeros(_FILTER_SLOTS, bool)
        for index in self._indexes:
            self._familiar[index.hashes & (_FILTER_SLOTS - 1)] = True

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        words = _tokenize_words(texts)
        hashes = words.gram_hashes(self._size)
        candidate_positions = np.flatnonzero(
            self._familiar[hashes & (_FILTER_SLOTS - 1)]
        )
        matches: list[set[_Match]] = [set() for _ in range(len(texts))]
        for index in self._indexes:
            positions = candidate_positions[
                np.isin(hashes[candidate_positions], index.hashes)
            ]
            for text_id, window in self._windows(words, positions, index):
                for template in index.retrieve(hashes[window.start : window.stop]):
                    matches[text_id].update(self._verify(words, window, template))
        return [
            _to_match_records(
                words, text_id, _suppress_overlapping_matches(text_matches)
            )
            for text_id, text_matches in enumerate(matches)
        ]

    def _windows(
        self, words: TokenizedTexts, positions: np.ndarray, index: _BandIndex
    ) -> Iterator[tuple[int, range]]:
        """Yield the windows to MinHash: those covering enough ``positions`` of indexed shingles.

        Other windows cannot pass verification, so skipping them does not affect recall.
        """
        text_offsets = words.bounds[find_segment_ids(positions, words.bounds), None]
        window_ids = (positions[:, None] - text_offsets) // index.stride - np.arange(
            _STRIDES_PER_WINDOW
        )
        starts, hit_counts = np.unique(
            (text_offsets + window_ids * index.stride)[window_ids >= 0],
            return_counts=True,
        )
        starts = starts[hit_counts >= index.needed]
        text_ids = find_segment_ids(starts, words.bounds)
        stops = np.minimum(
            starts + index.width, words.bounds[text_ids + 1] - self._size + 1
        )
        for text_id, start, stop in zip(
            text_ids.tolist(), starts.tolist(), stops.tolist()
        ):
            if start < stop:
                yield text_id, range(start, stop)

    def _verify(
        self, words: TokenizedTexts, window: range, template: _Template
    ) -> list[_Match]:
        """Return the window's span with the highest containment, if it meets the threshold."""
        window_shingles = zip(window, self._shingles(words, window))
        hits = {
            position: shingle
            for position, shingle in window_shingles
            if shingle in template.shingles
        }
        span = deque()
        shingle_counts = Counter()
        best = (0, 0, 0)
        for position, shingle in hits.items():
            span.append(position)
            shingle_counts[shingle] += 1
            while (
                position - span[0] >= template.reach
                or shingle_counts[hits[span[0]]] > 1
            ):
                evicted = hits[span.popleft()]
                shingle_counts[evicted] -= 1
                if not shingle_counts[evicted]:
                    del shingle_counts[evicted]
            if len(shingle_counts) > best[0]:
                best = (len(shingle_counts), span[0], position)
        (num_matched, first, last), num_shingles = best, len(template.shingles)
        if num_matched < template.needed:
            return []
        # Shingles repeated in the template do not increase containment, but are part of the match.
        while first - 1 in hits:
            first -= 1
        while last + 1 in hits:
            last += 1
        score = num_matched - (num_shingles - num_matched)
        return [
            _Match(
                first,
                last + self._size,
                template.license,
                num_matched / num_shingles,
                score,
            )
        ]

    def _shingles(self, words: TokenizedTexts, positions: range) -> list[bytes]:
        starts = np.arange(positions.start, positions.stop)
        return words.phrases(starts, starts + self._size)


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " "),
        ALPHANUMERIC,
    )


def _suppress_overlapping_matches(matches: set[_Match]) -> list[_Match]:
    """Drop matches more than half covered by better ones and return the rest in text order."""
    selected, match_by_position = [], {}
    for match in sorted(matches, key=lambda match: (-match.merit, match)):
        span = range(match.first, match.stop)
        overlapping = (
            match_by_position[position]
            for position in span
            if position in match_by_position
        )
        num_covered = sum(
            other.merit > match.merit or other.license == match.license
            for other in overlapping
        )
        if 2 * num_covered <= len(span):
            selected.append(match)
            match_by_position.update(
                {
                    position: match
                    for position in span
                    if position not in match_by_position
                }
            )
    return sorted(selected)


def _to_match_records(
    words: TokenizedTexts, text_id: int, matches: list[_Match]
) -> list[tuple]:
    """Convert matches in text order to records, mapping word indices to character offsets."""
    records = []
    byte_offset = words.text_starts[text_id]
    char_offset = 0
    for match in matches:
        byte_start = words.starts[match.first]
        byte_end = words.ends[match.stop - 1]
        byte_offset, char_offset = byte_start, char_offset + len(
            words.source[byte_offset:byte_start].decode()
        )
        char_end = char_offset + len(words.source[byte_start:byte_end].decode())
        records.append((match.license, match.containment, char_offset, char_end))
    return records
