"""Many texts at once as NumPy arrays, for the work that operators do inside a task."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACE = ord(" ")
# Odd 64-bit multipliers with well-spread bits.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``block_bytes`` of ``text``, which bounds working memory."""
    for batch in batches:
        filled = lengths_to_offsets(pc.binary_length(batch["text"]))[:-1] // block_bytes
        starts = np.flatnonzero(np.diff(filled, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_ids(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The run that each position lies in."""
    return np.searchsorted(offsets, positions, side="right") - 1


def sum_by_segment(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of integers; zero for an empty run."""
    return np.diff(lengths_to_offsets(values)[offsets])


def group_records_by_text(owners: np.ndarray, texts: int, **fields) -> pa.ListArray:
    """One list of records for each text, from flat ``fields`` that are sorted by their owner."""
    offsets = np.searchsorted(owners, np.arange(texts + 1)).astype(np.int32)
    records = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(offsets, records)


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """The places whose hash is the least of some ``width`` in a row. Tied hashes are all kept."""
    if len(hashes) < width:
        return np.arange(0)
    least = _rolling_reduce(np.minimum, hashes, width)
    return np.flatnonzero(
        _rolling_reduce(np.maximum, np.pad(least, width - 1), width) == hashes
    )


def _rolling_reduce(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    count = len(values) - width + 1
    return reduce(choose, (values[shift : shift + count] for shift in range(width)))


def build_translation_table(word_byte: bytes, lower: bool = True) -> bytes:
    """A table that blanks all bytes but those of the class ``word_byte``, and lowers A-Z."""
    table = bytes(range(256)).lower() if lower else bytes(range(256))
    return bytes(
        byte if re.match(word_byte, bytes([byte])) else _SPACE for byte in table
    )


NON_BLANK = build_translation_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_translation_table(rb"[0-9a-z\x80-\xFF]")


class TokenizedTexts:
    """The words of some texts, numbered through.

    Text ``t`` owns the words from ``bounds[t]`` up to ``bounds[t + 1]``. ``joined`` spells all
    words with one space after each, word ``w`` from ``at[w]``. In ``source``, the texts as given,
    it lies from ``starts[w]`` up to ``ends[w]``, and text ``t`` begins at ``text_starts[t]``.
    """

    def __init__(self, texts: pa.Array, table: bytes):
        encoded = texts.cast(pa.binary()).to_pylist()
        self.source = b" ".join([*encoded, b""])
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
        letters = np.frombuffer(self.source.translate(table), np.uint8)
        inside = letters != _SPACE
        turns = np.diff(inside, prepend=False)
        edges = np.flatnonzero(turns)
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.joined = letters[inside | turns].tobytes()
        self.at = lengths_to_offsets(self.ends - self.starts + 1)

    def phrases(self, first: np.ndarray, stop: np.ndarray) -> list[bytes]:
        """For each range of word numbers, its words joined by single spaces."""
        starts = self.at[first]
        ends = np.maximum(self.at[stop] - 1, starts)
        joined = self.joined
        return [joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def gram_hashes(self, size: int) -> np.ndarray:
        """A quick hash of the ``size`` words from each word on, also across the ends of texts.

        Equal runs hash alike. Unequal ones may too, so a match is only a candidate.
        """
        count = max(len(self._hashes) - size + 1, 0)
        grams = np.zeros(count, np.uint64)
        for shift in range(size):
            grams *= _GOLDEN_RATIO_64
            grams += self._hashes[shift : shift + count]
        return _mix_hash(grams)

    @cached_property
    def _hashes(self) -> np.ndarray:
        """Of each word's length and its first and last eight bytes."""
        lengths = self.ends - self.starts
        eights = np.ndarray(
            len(self.joined) + 1, "<u8", self.joined + bytes(8), strides=(1,)
        )
        spare_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        heads = eights[self.at[:-1]] << spare_bits
        tails = eights[self.at[:-1] + np.maximum(lengths - 8, 0)] << spare_bits
        return _mix_hash(_mix_hash(heads + lengths.astype(np.uint64)) + tails)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(29))


class CodePointTable:
    """Maps each character of a text to a non-zero number, asking ``rule`` once per character."""

    def __init__(self, rule: Callable[[str], int], dtype: type):
        self._rule = rule
        self._known = np.zeros(sys.maxunicode + 1, dtype)

    def __call__(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        values = self._known.take(points)
        if values.all():
            return values
        for point in np.unique(points[values == 0]).tolist():
            self._known[point] = self._rule(chr(point))
        return self._known.take(points)
