"""Match lexicon terms with Aho-Corasick after normalizing obfuscated text."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np

from shelftally.llm.blocks import CodePointTable, lengths_to_offsets

# Cyrillic, Greek and other homoglyphs of each Latin letter. Since 1, l and I are used
# interchangeably, l is normalized to i.
_HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвΒβ",
    "c": "Ссϲ",
    "d": "ԁ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НнһΗ",
    "i": "lLІіΙιıӏ",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "Νηп",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
# Digits and symbols used as substitutes for letters.
_LEETSPEAK_TABLE = str.maketrans("0134578@$!", "oieastbasi")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")
_SYMBOLS_TO_SPACES = str.maketrans("@$!", "   ")
_INVISIBLE = sys.maxunicode


class TextNormalizer:
    """Normalizes texts to single-spaced lowercase words with a leading and a trailing space.

    Homoglyphs, full-width and styled letters are mapped to Latin, and invisible characters are
    removed. Digits adjacent to a letter and symbols inside a word are decoded as leetspeak. Accents
    are preserved because they distinguish words.
    """

    def __init__(self):
        self._letters = CodePointTable(_normalize_character, np.uint32)

    def __call__(self, texts: Iterable[str]) -> list[str]:
        texts = [f" {unicodedata.normalize('NFC', text)} " for text in texts]
        normalized = self._letters("".join(texts)).tobytes().decode("utf-32-le")
        ranges = pairwise(lengths_to_offsets([len(text) for text in texts]).tolist())
        visible_texts = (
            normalized[start:stop].replace(chr(_INVISIBLE), "")
            for start, stop in ranges
        )
        return [
            _collapse_spaces(_LEETSPEAK_PATTERN.sub(_decode_leetspeak, text))
            for text in visible_texts
        ]


class TermMatcher:
    """Matches all ``terms`` and ``exceptions`` with a single automaton.

    Each entry is a word or phrase. A trailing ``*`` makes it a prefix match.
    """

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self.fold = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for term_index, entry in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            (pattern,) = self.fold([entry])
            if prefix := pattern.rstrip():
                pattern = prefix if entry.endswith("*") else pattern
                self._automaton.add_word(pattern, (term_index, len(pattern)))
        self._automaton.make_automaton()

    def find(self, normalized_text: str) -> list[int]:
        """Return the index of the longest term starting at each word outside any exception."""
        term_by_start, excluded_positions = {}, set()
        for end, (term_index, length) in (
            self._automaton.iter(normalized_text) if self._automaton else ()
        ):
            start = end + 1 - length
            if term_index is None:
                excluded_positions.update(range(start, end))
            else:
                term_by_start[start] = term_index
        return [
            term_index
            for start, term_index in term_by_start.items()
            if start not in excluded_positions
        ]


def _normalize_character(character: str) -> int:
    if unicodedata.category(character) == "Cf" or "\u0300" <= character <= "\u036f":
        return _INVISIBLE
    normalized = unicodedata.normalize("NFKC", character)
    if len(normalized) > 1 or character in _HOMOGLYPH_TO_LATIN:
        normalized = character
    if normalized in "@$!" or unicodedata.category(normalized)[0] in "LMN":
        lower = _HOMOGLYPH_TO_LATIN.get(normalized, normalized).lower()[0]
        return ord(_HOMOGLYPH_TO_LATIN.get(lower, lower))
    return ord(" ")


def _decode_leetspeak(run: re.Match) -> str:
    """Decode a run of digits and symbols, except for standalone numbers and trailing symbols."""
    follows_letter = run.string[run.start() - 1].isalpha()
    if run.string[run.end()].isalpha():
        return (run[0] if follows_letter else run[0].lstrip("!")).translate(
            _LEETSPEAK_TABLE
        )
    digits = run[0].translate(_SYMBOLS_TO_SPACES)
    return digits.translate(_LEETSPEAK_TABLE) if follows_letter else digits


def _collapse_spaces(text: str) -> str:
    while "  " in text:
        text = text.replace("  ", " ")
    return text
