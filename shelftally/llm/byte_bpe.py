"""Byte-level BPE vocabulary loading, and pre-tokenization with a deterministic transducer.

The tokenizer first splits text into pre-tokens: runs of letters, digits or other symbols with an
optional leading space, English contractions, and whitespace. No token spans two pre-tokens.
"""

from __future__ import annotations

import json
import os
import re
from enum import IntEnum
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import pre_tokenizers

from shelftally.llm.blocks import CodePointTable, lengths_to_offsets

# Character classes. The last four cover the letters in the contractions 's 't 'm 'd 're 've 'll.
CharClass = IntEnum("Kind", "SPACE BLANK QUOTE SIGN DIGIT LETTER STMD RV E L")
# Contents of the current pre-token. SPACES and BLANKS are multi-character whitespace runs,
# distinguished by their last character.
SplitterState = IntEnum(
    "Open",
    "NOTHING LETTERS DIGITS SIGNS SPACE BLANK SPACES BLANKS QUOTE QUOTE_RV QUOTE_L",
    start=0,
)

_CUT_HERE, _CUT_ONE_BACK = 1, 2
# Flag added to a character class to restart splitting: at text starts and around added tokens.
_AFRESH = 16
_CHAR_CLASS_OVERRIDES = {
    " ": CharClass.SPACE,
    "'": CharClass.QUOTE,
    **dict.fromkeys("stmd", CharClass.STMD),
    **dict.fromkeys("rv", CharClass.RV),
    "e": CharClass.E,
    "l": CharClass.L,
}


def default_tokenizer_path() -> str:
    """Return the path to the 50,000-token byte-level vocabulary in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str | None) -> dict:
    """Load byte-keyed ``ids``, ordered ``merges`` and ``added`` tokens from ``tokenizers`` JSON.

    Only the driver reads the file. Raises ValueError for settings that would change tokenization.
    """
    config = json.loads(
        Path(path or default_tokenizer_path()).read_text(encoding="utf-8")
    )
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    # The file stores printable bytes as is and maps the rest to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    to_bytes = partial(_token_to_bytes, dict(enumerate(remapped_bytes, 256)))
    merge_pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return {
        "ids": {
            to_bytes(token): token_id for token, token_id in model["vocab"].items()
        },
        "merges": [(to_bytes(left), to_bytes(right)) for left, right in merge_pairs],
        "added": {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        },
    }


def _token_to_bytes(spelling: dict[int, int], token: str) -> bytes:
    return token.translate(spelling).encode("latin-1")


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: text ``t`` has ``distinct[order[bounds[t] : bounds[t + 1]]]``."""

    distinct: pa.BinaryArray
    order: np.ndarray
    bounds: np.ndarray


class PreTokenizer:
    """Vectorized pre-tokenizer that splits texts without a per-character loop.

    Each chunk of text defines a map from the transducer's entry state to its exit state. There are
    few such maps, so they are indexed and composed via a lookup table. A parallel prefix scan
    composes progressively longer chunks and then propagates their entry states, in O(log n) array
    operations.
    """

    def __init__(self, added: list[bytes]):
        longest_first = sorted(
            (token.decode() for token in added), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._kinds = CodePointTable(_classify_char, np.uint8)
        transitions = np.zeros((2 * _AFRESH, len(SplitterState), 2), np.uint8)
        for char_class in CharClass:
            transitions[char_class] = [
                _transition(state, char_class) for state in SplitterState
            ]
            transitions[char_class + _AFRESH] = [
                _restart_transition(state, char_class) for state in SplitterState
            ]
        map_ids = _transition_closure(
            [tuple(targets) for targets in transitions[..., 0].tolist()]
        )
        self._map_of = np.array(
            [map_ids[tuple(row)] for row in transitions[..., 0].tolist()], np.uint8
        )
        self._compose = _PairTable(
            [
                [map_ids[_compose_state_maps(first, second)] for second in map_ids]
                for first in map_ids
            ]
        )
        self._apply = _PairTable(list(map_ids))
        self._cuts = _PairTable(transitions[..., 1])

    def split(self, texts: pa.Array) -> PreTokens:
        strings = texts.to_pylist()
        joined_text = "".join([*strings, " "])
        symbols = self._symbols(strings, joined_text)
        split_flags = self._cuts(
            symbols, self._entry_states(self._map_of.take(symbols))
        )
        is_start_char = (split_flags & _CUT_HERE).view(bool)
        is_start_char[:-1] |= split_flags[1:] >= _CUT_ONE_BACK

        data = joined_text.encode()
        is_start_byte = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
        is_start_byte[is_start_byte.copy()] = is_start_char
        offsets = np.flatnonzero(is_start_byte)
        dict_array = binary_array(offsets, data).dictionary_encode()
        bounds = np.searchsorted(offsets, lengths_to_offsets(pc.binary_length(texts)))
        return PreTokens(dict_array.dictionary, dict_array.indices.to_numpy(), bounds)

    def _symbols(self, strings: list[str], joined_text: str) -> np.ndarray:
        """Classify each character, treating an added token as a standalone run of letters."""
        symbols = self._kinds(joined_text)
        starts = lengths_to_offsets([len(string) for string in strings])
        restart_positions = starts.tolist()
        for start, string in zip(starts, strings):
            for match in self._added.finditer(string):
                symbols[start + match.start() : start + match.end()] = CharClass.LETTER
                restart_positions += [start + match.start(), start + match.end()]
        symbols[restart_positions] |= _AFRESH
        return symbols

    def _entry_states(self, map_ids: np.ndarray) -> np.ndarray:
        """Compute each chunk's entry state with a prefix scan over the chunks' state maps."""
        states = np.zeros(len(map_ids), np.uint8)
        if len(map_ids) > 1:
            num_pairs = len(map_ids) // 2
            composed_ids = map_ids[0::2].copy()
            composed_ids[:num_pairs] = self._compose(
                composed_ids[:num_pairs], map_ids[1::2]
            )
            states[0::2] = self._entry_states(composed_ids)
            states[1::2] = self._apply(
                map_ids[0::2][:num_pairs], states[0::2][:num_pairs]
            )
        return states


def binary_array(offsets: np.ndarray, data) -> pa.BinaryArray:
    """Build a zero-copy array of the slices of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class _PairTable:
    """A small 2D byte table with vectorized (row, column) lookups."""

    def __init__(self, rows):
        self._cells = np.array(rows, np.uint8)

    def __call__(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return self._cells.take(rows.astype(np.uint16) * self._cells.shape[1] + columns)


def _classify_char(character: str) -> CharClass:
    """Classify a character by probing ``tokenizers``, since its Unicode version may differ."""
    if character in _CHAR_CLASS_OVERRIDES:
        return _CHAR_CLASS_OVERRIDES[character]
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    for sample, char_class in (
        ("a", CharClass.LETTER),
        ("1", CharClass.DIGIT),
        ("!", CharClass.SIGN),
    ):
        if len(pre_tokenize(sample + character)) == 1:
            return char_class
    return CharClass.BLANK


def _transition(
    state: SplitterState, char_class: CharClass
) -> tuple[SplitterState, int]:
    """Return the next state and the split flags emitted after consuming one character."""
    if (state, char_class) in (
        (SplitterState.QUOTE, CharClass.STMD),
        (SplitterState.QUOTE_RV, CharClass.E),
        (SplitterState.QUOTE_L, CharClass.L),
    ):
        return SplitterState.NOTHING, 0
    if state == SplitterState.QUOTE and char_class in (CharClass.RV, CharClass.L):
        return (
            SplitterState.QUOTE_RV
            if char_class == CharClass.RV
            else SplitterState.QUOTE_L
        ), 0
    if char_class in (CharClass.SPACE, CharClass.BLANK):
        if state in (
            SplitterState.SPACE,
            SplitterState.BLANK,
            SplitterState.SPACES,
            SplitterState.BLANKS,
        ):
            return (
                SplitterState.SPACES
                if char_class == CharClass.SPACE
                else SplitterState.BLANKS
            ), 0
        run_state = (
            SplitterState.SPACE
            if char_class == CharClass.SPACE
            else SplitterState.BLANK
        )
    elif char_class >= CharClass.LETTER:
        run_state = SplitterState.LETTERS
    else:
        run_state = (
            SplitterState.DIGITS
            if char_class == CharClass.DIGIT
            else SplitterState.SIGNS
        )
    # The last character of an incomplete contraction or a multi-character whitespace run starts
    # the next pre-token.
    backtrack_states = {
        SplitterState.QUOTE_RV: SplitterState.LETTERS,
        SplitterState.QUOTE_L: SplitterState.LETTERS,
        SplitterState.SPACES: SplitterState.SPACE,
        SplitterState.BLANKS: SplitterState.BLANK,
    }
    if state in backtrack_states:
        next_state, split_flags = _transition(backtrack_states[state], char_class)
        return next_state, split_flags | _CUT_ONE_BACK
    if state in (run_state, SplitterState.SPACE) or (state, run_state) == (
        SplitterState.QUOTE,
        SplitterState.SIGNS,
    ):
        return run_state, 0
    return (
        SplitterState.QUOTE if char_class == CharClass.QUOTE else run_state
    ), _CUT_HERE


def _restart_transition(
    state: SplitterState, char_class: CharClass
) -> tuple[SplitterState, int]:
    next_state, split_flags = _transition(SplitterState.NOTHING, char_class)
    return next_state, split_flags | (
        _CUT_ONE_BACK if state in (SplitterState.QUOTE_RV, SplitterState.QUOTE_L) else 0
    )


def _transition_closure(transitions: list[tuple]) -> dict[tuple, int]:
    """Assign an id to every state map reachable by composing ``transitions``."""
    state_maps = list(dict.fromkeys(transitions))
    for current in state_maps:
        state_maps.extend(
            {_compose_state_maps(current, step) for step in transitions}.difference(
                state_maps
            )
        )
    return {state_map: map_id for map_id, state_map in enumerate(state_maps)}


def _compose_state_maps(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)
