"""Exact token counts from a tokenizer compiled into two deterministic transducers.

The first pre-tokenizes text using a parallel prefix scan of chunk state maps (``byte_bpe``). The
second, compiled here from the merge rules, consumes a pre-token's bytes and outputs the number of
tokens emitted on each transition. It resets to its start state after every pre-token, so counts
can be combined with a prefix sum. Token ids are never generated.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelftally.llm.blocks import sum_by_segment
from shelftally.llm.byte_bpe import PreTokenizer, read_vocabulary
from shelftally.llm.corpus import WorkerSingleton, map_texts, select_id_and_text

MAX_TRANSITIONS = 600_000

# Pre-tokens are deduplicated within each block, so larger blocks are more efficient.
_BLOCK_BYTES = 4 << 20


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each row's ``doc_id`` with the UTF-8 ``n_bytes`` and ``n_tokens`` of its full text.

    Counts match the ``tokenizers`` library for a byte-level BPE file, by default the one in
    TOKENIZER_DIR. No special tokens are added, and any in the text count as one token each. Null
    or empty text has no tokens. Null ids and duplicate rows are preserved. Requires no shuffle.
    """
    counter = WorkerSingleton(
        docs.sparkSession, TokenCounter, read_vocabulary(tokenizer_path)
    )
    schema = "n_bytes bigint, n_tokens bigint"
    return map_texts(
        select_id_and_text(docs),
        partial(_count_bytes_and_tokens, counter),
        schema,
        _BLOCK_BYTES,
    )


def _count_bytes_and_tokens(
    counter: WorkerSingleton[TokenCounter], texts: pa.Array
) -> tuple:
    return pc.binary_length(texts), counter.get().count(texts)


class _MergeState(dict):
    """Transducer state holding pending bytes; maps a byte to (next state, emitted token count)."""

    __slots__ = ("pending", "ends")


class TokenCounter:
    """Count tokens using a vocabulary's pre-tokenizer and merge transducer.

    Most merge states are never reached, so transitions are compiled lazily and cached. The cache
    is cleared when it reaches ``max_transitions`` to bound memory usage.
    """

    def __init__(self, vocabulary: dict, max_transitions: int = MAX_TRANSITIONS):
        self._added = vocabulary["added"]
        self._splitter = PreTokenizer(list(self._added))
        self._ranks = {pair: rank for rank, pair in enumerate(vocabulary["merges"])}
        tokens = (left + right for left, right in self._ranks)
        self._unfinished = {
            token[:size] for token in tokens for size in range(1, len(token))
        }
        self._max_transitions = max_transitions
        self._transitions = 0
        self._states: dict[bytes, _MergeState] = {}
        self._start = self._state(b"")

    def count(self, texts: pa.Array) -> np.ndarray:
        pretokens = self._splitter.split(texts)
        counts = np.fromiter(
            map(self._run, pretokens.distinct.to_numpy(False)), np.int64
        )
        return sum_by_segment(counts[pretokens.order], pretokens.bounds)

    def _run(self, pretoken: bytes) -> int:
        if pretoken in self._added:
            return 1
        state, total = self._start, 0
        for byte in pretoken:
            state, emitted = state.get(byte) or self._compile(state, byte)
            total += emitted
        return total + len(state.ends)

    def _compile(self, state: _MergeState, byte: int) -> tuple[_MergeState, int]:
        """Compile a transition that emits the leading tokens no further input can change.

        The remaining bytes stay pending. For any continuation, a token starts either at the end
        of the buffer or at a suffix that is a proper prefix of some token. The bytes before a
        token boundary are tokenized independently of those after it.
        """
        buffer = state.pending + bytes([byte])
        starts = [pos for pos in range(len(buffer)) if buffer[pos:] in self._unfinished]
        stable_ends = ()
        if 0 not in starts:
            stable_ends = commonprefix(
                [self._token_ends(buffer[:end]) for end in (*starts, len(buffer))]
            )
        if self._transitions >= self._max_transitions:
            self._forget()
        self._transitions += 1
        state[byte] = self._state(
            buffer[stable_ends[-1] :] if stable_ends else buffer
        ), len(stable_ends)
        return state[byte]

    def _state(self, pending: bytes) -> _MergeState:
        if pending not in self._states:
            state = _MergeState()
            state.pending, state.ends = pending, self._token_ends(pending)
            self._states[pending] = state
        return self._states[pending]

    def _token_ends(self, data: bytes) -> tuple[int, ...]:
        """Return token end offsets for a short byte string, applying BPE merges in rank order."""
        if data in self._states:
            return self._states[data].ends
        parts = [data[pos : pos + 1] for pos in range(len(data))]
        while True:
            ranks = [self._ranks.get(pair, math.inf) for pair in pairwise(parts)]
            min_rank = min(ranks, default=math.inf)
            if min_rank == math.inf:
                return tuple(accumulate(map(len, parts)))
            pos = ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)

    def _forget(self) -> None:
        for state in self._states.values():
            state.clear()
        self._states, self._transitions = {b"": self._start}, 0
