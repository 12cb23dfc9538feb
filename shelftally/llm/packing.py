"""Sequence packing: concatenate all documents and split the tokens into fixed-length sequences."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftally.llm.blocks import lengths_to_offsets, iter_text_blocks
from shelftally.llm.byte_bpe import PreTokenizer, binary_array, read_vocabulary
from shelftally.llm.corpus import WorkerSingleton, let, map_batches, select_id_and_text
from shelftally.operators.joins import join_summary
from shelftally.storage.scratch import materialize

SEQUENCE_TOKENS = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKENIZED_SCHEMA = (
    "doc_id bigint, part int, tokens_before bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token stream into sequences.

    Returns one boundary record per document segment in a sequence: ``doc_id``, the segment's
    ``start`` and ``length`` within the document's ``doc_tokens``, its ``sequence_id`` and ``offset``
    in that sequence, and its ``ids`` as little-endian 32-bit integers. Only the last sequence may
    be short. Token ids match those of the ``tokenizers`` library for a byte-level BPE file.

    Documents are packed in input partition order. The first pass materializes their token ids and
    offsets within each partition, keeping the order stable across retries. The second adds the
    prefix sum of the partition totals. Null or empty text produces only ``end_id``. Every row is
    packed, including duplicates and rows with a null id.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence must hold a token")
    encoder = WorkerSingleton(
        docs.sparkSession, Encoder, read_vocabulary(tokenizer_path)
    )
    tokenize = partial(_tokenize_partition, encoder, end_id)
    tokenized_df = materialize(
        map_batches(select_id_and_text(docs), tokenize, _TOKENIZED_SCHEMA)
    )
    partition_totals_df = tokenized_df.groupBy("part").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    # This unpartitioned window only processes one row per first-pass task.
    partition_offset = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    partition_offsets_df = partition_totals_df.select(
        "part", partition_offset.alias("part_start")
    )
    with_offsets_df = join_summary(
        tokenized_df, partition_offsets_df, ["part"], "inner"
    )
    return with_offsets_df.selectExpr("doc_id", f"inline({_pieces(sequence_tokens)})")


def assemble_sequences(
    segments_df: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Build training rows from the output of ``pack_documents``.

    Returns ``sequence_id``, padded ``ids`` and ``boundaries``.
    """
    record = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(record)).alias("all")
    )
    ids = F.aggregate(
        "all.ids", F.lit(b""), lambda acc, segment_ids: F.concat(acc, segment_ids)
    )
    padding = F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    return sequences_df.select(
        "sequence_id",
        F.rpad(ids, _TOKEN_ID_DTYPE.itemsize * sequence_tokens, padding).alias("ids"),
        F.transform("all", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _pieces(sequence_tokens: int) -> str:
    """Build SQL that splits a document into one segment per sequence it overlaps."""
    bytes_per_id = _TOKEN_ID_DTYPE.itemsize
    segment_sql = let(
        {
            "low": f"greatest(number * {sequence_tokens} - origin, 0)",
            "high": f"least((number + 1) * {sequence_tokens} - origin, doc_tokens)",
        },
        f"""struct(
            low AS start, high - low AS length, doc_tokens AS doc_tokens, number AS sequence_id,
            origin + low - number * {sequence_tokens} AS offset,
            substring(all_ids, int({bytes_per_id} * low + 1), int({bytes_per_id} * (high - low))) AS ids)""",
    )
    sequence_ids_sql = f"sequence(origin div {sequence_tokens}, (origin + doc_tokens - 1) div {sequence_tokens})"
    bindings = {"origin": "part_start + tokens_before", "all_ids": "ids"}
    return let(bindings, f"transform({sequence_ids_sql}, number -> {segment_sql})")


def _tokenize_partition(
    encoder: WorkerSingleton[Encoder], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    total_tokens = 0
    for block in iter_text_blocks(batches):
        ids = encoder.get().encode(block["text"], end_id)
        offsets = (
            total_tokens
            + lengths_to_offsets(pc.binary_length(ids)) // _TOKEN_ID_DTYPE.itemsize
        )
        total_tokens = offsets[-1]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "part": np.full(len(block), partition_id, np.int32),
                "tokens_before": offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": ids,
            }
        )


class Encoder:
    """Encodes a block of texts as token ids, applying BPE merges once per distinct pre-token.

    Merges use ``tiktoken``, which is several times faster than ``tokenizers``. It ranks a merge by
    its resulting token, which is equivalent for a trained vocabulary with one rule per token.
    """

    def __init__(self, vocabulary: dict):
        merged_tokens = [left + right for left, right in vocabulary["merges"]]
        tokens = [bytes([byte]) for byte in range(256)] + merged_tokens
        ranks = {token: rank for rank, token in enumerate(tokens)}
        # Merges never cross a byte that no rule uses, so it can delimit pre-tokens in a single call.
        unused_bytes = set(range(128)).difference(b"".join(merged_tokens))
        if len(ranks) < len(tokens) or not unused_bytes:
            raise ValueError(
                "expected one rule for each token, and an ASCII byte in no rule"
            )
        self._fence = bytes([min(unused_bytes)])
        delimiter_pattern = rf"\x{self._fence.hex()}"
        self._merger = tiktoken.Encoding(
            "pieces",
            pat_str=f"[^{delimiter_pattern}]+|{delimiter_pattern}",
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._ids = np.array(
            [vocabulary["ids"][token] for token in tokens], _TOKEN_ID_DTYPE
        )
        self._sizes = np.array([len(token) for token in tokens])
        self._added = vocabulary["added"]
        self._splitter = PreTokenizer(list(self._added))

    def encode(self, texts: pa.Array, end_id: int) -> pa.BinaryArray:
        """Return each text's token ids followed by ``end_id``, serialized as bytes."""
        pretokens = self._splitter.split(texts)
        special_ids = np.array([end_id, *self._added.values()], _TOKEN_ID_DTYPE)
        encodings = pa.concat_arrays(
            [
                self._merge(pretokens.distinct),
                pa.array([token_id.tobytes() for token_id in special_ids]),
            ]
        )
        end_token_index = len(pretokens.distinct)
        added_indices = pc.index_in(
            pretokens.distinct, pa.array(list(self._added), pa.binary())
        )
        encoding_indices = pc.coalesce(
            pc.add(added_indices, end_token_index + 1), np.arange(end_token_index)
        ).to_numpy()
        encoded = encodings.take(
            np.insert(
                encoding_indices[pretokens.order], pretokens.bounds[1:], end_token_index
            )
        )
        _, offsets, data = encoded.buffers()
        bounds = pretokens.bounds + np.arange(len(pretokens.bounds))
        return binary_array(np.frombuffer(offsets, np.int32)[bounds], data)

    def _merge(self, pretokens: pa.BinaryArray) -> pa.BinaryArray:
        delimited_text = self._fence.join([*pretokens.to_numpy(False), b""]).decode()
        ranks = self._merger.encode_to_numpy(delimited_text, disallowed_special=())
        pretoken_ends = np.cumsum(pc.binary_length(pretokens).to_numpy() + 1)
        delimiter_positions = np.searchsorted(
            np.cumsum(self._sizes[ranks]), pretoken_ends
        )
        offsets = np.append(
            0, delimiter_positions - np.arange(len(delimiter_positions))
        )
        return binary_array(
            offsets * _TOKEN_ID_DTYPE.itemsize,
            self._ids[np.delete(ranks, delimiter_positions)],
        )
