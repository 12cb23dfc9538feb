"""Test token counts and packed sequences against the ``tokenizers`` library."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftally.llm import queries
from shelftally.llm.byte_bpe import default_tokenizer_path, read_vocabulary
from shelftally.llm.packing import Encoder, assemble_sequences, pack_documents
from shelftally.llm.token_counts import TokenCounter, count_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    generate_prose,
)
from tests.support.tables import assert_rows_equal

FRAGMENTS = [
    *" \n\t'stmdrvel1!.é中😀\u00a0\u0085\x00\x1f",
    "  ",
    "the",
    "ing",
    "aa",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(read_vocabulary(None), max_transitions=500)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(read_vocabulary(None))


def encode_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@given(texts=TEXTS)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_tokenization_matches_reference_for_arbitrary_texts(
    tokenizer, counter, encoder, texts
):
    expected = [encode_token_ids(tokenizer, text) for text in texts]
    assert counter.count(pa.array(texts)).tolist() == list(map(len, expected))
    encoded = encoder.encode(pa.array(texts), end_id=1).to_pylist()
    assert list(map(unpacked, encoded)) == [[*ids, 1] for ids in expected]


def test_counts_tokens_in_edge_case_and_long_texts(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 100_000),
        "ab" * 50_000,
        " " * 30_000 + "x",
        "-" * 9_999,
    ]
    sizes = (
        (len((text or "").encode()), len(encode_token_ids(tokenizer, text)))
        for text in texts
    )
    expected = [(doc_id, *size) for doc_id, size in enumerate(sizes)]
    assert_rows_equal(count_tokens(make_numbered_documents_df(spark, texts)), expected)


def test_sample_token_counts_match_reference(
    spark, small_data, sample_texts, tokenizer
):
    sizes = (
        (doc_id, len(text.encode()), len(encode_token_ids(tokenizer, text)))
        for doc_id, text in sample_texts.items()
    )
    assert_rows_equal(
        queries.token_counts(spark, small_data),
        [(*row, row[2] > 1024) for row in sizes],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(
            default_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k")
        )


def test_packs_sample_into_sequences_without_gaps(
    spark, small_data, sample_texts, tokenizer
):
    token_ids_by_doc = {
        doc_id: [*encode_token_ids(tokenizer, text), 1]
        for doc_id, text in sample_texts.items()
    }
    doc_offsets = dict.fromkeys(token_ids_by_doc, 0)
    global_offset = 0
    segments_df = queries.packed_sequences(spark, small_data)
    for segment in segments_df.sort("sequence_id", "offset").collect():
        token_ids = token_ids_by_doc[segment.doc_id]
        assert (segment.sequence_id, segment.offset) == divmod(global_offset, 2048)
        assert 0 < segment.length <= 2048 - segment.offset
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == crc32(
            np.array(token_ids[segment.start :][: segment.length], "<u4")
        )
        doc_offsets[segment.doc_id] += segment.length
        global_offset += segment.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_assembled_sequences_decode_to_original_documents(spark, tokenizer, at_scale):
    end_id, pad_id = 60_000, 60_001
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (50, "twice"), (50, "twice")]
    segments_df = pack_documents(
        make_documents_df(spark, rows).repartition(20), end_id, sequence_tokens=16
    )
    sequences = (
        assemble_sequences(segments_df, pad_id, sequence_tokens=16)
        .sort("sequence_id")
        .collect()
    )
    assert {len(sequence.ids) for sequence in sequences} == {16 * 4}

    token_stream = np.concatenate([unpacked(sequence.ids) for sequence in sequences])
    *encoded_docs, padding = np.split(
        token_stream, np.flatnonzero(token_stream == end_id) + 1
    )
    texts = [
        tokenizer.decode(ids[:-1].tolist(), skip_special_tokens=False)
        for ids in encoded_docs
    ]
    doc_ids = [
        b.doc_id for sequence in sequences for b in sequence.boundaries if b.start == 0
    ]
    assert_rows_equal(
        zip(doc_ids, texts, strict=True),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert len(padding) < 16 and set(padding) <= {pad_id}
