import random
import re
from itertools import pairwise

import pytest
from xxhash import xxh3_64_intdigest

from shelftally.llm import queries, repeated_spans
from shelftally.llm.corpus import map_texts
from shelftally.llm.repeated_spans import SpanConfig, remove_repeated_spans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    make_numbered_documents_df,
    generate_prose,
)
from tests.support.tables import assert_rows_equal


def split_sentences(text: str) -> list[list[re.Match]]:
    sentences = [[]]
    for word in re.finditer(r"(\S+)(\s*)", text, re.ASCII):
        sentences[-1].append(word)
        if re.search(r"""[.!?]["')\]]?\Z""", word[1]) or "\n" in word[2]:
            sentences.append([])
    return [
        chunk
        for sentence in sentences
        if sentence
        for chunk in chunk_sentence(sentence)
    ]


def chunk_sentence(sentence: list[re.Match]) -> list[list[re.Match]]:
    if len(sentence) <= 50:
        return [sentence]
    hashes = [xxh3_64_intdigest(word[1].encode()) for word in sentence]
    boundaries = {0, len(sentence)}
    for start in range(len(sentence) - 7):
        min_hash = min(hashes[start : start + 8])
        boundaries.update(i for i in range(start, start + 8) if hashes[i] == min_hash)
    return [sentence[start:stop] for start, stop in pairwise(sorted(boundaries))]


def iter_shortest_spans(sentences: list[list[re.Match]], config: SpanConfig):
    for start in range(len(sentences)):
        span = []
        for count, sentence in enumerate(
            sentences[start : start + config.enough_words], 1
        ):
            span += sentence
            if len(span) >= (
                config.min_words if count >= config.sentences else config.enough_words
            ):
                yield sorted(span, key=re.Match.start)
                break


def extract_spans(text: str, config: SpanConfig) -> list[list[re.Match]]:
    sentences = split_sentences(text)
    bidirectional_spans = [
        *iter_shortest_spans(sentences, config),
        *iter_shortest_spans(sentences[::-1], config),
    ]
    spans_by_position = {
        (span[0].start(), len(span)): span for span in bidirectional_spans
    }
    return [spans_by_position[position] for position in sorted(spans_by_position)]


def build_sliding_windows(text: str) -> list[list[re.Match]]:
    words = list(re.finditer(r"(\S+)(\s*)", text, re.ASCII))
    return [words[start : start + 51] for start in range(len(words) - 50)]


def expected_deduplicated_rows(
    texts: dict[int, str | None], config: SpanConfig = SpanConfig()
) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        removed_offsets = set()
        for span_type, spans in enumerate(
            [extract_spans(text or "", config), build_sliding_windows(text or "")]
        ):
            for span in spans:
                dedup_key = span_type, " ".join(word[1] for word in span)
                if dedup_key in seen:
                    removed_offsets.update(range(span[0].start(), span[-1].end()))
                seen.add(dedup_key)
        remaining_text = text and "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )
        rows.append((doc_id, remaining_text, len(removed_offsets)))
    return rows


def test_sample_dedup_matches_reference(spark, small_data, sample_texts):
    expected = expected_deduplicated_rows(sample_texts)
    assert any(removed for *_, removed in expected)
    assert_rows_equal(
        queries.substring_dedup(spark, small_data).drop("removed"), expected
    )


def test_edge_cases_and_frequent_passage_match_reference(spark, at_scale):
    rng = random.Random(2)
    config = SpanConfig(sentences=2, min_words=3, enough_words=5)
    fragments = [
        "Yes.",
        "Né là!",
        '"Is it so?"',
        "One two three four five six.",
        "a line\n",
        "😀 b.",
    ]
    mixed_texts = [
        " ".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(60)
    ]
    skewed_texts = [
        f"{generate_prose(n, 10)} The same. Old words again." for n in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *mixed_texts, *skewed_texts]
    result = remove_repeated_spans(make_numbered_documents_df(spark, texts), config)
    assert_rows_equal(
        result.drop("removed"),
        expected_deduplicated_rows(dict(enumerate(texts)), config),
    )


def test_empties_duplicate_documents_regardless_of_sentence_length(spark):
    rng = random.Random(3)
    sentence_lengths = [
        (20, 15, 5),
        *([*rng.choices(range(1, 70), k=4), 20, 2] for _ in range(40)),
    ]
    texts = [
        " ".join(
            generate_prose(10 * n + k, size).replace(".", "") + "."
            for k, size in enumerate(sizes)
        )
        for n, sizes in enumerate(sentence_lengths)
    ]
    result = collect_sorted_by_id(
        remove_repeated_spans(make_numbered_documents_df(spark, texts * 2))
    )
    assert [row.text for row in result] == texts + [""] * len(texts)


def test_detects_51_word_repeats_without_sentence_boundaries(spark):
    source_words = generate_prose(1, 51 * 60).replace(".", "").split()
    passages = [
        " ".join(source_words[start : start + 51])
        for start in range(0, len(source_words), 51)
    ]
    doc_parts = [
        (generate_prose(n, 9), passage, generate_prose(n + 99, 9))
        for n, passage in enumerate(passages, 2)
    ]
    texts = [" ".join(source_words), *map(" ".join, doc_parts)]
    source_row, *other_rows = collect_sorted_by_id(
        remove_repeated_spans(make_numbered_documents_df(spark, texts))
    )
    assert source_row.text == texts[0]
    for (prefix, _, suffix), row in zip(doc_parts, other_rows, strict=True):
        assert row.removed and row.text.startswith(prefix) and row.text.endswith(suffix)


@pytest.mark.parametrize("sentence_words", [28, 45, 50, 52])
def test_fully_removes_passages_inserted_mid_sentence(spark, sentence_words):
    rng, source_words = (
        random.Random(4),
        generate_prose(1, 4000).replace(".", "").split(),
    )
    source_words = [
        word + "." * (n % sentence_words == 0) for n, word in enumerate(source_words, 1)
    ]
    passages = [
        source_words[n : n + rng.choice([51, 52, 65, 81])] for n in range(0, 3900, 97)
    ]
    other_texts = [
        f"Né {n} {' '.join(passage)} 😀 {n}." for n, passage in enumerate(passages)
    ]
    source_row, *other_rows = collect_sorted_by_id(
        remove_repeated_spans(
            make_numbered_documents_df(spark, [" ".join(source_words), *other_texts])
        )
    )
    assert not source_row.removed
    assert [row.text for row in other_rows] == [
        f"Né {n} 😀 {n}." for n in range(len(passages))
    ]


def test_keeps_50_word_repeats_that_do_not_form_a_span(spark):
    first, second = (generate_prose(n, 25).replace(".", "") for n in (1, 2))
    texts = [f"{n} {first}. {second} {n}." for n in range(3)]
    result = collect_sorted_by_id(
        remove_repeated_spans(make_numbered_documents_df(spark, texts))
    )
    assert [row.text for row in result] == texts


def test_frequent_overlapping_and_periodic_passages(spark, at_scale):
    rng, source_words = (
        random.Random(5),
        generate_prose(1, 400).replace(".", "").split(),
    )
    source_words = [
        word + "." * (n % 40 == 0) for n, word in enumerate(source_words, 1)
    ]

    def sample_passage() -> str:
        start = rng.randrange(len(source_words))
        return " ".join(
            source_words[start : start + rng.randint(1, 90)] * rng.randint(1, 3)
        )

    mixed_texts = [" ".join(sample_passage() for _ in range(3)) for _ in range(60)]
    skewed_texts = [f"{n} {' '.join(source_words[10:70])} {n}." for n in range(200)]
    texts = ["a b c " * 19, *mixed_texts, *skewed_texts, *mixed_texts[:5]]
    for config in (SpanConfig(), SpanConfig(min_words=500, enough_words=500)):
        result = remove_repeated_spans(make_numbered_documents_df(spark, texts), config)
        assert_rows_equal(
            result.drop("removed"),
            expected_deduplicated_rows(dict(enumerate(texts)), config),
        )


def test_excerpt_count_does_not_grow_with_duplicate_count(spark, at_scale, monkeypatch):
    excerpt_counts = []

    def map_texts_spy(df, *args):
        if "origin" in df.columns:
            excerpt_counts.append(df.count())
        return map_texts(df, *args)

    monkeypatch.setattr(repeated_spans, "map_texts", map_texts_spy)
    for num_copies in (10, 200):
        texts = [generate_prose(1, 120)] * num_copies
        result = remove_repeated_spans(
            make_numbered_documents_df(spark, texts), SpanConfig(1, 500, 500)
        )
        assert [row.text for row in collect_sorted_by_id(result)] == [texts[0]] + [
            ""
        ] * (num_copies - 1)
    assert excerpt_counts[0] == excerpt_counts[1]


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = generate_prose(1, 60)
    prefix = generate_prose(2, 30)
    suffix = generate_prose(3, 30)
    rows = [
        (9, f"{prefix}\n{passage}\n{suffix}"),
        (4, passage),
        (6, passage),
        (4, passage),
    ]
    first, same_id, duplicate, embedded = collect_sorted_by_id(
        remove_repeated_spans(make_documents_df(spark, rows))
    )
    assert (first.text, same_id.text, duplicate.text) == (passage, passage, "")
    assert embedded.text == f"{prefix}\n{suffix}"
    assert embedded.removed == [(len(prefix) + 1, len(prefix) + len(passage) + 2)]
