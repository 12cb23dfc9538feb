import random
import re

import pytest

from shelftally.llm import queries, sql
from shelftally.llm.contamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_numbered_documents_df,
    generate_prose,
)
from tests.support.tables import assert_matches_sql, assert_rows_equal, create_dataframe

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def expected_overlap(text: str | None, items: list[tuple], window_size: int) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(window_size, len(item_words))
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return len(words), matched_positions, sorted(map(str, matched_item_ids - {None}))


def assert_exact_overlap(
    spark, texts: list, items: list[tuple], config: OverlapConfig = OverlapConfig()
) -> None:
    result_df = find_contamination(
        make_numbered_documents_df(spark, texts),
        create_dataframe(spark, ITEMS_SCHEMA, items),
        config,
    )
    for text, row in zip(texts, collect_sorted_by_id(result_df), strict=True):
        matched_positions = {
            position for span in row.spans for position in range(*span)
        }
        assert (row.n_words, matched_positions, row.item_ids) == expected_overlap(
            text, items, config.window
        )
        assert row.n_hit == len(matched_positions)
        assert row.contaminated == (
            0 < len(matched_positions) and row.n_words <= 20 * len(matched_positions)
        )


def test_sample_overlap_matches_reference_sql(spark, small_data):
    result_df = queries.benchmark_overlap(spark, small_data)
    assert_matches_sql(result_df, small_data, sql.BENCHMARK_OVERLAP)
    assert not result_df.filter("contaminated").isEmpty()


def test_finds_shared_ngrams_at_any_offset(spark):
    item_words = generate_prose(1, 40).split()
    excerpts = [
        " ".join(item_words[start : start + size])
        for start in range(27)
        for size in (12, 13, 14)
    ]
    texts = [
        f"{generate_prose(n, n % 7)} {excerpt.upper()}, {generate_prose(n + 99, n % 5)}"
        for n, excerpt in enumerate(excerpts, 2)
    ]
    assert_exact_overlap(spark, texts, [(1, " ".join(item_words))])


def test_handles_short_duplicate_and_edge_case_items(spark, at_scale):
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a a"),
        (10, "two"),
        (10, "two"),
        (11, generate_prose(4, 8)),
    ]
    assert_exact_overlap(
        spark,
        [
            *EDGE_CASE_TEXTS,
            generate_prose(4, 7),
            generate_prose(4, 60),
            "one-two_three",
        ],
        items,
    )


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(window=9, gram=2, filter_bits=6)]
)
def test_handles_hash_ties_with_two_word_vocabulary(spark, overlap):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(70)]
    assert_exact_overlap(spark, texts[10:], list(enumerate(texts[:10])), overlap)


def test_drops_documents_at_five_percent_overlap_threshold(spark):
    item_text = generate_prose(1, 13)
    texts = [
        f"{item_text} {generate_prose(2, 247)}",
        f"{item_text} {generate_prose(2, 248)}",
        None,
    ]
    clean_df = drop_contaminated(
        make_numbered_documents_df(spark, texts),
        create_dataframe(spark, ITEMS_SCHEMA, [(1, item_text)]),
    )
    assert_rows_equal(clean_df, [(1, texts[1]), (2, None)])


def test_reports_all_items_sharing_an_instruction(spark, at_scale):
    instruction = generate_prose(1, 20)
    items = [
        (n, f"{instruction if n % 3 else ''} {generate_prose(n, 15)}")
        for n in range(2, 40)
    ]
    texts = [f"{generate_prose(n, 9)} {instruction}" for n in range(100, 130)]
    assert_exact_overlap(
        spark, [*texts, items[0][1], items[1][1], f"{items[1][1]} {instruction}"], items
    )


def test_shared_instruction_does_not_cause_join_explosion(spark):
    """Joining every document to every item would yield 400 million rows per shared fingerprint."""
    text_expr = f"concat('{generate_prose(1, 30)} ', id) AS text"
    items_df = spark.range(20_000).selectExpr("id AS item_id", text_expr)
    docs_df = spark.range(1, 20_001).selectExpr("id AS doc_id", text_expr)
    clean_df = drop_contaminated(
        docs_df.union(make_numbered_documents_df(spark, [generate_prose(2, 30)])),
        items_df,
    )
    assert_rows_equal(clean_df, [(0, generate_prose(2, 30))])


def test_empty_benchmark_yields_no_matches(spark):
    assert_exact_overlap(spark, [generate_prose(1, 20), None], [])
