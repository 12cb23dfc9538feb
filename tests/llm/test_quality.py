import re
from collections import Counter

import pytest

from shelftally.llm import queries
from shelftally.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_numbered_documents_df,
    generate_prose,
    read_sample_rows,
)
from tests.support.plans import get_executed_plan
from tests.support.tables import assert_rows_equal, collect_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_metrics(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_metrics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d a b c",
        "a b a b a",
        "ab c d a bc d",
        generate_prose(1, 30_000),
    ]
    expected = [(doc_id, *expected_metrics(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(
        assess_quality(make_numbered_documents_df(spark, texts)).select(BASE_COLUMNS),
        expected,
    )


def test_sample_results_match_reference_metrics_and_labels(
    spark, small_data, sample_texts
):
    result_df = queries.quality_rules(spark, small_data)
    assert result_df.columns[:8] == [*BASE_COLUMNS, "base_failed", "kept"]
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert {doc_id: row[1:6] for doc_id, row in rows_by_id.items()} == {
        doc_id: expected_metrics(text) for doc_id, text in sample_texts.items()
    }
    for row in rows_by_id.values():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = read_sample_rows(small_data, "labels", "doc_id", "quality")
    label_matches = [
        rows_by_id[doc_id].kept == bool(label)
        for doc_id, label in labels
        if not rows_by_id[doc_id].base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_each_defect_fails_only_its_corresponding_rule(spark):
    words = generate_prose(2, 120).split()
    lines = [" ".join(words[start : start + 6]) for start in range(0, 120, 6)]
    # Synthetic low-quality texts, each built to violate one rule.
    failing_text_by_rule = {
        "too_short": generate_prose(2, 49),
        "repeated_phrases": " ".join(words * 2),
        "word_length": " ".join(word * 3 if len(word) > 5 else word for word in words),
        "symbols": " ".join(word + "#" * (len(word) > 5) for word in words),
        "capitals": " ".join(words).upper(),
        "stop_words": " ".join(word for word in words if len(word) > 5),
        "repeated_lines": "\nMenu\nHome\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    result = collect_sorted_by_id(
        assess_quality(
            make_numbered_documents_df(
                spark, [generate_prose(2, 50), *failing_text_by_rule.values()]
            )
        )
    )
    assert [row.failed_rules for row in result] == [
        [],
        *([name] for name in failing_text_by_rule),
    ]
    assert [row.kept for row in result] == [True] + [False] * len(failing_text_by_rule)


def test_custom_rule_threshold_is_inclusive(spark):
    rules = [QualityRule("tenth", "n_symbols", "n_words", most=0.1)]
    docs_df = make_numbered_documents_df(
        spark, ["# " + "a " * 9, "# " + "a " * 8, None]
    )
    assert sorted(collect_rows(filter_by_quality(docs_df, rules).select("doc_id"))) == [
        (0,),
        (2,),
    ]
    with pytest.raises(ValueError, match="n_emoji"):
        assess_quality(docs_df, [QualityRule("emoji", "n_emoji", most=0)])


def test_plan_prunes_columns_and_has_no_python_udf_or_shuffle(spark, small_data):
    plan = get_executed_plan(queries.quality_rules(spark, small_data))
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
