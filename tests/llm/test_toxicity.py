"""Toxicity scoring tests. All insults, plain or obfuscated, are synthetic test data."""

import math
import random
from zlib import crc32

import pytest

from shelftally.llm import queries
from shelftally.llm.toxicity import (
    DEFAULT_LEXICON,
    Lexicon,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_numbered_documents_df,
    generate_prose,
    read_sample_rows,
)
from tests.support.tables import assert_rows_equal, create_dataframe, collect_rows

LEXICON = Lexicon(
    {"idiot": 40, "loser": 30, "trash": 20, "moron*": 35, "shut up": 25}, bias=-3
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_matches_obfuscated_terms_and_ignores_allowlisted_phrases(spark):
    cases = {
        "You IDIOT!": ["idiot"],
        "1d10t, l0$er": ["idiot", "loser"],
        "іdіоt": ["idiot"],
        "ｉｄｉｏｔ and tr@sh": ["idiot", "trash"],
        "id\u200biot": ["idiot"],
        "moronic; shut\n  up": ["moron*", "shut up"],
        "an idiot-proof trash can": [],
        "trash in the trash can": ["trash"],
        "idiotype closer 1010": [],
    }
    result = collect_sorted_by_id(
        score_toxicity(make_numbered_documents_df(spark, cases), LEXICON)
    )
    assert [row.terms for row in result] == list(cases.values())


def test_scores_match_per_word_reference(spark):
    rng = random.Random(1)
    vocabulary = ["idiot", "loser", "trash", *generate_prose(1, 9).split() * 4]
    word_lists = [rng.choices(vocabulary, k=size) for size in range(0, 400, 9)]
    result = collect_sorted_by_id(
        score_toxicity(
            make_numbered_documents_df(spark, map(" ".join, word_lists)), LEXICON
        )
    )
    for words, row in zip(word_lists, result, strict=True):
        normalized_weight = sum(
            LEXICON.weights.get(word, 0) for word in words
        ) / math.sqrt(len(words) + 50)
        assert row.score == pytest.approx(1 / (1 + math.exp(3 - normalized_weight)))


def test_edge_case_texts_get_bias_only_score(spark):
    scores_df = score_toxicity(
        make_numbered_documents_df(spark, EDGE_CASE_TEXTS), LEXICON
    ).select("score")
    assert_rows_equal(scores_df, [(1 / (1 + math.exp(3)),)] * len(EDGE_CASE_TEXTS))


def test_learned_lexicon_adds_new_term_and_suppresses_default_term(spark):
    texts = [
        generate_prose(n, 60) + (" garbage" if n % 5 else " grobnik")
        for n in range(200)
    ]
    valid_labels = [(n, int(n % 5 == 0)) for n in range(150)]
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, [(None, 1), (1, None), *valid_labels]
    )
    docs_df = make_numbered_documents_df(spark, texts)
    flagged_df = score_toxicity(docs_df, learn_lexicon(docs_df, labels_df)).filter(
        "score >= 0.5"
    )
    assert_rows_equal(flagged_df.select("doc_id"), zip(range(0, 200, 5)))


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_falls_back_to_default_lexicon_without_toxic_examples(spark, labels):
    lexicon = learn_lexicon(
        make_numbered_documents_df(spark, ["text"]),
        create_dataframe(spark, LABELS_SCHEMA, labels),
    )
    assert lexicon == DEFAULT_LEXICON


def test_held_out_recall_and_precision_meet_thresholds(spark, large_data):
    labels = dict(read_sample_rows(large_data, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_data).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) >= 0.85
        and true_pos / (true_pos + false_pos) >= 0.97
    )


def test_held_out_labels_do_not_affect_any_score(spark, small_data, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    flip_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = queries.read_table(spark, small_data, "labels").selectExpr(
        "doc_id", flip_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline_df, flipped_df = (
        queries.toxicity_scores(spark, data_dir)
        for data_dir in (small_data, str(tmp_path))
    )
    assert_rows_equal(
        flipped_df.select("doc_id", "score"),
        collect_rows(baseline_df.select("doc_id", "score")),
    )
