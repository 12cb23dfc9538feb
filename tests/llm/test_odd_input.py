"""Edge-case tests for every operator and pipeline stage.

Covers nulls, duplicates, long texts, column name conflicts and empty input.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from shelftally.llm.contamination import find_contamination
from shelftally.llm.language import fit_text_model, identify_languages
from shelftally.llm.licenses import scan_licenses
from shelftally.llm.packing import pack_documents
from shelftally.llm.quality import assess_quality
from shelftally.llm.repeated_spans import remove_repeated_spans
from shelftally.llm.secret_scan import scan_secrets
from shelftally.llm.simhash import find_near_duplicates
from shelftally.llm.token_counts import count_tokens
from shelftally.llm.toxicity import learn_lexicon, score_toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose
from tests.support.tables import assert_rows_equal, create_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ROWS = [
    *((doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(20, generate_prose(1, 80), "en", "web", 1)] * 3,
    (20, generate_prose(2, 80), "de", "web", 2),
    (None, generate_prose(3, 80), "en", "", 3),
    (None, None, None, None, None),
    (-(2**63), generate_prose(4, 200_000), "en", "web", 4),
]
# Column and variable names that the operators use internally.
CONFLICTING_COLUMNS = """
    key text_hash fingerprint leader leads count copies root first bucket marks spans cuts start
    stop words lines body measured failed kept n_words n_hit contaminated item_ids found gaps
    scores value path before after features part ids offset length origin score toxic host votes
    high low i _salt
""".split()

# Each operator returns one output row per input row.
OPERATORS = {
    "licenses": lambda df, forest: scan_licenses(df),
    "secrets": lambda df, forest: scan_secrets(df, forest, path="source"),
    "repeated_spans": lambda df, forest: remove_repeated_spans(df),
    "contamination": lambda df, forest: find_contamination(
        df, df.filter("doc_id >= 0").withColumn("item_id", df.n_chars)
    ),
    "toxicity": lambda df, forest: score_toxicity(
        df, learn_lexicon(df, df.withColumn("toxic", df.n_chars % 2))
    ),
    "simhash": lambda df, forest: find_near_duplicates(df),
    "quality": lambda df, forest: assess_quality(df),
    "first_pieces": lambda df, forest: pack_documents(df, end_id=1).filter("start = 0"),
    "token_counts": lambda df, forest: count_tokens(df),
    "language": lambda df, forest: identify_languages(
        df.withColumns({"page_id": df.doc_id, "url": df.text, "html": df.text}),
        fit_text_model(df),
    ),
}
STAGE_NAMES = [name for name, _ in STAGES]
STEPS = [*OPERATORS, *STAGE_NAMES]


@pytest.fixture(scope="module")
def outcome(spark, forest, small_data):
    """Return a function that looks up output rows by step name and input name.

    Query planning dominates the runtime, so the combinations run concurrently.
    """
    edge_case_df = create_dataframe(spark, DOCUMENTS_SCHEMA, ROWS)
    conflicting_df = edge_case_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
    )
    inputs = {
        "odd": edge_case_df,
        "clashing": conflicting_df,
        "empty": create_dataframe(spark, DOCUMENTS_SCHEMA, []),
    }
    steps = {
        name: partial(operator, forest=forest) for name, operator in OPERATORS.items()
    }
    steps |= {name: partial(stage, spark, sf_dir=small_data) for name, stage in STAGES}

    def run_step(name: str, input_name: str) -> list:
        return steps[name](inputs[input_name]).collect()

    with ThreadPoolExecutor(6) as pool:
        futures = {
            (name, input_name): pool.submit(run_step, name, input_name)
            for name in steps
            for input_name in inputs
        }
    return lambda name, input_name: futures[name, input_name].result()


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_one_row_per_input_row(outcome, name):
    assert_rows_equal(
        [row[:1] for row in outcome(name, "odd")], [row[:1] for row in ROWS]
    )


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_empty_output(outcome, name):
    assert outcome(name, "empty") == []


@pytest.mark.parametrize("name", STEPS)
def test_conflicting_column_names_do_not_affect_results(outcome, name):
    expected = outcome(name, "odd")
    actual = [row[: len(expected[0])] for row in outcome(name, "clashing")]
    assert sorted(map(repr, actual)) == sorted(repr(tuple(row)) for row in expected)


@pytest.mark.parametrize("name", STAGE_NAMES[:-1])
def test_stages_preserve_input_columns(outcome, name):
    assert {row[5:] for row in outcome(name, "clashing")} == {
        ("own",) * len(CONFLICTING_COLUMNS)
    }


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [20, 20, 20, 20, None, -(2**63)]),
        (
            "simhash_near_dedup",
            [0, *range(3, len(EDGE_CASE_TEXTS)), 20, 20, None, -(2**63)],
        ),
        ("benchmark_decontamination", [row[0] for row in ROWS]),
        ("secret_scans", [row[0] for row in ROWS]),
    ],
)
def test_stages_retain_expected_rows(outcome, name, ids):
    assert_rows_equal([row[:1] for row in outcome(name, "odd")], zip(ids))
