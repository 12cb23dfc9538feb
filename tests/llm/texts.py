"""Synthetic test texts: generated prose and corpus edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import create_dataframe

_SYLLABLES = "ba ce di fo gu han jel kir lom nup ra se ti vo wu".split()
_FUNCTION_WORDS = "the and of to in is with".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two THREE",
    "\n\nline\nline\n \n \nline\r\nline\r\n",
    "a " * 200,
    "ÉCOLE école İstanbul Straße ǅ \u00a0no\u2003break\u0085 \u2028 中文 😀😀 e\u0301",
    "nul\x00inside \x1c\x1f \x7f #*$%&|<> 'quoted' \\back\\slash",
    "I'll say it's 12,5 they're we've I'd 'r 'l ''s <|endoftext|> x<|endoftext|><|endoftext",
    "x" * 5000,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate pseudo-random text in ten-word sentences, distinct for each seed."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if n % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for n in range(num_words)
    ]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, "doc_id bigint, text string", rows)


def make_numbered_documents_df(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
