"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftally.llm.blocks import BLOCK_BYTES, iter_text_blocks

Built = TypeVar("Built")

# Normalized document text: null becomes an empty string and invalid UTF-8 is replaced.
TEXT_SQL = "make_valid_utf8(coalesce(cast(text AS string), ''))"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def document_key(docs: DataFrame) -> Column:
    """Build a join key from the id and a text hash to distinguish null or duplicate ids.

    The struct is never null, and joining on it treats null ids as equal.
    """
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(docs["text"].cast("string")).alias("text_hash"),
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the normalized, non-null ``text``."""
    return docs.selectExpr("cast(doc_id AS bigint) AS doc_id", f"{TEXT_SQL} AS text")


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select ``document_key`` as ``key`` and the normalized, non-null ``text``."""
    return docs.select(document_key(docs).alias("key"), F.expr(TEXT_SQL).alias("text"))


def filter_by_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the documents whose key is in ``keys_df``."""
    return docs.join(keys_df, document_key(docs) == keys_df["key"], how)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Call ``df.mapInArrow``, first setting the session's Arrow batch size limit if it is unset.

    Spark's default suits narrow rows. With documents, the multiple off-heap copies of each batch
    would use hundreds of megabytes per task.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns in ``schema``, computed by ``func`` for each block."""
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            result = block.drop_columns("text")
            for field, values in zip(arrow_schema, func(block["text"]), strict=True):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return map_batches(
        df, process_batches, StructType([*df.drop("text").schema, *added_schema])
    )


def let(bindings: Mapping[str, str], body: str) -> str:
    """Build SQL for ``body`` with each name bound to an expression that is evaluated once.

    Spark would otherwise re-evaluate an expression used in a lambda for every array element. Later
    bindings may reference earlier ones.
    """
    for name, value in reversed(list(bindings.items())):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def sql_text(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


class WorkerSingleton(Generic[Built]):
    """Lazily calls ``factory(settings)`` once per Python worker and caches the result across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], settings: object
    ):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"settings": settings})

    def get(self) -> Built:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["settings"])
        return cache["built"]
