"""Skew-aware joins, join prefilters and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftally.operators.sizing import (
    get_broadcast_threshold,
    estimate_input_bytes,
    is_small,
    get_shuffle_partitions,
)
from shelftally.operators.skew import HotKeys
from shelftally.storage.scratch import materialize_if_large

# A Bloom filter costs a scan of the incoming batch; use one if the table is this many times larger.
_BLOOM_MIN_SIZE_RATIO = 4
_BLOOM_BITS_PER_KEY = 4
_BLOOM_ROW_BYTES = 16


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    salt_by: Sequence[str] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup, on, how)``, handling skewed join keys in ``df``.

    The lookup is broadcast if its inputs are within the broadcast threshold. Otherwise, hot keys
    are salted across partitions and their lookup rows are replicated for each salt value. Other
    keys are joined as usual.

    ``salt_by`` lists the columns that distinguish rows with the same key, by default all columns.
    The salt is their hash, so partitioning is deterministic across task retries. Pass ``hot`` to
    detect hot keys on a DataFrame that is cheaper to compute than ``df``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the unmatched lookup rows")
    on = list(on)
    if is_small(lookup):
        return df.join(F.broadcast(lookup), on, how)
    if hot is None:
        hot = HotKeys(df, on)
    if not hot:
        return df.join(lookup, on, how)
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(*(salt_by or df.columns)), hot.pieces)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot.pieces - 1))
    )
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


class CoPartitioner:
    """Co-partition DataFrames so joins on ``group`` and on a ``key`` within it share one shuffle.

    Spark normally reshuffles for each set of join keys. DataFrames partitioned here gain a
    ``PARTITION`` column, and joins that include it need no further shuffle. Hot groups are salted
    by key across several partitions. See ``HotKeys`` for the meaning of ``key_counts``.
    """

    PARTITION = "_partition"

    def __init__(
        self,
        df: DataFrame,
        group: Sequence[str],
        key: Sequence[str],
        key_counts: DataFrame | None = None,
    ):
        self._count = get_shuffle_partitions(df.sparkSession)
        self._pieces = F.least(
            HotKeys(df, group, key_counts).pieces, F.lit(self._count)
        )
        self._first = F.pmod(F.expr(_typed_hash(df, group)), F.lit(self._count))
        self._piece = F.pmod(F.expr(_typed_hash(df, key)), self._pieces)

    def by_key(self, df: DataFrame) -> DataFrame:
        """Assign each row to the partition for its key."""
        return self._deal(df, self._piece)

    def by_group(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every partition of its group."""
        return self._deal(df, F.explode(F.sequence(F.lit(0), self._pieces - 1)))

    def _deal(self, df: DataFrame, salt: Column) -> DataFrame:
        partition_id = ((self._first + F.col(self.PARTITION)) % self._count).cast("int")
        assigned = df.withColumn(self.PARTITION, salt).withColumn(
            self.PARTITION, partition_id
        )
        return assigned.repartitionById(self._count, self.PARTITION)


def _typed_hash(df: DataFrame, on: Sequence[str]) -> str:
    """Build SQL that hashes ``on`` cast to the types in ``df``, so hashes match across inputs."""
    casts = (
        f"try_cast({name} AS {df.schema[name].dataType.simpleString()})" for name in on
    )
    return f"xxhash64({', '.join(casts)})"


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large ``df`` to an aggregate expected to be small, such as one row per site.

    The size of an aggregate over a large input is unknown until it runs. Materializing it first
    shows whether it can be broadcast, which avoids shuffling ``df`` on a low-cardinality key.
    """
    return join_skewed(df, materialize_if_large(summary), on, how)


def prefilter_by_keys(
    table: DataFrame, incoming: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``table`` rows whose ``on`` columns match a row in ``incoming``.

    Filtering a much larger table during the scan reduces the shuffle in a downstream join or
    aggregation. Uses a broadcast semi join if ``incoming`` is small, or else a Bloom filter if the
    size ratio justifies it. In all other cases the table is returned unfiltered.
    """
    if is_small(table):
        return table
    if is_small(incoming):
        keys = F.broadcast(incoming.select(*on).distinct())
        return table.join(keys, list(on), "left_semi").select(table.columns)
    if estimate_input_bytes(table) >= _BLOOM_MIN_SIZE_RATIO * estimate_input_bytes(
        incoming
    ):
        return apply_bloom_filter(table, incoming, on)
    return table


def apply_bloom_filter(
    table: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``table`` with a Bloom filter built from the ``on`` columns of ``keys``.

    False positives are possible, and small tables are returned unfiltered. Each key sets a few
    bits in one of a fixed number of 64-bit words, which bounds the broadcast size.
    """
    n_words = get_broadcast_threshold(table.sparkSession) // _BLOOM_ROW_BYTES
    if n_words <= 0 or is_small(table):
        return table
    key_hash = _typed_hash(table, on)
    word_index = (
        f"shiftrightunsigned({key_hash}, {6 * _BLOOM_BITS_PER_KEY}) % {n_words}"
    )
    bit_positions = (
        f"int(shiftright({key_hash}, {6 * n}) & 63)" for n in range(_BLOOM_BITS_PER_KEY)
    )
    mask = " | ".join(f"shiftleft(1L, {pos})" for pos in bit_positions)
    bloom = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    has_all_bits = F.expr(f"{word_index} = _word AND ({mask}) & ~_bits = 0")
    return table.join(F.broadcast(bloom), has_all_bits, "left_semi")


def drop_existing_keys(
    incoming: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows whose ``on`` columns have no match in ``table``."""
    new_rows = incoming.join(
        prefilter_by_keys(table, incoming, on), list(on), "left_anti"
    )
    return new_rows.select(incoming.columns)


def join_as_of(
    df: DataFrame,
    series: DataFrame,
    on: Sequence[str],
    date_col: str,
    series_date_col: str,
) -> DataFrame:
    """Join each row to the latest ``series`` entry for its key dated on or before ``date_col``.

    Both sides are unioned and forward-filled in date order, so each row matches at most one entry.
    All rows for a key are processed in one task, so aggregate both sides to daily grain first.
    """
    value_cols = [name for name in series.columns if name not in on]
    entries = series.select(
        *on,
        F.col(series_date_col).alias(date_col),
        F.struct(*value_cols).alias("_entry"),
    )
    fill_window = (
        Window.partitionBy(*on)
        .orderBy(date_col, F.isnull("_entry"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(entries, allowMissingColumns=True)
        .withColumn("_latest", F.last("_entry", ignorenulls=True).over(fill_window))
        .filter("_entry IS NULL")
        .select(*df.columns, "_latest.*")
    )
