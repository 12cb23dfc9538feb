"""Data skew detection: find hot keys that have too many rows for a single task."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftally.operators.sizing import (
    estimate_input_bytes,
    is_small,
    get_shuffle_partitions,
)

_Key = tuple[str, ...]

# A key is hot if it would fill more than a quarter of an average shuffle partition.
_SHARES_PER_PARTITION = 4
# Sampling about this many bytes (or the minimum fraction, if larger) is enough to detect hot keys.
_SAMPLE_BYTES = 8 << 20
_MIN_SAMPLE_FRACTION = 0.001


class HotKeys:
    """The skewed values of the ``on`` columns in ``df``.

    Detection runs lazily on a sample of the key columns and is skipped for small inputs. It only
    affects how work is partitioned, never the results.

    If ``df`` has already been counted by these columns or a superset of them, pass the result as
    ``frequencies``, with a ``count`` column. It is used instead of sampling ``df``.
    """

    def __init__(
        self, df: DataFrame, on: Sequence[str], frequencies: DataFrame | None = None
    ):
        self._on = tuple(on)
        self._probe = _KeySampler(df, [self._on], frequencies)

    @classmethod
    def of_each(cls, df: DataFrame, columns: Sequence[str]) -> dict[str, HotKeys]:
        """Return the hot keys of each column, detected in a single shared scan."""
        sampler = _KeySampler(df, [(name,) for name in columns])
        hot_keys_by_column = {name: cls(df, [name]) for name in columns}
        for hot_keys in hot_keys_by_column.values():
            hot_keys._probe = sampler
        return hot_keys_by_column

    def __bool__(self) -> bool:
        return bool(self._probe.hashes_by_pieces[self._on])

    @property
    def pieces(self) -> Column:
        """The number of salt buckets for each row's key: 1 unless the key is hot."""
        key_hash = self._probe.key_hash(self._on)
        bucket_exprs = (
            f"if({key_hash} IN ({', '.join(map(str, hashes))}), {num_buckets}, NULL)"
            for num_buckets, hashes in self._probe.hashes_by_pieces[self._on].items()
        )
        return F.expr(f"coalesce({', '.join([*bucket_exprs, '1'])})")

    @property
    def is_hot(self) -> Column:
        return self.pieces > 1


class _KeySampler:
    """Counts values for each of ``keys``, from one sample of ``df`` or given ``frequencies``."""

    def __init__(
        self, df: DataFrame, keys: list[_Key], frequencies: DataFrame | None = None
    ):
        self._rows = df
        self._keys = keys
        self._tally = frequencies

    def key_hash(self, key: _Key) -> str:
        # Cast so that equal values hash identically across DataFrames with different column types.
        fields = (self._rows.schema[name] for name in key)
        cast_exprs = (
            f"try_cast({f.name} AS {f.dataType.simpleString()})" for f in fields
        )
        return f"xxhash64({', '.join(cast_exprs)})"

    @cached_property
    def hashes_by_pieces(self) -> dict[_Key, dict[int, list[int]]]:
        """The hashes of each key's hot values, grouped by the number of salt buckets they need."""
        hot_hashes = {key: defaultdict(list) for key in self._keys}
        if is_small(self._rows):
            return hot_hashes
        frequencies = self._tally_by_hash()
        total_shares = (
            len(hot_hashes)
            * _SHARES_PER_PARTITION
            * get_shuffle_partitions(frequencies.sparkSession)
        )
        shares = (
            F.col("count") * total_shares / frequencies.agg(F.sum("count")).scalar()
        )
        # The collect is bounded: fewer than total_shares values can each exceed one share.
        hot_keys = frequencies.select(
            "key_no", "key_hash", shares.alias("shares")
        ).filter("shares > 1")
        for key_index, key_hash, key_shares in hot_keys.collect():
            hot_hashes[self._keys[key_index]][
                4 ** math.ceil(math.log(key_shares, 4))
            ].append(key_hash)
        return hot_hashes

    def _tally_by_hash(self) -> DataFrame:
        hash_exprs = ", ".join(map(self.key_hash, self._keys))
        explode_expr = f"posexplode(array({hash_exprs})) AS (key_no, key_hash)"
        if self._tally is not None:
            hashed = self._tally.selectExpr(explode_expr, "count")
            return hashed.groupBy("key_no", "key_hash").agg(
                F.sum("count").alias("count")
            )
        fraction = min(
            1.0,
            max(
                _MIN_SAMPLE_FRACTION,
                _SAMPLE_BYTES / (estimate_input_bytes(self._rows) + 1),
            ),
        )
        sampled = self._rows.sample(fraction, seed=0).selectExpr(explode_expr)
        return sampled.groupBy("key_no", "key_hash").count()
