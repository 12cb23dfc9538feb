"""Persist tables across runs as plain Parquet folders.

Parquet has neither transactions nor ``MERGE``, so each write goes to a new versioned subfolder of
its table and becomes visible only once its commit marker is written::

    <root>/stored_counts/00000007-append-<id>/part-....parquet
    <root>/stored_counts/00000007-append-<id>/_COMMITTED

Partial writes are therefore never read. Nothing is overwritten or deleted, so a DataFrame read
from the store is a snapshot unaffected by later writes. Key uniqueness is enforced by the jobs,
so two jobs must not write the same keys to a table concurrently.
"""

from __future__ import annotations

import logging
import re
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from shelftally.operators.joins import prefilter_by_keys
from shelftally.operators.keys import dedup_last_wins
from shelftally.operators.sizing import estimate_input_bytes
from shelftally.schemas import Table
from shelftally.storage.folders import Folder, escape_glob
from shelftally.storage.scratch import create_empty_df, new_scratch_path

_log = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMMITTED"
_ORIGIN_MARKER = "_ORIGIN"
_FRACTIONS_MARKER = "_FRACTIONS"
_WRITE_NAME_PATTERN = re.compile(r"(\d+)-([a-z]+)-[0-9a-f]+-?(.*)")

_APPEND = "append"  # Appends settled rows.
_REPLACE = "replace"  # Snapshot of the whole table.
_COMPACT = "compact"  # Snapshot of all settled rows.
_RESTATE = "restate"  # Base snapshot of all provisional rows.
_REVISE = "revise"  # Delta that upserts or deletes provisional rows.
_COMPACT_REVISIONS = "fold"  # Compaction of all deltas since the last base snapshot.
_PROVISIONAL_KINDS = {_RESTATE, _REVISE, _COMPACT_REVISIONS}
_SUPERSEDED_BY = {
    _COMPACT: {_APPEND, _REPLACE, _COMPACT},
    _RESTATE: _PROVISIONAL_KINDS,
    _COMPACT_REVISIONS: {_REVISE, _COMPACT_REVISIONS},
}
# Rewrite the provisional base snapshot only when its deltas reach this fraction of its size.
_RESTATE_THRESHOLD = 0.25


class _Write(NamedTuple):
    root: Folder
    name: str
    number: int
    kind: str
    label: str = ""

    @property
    def path(self) -> str:
        return self.root.path(self.name)

    def is_committed(self) -> bool:
        return self.number == 0 or self.root.has(f"{self.name}/{_COMMIT_MARKER}")


class Store:
    """Reads and writes the tables under ``root``.

    A table is seeded from ``<root>/<name>.parquet`` if that exists, and otherwise starts empty.

    Batch loads append *settled* rows, which are immutable. Streams write *provisional* rows for
    other keys, which later batches may update or delete. Every ``max_revisions`` batches, recent
    revisions are compacted into one folder.
    """

    def __init__(self, spark: SparkSession, root: str, max_revisions: int = 32):
        self.spark = spark
        self._root = Folder(spark, root)
        self._max_revisions = max_revisions
        has_origin = self._root.has(_ORIGIN_MARKER)
        self._origin = (
            Store(spark, self._root.read_text(_ORIGIN_MARKER)) if has_origin else None
        )

    @classmethod
    def starting_from(
        cls, spark: SparkSession, origin: str, root: str | None = None
    ) -> Store:
        """Create a shallow clone of the store at ``origin``, by default in the checkpoint folder.

        The clone references the origin's files instead of copying them, and writes only under its
        own root. The origin should not be modified while the clone is in use.
        """
        root = root or new_scratch_path(spark, "store")
        Folder(spark, root).create_text(_ORIGIN_MARKER, Folder(spark, origin).uri)
        return cls(spark, root)

    @property
    def root(self) -> str:
        return self._root.uri

    @property
    def has_fractions(self) -> bool:
        """Whether quantities are read as decimals."""
        return self._root.has(_FRACTIONS_MARKER) or bool(
            self._origin and self._origin.has_fractions
        )

    def allow_fractions(self) -> None:
        """Permanently switch quantities to decimals. Existing integers are widened on read."""
        if not self.has_fractions:
            self._root.create_text(_FRACTIONS_MARKER)

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return any(write.is_committed() for write in self._history(table))

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot of the table.

        Pass ``keys``, a DataFrame of key columns, as a best-effort prefilter. Rows with no
        matching key may be skipped during the scan, before revisions are resolved.
        """
        settled_writes, revisions = _get_active_writes(self._history(table))
        settled_df = self._scan(settled_writes, self._schema(table), keys)
        if not revisions:
            return settled_df
        return settled_df.unionByName(
            self._provisional(table, revisions, keys).select(table.columns)
        )

    def read_settled(self, table: Table) -> DataFrame:
        """Read the settled rows, which streams cannot modify."""
        settled_writes, _ = _get_active_writes(self._history(table))
        return self._scan(settled_writes, self._schema(table))

    def read_provisional(
        self, table: Table, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the provisional rows with their provenance columns. See ``read`` for ``keys``."""
        _, revisions = _get_active_writes(self._history(table))
        return self._provisional(table, revisions, keys).drop("revision", "withdrawn")

    def append(self, table: Table, df: DataFrame, label: str = "") -> None:
        """Append rows atomically. The optional ``label`` is an idempotency key for retries."""
        history = self._history(table)
        if not _has_label(history, label):
            self._write(
                table,
                df.select(table.columns),
                _next_write_number(history),
                _APPEND,
                label,
            )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table with ``df``, which may derive from it, and return the written rows.

        Columns outside the table's schema are written and returned, but ``read`` omits them.
        """
        write = self._write(
            table, df, _next_write_number(self._history(table)), _REPLACE
        )
        return self._scan([write], df.schema)

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._write(table, None, _next_write_number(self._history(table)), _REPLACE)

    def compact(self, table: Table) -> None:
        """Compact the settled rows into one folder. Provisional rows can still be revised."""
        self._write(
            table,
            self.read_settled(table),
            _next_write_number(self._history(table)),
            _COMPACT,
        )

    def revise(self, table: Table, df: DataFrame, label: str = "") -> None:
        """Upsert ``df``, which must have one row per key, into the provisional rows.

        A row whose optional ``withdrawn`` column is true is a tombstone that deletes its key.
        """
        history = self._history(table)
        if _has_label(history, label):
            return
        version = _next_write_number(history)
        if "withdrawn" not in df.columns:
            df = df.withColumn("withdrawn", F.lit(False))
        df = df.withColumn("revision", F.lit(version)).select(
            self._revision_schema(table).names
        )
        _, revisions = _get_active_writes(history)
        kind = _REVISE if revisions else _RESTATE
        if len(revisions) >= self._max_revisions:
            df, kind = self._folded(table, df, revisions)
        self._write(table, df, version, kind, label)

    def superseded_paths(self, table: Table) -> list[str]:
        """Return the folders that the table no longer reads, for a retention policy to delete."""
        history = self._history(table)
        settled_writes, revisions = _get_active_writes(history)
        active_writes = {*settled_writes, *revisions}
        table_prefix = self._root.path(f"{table.name}/")
        inactive_writes = (
            w
            for w in history
            if w.path.startswith(table_prefix) and w not in active_writes
        )
        return [write.path for write in inactive_writes if write.is_committed()]

    def _folded(
        self, table: Table, df: DataFrame, revisions: list[_Write]
    ) -> tuple[DataFrame, str]:
        """Compact ``df`` with existing revisions and return the merged rows and write kind.

        The base snapshot is merged in too once the deltas reach ``_RESTATE_THRESHOLD`` of its size.
        """
        schema = self._revision_schema(table)
        base_df = self._scan(revisions[:1], schema)
        delta_df = self._scan(revisions[1:], schema)
        df = df.unionByName(delta_df)
        is_small_delta = estimate_input_bytes(
            delta_df
        ) < _RESTATE_THRESHOLD * estimate_input_bytes(base_df)
        if is_small_delta and revisions[0].kind == _RESTATE:
            return _get_latest_revisions(df, table), _COMPACT_REVISIONS
        return (
            _get_latest_revisions(df.unionByName(base_df), table).filter(
                "NOT withdrawn"
            ),
            _RESTATE,
        )

    def _schema(self, table: Table) -> StructType:
        return table.with_fractions(self.has_fractions).schema

    def _revision_schema(self, table: Table) -> StructType:
        schema = StructType([*self._schema(table), *table.provenance])
        return schema.add("revision", IntegerType()).add("withdrawn", BooleanType())

    def _history(self, table: Table) -> list[_Write]:
        """Return all writes, committed or not, from one listing. Markers are checked lazily."""
        history = self._origin._history(table) if self._origin else []
        if self._root.has(f"{table.name}.parquet"):
            history.append(_Write(self._root, f"{table.name}.parquet", 0, _REPLACE))
        for name in self._root.names_in(table.name):
            if match := _WRITE_NAME_PATTERN.fullmatch(name):
                version, kind, label = match.groups()
                history.append(
                    _Write(
                        self._root, f"{table.name}/{name}", int(version), kind, label
                    )
                )
        return history

    def _write(
        self,
        table: Table,
        df: DataFrame | None,
        version: int,
        kind: str,
        label: str = "",
    ) -> _Write:
        name = f"{table.name}/{version:08d}-{kind}-{uuid4().hex}" + (
            f"-{label}" if label else ""
        )
        if df is not None:
            df = df.sortWithinPartitions(*table.sorted_by) if table.sorted_by else df
            df.write.parquet(self._root.path(name))
        self._root.create_text(f"{name}/{_COMMIT_MARKER}")
        _log.info("stored %s", self._root.path(name))
        return _Write(self._root, name, version, kind, label)

    def _scan(
        self, writes: list[_Write], schema: StructType, keys: DataFrame | None = None
    ) -> DataFrame:
        if not writes:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(
            *(escape_glob(w.path) for w in writes)
        )
        return df if keys is None else prefilter_by_keys(df, keys, keys.columns)

    def _provisional(
        self, table: Table, revisions: list[_Write], keys: DataFrame | None
    ) -> DataFrame:
        schema = self._revision_schema(table)
        df = self._scan(revisions[:1], schema, keys)
        if len(revisions) > 1:
            # The base holds most rows. An anti join avoids shuffling it while the deltas are small.
            delta_df = self._scan(revisions[1:], schema, keys)
            join_condition = F.expr(
                " AND ".join(f"held.{name} <=> later.{name}" for name in table.key)
            )
            unchanged_df = df.alias("held").join(
                delta_df.alias("later"), join_condition, "left_anti"
            )
            df = unchanged_df.unionByName(_get_latest_revisions(delta_df, table))
        return df.filter("NOT withdrawn")


def _get_active_writes(history: list[_Write]) -> tuple[list[_Write], list[_Write]]:
    """Return the active writes for settled rows and for provisional rows, each oldest first."""
    settled_writes: list[_Write] = []
    revisions: list[_Write] = []
    superseded_kinds: set[str] = set()
    for write in reversed(history):
        if write.kind not in superseded_kinds and write.is_committed():
            (revisions if write.kind in _PROVISIONAL_KINDS else settled_writes).append(
                write
            )
            superseded_kinds.update(_SUPERSEDED_BY.get(write.kind, ()))
        if write.kind == _REPLACE and write.is_committed():
            break
    return settled_writes[::-1], revisions[::-1]


def _next_write_number(history: list[_Write]) -> int:
    return history[-1].number + 1 if history else 1


def _has_label(history: list[_Write], label: str) -> bool:
    return bool(label) and any(
        write.label == label and write.is_committed() for write in history
    )


def _get_latest_revisions(revisions_df: DataFrame, table: Table) -> DataFrame:
    return dedup_last_wins(revisions_df, table.key, order_by=["revision"])
