"""Fault injection for simulating a job crash between write and commit."""

from __future__ import annotations

from unittest.mock import patch

from shelftally.schemas import Table
from shelftally.storage.folders import Folder


class Stopped(Exception):
    """Raised to simulate a crash."""


def fail_before_commit(*tables: Table):
    """Return a context manager that fails writes to ``tables`` after the data files, before the commit marker."""
    original_create_text = Folder.create_text

    def fail_or_create_text(folder: Folder, name: str, text: str = "") -> None:
        if name.split("/")[0] in {table.name for table in tables}:
            raise Stopped(name)
        original_create_text(folder, name, text)

    return patch.object(Folder, "create_text", fail_or_create_text)
