"""Parse a workbook's first sheet as text. Called from tasks because Spark has no XLSX reader."""

from __future__ import annotations

import io
import pickle
import posixpath
import re
from collections.abc import Collection, Iterator
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter
from tempfile import SpooledTemporaryFile
from types import SimpleNamespace
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

# Row maps column numbers to non-null cell text, and Sheet maps row numbers to non-empty rows.
# Both are 1-based.
Row = dict[int, str]
Sheet = dict[int, Row]
Rows = Iterator[tuple[int, Row]]

HEADER_ROW = 1
# Buffered data stays in memory up to this size, then spills to a temporary file.
SPOOL_BYTES = 1 << 20

_TAGS = {"cell": "c", "value": "v", "inline": "is", "text": "t", "run": "r"}
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")
_MAX_POSITION = 2**31 - 1
_CHUNK_BYTES = 1 << 16
_ROWS_PER_RUN = 1_000


class UnreadableWorkbookError(Exception):
    """Raised when a file is not a valid XLSX workbook or its first sheet cannot be fully read."""


def read_first_sheet(content: bytes, headers: Collection[str] | None = None) -> Sheet:
    """Collect ``stream_first_sheet`` into a dict. The workbook must fit in memory."""
    return dict(stream_first_sheet(io.BytesIO(content), headers))


def stream_first_sheet(
    workbook: BinaryIO, headers: Collection[str] | None = None
) -> Rows:
    """Yield the first tab's rows sorted by row number, omitting missing, empty and error cells.

    A truncated sheet must yield no rows, so rows are buffered in a temporary file until parsing
    completes. If ``headers`` is given, other columns may be pruned.
    """
    rows = _iter_rows_in_file_order(workbook, headers)
    runs = []
    with SpooledTemporaryFile(SPOOL_BYTES) as spool:
        while run := list(islice(rows, _ROWS_PER_RUN)):
            runs.append((min(row_no for row_no, _ in run), spool.tell()))
            pickle.dump(run, spool)
        for row_no, fragments in groupby(
            _merge_sorted_runs(spool, runs), key=itemgetter(0)
        ):
            row: Row = {}
            for *_, cells in fragments:
                row.update(cells)
            yield row_no, row


def _merge_sorted_runs(spool: BinaryIO, runs: list[tuple[int, int]]) -> Iterator[tuple]:
    """Merge spooled runs by row number, breaking ties by file order.

    Each run is loaded only when the merge reaches its minimum row number.
    """
    heap: list[tuple] = []
    for min_row_no, offset in sorted(runs):
        while heap and heap[0][0] < min_row_no:
            yield heappop(heap)
        spool.seek(offset)
        for index, (row_no, cells) in enumerate(pickle.load(spool)):
            heappush(heap, (row_no, offset, index, cells))
    yield from sorted(heap)


def _iter_rows_in_file_order(
    workbook: BinaryIO, headers: Collection[str] | None
) -> Rows:
    try:
        with ZipFile(workbook) as archive:
            sheet_part, strings_part = _find_parts(archive)
            shared_strings = []
            if strings_part in archive.namelist():
                items = _iter_elements(archive, strings_part, "{*}sst", "si")
                shared_strings = [_parse_rich_text(item, tags) for item, tags in items]
            rows = _iter_elements(archive, sheet_part, "*/{*}sheetData", "row")
            yield from _select_columns(_read_rows(rows, shared_strings), headers)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files can raise many different ZIP, decompression, XML and lookup errors.
        raise UnreadableWorkbookError(f"{type(error).__name__}: {error}") from error


def _find_parts(archive: ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet and the shared strings table, if any."""
    workbook_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    first_sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    return relationships[rel_id][1], dict(relationships.values()).get("sharedStrings")


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Map each of a part's relationship IDs to its type and target path."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in relationships
    }


def _iter_elements(
    archive: ZipFile, part: str, parent_path: str, child_tag: str
) -> Iterator[tuple[Element, SimpleNamespace]]:
    """Yield each ``child_tag`` element under ``parent_path``, with tags in the parent's namespace.

    The part is parsed in chunks and completed children are discarded to bound memory usage. This
    works like ``iterparse`` but avoids a Python call for every cell and value.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        chunk = True
        while chunk:
            if chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
            else:
                parser.close()
            for parent in document.iterfind(parent_path):
                namespace = parent.tag[: parent.tag.find("}") + 1]
                tags = SimpleNamespace(
                    **{key: namespace + tag for key, tag in _TAGS.items()}
                )
                completed = parent[:-1] if chunk else parent[:]
                del parent[: len(completed)]
                yield from (
                    (child, tags)
                    for child in completed
                    if child.tag == namespace + child_tag
                )


def _select_columns(rows: Rows, headers: Collection[str] | None) -> Rows:
    header_row: Row = {}
    selected_cols = None
    for row_no, cells in rows:
        if headers is not None and row_no == HEADER_ROW:
            header_row.update(cells)
            selected_cols = [
                col_no for col_no, text in header_row.items() if text in headers
            ]
        elif selected_cols is not None:
            cells = {
                col_no: cells[col_no] for col_no in selected_cols if col_no in cells
            }
        yield row_no, cells


def _read_rows(
    rows: Iterator[tuple[Element, SimpleNamespace]], shared_strings: list[str]
) -> Iterator[tuple[int, Row]]:
    column_numbers: dict[str, int] = {}
    row_no = 0
    for row, tags in rows:
        row_no = int(row.get("r") or row_no + 1)
        col_no = 0
        if not 0 < row_no <= _MAX_POSITION:
            raise ValueError(f"bad row number {row_no}")
        cells = {}
        for cell in row.findall(tags.cell):
            letters = cell.get("r", "").rstrip("0123456789")
            if letters and letters not in column_numbers:
                column_numbers[letters] = _parse_column_number(letters)
            col_no = column_numbers[letters] if letters else col_no + 1
            if text := _parse_cell_text(cell, tags, shared_strings):
                cells[col_no] = text
        if cells:
            yield row_no, cells


def _parse_column_number(letters: str) -> int:
    if not re.fullmatch("[A-Za-z]{1,6}", letters):
        raise ValueError(f"bad column {letters!r}")
    col_no = 0
    for letter in letters.upper():
        col_no = 26 * col_no + ord(letter) - ord("A") + 1
    return col_no


def _parse_cell_text(
    cell: Element, tags: SimpleNamespace, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr" and (inline := cell.find(tags.inline)) is not None:
        return _parse_rich_text(inline, tags)
    value = cell.findtext(tags.value)
    if cell_type == "n" or not value:
        return value
    if cell_type == "s":
        if (index := int(value)) < 0:
            raise ValueError(f"bad shared string {index}")
        return shared_strings[index]
    if cell_type == "b":
        return "1" if value.strip().lower() in ("1", "true") else "0"
    return None if cell_type == "e" else _unescape(value)


def _parse_rich_text(item: Element, tags: SimpleNamespace) -> str:
    """Concatenate the plain text and any rich text runs, ignoring phonetic guides."""
    text = item.findtext(tags.text, "")
    for run in item.findall(tags.run):
        text += run.findtext(tags.text, "")
    return _unescape(text) if "_x" in text else text


def _unescape(text: str) -> str:
    """Decode the ``_xHHHH_`` escapes XLSX uses for UTF-16 code units that XML cannot represent."""
    code_units = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
