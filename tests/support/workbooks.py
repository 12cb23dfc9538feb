"""XLSX workbook builders and a reference reader that shares no code with the library's reader."""

from __future__ import annotations

import io
import re
from collections.abc import Sequence
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape
from zipfile import BadZipFile, ZipFile

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_SHEET_TEMPLATE = (
    f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>ROWS</sheetData></worksheet>'
)

STOCK_HEADERS = ("Codice articolo", "Giac.att.1", "Dep")
REVIEW_HEADERS = ("Corretto", "sku", "luogo", "sez", "sede", "operatore")


def build_xlsx_package(
    sheet_data: str, shared_strings: str = "", sheet: str = _SHEET_TEMPLATE
) -> bytes:
    """Build a workbook with ``sheet_data`` in its first sheet, deliberately not stored as sheet1.xml."""
    parts = {
        "_rels/.rels": f"""<Relationships xmlns="{PACKAGE_RELS_NS}">
            <Relationship Id="w" Type="{DOCUMENT_RELS_NS}/officeDocument" Target="/xl/book.xml"/>
            </Relationships>""",
        "xl/book.xml": f"""<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>
            <sheet name="b" sheetId="2" r:id="first"/><sheet name="a" sheetId="1" r:id="second"/>
            </sheets></workbook>""",
        "xl/_rels/book.xml.rels": f"""<Relationships xmlns="{PACKAGE_RELS_NS}">
            <Relationship Id="second" Type="{DOCUMENT_RELS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="first" Type="{DOCUMENT_RELS_NS}/worksheet" Target="worksheets/sheet2.xml"/>
            <Relationship Id="s" Type="{DOCUMENT_RELS_NS}/sharedStrings" Target="sharedStrings.xml"/>
            </Relationships>""",
        "xl/worksheets/sheet1.xml": "the second tab is never read",
        "xl/worksheets/sheet2.xml": sheet.replace("ROWS", sheet_data),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_workbook(*rows: Sequence) -> bytes:
    """Build a workbook from rows of strings, numbers, booleans and None."""
    return build_xlsx_package(
        "".join(f"<row>{''.join(map(_build_cell_xml, row))}</row>" for row in rows)
    )


def write_files(output_dir: Path, files: dict[str, bytes]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (output_dir / name).write_bytes(content)
    return str(output_dir)


def read_sheet(content: bytes) -> dict[int, dict[int, str]] | None:
    """Return the first sheet's cell text by row and column number, or None if the file is unreadable."""
    try:
        archive = ZipFile(io.BytesIO(content))

        def read_elements(part: str, tag: str) -> list:
            return _find_elements(minidom.parseString(archive.read(part)), tag)

        workbook_path = (
            read_elements("_rels/.rels", "Relationship")[0]
            .getAttribute("Target")
            .lstrip("/")
        )
        sheet_rel_id = read_elements(workbook_path, "sheet")[0].getAttributeNS(
            DOCUMENT_RELS_NS, "id"
        )
        relationships = read_elements(
            workbook_path.replace("xl/", "xl/_rels/") + ".rels", "Relationship"
        )
        (sheet_path,) = (
            rel.getAttribute("Target")
            for rel in relationships
            if rel.getAttribute("Id") == sheet_rel_id
        )
        rows = read_elements("xl/" + sheet_path.removeprefix("/xl/"), "row")
        has_shared = "xl/sharedStrings.xml" in archive.namelist()
        shared_strings = (
            [_extract_text(n, "t") for n in read_elements("xl/sharedStrings.xml", "si")]
            if has_shared
            else []
        )
    except (BadZipFile, KeyError, ExpatError):
        return None
    sheet, row_no = {}, 0
    for row in rows:
        row_no = int(row.getAttribute("r") or row_no + 1)
        col_no = 0
        for cell in _find_elements(row, "c"):
            cell_ref = cell.getAttribute("r")
            cell_type = cell.getAttribute("t")
            text = _extract_text(cell, "v")
            col_no = ord(cell_ref[0]) - ord("A") + 1 if cell_ref else col_no + 1
            if cell_type == "s":
                text = shared_strings[int(text)]
            elif cell_type == "inlineStr":
                text = _extract_text(cell, "t")
            if text and cell_type != "e":
                sheet.setdefault(row_no, {})[col_no] = text
    return sheet


def _build_cell_xml(value) -> str:
    if value is None:
        return "<c/>"
    if isinstance(value, str):
        return (
            f'<c t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        )
    if isinstance(value, bool):
        return f'<c t="b"><v>{value:d}</v></c>'
    return f"<c><v>{value}</v></c>"


def _find_elements(node, tag: str) -> list:
    return node.getElementsByTagNameNS("*", tag)


def _extract_text(node, tag: str) -> str:
    text = "".join(
        child.data
        for element in _find_elements(node, tag)
        for child in element.childNodes
    )
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
