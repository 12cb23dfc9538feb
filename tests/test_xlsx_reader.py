"""Tests for the XLSX reader on hand-written XML. All workbooks, valid or corrupt, are synthetic."""

import io
import random
import tracemalloc

import pytest

from shelftally.sources.xlsx import (
    UnreadableWorkbookError,
    read_first_sheet,
    stream_first_sheet,
)
from tests.support.workbooks import SPREADSHEET_NS, build_xlsx_package, build_workbook


def test_parses_all_cell_types():
    shared_strings = """<si><t>007</t></si><si><t/></si>
        <si><r><t>ri</t></r><r><rPr><b/></rPr><t>ch </t></r><rPh><t>sound</t></rPh></si>"""
    cells = {
        '<c t="s"><v>0</v></c>': "007",
        '<c t="s"><v>1</v></c>': None,
        '<c t="s"><v>2</v></c>': "rich ",
        '<c t="inlineStr"><is><t> NA &amp;</t></is></c>': " NA &",
        '<c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c>': "ab",
        '<c t="inlineStr"><is><t>_x001D__x005F_x0041__xD83D__xDE00_</t></is></c>': "\x1d_x0041_😀",
        "<c><v>1.50E+3</v></c>": "1.50E+3",
        "<c><f>1+1</f><v>2</v></c>": "2",
        '<c t="str"><f>A1</f><v>saved</v></c>': "saved",
        "<c><f>1+1</f></c>": None,
        '<c t="b"><v>1</v></c>': "1",
        '<c t="b"><v>0</v></c>': "0",
        '<c t="e"><v>#N/A</v></c>': None,
        '<c s="3"/>': None,
    }
    expected = {col_no: text for col_no, text in enumerate(cells.values(), 1) if text}
    assert read_first_sheet(
        build_xlsx_package(f"<row>{''.join(cells)}</row>", shared_strings)
    ) == {1: expected}


def test_missing_row_and_cell_references_default_to_next_position():
    rows_xml = """<row r="3"><c r="AB3"><v>1</v></c><c/><c><v>2</v></c></row><row/>
              <row><c><v>3</v></c></row>"""
    assert read_first_sheet(build_xlsx_package(rows_xml)) == {
        3: {28: "1", 30: "2"},
        5: {1: "3"},
    }


def test_column_pruning_drops_cells_but_preserves_rows():
    content = build_workbook(["a", "b"], [1, 2], [3, None], [None, None])
    assert read_first_sheet(content, ["b"]) == {1: {1: "a", 2: "b"}, 2: {2: "2"}, 3: {}}


@pytest.mark.parametrize(
    "namespace", [SPREADSHEET_NS, "http://purl.oclc.org/ooxml/spreadsheetml/main"]
)
def test_parses_namespace_prefixes_and_strict_ooxml(namespace):
    sheet = f'<x:worksheet xmlns:x="{namespace}"><x:sheetData>ROWS</x:sheetData></x:worksheet>'
    content = build_xlsx_package("<x:row><x:c><x:v>4</x:v></x:c></x:row>", sheet=sheet)
    assert read_first_sheet(content) == {1: {1: "4"}}


CORRUPT_WORKBOOKS = {
    "empty": b"",
    "text": b"a;b;c",
    "cut-off archive": build_workbook(["a"])[:-40],
    "wrong checksum": build_workbook(["abc"]).replace(b">abc<", b">abd<"),
    "sheet breaks off": build_xlsx_package(
        "<row><c><v>1</v></c></row>", sheet="<worksheet><sheetData>ROWS"
    ),
    "unknown shared string": build_xlsx_package('<row><c t="s"><v>5</v></c></row>'),
    "negative shared string": build_xlsx_package(
        '<row><c t="s"><v>-1</v></c></row>', "<si><t>a</t></si>"
    ),
    "impossible row": build_xlsx_package('<row r="0"><c><v>1</v></c></row>'),
    "impossible column": build_xlsx_package('<row><c r="?1"><v>1</v></c></row>'),
}


@pytest.mark.parametrize("damage", CORRUPT_WORKBOOKS)
def test_corrupt_file_raises_unreadable_workbook_error(damage):
    with pytest.raises(UnreadableWorkbookError):
        read_first_sheet(CORRUPT_WORKBOOKS[damage])


def test_large_truncated_sheet_raises_before_yielding_rows():
    content = build_xlsx_package(
        "<row><c><v>1</v></c></row>" * 9_000, sheet="<worksheet><sheetData>ROWS"
    )
    with pytest.raises(UnreadableWorkbookError):
        next(stream_first_sheet(io.BytesIO(content)))


def test_out_of_order_row_fragments_are_merged_keeping_last_cell_value():
    rng, rows, expected = random.Random(1), [], {}
    for value in range(5_000):
        row_no = rng.randint(1, 2_000)
        col_no = rng.randint(1, 3)
        rows.append(
            f'<row r="{row_no}"><c r="{"ABC"[col_no - 1]}"><v>{value}</v></c></row>'
        )
        expected.setdefault(row_no, {})[col_no] = str(value)
    assert list(
        stream_first_sheet(io.BytesIO(build_xlsx_package("".join(rows))))
    ) == sorted(expected.items())


def test_peak_memory_does_not_grow_with_sheet_size():
    def measure_peak_bytes(row_count: int) -> int:
        content = io.BytesIO(build_workbook(*([f"{n:0200}"] for n in range(row_count))))
        tracemalloc.start()
        try:
            assert sum(1 for _ in stream_first_sheet(content)) == row_count
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(40_000) < 1.5 * measure_peak_bytes(8_000)
