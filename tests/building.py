"""Helpers for building test inputs and collecting results as plain Python values."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from postwright.tables import Table

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in table.types.items()}),
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row[name] for name in columns or row) for row in collect_dicts(df)]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(
        collect_tuples(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action on the same DataFrame, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_scan_metric(df: DataFrame, name: str) -> int:
    """Execute the query and return the named scan metric. The plan must have a single scan and no shuffle."""
    fresh_df = df.select("*")
    fresh_df.collect()
    return (
        fresh_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(name)
        .value()
    )


def read_snapshot_rows(folder: str, table: Table) -> list[dict]:
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def parquet_bytes(table: pa.Table) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(table, buffer)
    return buffer.getvalue()


def _relationships_xml(*targets: tuple[str, str]) -> str:
    links = (
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
        for n, (kind, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}">{"".join(links)}</Relationships>'


def workbook_from_xml(rows_xml: str, shared_strings: str = "") -> bytes:
    """Build an xlsx file with the given rows in its first sheet. An extra sheet precedes it in the archive."""
    sheets_xml = '<sheet name="Contacts" sheetId="2" r:id="r1"/><sheet name="Spare" sheetId="1" r:id="r0"/>'
    extra_row_xml = '<row r="1"><c r="A1"><v>1</v></c></row>'
    parts = {
        "_rels/.rels": _relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{extra_row_xml}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return buffer.getvalue()


def build_workbook(*rows: Sequence[str | float | None], shared: bool = False) -> bytes:
    """Build an xlsx file from rows of values, using shared strings if `shared` is set. None values omit the cell."""
    string_indexes: dict[str, int] = {}

    def render_text(value: str) -> str:
        return f"<t>{escape(value, {'\r': '&#13;'})}</t>"

    def render_cell(cell_ref: str, value: str | float) -> str:
        if isinstance(value, str) and shared:
            return f'<c r="{cell_ref}" t="s"><v>{string_indexes.setdefault(value, len(string_indexes))}</v></c>'
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is>{render_text(value)}</is></c>'
        return f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + n)}{row_number}", value)
            for n, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    rows_xml = "".join(
        render_row(row_number, values) for row_number, values in enumerate(rows, 1)
    )
    return workbook_from_xml(
        rows_xml, "".join(f"<si>{render_text(value)}</si>" for value in string_indexes)
    )
