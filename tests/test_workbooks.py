"""Tests for workbook ingestion. Inputs are built from known cells, so expected results don't depend on the parser."""

import io
import re
import tracemalloc
from random import Random

import pyarrow.parquet as pq
import pytest

from postwright.plans import contacts
from postwright.queries import files
from postwright.sources import workbooks
from postwright.sources.folders import Folder
from postwright.sources.xlsx import Workbook
from postwright.tables import COMPANIES, CONTACT_KEY, DATA_FILES, LEDGER, SHEET_COLUMNS
from tests import awkward
from tests.building import (
    arrow_table,
    collect_dicts,
    collect_sorted,
    build_workbook,
    workbook_from_xml,
    write_files,
)
from tests.stopping import stopped

MISSING = (None, "", "NA", "N/A", "n/a", "NULL", "null")
CELLS = dict(
    company_name=awkward.NAMES,
    hr_email=awkward.ADDRESSES,
    founded_year=[*awkward.YEARS, 2004, 1987.0, 19.5],
)
PATHS = [
    "a.xlsx",
    "B.xlsx",
    "a/b.xlsx",
    "../up.xlsx",
    "_hidden/.x",
    "100% [+]*.xlsx",
    "🦊",
    "￮",
    "deep/" * 70 + "x",
]


def random_sheets(seed: int) -> dict[str, list[dict]]:
    """Generate random sheets keyed by file path, with each row mapping column names to cell values."""
    rng, sheets = Random(seed), {}
    for path in (f"{name}{n}" for name in PATHS for n in range(3)):
        header = rng.sample([*SHEET_COLUMNS, "notes"], rng.choice([6, 8, 9, 9]))
        choices = {
            name: [*CELLS.get(name, [" x ", "y", 12, 2.5] * 3), *MISSING]
            for name in header
        }
        sheets[path] = [
            {name: rng.choice(choices[name]) for name in header} for _ in range(25)
        ]
        sheets[path].insert(5, dict.fromkeys(header, "N/A"))
    return sheets


def cell_text(cell) -> str | None:
    return None if cell in MISSING else cell if isinstance(cell, str) else f"{cell:g}"


def expected_companies(sheets: dict[str, list[dict]]) -> list[dict]:
    companies = {}
    for row in (row for path in sorted(sheets) for row in sheets[path]):
        cells = {
            name: cell_text(cell) for name, cell in row.items() if name in SHEET_COLUMNS
        }
        if all(cells.get(name) is not None for name in CONTACT_KEY):
            year_match = re.fullmatch(
                r"([0-9]{4})(\.0)?", (cells.get("founded_year") or "").strip()
            )
            company = dict.fromkeys(COMPANIES.columns) | dict(
                position="Software Engineer", status="pending"
            )
            company |= {name: text or "" for name, text in cells.items()}
            company |= dict(
                hr_email=cells["hr_email"].strip().lower(),
                founded_year=year_match and int(year_match[1]),
            )
            company |= dict(id=len(companies) + 1, email_sent=0)
            companies.setdefault(
                (company["company_name"], company["hr_email"]), company
            )
    return list(companies.values())


def expected_validation_result(rows: list[dict]) -> tuple:
    missing_columns = [name for name in CONTACT_KEY if name not in rows[0]]
    if missing_columns:
        return "missing_columns", missing_columns, None, None
    non_empty_count = sum(
        any(cell not in MISSING for cell in row.values()) for row in rows
    )
    return (
        "ok",
        [],
        non_empty_count,
        sum(all(row[name] not in MISSING for name in CONTACT_KEY) for row in rows),
    )


def test_load_and_validate_match_python_reference_implementation(spark, tmp_path):
    sheets = random_sheets(seed=5)
    contents = {
        path: build_workbook(list(rows[0]), *(list(row.values()) for row in rows))
        for path, rows in sheets.items()
    }
    # Synthetic corrupt files.
    corrupt_files = {
        "cut": build_workbook(CONTACT_KEY, ["Cut", "a@cut.example"])[:-30],
        "text": b"a,b",
        "empty": b"",
        "null": None,
    }
    file_rows = [
        dict(path=path, kind="workbook", content=content)
        for path, content in (contents | corrupt_files).items()
    ]
    pq.write_table(arrow_table(DATA_FILES, file_rows), tmp_path / "data_files.parquet")

    assert collect_dicts(
        files.load_contact_workbooks(spark, str(tmp_path)).orderBy("id")
    ) == expected_companies(sheets)
    validation_results = {
        path: tuple(rest)
        for path, *rest in collect_sorted(
            files.validate_contact_workbooks(spark, str(tmp_path))
        )
    }
    expected = {path: expected_validation_result(rows) for path, rows in sheets.items()}
    assert validation_results == expected | dict.fromkeys(
        corrupt_files, ("unreadable", None, None, None)
    )


def test_parses_every_cell_type_as_text():
    shared_strings_xml = "<si><t>plain</t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    cells = {
        '<c r="A3" t="s"><v>1</v></c>': (1, 1),
        '<c t="inlineStr"><is><t>a_x000D_b</t></is></c>': (2, "a\rb"),
        '<c r="D3"><v>1.998E3</v></c>': (4, "1998"),
        '<c r="E3"><v>12345678901234567890</v></c>': (5, "12345678901234567890"),
        '<c r="F3" t="str"><f>A3</f><v>computed</v></c>': (6, "computed"),
        '<c r="G3" t="b"><v>1</v></c>': (7, "True"),
        '<c r="AB3"/>': (28, ""),
    }
    workbook = Workbook(
        io.BytesIO(
            workbook_from_xml(
                f'<row r="3">{"".join(cells)}</row><row/>', shared_strings_xml
            )
        )
    )
    assert list(workbook.shared_strings()) == ["plain", "rich"]
    assert list(workbook.rows()) == [(3, dict(cells.values())), (4, {})]


@pytest.mark.parametrize(
    "held_bytes", [0, 3000, 1 << 20], ids=["none held", "some held", "all held"]
)
def test_shared_strings_resolve_identically_in_memory_and_via_join(
    store, tmp_path, monkeypatch, held_bytes
):
    monkeypatch.setattr(workbooks, "HELD_STRING_BYTES", held_bytes)
    sheets = {
        f"{n:02}.xlsx": rows for n, rows in enumerate(random_sheets(seed=6).values())
    }
    contents = {
        path: build_workbook(
            list(rows[0]), *(list(row.values()) for row in rows), shared=True
        )
        for path, rows in sheets.items()
    }
    # Synthetic corrupt file with an out-of-range shared string index.
    contents["dangling.xlsx"] = workbook_from_xml(
        '<row><c t="s"><v>1</v></c></row>', "<si><t>one</t></si>"
    )
    folder = Folder(write_files(tmp_path / "delivery", contents))

    assert ("dangling.xlsx", "unreadable") in collect_sorted(
        contacts.load_workbooks(store, folder).rejected
    )
    assert collect_dicts(store.read(COMPANIES).orderBy("id")) == expected_companies(
        sheets
    )
    validation_results = collect_sorted(contacts.check_workbooks(store.spark, folder))
    assert validation_results[:-1] == [
        (path, *expected_validation_result(rows)) for path, rows in sheets.items()
    ]


def test_peak_read_memory_does_not_scale_with_workbook_size():
    def measure_peak_bytes(num_rows: int) -> int:
        buffer = io.BytesIO(
            build_workbook(
                *([f"Firm {n}", f"hr@firm{n}.example"] for n in range(num_rows)),
                shared=True,
            )
        )
        tracemalloc.start()
        try:
            workbook = Workbook(buffer)
            assert (
                sum(1 for _ in workbook.shared_strings()),
                sum(1 for _ in workbook.rows()),
            ) == (2 * num_rows, num_rows)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(40_000) < 1.5 * measure_peak_bytes(2000)


@pytest.fixture
def delivery(tmp_path) -> Folder:
    # Synthetic files; broken.xlsx is truncated after a valid row.
    row_template = '<row><c t="str"><v>{}</v></c><c t="str"><v>{}</v></c></row>'
    contents = {
        "desk 1/good.xlsx": build_workbook(CONTACT_KEY, ["Acme", "hr@acme.example"]),
        "misnamed.xlsx": build_workbook(
            ["company_name", "HR_Email"], ["Beta", "hr@beta.example"]
        ),
        "broken.xlsx": workbook_from_xml(
            row_template.format(*CONTACT_KEY)
            + row_template.format("Gamma", "hr@gamma.example")
            + "<row>"
        ),
        "empty.xlsx": b"",
        "notes.txt": "not a workbook",
    }
    return Folder(write_files(tmp_path / "delivery", contents), "*.xlsx")


def test_invalid_files_are_rejected_without_loading_any_of_their_rows(
    store, frame, delivery
):
    store.append(LEDGER, frame(LEDGER, dict(id=1)))
    report = contacts.load_workbooks(store, delivery)
    assert (
        report.loaded,
        collect_sorted(store.read(COMPANIES), "id", "company_name"),
    ) == (1, [(1, "Acme")])
    assert store.read(LEDGER).isEmpty()
    assert collect_sorted(report.rejected) == [
        ("broken.xlsx", "unreadable"),
        ("empty.xlsx", "unreadable"),
        ("misnamed.xlsx", "missing_columns: hr_email"),
    ]


def test_interrupted_load_leaves_companies_and_ledger_unchanged(store, frame, delivery):
    store.append(COMPANIES, frame(COMPANIES, dict(id=7, company_name="Old")))
    store.append(LEDGER, frame(LEDGER, dict(id=1)))
    with stopped():
        contacts.load_workbooks(store, delivery)
    assert (
        collect_sorted(store.read(COMPANIES), "id"),
        store.read(LEDGER).count(),
    ) == ([(7,)], 1)


def test_sample_workbooks_load_as_deduplicated_contacts_with_sequential_ids(
    spark, sample_tables
):
    validation_results = collect_dicts(
        files.validate_contact_workbooks(spark, sample_tables)
    )
    loaded_rows = collect_sorted(
        files.load_contact_workbooks(spark, sample_tables), "id", *CONTACT_KEY
    )
    assert (
        0
        < len(loaded_rows)
        <= sum(result["complete_rows"] or 0 for result in validation_results)
    )
    assert [row[0] for row in loaded_rows] == list(
        range(1, len({row[1:] for row in loaded_rows}) + 1)
    )
