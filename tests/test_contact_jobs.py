"""Tests for refreshing, merging and migrating the companies table."""

import pyarrow as pa
import pytest

from postwright.operators.quality import profile_contacts
from postwright.plans import contacts, setup
from postwright.plans.run_state import CURSOR, load_cursor
from postwright.sources.folders import Folder
from postwright.tables import COMPANIES, LEDGER, RAW_CONTACTS, SchemaError
from tests.building import (
    parquet_bytes,
    collect_sorted,
    utc,
    build_workbook,
    write_files,
)
from tests.stopping import stopped

FIRST_SHEET = [
    ["hr_email", "notes", "company_name", "founded_year", "position"],
    ["\tHR@Acme.example ", "dropped", 'Acme, "The"\nOne', "1998.0", None],
    ["hr@nameless.example", None, None, None, None],
    ["hr@beta.example", None, "Beta", "unknown", "Tester"],
]
SECOND_SHEET = [
    ["company_name", "hr_email", "location"],
    ['Acme, "The"\nOne', "hr@acme.example", "Later"],
    ["BETA", "hr@beta.example", None],
]


def sheet_file(rows: list[list], file_format: str) -> bytes:
    if file_format == "xlsx":
        return build_workbook(*rows)
    if file_format == "parquet":
        return parquet_bytes(
            pa.table(
                {name: pa.array(cells, pa.string()) for name, *cells in zip(*rows)}
            )
        )
    quoted_rows = (
        [f'"{cell.replace('"', '""')}"' if cell else "" for cell in row] for row in rows
    )
    return "".join(",".join(row) + "\r\n" for row in quoted_rows).encode()


def sheet_folder(tmp_path, file_format: str, *sheets: list[list]) -> Folder:
    files = {
        f"sheet {n}.{file_format}": sheet_file(rows, file_format)
        for n, rows in enumerate(sheets)
    }
    return Folder(write_files(tmp_path / "sheets", files))


@pytest.mark.parametrize("file_format", ["parquet", "csv", "xlsx"])
def test_refresh_resolves_columns_from_each_sheet_header(
    store, frame, tmp_path, file_format
):
    store.append(LEDGER, frame(LEDGER, dict(id=1)))
    store.save_state(CURSOR, 20)
    folder = sheet_folder(tmp_path, file_format, FIRST_SHEET, SECOND_SHEET)
    assert contacts.refresh_companies(store, folder, file_format) == 3
    assert collect_sorted(
        store.read(COMPANIES),
        "id",
        "company_name",
        "hr_email",
        "location",
        "founded_year",
        "position",
    ) == [
        (1, 'Acme, "The"\nOne', "hr@acme.example", None, 1998, ""),
        (2, "Beta", "hr@beta.example", None, None, "Tester"),
        (3, "BETA", "hr@beta.example", "", None, "Software Engineer"),
    ]
    assert (store.read(LEDGER).count(), load_cursor(store)) == (0, 0)


@pytest.mark.parametrize("file_format", ["parquet", "csv", "xlsx"])
def test_sheet_missing_required_column_fails_before_any_write(
    store, tmp_path, file_format
):
    folder = sheet_folder(
        tmp_path,
        file_format,
        FIRST_SHEET,
        [["company_name", "mail"], ["Gamma", "a@gamma.example"]],
    )
    with pytest.raises(Exception, match="missing.* hr_email"):
        contacts.refresh_companies(store, folder, file_format)
    assert not (tmp_path / "a store").exists()


def test_wide_sheet_with_blank_headers_loads_trailing_columns(store, tmp_path):
    header = ["company_name", "hr_email", "industry", "position"]
    row = ["Acme", "hr@acme.example", "finance", "Chef"]
    folder = sheet_folder(
        tmp_path, "csv", [[None] * 296 + header, ["filler, quoted"] * 296 + row]
    )
    contacts.refresh_companies(store, folder, "csv")
    assert collect_sorted(store.read(COMPANIES), *header) == [tuple(row)]


@pytest.mark.parametrize("file_format", ["parquet", "csv", "xlsx"])
def test_underscore_prefixed_sheet_is_loaded_in_filename_order(
    store, tmp_path, file_format
):
    sheets = {
        "_b": sheet_file(FIRST_SHEET, file_format),
        "c": sheet_file(SECOND_SHEET, file_format),
    }
    contacts.refresh_companies(
        store, Folder(write_files(tmp_path / "sheets", sheets)), file_format
    )
    assert collect_sorted(
        store.read(COMPANIES).filter("id > 1"), "id", "company_name"
    ) == [(2, "Beta"), (3, "BETA")]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        ('company_name,hr_email\n"Acme,a\nBeta,b', "never closed in line 2"),
        ("company_name,hr_email,x\rA,a,", "LF"),
    ],
)
def test_malformed_csv_fails_before_any_write(store, tmp_path, damaged, problem):
    with pytest.raises(Exception, match=f"made-up.csv: .*{problem}"):
        contacts.refresh_companies(
            store, Folder(write_files(tmp_path / "in", {"made-up.csv": damaged})), "csv"
        )
    assert not (tmp_path / "a store").exists()


def test_glob_matching_no_files_does_not_truncate_companies(store, frame, tmp_path):
    store.append(COMPANIES, frame(COMPANIES, dict(id=7)))
    mistyped_folder = Folder(sheet_folder(tmp_path, "csv", FIRST_SHEET).path, "*.cvs")
    with pytest.raises(ValueError, match="no contacts"):
        contacts.refresh_companies(store, mistyped_folder, "csv")
    assert collect_sorted(store.read(COMPANIES), "id") == [(7,)]


def test_merge_preserves_history_and_is_idempotent(store, frame, tmp_path):
    contacted_company = dict(
        id=40,
        company_name="Beta",
        hr_email=" HR@beta.example",
        sent_timestamp=utc("2024-01-05"),
    )
    store.append(COMPANIES, frame(COMPANIES, contacted_company))
    store.append(LEDGER, frame(LEDGER, dict(id=1, company_id=40)))
    folder = sheet_folder(tmp_path, "parquet", FIRST_SHEET, SECOND_SHEET)
    assert [contacts.merge_contacts(store, folder).added for _ in range(2)] == [2, 0]
    assert collect_sorted(store.read(COMPANIES), "id", "sent_timestamp") == [
        (40, utc("2024-01-05")),
        (41, None),
        (42, None),
    ]
    assert store.read(LEDGER).count() == 1


def test_check_sheets_reports_one_warning_per_issue(spark, tmp_path):
    report = contacts.check_sheets(
        spark, sheet_folder(tmp_path, "parquet", FIRST_SHEET, SECOND_SHEET)
    )
    assert collect_sorted(report.warnings.filter("scope = 'all'"), "warning") == [
        ("Malformed addresses: 1",),
        ("Repeated addresses: 1",),
        ("Rows without a company name: 1",),
    ]


def test_profile_contacts_error_lists_missing_required_columns(frame):
    with pytest.raises(SchemaError, match="company_name, hr_email"):
        profile_contacts(frame(RAW_CONTACTS).drop("company_name", "hr_email"))


def old_company_files(tmp_path, *rows: dict) -> str:
    column_types = {name: pa.string() for name in COMPANIES.columns} | dict(
        id=pa.int64(), email_sent=pa.int32()
    )
    tables = (
        pa.table(
            {name: pa.array([value], column_types[name]) for name, value in row.items()}
        )
        for row in rows
    )
    return write_files(
        tmp_path / "old",
        {f"{n}.parquet": parquet_bytes(table) for n, table in enumerate(tables)},
    )


def test_migration_backfills_missing_columns_but_preserves_stored_nulls(
    store, tmp_path
):
    old_schema_row = dict(id=1, company_name="Acme", hr_email=None)
    newer_schema_row = old_schema_row | dict(id=2, email_sent=None, status=None)
    setup.attach_companies(
        store,
        old_company_files(
            tmp_path,
            old_schema_row,
            newer_schema_row,
            newer_schema_row | dict(id=3, position=""),
        ),
    )
    attached_paths = store.paths(COMPANIES)
    with stopped():
        contacts.migrate_companies(store)
    assert store.paths(COMPANIES) == attached_paths

    for _ in range(2):
        contacts.migrate_companies(store)
        assert collect_sorted(
            store.read(COMPANIES), "id", "email_sent", "status", "position"
        ) == [
            (1, 0, "pending", "Software Engineer"),
            (2, None, None, "Software Engineer"),
            (3, None, None, ""),
        ]


@pytest.mark.parametrize("lacking", ["id", "company_name", "hr_email"])
def test_migration_fails_if_any_file_is_missing_required_column(
    store, tmp_path, lacking
):
    complete_row = dict(id=1, company_name="Acme", hr_email="hr@acme.example")
    incomplete_row = {
        name: value for name, value in complete_row.items() if name != lacking
    }
    setup.attach_companies(
        store, old_company_files(tmp_path, complete_row, incomplete_row)
    )
    with pytest.raises(Exception, match=f"missing required columns {lacking}"):
        contacts.migrate_companies(store)
