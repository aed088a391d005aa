"""End-to-end CLI tests, from file ingestion to reporting."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postwright import cli
from postwright.queries import get_all_queries
from postwright.tables import CONTACT_KEY, DELIVERY_ATTEMPTS, SEND_LOG
from tests.building import arrow_table, parquet_bytes, utc, build_workbook, write_files


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a function that runs a CLI command, expanding `~` to `tmp_path`, and returns its stdout."""

    def run(command_line: str) -> str:
        cli.run(
            spark,
            cli.build_parser().parse_args(
                [arg.replace("~", str(tmp_path)) for arg in command_line.split()]
            ),
        )
        return capsys.readouterr().out

    return run


def test_daily_workflow_from_ingestion_to_reports(command, tmp_path):
    attempt = dict(
        attempt_id=1,
        message_id=1,
        company_id=1,
        sender_email="me@x.example",
        ts=utc("2024-01-31 09:01"),
    )
    files = {
        "in/leads.xlsx": build_workbook(
            CONTACT_KEY, ["Acme", " HR@acme.example"], ["Beta", "hr@beta.example"]
        ),
        "in/accounts.json": json.dumps(
            {"email_accounts": [{"sender_email": "me@x.example"}]}
        ),
        "in/job_inquiry.html": "Dear {company_name}",
        "tries.parquet": parquet_bytes(arrow_table(DELIVERY_ATTEMPTS, [attempt])),
    }
    write_files(tmp_path, files)
    command("init-store ~/store")
    assert "loaded: 2" in command("load-workbooks ~/store ~/in --pattern *.xlsx")
    command("import-accounts ~/store ~/in --pattern *.json")
    command("import-templates ~/store ~/in --pattern *.html")

    command(
        "write-outbox ~/store --run-at 2024-01-31T14:30+05:30 --daily-limit 1 --output ~/outbox"
    )
    [message] = pq.read_table(tmp_path / "outbox").to_pylist()
    assert (message["run_at"], message["body"]) == (
        utc("2024-01-31 09:00"),
        "Dear Acme",
    )

    assert "today_match: True" in command(
        "record-attempts ~/store ~/tries.parquet --as-of 2024-01-31T10:00"
    )
    assert "|2024-01-31|" in command("query daily-trends ~/store --today 2024-01-31")
    assert "me@x.example" in command("query sender-limit-usage ~/store")

    assert "true" in command("query manual-mark-and-sync ~/store")
    queue_output = command("query pending-queue ~/store")
    assert "Beta" in queue_output and "Acme" not in queue_output
    assert "/companies/" in command("compact-store ~/store")


def test_streaming_job_processes_directory_of_csv_files(command, tmp_path):
    record = "me@x.example,hr@acme.example,2024-01-31 09:01:00,failed,Acme"
    logs = {
        f"{n}.csv": newline.join([",".join(SEND_LOG.columns), record, ""])
        for n, newline in enumerate(["\n", "\r\n"])
    }
    write_files(tmp_path / "inbox", logs)
    command("stream-daily-counts ~/live ~/inbox --file-format csv --files-per-batch 1")
    assert "|me@x.example|2024-01-31|2|2|" in command(
        "read-table ~/live sender_daily_counts"
    ).replace(" ", "")


def test_invalid_input_exits_with_error_message(command):
    with pytest.raises(SystemExit, match="missing tables companies"):
        command("backfill-ledger ~/nowhere")


def test_every_job_and_query_prints_help(capsys):
    subcommands = [[job.__name__] for job in cli.JOBS] + [
        ["query", name] for name in get_all_queries()
    ]
    parser = cli.build_parser()
    for subcommand in subcommands:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(
                [*(arg.replace("_", "-") for arg in subcommand), "--help"]
            )
        assert "usage: postwright" in capsys.readouterr().out
