"""Generate small random tables covering the edge cases that their schemas allow.

All data is synthetic, including the passwords and the corrupt files and lines. Values are drawn from short lists to
produce duplicate keys, tied and boundary timestamps, and skew (one hot key holds about a third of the rows).
"""

import csv
import io
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from postwright import tables
from tests.building import arrow_table, utc, build_workbook

NAMES = [
    *(
        "Acme",
        "ACME",
        " Acme\xa0",
        "Acne",
        "Acmes",
        "Acm",
        "Confidential",
        "",
        " ",
        "Zoë 株式会社",
        "Zoë 株式会🦊",
    ),
    *(
        'The "Best", Inc.',
        "Two\nLines",
        "Two\r\nLines",
        "Back\\slash\\",
        "$1 Store",
        "#hash",
        '""',
        "￮",
    ),
    *(
        "{hr_email}",
        "{position} & {company_name}",
        "hr_name",
        "{hr_",
        "N/A",
        "x" * 300,
        "x" * 150 + "y" + "x" * 150,
    ),
]
ADDRESSES = [
    *(
        "hr@acme.example",
        "HR@Acme.example",
        "\thr@acme.example\u2003",
        "hr@acme.example (ask first)",
        "",
        "  ",
    ),
    *(
        "jobs@acme.example",
        "a@b@acme.example",
        "nobody",
        "hr@",
        "@",
        "hr@acme.x",
        "zoë@bücher.example",
        "{position}",
    ),
]
SENDERS = [
    *(
        "relay@bigmail.example",
        "Relay@BIGMAIL.example",
        "a@postbox.example",
        "b@gmail.com",
        "c@sub.gmail.com",
    ),
    *("d@outlook.com ", "e@tinymail.example", "gmail.com", ""),
]
INDUSTRIES = [
    "Technology",
    "Energy Technology",
    "FinTech",
    "RETAIL",
    "Multimedia",
    "Farming",
    "",
    " \t",
]
POSITIONS = ["Tester", "", " ", "{company_name}", "{hr_name}"]
YEARS = ["1998", "1998.0", " 2001\n", "1998.00", "98", "unknown", "", "١٩٩٨", "0042"]
STATUSES = ["sent"] * 5 + [
    "failed",
    "failed",
    "pending",
    "SENT",
    "success",
    "bounced",
    "",
]
TEMPLATES = ["job_inquiry", "default", "Default", ""]
ERRORS = ["Failed", "", 'said "no",\nand hung up']
SMTP_REPLIES = [
    None,
    None,
    "timed out",
    "timed out",
    "",
    "rate-limited",
    "first line\nDaily QUOTA",
    "5500 ms, rate limit",
]
CAMPAIGN_NAMES = [
    "default",
    "Default",
    "",
    " spring",
    "spring",
    "a,b\n",
    "All Campaigns",
    "unknown",
    "été",
]
ATTACHMENTS = [
    "cv.pdf",
    "x/CV.PDF",
    "x/.pdf",
    "x/..doc",
    "v1.txt/README",
    "x/cv.",
    "x/a\nb.png",
    "x/tool.exe",
]
SIZES = [
    0,
    1,
    1023,
    1024,
    1280,
    1792,
    1024**2 - 1,
    5 * 1024**2,
    5 * 1024**2 + 1,
    1024**4,
]

# Timestamps cluster around midnight, retention cutoffs, the daily scheduled time and the end of a sender's cooldown.
ANCHOR_TIMES = [
    *(
        "2023-12-01",
        "2023-12-31",
        "2024-01-21",
        "2024-01-26 09:00",
        "2024-01-28 04:30",
        "2024-01-29 23:59:59",
    ),
    *(
        "2024-01-30",
        "2024-01-30 09:00",
        "2024-01-30 09:00",
        "2024-01-30 12:30",
        "2024-01-31",
        "1970-01-01",
    ),
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    1,
    -1,
    0.5,
    -0.25,
    19,
    20,
    21,
    59,
    60,
    61,
    1800,
    1801,
    1861,
    -1800,
    -86400,
]

MESSAGES = (
    ["Campaign STARTED"] * 3
    + ["Campaign ENDED"] * 2
    + ["Campaign ERROR: ", "Campaign ERROR: a - b\nc"]
)
OTHER_MESSAGES = ["Campaign STARTED ", "campaign ended", "Stop requested", ""]
FAILED_LOGINS = ["admin - FAIL"] * 12 + [" - FAIL", "a - b - FAIL"] * 3
LOGINS = [*FAILED_LOGINS, "admin - SUCCESS", " - SUCCESS", "FAIL", "a - FAIL\n"]
INVALID_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-01-30 24:00:00",
    "2024-1-30 10:00:000",
    "2024-01-30T10:00:00",
    "",
]

BODY = (
    "p { margin: 0 } {{company_name}} {company_name}name} {hr_email} {hr_name} {position} {Position} {team} $1 \\1 "
    "{industry}|{location}|{company_size} {sender_name} {sender_role} {sender_experience} {sender_skills} "
    "{sender_location} {industry_note} {role_interest} {company_name}"
)
MAIL_TEMPLATES = [
    dict(
        name="job_inquiry",
        subject="{position} {{company_name}} {hr_email} {position}",
        body=BODY,
    ),
    dict(
        name="industry_pitch",
        subject="",
        body=BODY,
        is_html=False,
        attachments=["cv.pdf", "lost.pdf", None],
    ),
]


class _RowGenerator:
    """Generate random rows for each table. `size` is the number of companies."""

    def __init__(self, seed: int, size: int):
        self.random, self.size = Random(seed), size
        self.company_ids, self.campaign_ids = self.ids(size), self.ids(
            len(CAMPAIGN_NAMES) if size else 0
        )

    def ids(self, count: int) -> list[int]:
        """Sample unique, non-contiguous IDs, ranging from negative values to values that lose precision as doubles."""
        return self.random.sample(
            [*range(-3, 2 * count), *range(2**60, 2**60 + count // 2)], count
        )

    def one(self, values: list):
        return self.random.choice(values)

    def maybe(self, values: list):
        return self.one(values) if self.random.random() > 0.12 else None

    def hot(self, values: list, sampler=None):
        return (
            values[0]
            if self.random.random() < 1 / 3
            else (sampler or self.maybe)(values)
        )

    def time(self) -> datetime:
        return utc(self.one(ANCHOR_TIMES)) + timedelta(seconds=self.one(OFFSET_SECONDS))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.sample(rows, len(rows) // 5)

    def contact(self) -> dict:
        return dict(
            company_name=self.hot(NAMES),
            hr_email=self.hot(ADDRESSES),
            website=self.maybe(["acme.example", ""]),
            location=self.maybe(["Remote", "{industry_note}", ""]),
            industry=self.maybe(INDUSTRIES),
            company_size=self.maybe(["1-10", ""]),
            founded_year=self.maybe(YEARS),
            position=self.maybe(POSITIONS),
        )

    def raw_contacts(self) -> list[dict]:
        files = ["b.xlsx", "B.xlsx", "", "￮.xlsx", "🦊.xlsx"]
        return [
            self.contact() | dict(src_file=self.one(files), src_row=row)
            for row in self.ids(2 * self.size)
        ]

    def companies(self) -> list[dict]:
        return [
            self.contact()
            | dict(
                id=company_id,
                company_name=self.hot(NAMES, self.one),
                founded_year=self.maybe([1998, 0]),
                email_sent=self.maybe([0, 0, 1]),
                sent_timestamp=self.one([self.time(), None]),
                status=self.maybe(STATUSES),
                error_message=self.maybe(ERRORS),
            )
            for company_id in self.company_ids
        ]

    def sent_emails(self) -> list[dict]:
        return [
            dict(
                id=row_id,
                campaign_id=self.hot([*self.campaign_ids, -99]),
                company_id=self.hot([*self.company_ids[::2], -99]),
                company_name=self.hot(NAMES),
                hr_email=self.hot(ADDRESSES),
                template_used=self.maybe(TEMPLATES),
                sent_date=self.maybe([self.time()]),
                status=self.maybe(STATUSES),
                error_message=self.maybe(ERRORS),
                is_followup=self.maybe([False, False, True]),
            )
            for row_id in self.ids(4 * self.size)
        ]

    def campaigns(self) -> list[dict]:
        return [
            dict(
                id=campaign_id,
                name=name,
                template_used=self.maybe(TEMPLATES),
                start_date=self.maybe([self.time()]),
                end_date=self.maybe([self.time()]),
                total_companies=self.maybe([0, 7, 500, 10**9]),
                total_sent=self.maybe([0, 12]),
                total_failed=self.maybe([0, 3]),
                success_rate=self.maybe([0.0, 3.125, 3.375, 2.675, 99.999]),
                status=self.maybe(
                    ["completed", "completed", "completed", "active", "Completed"]
                ),
            )
            for campaign_id, name in zip(self.campaign_ids, CAMPAIGN_NAMES)
        ]

    def log_record(self) -> dict:
        return dict(
            sender_email=self.hot(SENDERS),
            recipient_email=self.hot(ADDRESSES),
            date_sent=self.maybe([self.time()]),
            status=self.maybe(["success", "success", "failed", "succ"]),
            company_name=self.hot(NAMES),
        )

    def send_log(self) -> list[dict]:
        noon = utc("2024-01-29 12:00")
        burst = [
            dict(sender_email="gmail.com", date_sent=noon + timedelta(seconds=n // 2))
            for n in range(self.size)
        ]
        return self.with_copies(
            [
                self.log_record() | overrides
                for overrides in [{}] * 3 * self.size + burst
            ]
        )

    def account(self) -> dict:
        return dict(
            id=self.maybe(["first", ""]),
            sender_email=self.maybe(
                [*SENDERS, "idle@tinymail.example", "spare@tinymail.example"]
            ),
            smtp_server=self.maybe(["smtp.tinymail.example", ""]),
            smtp_port=self.maybe([0, 465]),
            use_tls=self.maybe([True, False]),
            daily_limit_range=self.maybe(
                [[], [None, 5], [0, 1], [-1], [3, 9], [14, 20], [14], [2**31 - 1]]
            ),
            batch_delay=self.maybe([-1, 0, 1, 20, 60, 2**31 - 1]),
            max_retries=self.maybe([-1, 0, 1, 3, 5]),
            enabled=self.maybe([True, True, False]),
        )

    def sender_accounts(self) -> list[dict]:
        return [self.account() | dict(pos=pos) for pos in self.ids(self.size // 5)]

    def exhausted_senders(self) -> list[dict]:
        return [
            dict(sender_email=self.one(SENDERS), exhausted_at=self.time())
            for _ in range(self.size // 10)
        ]

    def message(self) -> dict:
        return dict(
            company_id=self.hot([*self.company_ids, -99]),
            sender_email=self.hot(SENDERS, self.one),
            ts=self.time(),
        )

    def delivery_attempts(self) -> list[dict]:
        message_ids = self.ids(self.size)

        def make_attempt(attempt_id: int) -> dict:
            return dict(
                attempt_id=attempt_id,
                message_id=self.hot(message_ids, self.one),
                error_text=self.one(SMTP_REPLIES),
            )

        return self.with_copies(
            [self.message() | make_attempt(n) for n in self.ids(4 * self.size)]
        )

    def send_outcomes(self) -> list[dict]:
        def make_outcome() -> dict:
            quota_exhausted = self.one([False, False, False, True])
            return dict(
                success=self.one([True, False]),
                error=self.maybe(ERRORS),
                exhausted=quota_exhausted,
            )

        return self.with_copies(
            [
                self.message() | make_outcome() | dict(message_id=n)
                for n in self.ids(2 * self.size)
            ]
        )

    def audit_line(self, line_no: int) -> dict:
        kind = self.one(["run", "run", "login", "login", "other"])
        local_time = utc(f"2024-01-{self.one([12, 13, 19, 22, 29])} 14:30") + timedelta(
            seconds=self.one(OFFSET_SECONDS)
        )
        timestamp = self.one(
            [f"{local_time:%Y-%m-%d %H:%M:%S}"] * 30 + INVALID_TIMESTAMPS
        )
        line = f"{timestamp} - {self.one(LOGINS if kind == 'login' else MESSAGES + OTHER_MESSAGES)}"
        log_file = self.hot(["a.log", "A.log", "", "b.log", "c.log"], self.one)
        return dict(
            log_file=log_file,
            line_no=line_no,
            kind=kind,
            line=self.one([line] * 20 + [line[:21], ""]),
        )

    def audit_lines(self) -> list[dict]:
        return [self.audit_line(line_no) for line_no in self.ids(5 * self.size)]

    def damaged(self, content: bytes) -> bytes | None:
        return self.one(
            [content] * 12 + [content[:-1], content[: len(content) // 2], b"", None]
        )

    def json_file(self, value) -> bytes | None:
        text = json.dumps(
            value, indent=self.one([None, 1]), ensure_ascii=self.one([True, False])
        )
        return self.damaged(
            self.one(
                [text] * 16 + [f"{text} trailing", text * 2, f"[{text}]", "null", "7"]
            ).encode()
        )

    def partial(self, fields: dict) -> dict:
        return {
            name: value for name, value in fields.items() if self.random.random() > 0.1
        }

    def workbook_file(self) -> bytes | None:
        header = list(self.partial(self.contact() | dict(notes=None)))
        self.random.shuffle(header)
        rows = [
            self.contact() | dict(notes=self.maybe([3.5, "NULL"]))
            for _ in range(self.one([0, 5, 20]))
        ]
        return self.damaged(
            build_workbook(
                header, *([row[name] for name in header] for row in rows), [], ["n/a"]
            )
        )

    def send_log_file(self) -> bytes | None:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.one(["\n", "\r\n"]))
        writer.writerow(tables.SEND_LOG.columns)
        for _ in range(self.one([0, 30])):
            timestamp = self.one(
                [f"{self.time():%Y-%m-%d %H:%M:%S}"] * 20 + INVALID_TIMESTAMPS
            )
            fields = list((self.log_record() | dict(date_sent=timestamp)).values())
            writer.writerow(
                self.one(
                    [fields] * 10
                    + [fields[:3], fields[:4], [*fields, ""], fields * 2, []]
                )
            )
        return self.one([buffer.getvalue().encode()] * 8 + [b"", None])

    def request(self) -> dict:
        return dict(
            name=self.maybe([*CAMPAIGN_NAMES, "autumn", "Autumn", 'say "hi"', 7]),
            template=self.maybe(TEMPLATES),
            scheduled_time=self.maybe(
                ["2024-02-01T09:00:00"] * 6
                + ["2024-02-30T09:00:00", "2024-02-01 09:00:00"]
            ),
            total_companies=self.maybe([0, 120]),
            extra={"nested": [1, None]},
        )

    def data_files(self) -> list[dict]:
        def make_accounts() -> list[dict]:
            return [
                self.partial(self.account() | dict(sender_password="made-up"))
                for _ in range(self.one([0, 3]))
            ]

        factories = {
            "workbook": self.workbook_file,
            "send_log": self.send_log_file,
            "accounts": lambda: self.json_file(
                self.partial(dict(email_accounts=make_accounts()))
            ),
            "exhausted": lambda: self.json_file(
                self.random.choices(SENDERS, k=self.one([0, 3]))
            ),
            "progress": lambda: self.json_file(
                dict(last_processed_id=self.maybe([-5, 20, 2**60, 2.5, "30"]))
            ),
            "campaign": lambda: self.json_file(self.partial(self.request())),
        }
        folders = [
            "",
            "desk/",
            "Desk/",
            "desk/old 100%+/",
            "../",
            "/",
            "_hidden/.",
            "été [1]*/",
            "deep/" * 60,
        ]
        files = [
            dict(
                path=f"{self.one(folders)}{kind}{n}",
                kind=kind,
                size_bytes=0,
                content=make_content(),
            )
            for kind, make_content in factories.items()
            for n in range(self.size // 5)
        ]
        paths = (
            [f"{folder}{path}" for folder in ("", "more/") for path in ATTACHMENTS]
            if self.size
            else []
        )
        files += [
            dict(path=path, kind="attachment", size_bytes=self.one(SIZES))
            for path in paths
        ]
        return [file | dict(modified_at=self.time()) for file in files]


def write_snapshot(folder: Path, seed: int, size: int = 120) -> str:
    """Write all twelve tables to Parquet in random row order. With `size=0`, only the templates table has rows."""
    generator = _RowGenerator(seed, size)
    rows_by_table = {
        tables.RAW_CONTACTS: generator.raw_contacts(),
        tables.COMPANIES: generator.companies(),
        tables.LEDGER: generator.sent_emails(),
        tables.CAMPAIGNS: generator.campaigns(),
        tables.SEND_LOG: generator.send_log(),
        tables.SENDER_ACCOUNTS: generator.sender_accounts(),
        tables.EXHAUSTED_SENDERS: generator.exhausted_senders(),
        tables.DELIVERY_ATTEMPTS: generator.delivery_attempts(),
        tables.SEND_OUTCOMES: generator.send_outcomes(),
        tables.AUDIT_LINES: generator.audit_lines(),
        tables.MAIL_TEMPLATES: MAIL_TEMPLATES,
        tables.DATA_FILES: generator.data_files(),
    }
    for table, rows in rows_by_table.items():
        pq.write_table(
            arrow_table(table, generator.random.sample(rows, len(rows))),
            folder / f"{table.name}.parquet",
        )
    return str(folder)
