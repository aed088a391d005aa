"""Explicit table schemas and storage layouts. The library never infers column types from data."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.functions.times import to_utc_date

# Ranges of about a million ids are assigned to partitions round-robin, so recent ids fall in one or two partitions.
_ID_RANGE_BITS, _ID_PARTITIONS = 20, 256

# Number of partitions in a hash-partitioned table.
_HASH_PARTITIONS = 64

# Partition for rows with a null date in a date-partitioned table.
UNDATED_PARTITION = "undated"


class SchemaError(ValueError):
    """A required table or column is missing."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise a SchemaError listing the missing required columns, if there are any."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise SchemaError(
            f"{source_name}: missing required columns {', '.join(missing)}"
        )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    An upsert replaces all stored rows whose `key` matches an incoming row. A table with `day_column` is
    partitioned by the UTC day of that timestamp or date, one with `range_column` by ranges of that id, and one with
    `hash_column` by a hash of that value. If `lookup_column` is set, files are sorted by it and include Bloom filters
    on it, so that point lookups can skip unrelated data.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()
    day_column: str | None = None
    range_column: str | None = None
    hash_column: str | None = None
    lookup_column: str | None = None
    file_format: str = "parquet"

    @property
    def partition_column(self) -> str | None:
        return self.day_column or self.range_column or self.hash_column

    def partition(self) -> Column:
        """Return the expression for a row's partition value. Days sort chronologically, with undated rows last."""
        if self.day_column:
            day = (
                F.col(self.day_column)
                if self.types[self.day_column] == "date"
                else to_utc_date(self.day_column)
            )
            return F.coalesce(day.cast("string"), F.lit(UNDATED_PARTITION))
        if self.range_column:
            return F.pmod(
                F.shiftright(F.zeroifnull(self.range_column), _ID_RANGE_BITS),
                _ID_PARTITIONS,
            ).cast("string")
        if self.hash_column:
            return F.pmod(F.xxhash64(self.hash_column), _HASH_PARTITIONS).cast("string")
        return F.lit("all")

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def project(self, rows: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to the declared types."""
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.types.items()
        )
        return spark.range(1).selectExpr(*null_columns).limit(0)


RAW_CONTACTS = Table(
    "raw_contacts",
    dict(
        src_file="string",
        src_row="bigint",
        company_name="string",
        hr_email="string",
        website="string",
        location="string",
        industry="string",
        company_size="string",
        founded_year="string",
        position="string",
    ),
)

# These two columns form a contact's natural key; all other sheet columns are optional.
CONTACT_KEY = ("company_name", "hr_email")
SHEET_ORDER = ("src_file", "src_row")
SHEET_COLUMNS = tuple(name for name in RAW_CONTACTS.columns if name not in SHEET_ORDER)

COMPANIES = Table(
    "companies",
    dict(
        id="bigint",
        company_name="string",
        hr_email="string",
        website="string",
        location="string",
        industry="string",
        company_size="string",
        founded_year="int",
        email_sent="int",
        sent_timestamp="timestamp",
        status="string",
        error_message="string",
        position="string",
    ),
    key=("id",),
    range_column="id",
)

DEFAULT_POSITION = "Software Engineer"
# Defaults for company columns that are missing from the source; other missing columns become null.
COMPANY_DEFAULTS = {"email_sent": 0, "status": "pending", "position": DEFAULT_POSITION}

LEDGER = Table(
    "sent_emails",
    dict(
        id="bigint",
        campaign_id="bigint",
        company_id="bigint",
        company_name="string",
        hr_email="string",
        template_used="string",
        sent_date="timestamp",
        status="string",
        error_message="string",
        is_followup="boolean",
    ),
    key=("id",),
    day_column="sent_date",
    lookup_column="company_id",
)

CAMPAIGNS = Table(
    "campaigns",
    dict(
        id="bigint",
        name="string",
        template_used="string",
        start_date="timestamp",
        end_date="timestamp",
        total_companies="bigint",
        total_sent="bigint",
        total_failed="bigint",
        success_rate="double",
        status="string",
    ),
    key=("id",),
)

SCHEDULED_CAMPAIGNS = Table(
    "scheduled_campaigns",
    dict(
        id="bigint",
        name="string",
        template_used="string",
        scheduled_time="timestamp",
        config_json="string",
        created_date="timestamp",
        status="string",
    ),
    key=("id",),
)

PERFORMANCE_METRICS = Table(
    "performance_metrics",
    dict(
        id="bigint",
        campaign_id="bigint",
        metric_date="date",
        emails_sent="bigint",
        emails_failed="bigint",
        bounce_rate="double",
        avg_send_time="double",
    ),
)

SEND_LOG = Table(
    "send_log",
    dict(
        sender_email="string",
        recipient_email="string",
        date_sent="timestamp",
        status="string",
        company_name="string",
    ),
    day_column="date_sent",
    file_format="csv",
)

SENDER_ACCOUNTS = Table(
    "sender_accounts",
    dict(
        pos="bigint",
        id="string",
        sender_email="string",
        smtp_server="string",
        smtp_port="int",
        use_tls="boolean",
        daily_limit_range="array<int>",
        batch_delay="int",
        max_retries="int",
        enabled="boolean",
    ),
    key=("pos",),
)

EXHAUSTED_SENDERS = Table(
    "exhausted_senders", dict(sender_email="string", exhausted_at="timestamp")
)

DELIVERY_ATTEMPTS = Table(
    "delivery_attempts",
    dict(
        attempt_id="bigint",
        message_id="bigint",
        company_id="bigint",
        sender_email="string",
        ts="timestamp",
        error_text="string",
    ),
)

SEND_OUTCOMES = Table(
    "send_outcomes",
    dict(
        message_id="bigint",
        company_id="bigint",
        sender_email="string",
        ts="timestamp",
        success="boolean",
        error="string",
        exhausted="boolean",
    ),
)

AUDIT_LINES = Table(
    "audit_lines",
    dict(log_file="string", line_no="bigint", kind="string", line="string"),
)

MAIL_TEMPLATES = Table(
    "mail_templates",
    dict(
        name="string",
        subject="string",
        body="string",
        is_html="boolean",
        attachments="array<string>",
    ),
    key=("name",),
)

DATA_FILES = Table(
    "data_files",
    dict(
        path="string",
        kind="string",
        modified_at="timestamp",
        size_bytes="bigint",
        content="binary",
    ),
)

HOST_FILES = Table("host_files", DATA_FILES.types)

OUTBOX = Table(
    "outbox",
    dict(
        run_at="timestamp",
        company_id="bigint",
        sender_email="string",
        recipient_email="string",
        subject="string",
        body="string",
        is_html="boolean",
        attachment="string",
    ),
)

# Messages from externally planned runs. They already have ids and are not written to the outbox.
ADOPTED_MESSAGES = Table(
    "adopted_messages",
    dict(run_at="timestamp", message_id="bigint", company_id="bigint"),
)

# Per-company reconciliation of the companies table against the ledger for the most recently recorded run.
RUN_CHECK = Table(
    "run_check",
    dict(
        company_id="bigint",
        company_status="string",
        company_time="timestamp",
        ledger_status="string",
        ledger_time="timestamp",
        ledger_rows="bigint",
        ledger_mismatches="bigint",
        verdict="string",
    ),
)

# Messages that have already been processed, used to keep reruns and redeliveries idempotent.
RECORDED_OUTCOMES = Table(
    "recorded_outcomes", SEND_OUTCOMES.types, lookup_column="company_id"
)
TRACKED_MESSAGES = Table(
    "tracked_messages", dict(message_id="bigint", campaign_id="bigint", status="string")
)
TRACKED_DELIVERIES = Table(
    "tracked_deliveries", dict(campaign_id="bigint", fingerprint="string")
)

# Records imported from external send logs, with their source file paths.
IMPORTED_SEND_LOG = Table(
    "imported_send_log", dict(path="string") | SEND_LOG.types, day_column="date_sent"
)

# Imported templates with their source paths and required placeholders. Names are not unique across folders.
TEMPLATE_FILES = Table(
    "template_files",
    dict(path="string", **MAIL_TEMPLATES.types, placeholders="array<string>"),
)

# Rejected or quarantined input, with the reason.
REJECTED_WORKBOOKS = Table("rejected_workbooks", dict(path="string", reason="string"))
REJECTED_REQUESTS = Table("rejected_requests", dict(path="string", reason="string"))
REJECTED_ACCOUNT_FILES = Table(
    "rejected_account_files", dict(path="string", reason="string")
)
REJECTED_LOG_RECORDS = Table(
    "rejected_log_records", dict(path="string", record="string", reason="string")
)
REJECTED_TEMPLATES = Table("rejected_templates", dict(path="string", reason="string"))
REJECTED_SENDS = Table(
    "rejected_sends", dict(campaign_id="bigint", **SEND_LOG.types, reason="string")
)
UNRECOVERED_SENDS = Table("unrecovered_sends", SEND_LOG.types | dict(reason="string"))
QUARANTINED_LEDGER = Table(
    "quarantined_sent_emails", LEDGER.types | dict(fault="string")
)

REPAIR_LOG = Table(
    "repair_log",
    dict(
        repaired_at="timestamp",
        table_name="string",
        id="bigint",
        fault="string",
        action="string",
        old_status="string",
    ),
)

# Tables that the batch jobs persist in a store.
STORED_TABLES = (
    COMPANIES,
    LEDGER,
    CAMPAIGNS,
    SCHEDULED_CAMPAIGNS,
    PERFORMANCE_METRICS,
    SEND_LOG,
    SENDER_ACCOUNTS,
    EXHAUSTED_SENDERS,
    AUDIT_LINES,
    MAIL_TEMPLATES,
    OUTBOX,
    ADOPTED_MESSAGES,
    RUN_CHECK,
    RECORDED_OUTCOMES,
    TRACKED_MESSAGES,
    TRACKED_DELIVERIES,
    IMPORTED_SEND_LOG,
    TEMPLATE_FILES,
    REJECTED_WORKBOOKS,
    REJECTED_REQUESTS,
    REJECTED_ACCOUNT_FILES,
    REJECTED_LOG_RECORDS,
    REJECTED_TEMPLATES,
    REJECTED_SENDS,
    UNRECOVERED_SENDS,
    QUARANTINED_LEDGER,
    REPAIR_LOG,
)
