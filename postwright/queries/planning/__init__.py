"""Queries for the send queue, sender assignment, scheduling and message rendering."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.functions.times import DailySchedule
from postwright.operators import content, history, planning
from postwright.operators.accounts import get_available_senders
from postwright.operators.content import IndustryWording, SenderProfile, Tailoring
from postwright.plans import daily_run
from postwright.plans.run_state import CURSOR
from postwright.queries.snapshot import (
    AS_OF,
    NEXT_RUN,
    TODAY,
    read,
    read_tables,
    create_scratch_store,
)
from postwright.sources.templates import find_template
from postwright.tables import (
    COMPANIES,
    CONTACT_KEY,
    EXHAUSTED_SENDERS,
    LEDGER,
    MAIL_TEMPLATES,
    SEND_LOG,
    SENDER_ACCOUNTS,
)

CALENDAR_START = NEXT_RUN.date() + timedelta(days=1)

# Fictional applicant profile for previewing personalized templates.
SAMPLE_TAILORING = Tailoring(
    SenderProfile(
        name="Nika Tolvane", role="Analyst", experience="7 years", skills="C++, R&D"
    ),
    {
        "technology": IndustryWording("I ship software", "platforms"),
        "finance": IndustryWording("I know payments", "risk"),
        "general": IndustryWording("I learn fast", "engineering"),
    },
)


def pending_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return every pending company with its queue position."""
    return planning.build_pending_queue(read(spark, folder, COMPANIES))


def queue_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Check the queue for companies that are invalid, already contacted, consistently failing or duplicated."""
    return history.validate_queue(*read_tables(spark, folder, COMPANIES, LEDGER))


def assign_senders(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Assign the entire queue to the available senders in round-robin order."""
    senders_df = get_available_senders(
        *read_tables(spark, folder, SENDER_ACCOUNTS, EXHAUSTED_SENDERS), as_of
    )
    return planning.assign_senders(pending_queue(spark, folder), senders_df).select(
        F.col("id").alias("company_id"),
        "queue_no",
        *CONTACT_KEY,
        "position",
        "sender_pos",
        "sender_email"
    )


def daily_run_outbox(
    spark: SparkSession, folder: str, run_at: datetime = NEXT_RUN, cursor: int = 20
) -> DataFrame:
    """Return the rendered outbox messages for the next run. `cursor` is used only if the store has no saved cursor."""
    store = create_scratch_store(
        spark, folder, COMPANIES, SENDER_ACCOUNTS, EXHAUSTED_SENDERS, MAIL_TEMPLATES
    )
    store.save_state(CURSOR, store.state.get(CURSOR, cursor))
    outbox_df = daily_run.write_outbox(store, run_at)
    return outbox_df.select(
        "company_id", "sender_email", "recipient_email", "subject", "body"
    )


def scheduled_run_calendar(
    spark: SparkSession, folder: str, start: date = CALENDAR_START
) -> DataFrame:
    """Assign a weekday run and a sender to every company in the backlog."""
    return daily_run.plan_calendar(
        create_scratch_store(spark, folder, COMPANIES, SENDER_ACCOUNTS), start
    )


def capped_sender_rotation(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Assign the backlog round-robin, removing each sender from the rotation once it reaches its daily quota."""
    return planning.assign_senders_with_caps(
        *read_tables(spark, folder, COMPANIES, SENDER_ACCOUNTS, SEND_LOG), as_of
    )


def capacity_plan(spark: SparkSession, folder: str, start: date = TODAY) -> DataFrame:
    """Compute the days, batches and pauses needed to clear the backlog, per industry and overall."""
    return planning.build_capacity_plan(read(spark, folder, COMPANIES), start)


def render_messages(
    spark: SparkSession, folder: str, template: str = "job_inquiry"
) -> DataFrame:
    """Render a template's subject and body for every company."""
    companies_df, templates_df = read_tables(spark, folder, COMPANIES, MAIL_TEMPLATES)
    messages_df = content.render_messages(
        companies_df, find_template(templates_df, template)
    )
    return messages_df.select(
        F.col("id").alias("company_id"), "subject", "body", "is_html"
    )


def personalize_messages(
    spark: SparkSession,
    folder: str,
    template: str = "industry_pitch",
    tailoring: Tailoring | None = None,
) -> DataFrame:
    """Render a message for every company, personalized by industry and signed with the sender's profile."""
    companies_df, templates_df = read_tables(spark, folder, COMPANIES, MAIL_TEMPLATES)
    messages_df = content.personalize_messages(
        companies_df, find_template(templates_df, template), tailoring or Tailoring()
    )
    return messages_df.select(
        F.col("id").alias("company_id"), "industry_group", "body", "keywords"
    )


def tailored_outbox(
    spark: SparkSession,
    folder: str,
    run_at: datetime = NEXT_RUN,
    template: str = "industry_pitch",
    tailoring: Tailoring | None = None,
) -> DataFrame:
    """Build the outbox for the entire queue from a personalized template, filling every known placeholder."""
    store = create_scratch_store(
        spark, folder, COMPANIES, SENDER_ACCOUNTS, EXHAUSTED_SENDERS, MAIL_TEMPLATES
    )
    tailoring = tailoring or SAMPLE_TAILORING
    outbox_df = daily_run.write_outbox(
        store, run_at, template=template, tailoring=tailoring, whole_queue=True
    )
    return outbox_df.select(
        "company_id", "sender_email", "recipient_email", "subject", "body"
    )


def next_run_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next scheduler slot after each send, which is the earliest time for a retry or follow-up."""
    sends_df = read(spark, folder, LEDGER).select("id", "sent_date")
    return planning.add_next_run_slots(sends_df, "sent_date", DailySchedule()).drop(
        "sent_date"
    )
