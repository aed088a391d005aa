"""Parse operator-maintained JSON files: sender accounts, saved run state and campaign requests.

Inputs are DataFrames with `path` and `content` columns, from `Folder.files` or from an archive table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.functions.json_values import (
    json_integer,
    json_string,
    parse_json_document,
)
from postwright.functions.text import or_default
from postwright.functions.times import parse_timestamp
from postwright.operators.relational import union_by_name
from postwright.tables import SENDER_ACCOUNTS

RUN_STATE_KINDS = ("exhausted", "progress")

# The schema omits the password, so it is never decoded.
_ACCOUNT_FIELDS = ", ".join(
    f"{name}: {data_type}"
    for name, data_type in SENDER_ACCOUNTS.types.items()
    if name != "pos"
)


def parse_account_files(files_df: DataFrame) -> DataFrame:
    """Return each file's `path` and parsed `document`, which is null unless the file is a single JSON object."""
    document = parse_json_document(
        F.col("content"), f"struct<email_accounts: array<struct<{_ACCOUNT_FIELDS}>>>"
    )
    return files_df.select("path", document.alias("document"))


def extract_account_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per account, with its file path and zero-based position in the list."""
    exploded_df = parsed_df.select(
        "path", F.posexplode("document.email_accounts").alias("pos", "account")
    )
    return exploded_df.select("path", "pos", "account.*")


def rejected_account_files(parsed_df: DataFrame) -> DataFrame:
    """Return the path and rejection reason of files without a readable account list, exposing none of their content."""
    reason = F.when(F.col("document").isNull(), "not a JSON object").otherwise(
        "no email_accounts list"
    )
    return parsed_df.filter(F.col("document.email_accounts").isNull()).select(
        "path", reason.alias("reason")
    )


def parse_run_states(files_df: DataFrame) -> DataFrame:
    """Return each folder's exhausted senders and cursor, from files of `kind` 'exhausted' and 'progress'.

    A missing or corrupt file falls back to the initial state: no senders and cursor 0.
    """
    kind, content = F.col("kind"), F.col("content")
    senders = F.when(
        kind == "exhausted",
        F.transform(parse_json_document(content, "array<variant>"), json_string),
    )
    progress = F.when(
        kind == "progress",
        parse_json_document(content, "struct<last_processed_id: variant>"),
    )
    name_length = F.length(F.substring_index("path", "/", -1))
    folder = F.left("path", F.length("path") - name_length - 1).alias("folder")
    # Read content only for state files; all other files contribute just their path.
    state_df = files_df.filter(kind.isin(*RUN_STATE_KINDS)).select(
        folder,
        json_integer(progress["last_processed_id"]).alias("cursor"),
        senders.alias("senders"),
    )
    return (
        union_by_name(
            state_df.withColumn("sender", F.explode_outer("senders")),
            files_df.select(folder),
        )
        .groupBy("folder")
        .agg(
            F.sort_array(F.collect_set("sender")).alias("exhausted_senders"),
            or_default(F.max("cursor"), 0).alias("last_processed_id"),
        )
    )


def parse_campaign_requests(files_df: DataFrame) -> DataFrame:
    """Return one row per request file. Missing or invalid fields are null."""
    fields = "name: variant, template: string, scheduled_time: string, total_companies: variant"
    request = F.col("request")
    return files_df.withColumn(
        "request", parse_json_document(F.col("content"), f"struct<{fields}>")
    ).select(
        "path",
        "modified_at",
        json_string(request["name"]).alias("name"),
        request["template"].alias("template"),
        parse_timestamp(request["scheduled_time"], separator="T").alias(
            "scheduled_time"
        ),
        request["total_companies"].try_cast("bigint").alias("total_companies"),
        F.when(request.isNotNull(), F.col("content").cast("string")).alias(
            "config_json"
        ),
    )
