"""Classify delivery attempts and reduce them to one outcome per message."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwright.functions.numbers import percent
from postwright.functions.text import find_first_phrase, or_default
from postwright.operators.accounts import DEFAULT_SETTINGS, get_setting_by_address
from postwright.operators.ordering import PARTIAL_TOP_LIMIT, top_n_per_key
from postwright.operators.relational import (
    replicate_rows,
    skew_safe_join,
    collect_scalar,
    union_by_name,
)
from postwright.session import materialize
from postwright.tables import DELIVERY_ATTEMPTS

# Substrings of an SMTP reply that indicate a problem with the sender account rather than the recipient.
QUOTA_PHRASES = (
    "user limit exceeded",
    "quota",
    "daily limit",
    "550",
    "rate limit",
    "suspicious activity",
)

# An SMTP reply starts with its code: 4xx for a transient failure and 5xx for a permanent one.
REPLY_CODE_PATTERN = r"\A[^0-9A-Za-z]*([45][0-9]{2})(?![0-9])"

ATTEMPT_ORDER = ("ts", "attempt_id")


def _add_attempt_result(attempts: DataFrame, phrases: Sequence[str]) -> DataFrame:
    result = (
        F.when(F.col("error_text").isNull(), "success")
        .when(F.col("matched_phrase").isNotNull(), "exhausted")
        .otherwise("failed")
    )
    return attempts.withColumn(
        "matched_phrase", find_first_phrase("error_text", phrases)
    ).withColumn("result", result)


def classify_errors(
    attempts: DataFrame, phrases: Sequence[str] = QUOTA_PHRASES
) -> DataFrame:
    """Classify each distinct attempt as 'success', 'exhausted' (its reply contains one of `phrases`) or 'failed'."""
    return (
        _add_attempt_result(attempts, phrases)
        .select("attempt_id", "message_id", "result", "matched_phrase")
        .distinct()
    )


def summarize_reply_codes(
    attempts: DataFrame, phrases: Sequence[str] = QUOTA_PHRASES
) -> DataFrame:
    """Count unsuccessful attempts by reply code and matched quota phrase, most frequent first.

    Helps find false positives that put senders in cooldown, such as '550' matching 'timed out after 5500 ms'.
    """
    reply_code = F.regexp_extract("error_text", REPLY_CODE_PATTERN, 1).try_cast("int")
    failures = _add_attempt_result(
        attempts.filter(F.col("error_text").isNotNull()), phrases
    ).withColumn("reply_code", reply_code)
    group_cols = ["reply_code", "result", "matched_phrase"]
    return (
        failures.select("attempt_id", "sender_email", "ts", *group_cols)
        .distinct()
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("tries"),
            F.count_distinct("sender_email").alias("senders"),
            F.max("ts").alias("last_seen"),
        )
        .orderBy(F.desc("tries"), *group_cols)
    )


def classify_attempts(
    attempts: DataFrame, phrases: Sequence[str] = QUOTA_PHRASES
) -> DataFrame:
    """Deduplicate attempts, first replacing `error_text` with `result` to avoid shuffling long replies."""
    detail_cols = [
        name
        for name in DELIVERY_ATTEMPTS.columns
        if name in attempts.columns and name != "error_text"
    ]
    return (
        _add_attempt_result(attempts, phrases).select(*detail_cols, "result").distinct()
    )


def get_first_attempts(attempts: DataFrame, limit: int) -> DataFrame:
    """Return each message's first `limit` attempts (at least one), numbered in `tries_used`."""
    return top_n_per_key(
        attempts, ["message_id"], ATTEMPT_ORDER, max(limit, 1), "tries_used"
    )


def _is_terminal_result() -> Column:
    return F.col("result") != "failed"


def select_final_outcomes(ranked_attempts: DataFrame) -> DataFrame:
    """Return one outcome per message: its first success or quota error, or otherwise its last attempt."""
    precedence = F.struct(
        ~_is_terminal_result(),
        F.when(_is_terminal_result(), F.col("tries_used")).otherwise(
            -F.col("tries_used")
        ),
    )
    detail_cols = ["attempt_id", "company_id", "sender_email", "ts", "tries_used"]
    final_attempts = ranked_attempts.groupBy("message_id").agg(
        F.min_by(F.struct(*detail_cols, "result"), precedence).alias("try")
    )
    result = F.col("try.result")
    return final_attempts.select(
        "message_id",
        *(f"try.{name}" for name in detail_cols),
        (result == "success").alias("success"),
        (result == "exhausted").alias("exhausted"),
        F.when(result == "exhausted", "Exhausted")
        .when(result == "failed", "Failed")
        .alias("error"),
    )


def _apply_account_retry_limits(
    attempts: DataFrame, accounts: DataFrame, max_attempts: int
) -> DataFrame:
    """Keep each message's attempts up to its `limit`, taken from the account that made the first attempt."""

    def filter_within_limit(df: DataFrame, upper_bound: int) -> DataFrame:
        account_limit = F.first("max_retries").over(
            Window.partitionBy("message_id").orderBy(*ATTEMPT_ORDER)
        )
        with_limit = get_first_attempts(df, upper_bound).withColumn(
            "limit", F.greatest(or_default(account_limit, max_attempts), F.lit(1))
        )
        return with_limit.filter(F.col("tries_used") <= F.col("limit"))

    attempts = skew_safe_join(
        attempts, get_setting_by_address(accounts, "max_retries"), "sender_email"
    )
    highest_limit = collect_scalar(
        accounts, F.greatest(F.max("max_retries"), F.lit(max_attempts))
    )
    if highest_limit <= PARTIAL_TOP_LIMIT:
        return filter_within_limit(attempts, highest_limit)
    # Fully sort only messages that can exceed PARTIAL_TOP_LIMIT, so one account's huge limit doesn't force a sort of all.
    capped_attempts = materialize(filter_within_limit(attempts, PARTIAL_TOP_LIMIT))
    overflow_messages = capped_attempts.filter(
        (F.col("tries_used") == PARTIAL_TOP_LIMIT)
        & (F.col("limit") > PARTIAL_TOP_LIMIT)
    )
    overflow_attempts = get_first_attempts(
        skew_safe_join(
            attempts,
            overflow_messages.select("message_id", "limit"),
            "message_id",
            "inner",
        ),
        highest_limit,
    )
    return union_by_name(
        capped_attempts,
        overflow_attempts.filter(
            F.col("tries_used").between(PARTIAL_TOP_LIMIT + 1, F.col("limit"))
        ),
    )


def resolve_attempts(
    attempts: DataFrame,
    accounts: DataFrame | None = None,
    max_attempts: int = DEFAULT_SETTINGS.max_retries,
    phrases: Sequence[str] = QUOTA_PHRASES,
    finished: bool = True,
) -> DataFrame:
    """Reduce each message's attempts to one outcome, ignoring attempts beyond its retry limit.

    The limit is `max_attempts`, unless `accounts` overrides it for the sender of the first attempt. If `finished`
    is false, messages whose attempts have all failed are omitted while they still have retries left.
    """
    classified = classify_attempts(attempts, phrases)
    if accounts is None:
        ranked_attempts = get_first_attempts(classified, max_attempts).withColumn(
            "limit", F.lit(max_attempts)
        )
    else:
        ranked_attempts = _apply_account_retry_limits(
            classified, accounts, max_attempts
        )
    return select_final_outcomes(
        ranked_attempts
        if finished
        else ranked_attempts.filter(
            _is_terminal_result() | (F.col("tries_used") >= F.col("limit"))
        )
    )


def compute_retry_yield(
    attempts: DataFrame, phrases: Sequence[str] = QUOTA_PHRASES
) -> DataFrame:
    """Compute result counts and the cumulative percentage of messages delivered for each attempt number.

    Every attempt before a message's last counted one is a failure, so its attempt count (`length`) and final result
    fully describe it. n attempts yield at most sqrt(2n) distinct lengths, few enough for an unpartitioned window.
    """
    classified = classify_attempts(
        attempts.select("message_id", *ATTEMPT_ORDER, "error_text"), phrases
    )
    terminal_attempts = (
        classified.filter(_is_terminal_result())
        .groupBy("message_id")
        .agg(F.min(F.struct(*ATTEMPT_ORDER, "result")).alias("final"))
    )
    is_counted = F.col("final").isNull() | (
        F.struct(*ATTEMPT_ORDER, "result") <= F.col("final")
    )
    terminal_results = {"succeeded": "success", "exhausted": "exhausted"}
    length_histogram = (
        skew_safe_join(classified, terminal_attempts, "message_id")
        .filter(is_counted)
        .groupBy("message_id")
        .agg(
            F.count("*").alias("length"),
            *(
                F.count_if(F.col("result") == result).alias(name)
                for name, result in terminal_results.items()
            ),
        )
        .groupBy("length")
        .agg(
            F.count("*").alias("messages"),
            *(F.sum(name).alias(name) for name in terminal_results),
        )
    )
    length_window = Window.orderBy("length")
    frame_start = Window.unboundedPreceding
    frame_end = Window.unboundedFollowing
    running_totals = length_histogram.withColumns(
        {
            "span": F.col("length") - F.lag("length", default=0).over(length_window),
            "tries": F.sum("messages").over(length_window.rowsBetween(0, frame_end)),
            "all_messages": F.sum("messages").over(
                length_window.rowsBetween(frame_start, frame_end)
            ),
            "delivered_before": or_default(
                F.sum("succeeded").over(length_window.rowsBetween(frame_start, -1)), 0
            ),
        }
    )
    per_attempt = replicate_rows(
        running_totals, F.col("span"), "tries_to_go"
    ).withColumns(
        {
            name: F.when(F.col("tries_to_go") == 0, F.col(name)).otherwise(0)
            for name in terminal_results
        }
    )
    return per_attempt.select(
        (F.col("length") - F.col("tries_to_go")).cast("int").alias("try_no"),
        "tries",
        *terminal_results,
        (F.col("tries") - F.col("succeeded") - F.col("exhausted")).alias("failed"),
        percent("succeeded", "tries").alias("success_rate"),
        percent(F.col("delivered_before") + F.col("succeeded"), "all_messages").alias(
            "delivered_so_far"
        ),
    )
