"""Remove boilerplate lines, such as menus and footers, that appear in many documents from the same host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.llm.columns import content_hash, let, sanitized_text, temp_column_names
from postwright.operators.relational import skew_safe_join
from postwright.session import write_scratch_table

_PAGE, _REMOVED, _SHARE = temp_column_names("page", "removed", "share")

# On a small host even one document is a large share, and two documents with common lines are often near-duplicates.
_MIN_DOCS_FOR_SHARE_LIMIT = 3


def _hash_lines(text: Column, host: Column) -> Column:
    """Return (number, hash, length) per non-empty line, after normalising to lowercase letters and zeroed digits."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(host, line).alias("hash"),
            F.length(line).alias("length"),
        )

    normalised = F.regexp_replace(
        F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")), "[1-9]", "0"
    )
    return F.filter(
        F.transform(F.split(normalised, "\n"), to_line_struct),
        lambda line: line["length"] > 0,
    )


def _find_frequent_lines(
    pages_df: DataFrame, max_documents: int, max_share: float | None
) -> DataFrame:
    """Return the hashes of lines whose document frequency within a host exceeds `max_documents` or `max_share`."""
    exceeds_count = F.col("count") > max_documents
    meets_min_docs = F.col("count") >= _MIN_DOCS_FOR_SHARE_LIMIT
    line_hashes_df = pages_df.select(
        "host", F.explode(F.array_distinct("lines.hash")).alias("hash")
    )
    if max_share is None:
        return (
            line_hashes_df.groupBy("hash").count().filter(exceeds_count).select("hash")
        )
    exceeds_share = meets_min_docs & (F.col("count") > max_share * F.col("pages"))
    candidates_df = (
        line_hashes_df.groupBy("host", "hash")
        .count()
        .filter(exceeds_count | meets_min_docs)
    )
    host_counts_df = pages_df.groupBy("host").agg(F.count("*").alias("pages"))
    return (
        skew_safe_join(candidates_df, host_counts_df, "host", "inner")
        .filter(exceeds_count | exceeds_share)
        .select("hash")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def remove_frequent_lines(
    documents: DataFrame,
    host: Column | str = "source",
    max_documents: int = 5,
    max_share: float | None = None,
    max_loss: float = 0.5,
) -> DataFrame:
    """Add `clean_text`, `n_removed_lines` and `depleted` (true if over `max_loss` of letters and digits are removed).

    A line is removed if it appears in more than `max_documents` distinct documents of a host, regardless of the host's
    size. If `max_share` is set, it is also removed if it appears in more than that fraction of the host's documents
    and in at least three. Lines are compared by 64-bit hash, ignoring case, whitespace, punctuation and digit values.
    For web pages, pass the host as `try_parse_url(url, 'HOST')`.

    Duplicate texts, including duplicate rows, count as one document, and a line counts once per document. A null host
    is treated as its own group. Lines without letters or digits are always kept. Null and empty texts are returned
    unchanged and are not flagged as depleted. Empty input produces an empty result. Long texts cost one hash per line,
    and texts are shuffled only if the caller selects them.
    """
    text = sanitized_text()
    host_hash = F.xxhash64(host)
    keyed_df = documents.withColumn(
        _PAGE, content_hash(F.concat_ws(" ", host_hash, text))
    )
    hashed_df = keyed_df.select(
        _PAGE, host_hash.alias("host"), _hash_lines(text, host_hash).alias("lines")
    )
    pages_df = write_scratch_table(hashed_df.dropDuplicates([_PAGE]))

    page_length = F.aggregate(
        "lines.length", F.lit(0), lambda acc, length: acc + length
    )
    lines_df = pages_df.withColumn("page_length", page_length).select(
        _PAGE, "page_length", F.inline("lines")
    )
    removals_df = (
        skew_safe_join(
            lines_df,
            _find_frequent_lines(pages_df, max_documents, max_share),
            "hash",
            "left_semi",
        )
        .groupBy(_PAGE)
        .agg(
            F.collect_list("number").alias(_REMOVED),
            (F.sum("length") / F.first("page_length")).alias(_SHARE),
        )
    )
    output_columns = {
        "clean_text": _remove_lines(F.col("text"), F.col(_REMOVED)),
        "n_removed_lines": F.coalesce(F.array_size(_REMOVED), F.lit(0)).cast("bigint"),
        "depleted": F.coalesce(F.col(_SHARE) > max_loss, F.lit(False)),
    }
    return (
        skew_safe_join(keyed_df, removals_df, _PAGE)
        .withColumns(output_columns)
        .drop(_PAGE, _REMOVED, _SHARE)
    )
