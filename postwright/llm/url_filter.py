"""URL filtering against allow and block rules, using hashed host-suffix and path-prefix expressions.

A rule such as `example.org/es/` matches a URL if its host is a suffix of the URL's host, on label boundaries, and its
path is a prefix of the URL's path. Testing every pair would need a nested loop join. Instead, each URL is expanded into
the expressions that a matching rule could equal, and these are equi-joined to the rules on a short SHA-256 prefix. Each
hit is verified against the full digest, and the matching rule with the highest precedence determines the verdict.

Hosts are expanded first. Path prefixes are then generated only for suffixes that have rules, and only at the lengths of
those rules' paths, so each URL produces only a few expressions regardless of the size of the rule list.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.functions.numbers import total
from postwright.llm.columns import content_hash, temp_column_names
from postwright.operators.reduction import apply_bloom_filter
from postwright.operators.relational import skew_safe_join, collect_scalar
from postwright.session import ObservedMetrics, write_scratch_table

VERDICTS = ("allow", "block")

# Rule lists up to this measured size are broadcast. Larger lists are shuffled, with hot suffixes split across tasks.
MAX_BROADCAST_BYTES = 32 << 20
_RULE_OVERHEAD_BYTES = 128

# Captures the host after the first '://', then the path. Both exclude the query string and the fragment.
_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_USER_AND_PORT_PATTERN = r"(?s)\A.*@|(?<!\.)\.*+(:\d*+)?\z"

(_PLACE,) = temp_column_names("place")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's ASCII-lowercased host and unmodified path. Both are empty if the URL is null or has no '://'."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _lower_ascii(host), path


def canonicalize_url(url: Column | str) -> Column:
    """Normalize a URL's host and path so that equivalent forms cannot bypass a rule. Return null if it has no host.

    User info, port and trailing dots are stripped from the host. The path is percent-decoded, and its empty and dot
    segments are resolved.
    """

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    host, path = extract_host_and_path(url)
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    filtered_segments = F.filter(
        F.split(decoded, "/"), lambda segment: ~segment.isin("", ".")
    )
    resolved_segments = F.aggregate(
        filtered_segments, F.array().cast("array<string>"), resolve_segment
    )
    segments = F.when(
        F.array_contains(filtered_segments, ".."), resolved_segments
    ).otherwise(filtered_segments)
    trailing_segment = F.when(decoded.rlike(r"(\A|/\.{0,2})\z"), "")
    origin = F.concat(F.lit("://"), F.regexp_replace(host, _USER_AND_PORT_PATTERN, ""))
    return F.when(host != "", F.concat_ws("/", origin, segments, trailing_segment))


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse lines such as 'block example.org/es/', as read by `spark.read.text`, into rules (verdict, host, path).

    The verdict defaults to 'block', as in a plain domain blocklist. Blank lines and comments after '#' are skipped.
    """
    words = F.regexp_extract_all(F.substring_index("value", "#", 1), F.lit(r"\S+"), 0)
    rule = F.element_at("words", -1)
    verdict = F.array_join(F.slice("words", 1, F.size("words") - 1), " ")
    return (
        lines.select(words.alias("words"))
        .filter(F.array_size("words") > 0)
        .select(
            F.when(verdict == "", "block").otherwise(verdict).alias("verdict"),
            F.substring_index(rule, "/", 1).alias("host"),
            F.regexp_extract(rule, "(?s)/.*", 0).alias("path"),
        )
    )


def create_rules_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Create a rules DataFrame from a small in-memory collection of lines; see `parse_rules`."""
    line = F.explode(F.lit(list(lines)).cast("array<string>"))
    return parse_rules(spark.range(1, numPartitions=1).select(line.alias("value")))


def _count_host_labels(host_col: str) -> Column:
    return F.length(host_col) - F.length(F.replace(host_col, F.lit("."))) + 1


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Validate rules and deduplicate them by host and path. If a rule is listed with both verdicts, 'block' wins."""
    host = F.col("host")
    path = F.coalesce("path", F.lit(""))
    verdict = F.col("verdict")
    is_valid = (
        verdict.isin(*VERDICTS)
        & ~host.contains("/")
        & ((path == "") | path.startswith("/"))
    )
    invalid_rule_error = F.raise_error(
        F.concat_ws(" ", F.lit("Not a rule:"), verdict, host, path)
    )
    grouped = rules.filter(host != "").groupBy(
        _lower_ascii(host).alias("host"), path.alias("path")
    )
    return write_scratch_table(
        grouped.agg(
            F.bool_or(
                F.when(is_valid, verdict == "block").otherwise(invalid_rule_error)
            ).alias("blocks")
        )
    )


def _match_rules(urls: DataFrame, rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each (host, path) that matches any rule."""

    def truncate_digest(digest: Column) -> Column:
        return F.substring(digest, 1, prefix_bytes).alias("prefix")

    rule = F.concat("host", "path").alias("rule")
    rule_bytes = F.octet_length(rule) + _RULE_OVERHEAD_BYTES
    total_bytes, max_labels = collect_scalar(
        rules, F.struct(total(rule_bytes), F.max(_count_host_labels("host")))
    )
    maybe_broadcast = (
        F.broadcast if total_bytes <= MAX_BROADCAST_BYTES else lambda df: df
    )

    path_lengths = rules.groupBy(truncate_digest(content_hash(F.col("host")))).agg(
        F.collect_set(F.length("path")).alias("cuts")
    )
    label_counts = F.sequence(
        F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels or 1))
    )
    suffixes = (
        urls.withColumn("labels", F.explode(label_counts))
        .select(
            _PLACE,
            F.expr("substring_index(host, '.', -labels)").alias("suffix"),
            "path",
        )
        .select("*", truncate_digest(content_hash(F.col("suffix"))))
    )
    expressions = (
        skew_safe_join(suffixes, maybe_broadcast(path_lengths), "prefix", "inner")
        .withColumn("cut", F.explode("cuts"))
        .filter(F.col("cut") <= F.length("path"))
        .select(
            _PLACE,
            content_hash(F.concat("suffix", F.left("path", F.col("cut")))).alias(
                "digest"
            ),
        )
        .select("*", truncate_digest(F.col("digest")))
    )

    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        rule,
        "blocks",
    )
    hashed_rules = rules.select(
        truncate_digest(content_hash(rule)),
        content_hash(rule).alias("wanted"),
        precedence.alias("fit"),
    )
    matches = skew_safe_join(
        expressions, maybe_broadcast(hashed_rules), "prefix", "inner"
    ).select(
        _PLACE, F.when(F.col("digest") == F.col("wanted"), F.col("fit")).alias("fit")
    )
    best_matches = (
        matches.groupBy(_PLACE)
        .agg(F.max("fit").alias("fit"))
        .filter(F.col("fit").isNotNull())
    )
    return best_matches.select(
        _PLACE,
        "fit.rule",
        F.when(F.col("fit.blocks"), "block").otherwise("allow").alias("verdict"),
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url: Column | str = "url",
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add each URL's `host` and `path`, the matching `rule` or null, and the `verdict`, 'allow' or 'block'.

    `rules` is a table (verdict, host, path) of any size; see `parse_rules`. A rule matches its host and all subdomains
    if its path is a prefix of the URL's path, and a rule without a path matches every path. The longest rule wins, then
    the one with the longer host. Unmatched URLs get the `default`. URLs are matched as written; pass
    `canonicalize_url("url")` to normalize ports, escapes and dot segments. `prefix_bytes` does not affect the result.

    A URL that is null or has no '://' matches no rule. However long a URL is, the part hashed for the join is no longer
    than the longest rule. Rules without a host are ignored, duplicates count once, and a rule listed with both verdicts
    blocks. Any other verdict raises an error. Duplicate pages are each classified, and empty input returns an empty
    result. Other page columns are shuffled only if the caller selects them; to filter, use `drop_blocked`.
    """
    if default not in VERDICTS or prefix_bytes < 1:
        raise ValueError(
            f"The default must be {' or '.join(VERDICTS)}, and a prefix needs at least one byte"
        )
    host, path = extract_host_and_path(url)
    parsed = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    keyed = parsed.withColumn(_PLACE, content_hash(F.concat("host", "path")))
    matches = _match_rules(
        keyed.select(_PLACE, "host", "path"), _deduplicate_rules(rules), prefix_bytes
    )
    classified = skew_safe_join(keyed, write_scratch_table(matches), _PLACE).drop(
        _PLACE
    )
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    url: Column | str = "url",
    default: str = "allow",
) -> DataFrame:
    """Return the pages that `classify_urls` allows, with their original columns.

    A Bloom filter of the blocked URLs lets nearly all allowed pages skip the shuffle. Above a few tens of millions of
    blocked URLs, this falls back to a plain join.
    """
    keyed = pages.select(
        F.struct("*").alias("page"), F.coalesce(url, F.lit("")).alias("url")
    )
    blocked = classify_urls(
        keyed.select("url").distinct(), rules, default=default
    ).filter("verdict = 'block'")
    blocked = write_scratch_table(
        blocked.select("url"), metrics := ObservedMetrics(urls=F.count("*"))
    )
    maybe_blocked, allowed = (
        apply_bloom_filter(keyed, blocked, "url", metrics["urls"], keep_matches)
        for keep_matches in (True, False)
    )
    return allowed.unionByName(
        skew_safe_join(maybe_blocked, blocked, "url", "left_anti")
    ).select("page.*")
