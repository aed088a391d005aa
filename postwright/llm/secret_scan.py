"""Incremental secret scanning backed by a ledger of scanned blobs.

Each file version is identified by the SHA-256 of its text. The ledger is a Parquet folder that records which rule
versions have been applied to a blob and where they matched; it never stores the secrets themselves. A scan processes
only the (blob, rule version) pairs missing from the ledger, and its findings are joined back to every path with that
blob.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwright.llm.columns import content_hash, replace_spans, sanitized_text
from postwright.llm.joins import join_by_content_hash, join_texts
from postwright.session import write_scratch_table
from postwright.sources.filesystem import Location


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: a Java regex whose leftmost non-overlapping matches each end with a secret.

    The secret is capture group `group`. Matches whose secret is shorter than `min_length` are dropped. A span covers
    only the secret, unless `whole_match` extends it to the start of the match, such as the keyword of an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Return a hash of the rule's fields, so editing a rule triggers a rescan of all blobs."""
        # `whole_match` is hashed only when set, so ledgers written without it stay valid.
        fields = (
            astuple(self)
            if self.whole_match
            else (self.kind, self.pattern, self.group, self.min_length)
        )
        return hashlib.sha256(repr(fields).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

_KEY_BEGIN, _KEY_END = (
    f"-----{word} [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----" for word in ("BEGIN", "END")
)
_KEY_HEADERS = r"(?:\s++[A-Z][\w-]*+: [^\n]*+)*+"
_KEY_BODY = r"(?:\s*+[A-Za-z0-9+/=\\]{16,}+)++(?:\r?\n[A-Za-z0-9+/=]++(?![^\r\n]))*+"

# Publicly documented key and token formats.
FORMAT_RULES = (
    # If no END follows, consume the remaining text as one match with no secret, so later BEGINs do not rescan it.
    SecretRule("private_key", rf"(?s)({_KEY_BEGIN}.*?{_KEY_END})|{_KEY_BEGIN}.*+", 1),
    SecretRule(
        "cut_private_key", rf"{_KEY_BEGIN}{_KEY_HEADERS}{_KEY_BODY}(?!\s*+-----END)"
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, 4),
)

RULES = BASE_RULES + FORMAT_RULES

_SPANS_DDL = "array<struct<start int, rule int, end int, kind string>>"
_LEDGER_DDL = "address binary, versions array<string>, findings array<struct<version string, start int, end int>>"


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Return one row per blob and scan: the content hash (`address`), the rule `versions` applied, and `findings`."""
    Location(spark, ledger).create_folder()
    return spark.read.schema(_LEDGER_DDL).parquet(ledger)


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply each blob's pending rule versions and return the `findings` of the blobs that have any.

    Spark does not expose regex match offsets, so the text is split into gaps and matches, and offsets are computed as
    a running sum of their lengths. Only these lengths are shuffled.
    """

    def split_by_rule(rule: SecretRule) -> Column:
        matches, secrets = (
            F.regexp_extract_all("text", F.lit(rule.pattern), group)
            for group in (0, rule.group)
        )
        parts = F.arrays_zip(F.split("text", rule.pattern), matches, secrets)
        applies = F.array_contains("versions", rule.version) & F.col("text").rlike(
            rule.pattern
        )
        named_parts = (
            F.when(applies, parts)
            .cast("array<struct<gap string, match string, secret string>>")
            .alias("parts")
        )
        min_length = F.lit(rule.min_length).alias("least")
        whole_match = F.lit(rule.whole_match).alias("whole")
        return F.struct(
            F.lit(rule.version).alias("version"), min_length, whole_match, named_parts
        )

    lengths = (
        blobs.select("address", F.inline(F.array(*map(split_by_rule, rules))))
        .select(
            "address",
            "version",
            "least",
            "whole",
            F.posexplode("parts").alias("place", "part"),
        )
        .withColumns(
            {
                "step": F.length("part.gap") + F.length("part.match"),
                "length": F.length("part.secret"),
            }
        )
        .withColumn(
            "width",
            F.when(F.col("whole"), F.length("part.match")).otherwise(F.col("length")),
        )
    )
    end_offset = (
        F.sum("step")
        .over(Window.partitionBy("address", "version").orderBy("place"))
        .cast("int")
    )
    finding = F.struct("version", (F.col("end") - F.col("width")).alias("start"), "end")
    valid_matches = lengths.withColumn("end", end_offset).filter(
        F.col("length") >= F.col("least")
    )
    return valid_matches.groupBy("address").agg(
        F.collect_list(finding).alias("findings")
    )


def update_ledger(
    files: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES
) -> int:
    """Scan and append the (blob, rule version) pairs missing from the ledger, and return the number of blobs scanned.

    Each ledger row records a scan together with its findings, so an interrupted job can safely be rerun.
    """
    scans = read_ledger(files.sparkSession, ledger)
    applied_versions = scans.groupBy("address").agg(
        F.flatten(F.collect_list("versions")).alias("seen")
    )
    missing_versions = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
    )
    blobs = (
        files.select(content_hash(sanitized_text()).alias("address"))
        .distinct()
        .join(applied_versions, "address", "left")
    )
    pending = write_scratch_table(
        blobs.select("address", missing_versions.alias("versions")).filter(
            F.size("versions") > 0
        )
    )
    if count := pending.count():
        pending.join(
            _scan_blobs(join_texts(pending, files), rules), "address", "left"
        ).write.mode("append").parquet(ledger)
    return count


def scan_secrets(
    files: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Update the ledger and add `secrets`: sorted (start, rule, end, kind) spans, where `rule` is the rule's index.

    `files` has a `text` for every historical version, plus any identifying columns, such as path and commit.
    Findings from rules that have since been changed or removed are excluded. Null and empty texts have no spans,
    duplicate rows each get their spans, and empty input gives an empty result. A long text is scanned whole by one task.
    """
    update_ledger(files, ledger, rules)
    rule_index = (
        F.array_position(F.lit([rule.version for rule in rules]), F.col("version")) - 1
    ).cast("int")
    span = F.struct(
        "start",
        "rule",
        "end",
        F.get(F.lit([rule.kind for rule in rules]), "rule").alias("kind"),
    )
    findings = (
        read_ledger(files.sparkSession, ledger)
        .select("address", F.inline("findings"))
        .withColumn("rule", rule_index)
    )
    current_findings = findings.filter(F.col("rule") >= 0).groupBy("address")
    with_secrets = join_by_content_hash(
        files, current_findings.agg(F.sort_array(F.collect_set(span)).alias("secrets"))
    )
    return with_secrets.withColumn(
        "secrets", F.coalesce("secrets", F.array().cast(_SPANS_DDL))
    )


def redact_secrets(scanned: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace the secrets found by `scan_secrets` with `placeholder`, in a single pass over `text`.

    Overlapping secrets share one placeholder. Null texts, texts without secrets and empty input are left unchanged.
    """
    return scanned.withColumn(
        "text",
        replace_spans(F.col("text"), F.col("secrets"), lambda _: F.lit(placeholder)),
    )
