"""Entity resolution and fuzzy matching for duplicate contacts that exact deduplication misses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.functions.addresses import extract_domain, is_valid_address
from postwright.functions.text import normalize_text
from postwright.operators.components import connected_components, relabel_nodes
from postwright.operators.relational import skew_safe_join
from postwright.session import materialize

# These names denote an undisclosed employer, so they are not used as match keys.
PLACEHOLDER_NAMES = ("", "confidential")


def _add_min_per_key(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the minimum `value_col` per key. Rows with a null key use their own value."""
    min_per_key = (
        df.filter(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(F.min(value_col).alias(output_col), F.max(value_col).alias("highest"))
        .filter(F.col(output_col) < F.col("highest"))
    )
    return skew_safe_join(df, min_per_key.drop("highest"), key_col).withColumn(
        output_col, F.coalesce(output_col, value_col)
    )


def cluster_contacts(
    companies: DataFrame, placeholder_names: Sequence[str] = PLACEHOLDER_NAMES
) -> DataFrame:
    """Cluster companies that are transitively connected by a shared name or valid address.

    Companies with the same name collapse into one node, and nodes sharing an address link to their minimum id.
    The graph therefore has fewer edges than there are companies, regardless of cluster size.
    """
    name = normalize_text("company_name")
    address = normalize_text("hr_email")
    match_keys = companies.select(
        "id",
        F.when(~name.isin(*placeholder_names), name).alias("name"),
        F.when(is_valid_address(address), address).alias("address"),
        F.col("sent_timestamp").isNotNull().alias("attempted"),
    )
    members = materialize(
        _add_min_per_key(match_keys, "name", "id", "group").drop("name")
    )
    address_nodes = (
        members.filter(F.col("address").isNotNull())
        .select("address", F.col("group").alias("a"))
        .distinct()
    )
    components = connected_components(
        _add_min_per_key(address_nodes, "address", "a", "b").select("a", "b")
    )
    labeled = relabel_nodes(members.drop("address"), "group", components)
    clusters = labeled.groupBy("group").agg(
        F.min("id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.bool_or("attempted").alias("cluster_attempted"),
    )
    return skew_safe_join(labeled, clusters, "group", "inner").select(
        F.col("id").alias("company_id"), *clusters.columns[1:]
    )


def _split_name_segments(names: DataFrame) -> DataFrame:
    """Split each name into segments of about sqrt(length) positions, each with a hash of the surrounding text.

    A typo is modeled as a wildcard whose width (`hole`) is 1, or 0 in the shorter name of an insertion.
    Two names one edit apart have the same length excluding the wildcard, and the same text around it.
    """
    name = F.col("name")
    unmasked_length = F.col("rest")
    start = F.col("start")
    stride = F.ceil(F.sqrt(unmasked_length + 1)).cast("int")
    segment_length = F.least(stride - 1, unmasked_length - start) + F.col("hole")
    return (
        names.withColumn("hole", F.explode(F.lit([0, 1])))
        .withColumn("rest", F.length(name) - F.col("hole"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), unmasked_length, stride)))
        .select(
            "id",
            "hole",
            F.xxhash64(
                "domain",
                unmasked_length,
                start,
                F.left(name, start),
                F.substr(name, start + segment_length + 1),
            ).alias("around"),
            F.substr(name, start + 1, segment_length).alias("stretch"),
        )
    )


def _hash_wildcard_patterns(segments: DataFrame) -> DataFrame:
    """For each position in a segment, hash the full name with the wildcard at that position."""
    segment = F.col("stretch")
    position = F.col("place")
    wildcard_width = F.col("hole")
    pattern = F.xxhash64(
        "around",
        position,
        F.left(segment, position),
        F.substr(segment, position + wildcard_width + 1),
    )
    exploded = segments.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length(segment) - wildcard_width))
    )
    return exploded.select(pattern.alias("pattern"), "id")


def _filter_shared_keys(df: DataFrame, key_col: str) -> DataFrame:
    shared_keys = df.groupBy(key_col).count().filter(F.col("count") > 1).select(key_col)
    return skew_safe_join(df, shared_keys, key_col, "left_semi")


def find_company_name_typos(companies: DataFrame) -> DataFrame:
    """Return all pairs of company names with the same email domain and a Levenshtein distance of 1.

    To avoid an all-pairs comparison within each domain, names are self-joined on hashed wildcard patterns.
    Names that share a pattern are a match, so the join size is proportional to the result. Only segments whose
    surrounding text occurs more than once are expanded into patterns. A final exact check rules out hash collisions.
    """
    name_counts = (
        companies.groupBy(
            normalize_text(extract_domain("hr_email")).alias("domain"),
            normalize_text("company_name").alias("name"),
        )
        .agg(F.min("id").alias("id"), F.count("*").alias("rows"))
        .filter((F.col("domain") != "") & (F.col("name") != ""))
    )
    names = materialize(_filter_shared_keys(name_counts, "domain").hint("rebalance"))
    patterns = _hash_wildcard_patterns(
        _filter_shared_keys(_split_name_segments(names), "around")
    )
    candidates = patterns.toDF("pattern", "id_a").join(
        patterns.toDF("pattern", "id_b"), "pattern"
    )
    pairs = (
        candidates.filter(F.col("id_a") != F.col("id_b"))
        .select("id_a", "id_b")
        .distinct()
    )
    for side in "ab":
        pairs = pairs.join(
            names.select(
                *(F.col(column).alias(f"{column}_{side}") for column in names.columns)
            ),
            f"id_{side}",
        )
    matches = pairs.filter(
        (F.col("name_a") < F.col("name_b"))
        & (F.col("domain_a") == F.col("domain_b"))
        & (F.levenshtein("name_a", "name_b", 1) == 1)
    )
    return matches.select(
        F.col("domain_a").alias("domain"), "name_a", "name_b", "rows_a", "rows_b"
    )
