"""An exact Jaccard self-join on word shingles, with a count-vector R-tree.

1. Documents with identical shingle sets are deduplicated into one node, so exact duplicates add no search cost.
2. Nodes with too many unique shingles cannot reach the similarity threshold and are pruned.
3. The remaining nodes are partitioned into tiles of bounded size, with similar nodes together. Each node is replicated
   to the tiles that could contain a smaller match, which are those that hold one of its rarest shingles.
4. A task indexes the count vectors of a tile in an R-tree, probes it with a bounded batch of nodes using the overlap
   bound, and verifies the candidate pairs. It returns link counts and a spanning forest rather than the pairs.

In a large group of near duplicates, every node would be replicated to every tile. Unless links are being counted, such
nodes are first pre-clustered with their neighbours in tile order. Steps 3 and 4 then skip comparisons that could only
link nodes of the same pre-cluster (the `family` column).

Steps 2 and 3 use prefix filtering and lose no links. They only decide which trees a node has to probe: with hundreds
of dimensions, a single tree over the corpus would be scanned almost entirely for every document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwright.functions.numbers import ceil_div, truncating_div
from postwright.llm.batches import to_list_array, releasing, small_batches
from postwright.llm.columns import content_hash, sanitized_text, temp_column_names
from postwright.llm.count_tree import is_similar, find_similar_sets
from postwright.llm.joins import join_by_content_hash, join_texts
from postwright.llm.shingles import compute_shingle_sets
from postwright.operators.components import connected_components
from postwright.operators.ordering import running_totals
from postwright.operators.relational import (
    skew_safe_join,
    repartition_for_parallelism,
    union_by_name,
)
from postwright.session import ObservedMetrics, materialize, write_scratch_table

# A tile holds this many shingles, plus at most one set. The per-set overhead bounds the number of pairs in a tile.
_SHINGLES_PER_TILE = 1 << 18
_SET_OVERHEAD = 512

# If more nodes than this share a prefix shingle, they span several tiles and are worth pre-clustering.
_DENSE_NODE_THRESHOLD = 1000

(_KEEPER,) = temp_column_names("keeper")


def _compute_head_bounds(size: int, threshold_pct: int) -> tuple[int, int]:
    """Return the length of a set's head (its lowest hashes) and how many may be unique to it if the set has a match.

    The head length is the number of shingles that a match can lack, plus a margin. The lowest hashes that two matching
    sets share, up to the smaller margin, are therefore in both heads. The margin is large enough that a shared footer
    or common phrases alone do not pass the filter.
    """

    def margin(set_size: int) -> int:
        return 24 + set_size // 32

    min_overlap = -(-size * threshold_pct // 100)
    length = min(size - min_overlap + margin(size), size)
    return length, length - min(margin(min_overlap), min_overlap)


def _compute_signatures(
    documents: DataFrame, shingle_width: int, threshold_pct: int
) -> DataFrame:
    """Return each document's content hash (`address`) and the `digest`, `size` and `head` of its shingle set.

    `spare` is the maximum number of head hashes that can appear in no other head if the set has a match.
    """

    def compute_signature(shingles: np.ndarray) -> tuple:
        head_length, max_unique = _compute_head_bounds(len(shingles), threshold_pct)
        return (
            xxhash.xxh3_128_digest(shingles),
            len(shingles),
            max_unique,
            shingles[:head_length].copy(),
        )

    @releasing
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, unique_limits, heads = zip(
                *map(
                    compute_signature,
                    compute_shingle_sets(batch["text"], shingle_width),
                )
            )
            signature_cols = {
                "digest": digests,
                "size": sizes,
                "spare": unique_limits,
                "head": to_list_array(heads),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "address": batch["address"],
                    **signature_cols,
                }
            )

    text = sanitized_text()
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        content_hash(text).alias("address"),
        text.alias("text"),
    )
    return texts.mapInArrow(
        compute_batch_signatures,
        "doc_id bigint, address binary, digest binary, size bigint, spare bigint, head array<bigint>",
    )


def _find_candidate_sets(signatures: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each distinct set that may have a match, with its `digest`, one `address` and its number of `copies`."""
    owner = F.xxhash64("digest").alias("owner")
    by_shingle = signatures.select(owner, F.explode("head").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    ).filter("owner = last")
    sets = (
        signatures.filter(F.col("size") > 0)
        .groupBy("digest", "size", "spare")
        .agg(F.min("address").alias("address"), F.count("*").alias("copies"))
        .select("*", owner)
        .join(
            unique_shingles.groupBy("owner").agg(F.count("*").alias("unshared")),
            "owner",
            "left",
        )
        # `owner` is a 64-bit hash of the digest. On a collision the `unshared` count is unreliable, so keep both sets.
        .withColumn("namesakes", F.count("*").over(Window.partitionBy("owner")))
    )
    is_prunable = (F.coalesce("unshared", F.lit(0)) > F.col("spare")) & (
        F.col("namesakes") == 1
    )
    return sets.filter(~is_prunable).select("address", "digest", "size", "copies")


def _build_nodes(
    documents: DataFrame, candidates: DataFrame, shingle_width: int
) -> DataFrame:
    """Add `shingles` and a `node` id to each candidate. The result is written out so that the ids are stable."""

    @F.arrow_udf("array<bigint>")
    @releasing
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            to_list_array(list(compute_shingle_sets(texts, shingle_width)))
            for texts in batches
        )

    shingled = join_texts(candidates, documents).select(
        "digest", "size", "copies", compute_shingles("text").alias("shingles")
    )
    return write_scratch_table(
        shingled.withColumn("node", F.monotonically_increasing_id())
    )


def _compute_prefixes(nodes: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each node's probe prefix (`as_larger`), index prefix (`as_smaller`) and sort keys (`anchor`, `crowd`).

    With shingles ranked by descending frequency, the rarest one that two matching sets share has a rank in each set of
    at least their overlap. In the smaller set, that is at least the overlap required for a match of its own size.
    `anchor` is the lowest shared hash, which most near duplicates have in common. If any probe prefix shingle exceeds
    the dense node threshold, `crowd` is the node's lowest hash that exceeds it. Otherwise it is null.
    """
    rank, size = F.col("rank"), F.col("size")

    def collect_prefix(other_size: Column) -> Column:
        return F.collect_list(
            F.when(is_similar(rank, size, other_size, threshold_pct), F.col("shingle"))
        )

    postings = nodes.select("node", "size", F.explode("shingles").alias("shingle"))
    shared = skew_safe_join(
        postings,
        postings.groupBy("shingle").count().filter(F.col("count") > 1),
        "shingle",
        "inner",
    )
    frequency_window = Window.partitionBy("node", "size").orderBy(
        F.desc("count"), "shingle"
    )
    aggregations = {
        "as_larger": collect_prefix(rank),
        "as_smaller": collect_prefix(size),
        "anchor": F.min("shingle"),
    }
    is_frequent = F.col("count") > _DENSE_NODE_THRESHOLD
    is_dense = F.bool_or(is_frequent & is_similar(rank, size, rank, threshold_pct))
    aggregations["crowd"] = F.when(
        is_dense, F.min(F.when(is_frequent, F.col("shingle")))
    )
    return (
        shared.withColumn("rank", F.row_number().over(frequency_window).cast("bigint"))
        .groupBy("node", "size")
        .agg(*(column.alias(name) for name, column in aggregations.items()))
        .filter(F.size("as_larger") > 0)
    )


def _assign_home_tiles(prefixes: DataFrame, *sort_cols: str) -> DataFrame:
    """Add each node's `load`, the cumulative load in sort order (`filled`), and the resulting `home` tile."""
    with_load = prefixes.withColumn("load", F.col("size") + _SET_OVERHEAD)
    with_totals = running_totals(
        with_load, [*sort_cols, "size", "node"], {"filled": F.col("load")}
    )
    return materialize(
        with_totals.withColumn(
            "home", truncating_div(F.col("filled"), _SHINGLES_PER_TILE)
        )
    )


def _replicate_to_tiles(prefixes: DataFrame) -> DataFrame:
    """Return one row for each `tile` that a node is replicated to, with the node's `load` and `home` tile.

    A shingle does not route a node to a tile in which only its own pre-cluster (`family`) has that shingle.
    """
    assigned = _assign_home_tiles(prefixes, "family", "anchor")
    family = F.col("family")
    only_family = F.when(
        (F.min(family) == F.max(family)) & (F.count(family) == F.count("*")),
        F.min(family),
    )
    index_entries = assigned.select(
        "home", family, F.explode("as_smaller").alias("shingle")
    )
    inverted_index = index_entries.groupBy("shingle", "home").agg(
        only_family.alias("only")
    )
    probes = assigned.select(
        "node", "load", "home", family, F.explode("as_larger").alias("shingle")
    )
    routes = (
        skew_safe_join(
            probes.select("shingle", family).distinct(),
            inverted_index,
            "shingle",
            "inner",
        )
        .filter(~(family == F.col("only")).eqNullSafe(True))
        .groupBy("shingle", family)
        .agg(F.collect_set("home").alias("tiles"))
    )
    replicas = materialize(
        skew_safe_join(probes, routes, ["shingle", "family"], "inner")
        .groupBy("node", "load", "home", family)
        .agg(
            F.explode(F.array_distinct(F.flatten(F.collect_set("tiles")))).alias("tile")
        )
    )
    # Pre-clustered nodes may not probe their home tile, but must still be indexed there for other nodes to find them.
    home_rows = (
        assigned.filter(family.isNotNull())
        .withColumn("tile", F.col("home"))
        .select(replicas.columns)
    )
    return replicas.unionByName(
        home_rows.join(replicas.select("tile").distinct(), "tile", "left_semi")
    ).distinct()


def _split_tiles_into_batches(replicas: DataFrame) -> DataFrame:
    """Split each tile into batches (`shift`). A node is `probing` in one, and `indexed` in all of its home tile's."""
    batch_counts = replicas.groupBy("tile").agg(
        ceil_div(F.sum("load"), 2 * _SHINGLES_PER_TILE).alias("shifts")
    )
    probe_batch = F.pmod(F.xxhash64("node"), F.col("shifts"))
    is_home_tile = F.col("home") == F.col("tile")
    batch_ids = F.when(
        is_home_tile, F.sequence(F.lit(0), F.col("shifts") - 1)
    ).otherwise(F.array(probe_batch))
    role_cols = is_home_tile.alias("indexed"), (F.col("shift") == probe_batch).alias(
        "probing"
    )
    assignments = skew_safe_join(replicas, batch_counts, "tile").withColumn(
        "shift", F.explode(batch_ids)
    )
    return assignments.select("node", "family", "tile", "shift", *role_cols)


def _find_tile_links(
    nodes: DataFrame, assignments: DataFrame, threshold_pct: int, count_links: bool
) -> DataFrame:
    """Return each linked `node` per tile batch, with its component `root` and linked document count (`links`)."""

    def search_batch(batch: pa.Table) -> pa.Table:
        # Only the larger of two sets probes for the other, so each pair is counted once.
        sorted_batch = batch.sort_by([("size", "descending"), ("node", "descending")])
        node_ids, copies, sets = (
            sorted_batch[name].to_numpy() for name in ("node", "copies", "shingles")
        )
        probing, indexed = (
            np.flatnonzero(sorted_batch[role].to_numpy())
            for role in ("probing", "indexed")
        )
        precluster_ids = pc.coalesce(
            sorted_batch["family"], sorted_batch["node"]
        ).combine_chunks()
        roots = np.array(pc.index_in(precluster_ids, precluster_ids))
        links = np.zeros(len(node_ids), np.int64)
        for probe, matches in find_similar_sets(
            sets, probing, indexed, threshold_pct, None if count_links else roots
        ):
            links[probe] += copies[matches].sum()
            links[matches] += copies[probe]
            roots[np.isin(roots, roots[matches], kind="table")] = roots[probe]
        return pa.table(
            {"node": node_ids, "root": node_ids[roots], "links": links}
        ).filter(links > 0)

    grouped = repartition_for_parallelism(
        nodes.drop("digest").join(assignments, "node"), "tile", "shift"
    ).groupBy("tile", "shift")
    return write_scratch_table(
        grouped.applyInArrow(search_batch, "node bigint, root bigint, links bigint")
    )


def _precluster_dense_nodes(
    nodes: DataFrame, dense_nodes: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the pre-cluster id (`family`) of each dense `node` that links to a nearby node in tile order.

    Each tile is searched independently and overlaps the first few nodes of the next, so pre-clusters can span tiles.
    """
    is_in_overlap = F.col("filled") % _SHINGLES_PER_TILE <= F.greatest(
        "load", F.lit(_SHINGLES_PER_TILE // 16)
    )
    tiles = F.sequence(F.col("home") - is_in_overlap.cast("int"), "home")
    role_cols = {
        "shift": F.lit(0),
        "indexed": F.lit(True),
        "probing": F.lit(True),
        "family": F.col("node"),
    }
    assignments = (
        _assign_home_tiles(dense_nodes, "crowd")
        .select("node", F.explode(tiles).alias("tile"))
        .withColumns(role_cols)
    )
    forest = _find_tile_links(nodes, assignments, threshold_pct, count_links=False)
    return connected_components(
        forest.select("node", "root").toDF("a", "b")
    ).withColumnRenamed("component", "family")


def _build_spanning_forest(
    nodes: DataFrame, threshold_pct: int, count_links: bool
) -> DataFrame:
    """Return (node, root, links) rows that have the same connected components as the similarity graph."""
    metrics = ObservedMetrics(crowded=F.count("crowd"))
    # Ranking the shingles needs the largest shuffles, and their files are only released by writing the result out.
    prefixes = write_scratch_table(_compute_prefixes(nodes, threshold_pct), metrics)
    preclusters = prefixes.select("node", F.col("node").alias("family")).limit(0)
    if metrics["crowded"] and not count_links:
        preclusters = write_scratch_table(
            _precluster_dense_nodes(
                nodes, prefixes.select("node", "size", "crowd").dropna(), threshold_pct
            )
        )
    replicas = materialize(
        _replicate_to_tiles(prefixes.join(preclusters, "node", "left"))
    )
    precluster_edges = preclusters.select(
        "node", F.col("family").alias("root"), F.lit(1).alias("links")
    )
    return union_by_name(
        _find_tile_links(
            nodes, _split_tiles_into_batches(replicas), threshold_pct, count_links
        ),
        precluster_edges,
    )


def _assign_clusters(
    documents: DataFrame,
    shingle_width: int,
    threshold_pct: int,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's doc_id, address, size and, if it is linked, its cluster's representative (`first`)."""
    if shingle_width < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be from 1 to 100 percent"
        )
    with small_batches(documents.sparkSession):
        signatures = write_scratch_table(
            _compute_signatures(documents, shingle_width, threshold_pct)
        )
        nodes = _build_nodes(
            documents,
            write_scratch_table(_find_candidate_sets(signatures, threshold_pct)),
            shingle_width,
        )
    forest = _build_spanning_forest(nodes, threshold_pct, count_links)
    linked_nodes = (
        connected_components(forest.select("node", "root").toDF("a", "b"))
        .join(forest.groupBy("node").agg(F.sum("links").alias("links")), "node")
        .join(nodes.select("node", "digest"), "node")
    )
    nulls_last_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "address"
    )
    sets = write_scratch_table(
        signatures.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.min(nulls_last_key).alias("first"))
        .join(linked_nodes, "digest", "left")
        .select(
            "digest",
            "component",
            "first",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    representatives = (
        sets.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("first").alias("first_of_all"))
    )
    clusters = skew_safe_join(sets, representatives, "component").withColumn(
        "first", F.coalesce("first_of_all", "first")
    )
    return skew_safe_join(
        signatures, clusters.select("digest", "first", "n_links"), "digest"
    )


def jaccard_join(
    documents: DataFrame,
    shingle_width: int = 5,
    threshold_pct: int = 80,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents, returning doc_id, `n_shingles`, `component_id` and `n_links` for each.

    Two documents are linked if their sets of `shingle_width`-word shingles have a Jaccard similarity of at least
    `threshold_pct` percent. `component_id` is the smallest id in the connected component. Shingles are compared by
    64-bit hash. Counting every link takes time quadratic in the size of a group of distinct near duplicates. Without
    `count_links`, `n_links` is omitted, the clusters are the same, and the cost is roughly linear in the group's size.

    A text shorter than `shingle_width` words is one shingle, and a long text takes 8 bytes per shingle in one task.
    Null, empty and blank texts are never linked. Repeated rows are treated as exact duplicates, and rows that only
    share an id are unrelated. `component_id` is null only if every id in the cluster is null. Empty input gives an
    empty result. Other columns are ignored.
    """
    link_cols = (
        [F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []
    )
    cluster_cols = F.col("size").alias("n_shingles"), F.coalesce(
        "first.doc_id", "doc_id"
    ).alias("component_id")
    return _assign_clusters(
        documents, shingle_width, threshold_pct, count_links
    ).select("doc_id", *cluster_cols, *link_cols)


def drop_near_duplicates(
    documents: DataFrame, shingle_width: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Keep exactly one document per `jaccard_join` cluster, the one with the smallest id, with all its columns."""
    clustered = _assign_clusters(documents, shingle_width, threshold_pct).dropna(
        subset="n_links"
    )
    keeper_struct = F.struct(
        "address",
        (F.col("address") == F.col("first.address")).alias("has_text"),
        "first.doc_id",
    )
    keeper_lookup = write_scratch_table(
        clustered.select("address", keeper_struct.alias(_KEEPER)).distinct()
    )
    joined = join_by_content_hash(documents, keeper_lookup)
    keeper = F.col(_KEEPER)
    representatives = joined.filter(
        keeper["has_text"] & F.col("doc_id").eqNullSafe(keeper["doc_id"])
    ).dropDuplicates([_KEEPER])
    return joined.filter(keeper.isNull()).unionByName(representatives).drop(_KEEPER)
