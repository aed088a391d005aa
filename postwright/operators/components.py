"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns new pseudo-random ranks and replaces every node with the lowest-ranked node it is
known to be connected to. This removes a constant fraction of the nodes, so even a long chain converges in a
logarithmic number of iterations. Each task first merges the components within its own partition, which speeds up
convergence. To avoid skew, a high-degree node's edges are never collected together; only aggregates and joins combine them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.operators.relational import skew_safe_join
from postwright.session import materialize

# Number of edges a task merges at a time, to bound its memory usage.
_MAX_EDGES_PER_BATCH = 1_000_000


def _build_local_star_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Link each node to the lowest-ranked node reachable within its task's batch of edges, preserving connectivity."""

    def find_roots(num_nodes: int, endpoints: np.ndarray) -> np.ndarray:
        """Run union-find on nodes 0 to num_nodes - 1: link each edge's higher root to the lower, compress paths, repeat."""
        root = np.arange(num_nodes)
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return root

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffered = [first_batch]
            while (
                sum(map(len, buffered)) < _MAX_EDGES_PER_BATCH
                and (next_batch := next(batches, None)) is not None
            ):
                buffered.append(next_batch)
            a, b, rank_a, rank_b = (
                column.to_numpy() for column in pa.Table.from_batches(buffered).columns
            )
            nodes, first_indices, endpoints = np.unique(
                np.concatenate([a, b]), return_index=True, return_inverse=True
            )
            rank_order = np.argsort(
                np.concatenate([rank_a, rank_b])[first_indices], kind="stable"
            )
            nodes = nodes[rank_order]
            endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)
            yield pa.record_batch(
                {"a": nodes, "b": nodes[find_roots(len(nodes), endpoints)]}
            )

    ranked = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ),
    )
    return ranked.mapInArrow(contract_partition, "a bigint, b bigint")


def relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component label. Unmatched nodes are left unchanged."""
    joined = skew_safe_join(
        df,
        components.withColumnRenamed("node", column).withColumnRenamed(
            "component", "_new"
        ),
        column,
    )
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return materialize(
        without_self_loops.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every non-isolated `node` with a representative node of its `component`, given bigint edges (a, b)."""
    edges, contractions = _simplify_edges(edges), []
    while edge_count := edges.count():
        # Small partitions have little to merge locally, so reduce the partition count as the edge count shrinks.
        seed = len(contractions)
        num_partitions = -(-edge_count // _MAX_EDGES_PER_BATCH)
        star_edges = materialize(
            _build_local_star_edges(edges.coalesce(num_partitions), seed)
        )
        if num_partitions == 1:
            contractions.append(star_edges)
            break
        contraction = materialize(
            star_edges.groupBy("a").agg(
                F.min_by("b", F.xxhash64(F.lit(seed), "b")).alias("b")
            )
        )
        contractions.append(contraction)
        labels = contraction.toDF("node", "component")
        edges = _simplify_edges(
            relabel_nodes(relabel_nodes(star_edges, "a", labels), "b", labels)
        )
    components = contractions.pop() if contractions else edges
    for earlier_contraction in reversed(contractions):
        components = materialize(
            relabel_nodes(
                earlier_contraction, "b", components.toDF("node", "component")
            )
        )
    return components.toDF("node", "component")
