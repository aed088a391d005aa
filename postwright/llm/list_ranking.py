"""Distributed list ranking: prefix sums over a linked list stored as one row per element.

Elements are partitioned into groups of bounded size. Within a group, each chain of consecutive elements is contracted
into one element, and each member records its offset from the chain's head. The contracted list is ranked recursively,
and its ranks are propagated back to the members. Unlike pointer jumping, which shuffles the whole list in each of its
log n rounds, this shuffles each element only a few times in total.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.session import write_scratch_table


def _rank_local_chains(group: pa.Table, weight_cols: Sequence[str]) -> pa.Table:
    """Use pointer jumping to find each element's chain `head` within the group and its prefix sums from that head."""
    ids = group["id"].combine_chunks()
    successor = pc.index_in(group["next"], ids).fill_null(-1).to_numpy()
    weights = np.column_stack([group[name].to_numpy() for name in weight_cols])
    linked_rows = np.flatnonzero(successor >= 0)
    predecessor = np.arange(len(ids))
    prefix_sums = np.zeros_like(weights)
    predecessor[successor[linked_rows]], prefix_sums[successor[linked_rows]] = (
        linked_rows,
        weights[linked_rows],
    )
    for _ in range(len(ids).bit_length()):
        predecessor, prefix_sums = (
            predecessor[predecessor],
            prefix_sums + prefix_sums[predecessor],
        )
    has_successor = successor >= 0
    columns = {
        "id": ids,
        "head": ids.take(predecessor),
        "next": pc.if_else(has_successor, None, group["next"]),
    }
    for name, prefix_sum, weight in zip(weight_cols, prefix_sums.T, weights.T):
        columns |= {
            name: prefix_sum,
            f"chain_{name}": pa.array(prefix_sum + weight, mask=has_successor),
        }
    return pa.table(columns)


def _contract_list(
    elements: DataFrame, group_key: Column, weight_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each element's offsets within its chain, and the contracted list of chains keyed by head id."""
    output_cols = [
        "id",
        "head",
        "next",
        *(column for name in weight_cols for column in (name, f"chain_{name}")),
    ]
    grouped = elements.withColumn("group", group_key).groupBy("group")
    schema = ", ".join(f"{name} bigint" for name in output_cols)
    local_ranks_df = write_scratch_table(
        grouped.applyInArrow(
            lambda table: _rank_local_chains(table, weight_cols), schema
        )
    )
    chain_totals = [F.col(f"chain_{name}").alias(name) for name in weight_cols]
    chains_df = local_ranks_df.filter(chain_totals[0].isNotNull()).select(
        F.col("head").alias("id"), "next", *chain_totals
    )
    return local_ranks_df.select("id", "head", *weight_cols), chains_df


def rank_list(
    elements: DataFrame, weight_cols: Sequence[str], group_size: int = 1 << 16
) -> DataFrame:
    """Return each `id` with the exclusive prefix sum, in list order, of each column in `weight_cols`.

    Each element needs a unique `id`, the id of the `next` element (null for the last), and non-null integer weights.
    A constant weight of 1 gives the element's position. Each task holds about `group_size` elements at a time.

    The first round groups by id range, which works well when neighbours tend to have close ids. Later rounds group
    each element by the smaller hash of its incoming and outgoing links. About a third of all links are chosen by both
    endpoints, so the list shrinks by that fraction per round regardless of how ids are distributed.
    """
    if group_size < 1:
        raise ValueError("A group must hold at least one element")
    elements = elements.select(
        *(F.col(name).cast("bigint") for name in ("id", "next", *weight_cols))
    )
    members_df, contracted_df = _contract_list(
        elements, F.expr(f"id div {group_size}"), weight_cols
    )
    levels, num_groups = [members_df], None
    while num_groups != 1 and (num_remaining := contracted_df.count()) > 1:
        num_groups = -(-num_remaining // group_size)
        link_hash = F.least(
            *(F.xxhash64(F.lit(len(levels)), column) for column in ("id", "next"))
        )
        members_df, contracted_df = _contract_list(
            contracted_df, F.pmod(link_hash, num_groups), weight_cols
        )
        levels.append(members_df)

    ranks_df = levels.pop().drop("head")
    for members_df in reversed(levels):
        head_ranks_df = ranks_df.toDF("head", *(f"head_{name}" for name in weight_cols))
        prefix_sums = (
            (F.col(name) + F.col(f"head_{name}")).alias(name) for name in weight_cols
        )
        ranks_df = members_df.join(head_ranks_df, "head").select("id", *prefix_sums)
    return ranks_df
