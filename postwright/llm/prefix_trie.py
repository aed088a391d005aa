"""Build a prefix trie of conversation turns and compute the tokens saved by sharing prefixes.

Subtree aggregates use the Euler tour technique (Tarjan and Vishkin, 1985). Every node has an entry arc and an exit arc,
and each arc's successor is derived from the node's first child, next sibling and parent. This links all arcs into one
tour of the trie, in which a subtree is the range between its root's two arcs. Distributed list ranking computes prefix
sums over the tour, and a subtree's total is the difference of two of them. The number of stages does not depend on the
depth of the trie.

Texts are read once, to compute a digest and a size, and are never shuffled. No task has to hold a whole conversation,
all conversations that share a node, or all children of a node.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwright.llm.columns import content_hash
from postwright.llm.list_ranking import rank_list
from postwright.operators.ordering import number_rows
from postwright.operators.relational import skew_safe_join, union_by_name
from postwright.session import write_scratch_table

# Turns are numbered globally across conversations and processed in blocks of this size.
_BLOCK_TURNS = 1 << 15

# A node's forks are salted by block into at most this many buckets (the `cell` column).
_CELLS = 1 << 14

# The two 64-bit halves of a node's hash.
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's `nodes` and its `ends`, which map each conv_id to the `node` where that conversation ends.

    `nodes` has these columns:

    - `node` and `parent`: 128-bit hashes that depend only on the turns. The root has no parent.
    - `depth`: the number of turns in the prefix, and `tokens`: the size of its last turn.
    - `n_convs`: the number of conversations with this prefix; `conv_id` is their smallest id, and `parent_conv_id` is
      the parent's `conv_id`.
    - `n_children`, and `n_leaves`: the number of leaves in the subtree, including the node itself.
    - `saved_tokens`: tokens saved in the subtree by computing each node's turn once instead of once per conversation.
    - `entered` and `left`: the positions of the entry and exit arcs in the Euler tour. Descendants' arcs lie between
      them, so sorting conversations by their end node's `entered` makes those with a shared prefix adjacent.
    """

    nodes: DataFrame
    ends: DataFrame


def _build_steps(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column | str | None
) -> DataFrame:
    """Return `number`ed steps: a root step per conversation, then one step per turn with its `digest` and `tokens`."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.substring(
        content_hash(F.concat_ws(" ", F.octet_length(role), role, text)), 1, 16
    )
    size = F.coalesce(F.length(text) if tokens is None else tokens, F.lit(0)).cast(
        "bigint"
    )
    digests = write_scratch_table(
        turns.select("conv_id", "turn", digest.alias("digest"), size.alias("tokens"))
    )
    ids = union_by_name(
        *(df.select("conv_id") for df in (digests, conversations) if df is not None)
    ).distinct()
    steps = union_by_name(digests, ids).filter(F.col("conv_id").isNotNull())
    return number_rows(steps, ["conv_id", "turn", "digest"], "number", start=0).drop(
        "turn"
    )


def _block_id(number: str = "number") -> Column:
    return F.expr(f"{number} div {_BLOCK_TURNS}")


def _step_hash(half: str, depth: Column) -> Column:
    return F.when(depth > 0, F.xxhash64(F.lit(half), depth, "digest")).otherwise(0)


def _inherited(steps: DataFrame) -> DataFrame:
    """Per block, return the `first` step and running prefix hash of the conversation carried over into it, if any."""
    spans = steps.groupBy("conv_id").agg(
        F.min("number").alias("first"), F.max(_block_id()).alias("last_block")
    )
    multi_block_convs = write_scratch_table(
        spans.filter(_block_id("first") < F.col("last_block"))
    )
    running_window = Window.partitionBy("conv_id").orderBy("block")
    return (
        skew_safe_join(steps, multi_block_convs, "conv_id", "inner")
        .filter(_block_id() < F.col("last_block"))
        .groupBy("conv_id", "first", (_block_id() + 1).alias("block"))
        .agg(
            *(
                F.bit_xor(_step_hash(half, F.col("number") - F.col("first"))).alias(
                    half
                )
                for half in _HASH_HALVES
            )
        )
        .withColumns(
            {
                f"earlier_{half}": F.bit_xor(half).over(running_window)
                for half in _HASH_HALVES
            }
        )
        .drop(*_HASH_HALVES)
    )


def _hash_prefixes(steps: DataFrame) -> DataFrame:
    """Return each step with its `depth`, its `node` and `parent` hashes, and an `is_last` flag.

    A prefix hash is the XOR of the hashes of its turns, each hashed with its depth. Unlike a hash chain, it can be
    computed per block and combined afterwards.
    """
    carry_in = write_scratch_table(_inherited(steps))
    continued = carry_in.select(
        "conv_id", (F.col("block") - 1).alias("block"), F.lit(True).alias("goes_on")
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy("number")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    depth = F.col("number") - F.coalesce("first", F.min("number").over(running_window))
    is_last = F.lead("number").over(block_window).isNull() & F.col("goes_on").isNull()
    node = (
        F.bit_xor(half)
        .over(running_window)
        .bitwiseXOR(F.zeroifnull(f"earlier_{half}"))
        .alias(half)
        for half in _HASH_HALVES
    )
    parent = (
        F.col("node")[half].bitwiseXOR(F.col(half)).alias(half) for half in _HASH_HALVES
    )
    return (
        steps.withColumn("block", _block_id())
        .join(carry_in, ["conv_id", "block"], "left")
        .join(continued, ["conv_id", "block"], "left")
        .withColumns({"depth": depth, "is_last": is_last})
        .withColumns({half: _step_hash(half, F.col("depth")) for half in _HASH_HALVES})
        .withColumn("node", F.struct(*node))
        .withColumn("parent", F.when(F.col("depth") > 0, F.struct(*parent)))
        .select("conv_id", "number", "depth", "tokens", "is_last", "node", "parent")
    )


def _build_nodes(prefixes: DataFrame) -> DataFrame:
    """Return one row per node, keyed by the `number` of its first step.

    Once a conversation diverges from all earlier ones, each remaining step is a new node. Nodes with consecutive
    numbers are therefore parent and child, which can be detected within a block: the parent is flagged `is_followed`
    and the child `follows`.
    """
    min_aggs = (
        F.zeroifnull(F.min(name)).alias(name)
        for name in ("number", "conv_id", "tokens")
    )
    nodes = prefixes.groupBy("node", "parent", "depth").agg(
        *min_aggs, F.count("*").alias("n_convs")
    )
    number = F.col("number")
    block_window = Window.partitionBy("block").orderBy("number")
    follows, is_followed = (
        F.lead(number, offset).over(block_window).eqNullSafe(number + offset)
        for offset in (-1, 1)
    )
    return nodes.withColumn("block", _block_id()).withColumns(
        {"follows": follows, "is_followed": is_followed}
    )


def _find_fork_nodes(nodes: DataFrame) -> DataFrame:
    """Return the forks: nodes whose parent and siblings must be looked up by hash.

    There is at most one per conversation plus one per block. A parent's forks are linked within each bucket, and the
    buckets are linked through their first forks.
    """
    forks = nodes.filter("depth > 0 AND NOT follows").select(
        "number", "parent", F.pmod("block", _CELLS).alias("cell")
    )
    parent_window = Window.partitionBy("parent").orderBy("cell")
    cell_window = Window.partitionBy("parent", "cell")
    full_parent_window = parent_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cells = forks.groupBy("parent", "cell").agg(
        F.min("number").alias("first"), F.count("*").alias("forks")
    )
    linked_cells = cells.select(
        "parent",
        "cell",
        F.lead("first").over(parent_window).alias("next_cell"),
        F.first("first").over(full_parent_window).alias("first_fork"),
        F.sum("forks").over(full_parent_window).alias("n_forks"),
    )
    parent_cols = (
        F.col(name).alias(f"parent_{name}")
        for name in ("number", "conv_id", "is_followed")
    )
    parents = nodes.select(F.col("node").alias("parent"), *parent_cols)
    return (
        forks.join(linked_cells.join(parents, "parent"), ["parent", "cell"])
        .withColumn(
            "next_sibling",
            F.coalesce(
                F.lead("number").over(cell_window.orderBy("number")), "next_cell"
            ),
        )
        .drop("parent", "cell", "next_cell")
    )


def _link_nodes(nodes: DataFrame, forks: DataFrame) -> DataFrame:
    """Add the numbers of each node's parent, first child and next sibling. A child flagged `follows` comes first."""
    number = F.col("number")
    follows = F.col("follows")
    is_followed = F.col("is_followed")
    fork_parents = forks.filter("number = first_fork").withColumn(
        "number", F.col("parent_number")
    )
    first_children = (
        fork_parents.filter("parent_is_followed")
        .select(number + 1, "first_fork")
        .toDF("number", "next_sibling")
    )
    siblings = union_by_name(
        forks.select("number", "parent_number", "parent_conv_id", "next_sibling"),
        first_children,
    )
    link_cols = {
        "parent_number": F.when(follows, number - 1).otherwise(F.col("parent_number")),
        "parent_conv_id": F.when(follows, F.col("conv_id")).otherwise(
            F.col("parent_conv_id")
        ),
        "first_child": F.when(is_followed, number + 1).otherwise(F.col("first_fork")),
        "n_children": is_followed.cast("bigint") + F.zeroifnull("n_forks"),
    }
    fork_parents = fork_parents.select("number", "first_fork", "n_forks")
    return (
        nodes.join(siblings, "number", "left")
        .join(fork_parents, "number", "left")
        .withColumns(link_cols)
    )


def _build_euler_tour_arcs(nodes: DataFrame) -> DataFrame:
    """Build two arcs per node n: 2n enters it and carries its weights, 2n + 1 exits it. The root's exit is last."""

    def entry_arc_id(number: str) -> Column:
        return 2 * F.col(number)

    def exit_arc_id(number: str) -> Column:
        return 2 * F.col(number) + 1

    def make_arc(
        arc_id: Column,
        next_id: Column,
        leaves: Column = F.lit(0),
        saved: Column = F.lit(0),
    ) -> Column:
        fields = {
            "id": arc_id,
            "next": next_id,
            "position": F.lit(1),
            "leaves": leaves,
            "saved": saved,
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    is_leaf = F.col("n_children") == 0
    saved_tokens = (F.col("n_convs") - 1) * F.col("tokens")
    entry_arc = make_arc(
        entry_arc_id("number"),
        F.coalesce(entry_arc_id("first_child"), exit_arc_id("number")),
        is_leaf,
        saved_tokens,
    )
    exit_arc = make_arc(
        exit_arc_id("number"),
        F.coalesce(entry_arc_id("next_sibling"), exit_arc_id("parent_number")),
    )
    return nodes.select(F.inline(F.array(entry_arc, exit_arc)))


def _compute_subtree_totals(ranked_arcs: DataFrame) -> DataFrame:
    """Return each node's arc positions and subtree totals (prefix sums at the exit arc minus those at the entry)."""
    sign = F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    return ranked_arcs.groupBy(F.shiftright("id", 1).alias("number")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"),
        F.sum(sign * F.col("saved")).alias("saved_tokens"),
        F.min("position").alias("entered"),
        F.max("position").alias("left"),
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | str | None = None,
    arcs_per_task: int = 2 * _BLOCK_TURNS,
) -> PrefixTrie:
    """Build the prefix trie of conversations given as (conv_id, turn, role, text) rows.

    Every distinct prefix of turns is a node, and the root is the empty prefix. Turns are equal if role and text match.
    A turn's size is its `tokens`, by default the number of code points in its text; if equal turns differ in size, the
    minimum is used. `conversations` may list additional conv_ids; those without turns end at the root.

    Turns are ordered by turn number, nulls first, and gaps are allowed. Turns with the same number, including duplicate
    rows, are all kept and ordered by digest. A null role or text is treated as empty and a null size as 0. Rows with a
    null conv_id are dropped, and other columns are ignored. Long texts take a single pass, and a long conversation
    costs no more than the same number of turns in short ones. With no conversations there are no nodes, not even a root.
    """
    prefixes = write_scratch_table(
        _hash_prefixes(_build_steps(turns, conversations, tokens))
    )
    numbered = write_scratch_table(_build_nodes(prefixes))
    linked = _link_nodes(numbered, write_scratch_table(_find_fork_nodes(numbered)))
    totals = _compute_subtree_totals(
        rank_list(
            _build_euler_tour_arcs(linked),
            ["position", "leaves", "saved"],
            arcs_per_task,
        )
    )
    node_cols = (
        "node",
        "parent",
        "depth",
        "tokens",
        "conv_id",
        "parent_conv_id",
        "n_convs",
        "n_children",
    )
    nodes = linked.select("number", *node_cols).join(totals, "number").drop("number")
    return PrefixTrie(nodes, prefixes.filter("is_last").select("conv_id", "node"))
