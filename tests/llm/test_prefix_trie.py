"""Test the prefix trie against a recursive reference implementation. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from postwright.llm import prefix_trie
from postwright.llm.digests import hash_ids_by_key
from postwright.llm.list_ranking import rank_list
from postwright.llm.prefix_trie import build_prefix_trie
from postwright.llm.queries import report_shared_prefixes
from tests.building import collect_dicts, collect_sorted
from tests.llm.corpus import CONFLICTING_COLUMNS, LONG_TEXT


def make_turns(spark, *rows: tuple):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def make_conversations(spark, conversations: dict[int, list[tuple]]):
    rows = (
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    )
    return make_turns(spark, *rows)


def checksum(ids) -> str:
    return sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force(
    conversations: dict[int, list[tuple]], depth: int = 0, parent: int | None = None
) -> list[tuple]:
    """Return the expected report rows for a subtree, root first."""
    by_next_turn = defaultdict(dict)
    min_conv_id = min(conversations)
    for conv_id, turns in conversations.items():
        by_next_turn[turns[depth] if depth < len(turns) else None][conv_id] = turns
    terminal_conversations = by_next_turn.pop(None, {})
    subtrees = [
        brute_force(child, depth + 1, min_conv_id) for child in by_next_turn.values()
    ]
    leaf_count = sum(rows[0][5] for rows in subtrees) or 1
    saved_tokens = sum(rows[0][6] for rows in subtrees) + (
        depth
        and (len(conversations) - 1) * len(conversations[min_conv_id][depth - 1][1])
    )
    root_row = (
        min_conv_id,
        depth,
        parent,
        len(conversations),
        len(subtrees),
        leaf_count,
        saved_tokens,
        checksum(terminal_conversations),
    )
    return [root_row, *(row for rows in subtrees for row in rows)]


@pytest.mark.parametrize(("size", "group_size"), [(0, 5), (1, 5), (600, 150)])
def test_ranks_shuffled_linked_list(spark, size, group_size):
    rng = random.Random(size)
    ids = rng.sample(range(-(2**61), 2**61), size)
    weights = [rng.randint(-5, 2**50) for _ in range(size)]
    elements_df = spark.createDataFrame(
        sorted(zip(ids, [*ids[1:], None], weights)), "id bigint, next bigint, w bigint"
    )
    ranked_df = rank_list(
        elements_df.withColumn("position", F.lit(1)), ["position", "w"], group_size
    )
    assert collect_sorted(ranked_df, "position", "id", "w") == list(
        zip(range(size), ids, accumulate(weights, initial=0))
    )


def test_report_matches_brute_force_across_blocks_and_cells(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_BLOCK_TURNS", 16)
    monkeypatch.setattr(prefix_trie, "_CELLS", 5)
    rng = random.Random(4)
    turn_pool = [
        ("user", "hi"),
        ("user", "é😀"),
        ("assistant", "hi"),
        ("", ""),
        ("userh", "i"),
    ]
    conversations = {
        997 * n - 5000: rng.choices(turn_pool, [9, 2, 1, 1, 1], k=n % 7)
        for n in range(200)
    }
    conversations |= {
        1: turn_pool * 60,
        2: turn_pool * 59 + turn_pool[::-1],
        3: turn_pool[1::-1],
        4: turn_pool[:2],
    }
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    assert collect_sorted(
        report_shared_prefixes(make_conversations(spark, conversations), conv_ids_df)
    ) == sorted(brute_force(conversations))


def test_conversations_that_extend_or_truncate_earlier_ones(spark):
    texts = ["", "ab", "abcd", "a", "abc", "abcdef", "abx", "", "y", "abcd"]
    conversations = {
        conv_id: [("user", text) for text in messages]
        for conv_id, messages in enumerate(texts)
    }
    conv_ids_df = spark.range(len(texts)).toDF("conv_id")
    assert collect_sorted(
        report_shared_prefixes(make_conversations(spark, conversations), conv_ids_df)
    ) == sorted(brute_force(conversations))


def test_euler_tour_encloses_subtrees_and_uses_custom_token_counts(spark):
    texts = {1: "sab", 2: "sac", 3: "sa", 4: "t", 5: "sab"}
    turns_df = make_conversations(
        spark,
        {
            conv_id: [("user", text) for text in messages]
            for conv_id, messages in texts.items()
        },
    )
    trie = build_prefix_trie(
        turns_df.withColumn("size", F.lit(10)), tokens="size", arcs_per_task=4
    )
    assert collect_sorted(
        trie.nodes, "entered", "left", "conv_id", "depth", "saved_tokens"
    ) == [
        (0, 11, 1, 0, 70),
        (1, 8, 1, 1, 70),
        (2, 7, 1, 2, 40),
        (3, 4, 1, 3, 10),
        (5, 6, 2, 3, 0),
        (9, 10, 4, 1, 0),
    ]
    ends_df = trie.ends.join(trie.nodes.select("node", "entered"), "node")
    assert [
        conv_id for _, conv_id in collect_sorted(ends_df, "entered", "conv_id")
    ] == [3, 1, 5, 2, 4]


def test_long_conversation_with_many_duplicates_of_its_first_turn(spark):
    long_conversation_df = spark.range(70_000).selectExpr("-1 AS conv_id", "id AS turn")
    duplicates_df = spark.range(70_000).selectExpr("id AS conv_id", "0 AS turn")
    report = report_shared_prefixes(
        long_conversation_df.union(duplicates_df).withColumns(
            {"role": F.lit("user"), "text": F.lit("hi")}
        )
    )
    rows = collect_sorted(report)
    assert rows[1] == (-1, 1, -1, 70_001, 1, 1, 140_000, checksum(range(70_000)))
    assert [row[1:7] for row in rows[2:]] == [
        (depth, -1, 1, depth < 70_000, 1, 0) for depth in range(2, 70_001)
    ]


def test_handles_edge_case_turns(spark):
    edge_case_df = make_turns(
        spark,
        *[
            (1, 5, "user", LONG_TEXT),
            (1, None, None, None),
            (2, -1, "", ""),
            (2, 0, "user", LONG_TEXT),
        ],
        *[(3, 1, "user", "again"), (3, 1, "user", "again"), (None, 0, "user", "lost")],
    )
    conflicting_df = edge_case_df.withColumns(
        {
            name: F.lit("mine")
            for name in (*CONFLICTING_COLUMNS, "number", "depth", "tokens", "parent")
        }
    )
    conversations = {
        1: [("", ""), ("user", LONG_TEXT)],
        2: [("", ""), ("user", LONG_TEXT)],
        3: [("user", "again")] * 2,
    }
    assert collect_sorted(report_shared_prefixes(conflicting_df)) == sorted(
        brute_force(conversations)
    )
    assert collect_dicts(report_shared_prefixes(make_turns(spark))) == []


def test_digest_hashes_ids_in_numeric_order(spark):
    ids = [-(2**63), -1025, -1, 0, 9, 10, 1024, 2**63 - 1]
    df = spark.createDataFrame(
        [(None, 7), *(("a", n) for n in reversed(ids))], "key string, id bigint"
    )
    assert collect_sorted(hash_ids_by_key(df, "key", "id", "sum")) == [
        (None, checksum([7])),
        ("a", checksum(ids)),
    ]
