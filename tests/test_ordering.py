"""Tests for row numbering and look-back operations across partitions, checked against plain Python references."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from postwright.operators import ordering
from postwright.operators.relational import replicate_rows, skew_safe_join
from postwright.tables import Table
from tests.building import collect_sorted

EVENTS = Table("events", dict(id="bigint", key="string", at="int", amount="bigint"))

_random = Random(7)
ROWS = [
    dict(
        id=n,
        key=_random.choice("hhhabc"),
        at=_random.randrange(40),
        amount=_random.choice([None] * 9 + [n]),
    )
    for n in _random.sample(range(10_000), 3000)
]


@pytest.fixture
def events(frame):
    return frame(EVENTS, *ROWS)


def test_rows_are_numbered_without_gaps(events):
    numbered_df = ordering.number_rows(events, ["key", F.desc("id")], "n", start=2**40)
    sorted_rows = sorted(ROWS, key=lambda row: (row["key"], -row["id"]))
    assert collect_sorted(numbered_df, "n", "id") == [
        (n, row["id"]) for n, row in enumerate(sorted_rows, 2**40)
    ]


def test_running_totals_treat_null_as_zero(events):
    totals_df = ordering.running_totals(events, ["id"], {"so_far": F.col("amount")})
    ids, amounts = zip(*sorted((row["id"], row["amount"] or 0) for row in ROWS))
    assert collect_sorted(totals_df, "id", "so_far") == list(
        zip(ids, accumulate(amounts))
    )


def test_forward_fill_crosses_all_null_partitions_but_not_keys(frame):
    rows = [dict(id=n, key="a", amount=5 if n == 3 else None) for n in range(200)] + [
        dict(id=200, key="b")
    ]
    filled_df = ordering.carry_forward(
        frame(EVENTS, *rows), ["key"], ["id"], F.col("amount"), "last"
    )
    assert collect_sorted(filled_df, "id", "last") == [
        (n, 5 if 3 <= n < 200 else None) for n in range(201)
    ]


def test_asof_join_matches_latest_strictly_earlier_event(events):
    sorted_events = sorted(
        (row["at"], row["amount"], row["key"])
        for row in ROWS
        if row["amount"] is not None
    )

    def get_previous_amount(row: dict) -> int | None:
        return next(
            (
                amount
                for ts, amount, key in reversed(sorted_events)
                if key == row["key"] and ts < row["at"]
            ),
            None,
        )

    joined_df = ordering.asof_join(
        events.drop("amount"), events.dropna().drop("id"), "key", "at", "id", "amount"
    )
    assert collect_sorted(joined_df, "id", "amount") == sorted(
        (row["id"], get_previous_amount(row)) for row in ROWS
    )


@pytest.mark.parametrize("limit", [0, 3, 1200, 5000])
def test_global_and_per_key_top_n_with_small_and_large_limits(events, limit):
    ids = sorted(row["id"] for row in ROWS)
    assert collect_sorted(
        ordering.first_rows(events, ["id"], limit, "n"), "n", "id"
    ) == list(enumerate(ids[:limit], 1))
    assert collect_sorted(ordering.top_n_by_id(events, limit, "n"), "n", "id") == list(
        enumerate(ids[:limit], 1)
    )

    groups = groupby(
        sorted((row["key"], row["id"]) for row in ROWS), key=lambda pair: pair[0]
    )
    expected = [
        (*pair, n)
        for _, pairs in groups
        for n, pair in enumerate(pairs, 1)
        if n <= limit
    ]
    assert (
        collect_sorted(
            ordering.top_n_per_key(events, ["key"], ["id"], limit, "n"),
            "key",
            "id",
            "n",
        )
        == expected
    )


def test_replicate_rows_assigns_unique_index_to_each_copy(frame):
    counts = {1: 25_000, 2: 1, 3: 0, 4: None}
    replicated_df = replicate_rows(
        frame(EVENTS, *(dict(id=n, amount=amount) for n, amount in counts.items())),
        F.col("amount"),
        "n",
    )
    assert collect_sorted(replicated_df, "id", "n") == [
        (1, n) for n in range(25_000)
    ] + [(2, 0)]


def test_skew_safe_join_matches_null_keys(frame):
    left_df = frame(EVENTS, dict(id=1, key="a"), dict(id=2), dict(id=3, key="")).select(
        "id", "key"
    )
    lookup_df = frame(EVENTS, dict(key="a", amount=10), dict(amount=20)).select(
        "key", "amount"
    )
    assert collect_sorted(skew_safe_join(left_df, lookup_df, "key")) == [
        (1, "a", 10),
        (2, None, 20),
        (3, "", None),
    ]
