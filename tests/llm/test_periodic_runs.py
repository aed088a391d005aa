"""Test periodic run detection against a brute-force reference. All texts are synthetic."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postwright.llm.periodic_runs import (
    find_earlier_occurrences,
    find_periodic_runs,
    scan_diagonals,
)
from postwright.llm.queries import report_periodic_runs
from tests.building import get_physical_plan, collect_sorted
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_document_rows,
    make_edge_case_documents,
    check_passthrough,
    prose,
)


def brute_force(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Find runs by scanning every diagonal in full, keeping the smallest period for each span."""
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long = lengths >= max(min_words, min_repeats * period)
        for span in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def expected_report(words: list[str]) -> tuple:
    runs = brute_force(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    return (
        len(runs),
        *longest_stats,
        sha256(serialized_runs.encode()).hexdigest(),
        sha256(collapsed_text.encode()).hexdigest(),
    )


def runs_in(words: list[int], min_words: int = 6, min_repeats: int = 4) -> list[tuple]:
    return sorted(
        scan_diagonals(
            find_earlier_occurrences(np.array(words, np.int64)), min_words, min_repeats
        )
    )


def repeated(parts: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(st.tuples(parts, st.integers(1, 6)), max_size=3).map(
        lambda segments: [
            word for words, repeats in segments for word in words * repeats
        ][:600]
    )


@settings(max_examples=500, deadline=None)
@given(
    st.recursive(st.lists(st.integers(0, 2), max_size=12), repeated),
    st.integers(1, 9),
    st.integers(3, 5),
)
def test_nested_repetitions_match_brute_force(words, min_words, min_repeats):
    assert runs_in(words, min_words, min_repeats) == brute_force(
        words, min_words, min_repeats
    )


def test_detects_every_period_at_exactly_four_repeats():
    for period in range(2, 70):
        assert runs_in([99, *list(range(period)) * 4, 98]) == [(1, 4 * period, period)]
        assert runs_in((list(range(period)) * 4)[1:]) == []


def test_runs_are_yielded_lazily():
    occurrences = find_earlier_occurrences(np.array([1] * 6 + [2] * 100))
    assert next(scan_diagonals(occurrences, 6, 4)) == (0, 6, 1)
    assert next(occurrences)[0] < 10


@pytest.mark.parametrize(
    "words",
    [
        [0] * 300_000,
        ([0] * 999 + [1]) * 300,
        random.Random(1).choices([0, 1], k=300_000),
    ],
    ids=["one word", "runs in a run", "two words at random"],
)
def test_occurrence_count_is_linear_for_frequent_words(words):
    assert sum(1 for _ in find_earlier_occurrences(np.array(words))) < 2 * len(words)


def test_collapse_keeps_one_period_and_surrounding_text(spark):
    texts = [
        "😀  so\tha ha\nha ha ha ha\n\nend ",
        "a b a b a b a b b b b b b c",
        "no no no no no",
        "x y " * 3,
    ]
    runs_df = find_periodic_runs(make_documents(spark, make_document_rows(*texts)))
    assert collect_by_id(runs_df, "collapsed_text") == [
        "😀  so\tha\n\nend ",
        "a b c",
        *texts[2:],
    ]
    assert collect_by_id(runs_df, "runs")[:2] == [
        [(2, 6, 1, 8, 23)],
        [(0, 8, 2, 3, 15), (7, 6, 1, 15, 25)],
    ]


def test_runs_do_not_cross_document_boundaries(spark):
    runs_df = find_periodic_runs(
        make_documents(
            spark, make_document_rows(*["a a a a a", None, "a"] * 20)
        ).coalesce(1)
    )
    assert not any(collect_by_id(runs_df, "runs"))


def test_report_matches_brute_force(spark):
    rng = random.Random(2)
    word_lists = [[], prose(1, 700).split() * 5 + ["end"]]
    for period in [1, 2, 3, 4] * 20:
        word_lists.append(
            [
                word
                for _ in range(8)
                for word in rng.choices("aé😀", k=period) * rng.randint(1, 7)
            ]
        )
    texts = [
        "".join(rng.choice([" ", "\n", " \t\x0b"]) + word for word in words) + "\r"
        for words in word_lists
    ]
    report = report_periodic_runs(
        make_documents(spark, make_document_rows(*texts, None))
    )
    assert [row[1:] for row in collect_sorted(report)] == [
        expected_report(words) for words in (*word_lists, [])
    ]
    assert (
        "Exchange" not in get_physical_plan(report)
        and get_physical_plan(report).count("runs_in(") == 1
    )


def test_edge_case_rows_pass_through_unchanged(spark):
    rows = check_passthrough(
        find_periodic_runs(make_edge_case_documents(spark, "runs", "collapsed_text"))
    )
    assert all(row.runs == [] and row.collapsed_text == row.text for row in rows)
    assert report_periodic_runs(make_documents(spark, [])).collect() == []
    assert report_periodic_runs(
        make_edge_case_documents(spark, "longest")
    ).count() == len(rows)
    with pytest.raises(ValueError, match="three times"):
        find_periodic_runs(make_documents(spark, []), min_repeats=2)
