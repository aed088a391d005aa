import random
from collections import Counter
from importlib import resources

import pytest

from postwright.llm import queries, text_metrics
from postwright.llm.line_frequency import remove_frequent_lines
from postwright.llm.text_metrics import with_text_metrics
from tests.comparing import assert_matches_sql
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents, make_document_rows, prose

METRICS_SQL = (resources.files(queries) / "text_metrics.sql").read_text()


def test_metrics_match_hand_computed_values(spark):
    row = with_text_metrics(
        make_documents(
            spark, make_document_rows("a b c #é😀\n\n \na b c\n \na b c\r\na b c\nx<y")
        )
    ).first()
    assert row[-6:] == (14, 18, 2, 1, 12, True)


def test_base_rules_at_threshold_boundaries(spark):
    repeated_words = "x " * 30
    texts = [
        prose(1, 49),
        prose(1, 50),
        repeated_words + prose(1, 30),
        repeated_words + prose(1, 29),
    ]
    assert collect_by_id(
        with_text_metrics(make_documents(spark, make_document_rows(*texts))),
        "base_failed",
    ) == [True, False, False, True]


@pytest.mark.parametrize("place_bits", [31, 62])
def test_metrics_match_sql_on_edge_cases_despite_hash_collisions(
    spark, tmp_path, monkeypatch, place_bits
):
    monkeypatch.setattr(text_metrics, "_PLACE_BITS", place_bits)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aab#  \n\t", k=rng.randrange(80))) for _ in range(200)
    ]
    snapshot_dir = corpus.write_documents(
        tmp_path, corpus.EDGE_CASE_ROWS + make_document_rows(*texts)
    )
    assert_matches_sql(
        queries.quality_rules(spark, snapshot_dir).drop("kept", "n_removed_lines"),
        METRICS_SQL,
        snapshot_dir,
    )


def test_query_matches_sql_and_keeps_most_sample_documents(spark, sample_tables):
    result = queries.quality_rules(spark, sample_tables)
    corpus.assert_native_plan(result)
    assert_matches_sql(
        result.drop("kept", "n_removed_lines"), METRICS_SQL, sample_tables
    )
    outcome_counts = {
        row[:2]: row[2]
        for row in result.groupBy("base_failed", "kept").count().collect()
    }
    assert (True, True) not in outcome_counts and outcome_counts[
        False, True
    ] > 20 * outcome_counts.get((False, False), 0)


def test_removes_lines_only_above_per_host_threshold(spark):
    bodies = [prose(seed, 10) for seed in range(5)]
    menus = ["Home | Page 12", "home - page 34", "HOME PAGE 56!"]
    rows = make_document_rows(
        *(f"{menu}\n{body}\n\n{menu}" for menu, body in zip(menus, bodies)),
        f"{menus[0]}\nHi",
    )
    rows += [
        {"doc_id": 4 + n, "text": f"{menus[0]}\n{bodies[3 + n]}", "source": "other"}
        for n in range(2)
    ]
    cleaned_rows = sorted(
        remove_frequent_lines(make_documents(spark, rows), max_documents=2).collect()
    )
    assert [row[-3:] for row in cleaned_rows] == [
        *((f"{body}\n", 2, False) for body in bodies[:3]),
        ("Hi", 1, True),
        *((row["text"], 0, False) for row in rows[4:]),
    ]


def test_duplicates_count_once_and_either_threshold_triggers_removal(spark):
    duplicates_df = make_documents(
        spark, make_document_rows(*["footer\nfooter\nfooter"] * 9)
    )
    assert not any(
        collect_by_id(
            remove_frequent_lines(duplicates_df, max_documents=1), "n_removed_lines"
        )
    )
    docs = make_documents(
        spark,
        make_document_rows(*(prose(n, 5) + "\nfooter" * (n < 3) for n in range(10))),
    )
    expected = {(1, 0.3): 3, (1, 0.29): 3, (3, 0.3): 0, (3, 0.29): 3}
    for thresholds, removed_count in expected.items():
        assert (
            sum(
                collect_by_id(
                    remove_frequent_lines(docs, "source", *thresholds),
                    "n_removed_lines",
                )
            )
            == removed_count
        )


def test_large_host_does_not_raise_threshold(spark):
    line_in_six_docs = prose(1001, 30)
    line_in_five_docs = prose(1002, 30)
    texts = [
        prose(n, 5)
        + f"\n{line_in_six_docs}" * (n < 6)
        + f"\n{line_in_five_docs}" * (6 <= n < 11)
        for n in range(1000)
    ]
    cleaned_rows = sorted(
        remove_frequent_lines(
            make_documents(spark, make_document_rows(*texts))
        ).collect()
    )
    assert [row[-3:] for row in cleaned_rows[:6]] == [
        (prose(n, 5), 1, True) for n in range(6)
    ]
    assert [row[-3:] for row in cleaned_rows[6:]] == [
        (text, 0, False) for text in texts[6:]
    ]


def test_removes_small_host_footer_but_keeps_lines_in_at_most_two_documents(spark):
    texts = [
        prose(n, 5) + ("\nfooter" if n < 3 else "\na passage of two") for n in range(5)
    ]
    cleaned_df = remove_frequent_lines(
        make_documents(spark, make_document_rows(*texts)), max_share=0.01
    )
    assert collect_by_id(cleaned_df, "n_removed_lines") == [1, 1, 1, 0, 0]


@pytest.mark.parametrize("others", [50, 400])
def test_kept_flags_match_python_reference_regardless_of_unrelated_documents(
    spark, tmp_path, others
):
    rng = random.Random(3)
    lines = [prose(1000 + n, rng.randint(25, 60)) for n in range(40)]
    texts = ["\n".join(rng.sample(lines[: 5 + n // 2], 3)) for n in range(70)]
    texts += [f"{prose(2000)}\n{prose(2001 + n, 5)}" for n in range(3)] + texts[:9]
    doc_frequency = Counter(line for text in set(texts) for line in text.split("\n"))

    def is_kept(text: str) -> bool:
        letter_counts = {line: len(line.replace(" ", "")) for line in text.split("\n")}
        return 2 * sum(
            count for line, count in letter_counts.items() if doc_frequency[line] > 5
        ) <= sum(letter_counts.values())

    snapshot_dir = corpus.write_documents(
        tmp_path, make_document_rows(*texts, *map(prose, range(others)))
    )
    kept_flags = collect_by_id(queries.quality_rules(spark, snapshot_dir), "kept")
    assert (
        kept_flags == [*map(is_kept, texts), *[True] * others]
        and 10 < kept_flags.count(False) < 70
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = corpus.make_edge_case_documents(
        spark, "n_words", "depleted", "clean_text"
    )
    for row in corpus.check_passthrough(
        remove_frequent_lines(with_text_metrics(edge_case_df))
    ):
        assert (row.clean_text, row.depleted) == (row.text, False)
    assert remove_frequent_lines(with_text_metrics(make_documents(spark, []))).isEmpty()
