import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from postwright.llm import queries
from postwright.llm.quality import (
    fit_bradley_terry,
    drop_rejected,
    fit_ranker,
    preferences_from_labels,
    score_quality,
    extract_text_features,
)
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_document_rows,
    make_edge_case_documents,
    check_passthrough,
    prose,
    read_rows,
)


def make_pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "winner_id bigint, loser_id bigint")


def make_labels(spark, *rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int")


def naive_features(text: str) -> list[float]:
    data = text.encode()
    words = data.lower().split()
    lines = [line for line in data.split(b"\n") if line]
    trigrams = list(zip(words, words[1:], words[2:]))
    word_count = max(len(words), 1)
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "#*$%&@^~=_+",
        "|<>{}[]\\/",
        "\n",
    )
    ratios = [
        *(
            sum(character in char_class for character in text) / max(len(data), 1)
            for char_class in char_classes
        ),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        sum(word == next_word for word, next_word in pairwise(words)) / word_count,
        (len(trigrams) - len(set(trigrams))) / word_count,
        *(
            sum(len(word) <= max_length for word in words) / word_count
            for max_length in (1, 3)
        ),
    ]
    return [
        *ratios,
        *np.sqrt(ratios),
        np.log1p(len(words)) / 10,
        np.log1p(sum(map(len, words)) / word_count) / 10,
    ]


@given(st.lists(st.text("aAb  \n\t7#é", max_size=60), min_size=1, max_size=6))
def test_batch_features_match_per_text_reference(texts):
    assert extract_text_features(pa.array(["skipped", *texts])[1:]) == pytest.approx(
        np.array(list(map(naive_features, texts)))
    )


def test_ranker_minimizes_pairwise_loss_and_lowest_scores_are_dropped(spark):
    # Texts with synthetic noise, and partly contradictory preferences.
    texts = [prose(n, 40) + " ### NOW" * (n % 7) for n in range(20)]
    preferences = [
        (a, b) for a in range(20) for b in range(20) if a % 7 < b % 7 or a + 1 == 3 * b
    ]
    docs = make_documents(spark, make_document_rows(*texts))
    features = np.array(list(map(naive_features, texts)))
    ranker = fit_ranker(docs, make_pairs(spark, *preferences))
    merits = features @ ranker.weights
    assert collect_by_id(score_quality(docs, ranker), "merit") == pytest.approx(merits)

    gradients = [
        (features[winner] - features[loser])
        / (1 + np.exp(merits[winner] - merits[loser]))
        for winner, loser in preferences
    ]
    assert np.mean(gradients, axis=0) == pytest.approx(1e-5 * ranker.weights, abs=1e-7)
    assert collect_by_id(drop_rejected(docs, ranker, 0.25), "doc_id") == sorted(
        np.argsort(merits)[5:]
    )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(50_000, 3))
    first_wins = rng.random(50_000) < 1 / (1 + np.exp(-differences @ true_weights))
    assert fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences)
    ) == pytest.approx(true_weights, abs=0.06)


def test_predicts_held_out_labels_without_leakage(spark, sample_tables, tmp_path):
    labels = read_rows(sample_tables, "labels")
    rows = sorted(queries.quality_scores(spark, sample_tables).collect())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    prediction == label
                    for doc_id, prediction in held_out.items()
                    if labels[doc_id]["quality"] == label
                ]
            )
            > 0.9
        )

    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if doc_id in held_out else row
        for doc_id, row in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    snapshot_dir = corpus.write_documents(
        tmp_path, list(read_rows(sample_tables).values())
    )
    assert collect_by_id(
        queries.quality_scores(spark, snapshot_dir), "score"
    ) == pytest.approx([row.score for row in rows])


def test_quantile_threshold_accepts_ties(spark):
    # Texts with increasing synthetic noise. The last two are identical.
    texts = [prose(1) + " ###" * 10 * noise for noise in (*range(9), 8)]
    docs = make_documents(spark, make_document_rows(*texts))
    ranker = fit_ranker(docs, make_pairs(spark, *((n, n + 1) for n in range(8))))
    for reject_fraction, rejected_count in (
        (0, 0),
        (0.1, 0),
        (0.2, 2),
        (0.7, 7),
        (1, 10),
    ):
        assert (
            collect_by_id(score_quality(docs, ranker, reject_fraction), "accepted")
            == [True] * (10 - rejected_count) + [False] * rejected_count
        )


def test_preferences_use_only_unambiguous_labels(spark):
    edge_case_df = make_labels(
        spark, (1, 1), (1, 1), (2, 0), (3, None), (None, 0), (4, 0), (4, 1), (5, 7)
    )
    assert set(preferences_from_labels(edge_case_df).collect()) == {(1, 2)}
    assert preferences_from_labels(make_labels(spark, (1, 1))).isEmpty()
    capped_pairs = preferences_from_labels(
        make_labels(spark, *((n, n % 2) for n in range(100))), max_labelled=10
    ).collect()
    assert len({doc_id for pair in capped_pairs for doc_id in pair}) == 10


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark, "score", "merit", "accepted")
    ranker = fit_ranker(
        edge_case_df, make_pairs(spark, (6, 0), (5, 2), (None, 3), (77, 1))
    )
    rows = check_passthrough(score_quality(edge_case_df, ranker))
    assert len({row.score for row in rows if not row.text}) == 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert score_quality(make_documents(spark, []), ranker).isEmpty()
    assert all(
        row.accepted
        for row in score_quality(
            edge_case_df, fit_ranker(edge_case_df, make_pairs(spark))
        ).collect()
    )
