from random import Random

import numpy as np
import pyarrow as pa
import pytest

from postwright.llm import language, queries
from postwright.llm.language import (
    Landmarks,
    distinct_grams,
    fit_language_model,
    identify_language,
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


def naive_kernels(left_texts: list[str], right_texts: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text.lower()} "
        return {
            padded[start : start + size]
            for size in range(1, 5)
            for start in range(len(padded) + 1 - size)
        }

    left_ngrams = list(map(extract_ngrams, left_texts))
    right_ngrams = list(map(extract_ngrams, right_texts))
    return np.array(
        [
            [
                len(left & right) / (len(left) * len(right)) ** 0.5
                for right in right_ngrams
            ]
            for left in left_ngrams
        ]
    )


def test_kernel_counts_shared_ngrams_of_all_sizes_in_short_and_long_texts():
    han, hangul = (
        "".join(map(chr, Random(1).choices(range(start, start + 3000), k=100_000)))
        for start in (0x4E00, 0xAC00)
    )
    texts = ["The Théâtre", "then the", "", han, hangul, han[:50_000] + hangul[:50_000]]
    landmarks = Landmarks(list(map(distinct_grams, texts[1:])))
    assert landmarks.kernels_of(pa.array(texts)) == pytest.approx(
        naive_kernels(texts, texts[1:]), rel=1e-9
    )


def test_chunked_extraction_preserves_all_ngrams(monkeypatch):
    expected = distinct_grams(prose(1))
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert np.array_equal(distinct_grams(prose(1)), expected)


def test_scores_match_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    texts = [prose(n, 30).replace("aei"[n % 3], "xyz"[n % 3]) for n in range(36)]
    train_texts, test_texts = texts[:24], texts[24:]
    rows = [{"text": text, "lang": "abc"[n % 3]} for n, text in enumerate(train_texts)]
    predictions_df = identify_language(
        make_documents(spark, make_document_rows(*test_texts)),
        fit_language_model(make_documents(spark, rows)),
    )

    dual_coefs = np.linalg.solve(
        naive_kernels(train_texts, train_texts) + 0.05 * np.eye(24),
        np.eye(3)[np.arange(24) % 3],
    )
    class_scores = np.maximum(naive_kernels(test_texts, train_texts) @ dual_coefs, 0)
    assert collect_by_id(predictions_df, "lang_pred") == [
        "abc"[class_index] for class_index in class_scores.argmax(axis=1)
    ]
    assert collect_by_id(predictions_df, "score") == pytest.approx(
        class_scores.max(axis=1) / class_scores.sum(axis=1)
    )


def test_breaks_ties_by_language_sort_order(spark):
    rows = [{"text": "the same text", "lang": lang} for lang in ("fr", "de")]
    predictions_df = identify_language(
        make_documents(spark, make_document_rows("same")),
        fit_language_model(make_documents(spark, rows)),
    )
    assert predictions_df.select("lang_pred", "score").collect() == [("de", 0.5)]


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_tables, tmp_path
):
    ground_truth = read_rows(sample_tables)
    rows = queries.document_languages(spark, sample_tables).collect()
    held_out = {row.doc_id: row.lang_pred for row in rows if row.held_out}
    assert len(rows) == len(ground_truth) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [
                prediction == ground_truth[doc_id]["lang"]
                for doc_id, prediction in held_out.items()
            ]
        )
        > 0.97
    )

    mislabelled = [
        row | {"lang": "xx"} if doc_id in held_out else row
        for doc_id, row in ground_truth.items()
    ]
    masked_dir = corpus.write_documents(tmp_path, mislabelled)
    assert collect_by_id(
        queries.document_languages(spark, masked_dir), "lang_pred"
    ) == [row.lang_pred for row in sorted(rows)]


def test_small_training_sample_retains_rare_language(spark):
    rows = make_document_rows(
        *map(prose, range(200)), lang="common"
    ) + make_document_rows("кто там стучит", lang="rare")
    model = fit_language_model(make_documents(spark, rows), max_texts=10, landmarks=4)
    predictions_df = identify_language(
        make_documents(spark, make_document_rows("там кто", prose(999))), model
    )
    assert collect_by_id(predictions_df, "lang_pred") == ["rare", "common"]


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark, "score", "lang_pred")
    empty_df = make_documents(spark, [])
    model = fit_language_model(edge_case_df)
    for row in check_passthrough(identify_language(edge_case_df, model)):
        assert (
            row.lang_pred in ("en", "fr")
            if (row.text or "").strip()
            else (row.lang_pred, row.score) == ("und", 0)
        )
    assert collect_by_id(
        identify_language(
            make_documents(spark, make_document_rows("12 + 3 😀")), model
        ),
        "lang_pred",
    ) == ["und"]
    assert identify_language(empty_df, model).isEmpty()
    untrained_predictions_df = identify_language(
        edge_case_df, fit_language_model(empty_df)
    )
    assert set(untrained_predictions_df.select("lang_pred", "score").collect()) == {
        ("und", 0)
    }
