"""Document quality classifier based on Bradley-Terry pairwise ranking.

A document's raw score (`merit`) is a weighted sum of its text features, and the odds that one document is preferred to
another are exp(difference of raw scores). The weights minimise the logistic loss on the feature differences of
preference pairs. Raw scores have no natural zero, so the threshold is a quantile of the raw scores of the whole corpus.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.llm.batches import (
    to_list_array,
    releasing,
    iter_text_slices,
    split_words,
)
from postwright.llm.columns import content_hash, sanitized_text, temp_column_names
from postwright.llm.joins import join_by_content_hash
from postwright.operators.relational import skew_safe_join
from postwright.session import write_scratch_table

# Character classes whose relative frequencies in a text are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&@^~=_+",
    "|<>{}[]\\/",
    "\n",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Quantiles come from an exact histogram of raw scores. Features and weights are bounded, so the bin count is too.
_BINS_PER_UNIT = 256
_QUANTILE_LEVELS = np.linspace(0, 1, 10_001)

# 2 ** 64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ADDRESS, _REJECTED = temp_column_names("address", "rejected")


def _find_duplicate_owners(row_ids: np.ndarray, *key_parts: np.ndarray) -> np.ndarray:
    """Return the row id of each item that is a duplicate within its row. Items are compared by a hash of their key."""
    hashes = np.zeros(len(row_ids), np.uint64)
    row_id_bits = np.uint64(int(row_ids.max(initial=1)).bit_length())
    for part in key_parts:
        hashes = (hashes + part.astype(np.uint64)) * _HASH_MULTIPLIER
    keys = np.sort(hashes >> row_id_bits << row_id_bits | row_ids.astype(np.uint64))
    return (keys[1:][keys[1:] == keys[:-1]] % (1 << int(row_id_bits))).astype(np.int64)


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    sizes = pc.binary_length(texts).to_numpy()
    n_classes = len(_CHARACTER_CLASSES) + 1
    classes = _BYTE_TO_CLASS[
        np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    ]
    positions = np.flatnonzero(classes)
    flat_indices = (
        np.cumsum(sizes).searchsorted(positions, "right") * n_classes
        + classes[positions]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return counts[:, 1:] / np.maximum(sizes, 1)[:, None]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return character class, repetition and short-word ratios per text, their square roots, and two log lengths."""

    def sum_per_text(
        row_ids: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_ids, values, len(texts))

    words, offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    word_ids = words.indices.to_numpy()
    row_ids = np.repeat(np.arange(len(texts)), word_counts)
    word_lengths = pc.binary_length(words.dictionary).to_numpy()[word_ids]
    trigram_starts = np.flatnonzero(row_ids[2:] == row_ids[:-2])
    repeated_word_rows = row_ids[1:][
        (row_ids[1:] == row_ids[:-1]) & (word_ids[1:] == word_ids[:-1])
    ]
    dup_trigram_rows = _find_duplicate_owners(
        row_ids[trigram_starts],
        word_ids[trigram_starts],
        word_ids[trigram_starts + 1],
        word_ids[trigram_starts + 2],
    )

    lines = pc.split_pattern(texts, "\n")
    is_nonempty = pc.not_equal(lines.flatten(), "")
    line_row_ids = pc.list_parent_indices(lines).filter(is_nonempty).to_numpy()
    line_ids = (
        lines.flatten().filter(is_nonempty).dictionary_encode().indices.to_numpy()
    )
    dup_line_ratio = sum_per_text(
        _find_duplicate_owners(line_row_ids, line_ids)
    ) / np.maximum(sum_per_text(line_row_ids), 1)

    divisors = np.maximum(word_counts, 1)
    feature_rows = (
        repeated_word_rows,
        dup_trigram_rows,
        row_ids[word_lengths == 1],
        row_ids[word_lengths <= 3],
    )
    ratios = np.column_stack(
        [
            _character_class_ratios(texts),
            dup_line_ratio,
            *(sum_per_text(rows) / divisors for rows in feature_rows),
        ]
    )
    return np.column_stack(
        [
            ratios,
            np.sqrt(ratios),
            *np.log1p([word_counts, sum_per_text(row_ids, word_lengths) / divisors])
            / 10,
        ]
    )


def _extract_features_batched(texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [extract_text_features(texts[chunk]) for chunk in iter_text_slices(texts, 1)]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_bradley_terry(differences: np.ndarray, penalty: float = 1e-5) -> np.ndarray:
    """Return the weights that minimise mean logistic loss plus a ridge penalty on winner-minus-loser feature rows."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum() / n_pairs
            + penalty * weights @ weights / 2
        )

    n_pairs, weights = max(len(differences), 1), np.zeros(differences.shape[1])
    while True:
        error_probs = _sigmoid(-differences @ weights)
        gradient = penalty * weights - differences.T @ error_probs / n_pairs
        hessian = (
            differences.T * error_probs * (1 - error_probs)
        ) @ differences / n_pairs + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            return weights
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )


@dataclass(frozen=True)
class Ranker:
    """A fitted ranker: the feature weights and the sorted raw scores of the training pairs' winners and losers."""

    weights: np.ndarray
    winners: np.ndarray
    losers: np.ndarray

    def merit(self, text: Column) -> Column:
        weights = self.weights

        @F.arrow_udf("double")
        @releasing
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                # Unlike a matrix product, this sums each row in the same order regardless of its position in the batch.
                yield pa.array((_extract_features_batched(texts) * weights).sum(axis=1))

        return score_batches(text)

    def best_of(self, thresholds: np.ndarray) -> float:
        """Return the threshold that separates winners from losers with minimal logistic loss; the lowest on ties."""

        def loss(threshold: float) -> float:
            return (
                np.logaddexp(0, threshold - self.winners).sum()
                + np.logaddexp(0, self.losers - threshold).sum()
            )

        return min(np.unique(thresholds).tolist(), key=loss)


def preferences_from_labels(
    labels: DataFrame, max_labelled: int = 10_000, pairs_per_doc: int = 8, seed: int = 0
) -> DataFrame:
    """Build (winner_id, loser_id) pairs from a seeded sample of at most `max_labelled` documents with `quality` 0 or 1.

    Each document in the larger class is paired with up to `pairs_per_doc` documents of the other class. Null ids and
    labels are ignored, duplicate labels count once, and documents with conflicting labels are dropped.
    """
    valid_labels = (
        labels.select(F.col("doc_id").cast("bigint"), "quality")
        .dropna()
        .filter(F.col("quality").isin(0, 1))
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
    )
    sample = (
        consistent_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_labelled)
        .collect()
    )
    positives, negatives = (
        [doc_id for doc_id, quality in sample if quality == label] for label in (1, 0)
    )
    pair_count = (
        pairs_per_doc * max(len(positives), len(negatives))
        if positives and negatives
        else 0
    )
    rng = np.random.default_rng(seed)
    id_arrays = (
        rng.permutation(np.resize(np.array(ids, np.int64), pair_count))
        for ids in (positives, negatives)
    )
    return labels.sparkSession.createDataFrame(
        pa.table(list(id_arrays), ["winner_id", "loser_id"])
    )


def fit_ranker(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = 80_000, seed: int = 0
) -> Ranker:
    """Fit a ranker on a seeded sample of at most `max_pairs` (winner_id, loser_id) preference pairs.

    Pairs with a null or unknown id are ignored, and documents are deduplicated by id. With no pairs, all documents get
    the same raw score.
    """

    @F.arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return to_list_array(_extract_features_batched(texts))

    id_cols = ["winner_id", "loser_id"]
    sample = (
        preferences.select(id_cols)
        .orderBy(F.xxhash64(F.lit(seed), *id_cols), *id_cols)
        .limit(max_pairs)
    )
    ids = sample.select(F.explode(F.array(*id_cols)).alias("doc_id")).distinct()
    training_docs = documents.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(ids), "doc_id", "left_semi"
    )
    doc_features = (
        training_docs.select("doc_id", features_udf("text").alias("features"))
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    features_by_id = dict(doc_features.collect())
    index_by_id = {doc_id: index for index, doc_id in enumerate(features_by_id)}
    matrix = np.array(list(features_by_id.values())).reshape(
        -1, extract_text_features(pa.array([""])).size
    )
    pairs = [
        (index_by_id[winner], index_by_id[loser])
        for winner, loser in sample.collect()
        if winner in index_by_id and loser in index_by_id
    ]
    winners, losers = np.array(pairs, np.int64).reshape(-1, 2).T
    weights = fit_bradley_terry(matrix[winners] - matrix[losers])
    return Ranker(
        weights,
        *(
            np.sort(matrix[np.unique(indices)] @ weights)
            for indices in (winners, losers)
        ),
    )


def _compute_quantiles(raw_scores: DataFrame, levels: np.ndarray) -> np.ndarray:
    """Return a cutoff per level, midway between two non-empty bins, with at most that fraction of documents below."""
    histogram = raw_scores.groupBy(F.floor(F.col("merit") * _BINS_PER_UNIT)).sum(
        "copies"
    )
    bins, counts = np.array(sorted(histogram.collect()) or [(0, 0)]).T
    padded = np.concatenate(
        [bins[:1] - _BINS_PER_UNIT, bins, bins[-1:] + _BINS_PER_UNIT]
    )
    edges = (padded[:-1] + 1 + padded[1:]) / 2 / _BINS_PER_UNIT
    return edges[
        np.searchsorted(
            np.cumsum(counts), np.round(levels * counts.sum(), 6), side="right"
        )
    ]


def _score_distinct_texts(
    documents: DataFrame,
    ranker: Ranker,
    reject_fraction: float | None,
    pass_mark: float,
) -> DataFrame:
    """Return `merit`, `score` and `accepted` per content hash (`address`). Features are computed in a single pass."""
    if not 0 < pass_mark < 1 or not 0 <= (reject_fraction or 0) <= 1:
        raise ValueError(
            "The pass mark and the share to reject must lie between 0 and 1"
        )
    scored = documents.select(
        content_hash(sanitized_text()).alias("address"),
        ranker.merit(sanitized_text()).alias("merit"),
    )
    raw_scores = write_scratch_table(
        scored.groupBy("address").agg(
            F.min("merit").alias("merit"), F.count("*").alias("copies")
        )
    )
    levels = (
        _QUANTILE_LEVELS if reject_fraction is None else np.array([reject_fraction])
    )
    threshold = ranker.best_of(_compute_quantiles(raw_scores, levels))
    score = 1 / (
        1 + F.exp(-(F.col("merit") - threshold + math.log(pass_mark / (1 - pass_mark))))
    )
    return raw_scores.select(
        "address", "merit", score.alias("score"), (score >= pass_mark).alias("accepted")
    )


def score_quality(
    documents: DataFrame,
    ranker: Ranker,
    reject_fraction: float | None = None,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Add the full text's raw score (`merit`), a `score` from 0 to 1 that increases with it, and an `accepted` flag.

    The threshold is the `reject_fraction` quantile of all raw scores, and scores are calibrated so that it maps to
    `pass_mark`. By default the fraction is chosen, in steps of 0.01%, to best fit the training preferences.

    A null text is scored as an empty one, and memory use is proportional to text length. Documents tied at the quantile
    are all accepted, so an untrained ranker accepts everything. Duplicate rows each count towards the quantile. Empty
    input gives an empty result. Texts are shuffled only if the caller selects them; to filter, use `drop_rejected`.
    """
    scores = _score_distinct_texts(
        documents, ranker, reject_fraction, pass_mark
    ).withColumnRenamed("address", _ADDRESS)
    hashed = documents.drop(*scores.columns).withColumn(
        _ADDRESS, content_hash(sanitized_text())
    )
    return skew_safe_join(hashed, scores, _ADDRESS).drop(_ADDRESS)


def drop_rejected(
    documents: DataFrame, ranker: Ranker, reject_fraction: float | None = None
) -> DataFrame:
    """Return the documents that `score_quality` accepts, with their original columns. Very few of them are shuffled."""
    rejected = _score_distinct_texts(documents, ranker, reject_fraction, 0.5).filter(
        "NOT accepted"
    )
    flagged = join_by_content_hash(
        documents, rejected.select("address", F.lit(True).alias(_REJECTED))
    )
    return flagged.filter(F.col(_REJECTED).isNull()).drop(_REJECTED)
