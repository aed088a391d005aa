"""Language identification with a string kernel and kernel ridge regression.

The kernel counts the character n-grams, up to a maximum length, that two texts share, normalised so that
self-similarity is 1. The Nyström method keeps the model small: it is a weighted sum of kernels against a few
landmark texts, fitted one-vs-rest for each language. N-grams are looked up in the landmark vocabulary, so kernel
values are exact for texts of any length, and a batch of texts is scored with a single matrix multiplication.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwright.llm.columns import sanitized_text, temp_column_names
from postwright.operators.relational import skew_safe_join
from postwright.session import write_scratch_table

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
# 2 ** 64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CHARACTERS_AT_ONCE = 1 << 20
_NUM_FIT_TASKS = 6

(_GUESS,) = temp_column_names("guess")


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def distinct_grams(text: str) -> np.ndarray:
    """Return the sorted, distinct 64-bit n-gram hashes. The text is read in chunks so duplicates do not accumulate."""
    padded = f" {text.lower()} "
    hashes = np.empty(0, np.uint64)
    for start in range(0, len(padded), _CHARACTERS_AT_ONCE):
        chunk = padded[start : start + _CHARACTERS_AT_ONCE + _MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        hashes_by_length = [np.full(len(code_points) + 1, _HASH_MULTIPLIER)]
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes_by_length.append(
                (hashes_by_length[-1][:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
            )
        hashes = _deduplicate_sorted(np.concatenate([hashes, *hashes_by_length[1:]]))
    return hashes


class Landmarks:
    """Inverted index of landmark n-grams: a sorted vocabulary with one membership bit per n-gram and landmark."""

    def __init__(self, ngram_sets: Sequence[np.ndarray]):
        self.sizes = np.array(list(map(len, ngram_sets)))
        self._vocabulary = _deduplicate_sorted(np.concatenate(ngram_sets))
        self._bits = np.zeros(
            (len(self._vocabulary), -(-len(ngram_sets) // 8)), np.uint8
        )
        for index, ngrams in enumerate(ngram_sets):
            self._bits[self._vocabulary.searchsorted(ngrams), index // 8] |= (
                0x80 >> index % 8
            )

    def kernels(self, ngram_sets: Iterable[np.ndarray]) -> np.ndarray:
        """Return the kernel matrix, with one row per n-gram set and one column per landmark."""

        def compute_scaled_overlaps(ngrams: np.ndarray) -> np.ndarray:
            indices = np.minimum(
                self._vocabulary.searchsorted(ngrams), len(self._vocabulary) - 1
            )
            bits = self._bits.take(indices[self._vocabulary[indices] == ngrams], axis=0)
            overlap_counts = (
                np.unpackbits(bits.ravel())
                .reshape(len(bits), 8 * bits.shape[1])
                .sum(axis=0, dtype=count_dtype)
            )
            return overlap_counts[: len(self.sizes)] / np.sqrt(len(ngrams))

        count_dtype = np.min_scalar_type(self.sizes.max())
        return np.array(list(map(compute_scaled_overlaps, ngram_sets))) / np.sqrt(
            self.sizes
        )

    def kernels_of(self, texts: pa.Array) -> np.ndarray:
        return self.kernels(distinct_grams(text.as_py()) for text in texts)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. `coefficients` has one row per landmark and one column per language."""

    languages: Sequence[str]
    landmarks: Landmarks
    coefficients: np.ndarray


def _sample_training_texts(
    labelled_df: DataFrame, max_texts: int, seed: int
) -> DataFrame:
    """Sample up to `max_texts` distinct texts, round-robin by language. `turn` is the seeded rank in a language."""
    texts_df = labelled_df.select("lang", sanitized_text().alias("text")).filter(
        F.col("lang").isNotNull()
    )
    hashed_df = texts_df.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64(F.lit(seed), "lang", "text")
    )
    keys_df = write_scratch_table(hashed_df.select("lang", "draw").distinct())
    # No language needs more than `max_texts` rows, so downsample to about that before the window sends it to one task.
    uniform = F.pmod("draw", 1 << 40) / (1 << 40)
    downsampled_df = skew_safe_join(
        keys_df, keys_df.groupBy("lang").count(), "lang"
    ).filter(uniform * F.col("count") < max_texts)
    ranked_df = downsampled_df.select(
        "draw",
        F.row_number().over(Window.partitionBy("lang").orderBy("draw")).alias("turn"),
    )
    selected_df = ranked_df.orderBy("turn", "draw").limit(max_texts)
    return write_scratch_table(
        hashed_df.join(F.broadcast(selected_df), "draw").dropDuplicates(["draw"])
    )


def _extract_landmark_ngrams(
    sample_df: DataFrame, count: int, max_ngrams: int
) -> list[np.ndarray]:
    """Return the n-gram hashes of the first `count` texts. Keeping the lowest hashes samples a long text uniformly."""

    @F.arrow_udf("binary")
    def hash_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            [distinct_grams(text.as_py())[:max_ngrams].tobytes() for text in texts]
        )

    landmark_keys_df = (
        sample_df.select("turn", "draw").orderBy("turn", "draw").limit(count)
    )
    rows = (
        sample_df.join(F.broadcast(landmark_keys_df), "draw", "left_semi")
        .select("draw", hash_ngrams("text"))
        .collect()
    )
    return [np.frombuffer(hashes, np.uint64) for _, hashes in sorted(rows)]


def _build_normal_equations(
    sample_df: DataFrame, landmarks: Landmarks, languages: list[str]
) -> list[np.ndarray]:
    """Return K'K and K'Y, where K is the sample-by-landmark kernel matrix and Y holds the one-hot language labels."""
    num_landmarks = len(landmarks.sizes)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for batch in batches:
            kernels = landmarks.kernels_of(batch["text"])
            one_hot_labels = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            sums += kernels.T @ np.hstack([kernels, one_hot_labels])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        sample_df.repartition(_NUM_FIT_TASKS)
        .mapInArrow(sum_partition, "sums binary")
        .collect()
    )
    return np.hsplit(
        sum(np.frombuffer(row.sums) for row in partial_sums).reshape(num_landmarks, -1),
        [num_landmarks],
    )


def fit_language_model(
    labelled_df: DataFrame,
    max_texts: int = 8000,
    landmarks: int = 256,
    ridge: float = 0.05,
    seed: int = 0,
    max_landmark_ngrams: int = 8192,
) -> LanguageModel:
    """Fit a model on the full `text` and the `lang` label of at most `max_texts` rows, balanced across languages.

    Rows with a null label or no letters are ignored, and duplicates count once. If no rows remain, the model always
    predicts 'und'. Use a few dozen `landmarks` per language. Each landmark keeps at most `max_landmark_ngrams`
    n-grams, and the model takes at most 40 bytes per retained n-gram.
    """
    sample_df = _sample_training_texts(labelled_df, max_texts, seed)
    languages = sorted(
        row.lang for row in sample_df.select("lang").distinct().collect()
    )
    if not languages:
        return LanguageModel(
            [UNDETERMINED], Landmarks([distinct_grams("")]), np.zeros((1, 1))
        )
    landmark_index = Landmarks(
        ngram_sets := _extract_landmark_ngrams(
            sample_df, landmarks, max_landmark_ngrams
        )
    )
    gram_matrix, moments = _build_normal_equations(sample_df, landmark_index, languages)
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * landmark_index.kernels(ngram_sets), moments, rcond=1e-10
    )[0]
    return LanguageModel(languages, landmark_index, coefficients)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, predicted from the full text only, and `score`, its share of the sum of positive class scores.

    Null texts and texts without letters get 'und' with score 0, as do all texts if the model had no training data.
    Ties go to the language that sorts first. Memory use grows with the number of distinct n-grams in a text. Rows are
    scored independently, so there is no shuffle. Empty input produces an empty result.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scores = model.landmarks.kernels_of(texts) @ model.coefficients
        positive_scores = np.maximum(scores, 0)
        best_language = pa.array(model.languages).take(scores.argmax(axis=1))
        confidence = positive_scores.max(axis=1) / np.maximum(
            positive_scores.sum(axis=1), np.finfo(float).tiny
        )
        has_letters = pc.match_substring_regex(texts, r"\p{L}")
        fields = [
            pc.if_else(has_letters, best_language, UNDETERMINED),
            pc.if_else(has_letters, confidence, 0.0),
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score"])

    predictions_df = documents.withColumn(_GUESS, predict(sanitized_text()))
    return predictions_df.withColumns(
        {"lang_pred": F.col(_GUESS)["lang"], "score": F.col(_GUESS)["score"]}
    ).drop(_GUESS)
