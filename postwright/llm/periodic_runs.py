"""Detect periodic runs (tandem repeats) in text with an online sparse diagonal DP.

When a text is compared with itself, a word that also occurs q words earlier is a match on diagonal q. A run of period q
is a contiguous span of matches on that diagonal. Words are processed in order. Each word's earlier occurrences extend
the active diagonals at their lags, all other diagonals end, and any that ends long enough is emitted immediately.

Tracking every earlier occurrence would be quadratic for a frequent word, so those that cannot be part of a run are
pruned. Define the width of a lag as the lag rounded up to a power of two. The diagonal of a run is longer than its
width, so it only needs tracking once it has matched that many words. From then on the last `width` words contain a full
period, and a smallest period cannot recur inside two copies of itself, so their previous occurrence is exactly one lag
earlier. This leaves each word at most one occurrence per width, misses no runs, and never tracks a multiple of a period.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.llm.batches import releasing, iter_text_slices, split_words
from postwright.llm.columns import replace_spans, sanitized_text, temp_column_names

_RUN_FIELDS = ("start", "length", "period", "repeats_from", "repeats_to")
_RUNS_ARROW_TYPE = pa.list_(pa.struct([(name, pa.int32()) for name in _RUN_FIELDS]))
_RUNS_DDL = f"array<struct<{', '.join(f'{name} int' for name in _RUN_FIELDS)}>>"

_OCCURRENCES_PER_BATCH = 1 << 16

(_FOUND,) = temp_column_names("found")


class Run(NamedTuple):
    """A span of `length` words from word index `start`, in which words `period` positions apart are equal."""

    start: int
    length: int
    period: int


def _next_power_of_two(lag: int) -> int:
    return 1 << (lag - 1).bit_length()


def find_earlier_occurrences(word_ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield (position, lag), ordered by position, for the earlier occurrences that can be part of a run.

    Equal words must have equal ids. Uses prefix doubling: a context of twice the width is identified by the ranks of
    its two halves. Contexts that occur only once are dropped, so in ordinary prose almost nothing is left after two or
    three doublings.
    """
    positions = np.arange(len(word_ids))
    contexts = word_ids
    width = 1
    chunks = [np.empty((0, 2), np.int64)]
    while len(positions):
        order = np.argsort(contexts, kind="stable")
        positions = positions[order]
        is_repeat = np.diff(contexts[order], prepend=-1) == 0
        lags = np.diff(positions, prepend=0)
        is_candidate = is_repeat & (lags > width // 2) & (lags <= width)
        chunks.append(np.column_stack([positions[is_candidate], lags[is_candidate]]))

        is_recurring = is_repeat | np.roll(is_repeat, -1)
        ranks = np.zeros(len(word_ids), np.int64)
        ranks[positions[is_recurring]] = np.cumsum(~is_repeat)[is_recurring]
        positions = np.flatnonzero((ranks[width:] > 0) & (ranks[:-width] > 0)) + width
        contexts = ranks[positions - width] * (len(word_ids) + 1) + ranks[positions]
        width = 2 * width

    occurrences = np.concatenate(chunks)
    occurrences = occurrences[np.argsort(occurrences[:, 0], kind="stable")]
    for batch_start in range(0, len(occurrences), _OCCURRENCES_PER_BATCH):
        yield from zip(
            *occurrences[batch_start : batch_start + _OCCURRENCES_PER_BATCH].T.tolist()
        )


def scan_diagonals(
    occurrences: Iterable[tuple[int, int]], min_words: int, min_repeats: int
) -> Iterator[Run]:
    """Yield each run as soon as its diagonal ends. Only the match lengths of active diagonals are kept in memory."""
    match_lengths: dict[int, int] = {}
    end = 0
    for position, group in chain(groupby(occurrences, itemgetter(0)), [(-1, ())]):
        extendable = match_lengths if position == end else {}
        extended = {
            lag: (
                extendable.pop(lag) + 1
                if lag in extendable
                else _next_power_of_two(lag)
            )
            for _, lag in group
        }
        for lag, match_length in match_lengths.items():
            if (length := match_length + lag) >= max(min_words, min_repeats * lag):
                yield Run(end - length, length, lag)
        match_lengths, end = extended, position + 1


def _word_end_offsets(text: str) -> np.ndarray:
    """Return the exclusive end offset of each word, in code points."""
    code_points = np.frombuffer(f"{text} ".encode("utf-32-le"), np.uint32)
    is_space = (code_points == ord(" ")) | (
        (code_points >= ord("\t")) & (code_points <= ord("\r"))
    )
    return np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1


def _find_runs_in_batch(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    """Return the runs of each text. Texts are scanned as one concatenated array, with disjoint word ids per text."""
    words, text_offsets = split_words(texts)
    word_ids = (
        np.repeat(np.arange(len(texts)) * len(words.dictionary), np.diff(text_offsets))
        + words.indices.to_numpy()
    )
    all_runs = sorted(
        scan_diagonals(find_earlier_occurrences(word_ids), min_words, min_repeats)
    )
    runs_by_text: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row, runs in groupby(
        all_runs, lambda run: text_offsets.searchsorted(run.start, "right") - 1
    ):
        word_ends = _word_end_offsets(texts[row].as_py())
        for position, length, period in runs:
            start = position - text_offsets[row]
            runs_by_text[row].append(
                (
                    start,
                    length,
                    period,
                    word_ends[start + period - 1],
                    word_ends[start + length - 1],
                )
            )
    return pa.array(runs_by_text, _RUNS_ARROW_TYPE)


def find_periodic_runs(
    documents: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add each text's `runs`, sorted by start then period, and `collapsed_text`, with each run reduced to one period.

    A run is a maximal span of at least `min_words` words that contains its smallest period at least `min_repeats`
    times. Periods can be any length, and runs may overlap or be nested. A run has `start`, `length` and `period` in
    words, and its repeats span `repeats_from` to `repeats_to` in code points. Collapsing removes the words in any
    run's repeats along with the whitespace before them, and changes nothing else.

    Words are compared exactly. Null and empty texts have no runs and are left unchanged. A text of n words takes O(n)
    memory and about O(n log n) time, regardless of its content. Rows, including duplicates, are processed
    independently, so there is no shuffle. Empty input gives an empty result.
    """
    if min_repeats < 3:
        raise ValueError("A run must hold its period at least three times")

    @F.arrow_udf(_RUNS_DDL)
    @releasing
    def detect_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _find_runs_in_batch(texts[row_slice], min_words, min_repeats)
                    for row_slice in iter_text_slices(texts, 1)
                ]
            )

    repeat_spans = F.transform(
        _FOUND,
        lambda run: F.struct(
            run.repeats_from.alias("start"), run.repeats_to.alias("end")
        ),
    )
    collapsed = replace_spans(
        F.col("text"), F.sort_array(repeat_spans), lambda _: F.lit("")
    )
    with_runs = documents.withColumn(_FOUND, detect_runs(sanitized_text()))
    return with_runs.withColumns(
        {"runs": F.col(_FOUND), "collapsed_text": collapsed}
    ).drop(_FOUND)
