"""Exact top-k inner-product search by distributed histogram selection.

Candidates stay in their partitions, and queries are broadcast in blocks of bounded size. There are far too many scores
to materialize, so each pass recomputes them and keeps only histograms. Summed over all tasks, a query's histogram
identifies the bin containing its k-th best score, and the next pass refines only that bin. Once the bin is a single
value, a final pass keeps the scores above it and fills the remaining ranks with ties in ascending id order.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwright.llm.batches import coalesce_batches
from postwright.operators.ordering import number_rows
from postwright.session import ObservedMetrics, new_scratch_path, write_scratch_table

_BIN_BITS = 8
_NUM_BINS = 1 << _BIN_BITS

# Maximum number of vector components per query block, which bounds driver memory and broadcast size.
_BLOCK_COMPONENTS = 1 << 22
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 128, 8192

_RESULT_DDL = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantize(vector: Column | str, scale: int) -> Column:
    """Compute floor(scale * x) per component in double precision. Non-finite values become null; overflow raises."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        overflow_error = F.raise_error(
            F.format_string(
                "The component %s does not fit 64 bits once it is scaled", component
            )
        )
        fits_int64 = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return F.when(fits_int64, F.floor(scaled)).when(
            F.abs(scaled) < float("inf"), overflow_error
        )

    return F.transform(vector, quantize_component)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop rows with a null id, vector or component, and add the L2 `norm`."""
    vector = F.col("vector").cast("array<bigint>")
    norm = F.sqrt(
        F.aggregate(
            vector, F.lit(0.0), lambda acc, component: acc + F.pow(component, 2)
        )
    )
    return df.select(
        F.col("vec_id").cast("bigint"), vector.alias("vector"), norm.alias("norm")
    ).dropna()


@dataclass(frozen=True)
class _Vectors:
    """Vectors sorted by `ids`, stored as the rows of `matrix` and zero-padded to the longest vector."""

    ids: np.ndarray
    norms: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Vectors":
        table = table.sort_by("vec_id")
        vectors = table["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(lengths), lengths.max()), np.int64)
        matrix[np.arange(lengths.max()) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return cls(table["vec_id"].to_numpy(), table["norm"].to_numpy(), matrix)


def _compute_inner_products(
    queries: _Vectors, query_slice: slice, candidates: _Vectors, valid_mask: np.ndarray
) -> np.ndarray:
    """Compute exact scores for a query slice with the fastest dtype the norms allow. Raise if a valid one overflows."""
    dim = min(queries.matrix.shape[1], candidates.matrix.shape[1])
    left = queries.matrix[query_slice, :dim]
    right = candidates.matrix[:, :dim]
    if queries.norms[query_slice].max() * candidates.norms.max() < 2**52:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    scores = left @ right.T
    for query_idx, candidate_idx in np.argwhere(
        valid_mask & (np.outer(queries.norms[query_slice], candidates.norms) > 2**62)
    ):
        if left[query_idx].astype(object) @ right[candidate_idx].astype(object) != int(
            scores[query_idx, candidate_idx]
        ):
            id_pair = queries.ids[query_slice][query_idx], candidates.ids[candidate_idx]
            raise OverflowError(
                "The score of the vectors {} and {} does not fit 64 bits".format(
                    *id_pair
                )
            )
    return scores


def _iter_score_blocks(
    queries: _Vectors, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield (query slice, sorted candidate ids, scores, mask excluding self-matches) for each block."""
    for batch in coalesce_batches(batches, megabytes=16, rows=_CANDIDATES_AT_ONCE):
        candidates = _Vectors.of(pa.table(batch))
        for start in range(0, len(queries.ids), _QUERIES_AT_ONCE):
            query_slice = slice(start, start + _QUERIES_AT_ONCE)
            valid_mask = queries.ids[query_slice, None] != candidates.ids
            yield query_slice, candidates.ids, _compute_inner_products(
                queries, query_slice, candidates, valid_mask
            ), valid_mask


@dataclass(frozen=True)
class _SearchState:
    """Per-query k-th score range: lower bound `low`, bin width 2 ** `shift`, and `wanted` results still needed."""

    low: np.ndarray
    wanted: np.ndarray
    shift: int = 0

    def bins_of(self, query_slice: slice, scores: np.ndarray) -> np.ndarray:
        """Return bin indices. Offsets are unsigned, so they span all 64 bits and scores below the range wrap past it."""
        return (scores - self.low[query_slice, None]).view(np.uint64) >> np.uint64(
            self.shift
        )

    def may_decide(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of non-empty bins with fewer than `wanted` scores above them, and the count above each bin."""
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        return (counts > 0) & (counts_above < self.wanted[:, None]), counts_above


def _narrow_search_range(
    candidates: DataFrame, queries: Broadcast, state: _SearchState
) -> _SearchState:
    """Narrow each query's range to the bin of its k-th score, or of its lowest score if it has fewer than k."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial histograms, pruning bins below the one where this task alone already has enough scores."""
        totals = np.zeros((len(state.low), _NUM_BINS + 1), np.int64)
        for query_slice, _, scores, valid_mask in _iter_score_blocks(
            queries.value, batches
        ):
            bins = np.where(
                valid_mask,
                np.minimum(state.bins_of(query_slice, scores), _NUM_BINS),
                _NUM_BINS,
            ).view(np.int64)
            bins += np.arange(len(bins))[:, None] * (_NUM_BINS + 1)
            totals[query_slice] += np.bincount(
                bins.ravel(), minlength=totals[query_slice].size
            ).reshape(len(bins), -1)
        query_idx, bin_idx = np.nonzero(state.may_decide(totals[:, :-1])[0])
        yield pa.record_batch(
            {"query": query_idx, "bin": bin_idx, "count": totals[query_idx, bin_idx]}
        )

    partial_counts = candidates.mapInArrow(
        compute_histograms, "query bigint, bin bigint, count bigint"
    )
    query_idx, bin_idx, count = (
        column.to_numpy()
        for column in partial_counts.groupBy("query", "bin").sum("count").toArrow()
    )
    totals = np.zeros((len(state.low), _NUM_BINS), np.int64)
    totals[query_idx, bin_idx] = count
    eligible_mask, counts_above = state.may_decide(totals)
    selected_bins = eligible_mask.argmax(axis=1)
    return _SearchState(
        state.low + (selected_bins << state.shift),
        state.wanted - counts_above[np.arange(len(selected_bins)), selected_bins],
    )


def _select_top_candidates(
    candidates: DataFrame, queries: Broadcast, state: _SearchState, k: int
) -> DataFrame:
    """Select the scores above each query's k-th value, plus the first ties. A task emits at most k rows per query."""

    def filter_by_threshold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for query_slice, ids, scores, valid_mask in _iter_score_blocks(
            queries.value, batches
        ):
            is_above, is_tied = (
                valid_mask & compare(scores, state.low[query_slice, None])
                for compare in (np.greater, np.equal)
            )
            query_idx, candidate_idx = np.nonzero(
                is_above
                | (
                    is_tied
                    & (is_tied.cumsum(axis=1) <= state.wanted[query_slice, None])
                )
            )
            columns = [
                query_idx + query_slice.start,
                queries.value.ids[query_slice][query_idx],
                ids[candidate_idx],
                scores[query_idx, candidate_idx],
            ]
            yield pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])

    matches = candidates.mapInArrow(
        filter_by_threshold,
        "query bigint, query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 16_384
) -> DataFrame:
    """Return up to k highest inner products per query, as `query_id`, one-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; see `quantize`. A query never matches its own id, and ties go
    to the smaller id. Candidates are never shuffled, and at most `block_rows` queries are broadcast at a time.

    Scores that fit in 64 bits are exact, and any other raises an error. Rows with a null id, vector or component are
    skipped. Shorter vectors are zero-padded, and very long vectors reduce the block size. Duplicate rows are treated as
    separate queries and candidates. If either input is empty, so is the result. Other columns are
    ignored.
    """
    if min(k, block_rows) < 1:
        raise ValueError("k and the block size must be positive")
    spark = queries.sparkSession
    metric_exprs = dict(
        rows=F.count("*"), norm=F.max("norm"), width=F.max(F.size("vector"))
    )
    query_stats = ObservedMetrics(**metric_exprs)
    candidate_stats = ObservedMetrics(**metric_exprs)
    queries = write_scratch_table(_filter_valid_vectors(queries), query_stats)
    candidates = write_scratch_table(_filter_valid_vectors(candidates), candidate_stats)
    if not (query_stats["rows"] and candidate_stats["rows"]):
        return spark.createDataFrame([], _RESULT_DDL)

    # Each task emits a few counts per query, so cap the task count by cluster size rather than table size.
    candidates = candidates.coalesce(4 * spark.sparkContext.defaultParallelism)
    block_rows = max(
        min(block_rows, _BLOCK_COMPONENTS // (query_stats["width"] or 1)), 1
    )
    queries = write_scratch_table(
        number_rows(
            queries, ["vec_id", "vector"], "row", start=0, at_most=query_stats["rows"]
        )
    )
    # By the Cauchy-Schwarz inequality, all scores lie in a range of width 2 ** score_bits around zero.
    score_bits = min(
        (int(1.001 * query_stats["norm"] * candidate_stats["norm"]) + 1).bit_length()
        + 1,
        64,
    )

    output_path = new_scratch_path(spark, "top-k")
    for start in range(0, query_stats["rows"], block_rows):
        block = _Vectors.of(
            queries.filter(
                F.col("row").between(start, start + block_rows - 1)
            ).toArrow()
        )
        broadcast_block = spark.sparkContext.broadcast(block)
        state = _SearchState(
            np.full(len(block.ids), -(1 << score_bits - 1)), np.full(len(block.ids), k)
        )
        for shift in reversed(range(0, score_bits, _BIN_BITS)):
            state = _narrow_search_range(
                candidates, broadcast_block, replace(state, shift=shift)
            )
        _select_top_candidates(candidates, broadcast_block, state, k).write.mode(
            "append"
        ).parquet(output_path)
        broadcast_block.destroy()
    return spark.read.schema(_RESULT_DDL).parquet(output_path)
