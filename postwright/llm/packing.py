"""Pack examples into training sequences using vector bin packing.

A sequence has three limits: tokens, segments, and loss tokens (those that count towards the loss). Sequences are filled
one at a time with the dot-product heuristic (Panigrahy et al., Heuristics for Vector Bin Packing, 2011): of the pieces
that still fit, take the one whose demand has the largest dot product with the remaining capacity, both normalized by
the limits. Pieces are hash-partitioned into fixed-size pools, and each pool is packed independently. If whole pieces
would leave a pool with too much padding, its shortest sequences are split to fill the others. If another limit prevents
sequences from filling up, they are repacked to power-of-two lengths, which need no padding.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from itertools import accumulate, batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postwright.llm.batches import (
    coalesce_batches,
    releasing,
    iter_text_slices,
    small_batches,
)
from postwright.llm.columns import sanitized_text, temp_column_names
from postwright.llm.tokens import TOKEN_ID_DTYPE, Encoder
from postwright.operators.ordering import running_totals
from postwright.operators.relational import skew_safe_join, repartition_for_parallelism
from postwright.session import ObservedMetrics, write_scratch_table

_PIECE_SORT_COLUMNS = ("doc_id", "start", "length", "loss_tokens")
_PIECE_NUMERIC_COLUMNS = (*_PIECE_SORT_COLUMNS, "doc_tokens")

# Larger batches contain a higher share of repeated words, which makes encoding cheaper.
_MEGABYTES_PER_BATCH = 40
_PIECES_PER_BATCH = 1000
_POOL_MEGABYTES = 64

_POOL, _SKIPPED, _LENGTH, _LOSS_TOKENS = temp_column_names(
    "pool", "skipped", "length", "loss_tokens"
)


@dataclass(frozen=True)
class SequenceLimits:
    """The maximum number of tokens, segments and loss tokens in one sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be positive")


class Segment(NamedTuple):
    """A slice of a pool's `piece`: `length` tokens from offset `skipped`, with loss on the last `loss_tokens`."""

    piece: int
    skipped: int
    length: int
    loss_tokens: int

    def cut(self, length: int) -> tuple["Segment", "Segment"]:
        tail_loss_tokens = min(self.loss_tokens, self.length - length)
        head = self._replace(
            length=length, loss_tokens=self.loss_tokens - tail_loss_tokens
        )
        return head, Segment(
            self.piece, self.skipped + length, self.length - length, tail_loss_tokens
        )


def _split_into_pieces(
    num_tokens: int, prompt_tokens: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, loss tokens) for the longest pieces that each fit in an empty sequence."""
    start = 0
    while start < num_tokens:
        loss_start = max(start, prompt_tokens)
        end = min(num_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, end - start, max(end - loss_start, 0)
        start = end


def tokenize_pieces(
    examples: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: Column | str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Tokenize examples into one row per piece: doc_id, `start`, `length`, `loss_tokens`, `doc_tokens` and 32-bit `ids`.

    An example consists of its `prompt`, which is masked from the loss, then its text, then `eos_id`. It is split only
    if it exceeds a limit, and the last `loss_tokens` tokens of a piece count towards the loss. Nulls are treated as
    empty strings, so an all-null example is just the EOS token. A long text is encoded whole by one task. Duplicate
    rows each produce their own pieces, and empty input produces none. Other columns are dropped, except for the integer
    columns named in `carry`. Executors do not need access to the tokenizer file.
    """
    numeric_cols = (*carry, *_PIECE_NUMERIC_COLUMNS)
    schema = pa.schema(
        [*((name, pa.int64()) for name in numeric_cols), ("ids", pa.binary())]
    )
    compressed_tokenizer = zlib.compress(Path(tokenizer_file).read_bytes())
    eos_bytes = np.array(eos_id, TOKEN_ID_DTYPE).tobytes()

    def iter_pieces(batch: pa.RecordBatch, encoder: Encoder) -> Iterator[tuple]:
        prompts, completions = (
            encoder.encode(batch[name]) for name in ("prompt", "text")
        )
        for *passthrough, prompt_bytes, completion_bytes in zip(
            *batch.select([*carry, "doc_id"]).to_pydict().values(), prompts, completions
        ):
            ids = np.frombuffer(
                prompt_bytes + completion_bytes + eos_bytes, TOKEN_ID_DTYPE
            )
            for start, length, loss_tokens in _split_into_pieces(
                len(ids), len(prompt_bytes) // TOKEN_ID_DTYPE.itemsize, limits
            ):
                yield *passthrough, start, length, loss_tokens, len(ids), ids[
                    start : start + length
                ].tobytes()

    @releasing
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in coalesce_batches(batches, _MEGABYTES_PER_BATCH):
            encoder = encoder or Encoder(zlib.decompress(compressed_tokenizer).decode())
            for row_slice in iter_text_slices(batch["text"], _MEGABYTES_PER_BATCH):
                for pieces in batched(
                    iter_pieces(batch[row_slice], encoder), _PIECES_PER_BATCH
                ):
                    yield pa.record_batch(list(zip(*pieces)), schema)

    prompt_col = (
        F.lit("")
        if prompt is None
        else F.make_valid_utf8(F.coalesce(prompt, F.lit("")))
    )
    passthrough_cols = (F.col(name).cast("bigint") for name in (*carry, "doc_id"))
    texts = examples.select(
        *passthrough_cols, prompt_col.alias("prompt"), sanitized_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize,
        ", ".join([*(f"{name} bigint" for name in numeric_cols), "ids binary"]),
    )


def pack_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Yield each bin as item indices in placement order. `demands` has a row per resource and a column per item."""
    if (demands > capacity[:, None]).any():
        raise ValueError(
            "A piece exceeds the limits of a sequence; cut and pack with the same limits"
        )
    weighted_demands = demands / capacity[:, None] ** 2
    is_unplaced = np.ones(demands.shape[1], bool)
    while len(candidates := np.flatnonzero(is_unplaced)):
        remaining, bin_items = capacity, []
        while len(candidates):
            best = candidates[
                np.argmax(remaining @ weighted_demands.take(candidates, axis=1))
            ]
            bin_items.append(best)
            remaining, is_unplaced[best] = remaining - demands[:, best], False
            candidates = candidates[
                (demands.take(candidates, axis=1) <= remaining[:, None]).all(axis=0)
                & (candidates != best)
            ]
        yield bin_items


def _count_tokens(sequence: list[Segment]) -> int:
    return sum(segment.length for segment in sequence)


def _fill_sequence(
    sequence: list[Segment], pending: list[Segment], limits: SequenceLimits
) -> list[Segment]:
    """Return a copy of the sequence filled up to its limits from the end of `pending`, which is modified in place."""
    filled = list(sequence)
    while pending and len(filled) < limits.segments:
        loss_budget = limits.loss_tokens - sum(
            segment.loss_tokens for segment in filled
        )
        token_budget = min(
            limits.tokens - _count_tokens(filled),
            pending[-1].length - pending[-1].loss_tokens + loss_budget,
        )
        if token_budget < pending[-1].length:
            if token_budget:
                head, pending[-1] = pending[-1].cut(token_budget)
                filled.append(head)
            break
        filled.append(pending.pop())
    return filled


def reduce_padding(
    sequences: list[list[Segment]], limits: SequenceLimits, max_padding: float
) -> list[list[Segment]]:
    """Redistribute as few of the shortest sequences as needed to bring the padding ratio down to `max_padding`.

    The other limits may prevent reaching the target. Nothing is split unless that reduces the number of sequences.
    """
    total_tokens = sum(map(_count_tokens, sequences))
    max_sequences = max(
        -(-total_tokens // limits.tokens),
        int(total_tokens / (limits.tokens * (1 - max_padding))),
    )
    if (surplus := len(sequences) - max_sequences) <= 0:
        return sequences
    shortest_first = sorted(sequences, key=_count_tokens)
    pending = [segment for sequence in shortest_first[:surplus] for segment in sequence]
    repacked = [
        _fill_sequence(sequence, pending, limits)
        for sequence in shortest_first[surplus:]
    ]
    while pending:
        repacked.append(_fill_sequence([], pending, limits))
    return min(sequences, repacked, key=len)


def _count_padding(sequence: list[Segment], limits: SequenceLimits) -> int:
    return (
        0
        if (num_tokens := _count_tokens(sequence)).bit_count() == 1
        else limits.tokens - num_tokens
    )


def repack_to_powers_of_two(
    sequences: list[list[Segment]], limits: SequenceLimits, max_padding: float
) -> list[list[Segment]]:
    """Repack padded sequences to power-of-two lengths if the segment or loss token limit causes excess padding."""

    def is_at_segment_or_loss_limit(sequence: list[Segment]) -> bool:
        return (
            len(sequence) == limits.segments
            or sum(segment.loss_tokens for segment in sequence) == limits.loss_tokens
        )

    padded = [sequence for sequence in sequences if _count_padding(sequence, limits)]
    padding = sum(_count_padding(sequence, limits) for sequence in padded)
    if padding <= max_padding * (
        padding + sum(map(_count_tokens, sequences))
    ) or not any(map(is_at_segment_or_loss_limit, padded)):
        return sequences
    unpadded = [
        sequence for sequence in sequences if not _count_padding(sequence, limits)
    ]
    pending = [segment for sequence in padded for segment in sequence]
    while pending:
        max_length = max(
            _count_tokens(_fill_sequence([], pending[-limits.segments :], limits)), 1
        )
        length = (
            max_length
            if max_length == limits.tokens
            else 1 << max_length.bit_length() - 1
        )
        unpadded.append(_fill_sequence([], pending, replace(limits, tokens=length)))
    return unpadded


def _assign_pools(
    pieces: DataFrame, apart: Sequence[str], pool_size: int
) -> tuple[DataFrame, int]:
    """Return the pieces with a pool id, and the number of pools. Each `apart` group gets its own range of pool ids."""
    piece_hash = F.xxhash64(*_PIECE_SORT_COLUMNS)
    if not apart:
        num_pools = pieces.count() // pool_size + 1
        return pieces.withColumn(_POOL, F.pmod(piece_hash, num_pools)), num_pools
    groups = pieces.groupBy(*apart).agg(
        F.expr(f"count(*) div {pool_size} + 1").alias("pools")
    )
    metrics = ObservedMetrics(pools=F.max("beyond"))
    ranges = write_scratch_table(
        running_totals(groups, apart, {"beyond": F.col("pools")}), metrics
    )
    pooled = skew_safe_join(pieces, ranges, apart).withColumn(
        _POOL, F.col("beyond") - 1 - F.pmod(piece_hash, F.col("pools"))
    )
    return pooled.drop("pools", "beyond"), metrics["pools"]


def _slice_token_ids(token_offset: Column) -> Column:
    """Return `length` token ids from the row's `ids`, starting at `token_offset`."""
    byte_offset, num_bytes = (
        tokens.cast("int") * TOKEN_ID_DTYPE.itemsize
        for tokens in (token_offset, F.col("length"))
    )
    return F.substring("ids", byte_offset + 1, num_bytes)


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 2048,
    max_padding: float | None = 0.02,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Add each piece's `sequence_id` and its `offset` in that sequence, contiguous from 0. Sequence ids may have gaps.

    Requires the columns doc_id, start, length and loss_tokens. Pieces are not split if `max_padding` is None or their
    pool's padding ratio is within it. Otherwise some are split into several rows, with these columns and any `ids`
    adjusted to match. Larger pools need fewer splits but take longer. Pieces that differ in a column named in `apart`,
    such as a shard or an epoch, never share a sequence.

    Ties are broken by the smaller id and start, so the result is deterministic. Null counts are treated as 0, duplicate
    rows are each packed, and empty input gives an empty result.
    """
    if not 0 <= (max_padding or 0) < 1:
        raise ValueError("The share of padding must be at least 0 and below 1")
    # Spark cannot pass a column to Python if its name needs quoting, so passthrough columns get temporary safe names.
    input_df = pieces.drop("sequence_id", "offset")
    added_cols = (_SKIPPED, _LENGTH, _LOSS_TOKENS, "sequence_id", "offset")
    safe_names = (
        name if name in _PIECE_NUMERIC_COLUMNS else f"{_POOL}_{i}"
        for i, name in enumerate(input_df.columns)
    )
    staged = write_scratch_table(input_df.toDF(*safe_names))
    pooled, num_pools = _assign_pools(
        staged,
        [staged.columns[input_df.columns.index(name)] for name in apart],
        pool_size,
    )
    capacity = np.array(astuple(limits))
    sort_keys = [(name, "ascending") for name in _PIECE_SORT_COLUMNS]

    def pack_batch(batch: pa.RecordBatch) -> list[list[Segment]]:
        lengths, loss_counts = (
            batch[name].fill_null(0).to_pylist() for name in ("length", "loss_tokens")
        )
        bins = pack_by_dot_product(
            np.array([lengths, np.ones_like(lengths), loss_counts]), capacity
        )
        unsplit = [
            [
                Segment(piece, 0, lengths[piece], loss_counts[piece])
                for piece in bin_items
            ]
            for bin_items in bins
        ]
        return (
            unsplit
            if max_padding is None
            else repack_to_powers_of_two(
                reduce_padding(unsplit, limits, max_padding), limits, max_padding
            )
        )

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pack one pool. A pool skewed by many duplicate rows is packed in several batches, one at a time."""
        sequence_id = key[0].as_py()
        for unsorted_batch in coalesce_batches(batches, _POOL_MEGABYTES):
            batch = unsorted_batch.drop_columns(_POOL).sort_by(sort_keys)
            placements = []
            for sequence in pack_batch(batch):
                offsets = accumulate(
                    (segment.length for segment in sequence), initial=0
                )
                placements += [
                    (*segment, sequence_id, offset)
                    for segment, offset in zip(sequence, offsets)
                ]
                sequence_id += num_pools
            row_indices, *columns = np.array(placements, np.int64).T
            yield pa.record_batch(
                [*batch.take(row_indices).columns, *columns],
                [*batch.schema.names, *added_cols],
            )

    schema = StructType(
        [*staged.schema, *(StructField(name, LongType()) for name in added_cols)]
    )
    packed = (
        repartition_for_parallelism(pooled, _POOL)
        .groupBy(_POOL)
        .applyInArrow(pack_pool, schema)
        .toDF(*input_df.columns, *added_cols)
    )
    segment_cols = {
        "start": F.col("start") + F.col(_SKIPPED),
        "length": F.col(_LENGTH),
        "loss_tokens": F.col(_LOSS_TOKENS),
    }
    sliced_ids = (
        {"ids": _slice_token_ids(F.col(_SKIPPED))} if "ids" in input_df.columns else {}
    )
    return (
        packed.withColumns(segment_cols)
        .withColumns(sliced_ids)
        .drop(_SKIPPED, _LENGTH, _LOSS_TOKENS)
    )


def plan_sequences(
    examples: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: Column | str | None = None,
    in_epochs: bool = False,
) -> DataFrame:
    """Run `tokenize_pieces` and `pack_pieces`, returning the checksum `ids_crc32` in place of the token ids.

    Token ids are neither stored nor shuffled for packing. Only examples that packing splits are tokenized again.
    Set `in_epochs` for a data mix that repeats each example a few times: the repeats are then numbered by epoch, and
    each epoch is packed separately.
    """

    def tokenize_with_checksums(df: DataFrame) -> DataFrame:
        pieces = tokenize_pieces(df, tokenizer_file, eos_id, limits, prompt).withColumn(
            "ids_crc32", F.crc32("ids")
        )
        return pieces.withColumn(
            "origin", F.struct("doc_id", "start", "length", "ids_crc32")
        )

    with small_batches(examples.sparkSession):
        epoch_cols = (
            {
                "epoch": F.row_number().over(
                    Window.partitionBy("origin").orderBy("origin")
                )
            }
            if in_epochs
            else {}
        )
        pieces = tokenize_with_checksums(examples).drop("ids").withColumns(epoch_cols)
        plan = write_scratch_table(
            pack_pieces(pieces, limits, apart=list(epoch_cols)).drop(*epoch_cols)
        )
    is_unsplit = F.col("length") == F.col("origin.length")
    unsplit_pieces = plan.filter(is_unsplit).drop("origin")
    split_pieces = plan.filter(~is_unsplit)
    if split_pieces.isEmpty():
        return unsplit_pieces
    split_examples = skew_safe_join(
        examples,
        write_scratch_table(split_pieces.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    token_ids = (
        tokenize_with_checksums(split_examples)
        .select("origin", "ids")
        .dropDuplicates(["origin"])
    )
    checksum = F.crc32(_slice_token_ids(F.col("start") - F.col("origin.start")))
    return unsplit_pieces.unionByName(
        skew_safe_join(split_pieces, token_ids, "origin")
        .withColumn("ids_crc32", checksum)
        .drop("origin", "ids")
    )


def assemble_sequences(
    packed: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pad_id: int = 0,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and its `segments` in order.

    The ids are padded to the token limit unless their count is a power of two. The `apart` columns used for packing
    come first. If any piece has null ids, so does its sequence. Empty input gives an empty result.
    """
    segment = F.struct("offset", "length", "loss_tokens", "doc_id", "start").alias(
        "segment"
    )
    sequences = packed.groupBy(*apart, "sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(segment, "ids"))).alias("parts"),
        F.sum("length").alias("tokens"),
    )
    num_tokens = F.col("tokens")
    padded_length = (
        F.when(F.bit_count(num_tokens) == 1, num_tokens)
        .otherwise(limits.tokens)
        .cast("int")
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    segments = F.col("parts.segment").alias("segments")
    return sequences.select(
        *apart, "sequence_id", "tokens", padded_ids.alias("ids"), segments
    )
