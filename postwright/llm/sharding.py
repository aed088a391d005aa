"""Size-balanced sharding by minimax contiguous partitioning.

Document groups are laid out contiguously in a seeded order. A binary search finds the smallest capacity at which greedy
packing needs no more than the requested number of shards, and the layout is split at that capacity.

Greedy packing only needs the groups around its cut points, so the full layout stays in Spark. Ranges that have not been
collected are treated as splittable at any offset, which can only lower the capacity. When a cut falls in such a range,
that range is collected and the search is repeated. Once all cuts are on real group boundaries, the capacity is
therefore the true minimum.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.llm.columns import (
    bisect_right_column,
    sanitized_text,
    temp_column_names,
)
from postwright.llm.offsets import with_prefix_sum
from postwright.operators.relational import collect_scalar
from postwright.session import write_scratch_table

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 8

# Three pages are collected around each cut. Every group is at least RECORD_OVERHEAD bytes, which bounds the row count.
_PAGE_BYTES = 1 << 17

_KEY, _DRAW = temp_column_names("key", "draw")


class _GroupLayout:
    """Partial driver-side view of the contiguous group byte ranges (key, start, end)."""

    def __init__(self, total_bytes: int):
        self.total = total_bytes
        # Maps each known boundary offset to the lowest key that belongs after it.
        self.keys_from: dict[int, int] = {}
        self._ends: dict[int, int] = {}
        self._starts: list[int] = []

    def learn(self, groups: DataFrame) -> None:
        for key, start, end in groups.collect():
            self._ends[start] = end
            self.keys_from |= {start: key, end: key + 1}
        self._starts = sorted(self._ends)

    def _around(self, position: int) -> tuple[int, int]:
        """Return the nearest possible cut points at or before, and at or after, `position`."""
        position = min(max(position, 0), self.total)
        num_preceding = bisect_right(self._starts, position - 1)
        if (
            num_preceding
            and position < self._ends[start := self._starts[num_preceding - 1]]
        ):
            return start, self._ends[start]
        return position, position

    def _latest_end(self, start: int, capacity: int) -> int:
        """Return the end of a greedy shard. It takes at least one group, so an oversized group gets its own shard."""
        return max(self._around(start + capacity)[0], self._around(start + 1)[1])

    def _earliest_start(self, end: int, capacity: int) -> int:
        return min(self._around(end - capacity)[1], self._around(end - 1)[0])

    def smallest_capacity(self, num_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            return self.total in accumulate(
                [capacity] * num_shards, self._latest_end, initial=0
            )

        return bisect_left(range(self.total), True, key=is_feasible)

    def cuts(self, num_shards: int) -> list[int]:
        """Return the cut points at the smallest capacity, spreading slack across shards instead of leaving it last."""
        capacity = self.smallest_capacity(num_shards)
        cuts = [0]
        earliest_starts = list(
            accumulate(
                [capacity] * num_shards, self._earliest_start, initial=self.total
            )
        )
        for remaining_shards in range(num_shards - 1, 0, -1):
            start = cuts[-1]
            ideal_cut = start + (self.total - start) // (remaining_shards + 1)
            nearest_cut = min(
                self._around(ideal_cut), key=lambda cut: abs(cut - ideal_cut)
            )
            min_cut = max(earliest_starts[remaining_shards], self._around(start + 1)[1])
            cuts.append(
                min(max(nearest_cut, min_cut), self._latest_end(start, capacity))
            )
        return [cut for cut in cuts if 0 < cut < self.total]


def _is_near_boundary(cuts: list[int]) -> Column:
    """Return whether a group overlaps a page that contains a cut, or an adjacent page."""
    pages = sorted(
        {cut // _PAGE_BYTES + offset for cut in cuts for offset in (-1, 0, 1)}
    )
    first, last = (
        F.expr(f"{col_name} div {_PAGE_BYTES}") for col_name in ("start", "end")
    )
    return first.isin(pages) | (
        (first < last) & F.exists(F.lit(pages), lambda page: page.between(first, last))
    )


def _find_shard_boundary_keys(metadata: DataFrame, num_shards: int) -> list[int]:
    """Return the lowest group key of every shard except the first."""
    sizes = metadata.groupBy(_KEY).agg(F.sum("size").alias("size"))
    offsets = with_prefix_sum(
        sizes, sizes, F.lit(0), F.col(_KEY), F.col("size"), "start"
    )
    groups = write_scratch_table(
        offsets.select(_KEY, "start", (F.col("start") + F.col("size")).alias("end"))
    )
    layout = _GroupLayout(collect_scalar(groups, F.max("end")) or 0)
    # The search needs every oversized group, and a feasible capacity has at most `num_shards` of them.
    layout.learn(groups.orderBy(F.col("start") - F.col("end"), _KEY).limit(num_shards))
    while True:
        cuts = layout.cuts(num_shards)
        if not (
            unverified_cuts := [cut for cut in cuts if cut not in layout.keys_from]
        ):
            return [layout.keys_from[cut] for cut in cuts]
        layout.learn(groups.filter(_is_near_boundary(unverified_cuts)))


def assign_shards(
    documents: DataFrame, num_shards: int, group: Column | str = "text", seed: int = 0
) -> DataFrame:
    """Add each record's `size`, `text_crc32`, zero-based `shard`, and consecutive zero-based `slot` within the shard.

    Documents with the same `group` value share a shard, and nulls form one group. The split minimizes the largest shard
    for the seeded group order. Slots follow a pseudorandom order within each shard, so even a single huge group is
    numbered by many tasks.

    A null text counts as zero bytes. Duplicate rows each get their own slot. If there are too few groups, the last
    shards are empty. Empty input returns an empty result. Texts are shuffled once, and only if the caller selects them.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed = documents.withColumn(_KEY, F.xxhash64(F.lit(seed), group)).withColumns(
        {
            _DRAW: F.xxhash64(_KEY, "doc_id"),
            "size": F.octet_length(sanitized_text()).cast("bigint") + RECORD_OVERHEAD,
            "text_crc32": F.crc32(sanitized_text()),
        }
    )
    metadata = write_scratch_table(keyed.select(_KEY, _DRAW, "size"))
    boundary_keys = _find_shard_boundary_keys(metadata, num_shards)
    shard = bisect_right_column(
        F.lit(boundary_keys).cast("array<bigint>"), len(boundary_keys), F.col(_KEY)
    )
    keyed, metadata = (df.withColumn("shard", shard) for df in (keyed, metadata))
    return with_prefix_sum(
        keyed, metadata, F.col("shard"), F.col(_DRAW), F.lit(1), "slot"
    ).drop(_KEY, _DRAW)


def write_shards(
    sharded: DataFrame, folder: str, slots_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` to new `shard=N/part=M` partitions, each with one file sorted by slot.

    Rows are written unchanged, including nulls and the full text. Empty input produces a directory with no shards.
    """
    parts = sharded.withColumn(
        "part", F.expr(f"slot div {slots_per_file:d}")
    ).repartition("shard", "part")
    parts.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(folder)
