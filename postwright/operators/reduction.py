"""Semi-join reduction: prefilter a large table to a batch's keys before the shuffle or during the scan.

Both methods allow false positives but no false negatives, so they must be followed by an exact join.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.session import ObservedMetrics, write_scratch_table

# Maximum number of keys to push down as an IN list. With more, few row groups could be skipped anyway.
MAX_LISTED_KEYS = 5000

# The Bloom filter is a table of 64-bit words, where each key sets a few bits of one word. At two keys per word, the
# false positive rate is about 0.1%. Its data is capped at 32 MB, and above MAX_FILTERED_KEYS it is not selective enough.
_BITS_PER_KEY, _KEYS_PER_WORD = 6, 2
_MAX_BLOOM_WORDS = 1 << 21
MAX_FILTERED_KEYS = 12 * _MAX_BLOOM_WORDS


@dataclass(frozen=True)
class StagedBatch:
    """A materialized batch of `size` rows, with a SQL predicate (`condition`) that matches all of its ids.

    The file sizes let Spark decide whether to broadcast the batch.
    """

    rows: DataFrame
    size: int
    condition: str

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Filter `df` to rows whose `key` may be in the batch, using Parquet predicate pushdown.

        A small batch uses an IN list, which skips row groups whose Bloom filter or dictionary has none of its ids.
        A large batch uses an id range, which skips row groups by their min/max statistics.
        """
        return df.filter(f"`{key}` {self.condition}")


def stage_batch(rows: DataFrame, key: str) -> StagedBatch:
    """Materialize `rows` to a scratch table and build a predicate from the non-null ids in column `key`."""
    metrics = ObservedMetrics(
        size=F.count("*"), ids=F.count(key), lowest=F.min(key), highest=F.max(key)
    )
    rows = write_scratch_table(rows, metrics)
    if metrics["ids"] > MAX_LISTED_KEYS:
        return StagedBatch(
            rows,
            metrics["size"],
            f"BETWEEN {metrics['lowest']:d}L AND {metrics['highest']:d}L",
        )
    ids = (
        sorted({value for (value,) in rows.select(key).dropna().collect()})
        if metrics["ids"]
        else []
    )
    return StagedBatch(
        rows,
        metrics["size"],
        f"IN ({', '.join(f'{value:d}L' for value in ids) or 'NULL'})",
    )


def apply_bloom_filter(
    rows: DataFrame,
    build_side: DataFrame,
    key: str,
    count: int,
    keep_matches: bool = True,
) -> DataFrame:
    """Return the rows whose `key` may be in `build_side`, using a broadcast Bloom filter of a few bytes per key.

    If `keep_matches` is false, return all other rows instead. The filter is sized up front for `count` keys, so its
    size stays bounded even if the count is wrong.
    """
    if count > MAX_FILTERED_KEYS:
        return rows if keep_matches else rows.limit(0)
    word_index = F.pmod("_hash", min(count // _KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {58 - 6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )
    rows, build_side = (
        df.withColumn("_hash", F.xxhash64(key)).withColumn("_word", word_index)
        for df in (rows, build_side)
    )
    bloom_filter = build_side.groupBy(F.col("_word").alias("_set_word")).agg(
        F.bit_or(bitmask).alias("_set_bits")
    )
    might_contain = (F.col("_word") == F.col("_set_word")) & (
        bitmask.bitwiseAND(F.col("_set_bits")) == bitmask
    )
    return rows.join(
        F.broadcast(bloom_filter),
        might_contain,
        "left_semi" if keep_matches else "left_anti",
    ).drop("_hash", "_word")
