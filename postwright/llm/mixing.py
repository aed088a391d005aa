"""Mix sources to target weights using Sainte-Laguë apportionment.

Each source's documents form a circular sequence (a ring) in seeded order, split into blocks of equal word count.
Shards are filled in order, and each block goes to the source with the highest quotient
target blocks / (2 * allocated blocks + 1). This gives integer quotas per shard, and every prefix of the shards has the
target proportions. Each source fills its quota from a seeded starting block, wrapping around if it is upsampled.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.functions.numbers import ceil_div, total
from postwright.llm.apportionment import allocate_capped_share, apportion_sainte_lague
from postwright.llm.columns import (
    bisect_right_column,
    sanitized_text,
    word_count,
    temp_column_names,
)
from postwright.llm.offsets import with_prefix_sum
from postwright.operators.relational import (
    skew_safe_join,
    collect_scalar,
    union_by_name,
)
from postwright.session import write_scratch_table

SourceWeights = Mapping[str | None, float] | DataFrame

_DRAW, _OFFSET, _BOUNDS = temp_column_names("draw", "offset", "bounds")


def _compute_source_targets(
    doc_sizes_df: DataFrame, weights: SourceWeights, budget: float, max_epochs: int
) -> DataFrame:
    """Return the `source_size` and `target` word counts for each `source` that has a weight."""
    if isinstance(weights, Mapping):
        columns = {
            "source": pa.array(weights.keys(), pa.string()),
            "weight": pa.array(weights.values(), pa.float64()),
        }
        weights = doc_sizes_df.sparkSession.createDataFrame(pa.table(columns))
    by_source = union_by_name(
        weights.select("source", F.col("weight").cast("double")), doc_sizes_df
    ).groupBy("source")
    totals_df = by_source.agg(
        F.sum("weight").alias("weight"), total("size").alias("source_size")
    )
    weight = F.col("weight")
    max_words = max_epochs * F.col("source_size")
    sources_df = write_scratch_table(totals_df.filter(weight.isNotNull()))
    total_words, num_invalid = collect_scalar(
        sources_df,
        F.struct(total("source_size"), F.count_if((weight < 0) | (weight >= math.inf))),
    )
    if num_invalid:
        raise ValueError("Weights must be finite and cannot be negative")
    return sources_df.withColumn(
        "target",
        allocate_capped_share(sources_df, budget * total_words, weight, max_words),
    )


def _compute_shard_quotas(
    sources_df: DataFrame, block_words: int, shards: int
) -> DataFrame:
    """Return each source's cumulative word count at every shard boundary. A source's last block may be partial."""
    target_words = F.round("target").cast("bigint")
    parties_df = sources_df.select(
        "source", *[ceil_div(target_words, block_words)] * 2
    ).toDF("party", "votes", "cap")
    total_blocks = collect_scalar(parties_df, total("votes"))
    allocations_df = apportion_sainte_lague(
        parties_df, [total_blocks * shard // shards for shard in range(shards + 1)]
    ).toDF("source", "blocks")
    bounds = F.transform(
        "blocks", lambda num_blocks: F.least(num_blocks * block_words, target_words)
    ).alias(_BOUNDS)
    return write_scratch_table(
        skew_safe_join(allocations_df, sources_df, "source").select(
            "source", "source_size", "target", bounds
        )
    )


def _split_into_shard_pieces(shards: int, max_epochs: int) -> Column:
    """Intersect a document's word range with its source's shard ranges, once per pass over the source."""
    bounds = F.col(_BOUNDS)

    def build_pass_pieces(pass_index: Column) -> Column:
        doc_start = F.col(_OFFSET) + pass_index * F.col("source_size")
        range_start = F.greatest(doc_start, F.lit(0))
        range_end = F.least(doc_start + F.col("size"), bounds[shards])

        def clip_to_shard(shard: Column) -> Column:
            start = F.greatest(range_start, bounds[shard])
            stop = F.least(range_end, bounds[shard + 1])
            return F.struct(
                shard.alias("shard"),
                (start - doc_start).alias("start"),
                (stop - start).alias("length"),
            )

        overlapping_shards = F.sequence(
            *(
                bisect_right_column(bounds, shards + 1, offset) - 1
                for offset in (range_start, range_end - 1)
            )
        )
        return F.when(
            bounds.isNotNull() & (range_start < range_end),
            F.transform(overlapping_shards, clip_to_shard),
        ).otherwise(F.array())

    pieces_by_pass = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs)), build_pass_pieces
    )
    return F.filter(F.flatten(pieces_by_pass), lambda piece: piece["length"] > 0)


def mix_sources(
    documents: DataFrame,
    weights: SourceWeights,
    budget: float = 1.0,
    max_epochs: int = 2,
    shards: int = 24,
    block_words: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Add `size` in words, `source_size`, the source's `target`, and the sampled `pieces` (shard, start, length).

    `budget` times the weighted sources' total word count is split by weight, with each source capped at `max_epochs`
    times its own size. `taken` is the total length of a document's pieces; summed per source, it matches the target to
    the nearest word. Every block has `block_words` words regardless of source size, except that each source's last
    block is truncated at its target.

    `weights` is a mapping or a (source, weight) DataFrame of any size, whose weights are summed per source. A null
    source is treated as its own group. Sources without a weight get no `source_size`, `target` or `pieces`, and null
    or empty texts get no pieces. Duplicate rows are separate documents, and a long text costs one pass to count its
    words. Empty input produces an empty result.
    """
    if budget < 0 or min(max_epochs, shards, block_words) < 1:
        raise ValueError(
            "The budget cannot be negative, and epochs, shards and blocks must be positive"
        )
    sized_df = documents.drop("source_size", "target").withColumns(
        {
            "size": word_count(sanitized_text()),
            _DRAW: F.xxhash64(F.lit(seed), "doc_id", "text"),
        }
    )
    doc_sizes_df = write_scratch_table(sized_df.select("source", _DRAW, "size"))
    quotas_df = _compute_shard_quotas(
        _compute_source_targets(doc_sizes_df, weights, budget, max_epochs),
        block_words,
        shards,
    )

    # The source can be null, so derive a non-null partition key from it.
    partition_key = F.concat_ws(" ", F.lit("ring"), "source")
    offsets_df = with_prefix_sum(
        sized_df, doc_sizes_df, partition_key, F.col(_DRAW), F.col("size"), _OFFSET
    )
    num_full_blocks = F.greatest(F.expr(f"source_size div {block_words}"), F.lit(1))
    first_block = F.pmod(F.xxhash64(F.lit(seed), "source"), num_full_blocks)
    return (
        skew_safe_join(offsets_df, quotas_df, "source")
        .withColumn(_OFFSET, F.col(_OFFSET) - first_block * block_words)
        .withColumn("pieces", _split_into_shard_pieces(shards, max_epochs))
        .withColumn(
            "taken",
            F.aggregate(
                "pieces", F.lit(0).cast("bigint"), lambda acc, piece: acc + piece.length
            ),
        )
        .drop(_DRAW, _OFFSET, _BOUNDS)
    )


def explode_document_epochs(mix_df: DataFrame) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with its `epoch` number and the `shard` it starts in.

    At most two documents per source are partially sampled. A partial occurrence counts as a full one if it covers at
    least half the document. Null and empty texts are never sampled. Empty input produces an empty result.
    """

    def track_start_shard(acc: Column, piece: Column) -> Column:
        shard = F.when(
            acc["words"] <= F.col("epoch") * F.col("size"), piece["shard"]
        ).otherwise(acc["shard"])
        return F.struct(
            (acc["words"] + piece["length"]).alias("words"), shard.alias("shard")
        )

    num_epochs = F.round(F.try_divide("taken", "size")).cast("int")
    epochs = F.transform(F.array_repeat(F.lit(0), num_epochs), lambda _, epoch: epoch)
    final_state = F.aggregate(
        "pieces", F.expr("named_struct('words', 0L, 'shard', 0)"), track_start_shard
    )
    return mix_df.withColumn("epoch", F.explode(epochs)).withColumn(
        "shard", final_state["shard"]
    )
