"""Distributed allocation of a budget or of seats across a table's rows. Only aggregates are collected to the driver."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.functions.numbers import total
from postwright.operators.ordering import top_n_per_key
from postwright.operators.relational import (
    replicate_rows,
    collect_scalar,
    union_by_name,
)


def allocate_capped_share(
    df: DataFrame, budget: float, weight: Column, cap: Column
) -> Column:
    """Return each row's weighted share of the budget, up to its cap. Any excess is redistributed to uncapped rows."""
    share_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= weight * share_per_weight)
        totals = F.struct(
            F.count_if(is_capped),
            total(F.when(is_capped, cap)),
            total(F.when(~is_capped, weight)),
        )
        capped_count, capped_total, uncapped_weight = collect_scalar(df, totals)
        remaining_budget = float(max(budget - capped_total, 0))
        divisor = uncapped_weight or 1
        if capped_count == prev_capped_count:
            return F.when(is_capped, cap).otherwise(
                F.least(weight * remaining_budget / divisor, cap)
            )
        share_per_weight = max(share_per_weight, remaining_budget / divisor)
        prev_capped_count = capped_count


def apportion_sainte_lague(
    parties_df: DataFrame, house_sizes: Sequence[int]
) -> DataFrame:
    """Apportion seats among (party, votes, cap) rows. Return `party` and a `seats` array with one entry per house size.

    Seats go to the highest quotients votes / (2 * seats held + 1). Ties are broken by ascending party, nulls last.
    No party exceeds its cap and parties without votes get no seats, even if that leaves seats unallocated.

    The divisor for a slightly smaller house gives a lower bound on each party's seats, and the divisor for a slightly
    larger house gives an upper bound. Only the few candidate seats per party between these bounds are ranked.
    """
    votes = F.col("votes")
    cap = F.when(F.col("votes") > 0, F.col("cap")).otherwise(0)
    num_parties, total_votes, max_seats = collect_scalar(
        parties_df, F.struct(F.count("*"), total(votes), total(cap))
    )
    capped_sizes = F.lit([min(size, max_seats) for size in house_sizes]).cast(
        "array<bigint>"
    )
    contests_df = parties_df.select(
        "party",
        votes,
        cap.alias("cap"),
        F.posexplode(capped_sizes).alias("contest", "house"),
    )

    def estimate_seats(extra_seats: int) -> Column:
        """Estimate seats with the house size adjusted by `extra_seats`. Rounding error is at most half a seat per party."""
        quota = (
            votes
            / (total_votes or 1)
            * F.greatest(F.col("house") + extra_seats, F.lit(0))
        )
        return F.least(F.ceil(quota - 0.5), cap)

    min_seats = estimate_seats(-num_parties)
    margin = num_parties
    while True:
        bounds = (
            contests_df.groupBy("contest", "house")
            .agg(F.sum(min_seats), F.sum(estimate_seats(margin)))
            .collect()
        )
        if all(upper >= size for _, size, _, upper in bounds):
            break
        margin *= 4
    remaining_seats = [size - lower for _, size, lower, _ in sorted(bounds)]

    # Add one extra candidate seat per party to cover quotients that tie with the divisor.
    candidates_df = replicate_rows(
        contests_df, F.least(estimate_seats(margin) + 1, cap) - min_seats, "claim"
    )
    order = [
        F.desc(votes / (2 * (min_seats + F.col("claim")) + 1)),
        F.asc_nulls_last("party"),
    ]
    ranked_df = top_n_per_key(
        candidates_df, ["contest"], order, max(remaining_seats, default=0), "rank"
    )
    awarded_df = ranked_df.filter(
        F.col("rank") <= F.get(F.lit(remaining_seats).cast("array<bigint>"), "contest")
    )
    return (
        union_by_name(
            contests_df.withColumn("seats", min_seats),
            awarded_df.withColumn("seats", F.lit(1)),
        )
        .groupBy("party", "contest")
        .agg(F.sum("seats").alias("seats"))
        .groupBy("party")
        .agg(
            F.sort_array(F.collect_list(F.struct("contest", "seats")))["seats"].alias(
                "seats"
            )
        )
    )
