import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postwright.llm import queries, sharding
from postwright.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_native_plan,
    make_documents,
    make_document_rows,
    make_edge_case_documents,
    check_passthrough,
    read_rows,
)


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    @cache
    def minimize_max_size(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:split]), minimize_max_size(split, remaining_shards - 1))
            for split in range(start, len(sizes) + 1)
        )

    return minimize_max_size(0, num_shards)


def bytes_per_shard(rows) -> Counter:
    """Return the total bytes per shard, asserting that each shard's slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    totals = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        totals[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return totals


@pytest.mark.parametrize("seed, shards", [(1, 7), (2, 3), (3, 24), (4, 1)])
def test_partitioning_is_contiguous_and_minimizes_max_shard_size(
    spark, monkeypatch, seed, shards
):
    monkeypatch.setattr(sharding, "_PAGE_BYTES", 16)
    rng = random.Random(seed)
    texts = ["x" * int(rng.expovariate(1 / 60)) for _ in range(120)]
    sharded_df = assign_shards(
        make_documents(spark, make_document_rows(*texts)), shards
    )
    rows = sharded_df.orderBy(F.xxhash64(F.lit(0), "text")).collect()
    group_sizes = Counter()
    for row in rows:
        group_sizes[row.text] += row.size
    assert [row.shard for row in rows] == sorted(row.shard for row in rows)
    assert len({(row.text, row.shard) for row in rows}) == len(group_sizes)
    assert max(bytes_per_shard(rows).values()) == optimal_max_shard_size(
        list(group_sizes.values()), shards
    )


def test_isolates_skewed_group_and_balances_remaining_shards(spark):
    texts = ["copy"] * 200 + [f"{number:04d}" for number in range(400)]
    totals = sorted(
        bytes_per_shard(
            assign_shards(
                make_documents(spark, make_document_rows(*texts)), 10
            ).collect()
        ).values()
    )
    assert len(totals) == 10 and totals[-1] == 200 * 12 and totals[-2] <= 50 * 12


def test_equal_sizes_leave_no_empty_shards(spark):
    sharded_df = assign_shards(
        make_documents(
            spark, make_document_rows(*(f"{number:02d}" for number in range(25)))
        ),
        24,
    )
    assert sorted(bytes_per_shard(sharded_df.collect()).values()) == [10] * 23 + [20]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = check_passthrough(
        assign_shards(make_edge_case_documents(spark, "size", "shard", "slot"), 24)
    )
    assert bytes_per_shard(rows).keys() == set(range(9))
    assert {(row.size, row.text_crc32) for row in rows if not row.text} == {(8, 0)}
    assert assign_shards(make_documents(spark, []), 24).isEmpty()


def test_writes_shards_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents(spark, make_document_rows(*map(str, range(30)))), 2
    )
    write_shards(sharded_df, str(tmp_path / "out"), slots_per_file=4)
    written_texts = [
        text
        for path in sorted(tmp_path.glob("out/*/*/*.parquet"))
        for text in pq.read_table(path)["text"]
    ]
    assert [text.as_py() for text in written_texts] == [
        row.text for row in sharded_df.orderBy("shard", "slot").collect()
    ]


def test_query_balances_shards_on_sample_data(spark, sample_tables):
    result = queries.balanced_shards(spark, sample_tables)
    docs_by_id = read_rows(sample_tables)
    assert_native_plan(result)
    rows = result.collect()
    encoded = {doc_id: row["text"].encode() for doc_id, row in docs_by_id.items()}
    assert {row[:3] for row in rows} == {
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded.items()
    }
    totals = bytes_per_shard(rows)
    assert (
        totals.keys() == set(range(24))
        and max(totals.values()) < 1.25 * totals.total() / 24
    )
