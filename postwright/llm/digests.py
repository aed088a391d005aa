"""Checksums of id sets that may be too large to fit in a single row."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EMPTY_SHA256 = sha256().hexdigest()

# Ids are bucketed into ranges of 2 ** _RANGE_BITS, which are sorted and serialized in parallel.
_RANGE_BITS = 10
_DIGESTS_PER_BATCH = 10_000


def hash_ids_by_key(
    df: DataFrame, key_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Return one row per key, with the SHA-256 of its distinct ids, ascending and comma-separated, in `output_col`.

    SHA-256 cannot be parallelized, so each key's serialized ranges are streamed through one task without buffering.
    """

    def hash_chunks(chunks: Iterator[tuple]) -> str:
        hasher = sha256(next(chunks)[1])
        for _, chunk in chunks:
            hasher.update(b"," + chunk)
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch[key_col].to_pylist(), batch["ids"].to_pylist())
        )
        digests = (
            (key, hash_chunks(group)) for key, group in groupby(chunks, itemgetter(0))
        )
        return (
            pa.record_batch(list(zip(*rows)), arrow_schema)
            for rows in batched(digests, _DIGESTS_PER_BATCH)
        )

    schema = StructType([df.schema[key_col]]).add(output_col, "string")
    arrow_schema = to_arrow_schema(schema)
    serialized_ids = F.array_join(
        F.sort_array(F.collect_set(id_col)).cast("array<string>"), ","
    ).cast("binary")
    ranges_df = df.groupBy(
        key_col, F.shiftright(id_col, _RANGE_BITS).alias("range")
    ).agg(serialized_ids.alias("ids"))
    return (
        ranges_df.repartition(key_col)
        .sortWithinPartitions(key_col, "range")
        .mapInArrow(hash_partition, schema)
    )
