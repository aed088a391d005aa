"""Joins between a corpus and a lookup table that covers a subset of its texts.

The lookup table can be arbitrarily large, so it is never broadcast. Instead, a bitmap of its hashed keys (a
single-hash Bloom filter) is broadcast to keep most non-matching texts out of the shuffle, followed by an exact join.
Beyond tens of millions of keys the bitmap saturates and the cost approaches that of a plain shuffle join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.llm.columns import content_hash, sanitized_text, temp_column_names
from postwright.operators.relational import skew_safe_join

# Maximum number of rows in the bitmap, each holding one 64-bit word.
_BITMAP_WORDS = 1 << 20

_ADDRESS, _WORD, _BITS, _MAYBE = temp_column_names("address", "word", "bits", "maybe")


def _prefilter_documents(documents: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add each document's content hash and a possible-match flag, which has false positives but no false negatives."""
    key_hash = F.xxhash64(_ADDRESS)
    word_index = F.pmod(F.shiftright(key_hash, 6), _BITMAP_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap_df = (
        lookup_df.select(F.col("address").alias(_ADDRESS))
        .groupBy(word_index.alias(_WORD))
        .agg(F.bit_or(bit_mask).alias(_BITS))
    )
    return (
        documents.withColumn(_ADDRESS, content_hash(sanitized_text()))
        .join(F.broadcast(bitmap_df), word_index == F.col(_WORD), "left")
        .withColumn(_MAYBE, F.coalesce(_BITS, F.lit(0)).bitwiseAND(bit_mask) != 0)
        .drop(_WORD, _BITS)
    )


def join_texts(lookup_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Add `text` to a table with one row per content hash (`address`). Texts are deduplicated before the shuffle."""
    candidates_df = _prefilter_documents(documents.select("text"), lookup_df).filter(
        F.col(_MAYBE)
    )
    texts_df = candidates_df.groupBy(F.col(_ADDRESS).alias("address")).agg(
        F.first(sanitized_text()).alias("text")
    )
    return lookup_df.join(texts_df, "address")


def join_by_content_hash(documents: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join documents to a table with one row per content hash (`address`). Unmatched documents get nulls."""
    flagged_df = _prefilter_documents(
        documents.drop(*set(lookup_df.columns) - {"address"}), lookup_df
    )
    joined_df = skew_safe_join(
        flagged_df.filter(F.col(_MAYBE)),
        lookup_df.withColumnRenamed("address", _ADDRESS),
        _ADDRESS,
    )
    return joined_df.unionByName(
        flagged_df.filter(~F.col(_MAYBE)), allowMissingColumns=True
    ).drop(_ADDRESS, _MAYBE)
