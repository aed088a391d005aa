"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, \S matches everything except the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def temp_column_names(*names: str) -> list[str]:
    """Generate unique temporary column names that will not collide with input columns."""
    return [f"_{name}_{uuid.uuid4().hex[:8]}" for name in names]


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def content_hash(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text, 256))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once. Used directly in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def bisect_right_column(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= `value` in a sorted array of `length` elements, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(length.bit_length()))]).cast(
        "array<int>"
    )

    def search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_array, count + step - 1) <= target, count + step
            ).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    # Spark cannot infer that the count is non-nullable and would re-evaluate it for a null check before a join.
    return F.coalesce(let(value, search), F.lit(0))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each (start, end) span in the text. Spans must be sorted by start; overlapping spans are merged.

    The text is sliced as fixed-width UTF-32, which allows constant-time indexing, so all spans cost only one pass.
    """

    def splice(utf32: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
            segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def render_span(span: Column, index: Column) -> Column:
            """Return the text before the span plus its replacement, or null if it overlaps an earlier span."""
            is_disjoint = span["start"] >= ends[index]
            return F.when(
                is_disjoint,
                F.concat(slice_text(ends[index], span["start"]), replacement(span)),
            )

        suffix = slice_text(
            F.element_at(ends, -1), F.shiftright(F.octet_length(utf32), 2)
        )
        return F.concat(F.array_join(F.transform(spans, render_span), ""), suffix)

    # Span offsets refer to the sanitized UTF-8 text, where invalid bytes may count as a different number of characters.
    encoded = F.encode(F.make_valid_utf8(text), "UTF-32")
    sorted_ends = F.sort_array(F.array_prepend(spans["end"], 0))
    result = let(
        encoded, lambda utf32: let(sorted_ends, lambda ends: splice(utf32, ends))
    )
    return F.when(F.size(spans) > 0, result).otherwise(text)
