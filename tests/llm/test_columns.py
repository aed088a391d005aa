import random

from pyspark.sql import functions as F

from postwright.llm.columns import replace_spans

SPANS_SCHEMA = "text string, spans array<struct<start int, end int>>"


def replace_spans_in_spark(spark, cases: list[tuple]) -> list[str]:
    replaced_col = replace_spans(
        F.col("text"),
        F.col("spans"),
        lambda span: F.concat(F.lit("<"), span["start"], F.lit(">")),
    )
    return [
        row[0]
        for row in spark.createDataFrame(cases, SPANS_SCHEMA)
        .select(replaced_col)
        .collect()
    ]


def replace_spans_naively(text: str, spans: list[tuple[int, int]]) -> str:
    parts, cursor = [], 0
    for start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{start}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def test_replaces_nested_adjacent_and_duplicate_spans_in_unicode_text(spark):
    rng, cases = random.Random(1), []
    for _ in range(500):
        text = "".join(rng.choices("a é中😀\ufeff\ufffe\x00\n", k=12))
        cases.append(
            (
                text,
                sorted(
                    tuple(sorted(rng.sample(range(13), 2)))
                    for _ in range(rng.randrange(5))
                ),
            )
        )
    assert replace_spans_in_spark(spark, cases) == [
        replace_spans_naively(*case) for case in cases
    ]


def test_text_without_spans_is_unchanged(spark):
    assert replace_spans_in_spark(spark, [(None, []), ("", []), ("a", None)]) == [
        None,
        "",
        "a",
    ]


def test_replaces_many_spans_in_long_text(spark):
    case = "é123456789" * 200_000, [
        (start + 2, start + 7) for start in range(0, 2_000_000, 10)
    ]
    assert replace_spans_in_spark(spark, [case]) == [replace_spans_naively(*case)]
