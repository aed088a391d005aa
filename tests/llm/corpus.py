"""Small synthetic corpora and shared test helpers."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Intermediate column names used by operators, plus one that needs quoting. No operator adds these to its output.
CONFLICTING_COLUMNS = (
    "address",
    "count",
    "digest",
    "draw",
    "hash",
    "host",
    "node",
    "start",
    "value",
    "_key",
    "a.b c",
)


def prose(seed: int, words: int = 100) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if position in positions else original
        for position, original in enumerate(text.split(" "))
    )


def make_document_rows(*texts: str | None, **columns) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


LONG_TEXT = prose(0, 200_000)

# Covers nulls in every column; empty, blank and very long texts; a duplicate row; and a duplicate ID with different text.
EDGE_CASE_ROWS = [
    *make_document_rows(
        None,
        "",
        " \t\r\n",
        "one",
        "Ünï 😀 x\x1cy\x0bz",
        LONG_TEXT,
        prose(1),
        lang="en",
        source="a",
    ),
    {"doc_id": 6, "text": prose(1), "lang": "en", "source": "a"},
    {"doc_id": 6, "text": prose(2), "lang": "fr", "source": "b"},
    {"text": prose(3)},
    {},
]


def make_documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))


def make_edge_case_documents(spark: SparkSession, *output_columns: str) -> DataFrame:
    """Build the edge-case documents with extra columns that collide with an operator's intermediate and output columns."""
    return make_documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def check_passthrough(result_df: DataFrame) -> list:
    """Assert that a result preserves every row and conflicting column of `make_edge_case_documents`; return its rows."""
    rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter(row.doc_id for row in rows) == Counter(
        row.get("doc_id") for row in EDGE_CASE_ROWS
    )
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
    return rows


def write_documents(folder, rows: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), f"{folder}/documents.parquet"
    )
    return str(folder)


def read_rows(folder: str, table: str = "documents") -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    }


def collect_by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan
        for keyword in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
