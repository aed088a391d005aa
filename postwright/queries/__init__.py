"""All jobs and reports, as queries over a snapshot (a folder with one `NAME.parquet` per table) or a store.

Each function takes `(spark, folder)` and returns a DataFrame. Jobs that write use a scratch store in the shared
scratch folder, so a query is a dry run and never modifies the input folder. Queries that can be expressed in SQL have
a DuckDB file of the same name alongside them, which the tests use as the reference implementation.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from postwright.queries import (
    audit,
    campaigns,
    contacts,
    delivery,
    files,
    insights,
    ledger,
    planning,
    reports,
    senders,
    streams,
)

QUERY_MODULES = (
    contacts,
    files,
    planning,
    delivery,
    ledger,
    campaigns,
    reports,
    senders,
    audit,
    streams,
    insights,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
