import os
from collections.abc import Callable, Iterator
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from postwright import Store, build_session
from postwright.streaming.feeds import Feed
from postwright.tables import COMPANIES, MAIL_TEMPLATES, SENDER_ACCOUNTS, Table
from tests import awkward
from tests.building import arrow_table, write_files

# Use a time zone far from UTC, and disable partition coalescing so that even small inputs span multiple tasks.
# The larger codegen cache and smaller page size only serve to speed up the many tiny jobs.
TEST_SETTINGS = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.buffer.pageSize": "1m",
    "spark.ui.showConsoleProgress": "false",
    # Even with the UI disabled, Spark retains the last 1,000 query plans on the heap shared by all tests.
    "spark.sql.ui.retainedExecutions": "20",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    # Reuse the active session so that a second test directory in the same process does not change its temp directories.
    if active_session := SparkSession.getActiveSession():
        yield active_session
        return
    dir_settings = {
        name: str(tmp_path_factory.mktemp("spark"))
        for name in ("spark.checkpoint.dir", "spark.local.dir")
    }
    session = build_session("local[*]", TEST_SETTINGS | dir_settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf = spark.conf.getAll
    changed_keys = set()

    def set_conf(settings: dict) -> None:
        changed_keys.update(settings)
        for name, value in settings.items():
            spark.conf.set(name, value)

    yield set_conf
    for name in changed_keys:
        spark.conf.unset(name)
    set_conf(
        {name: original_conf[name] for name in changed_keys & original_conf.keys()}
    )


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder that holds the sample snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample snapshots",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return awkward.write_snapshot(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return awkward.write_snapshot(tmp_path_factory.mktemp("empty"), seed=1, size=0)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame with a table's schema from dicts. Missing columns are null."""

    def create_df(table: Table, *rows: dict) -> DataFrame:
        return spark.createDataFrame(arrow_table(table, rows), table.ddl)

    return create_df


@pytest.fixture
def desk(store, frame) -> Store:
    """Return a store seeded with ten queued companies, three sender accounts and one template."""
    companies = (
        dict(id=n, company_name=f"Firm {n}", hr_email=f"hr@firm{n}.example")
        for n in range(1, 11)
    )
    accounts = (dict(pos=n, sender_email=sender) for n, sender in enumerate("abc"))
    template = dict(
        name="job_inquiry", subject="{position}", body="Dear {company_name}"
    )
    store.append(COMPANIES, frame(COMPANIES, *companies))
    store.append(SENDER_ACCOUNTS, frame(SENDER_ACCOUNTS, *accounts))
    store.append(MAIL_TEMPLATES, frame(MAIL_TEMPLATES, template))
    return store


@pytest.fixture
def feed(tmp_path) -> Feed:
    return Feed(write_files(tmp_path / "inbox", {}), files_per_batch=1)


@pytest.fixture
def arrive(feed) -> Callable[..., str]:
    """Return a function that atomically writes rows to a new Parquet file in the feed directory."""
    file_numbers = count()

    def write_file(table: Table, *rows: dict) -> str:
        staging_path = f"{feed.path}/_draft"
        path = f"{feed.path}/{next(file_numbers)}.parquet"
        pq.write_table(arrow_table(table, rows), staging_path)
        os.rename(staging_path, path)
        return path

    return write_file
