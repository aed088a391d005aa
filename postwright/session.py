"""Spark session configuration and scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings only affect performance. Results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has the statistics needed for predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clean up unreferenced checkpoints so that streaming jobs do not fill the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("postwright").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory used for intermediate data. It must be configured except in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="postwright-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def preferring(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


class ObservedMetrics:
    """Named aggregates collected during a write, avoiding a second scan to compute them.

    Pass an instance to a single write, then look up its metrics by name once the write completes.
    """

    def __init__(self, **aggregates: Column):
        self.aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self.observation = Observation()

    def __getitem__(self, name: str):
        return self.observation.get[name]


def observe_metrics(rows: DataFrame, *metrics: ObservedMetrics) -> DataFrame:
    """Attach metric observations to `rows`.

    No shuffle may follow, because only a job's final stage counts a retried task exactly once.
    """
    for metric_group in metrics:
        rows = rows.observe(metric_group.observation, *metric_group.aggregates)
    return rows


def write_scratch_table(
    rows: DataFrame, *metrics: ObservedMetrics, folder: str | None = None
) -> DataFrame:
    """Write `rows` as Parquet (to the shared folder by default), collect any `metrics`, and read the result back.

    This costs more than `materialize`, but gives Spark accurate size statistics. If the result is small, Spark
    can use a broadcast join and avoid shuffling the large side.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(rows.sparkSession, "table")
    # By default, a completed query's shuffle files stay on disk until a later garbage collection.
    with preferring(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        observe_metrics(rows, *metrics).write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that small jobs share the cluster.

    All steps finish before this function returns or raises.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
