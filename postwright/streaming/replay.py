"""Replay an existing table through a streaming job, to backfill a new store or to test the job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwright.session import new_scratch_path
from postwright.sources.filesystem import Location
from postwright.sources.store import Store
from postwright.streaming.feeds import Feed


def replay(
    df: DataFrame,
    job: Callable[[Store, Feed], StreamingQuery],
    store: Store,
    num_batches: int = 3,
) -> Feed:
    """Pass all rows, unchanged, to a job as several batches of files, and return the feed that contains them.

    Rows are assigned to batches by hash, so they arrive out of event-time order. The job stops before the last
    batch and is restarted for it, which exercises checkpoint recovery.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "replay")
    batched_df = df.withColumn(
        "delivery", F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    )
    batched_df.write.partitionBy("delivery").parquet(f"{folder}/waiting")
    staging_dirs = [
        Location(spark, f"{folder}/waiting/delivery={index}")
        for index in range(num_batches)
    ]
    max_files = max(
        (
            staging_dir.count_files()
            for staging_dir in staging_dirs
            if staging_dir.exists()
        ),
        default=1,
    )
    feed = Feed(f"{folder}/inbox", files_per_batch=max_files)
    Location(spark, feed.path).create_folder()
    for batch_indexes in (range(num_batches - 1), [num_batches - 1]):
        for index in batch_indexes:
            if staging_dirs[index].exists():
                staging_dirs[index].move_to(Location(spark, f"{feed.path}/{index}"))
        job(store, feed).awaitTermination()
    return feed
