"""List the latest emails in the stored ledger, using partition pruning to avoid a full scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.operators import listings
from postwright.plans.setup import list_partition_dates
from postwright.sources.store import Store
from postwright.tables import CAMPAIGNS, LEDGER


def _read_latest_partitions(
    store: Store, predicate: Column, min_rows: int
) -> DataFrame:
    """Read the latest 2, 4, 8, ... ledger partitions until at least `min_rows` rows match and have a campaign.

    Falls back to the full ledger. In total, the iterations scan fewer than four times the required partitions, and
    days without sends add no cost.
    """
    partition_dates = list_partition_dates(store, LEDGER)
    num_partitions = 2
    campaigns = store.read(CAMPAIGNS).select(F.col("id").alias("campaign_id"))
    while num_partitions < len(partition_dates):
        recent_rows = store.read(LEDGER, first_day=partition_dates[-num_partitions])
        if (
            recent_rows.filter(predicate)
            .join(campaigns, "campaign_id", "left_semi")
            .count()
            >= min_rows
        ):
            return recent_rows
        num_partitions *= 2
    return store.read(LEDGER)


def latest_emails(store: Store, limit: int = 1000) -> DataFrame:
    """Return the latest emails across all campaigns."""
    return listings.get_latest_emails(
        _read_latest_partitions(store, F.lit(True), limit), store.read(CAMPAIGNS), limit
    )


def latest_failures(store: Store, limit: int = 500) -> DataFrame:
    """Return the latest failed emails across all campaigns, with their errors."""
    ledger = _read_latest_partitions(store, F.col("status") == "failed", limit)
    return listings.get_latest_failures(ledger, store.read(CAMPAIGNS), limit)
