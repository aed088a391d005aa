"""Recover the mailing history from the send log, the only record of it left after a full reload of the companies."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.operators import recording
from postwright.plans.run_state import read_combined_send_log
from postwright.session import ObservedMetrics, write_scratch_table
from postwright.sources.store import Store
from postwright.tables import (
    COMPANIES,
    IMPORTED_SEND_LOG,
    LEDGER,
    SEND_LOG,
    UNRECOVERED_SENDS,
    SchemaError,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecoveryReport:
    """The number of rebuilt ledger rows, and the log records that could not be recovered, each with a reason."""

    ledger_rows: int
    unrecovered: DataFrame


def rebuild_from_send_log(
    store: Store, send_log: DataFrame | None = None
) -> RecoveryReport:
    """Atomically rebuild the ledger and every company's mailing state from the send log.

    `send_log` defaults to the union of the store's own and imported logs. The log is never modified and the existing
    state is ignored, so the rebuild is idempotent. Campaigns, errors, follow-ups and manual marks are not logged and
    cannot be recovered. Companies without a logged send are requeued.
    """
    if send_log is None and not any(map(store.has, (SEND_LOG, IMPORTED_SEND_LOG))):
        raise SchemaError(f"{store.root} has no send log to rebuild from")
    records = SEND_LOG.project(
        read_combined_send_log(store) if send_log is None else send_log
    )
    companies = store.read(COMPANIES)
    is_recovered = F.col("reason").isNull()
    metrics = ObservedMetrics(
        recovered=F.count_if(is_recovered), unrecovered=F.count("reason")
    )
    matched = write_scratch_table(
        recording.match_send_log_to_companies(records, companies), metrics
    )
    with store.transaction():
        ledger_rows = recording.rebuild_ledger_rows(
            matched.filter(is_recovered), metrics["recovered"]
        )
        store.replace(
            COMPANIES,
            recording.rebuild_company_states(
                companies, store.replace(LEDGER, ledger_rows)
            ),
        )
        unrecovered = store.replace(UNRECOVERED_SENDS, matched.filter(~is_recovered))
    log.info(
        "Rebuilt %d ledger rows and set %d records aside",
        metrics["recovered"],
        metrics["unrecovered"],
    )
    return RecoveryReport(metrics["recovered"], unrecovered)
