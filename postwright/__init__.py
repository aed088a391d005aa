"""Spark jobs for email outreach data: contacts, daily runs, the send ledger and reporting."""

from postwright.session import build_session
from postwright.sources.store import Store

__all__ = ["Store", "build_session"]
