"""Landfall ingests CRM leads and their activity histories into a data lake with Spark and maintains the datasets."""

from landfall.functions.times import DateWindow
from landfall.plans.backfill import backfill
from landfall.plans.event_fetch import fetch_new_events
from landfall.plans.exports import full_load, ingest_from_tables
from landfall.plans.ingest import ingest_endpoint, ingest_window
from landfall.plans.many_runs import ingest_runs
from landfall.plans.retry import retry_failed_leads, retry_searches
from landfall.plans.settings import IngestSettings
from landfall.session import build_session
from landfall.sources.endpoints import Endpoint
from landfall.sources.live import LiveApi
from landfall.sources.recorded import RecordedApi

__all__ = [
    "DateWindow",
    "Endpoint",
    "IngestSettings",
    "LiveApi",
    "RecordedApi",
    "backfill",
    "build_session",
    "fetch_new_events",
    "full_load",
    "ingest_endpoint",
    "ingest_from_tables",
    "ingest_runs",
    "ingest_window",
    "retry_failed_leads",
    "retry_searches",
]
