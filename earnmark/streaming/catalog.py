"""Registry mapping each output table to its streaming job and source tables."""

from earnmark.datasets import (
    CLICKS,
    LANDING_ARCHIVE,
    LOAD_LOG,
    MANUAL,
    NETWORK,
    SCRAPERS,
)
from earnmark.plans.ingest import RECEIPTS_TABLE
from earnmark.streaming import commission, deltas, earnings, loads

STREAMS = {
    RECEIPTS_TABLE: (loads.ingest_arrivals, [LANDING_ARCHIVE]),
    loads.LIVE_FILES: (loads.maintain_current_files, [LOAD_LOG]),
    earnings.LIVE_EARNINGS: (
        earnings.maintain_daily_earnings,
        [NETWORK.table, LOAD_LOG],
    ),
    deltas.LIVE_DELTAS: (deltas.maintain_scraper_deltas, [SCRAPERS.table]),
    commission.LIVE_CLICKS: (commission.maintain_weekly_clicks, [CLICKS.table]),
    commission.LIVE_COMMISSION: (
        commission.maintain_reported_commission,
        [NETWORK.table, MANUAL.table, CLICKS.table],
    ),
}
