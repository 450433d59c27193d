"""Jobs that publish an extract, a watchlist or a quarantine table for downstream consumers."""

import logging
from datetime import date

from roomtally.learning.watchlist import RESALE_DAYS, rank_open_bookings
from roomtally.operators.demand import compute_dashboard_totals
from roomtally.operators.validation import get_booking_rules, find_invalid_bookings
from roomtally.plans.reporting import job
from roomtally.schema import RAW_BOOKINGS
from roomtally.scratch import released_afterwards
from roomtally.sources.tables import LoadReport, TableStore

log = logging.getLogger(__name__)

DASHBOARD = "dashboard_extract"
INVALID_BOOKINGS = "invalid_bookings"
WATCHLIST = "resale_watchlist"


@job("dashboard extract")
@released_afterwards()
def publish_dashboard(source: TableStore, target: TableStore) -> LoadReport:
    """Overwrite the extract used by the operations dashboard."""
    return target.load(DASHBOARD, compute_dashboard_totals(source.read(RAW_BOOKINGS)))


@job("resale watchlist")
@released_afterwards()
def publish_watchlist(
    source: TableStore,
    target: TableStore,
    cutoff: date,
    resale_days: int = RESALE_DAYS,
    bookings_table: str = RAW_BOOKINGS,
) -> LoadReport:
    """Overwrite the watchlist of open bookings that hotels should reconfirm first."""
    bookings = source.read(bookings_table)
    return target.load(WATCHLIST, rank_open_bookings(bookings, cutoff, resale_days))


@job("validation")
def validate_bookings(source: TableStore, target: TableStore) -> dict[str, int]:
    """Quarantine invalid raw bookings and return the violation count for each rule."""
    target.load(INVALID_BOOKINGS, find_invalid_bookings(source.read(RAW_BOOKINGS)))
    violations_by_rule = target.read(INVALID_BOOKINGS).groupBy("rule_name").count()
    counts = dict.fromkeys(get_booking_rules(), 0) | dict(violations_by_rule.collect())
    log.info("Bookings that break each rule: %s", counts)
    return counts
