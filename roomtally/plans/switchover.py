"""Zero-downtime migration of the clean table to a new name."""

from collections.abc import Callable

from roomtally.errors import InvalidLocationError
from roomtally.operators.duplicates import DuplicateGuard
from roomtally.plans.etl import EtlReport, run_etl
from roomtally.plans.reporting import job
from roomtally.schema import CLEAN_BOOKINGS, RAW_BOOKINGS
from roomtally.sources.tables import TableStore


@job("switchover")
def switch_clean_table(
    store: TableStore,
    new_table: str,
    old_table: str = CLEAN_BOOKINGS,
    source_table: str = RAW_BOOKINGS,
    guard: DuplicateGuard = DuplicateGuard(),
    before_drop: Callable[[], None] = lambda: None,
) -> EtlReport:
    """Build the clean table as ``new_table``, verify it, then drop ``old_table``.

    The ``before_drop`` hook runs while both tables exist. The old table is kept if the hook raises,
    the load fails or the row count does not match. A missing old table is not an error, so the job
    is safe to rerun.
    """
    # Table names are case-insensitive in the catalog and in databases.
    if len({name.lower() for name in (source_table, old_table, new_table)}) < 3:
        raise InvalidLocationError(
            "The raw, the old and the new table need different names"
        )
    report = run_etl(store, store, guard, source_table, new_table)
    before_drop()
    store.drop(old_table)
    return report
