"""Accounting job that computes deposit outcomes and cancellation losses net of deposits."""

from roomtally.operators.deposits import settle, compute_settlement_totals, unsettled
from roomtally.plans.incremental import CURRENT_BOOKINGS
from roomtally.plans.reporting import job
from roomtally.schema import BOOKING_DEPOSITS, BOOKING_DEPOSITS_SCHEMA
from roomtally.scratch import released_afterwards
from roomtally.sources.tables import LoadReport, TableStore

SETTLED_DEPOSITS = "settled_deposits"
DEPOSIT_TOTALS = "deposit_totals"
UNMATCHED_DEPOSITS = "unmatched_deposits"


@job("deposit settlement")
@released_afterwards()
def settle_deposits(
    source: TableStore, store: TableStore, bookings_table: str = CURRENT_BOOKINGS
) -> list[LoadReport]:
    """Settle the deposits in ``source`` against the bookings in ``store``.

    Overwrites three tables in ``store``: the settlements, their totals per hotel and outcome, and
    a quarantine of deposits with no matching booking. Unmatched deposits are retried on every run.
    """
    deposits = source.read(BOOKING_DEPOSITS, required=BOOKING_DEPOSITS_SCHEMA.names)
    load_report = store.load(
        SETTLED_DEPOSITS, settle(deposits, store.read(bookings_table))
    )
    settled = store.read(SETTLED_DEPOSITS)
    derived_tables = {
        DEPOSIT_TOTALS: compute_settlement_totals(settled),
        UNMATCHED_DEPOSITS: unsettled(deposits, settled),
    }
    return [load_report, *store.replace_all(derived_tables)]
