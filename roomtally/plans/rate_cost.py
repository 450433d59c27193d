"""Job that computes the best rate, price tier and cost for each room type."""

from roomtally.operators.rates import compute_best_rates, with_costs
from roomtally.plans.reporting import job
from roomtally.schema import BEST_RATES, CLEAN_BOOKINGS, ROOM_COSTS, ROOM_TYPE_KEYS
from roomtally.scratch import released_afterwards
from roomtally.sources.tables import LoadReport, TableStore


@job("rates and costs")
@released_afterwards()
def run_rate_cost(store: TableStore) -> list[LoadReport]:
    """Rebuild ``bar_by_roomtype`` and ``cpor`` from ``clean_bookings``."""
    rates_report = store.load(
        BEST_RATES, compute_best_rates(store.read(CLEAN_BOOKINGS))
    )
    costs = with_costs(store.read(BEST_RATES)).select(
        *ROOM_TYPE_KEYS, "cpor", "categoria"
    )
    return [rates_report, store.load(ROOM_COSTS, costs)]
