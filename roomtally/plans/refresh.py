"""Jobs that rebuild all tables from the exports, or the clean table after appending a batch."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.operators.duplicates import DuplicateGuard
from roomtally.operators.joins import Lookup
from roomtally.operators.seasons import SEASON_KEYS, build_season_lookup
from roomtally.operators.updates import get_new_bookings
from roomtally.plans.etl import clean_and_deduplicate, run_etl
from roomtally.plans.ingest import ingest_exports
from roomtally.plans.inventory import run_inventory
from roomtally.plans.rate_cost import run_rate_cost
from roomtally.plans.reporting import job
from roomtally.schema import (
    BEST_RATES,
    CLEAN_BOOKINGS,
    INVENTORY,
    OCCUPANCY,
    RAW_BOOKINGS,
    ROOM_COSTS,
    ROOM_NIGHTS,
    ROW_ID,
)
from roomtally.scratch import checkpointed, staged
from roomtally.session import run_concurrently
from roomtally.sources.tables import TableStore

log = logging.getLogger(__name__)

REFRESHED_TABLES = (
    RAW_BOOKINGS,
    CLEAN_BOOKINGS,
    ROOM_NIGHTS,
    OCCUPANCY,
    INVENTORY,
    BEST_RATES,
    ROOM_COSTS,
)
REFRESH_STEPS = ("ingest", "etl", "inventory", "rates")


@job("full refresh")
def full_refresh(
    exports: str,
    store: TableStore,
    guard: DuplicateGuard = DuplicateGuard(),
    start_at: str = REFRESH_STEPS[0],
    archive: DataFrame | None = None,
) -> dict[str, object]:
    """Rebuild all seven tables from the CSV exports and return each step's report.

    Each step reads persisted upstream output and overwrites its own tables, so an interrupted run
    is safe to retry. Use ``start_at`` to skip completed steps. Exports restored from an ``archive``
    preserve its row order, which determines the record that deduplication keeps.
    """
    steps = {
        "ingest": lambda: ingest_exports(exports, store, archive),
        "etl": lambda: run_etl(store, store, guard),
        "inventory": lambda: run_inventory(store),
        "rates": lambda: run_rate_cost(store),
    }
    reports = {}
    for name in REFRESH_STEPS[REFRESH_STEPS.index(start_at) :]:
        try:
            reports[name] = steps[name]()
        except Exception:
            log.error(
                "The refresh stopped at step '%s' and can be started again from there",
                name,
            )
            raise
    return reports


@job("append and refresh")
def append_and_refresh(
    store: TableStore, delivery: DataFrame, guard: DuplicateGuard = DuplicateGuard()
) -> DataFrame:
    """Append a batch's new bookings to ``raw_bookings`` and rebuild ``clean_bookings``.

    Medians, duplicate groups and seasons depend on both existing and new rows, so the batch
    cannot be cleaned in isolation. Returns total and new booking counts, total potential revenue,
    and the current and previous season per hotel and month.
    """
    history = store.read(RAW_BOOKINGS)
    new_bookings, previous_seasons = run_concurrently(
        store.spark,
        lambda: staged(get_new_bookings(delivery, history).select(*history.columns)),
        lambda: _get_previous_seasons(store, guard),
    )
    store.load(RAW_BOOKINGS, new_bookings, "append")
    run_etl(store, store, guard)

    new_ids = Lookup(new_bookings.select(ROW_ID, F.lit(True).alias("is_new")), [ROW_ID])
    monthly_totals = (
        new_ids.join_to(store.read(CLEAN_BOOKINGS), unique=True)
        .groupBy(*SEASON_KEYS, "seasonality")
        .agg(
            F.count("*").alias("bookings"),
            F.count("is_new").alias("new_bookings"),
            F.sum("potencial_revenue").alias("potencial_revenue"),
        )
        .select(
            *SEASON_KEYS, "bookings", "new_bookings", "potencial_revenue", "seasonality"
        )
    )
    previous_labels = previous_seasons.withColumnRenamed(
        "seasonality", "previous_seasonality"
    )
    return monthly_totals.join(previous_labels, list(SEASON_KEYS), "left")


def _get_previous_seasons(store: TableStore, guard: DuplicateGuard) -> DataFrame:
    """Return pre-refresh seasons from the clean table, or from raw bookings if it is missing."""
    if store.exists(CLEAN_BOOKINGS):
        seasons = store.read(CLEAN_BOOKINGS).select(*SEASON_KEYS, "seasonality")
        return checkpointed(seasons.distinct())
    bookings, _ = clean_and_deduplicate(store.read(RAW_BOOKINGS), guard)
    return build_season_lookup(bookings).rows
