"""Main ETL job that transforms raw bookings into the clean table used by downstream jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from roomtally.errors import RowCountError, InvalidLocationError
from roomtally.functions.bookings import is_direct_transient
from roomtally.operators.cleaning import (
    CleaningReport,
    clean,
    cleaning_count_aggs,
    build_cleaning_report,
    compute_group_medians,
)
from roomtally.operators.duplicates import (
    DuplicateGuard,
    DuplicateReport,
    deduplicate_bookings,
)
from roomtally.operators.features import add_features
from roomtally.operators.seasons import attach_seasons
from roomtally.plans.reporting import job
from roomtally.schema import CLEAN_BOOKINGS, RAW_BOOKINGS, RAW_BOOKINGS_SCHEMA
from roomtally.scratch import released_afterwards, staged
from roomtally.session import run_concurrently
from roomtally.sources.tables import LoadReport, TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EtlReport:
    cleaning: CleaningReport
    duplicates: DuplicateReport
    load: LoadReport
    elapsed_seconds: float


def report_cleaning(raw: DataFrame) -> CleaningReport:
    report = build_cleaning_report(raw)
    log.info("%s", report)
    return report


def clean_and_deduplicate(
    raw: DataFrame, guard: DuplicateGuard = DuplicateGuard()
) -> tuple[DataFrame, DuplicateReport]:
    """Clean bookings, then drop duplicates caused by the form bug. Medians include duplicates."""
    return deduplicate_bookings(clean(raw), guard, sizes=raw.selectExpr("1L AS n"))


def enrich(bookings: DataFrame) -> DataFrame:
    """Add derived features and a season label computed from the same bookings."""
    return attach_seasons(add_features(bookings))


def run_etl(
    source: TableStore,
    target: TableStore,
    guard: DuplicateGuard = DuplicateGuard(),
    source_table: str = RAW_BOOKINGS,
    target_table: str = CLEAN_BOOKINGS,
) -> EtlReport:
    """Clean, deduplicate and enrich the raw bookings, then overwrite the target table.

    ``guard`` sets the duplicate removal threshold and whether exceeding it is approved.
    """
    with job("etl") as elapsed, released_afterwards():
        if (str(source), source_table) == (str(target), target_table):
            raise InvalidLocationError(f"Cleaning {source_table} must not replace it")
        raw = source.read(source_table, required=RAW_BOOKINGS_SCHEMA.names)
        (dedup_candidates, cleaning_report), medians = run_concurrently(
            source.spark,
            lambda: _get_dedup_candidates_and_report(raw),
            lambda: compute_group_medians(raw),
        )
        row_count_df = source.spark.sql(
            "SELECT bigint(?) AS n", args=[cleaning_report.rows]
        )
        deduplicated, dedup_report = deduplicate_bookings(
            clean(raw, medians),
            guard,
            row_count_df,
            self_booked=clean(dedup_candidates, medians),
        )
        load_report = target.load(target_table, enrich(deduplicated))
        if load_report.rows_stored != dedup_report.rows_out:
            raise RowCountError(
                f"{dedup_report.rows_out} bookings remained, but {load_report.rows_stored} were stored"
            )
        return EtlReport(cleaning_report, dedup_report, load_report, elapsed())


def _get_dedup_candidates_and_report(
    raw: DataFrame,
) -> tuple[DataFrame, CleaningReport]:
    """Stage the deduplication candidates and collect cleaning metrics in a single pass.

    The pass has no shuffle, so Spark does not double-count metrics from retried tasks.
    """
    observation = Observation()
    candidates = staged(
        raw.observe(observation, *cleaning_count_aggs(raw)).filter(
            is_direct_transient()
        )
    )
    report = CleaningReport(**observation.get)
    log.info("%s", report)
    return candidates, report
