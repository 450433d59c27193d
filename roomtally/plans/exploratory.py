"""Variant of the cleaning job that exports CSV for exploratory analysis.

It fills only columns where a missing value has a clear meaning, drops near-duplicates without
a threshold check, casts flags to booleans and groups stays into four categories.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roomtally.operators.cleaning import (
    cast_flags,
    fill_missing_values,
    parse_status_date,
)
from roomtally.operators.duplicates import drop_flagged, flag_near_copies
from roomtally.operators.features import add_exploratory_features
from roomtally.operators.seasons import attach_seasons
from roomtally.plans.reporting import job
from roomtally.schema import RAW_BOOKINGS, RAW_BOOKINGS_SCHEMA
from roomtally.scratch import released_afterwards
from roomtally.sources.csv_files import read_export, write_csv
from roomtally.sources.tables import TableStore, write_and_count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportReport:
    rows_read: int
    rows_removed: int
    rows_kept: int


def build_exploratory_bookings(raw: DataFrame) -> DataFrame:
    return (
        fill_missing_values(raw)
        .transform(flag_near_copies)
        .transform(drop_flagged)
        .transform(cast_flags)
        .transform(parse_status_date)
        .transform(add_exploratory_features)
        .transform(attach_seasons)
    )


@job("exploratory export")
@released_afterwards()
def export_for_analysts(
    source: TableStore, folder: str
) -> tuple[DataFrame, ExportReport]:
    """Overwrite the CSV export in ``folder``, then read it back and return it with row counts."""
    raw = source.read(RAW_BOOKINGS, required=RAW_BOOKINGS_SCHEMA.names)
    bookings = build_exploratory_bookings(raw)
    rows_read = raw.count()
    rows_written = write_and_count(bookings, lambda df: write_csv(df, folder))
    report = ExportReport(
        rows_read=rows_read,
        rows_removed=rows_read - rows_written,
        rows_kept=rows_written,
    )
    log.info("%s", report)
    return read_export(source.spark, folder, bookings.schema), report
