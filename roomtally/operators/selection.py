"""Column and row selection: projections, filters, previews and samples."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.functions.bookings import is_not_canceled, is_self_booked
from roomtally.operators.joins import lookup_join
from roomtally.operators.ranking import Ordering, with_global_row_number
from roomtally.schema import ROW_ID

# Maximum number of row IDs to push down as an IN filter; larger selections use a join.
_MAX_LISTED_IDS = 1000


def project(
    df: DataFrame,
    keep: Sequence[str] = ("*",),
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    constants: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Select, drop, rename and add constants, in that order. ``drop`` ignores missing columns."""
    renamed = df.select(*keep).drop(*drop).withColumnsRenamed(dict(rename or {}))
    return renamed.withColumns(
        {name: F.lit(value) for name, value in (constants or {}).items()}
    )


def filter_non_canceled(bookings: DataFrame) -> DataFrame:
    """Return the bookings that were not cancelled."""
    return bookings.filter(is_not_canceled())


def filter_self_booked(bookings: DataFrame) -> DataFrame:
    """Return direct bookings made by individual guests, with no agency or company."""
    return bookings.filter(is_self_booked())


def filter_by_hotel(bookings: DataFrame, hotel: str) -> DataFrame:
    """Return the bookings whose hotel name exactly matches ``hotel``."""
    return bookings.filter(F.col("hotel") == hotel)


def get_first_rows(df: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows by load order, with ``row_position`` as the first column."""
    first_rows = _take_ordered(df, [ROW_ID], count)
    return first_rows.select("row_position", *df.columns)


def sample_random_rows(df: DataFrame, count: int = 10, seed: int = 0) -> DataFrame:
    """Sample exactly ``count`` rows without replacement, or return all rows if there are fewer.

    The sample depends only on the seed and the row IDs, not on the table's physical layout.
    """
    random_order = [F.xxhash64(F.lit(seed).cast("bigint"), ROW_ID), ROW_ID]
    return _take_ordered(df, random_order, count).drop("row_position")


def _take_ordered(df: DataFrame, order_by: Ordering, count: int) -> DataFrame:
    """Find the first ``count`` rows by scanning only IDs, then fetch them from their row groups."""
    row_ids = df.select(ROW_ID)
    if count > _MAX_LISTED_IDS:
        numbered = with_global_row_number(row_ids, order_by).filter(
            F.col("row_position") <= count
        )
        return lookup_join(df, numbered, [ROW_ID], "inner")
    selected_ids = [row[ROW_ID] for row in row_ids.orderBy(*order_by).take(count)]
    position = F.array_position(
        F.lit(selected_ids).cast("array<bigint>"), F.col(ROW_ID)
    )
    return df.filter(F.col(ROW_ID).isin(selected_ids)).withColumn(
        "row_position", position
    )
