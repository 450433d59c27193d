"""Booking pace: pickup curves and remaining cancellation risk in the days before a stay."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.bookings import is_canceled, is_not_canceled
from roomtally.functions.dates import (
    arrival_date,
    to_epoch_day,
    days_within_month,
    parse_iso_date,
)
from roomtally.operators.cleaning import STATUS_DATE, fill_by_type
from roomtally.operators.intervals import explode_spans, sum_overlapping_intervals
from roomtally.operators.occupancy import explode_stay_months, get_valid_stays

# Snapshot horizons for on-the-books counts, in days before the stay night.
HORIZONS = (180, 90, 60, 30, 14, 7, 0)


def with_time_on_books(bookings: DataFrame) -> DataFrame:
    """Add ``booked_day`` and ``released_day`` as epoch days to rows with an ``arrival_day``.

    ``released_day`` is the status date of a cancelled booking, its first day off the books, and is
    null for other bookings. Cancellations without a parseable status date are dropped.
    """
    return bookings.withColumns(
        {
            "booked_day": F.col("arrival_day") - F.greatest("lead_time", F.lit(0)),
            "released_day": F.when(
                is_canceled(), to_epoch_day(parse_iso_date(STATUS_DATE))
            ),
        }
    ).filter(is_not_canceled() | F.col("released_day").isNotNull())


def compute_pickup_curves(
    bookings: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute on-the-books room-nights and pickup per hotel, month and horizon.

    At a given horizon a stay's on-the-books nights are consecutive, so they are counted from the
    interval bounds instead of being exploded into one row per night.
    """
    horizons_desc = sorted(set(horizons), reverse=True)

    def count_nights_on_books(days: int) -> Column:
        start = F.greatest("arrival_day", F.col("booked_day") + days)
        end = F.least("departure_day", F.col("released_day") + days)
        return days_within_month("month_start", start, end)

    totals = (
        explode_stay_months(with_time_on_books(get_valid_stays(bookings)))
        .groupBy("hotel", "month_start")
        .agg(
            *(
                F.sum(count_nights_on_books(days)).alias(f"at_{days}")
                for days in horizons_desc
            )
        )
    )
    counts = [F.col(f"at_{days}") for days in horizons_desc]
    curve_points = [
        F.struct(
            F.lit(days).cast("bigint").alias("days_before"),
            count.alias("rooms_on_books"),
            (count - prev_count).alias("pickup"),
        )
        for days, count, prev_count in zip(
            horizons_desc, counts, [F.lit(None), *counts]
        )
    ]
    return totals.select("hotel", "month_start", F.inline(F.array(*curve_points)))


def remaining_risk(bookings: DataFrame, max_risk_pct: int = 10) -> DataFrame:
    """Compute the share of open bookings later cancelled, per hotel and day before arrival.

    ``past_no_return`` is true if the share stays at or below ``max_risk_pct`` through arrival.
    """
    with_arrival = fill_by_type(bookings).withColumn(
        "arrival_day", to_epoch_day(arrival_date())
    )
    lead_days = F.col("arrival_day") - F.col("booked_day")
    notice_days = F.least(
        F.greatest(F.col("arrival_day") - F.col("released_day"), F.lit(0)), lead_days
    )
    spans = sum_overlapping_intervals(
        with_time_on_books(with_arrival.dropna(subset="arrival_day")),
        ["hotel"],
        start=notice_days,
        end=lead_days + 1,
        weights={"open_bookings": F.lit(1), "later_canceled": is_canceled()},
    )
    open_bookings = F.col("open_bookings")
    canceled = F.col("later_canceled")
    to_arrival_window = Window.partitionBy("hotel").orderBy("span_start")
    stays_low_risk = F.bool_and(100 * canceled <= max_risk_pct * open_bookings).over(
        to_arrival_window
    )
    return explode_spans(
        spans.withColumn("past_no_return", stays_low_risk), "days_before"
    ).select(
        "hotel",
        "days_before",
        open_bookings,
        canceled,
        (canceled / open_bookings).alias("remaining_risk"),
        "past_no_return",
    )
