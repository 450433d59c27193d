"""Historical overbooking exposure and risk-based booking limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.functions.bookings import is_not_canceled
from roomtally.functions.dates import to_epoch_day
from roomtally.functions.distributions import max_trials_within_risk
from roomtally.operators.intervals import sum_overlapping_intervals
from roomtally.operators.joins import lookup_join
from roomtally.operators.occupancy import (
    explode_span_dates,
    explode_stay_nights,
    peak_count_and_date,
    build_occupancy_spans,
    compute_peak_capacity,
    build_stay_spans,
    get_valid_stays,
    with_capacity,
)
from roomtally.operators.pace import with_time_on_books
from roomtally.schema import ROOM_TYPE_KEYS, ROW_ID

# Standard allowance for controlled overbooking, as a percentage of capacity.
OVERSELL_PCT = 5
# Floating-point tolerance so that a probability equal to the accepted risk is not rejected.
_RISK_TOLERANCE = 1e-9


def compute_exposure(
    bookings: DataFrame, oversell_pct: int = OVERSELL_PCT
) -> DataFrame:
    """Find the hotel nights that were ever overbooked by more than ``oversell_pct`` percent.

    A night can only qualify if the total number of bookings ever made for it exceeds the limit, so
    the daily on-the-books history is rebuilt only for those few candidate nights.
    """
    stays = with_time_on_books(get_valid_stays(bookings))
    scaled_limit = (100 + oversell_pct) * F.col("capacity")

    hotel_spans = build_stay_spans(
        stays, ["hotel"], ever_sold=F.lit(1), rooms_occupied=is_not_canceled()
    )
    candidate_spans = with_capacity(hotel_spans, ["hotel"]).filter(
        (F.col("capacity") > 0) & (100 * F.col("ever_sold") > scaled_limit)
    )
    nights = explode_stay_nights(stays).select(
        ROW_ID, "hotel", "stay_date", "booked_day", "released_day"
    )
    sales = lookup_join(
        nights, explode_span_dates(candidate_spans), ["hotel", "stay_date"], "inner"
    )

    night_keys = ["hotel", "stay_date", "capacity", "rooms_occupied"]
    start = F.col("booked_day")
    end = F.least("released_day", to_epoch_day("stay_date") + 1)
    on_books_spans = sum_overlapping_intervals(
        sales.filter(start < end), night_keys, start, end, {"on_books": F.lit(1)}
    )
    peak, peak_day = peak_count_and_date("on_books")
    return (
        on_books_spans.groupBy(*night_keys)
        .agg(peak.alias("peak_on_books"), peak_day.alias("peak_day"))
        .filter(100 * F.col("peak_on_books") > scaled_limit)
        .select(
            "hotel",
            "stay_date",
            "capacity",
            "peak_on_books",
            "peak_day",
            "rooms_occupied",
        )
    )


def compute_booking_limits(bookings: DataFrame, risk: float = 0.01) -> DataFrame:
    """Compute the nightly booking limit for each room type.

    Assumes guests show up independently at the room type's historical show rate. The limit is the
    largest number of bookings for which the probability of exceeding capacity is at most ``risk``.
    """
    show_rates = (
        get_valid_stays(bookings)
        .groupBy(*ROOM_TYPE_KEYS)
        .agg((F.count_if(is_not_canceled()) / F.count("*")).alias("show_rate"))
    )
    capacity = F.col("capacity")
    limit = max_trials_within_risk(capacity, F.col("show_rate"), risk + _RISK_TOLERANCE)
    allows_oversell = 100 * F.col("booking_limit") >= (100 + OVERSELL_PCT) * capacity
    return (
        compute_peak_capacity(build_occupancy_spans(bookings), "capacity")
        .join(show_rates, list(ROOM_TYPE_KEYS))
        .withColumn("booking_limit", limit)
        .withColumn("five_pct_safe", allows_oversell)
    )
