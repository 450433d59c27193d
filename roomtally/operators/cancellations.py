"""Cancellation drivers and their revenue impact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.bookings import (
    billable_nights,
    is_canceled,
    is_not_canceled,
    lead_band,
    stay_value,
)
from roomtally.functions.dates import arrival_date
from roomtally.functions.numbers import safe_divide, sum_if
from roomtally.operators.cleaning import fill_by_type
from roomtally.operators.occupancy import (
    explode_stay_nights,
    get_valid_stays,
    with_capacity,
)
from roomtally.schema import ROOM_TYPE_KEYS


def booking_count_aggs() -> list[Column]:
    """Return aggregate expressions that count ``bookings`` and ``cancellations``."""
    return [
        F.count("*").alias("bookings"),
        F.count_if(is_canceled()).alias("cancellations"),
    ]


def compute_revenue_loss(bookings: DataFrame) -> DataFrame:
    """Compute cancelled revenue and its effect on ADR per hotel and arrival month."""
    potential_revenue = F.sum(stay_value())
    lost_revenue = sum_if(is_canceled(), stay_value())
    achieved_adr = safe_divide(
        sum_if(is_not_canceled(), stay_value()),
        sum_if(is_not_canceled(), billable_nights()),
    )
    return (
        fill_by_type(bookings)
        .withColumn("month_start", F.trunc(arrival_date(), "month"))
        .dropna(subset="month_start")
        .groupBy("hotel", "month_start")
        .agg(
            *booking_count_aggs(),
            potential_revenue.alias("potential_revenue"),
            lost_revenue.alias("lost_revenue"),
            safe_divide(lost_revenue, potential_revenue).alias("lost_share"),
            safe_divide(potential_revenue, F.sum(billable_nights())).alias(
                "booked_adr"
            ),
            achieved_adr.alias("achieved_adr"),
        )
    )


def compute_empty_room_cost(bookings: DataFrame) -> DataFrame:
    """Compute unsold cancelled room nights and their opportunity cost per hotel and month.

    A cancelled night that was resold costs nothing, so each date's count is capped at the number
    of vacant rooms of that room type.
    """
    daily_occupancy = (
        explode_stay_nights(get_valid_stays(bookings))
        .groupBy(*ROOM_TYPE_KEYS, "stay_date")
        .agg(
            F.count_if(is_not_canceled()).alias("rooms_occupied"),
            F.count_if(is_canceled()).alias("canceled"),
            F.avg(F.when(is_canceled(), F.col("adr"))).alias("canceled_rate"),
        )
    )
    empty_rooms = F.least("canceled", F.col("capacity") - F.col("rooms_occupied"))
    return (
        with_capacity(daily_occupancy)
        .filter("canceled > 0")
        .groupBy("hotel", F.trunc("stay_date", "month").alias("month_start"))
        .agg(
            F.sum("canceled").alias("canceled_nights"),
            F.sum(empty_rooms).alias("empty_nights"),
            F.sum(empty_rooms * F.col("canceled_rate")).alias("opportunity_cost"),
        )
    )


def aggregate_by_lead_time(bookings: DataFrame) -> DataFrame:
    """Aggregate cancellations by hotel, market segment and lead time band."""
    hotel_cancellations = F.sum("cancellations").over(Window.partitionBy("hotel"))
    return (
        fill_by_type(bookings)
        .groupBy("hotel", "market_segment", lead_band().alias("lead_band"))
        .agg(*booking_count_aggs())
        .withColumns(
            {
                "cancellation_rate": safe_divide("cancellations", "bookings"),
                "share_of_cancellations": safe_divide(
                    "cancellations", hotel_cancellations
                ),
            }
        )
    )


def compute_deposit_effect(bookings: DataFrame) -> DataFrame:
    """Compute booking volume and cancellations per hotel and deposit policy.

    A policy may have a high cancellation rate only because it is used in high-risk segments.
    ``expected_rate`` is the rate predicted by its segment mix alone.
    """
    segment_totals = (
        fill_by_type(bookings)
        .groupBy("hotel", "deposit_type", "market_segment")
        .agg(
            *booking_count_aggs(),
            sum_if(is_not_canceled(), stay_value()).alias("kept_revenue"),
        )
    )
    segment_window = Window.partitionBy("hotel", "market_segment")
    segment_rate = F.sum("cancellations").over(segment_window) / F.sum("bookings").over(
        segment_window
    )
    total_bookings = F.sum("bookings")
    total_cancellations = F.sum("cancellations")
    return (
        segment_totals.withColumn(
            "hotel_bookings", total_bookings.over(Window.partitionBy("hotel"))
        )
        .withColumn("expected", F.col("bookings") * segment_rate)
        .groupBy("hotel", "deposit_type")
        .agg(
            total_bookings.alias("bookings"),
            total_cancellations.alias("cancellations"),
            (total_bookings / F.max("hotel_bookings")).alias("booking_share"),
            (total_cancellations / total_bookings).alias("cancellation_rate"),
            (F.sum("expected") / total_bookings).alias("expected_rate"),
            (F.sum("kept_revenue") / total_bookings).alias("kept_revenue_per_booking"),
        )
    )
