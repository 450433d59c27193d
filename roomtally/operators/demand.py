"""Demand analysis: room upgrades, stay patterns, price elasticity and dashboard subtotals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.bookings import (
    assigned_status,
    billable_nights,
    is_canceled,
    is_not_canceled,
    stay_pattern,
    stay_value,
)
from roomtally.functions.missing import is_positive
from roomtally.functions.numbers import safe_divide, sum_if
from roomtally.operators.cleaning import fill_by_type
from roomtally.operators.quantiles import compute_exact_quantiles

# Dashboard drill-down hierarchy below the chain-wide total.
DRILL_DOWN_COLUMNS = ("hotel", "arrival_date_year", "arrival_date_month")

# Below this sum of squares, prices do not vary enough to estimate elasticity.
_MIN_PRICE_VARIATION = 1e-6
_SLOPE_TOLERANCE = 1e-9


def upgrade_matrix(bookings: DataFrame) -> DataFrame:
    """Compute booking share and cancellation rate by hotel, reserved and assigned room type."""
    keys = ["hotel", "reserved_room_type", "assigned_room_type"]
    pair_counts = (
        fill_by_type(bookings)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("bookings"),
            F.count_if(is_canceled()).alias("cancellations"),
        )
    )
    reserved_total = F.sum("bookings").over(
        Window.partitionBy("hotel", "reserved_room_type")
    )
    return pair_counts.select(
        *keys,
        assigned_status().alias("assigned_status"),
        "bookings",
        safe_divide("bookings", reserved_total).alias("share_of_reserved"),
        safe_divide("cancellations", "bookings").alias("cancellation_rate"),
    )


def stay_pattern_mix(bookings: DataFrame) -> DataFrame:
    """Aggregate non-cancelled bookings by hotel, market segment and stay pattern."""
    keys = ["hotel", "market_segment", "stay_duration_bias"]
    non_canceled_df = fill_by_type(bookings.filter(is_not_canceled())).withColumn(
        "stay_duration_bias", stay_pattern()
    )
    totals = non_canceled_df.groupBy(*keys).agg(
        F.count("*").alias("bookings"),
        F.sum(billable_nights()).alias("room_nights"),
        F.sum(stay_value()).alias("revenue"),
    )
    medians = compute_exact_quantiles(
        non_canceled_df, keys, "lead_time", {"median_lead_time": 0.5}
    )
    night_share = safe_divide(
        "room_nights", F.sum("room_nights").over(Window.partitionBy("hotel"))
    )
    return totals.join(medians, keys).select(
        *totals.columns, night_share.alias("night_share"), "median_lead_time"
    )


def price_elasticity(bookings: DataFrame) -> DataFrame:
    """Estimate elasticity per hotel and segment as the slope of log bookings on log price.

    Each calendar week is compared only with the same week in other years. This controls for
    seasonality, which raises both demand and price and would otherwise confound the estimate.
    """
    segment_keys = ["hotel", "market_segment"]
    week_column = "arrival_date_week_number"
    is_valid = (
        is_not_canceled()
        & is_positive("adr")
        & (F.col("arrival_date_year") > 0)
        & (F.col(week_column) > 0)
    )
    slope = F.col("sxy") / F.col("sxx")
    return (
        fill_by_type(bookings.filter(is_valid))
        .groupBy(*segment_keys, week_column, "arrival_date_year")
        .agg(F.log(F.avg("adr")).alias("x"), F.log(F.count("*")).alias("y"))
        .groupBy(*segment_keys, week_column)
        .agg(
            F.count("*").alias("weeks"),
            F.regr_sxx("y", "x").alias("sxx"),
            F.regr_sxy("y", "x").alias("sxy"),
        )
        .groupBy(*segment_keys)
        .agg(*(F.sum(name).alias(name) for name in ("weeks", "sxx", "sxy")))
        .select(
            *segment_keys,
            "weeks",
            F.when(
                F.col("sxx") >= _MIN_PRICE_VARIATION,
                F.when(F.abs(slope) > _SLOPE_TOLERANCE, slope).otherwise(0.0),
            ).alias("elasticity"),
        )
    )


def compute_dashboard_totals(bookings: DataFrame) -> DataFrame:
    """Compute totals at every drill-down level, both per segment and across all segments.

    A null in a grouping column means "all". Bookings are pre-aggregated at the finest grain, so
    the eight grouping sets expand the aggregated rows instead of the raw bookings.
    """
    segment_column = "market_segment"
    measures = {
        "bookings": F.count("*"),
        "cancellations": F.count_if(is_canceled()),
        "room_nights": sum_if(is_not_canceled(), billable_nights()),
        "revenue": sum_if(is_not_canceled(), stay_value()),
        "lost_revenue": sum_if(is_canceled(), stay_value()),
    }
    preaggregated_df = (
        fill_by_type(bookings)
        .groupBy(*DRILL_DOWN_COLUMNS, segment_column, "country")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    levels = [
        DRILL_DOWN_COLUMNS[:depth] for depth in range(len(DRILL_DOWN_COLUMNS) + 1)
    ]
    grouping_sets = [
        [*level, *segment_keys]
        for level in levels
        for segment_keys in ((), (segment_column,))
    ]
    depth = sum(F.col(name).isNotNull().cast("bigint") for name in DRILL_DOWN_COLUMNS)
    return (
        preaggregated_df.groupingSets(
            grouping_sets, *DRILL_DOWN_COLUMNS, segment_column
        )
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            F.count_distinct("country").alias("countries"),
        )
        .select(depth.alias("group_depth"), "*")
    )
