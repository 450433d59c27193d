"""Nightly room occupancy and inferred capacity.

The booking data has no room inventory. A room type's peak nightly occupancy is a lower bound on its
room count, so that peak, ``capacidad_simulada``, is used as its capacity.

Occupancy is computed as date spans with a constant count. Window functions run over spans or dates,
so their partition size is bounded by the date range rather than the number of bookings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.bookings import is_not_canceled, total_nights
from roomtally.functions.dates import (
    arrival_date,
    from_epoch_day,
    to_epoch_day,
    days_within_month,
    month_index,
    month_start,
)
from roomtally.functions.numbers import safe_divide, sum_if
from roomtally.operators.cleaning import fill_by_type
from roomtally.operators.intervals import (
    explode_spans,
    sum_overlapping_intervals,
    span_length,
)
from roomtally.operators.joins import lookup_join
from roomtally.schema import ROOM_TYPE_KEYS, ROW_ID

# Columns that define a booking's hotel, room type and stay dates.
STAY_COLUMNS = (
    "hotel",
    "assigned_room_type",
    "arrival_date_year",
    "arrival_date_month",
    "arrival_date_day_of_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
)

# A night has high occupancy at or above this percentage of a room type's capacity.
HIGH_OCCUPANCY_PCT = 90
# A 52-week offset keeps year-over-year comparisons on the same weekday.
_YOY_OFFSET_DAYS = 364
# Days per date bucket (the ``page`` column) of a room type's occupancy.
_BUCKET_DAYS = 32


def get_valid_stays(bookings: DataFrame) -> DataFrame:
    """Return bookings with a valid arrival date and at least one night, filling missing values.

    Adds ``room_type`` (the assigned type), and ``arrival_day`` and ``departure_day`` as epoch days.
    The departure day is exclusive.
    """
    arrival = F.col("arrival_day")
    return (
        fill_by_type(bookings)
        .filter(total_nights() > 0)
        .withColumn("arrival_day", to_epoch_day(arrival_date()))
        .filter(arrival.isNotNull())
        .withColumns(
            {
                "departure_day": arrival + total_nights(),
                "room_type": F.col("assigned_room_type"),
            }
        )
    )


def get_non_canceled_stays(bookings: DataFrame) -> DataFrame:
    """Return the valid stays that were not cancelled."""
    return get_valid_stays(bookings.filter(is_not_canceled()))


def undated_bookings(bookings: DataFrame) -> DataFrame:
    """Return non-cancelled bookings with a missing or invalid arrival date."""
    return bookings.filter(is_not_canceled() & arrival_date().isNull()).select(
        ROW_ID, *STAY_COLUMNS
    )


def explode_stay_nights(stays: DataFrame) -> DataFrame:
    """Explode each stay into one row per ``stay_date``."""
    days = F.explode(F.sequence("arrival_day", F.col("departure_day") - 1))
    return stays.withColumn("stay_date", days).withColumn(
        "stay_date", from_epoch_day("stay_date")
    )


def explode_stay_months(stays: DataFrame) -> DataFrame:
    """Explode each stay into one row per month (``month_start``) in which it has a night."""
    first_night = from_epoch_day("arrival_day")
    last_night = from_epoch_day(F.col("departure_day") - 1)
    months = F.explode(F.sequence(month_index(first_night), month_index(last_night)))
    return stays.withColumn("month", months).withColumn(
        "month_start", month_start(F.col("month"))
    )


def explode_span_dates(spans: DataFrame) -> DataFrame:
    """Explode each span of epoch days into one row per ``stay_date``."""
    return explode_spans(spans, "stay_date").withColumn(
        "stay_date", from_epoch_day("stay_date")
    )


def room_nights(bookings: DataFrame) -> DataFrame:
    """Return one row per booking and occupied night."""
    return explode_stay_nights(get_non_canceled_stays(bookings)).select(
        ROW_ID, *ROOM_TYPE_KEYS, "stay_date"
    )


def build_stay_spans(
    stays: DataFrame, keys: Sequence[str], **weights: Column
) -> DataFrame:
    """Build each key's spans of nights over which the summed stay weights are constant."""
    return sum_overlapping_intervals(
        stays, keys, F.col("arrival_day"), F.col("departure_day"), weights
    )


def build_occupancy_spans(bookings: DataFrame) -> DataFrame:
    """Build spans of nights with constant ``rooms_occupied`` per hotel and room type."""
    return build_stay_spans(
        get_non_canceled_stays(bookings), ROOM_TYPE_KEYS, rooms_occupied=F.lit(1)
    )


def daily_occupancy(bookings: DataFrame) -> DataFrame:
    """Return ``rooms_occupied`` per hotel, room type and date, omitting zero-occupancy dates."""
    dates = explode_span_dates(build_occupancy_spans(bookings))
    return dates.select(*ROOM_TYPE_KEYS, "stay_date", "rooms_occupied")


def compute_peak_capacity(
    occupancy: DataFrame, output_column: str = "capacidad_simulada"
) -> DataFrame:
    """Compute peak occupancy per hotel and room type from daily counts or spans."""
    return occupancy.groupBy(*ROOM_TYPE_KEYS).agg(
        F.max("rooms_occupied").alias(output_column)
    )


def with_capacity(spans: DataFrame, keys: Sequence[str] = ROOM_TYPE_KEYS) -> DataFrame:
    """Add each key's peak occupancy to its spans as ``capacity``."""
    return spans.withColumn(
        "capacity", F.max("rooms_occupied").over(Window.partitionBy(*keys))
    )


def is_high_occupancy(
    rooms_column: str, threshold_pct: int = HIGH_OCCUPANCY_PCT
) -> Column:
    return 100 * F.col(rooms_column) >= threshold_pct * F.col("capacity")


def compute_peak_frequency(bookings: DataFrame) -> DataFrame:
    """Compute how often and when each room type peaked, and its second-highest occupancy."""
    at_peak = F.col("rooms_occupied") == F.col("capacity")
    return (
        with_capacity(build_occupancy_spans(bookings))
        .groupBy(*ROOM_TYPE_KEYS)
        .agg(
            F.max("capacity").alias("capacidad_simulada"),
            sum_if(at_peak, span_length()).alias("days_at_peak"),
            from_epoch_day(F.min(F.when(at_peak, F.col("span_start")))).alias(
                "first_peak_date"
            ),
            from_epoch_day(F.max(F.when(at_peak, F.col("span_end") - 1))).alias(
                "last_peak_date"
            ),
            F.max(F.when(~at_peak, F.col("rooms_occupied"))).alias("next_level"),
            F.sum(span_length()).alias("occupied_days"),
        )
    )


def _compute_hotel_capacity(spans: DataFrame) -> DataFrame:
    """Count each hotel's ``room_types`` and sum their peaks as ``capacity``."""
    return (
        compute_peak_capacity(spans, "capacity")
        .groupBy("hotel")
        .agg(F.count("*").alias("room_types"), F.sum("capacity").alias("capacity"))
    )


def _aggregate_hotel_spans(spans: DataFrame, with_gaps: bool = False) -> DataFrame:
    """Roll up room type occupancy spans to hotel level."""
    weights = {"rooms_occupied": F.col("rooms_occupied")}
    return sum_overlapping_intervals(
        spans, ["hotel"], F.col("span_start"), F.col("span_end"), weights, with_gaps
    )


def peak_count_and_date(count_column: str) -> tuple[Column, Column]:
    """Return aggregate expressions for the peak count across spans and its earliest date."""
    first_peak_day = F.min_by(
        "span_start", F.struct(-F.col(count_column), "span_start")
    )
    return F.max(count_column), from_epoch_day(first_peak_day)


def compute_hotel_peaks(bookings: DataFrame) -> DataFrame:
    """Compute each hotel's peak night and the sum of its individual room type peaks."""
    spans = build_occupancy_spans(bookings)
    peak_rooms, peak_date = peak_count_and_date("rooms_occupied")
    hotel_peaks = (
        _aggregate_hotel_spans(spans)
        .groupBy("hotel")
        .agg(peak_rooms.alias("peak_rooms"), peak_date.alias("peak_date"))
    )
    hotel_capacity = _compute_hotel_capacity(spans).withColumnRenamed(
        "capacity", "summed_capacity"
    )
    return hotel_peaks.join(hotel_capacity, "hotel")


def build_occupancy_calendar(bookings: DataFrame) -> DataFrame:
    """Build a daily series from each hotel's first to last occupied night, with a 7-day mean rate."""
    spans = build_occupancy_spans(bookings)
    dates = explode_span_dates(
        _aggregate_hotel_spans(spans, with_gaps=True).join(
            _compute_hotel_capacity(spans), "hotel"
        )
    )
    date_window = Window.partitionBy("hotel").orderBy("stay_date")
    rooms = F.col("rooms_occupied")
    capacity = F.col("capacity")
    return dates.select(
        "hotel",
        "stay_date",
        rooms,
        capacity,
        (rooms / capacity).alias("occupancy_rate"),
        (F.avg(rooms).over(date_window.rowsBetween(-6, 0)) / capacity).alias("rate_7d"),
        F.lag(rooms, _YOY_OFFSET_DAYS).over(date_window).alias("rooms_last_year"),
    )


def compute_monthly_revpar(bookings: DataFrame) -> DataFrame:
    """Compute occupancy rate, achieved ADR and revenue per available room by hotel and month."""
    nights = days_within_month(
        "month_start", F.col("arrival_day"), F.col("departure_day")
    )
    sales = (
        explode_stay_months(get_non_canceled_stays(bookings))
        .groupBy("hotel", "month_start")
        .agg(
            F.sum(nights).alias("rooms_sold"),
            F.sum(nights * F.col("adr")).alias("room_revenue"),
        )
    )
    rooms_available = F.dayofmonth(F.last_day("month_start")) * F.col("capacity")
    return (
        _fill_month_gaps(sales, ["rooms_sold", "room_revenue"])
        .join(_compute_hotel_capacity(build_occupancy_spans(bookings)), "hotel")
        .select(
            "hotel",
            "month_start",
            "rooms_sold",
            rooms_available.alias("rooms_available"),
            "room_revenue",
            safe_divide("rooms_sold", rooms_available).alias("occupancy_rate"),
            safe_divide("room_revenue", "rooms_sold").alias("achieved_adr"),
            safe_divide("room_revenue", rooms_available).alias("revpar"),
        )
    )


def _fill_month_gaps(sales: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add a zero-filled row for each missing month between a hotel's first and last month."""
    source_month = month_index("month_start")
    month = F.col("month")
    next_month = F.lead(source_month).over(
        Window.partitionBy("hotel").orderBy("month_start")
    )
    return (
        sales.withColumn("until", F.coalesce(next_month - 1, source_month))
        .withColumn("month", F.explode(F.sequence(source_month, "until")))
        .withColumns(
            {
                name: F.when(month == source_month, F.col(name)).otherwise(0)
                for name in measures
            }
        )
        .select("hotel", month_start(month).alias("month_start"), *measures)
    )


def find_high_occupancy_periods(
    bookings: DataFrame, threshold_pct: int = HIGH_OCCUPANCY_PCT
) -> DataFrame:
    """Find each room type's runs of consecutive nights at or above ``threshold_pct`` occupancy."""
    high_occupancy = with_capacity(build_occupancy_spans(bookings)).filter(
        is_high_occupancy("rooms_occupied", threshold_pct)
    )
    # Gaps and islands: the date minus the cumulative night count is constant within each run.
    date_window = Window.partitionBy(*ROOM_TYPE_KEYS).orderBy("span_start")
    island_id = F.col("span_end") - F.sum(span_length()).over(date_window)
    sold_out = F.col("rooms_occupied") == F.col("capacity")
    return (
        high_occupancy.withColumn("_run", island_id)
        .groupBy(*ROOM_TYPE_KEYS, "_run")
        .agg(
            from_epoch_day(F.min("span_start")).alias("first_date"),
            from_epoch_day(F.max("span_end") - 1).alias("last_date"),
            F.sum(span_length()).alias("nights"),
            sum_if(sold_out, span_length()).alias("sold_out_nights"),
            F.max("capacity").alias("capacity"),
        )
        .drop("_run")
    )


def compute_stay_density(bookings: DataFrame) -> DataFrame:
    """Compute the room type's mean and peak occupancy rate during each stay, cancelled or not.

    Rather than being exploded into nights, each stay is joined to the date buckets it overlaps
    (usually one or two), and its occupancy sum and peak are read from their arrays.
    """
    stays = get_valid_stays(bookings)
    buckets = F.sequence(
        _day_bucket(F.col("arrival_day")), _day_bucket(F.col("departure_day") - 1)
    )
    stay_segments = stays.select(
        ROW_ID,
        *ROOM_TYPE_KEYS,
        "arrival_day",
        "departure_day",
        F.explode(buckets).alias("page")
    )
    segment_start = F.greatest("arrival_day", F.col("page") * _BUCKET_DAYS)
    nights = (
        F.least("departure_day", (F.col("page") + 1) * _BUCKET_DAYS) - segment_start
    )
    joined = lookup_join(
        stay_segments, _build_occupancy_buckets(stays), [*ROOM_TYPE_KEYS, "page"]
    ).withColumns(
        {
            "at": F.array_position("days", segment_start).cast("int"),
            "nights": nights.cast("int"),
        }
    )
    occupancy_sum = F.sum(
        F.expr("running[at + nights - 2] - running[at - 1] + rooms[at - 1]")
    )
    peak = F.max(F.array_max(F.slice("rooms", "at", "nights")))
    capacity = F.max("capacity")
    return joined.groupBy(ROW_ID).agg(
        F.sum("nights").alias("nights"),
        safe_divide(occupancy_sum / F.sum("nights"), capacity).alias("mean_density"),
        safe_divide(peak, capacity).alias("peak_density"),
    )


def _day_bucket(day: Column) -> Column:
    return F.floor(day / _BUCKET_DAYS)


def _build_occupancy_buckets(stays: DataFrame) -> DataFrame:
    """Build one row per room type and date bucket, with ``capacity`` and three parallel arrays.

    ``days`` holds the days covered by any stay, ``rooms`` the occupancy on each day, and
    ``running`` its cumulative sum.
    """
    spans = build_stay_spans(
        stays, ROOM_TYPE_KEYS, booked=F.lit(1), rooms_occupied=is_not_canceled()
    )
    rooms, day = F.col("rooms_occupied"), F.col("day")
    date_window = Window.partitionBy(*ROOM_TYPE_KEYS).orderBy("span_start")
    running_total = F.col("by_span_end") - rooms * (F.col("span_end") - 1 - day)
    nights = F.sort_array(
        F.collect_list(F.struct(day, rooms, running_total.alias("running")))
    )
    return (
        with_capacity(spans)
        .withColumn("by_span_end", F.sum(rooms * span_length()).over(date_window))
        .withColumn("day", F.explode(F.sequence("span_start", F.col("span_end") - 1)))
        .groupBy(*ROOM_TYPE_KEYS, "capacity", _day_bucket(day).alias("page"))
        .agg(
            nights["day"].alias("days"),
            nights["rooms_occupied"].alias("rooms"),
            nights["running"].alias("running"),
        )
    )
