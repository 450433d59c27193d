"""Occupancy, capacity and booking pace queries over the raw bookings."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.operators import occupancy, overbooking, pace
from roomtally.queries import shared_sql as sql
from roomtally.queries.inputs import raw_bookings

_WITH_CAPACITY = (
    f"(FROM {sql.OCCUPANCY} JOIN {sql.CAPACITIES} USING (hotel, room_type))"
)
_HOTEL_NIGHTS = f"""(SELECT hotel, stay_date, sum(rooms_occupied)::BIGINT AS rooms
    FROM {sql.OCCUPANCY} GROUP BY ALL)"""
_HOTEL_CAPACITY = f"""(SELECT hotel, count(*) AS room_types, sum(capacity)::BIGINT AS capacity
    FROM {sql.CAPACITIES} GROUP BY hotel)"""
_NIGHTS_ON_BOOKS = f"""(SELECT hotel, stay_date, is_canceled,
        arrival - greatest(lead_time, 0)::INT AS booked_on,
        if(is_canceled = 0, DATE 'infinity', {sql.STATUS_DATE}) AS released_on
    FROM {sql.STAY_NIGHTS} WHERE released_on IS NOT NULL)"""


def room_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-cancelled booking and stay night, with the assigned room type."""
    return occupancy.room_nights(raw_bookings(spark, data_dir))


ROOM_NIGHTS_SQL = f"""
SELECT row_id, hotel, room_type, stay_date FROM {sql.STAY_NIGHTS} WHERE is_canceled = 0
"""


def daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupied rooms per hotel, room type and night."""
    return occupancy.daily_occupancy(raw_bookings(spark, data_dir))


DAILY_OCCUPANCY_SQL = f"SELECT * FROM {sql.OCCUPANCY}"


def days_at_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each room type's days at peak occupancy to assess the peak as a capacity estimate."""
    return occupancy.compute_peak_frequency(raw_bookings(spark, data_dir))


DAYS_AT_PEAK_SQL = f"""
SELECT hotel, room_type, capacity AS capacidad_simulada,
    count(*) FILTER (rooms_occupied = capacity) AS days_at_peak,
    min(stay_date) FILTER (rooms_occupied = capacity) AS first_peak_date,
    max(stay_date) FILTER (rooms_occupied = capacity) AS last_peak_date,
    max(rooms_occupied) FILTER (rooms_occupied < capacity) AS next_level, count(*) AS occupied_days
FROM {_WITH_CAPACITY} GROUP BY 1, 2, 3
"""


def hotel_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's peak occupancy night and the sum of its room type peaks."""
    return occupancy.compute_hotel_peaks(raw_bookings(spark, data_dir))


HOTEL_PEAK_OCCUPANCY_SQL = f"""
SELECT hotel, rooms AS peak_rooms, stay_date AS peak_date, room_types, capacity AS summed_capacity
FROM {_HOTEL_NIGHTS} JOIN {_HOTEL_CAPACITY} USING (hotel)
QUALIFY row_number() OVER (PARTITION BY hotel ORDER BY rooms DESC, stay_date) = 1
"""


def occupancy_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily occupancy per hotel with 7-day rolling and prior-year values."""
    return occupancy.build_occupancy_calendar(raw_bookings(spark, data_dir))


OCCUPANCY_CALENDAR_SQL = f"""
WITH dates AS (
    SELECT hotel, min(stay_date) + unnest(range(max(stay_date) - min(stay_date) + 1))::INT
        AS stay_date
    FROM {_HOTEL_NIGHTS} GROUP BY hotel)
SELECT hotel, stay_date, coalesce(rooms, 0) AS rooms_occupied, capacity,
    rooms_occupied / capacity AS occupancy_rate,
    avg(occupancy_rate) OVER (by_date ROWS 6 PRECEDING) AS rate_7d,
    lag(rooms_occupied, 364) OVER by_date AS rooms_last_year
FROM dates LEFT JOIN {_HOTEL_NIGHTS} USING (hotel, stay_date) JOIN {_HOTEL_CAPACITY} USING (hotel)
WINDOW by_date AS (PARTITION BY hotel ORDER BY stay_date)
"""


def monthly_revpar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy rate, achieved ADR and revenue per available room by hotel and month."""
    return occupancy.compute_monthly_revpar(raw_bookings(spark, data_dir))


MONTHLY_REVPAR_SQL = f"""
WITH sales AS (
    SELECT hotel, date_trunc('month', stay_date)::DATE AS month_start, count(*) AS sold,
        sum(adr) AS earned
    FROM {sql.STAY_NIGHTS} WHERE is_canceled = 0 GROUP BY ALL
), months AS (
    SELECT hotel,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM sales GROUP BY hotel)
SELECT hotel, month_start, coalesce(sold, 0) AS rooms_sold,
    day(last_day(month_start)) * capacity AS rooms_available, coalesce(earned, 0) AS room_revenue,
    rooms_sold / rooms_available AS occupancy_rate, earned / sold AS achieved_adr,
    room_revenue / rooms_available AS revpar
FROM months LEFT JOIN sales USING (hotel, month_start) JOIN {_HOTEL_CAPACITY} USING (hotel)
"""


def inventory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive nights when a room type was at least 90% occupied."""
    return occupancy.find_high_occupancy_periods(raw_bookings(spark, data_dir))


INVENTORY_ALERTS_SQL = f"""
SELECT hotel, room_type, min(stay_date) AS first_date, max(stay_date) AS last_date,
    count(*) AS nights, count(*) FILTER (rooms_occupied = capacity) AS sold_out_nights, capacity
FROM (SELECT *,
        stay_date - row_number() OVER (PARTITION BY hotel, room_type ORDER BY stay_date)::INT AS run
    FROM {_WITH_CAPACITY} WHERE 10 * rooms_occupied >= 9 * capacity)
GROUP BY hotel, room_type, capacity, run
"""


def occupancy_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and peak occupancy rate of each booking's room type during its stay."""
    return occupancy.compute_stay_density(raw_bookings(spark, data_dir))


OCCUPANCY_DENSITY_SQL = f"""
SELECT row_id, count(*) AS nights, avg(coalesce(rooms_occupied, 0) / capacity) AS mean_density,
    max(coalesce(rooms_occupied, 0) / capacity) AS peak_density
FROM {sql.STAY_NIGHTS} LEFT JOIN {sql.OCCUPANCY} USING (hotel, room_type, stay_date)
LEFT JOIN {sql.CAPACITIES} USING (hotel, room_type) GROUP BY row_id
"""


def pickup_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute room-night pickup curves per hotel and month, net of cancellations."""
    return pace.compute_pickup_curves(raw_bookings(spark, data_dir))


PICKUP_CURVES_SQL = f"""
WITH readings AS (
    SELECT hotel, date_trunc('month', stay_date)::DATE AS month_start, ahead::BIGINT AS days_before,
        count(*) FILTER (booked_on <= stay_date - ahead AND stay_date - ahead < released_on)
            AS rooms_on_books
    FROM (SELECT *, unnest([180, 90, 60, 30, 14, 7, 0]) AS ahead FROM {_NIGHTS_ON_BOOKS})
    GROUP BY 1, 2, 3)
SELECT *, rooms_on_books - lag(rooms_on_books)
    OVER (PARTITION BY hotel, month_start ORDER BY days_before DESC) AS pickup
FROM readings
"""


def overbooking_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nights for which a hotel was overbooked by more than 5% at any point."""
    return overbooking.compute_exposure(raw_bookings(spark, data_dir))


OVERBOOKING_EXPOSURE_SQL = f"""
WITH held AS MATERIALIZED (FROM {_NIGHTS_ON_BOOKS}), nights AS (
    SELECT hotel, stay_date, count(*) FILTER (is_canceled = 0) AS rooms_occupied,
        max(rooms_occupied) OVER (PARTITION BY hotel) AS capacity
    FROM held GROUP BY 1, 2
), readings AS (
    SELECT hotel, stay_date, read_on, count(*) AS on_books
    FROM (SELECT DISTINCT hotel, stay_date, booked_on AS read_on FROM held)
    JOIN held USING (hotel, stay_date) WHERE booked_on <= read_on AND read_on < released_on
    GROUP BY ALL)
SELECT hotel, stay_date, capacity, on_books AS peak_on_books, read_on AS peak_day, rooms_occupied
FROM readings JOIN nights USING (hotel, stay_date)
WHERE capacity > 0 AND 100 * on_books > 105 * capacity
QUALIFY row_number() OVER (PARTITION BY hotel, stay_date ORDER BY on_books DESC, read_on) = 1
"""


def overbooking_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room type's booking limit for at most a 1% risk of turning a guest away."""
    return overbooking.compute_booking_limits(raw_bookings(spark, data_dir))


# More than ``capacity`` of n guests show up exactly when arrival ``capacity + 1`` is among those n.
# The risk is therefore a negative binomial CDF: the cumulative sum of the probability that
# guest n is that arrival.
OVERBOOKING_LIMITS_SQL = f"""
WITH types AS (
    SELECT hotel, assigned_room_type AS room_type, avg((is_canceled = 0)::INT) AS show_rate
    FROM {sql.with_valid_arrival(sql.FILLED)} WHERE {sql.NIGHTS} > 0 GROUP BY ALL
), trials AS (
    SELECT *, unnest(range(capacity, ceil((capacity + 1) / show_rate)::BIGINT + 2)) AS n
    FROM types JOIN {sql.CAPACITIES} USING (hotel, room_type)
), risks AS (
    SELECT *, sum(CASE WHEN n = capacity THEN 0 WHEN show_rate = 1 THEN 1 ELSE
        exp(lgamma(n) - lgamma(capacity + 1) - lgamma(n - capacity)
            + (capacity + 1) * ln(show_rate) + (n - capacity - 1) * ln(1 - show_rate)) END)
        OVER (PARTITION BY hotel, room_type ORDER BY n) AS risk
    FROM trials)
SELECT hotel, room_type, capacity, show_rate, max(n) AS booking_limit,
    100 * max(n) >= 105 * capacity AS five_pct_safe
FROM risks WHERE risk <= 0.01 + 1e-9 GROUP BY 1, 2, 3, 4
"""
