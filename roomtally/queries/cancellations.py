"""Queries for cancellation costs, cancellation drivers and significance tests."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.operators import cancellations, pace, statistics
from roomtally.operators.cleaning import cast_integers, fill_by_type
from roomtally.operators.features import add_features
from roomtally.queries import shared_sql as sql
from roomtally.queries.inputs import raw_bookings

_COUNT_EXPRS = (
    "count(*) AS bookings, count(*) FILTER (is_canceled != 0) AS cancellations"
)

_CORRELATION_COLUMNS = (
    "is_canceled",
    "lead_time",
    "adr",
    "total_nights",
    "total_guests",
    "potencial_revenue",
    "adr_per_guest",
    "lead_stay_ratio",
    "cancellation_ratio",
    "changes_per_night",
)


def cancellation_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue lost to cancellations and the achieved ADR per hotel and month."""
    return cancellations.compute_revenue_loss(raw_bookings(spark, data_dir))


CANCELLATION_REVENUE_LOSS_SQL = f"""
SELECT hotel, date_trunc('month', arrival)::DATE AS month_start, {_COUNT_EXPRS},
    sum({sql.VALUE}) AS potential_revenue,
    sum(if(is_canceled != 0, {sql.VALUE}, 0)) AS lost_revenue,
    if(potential_revenue > 0, lost_revenue / potential_revenue, NULL) AS lost_share,
    potential_revenue / nullif(sum({sql.BILLED_NIGHTS}), 0) AS booked_adr,
    sum({sql.VALUE}) FILTER (is_canceled = 0)
        / nullif(sum({sql.BILLED_NIGHTS}) FILTER (is_canceled = 0), 0) AS achieved_adr
FROM {sql.with_valid_arrival(sql.FILLED)} GROUP BY 1, 2
"""


def cancellation_empty_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opportunity cost of canceled nights, counting only rooms left unsold."""
    return cancellations.compute_empty_room_cost(raw_bookings(spark, data_dir))


CANCELLATION_EMPTY_ROOMS_SQL = f"""
WITH dates AS (
    SELECT hotel, stay_date, count(*) FILTER (is_canceled != 0) AS canceled,
        least(canceled, coalesce(capacity, 0) - count(*) FILTER (is_canceled = 0)) AS unsold,
        avg(adr) FILTER (is_canceled != 0) AS rate
    FROM {sql.STAY_NIGHTS} LEFT JOIN {sql.CAPACITIES} USING (hotel, room_type)
    GROUP BY hotel, room_type, stay_date, capacity)
SELECT hotel, date_trunc('month', stay_date)::DATE AS month_start,
    sum(canceled)::BIGINT AS canceled_nights, sum(unsold)::BIGINT AS empty_nights,
    sum(unsold * rate) AS opportunity_cost
FROM dates WHERE canceled > 0 GROUP BY 1, 2
"""


def cancellation_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations by hotel, market segment and lead time band."""
    return cancellations.aggregate_by_lead_time(raw_bookings(spark, data_dir))


CANCELLATION_BY_LEAD_TIME_SQL = f"""
SELECT hotel, market_segment, CASE WHEN lead_time <= 7 THEN '0-7' WHEN lead_time <= 30 THEN '8-30'
        WHEN lead_time <= 60 THEN '31-60' WHEN lead_time <= 90 THEN '61-90'
        WHEN lead_time <= 180 THEN '91-180' ELSE '181+' END AS lead_band,
    {_COUNT_EXPRS}, cancellations / bookings AS cancellation_rate,
    cancellations / nullif(sum(cancellations) OVER (PARTITION BY hotel), 0)
        AS share_of_cancellations
FROM {sql.FILLED} GROUP BY 1, 2, 3
"""


def point_of_no_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return remaining cancellation risk by days before arrival, flagged once it stays <= 10%."""
    return pace.remaining_risk(raw_bookings(spark, data_dir))


POINT_OF_NO_RETURN_SQL = f"""
WITH spans AS (
    SELECT hotel, is_canceled, greatest(lead_time, 0) AS booked_ahead,
        if(is_canceled = 0, 0, arrival - {sql.STATUS_DATE}) AS notice
    FROM {sql.with_valid_arrival(sql.FILLED)} WHERE notice IS NOT NULL
), open_days AS (
    SELECT hotel, is_canceled,
        unnest(generate_series(least(greatest(notice, 0), booked_ahead), booked_ahead))
            AS days_before
    FROM spans)
SELECT hotel, days_before, count(*) AS open_bookings,
    count(*) FILTER (is_canceled != 0) AS later_canceled,
    later_canceled / open_bookings AS remaining_risk,
    bool_and(10 * later_canceled <= open_bookings) OVER (PARTITION BY hotel ORDER BY days_before)
        AS past_no_return
FROM open_days GROUP BY 1, 2
"""


def deposit_policy_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and cancellations per deposit policy, with the rate its segments predict."""
    return cancellations.compute_deposit_effect(raw_bookings(spark, data_dir))


DEPOSIT_POLICY_EFFECT_SQL = f"""
SELECT hotel, deposit_type, {_COUNT_EXPRS},
    bookings / sum(bookings) OVER (PARTITION BY hotel) AS booking_share,
    cancellations / bookings AS cancellation_rate, avg(segment_rate) AS expected_rate,
    avg(if(is_canceled = 0, {sql.VALUE}, 0)) AS kept_revenue_per_booking
FROM (SELECT *, avg((is_canceled != 0)::INT) OVER (PARTITION BY hotel, market_segment)
    AS segment_rate FROM {sql.FILLED})
GROUP BY 1, 2
"""


def cancellation_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run per-hotel chi-square tests of cancellation vs. deposit policy and four other factors."""
    return statistics.run_cancellation_chi_square(raw_bookings(spark, data_dir))


def deposit_adr_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a per-hotel t-test of whether non-refundable bookings have a lower ADR than others."""
    return statistics.run_non_refundable_t_test(raw_bookings(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations among the derived features and the cancellation flag."""
    bookings = add_features(cast_integers(fill_by_type(raw_bookings(spark, data_dir))))
    return statistics.compute_correlations(bookings, _CORRELATION_COLUMNS)


FEATURE_CORRELATIONS_SQL = (
    f"WITH features AS MATERIALIZED {sql.with_features(sql.truncate_to_integers(sql.FILLED))} "
) + " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS bookings,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM features"""
    for a in _CORRELATION_COLUMNS
    for b in _CORRELATION_COLUMNS
    if a < b
)
