"""Queries for each hotel's demand and business mix."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.operators import demand
from roomtally.plans.publishing import DASHBOARD, publish_dashboard
from roomtally.queries import shared_sql as sql
from roomtally.queries.inputs import open_input_warehouse, raw_bookings
from roomtally.sources.tables import Warehouse


def upgrade_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking counts and cancellation rates by reserved and assigned room type."""
    return demand.upgrade_matrix(raw_bookings(spark, data_dir))


UPGRADE_MATRIX_SQL = f"""
SELECT hotel, reserved_room_type, assigned_room_type, {sql.ASSIGNED_STATUS} AS assigned_status,
    count(*) AS bookings,
    count(*) / sum(count(*)) OVER (PARTITION BY hotel, reserved_room_type) AS share_of_reserved,
    avg((is_canceled != 0)::INT) AS cancellation_rate
FROM {sql.FILLED} GROUP BY 1, 2, 3
"""


def stay_pattern_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mix of weekend and weekday stays per hotel and market segment."""
    return demand.stay_pattern_mix(raw_bookings(spark, data_dir))


STAY_PATTERN_MIX_SQL = f"""
SELECT hotel, market_segment, {sql.STAY_PATTERN} AS stay_duration_bias, count(*) AS bookings,
    sum({sql.BILLED_NIGHTS})::BIGINT AS room_nights, sum({sql.VALUE}) AS revenue,
    room_nights / nullif(sum(room_nights) OVER (PARTITION BY hotel), 0) AS night_share,
    median(lead_time) AS median_lead_time
FROM {sql.FILLED} WHERE is_canceled = 0 GROUP BY 1, 2, 3
"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per hotel and segment by comparing the same week across years."""
    return demand.price_elasticity(raw_bookings(spark, data_dir))


PRICE_ELASTICITY_SQL = f"""
WITH weeks AS (
    SELECT hotel, market_segment, arrival_date_week_number, arrival_date_year,
        ln(avg(adr)) AS x, ln(count(*)) AS y
    FROM {sql.FILLED}
    WHERE is_canceled = 0 AND adr > 0 AND arrival_date_year > 0 AND arrival_date_week_number > 0
    GROUP BY 1, 2, 3, 4
), centred AS (
    SELECT hotel, market_segment, x - avg(x) OVER same AS x, y - avg(y) OVER same AS y
    FROM weeks WINDOW same AS (PARTITION BY hotel, market_segment, arrival_date_week_number))
SELECT hotel, market_segment, count(*) AS weeks, CASE WHEN sum(x * x) < 1e-6 THEN NULL
    WHEN abs(sum(x * y) / sum(x * x)) <= 1e-9 THEN 0 ELSE sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY 1, 2
"""


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bookings, cancellations and revenue with subtotals by hotel, time and segment."""
    warehouse = Warehouse.temporary(spark)
    publish_dashboard(open_input_warehouse(spark, data_dir), warehouse)
    return warehouse.read(DASHBOARD)


DASHBOARD_EXTRACT_SQL = f"""
SELECT 3 - bit_count(grouping(hotel, arrival_date_year, arrival_date_month))::BIGINT AS group_depth,
    hotel, arrival_date_year, arrival_date_month, market_segment, count(*) AS bookings,
    count(*) FILTER (is_canceled != 0) AS cancellations,
    sum(if(is_canceled = 0, {sql.BILLED_NIGHTS}, 0))::BIGINT AS room_nights,
    sum(if(is_canceled = 0, {sql.VALUE}, 0)) AS revenue,
    sum(if(is_canceled != 0, {sql.VALUE}, 0)) AS lost_revenue,
    count(DISTINCT country) AS countries
FROM {sql.FILLED}
GROUP BY ROLLUP (hotel, arrival_date_year, arrival_date_month), ROLLUP (market_segment)
HAVING count(*) > 0
"""
