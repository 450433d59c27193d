"""Queries for the cleaning stage, its individual steps and its data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.operators import cleaning
from roomtally.plans.etl import report_cleaning
from roomtally.plans.publishing import INVALID_BOOKINGS, validate_bookings
from roomtally.queries import shared_sql as sql
from roomtally.queries.inputs import open_input_warehouse, raw_bookings
from roomtally.sources.tables import Warehouse


def clean_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bookings with missing values filled and columns cast to their target types."""
    raw = raw_bookings(spark, data_dir)
    report_cleaning(raw)
    return cleaning.clean(raw)


CLEAN_STAGE_SQL = f"SELECT * FROM {sql.apply_cleaning('raw_bookings')}"


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing rates with the median for the booking's hotel and customer type."""
    raw = raw_bookings(spark, data_dir)
    return cleaning.impute_median(raw, cleaning.compute_group_medians(raw))


IMPUTE_GROUP_MEDIAN_SQL = f"SELECT * FROM {sql.impute_rates('raw_bookings')}"


def fill_nulls_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values with 0 and missing strings with 'Unknown'."""
    return cleaning.fill_by_type(raw_bookings(spark, data_dir))


FILL_NULLS_BY_TYPE_SQL = f"SELECT * FROM {sql.FILLED}"


def fill_nulls_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the children, agent, company and country columns only."""
    return cleaning.fill_missing_values(raw_bookings(spark, data_dir))


FILL_NULLS_BY_COLUMN_SQL = f"SELECT * FROM {sql.PARTIALLY_FILLED}"


def parse_status_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each booking's status date. Unparseable values become null."""
    return cleaning.parse_status_date(raw_bookings(spark, data_dir))


PARSE_STATUS_DATE_SQL = f"""
SELECT * REPLACE ({sql.STATUS_DATE} AS reservation_status_date) FROM raw_bookings
"""


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate all numeric columns except the rate to integers."""
    return cleaning.cast_integers(raw_bookings(spark, data_dir))


CAST_INTEGERS_SQL = f"""
SELECT * FROM {sql.truncate_to_integers(sql.nans_to_nulls("raw_bookings", sql.COUNT_AND_ID_COLUMNS))}
"""


def cast_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the two 0/1 flag columns to booleans."""
    return cleaning.cast_flags(raw_bookings(spark, data_dir))


CAST_FLAGS_SQL = """
SELECT * REPLACE (is_canceled != 0 AS is_canceled, is_repeated_guest != 0 AS is_repeated_guest)
FROM raw_bookings
"""


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values imputed by each strategy, and those remaining, per hotel and column."""
    return cleaning.count_imputations_by_hotel(raw_bookings(spark, data_dir))


_MISSING_COLUMNS = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in sql.COLUMN_TYPES
)
IMPUTATION_REPORT_SQL = f"""
WITH marked AS (
    SELECT *, hotel IS NOT NULL AND customer_type IS NOT NULL
        AND count(adr) OVER (PARTITION BY hotel, customer_type) > 0 AS has_median FROM {sql.NANS_AS_NULLS}
), missing AS (SELECT hotel, has_median, unnest([{_MISSING_COLUMNS}]) AS column_name FROM marked)
SELECT coalesce(hotel, 'Unknown') AS hotel, column_name, count(*) AS nulls_before,
    count(*) FILTER (column_name = 'adr' AND has_median) AS filled_by_median,
    count(*) FILTER (column_name != 'reservation_status_date') - filled_by_median
        AS filled_by_constant,
    count(*) FILTER (column_name = 'reservation_status_date') AS nulls_left
FROM missing WHERE column_name IS NOT NULL GROUP BY 1, 2
"""


def booking_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bookings with invalid dates or values and return one row per rule violation."""
    warehouse = Warehouse.temporary(spark)
    validate_bookings(open_input_warehouse(spark, data_dir), warehouse)
    return warehouse.read(INVALID_BOOKINGS).select("row_id", "rule_name")


BOOKING_VALIDATION_SQL = f"""
SELECT * FROM (SELECT row_id, unnest([
    if({sql.ARRIVAL} IS NULL, 'bad_arrival_date', NULL),
    if(reservation_status_date IS NOT NULL AND {sql.STATUS_DATE} IS NULL, 'bad_status_date', NULL),
    if(lead_time < 0 OR adr < 0 OR stays_in_weekend_nights < 0 OR stays_in_week_nights < 0,
        'negative_value', NULL),
    if(children != trunc(children), 'fractional_children', NULL),
    if(coalesce(adults, 0) = 0 AND coalesce(children, 0) = 0 AND coalesce(babies, 0) = 0,
        'no_guests', NULL),
    if(is_canceled = 0 AND reservation_status IN ('Canceled', 'No-Show')
        OR is_canceled != 0 AND reservation_status = 'Check-Out', 'status_conflict', NULL)
]) AS rule_name FROM {sql.NANS_AS_NULLS}) WHERE rule_name IS NOT NULL
"""
