"""Exact and sketch-based data profiling queries for the raw bookings."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.functions.bookings import assigned_status
from roomtally.operators import profiling, sketches
from roomtally.queries import shared_sql as sql
from roomtally.queries.inputs import raw_bookings


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row count with each column's data type and missing value count."""
    return profiling.build_column_profile(raw_bookings(spark, data_dir))


PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position}::BIGINT AS column_position,
        '{dtype}' AS data_type, count(*) AS total_rows, count({name}) AS non_null_count,
        count(*) - count({name}) AS null_count FROM {sql.NANS_AS_NULLS}"""
    for position, (name, dtype) in enumerate(sql.COLUMN_TYPES.items(), start=1)
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for the columns that have missing values."""
    return profiling.find_columns_with_nulls(raw_bookings(spark, data_dir))


NULL_COUNTS_SQL = f"""
SELECT column_name, null_count FROM ({PROFILE_COLUMNS_SQL}) WHERE null_count > 0
"""


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's distinct count and sample values.

    Low-cardinality columns list every distinct value; other columns list the first five.
    """
    return profiling.profile_distinct_values(raw_bookings(spark, data_dir))


_TO_STRING_CASTS = {
    "string": "",
    "bigint": "::VARCHAR",
    "double": "::VARCHAR::DECIMAL(38, 2)::VARCHAR",
}
DISTINCT_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, row_number() OVER (ORDER BY min(row_id)) AS seen_order,
        {name}{_TO_STRING_CASTS[dtype]} AS value_text, min(row_id) AS first_row_id,
        count(*) OVER () AS distinct_count
    FROM {sql.NANS_AS_NULLS} GROUP BY {name} QUALIFY distinct_count <= 10 OR seen_order <= 5"""
    for name, dtype in sql.COLUMN_TYPES.items()
)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categorical values and upgrade statuses by frequency, exposing rare misspellings."""
    bookings = raw_bookings(spark, data_dir).withColumn(
        "assigned_status", assigned_status()
    )
    return profiling.compute_value_frequencies(
        bookings, [*profiling.LABEL_COLUMNS, "assigned_status"]
    )


VALUE_COUNTS_SQL = f"""
WITH labelled AS (
    SELECT hotel, arrival_date_year::VARCHAR AS arrival_date_year, arrival_date_month, meal,
        market_segment, distribution_channel, deposit_type, customer_type, reservation_status,
        {sql.ASSIGNED_STATUS} AS assigned_status FROM raw_bookings)
SELECT column_name, value_text, count(*) AS bookings,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text)
        AS frequency_rank
FROM (UNPIVOT labelled ON COLUMNS(*) INTO NAME column_name VALUE value_text) GROUP BY 1, 2
"""


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotel names and labels that differ from a more common value only in case or padding."""
    return profiling.find_spelling_variants(raw_bookings(spark, data_dir))


LABEL_VARIANTS_SQL = f"""
SELECT column_name, value_text, count(*) AS bookings,
    first(value_text) OVER (PARTITION BY column_name, lower(trim(value_text, ' '))
        ORDER BY count(*) DESC, value_text) AS usual_text
FROM (UNPIVOT (SELECT COLUMNS({list(profiling.LABEL_COLUMNS)})::VARCHAR FROM raw_bookings)
    ON COLUMNS(*) INTO NAME column_name VALUE value_text)
GROUP BY 1, 2 QUALIFY value_text != usual_text
"""


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count, for tables too large to profile exactly."""
    return sketches.estimate_distinct_values(raw_bookings(spark, data_dir))


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each missing rate as the approximate median for its hotel and customer type."""
    return sketches.estimate_missing_rates(raw_bookings(spark, data_dir))


def approx_rate_lead_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rate and lead time percentiles by hotel and cancellation status."""
    return sketches.estimate_percentiles(raw_bookings(spark, data_dir))


def approx_duplicate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of duplicate bookings in each market segment."""
    return sketches.estimate_duplicate_share(raw_bookings(spark, data_dir))
