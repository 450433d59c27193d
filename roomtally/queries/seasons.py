"""Seasonality queries: monthly demand per hotel, season labels and label checks."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.operators import seasons
from roomtally.operators.cleaning import fill_by_type
from roomtally.queries import shared_sql as sql
from roomtally.queries.inputs import raw_bookings

_DEMAND = f"""(SELECT hotel, arrival_date_month, count(*) AS bookings,
    count(adr) AS total_reservas, avg(adr) AS precio_promedio, sum(adr) AS ingreso_proxy
    FROM {sql.FILLED_EXCEPT_RATE} GROUP BY ALL)"""
_SEASONS = sql.seasons(sql.FILLED_EXCEPT_RATE)


def _load_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw bookings, filling nulls except in ``adr``; a null hotel or month becomes 'Unknown'."""
    return fill_by_type(raw_bookings(spark, data_dir), skip=["adr"])


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booking count, mean rate and revenue proxy by hotel and month, across all years."""
    return seasons.compute_monthly_demand(_load_bookings(spark, data_dir))


MONTHLY_DEMAND_SQL = f"SELECT * FROM {_DEMAND}"


def revenue_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonality metric (bookings times mean rate) per hotel and month with a rate."""
    return (
        monthly_demand(spark, data_dir)
        .select(*seasons.SEASON_KEYS, "ingreso_proxy")
        .dropna()
    )


REVENUE_PROXY_SQL = f"""
SELECT hotel, arrival_date_month, ingreso_proxy FROM {_DEMAND} WHERE total_reservas > 0
"""


def complete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly demand padded to exactly twelve months per hotel, for charting."""
    return seasons.fill_missing_months(monthly_demand(spark, data_dir))


COMPLETE_MONTHS_SQL = f"""
SELECT * FROM (SELECT hotel, unnest({sql.MONTH_LIST}) AS arrival_date_month
    FROM (SELECT DISTINCT hotel FROM {sql.FILLED}))
LEFT JOIN {_DEMAND} USING (hotel, arrival_date_month)
"""


def season_terciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each hotel and month that has a rate as low, medium or high season."""
    labelled_df = seasons.label_seasons(monthly_demand(spark, data_dir))
    return labelled_df.select(*seasons.SEASON_KEYS, "seasonality").dropna()


SEASON_TERCILES_SQL = f"SELECT * FROM {_SEASONS}"


def season_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand, price, season and rank of all twelve months for each hotel."""
    return seasons.season_catalog(_load_bookings(spark, data_dir))


SEASON_CATALOG_SQL = f"""
SELECT * EXCLUDE (bookings), row_number() OVER (PARTITION BY hotel ORDER BY
    round(ingreso_proxy, 4) DESC NULLS LAST, list_position({sql.MONTH_LIST}, arrival_date_month))
    AS month_rank
FROM ({COMPLETE_MONTHS_SQL}) LEFT JOIN {_SEASONS} USING (hotel, arrival_date_month)
"""


def rank_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's months and season labels, ranked by descending revenue proxy."""
    columns = [
        "hotel",
        "month_rank",
        "arrival_date_month",
        "ingreso_proxy",
        "seasonality",
    ]
    return (
        season_catalog(spark, data_dir).select(*columns).orderBy("hotel", "month_rank")
    )


RANK_MONTHS_SQL = f"""
SELECT hotel, month_rank, arrival_date_month, ingreso_proxy, seasonality
FROM ({SEASON_CATALOG_SQL}) ORDER BY hotel, month_rank
"""


def attach_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's arrival season, or null if its month has no season label."""
    labelled_df = seasons.attach_seasons(_load_bookings(spark, data_dir))
    return labelled_df.select("row_id", *seasons.SEASON_KEYS, "seasonality")


ATTACH_SEASONALITY_SQL = f"""
SELECT row_id, hotel, arrival_date_month, seasonality FROM {sql.with_seasons(sql.FILLED_EXCEPT_RATE)}
"""


def season_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per hotel, pivoted by season, to sanity-check the labels."""
    return seasons.count_bookings_per_season(_load_bookings(spark, data_dir))


SEASON_CROSSTAB_SQL = f"""
SELECT hotel, count(*) FILTER (seasonality = 'Low') AS low,
    count(*) FILTER (seasonality = 'Medium') AS medium,
    count(*) FILTER (seasonality = 'High') AS high,
    count(*) FILTER (seasonality IS NULL) AS unlabelled
FROM ({ATTACH_SEASONALITY_SQL}) GROUP BY hotel
"""
