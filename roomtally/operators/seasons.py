"""Classification of each hotel's months as low, medium or high season, based on its bookings.

Bookings are first aggregated to one row per hotel and month, so window partition sizes do not
depend on a hotel's booking volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.dates import is_month_name, month_names, month_number
from roomtally.functions.missing import nan_to_null
from roomtally.functions.numbers import sum_if
from roomtally.operators.joins import Lookup

MONTH = "arrival_date_month"
SEASON_KEYS = ("hotel", MONTH)
SEASONS = ("Low", "Medium", "High")


def compute_monthly_demand(bookings: DataFrame) -> DataFrame:
    """Aggregate demand and price per hotel and month name across years, including cancellations.

    ``total_reservas`` counts the ``bookings`` that have a rate and ``precio_promedio`` is their
    mean rate. ``ingreso_proxy``, the product of the two, is a proxy for the month's revenue.
    """
    rate = nan_to_null("adr")
    return bookings.groupBy(*SEASON_KEYS).agg(
        F.count("*").alias("bookings"),
        F.count(rate).alias("total_reservas"),
        F.avg(rate).alias("precio_promedio"),
        F.sum(rate).alias("ingreso_proxy"),
    )


def fill_missing_months(demand: DataFrame) -> DataFrame:
    """Return twelve rows per hotel, with nulls for missing months. Invalid months are dropped."""
    measures = F.struct(*(name for name in demand.columns if name not in SEASON_KEYS))
    month_entries = F.collect_list(
        F.when(is_month_name(MONTH), F.struct(MONTH, measures))
    )
    return (
        demand.groupBy("hotel")
        .agg(F.map_from_entries(month_entries).alias("year"))
        .select("hotel", "year", F.explode(month_names()).alias(MONTH))
        .withColumn("measures", F.try_element_at("year", MONTH))
        .select(*SEASON_KEYS, "measures.*")
    )


def _rounded_revenue_proxy() -> Column:
    """Round the revenue proxy to four decimals so that summation order cannot break a tie."""
    return F.when(is_month_name(MONTH), F.round("ingreso_proxy", 4))


def label_seasons(demand: DataFrame) -> DataFrame:
    """Add ``seasonality``: the tercile of the month's revenue proxy among its hotel's months.

    Terciles are assigned by value, so tied months share a label, which ``ntile`` does not ensure.
    Comparing counts rather than interpolated bin edges avoids floating-point error.
    """
    proxy = F.col("_proxy")
    rank_window = Window.partitionBy("hotel").orderBy(proxy.asc_nulls_last())
    hotel_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_lower = F.rank().over(rank_window) - 1
    num_others = F.count(proxy).over(hotel_window) - 1
    low, medium, high = SEASONS
    tercile = F.when(3 * num_lower <= num_others, low).when(
        3 * num_lower <= 2 * num_others, medium
    )
    label = F.when(proxy.isNotNull(), tercile.otherwise(high))
    return demand.withColumn("_proxy", _rounded_revenue_proxy()).select(
        *demand.columns, label.alias("seasonality")
    )


def rank_months(demand: DataFrame) -> DataFrame:
    """Add ``month_rank`` by descending revenue proxy, with ties in calendar order, nulls last."""
    rank_window = Window.partitionBy("hotel").orderBy(
        _rounded_revenue_proxy().desc_nulls_last(), month_number(MONTH)
    )
    return demand.withColumn(
        "month_rank", F.row_number().over(rank_window).cast("bigint")
    )


def season_catalog(bookings: DataFrame) -> DataFrame:
    """Return each hotel's twelve months with their demand, price, season and rank."""
    all_months = fill_missing_months(compute_monthly_demand(bookings).drop("bookings"))
    return rank_months(label_seasons(all_months))


def build_season_lookup(bookings: DataFrame) -> Lookup:
    """Build a ``seasonality`` lookup keyed by hotel and month, excluding unlabelled months."""
    labelled = label_seasons(compute_monthly_demand(bookings)).select(
        *SEASON_KEYS, "seasonality"
    )
    return Lookup(labelled.dropna(), SEASON_KEYS)


def attach_seasons(bookings: DataFrame, seasons: Lookup | None = None) -> DataFrame:
    """Join each booking to its season, derived from ``bookings`` unless ``seasons`` is given."""
    return (seasons or build_season_lookup(bookings)).join_to(bookings)


def count_bookings_per_season(bookings: DataFrame) -> DataFrame:
    """Count bookings per hotel, with one column per season and one for unlabelled bookings."""
    season = F.col("seasonality")
    return (
        label_seasons(compute_monthly_demand(bookings))
        .groupBy("hotel")
        .agg(
            *(
                sum_if(season == name, "bookings").alias(name.lower())
                for name in SEASONS
            ),
            sum_if(season.isNull(), "bookings").alias("unlabelled"),
        )
    )
