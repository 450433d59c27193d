"""Room rates and costs.

A booking's ``adr`` is its price per night. A room type's best available rate, ``bar``, is assumed
to be the highest rate ever paid for it. Its cost per occupied room, ``cpor``, is estimated as its
mean rate times the cost ratio of its price tier, ``categoria``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.bookings import is_not_canceled
from roomtally.functions.missing import (
    is_not_null_or_nan,
    is_positive,
    nan_to_null,
    coalesce_unknown,
    coalesce_zero,
)
from roomtally.functions.numbers import (
    mean_to_cents,
    safe_divide,
    round_half_even,
    sum_if,
)
from roomtally.operators.cleaning import fill_by_type
from roomtally.operators.joins import lookup_join
from roomtally.operators.quantiles import compute_exact_quantiles
from roomtally.operators.ranking import top_n_per_group, with_global_row_number
from roomtally.schema import ROOM_TYPE_KEYS, ROW_ID

# Room cost as a share of the mean rate, by price tier, ordered from most to least expensive.
COST_RATIOS = {"Premium": 0.18, "Superior": 0.22, "Standard": 0.27, "Economy": 0.33}

# Grouping keys that define a booking's peer group for rate comparisons.
PEER_KEYS = ("hotel", "reserved_room_type", "arrival_date_year", "arrival_date_month")

# Tolerances that stop floating-point error from pushing a rate exactly on a threshold past it.
_FENCE_TOLERANCE = 1e-6
_COST_TOLERANCE = 1e-3


def get_paid_rates(bookings: DataFrame) -> DataFrame:
    """Return the non-missing rates of non-cancelled bookings, with hotel and assigned room type."""
    return bookings.filter(is_not_canceled() & is_not_null_or_nan("adr")).select(
        ROW_ID,
        coalesce_unknown("hotel").alias("hotel"),
        coalesce_unknown("assigned_room_type").alias("room_type"),
        "adr",
    )


def top_rates(bookings: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` highest rates paid for each room type. Ties get distinct ranks."""
    return _get_top_rates(get_paid_rates(bookings), count)


def _get_top_rates(rates: DataFrame, count: int) -> DataFrame:
    ranked = top_n_per_group(rates, ROOM_TYPE_KEYS, [F.desc("adr")], count, "rate_rank")
    return ranked.select(*ROOM_TYPE_KEYS, "rate_rank", "adr")


def summarise_rates(rates: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``bar``, ``segundo_valor``, ``total_reservas`` and ``aggregates`` per room type.

    ``segundo_valor`` is the rate of the second-ranked booking, or ``bar`` if there is only one
    booking. It needs a separate pass, which Spark prunes when the column is unused.
    """
    totals = rates.groupBy(*ROOM_TYPE_KEYS).agg(
        F.max("adr").alias("bar"), *aggregates, F.count("*").alias("total_reservas")
    )
    second_highest = (
        _get_top_rates(rates, 2)
        .groupBy(*ROOM_TYPE_KEYS)
        .agg(F.min("adr").alias("segundo_valor"))
    )
    return totals.join(second_highest, list(ROOM_TYPE_KEYS), "left")


def gap_pct() -> Column:
    """Return the gap between the top two rates as a percentage of the highest.

    A large gap suggests that the highest rate is an outlier.
    """
    return (
        safe_divide(F.col("bar") - F.col("segundo_valor"), "bar", otherwise=0.0) * 100
    )


def compute_best_rates(bookings: DataFrame) -> DataFrame:
    """Compute the top two rates, their gap, the mean rate and the booking count per room type."""
    mean_rate = mean_to_cents("adr").alias("adr_promedio_referencia")
    return summarise_rates(get_paid_rates(bookings), mean_rate).select(
        *ROOM_TYPE_KEYS,
        round_half_even("bar", 2).alias("bar"),
        round_half_even("segundo_valor", 2).alias("segundo_valor"),
        round_half_even(gap_pct(), 1).alias("gap_pct"),
        "adr_promedio_referencia",
        "total_reservas",
    )


def with_tiers(
    best_rates: DataFrame, cost_ratios: Mapping[str, float] = COST_RATIOS
) -> DataFrame:
    """Add ``categoria`` by binning each hotel's room types evenly, in descending ``bar`` order.

    Zero-based position i of n falls in tier floor(i * tiers / n). This differs from ``ntile``,
    which assigns the remainder to the first tiers.
    """
    rank_window = Window.partitionBy("hotel").orderBy(F.desc("bar"), "room_type")
    hotel_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = (F.row_number().over(rank_window) - 1).cast("bigint")
    tier_index = F.floor(len(cost_ratios) * position / F.count("*").over(hotel_window))
    return best_rates.withColumn(
        "categoria", F.get(F.lit(list(cost_ratios)), tier_index.cast("int"))
    )


def cost_ratio(cost_ratios: Mapping[str, float] = COST_RATIOS) -> Column:
    """Look up the cost ratio for the row's ``categoria``."""
    ratio_by_tier = F.map_from_arrays(
        F.lit(list(cost_ratios)), F.lit(list(cost_ratios.values()))
    )
    return F.try_element_at(ratio_by_tier, "categoria")


def with_costs(
    best_rates: DataFrame, cost_ratios: Mapping[str, float] = COST_RATIOS
) -> DataFrame:
    """Add ``categoria`` and ``cpor`` to the output of ``compute_best_rates``."""
    cost = F.col("adr_promedio_referencia") * cost_ratio(cost_ratios)
    return with_tiers(best_rates, cost_ratios).withColumn(
        "cpor", round_half_even(cost, 2)
    )


def summarise_room_types(
    costs: DataFrame, inventory: DataFrame, room_names: DataFrame
) -> DataFrame:
    """Return each room type's capacity, rates, cost, tier and display name, numbered by key."""
    keys = list(ROOM_TYPE_KEYS)
    deduplicated_names = room_names.groupBy(*keys).agg(
        F.min("room_name").alias("room_name")
    )
    hotel_rooms = coalesce_zero(
        F.sum("capacidad_simulada").over(Window.partitionBy("hotel"))
    )
    summary = (
        costs.join(inventory, keys, "left")
        .join(deduplicated_names, keys, "left")
        .withColumn("hotel_rooms", hotel_rooms)
    )
    output_cols = [
        "room_name",
        "capacidad_simulada",
        "hotel_rooms",
        "bar",
        "adr_promedio_referencia",
    ]
    output_cols += ["total_reservas", "categoria", "cpor"]
    return with_global_row_number(summary.select(*keys, *output_cols), keys).select(
        *keys, "row_position", *output_cols
    )


def compute_margins(clean_bookings: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute revenue minus estimated room cost per hotel, room type and season."""
    stays = clean_bookings.filter(
        is_not_canceled() & (F.col("total_nights") > 0)
    ).withColumns(
        {
            "room_type": F.col("assigned_room_type"),
            "seasonality": coalesce_unknown("seasonality"),
        }
    )
    is_below_cost = F.col("adr") < F.col("cpor") - _COST_TOLERANCE
    nights = F.sum("total_nights")
    revenue = F.sum("potencial_revenue")
    return (
        lookup_join(
            stays, costs.select(*ROOM_TYPE_KEYS, "categoria", "cpor"), ROOM_TYPE_KEYS
        )
        .groupBy(*ROOM_TYPE_KEYS, "seasonality", "categoria", "cpor")
        .agg(
            nights.alias("room_nights"),
            revenue.alias("revenue"),
            (nights * F.col("cpor")).alias("room_cost"),
            (revenue - nights * F.col("cpor")).alias("margin"),
            sum_if(is_below_cost, "total_nights").alias("nights_below_cost"),
        )
    )


def outliers(bookings: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Summarise outliers per room type: positive paid rates above Q3 + ``iqr_multiplier`` * IQR."""
    rates = get_paid_rates(bookings).filter("adr > 0")
    quartiles = compute_exact_quantiles(
        rates, ROOM_TYPE_KEYS, "adr", {"q1": 0.25, "q3": 0.75}
    )
    rate = F.col("adr")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_outlier = rate > q3 + iqr_multiplier * (q3 - q1) + _FENCE_TOLERANCE
    return (
        lookup_join(rates, quartiles, ROOM_TYPE_KEYS)
        .groupBy(*ROOM_TYPE_KEYS)
        .agg(
            F.count("*").alias("bookings"),
            F.max(q1).alias("q1"),
            F.max(q3).alias("q3"),
            F.count_if(is_outlier).alias("outliers"),
            F.max(rate).alias("bar"),
            F.max(F.when(~is_outlier, rate)).alias("believable_bar"),
        )
    )


def compute_rate_deviation(bookings: DataFrame) -> DataFrame:
    """Divide each booking's rate by the mean positive rate for its hotel, room type and month."""
    rates = fill_by_type(bookings.select(ROW_ID, *PEER_KEYS, "adr"), skip=["adr"])
    peer_stats = (
        rates.filter(is_positive("adr"))
        .groupBy(*PEER_KEYS)
        .agg(F.count("*").alias("peer_count"), F.avg("adr").alias("peer_mean_adr"))
    )
    return lookup_join(rates, peer_stats, PEER_KEYS).select(
        ROW_ID,
        coalesce_zero("peer_count").alias("peer_count"),
        "peer_mean_adr",
        safe_divide(nan_to_null("adr"), "peer_mean_adr").alias("rate_ratio"),
    )
