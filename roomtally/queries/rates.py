"""Room type pricing queries: rates, tiers, costs, margins and capacity."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.functions.bookings import is_not_canceled
from roomtally.operators import occupancy, rates
from roomtally.operators.features import add_features
from roomtally.operators.ranking import with_global_row_number
from roomtally.operators.seasons import SEASON_KEYS, attach_seasons
from roomtally.plans.etl import clean_and_deduplicate
from roomtally.queries import shared_sql as sql
from roomtally.queries.inputs import raw_bookings, room_type_names
from roomtally.schema import ROOM_TYPE_KEYS, ROW_ID
from roomtally.scratch import staged

_PAID_RATES = f"""(SELECT hotel, assigned_room_type AS room_type, adr FROM {sql.FILLED_EXCEPT_RATE}
    WHERE is_canceled = 0 AND adr IS NOT NULL)"""


def _load_clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned, deduplicated bookings without feature columns or season labels."""
    bookings, _ = clean_and_deduplicate(raw_bookings(spark, data_dir))
    return bookings


def room_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capacity, highest rate, mean rate, cost, tier and display name per room type."""
    required_columns = (ROW_ID, "is_canceled", "adr", *occupancy.STAY_COLUMNS)
    bookings = staged(
        _load_clean_bookings(spark, data_dir)
        .filter(is_not_canceled())
        .select(*required_columns)
    )
    return rates.summarise_room_types(
        rates.with_costs(rates.compute_best_rates(bookings)),
        occupancy.compute_peak_capacity(occupancy.build_occupancy_spans(bookings)),
        room_type_names(spark, data_dir),
    )


ROOM_TYPE_SUMMARY_SQL = f"""
SELECT hotel, room_type, row_number() OVER (ORDER BY hotel, room_type) AS row_position,
    (SELECT min(room_name) FROM room_type_names AS named
        WHERE named.hotel = rates.hotel AND named.room_type = rates.room_type) AS room_name,
    capacity AS capacidad_simulada,
    coalesce(sum(capacity) OVER (PARTITION BY hotel), 0)::BIGINT AS hotel_rooms,
    bar, adr_promedio_referencia, total_reservas, categoria, cpor
FROM {sql.ROOM_TYPE_RATES} rates
LEFT JOIN {sql.compute_capacities(sql.CLEAN_TABLE)} USING (hotel, room_type)
"""


def peak_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate capacity per hotel and room type from peak occupancy in the clean bookings."""
    return occupancy.compute_peak_capacity(
        occupancy.build_occupancy_spans(_load_clean_bookings(spark, data_dir))
    )


PEAK_CAPACITY_SQL = f"""
SELECT hotel, room_type, capacity AS capacidad_simulada FROM {sql.compute_capacities(sql.CLEAN_TABLE)}
"""


def bar_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two highest rates, their gap, mean rate and clean booking count per room type."""
    return rates.compute_best_rates(_load_clean_bookings(spark, data_dir))


BAR_BY_ROOM_TYPE_SQL = (
    f"SELECT * EXCLUDE (categoria, cost_ratio, cpor) FROM {sql.ROOM_TYPE_RATES}"
)


def rate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage gap between each room type's two highest rates."""
    return bar_by_room_type(spark, data_dir).drop(
        "adr_promedio_referencia", "total_reservas"
    )


RATE_GAP_SQL = (
    f"SELECT hotel, room_type, bar, segundo_valor, gap_pct FROM {sql.ROOM_TYPE_RATES}"
)


def sort_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the best rates by hotel and room type and add a global row number."""
    return with_global_row_number(bar_by_room_type(spark, data_dir), ROOM_TYPE_KEYS)


SORT_BY_KEYS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY hotel, room_type) AS row_position
FROM ({BAR_BY_ROOM_TYPE_SQL}) ORDER BY row_position
"""


def room_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each room type a price tier within its hotel, from Premium to Economy."""
    tiers_df = rates.with_tiers(bar_by_room_type(spark, data_dir))
    return tiers_df.select(*ROOM_TYPE_KEYS, "bar", "categoria")


ROOM_TIERS_SQL = f"SELECT hotel, room_type, bar, categoria FROM {sql.ROOM_TYPE_RATES}"


def cost_ratio_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each room type's assumed ratio of cost to mean rate by price tier."""
    return (
        room_tiers(spark, data_dir)
        .withColumn("cost_ratio", rates.cost_ratio())
        .drop("bar")
    )


COST_RATIO_LOOKUP_SQL = (
    f"SELECT hotel, room_type, categoria, cost_ratio FROM {sql.ROOM_TYPE_RATES}"
)


def cpor_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the nightly cost per occupied room (CPOR) for each room type."""
    costs_df = rates.with_costs(bar_by_room_type(spark, data_dir))
    return costs_df.select(*ROOM_TYPE_KEYS, "cpor", "categoria")


CPOR_BY_ROOM_TYPE_SQL = (
    f"SELECT hotel, room_type, cpor, categoria FROM {sql.ROOM_TYPE_RATES}"
)


def room_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue minus estimated room cost per hotel, room type and season."""
    required_columns = (
        ROW_ID,
        *SEASON_KEYS,
        "assigned_room_type",
        "is_canceled",
        "adr",
    )
    bookings = add_features(_load_clean_bookings(spark, data_dir))
    bookings = staged(
        bookings.select(*required_columns, "total_nights", "potencial_revenue")
    )
    return rates.compute_margins(
        attach_seasons(bookings), rates.with_costs(rates.compute_best_rates(bookings))
    )


ROOM_MARGIN_SQL = f"""
SELECT hotel, room_type, coalesce(seasonality, 'Unknown') AS seasonality, categoria, cpor,
    sum(total_nights)::BIGINT AS room_nights, sum(potencial_revenue) AS revenue,
    room_nights * cpor AS room_cost, revenue - room_cost AS margin,
    sum(if(cpor - adr > 0.001, total_nights, 0))::BIGINT AS nights_below_cost
FROM (SELECT *, assigned_room_type AS room_type FROM {sql.CLEAN_TABLE})
JOIN {sql.ROOM_TYPE_RATES} USING (hotel, room_type)
WHERE is_canceled = 0 AND total_nights > 0 GROUP BY 1, 2, 3, 4, 5
"""


def top_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest rates paid per room type, to sanity-check its best rate."""
    return rates.top_rates(raw_bookings(spark, data_dir), count=5)


TOP_RATES_SQL = f"""
SELECT hotel, room_type,
    row_number() OVER (PARTITION BY hotel, room_type ORDER BY adr DESC) AS rate_rank, adr
FROM {_PAID_RATES} QUALIFY rate_rank <= 5
"""


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rate outliers per room type and return the highest rate with and without them."""
    return rates.outliers(raw_bookings(spark, data_dir))


RATE_OUTLIERS_SQL = f"""
WITH fenced AS (
    SELECT *, quantile_cont(adr, 0.25) OVER peers AS q1, quantile_cont(adr, 0.75) OVER peers AS q3,
        adr - (q3 + 3 * (q3 - q1)) > 0.000001 AS is_outlier
    FROM {_PAID_RATES} WHERE adr > 0 WINDOW peers AS (PARTITION BY hotel, room_type))
SELECT hotel, room_type, count(*) AS bookings, q1, q3, count(*) FILTER (is_outlier) AS outliers,
    max(adr) AS bar, max(adr) FILTER (NOT is_outlier) AS believable_bar
FROM fenced GROUP BY hotel, room_type, q1, q3
"""


def rate_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each booking's rate to the mean for its hotel, room type and arrival month."""
    return rates.compute_rate_deviation(raw_bookings(spark, data_dir))


RATE_DEVIATION_SQL = f"""
SELECT row_id, count(*) FILTER (adr > 0) OVER peers AS peer_count,
    avg(adr) FILTER (adr > 0) OVER peers AS peer_mean_adr, adr / peer_mean_adr AS rate_ratio
FROM {sql.FILLED_EXCEPT_RATE}
WINDOW peers AS (PARTITION BY hotel, reserved_room_type, arrival_date_year, arrival_date_month)
"""
