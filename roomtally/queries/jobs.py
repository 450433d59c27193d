"""Queries that run the batch jobs end to end and read back their output tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally import files, schema
from roomtally.functions.missing import nan_to_null, coalesce_zero
from roomtally.operators.cleaning import clean
from roomtally.operators.occupancy import STAY_COLUMNS
from roomtally.operators.updates import STATUS_COLUMNS
from roomtally.plans import incremental, refresh
from roomtally.plans.etl import clean_and_deduplicate, enrich, run_etl
from roomtally.plans.exploratory import export_for_analysts
from roomtally.plans.ingest import copy_table
from roomtally.plans.inventory import run_inventory
from roomtally.plans.rate_cost import run_rate_cost
from roomtally.plans.settlement import SETTLED_DEPOSITS, settle_deposits
from roomtally.plans.switchover import switch_clean_table
from roomtally.queries import inputs
from roomtally.queries import shared_sql as sql
from roomtally.queries.loading import PARSED_LINES_SQL
from roomtally.scratch import checkpointed, create_scratch_dir
from roomtally.sources.exports import restore_exports
from roomtally.sources.tables import Warehouse, get_table_sizes

_KEYS = list(schema.ROOM_TYPE_KEYS)
_RENAMED_CLEAN_TABLE = "hotel_reservations_cleaned"


def feature_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned bookings, including duplicates, with derived features and seasonality."""
    return enrich(clean(inputs.raw_bookings(spark, data_dir)))


FEATURE_STAGE_SQL = f"""
SELECT * FROM {sql.with_seasons(sql.with_features(sql.apply_cleaning("raw_bookings")))}
"""


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clean table without writing it."""
    bookings, _ = clean_and_deduplicate(inputs.raw_bookings(spark, data_dir))
    return enrich(bookings)


CLEAN_BOOKINGS_SQL = f"SELECT * FROM {sql.CLEAN_TABLE}"


def _build_etl_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    run_etl(inputs.open_input_warehouse(spark, data_dir), warehouse)
    return warehouse


def etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ETL job and read back the clean table."""
    return _build_etl_warehouse(spark, data_dir).read(schema.CLEAN_BOOKINGS)


ETL_JOB_SQL = CLEAN_BOOKINGS_SQL


def clean_table_switchover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table under a new name, drop the old one and report sizes at each stage."""
    warehouse = Warehouse.temporary(spark)
    snapshots = []

    def record_sizes(stage: str) -> None:
        sizes = get_table_sizes(
            warehouse, coalesce_zero(F.sum(nan_to_null("adr"))).alias("adr_total")
        )
        snapshots.append(checkpointed(sizes.select(F.lit(stage).alias("stage"), "*")))

    copy_table(
        inputs.open_input_warehouse(spark, data_dir), warehouse, schema.RAW_BOOKINGS
    )
    run_etl(warehouse, warehouse)
    record_sizes("before")
    switch_clean_table(
        warehouse, _RENAMED_CLEAN_TABLE, before_drop=lambda: record_sizes("loaded")
    )
    # Dropping a table is idempotent, so this second drop is a no-op.
    warehouse.drop(schema.CLEAN_BOOKINGS)
    record_sizes("retired")
    return reduce(DataFrame.union, snapshots)


CLEAN_TABLE_SWITCHOVER_SQL = f"""
WITH sizes AS (
    SELECT ['raw_bookings'] AS names, count(*) AS row_count, 33 AS column_count,
        sum(adr) FILTER (NOT isnan(adr)) AS adr_total FROM raw_bookings
    UNION ALL
    SELECT ['clean_bookings', '{_RENAMED_CLEAN_TABLE}'], count(*), 44, sum(adr)
    FROM {sql.CLEAN_TABLE}
)
SELECT stage, table_name, row_count, column_count::BIGINT AS column_count,
    coalesce(adr_total, 0) AS adr_total
FROM sizes, unnest(names) AS listed(table_name),
    unnest(['before', 'loaded', 'retired']) AS stages(stage)
WHERE NOT (stage = 'before' AND table_name = '{_RENAMED_CLEAN_TABLE}')
    AND NOT (stage = 'retired' AND table_name = 'clean_bookings')
"""


def inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inventory job and return the inventory with room-night and occupied-day counts."""
    warehouse = _build_etl_warehouse(spark, data_dir)
    run_inventory(warehouse)
    tables_by_metric = {
        "room_nights": schema.ROOM_NIGHTS,
        "occupied_days": schema.OCCUPANCY,
    }
    row_counts = [
        warehouse.read(table).groupBy(*_KEYS).agg(F.count("*").alias(metric))
        for metric, table in tables_by_metric.items()
    ]
    return reduce(
        lambda acc, df: acc.join(df, _KEYS),
        row_counts,
        warehouse.read(schema.INVENTORY),
    )


INVENTORY_JOB_SQL = f"""
SELECT hotel, room_type, max(rooms_occupied) AS capacidad_simulada,
    sum(rooms_occupied)::BIGINT AS room_nights, count(*) AS occupied_days
FROM {sql.occupancy(sql.CLEAN_TABLE)} GROUP BY 1, 2
"""


def rate_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the best-rate and room-cost tables and return them joined on the room type keys."""
    warehouse = _build_etl_warehouse(spark, data_dir)
    run_rate_cost(warehouse)
    costs = warehouse.read(schema.ROOM_COSTS).select(*_KEYS, "categoria", "cpor")
    return warehouse.read(schema.BEST_RATES).join(costs, _KEYS)


RATE_COST_JOB_SQL = f"SELECT * EXCLUDE (cost_ratio) FROM {sql.ROOM_TYPE_RATES}"


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all seven tables from the CSV exports and return row and hotel counts for each."""
    warehouse = Warehouse.temporary(spark)
    archive = inputs.read_csv_lines(spark, data_dir)
    refresh.full_refresh(restore_exports(archive), warehouse, archive=archive)
    table_stats = [
        warehouse.read(table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("hotel").alias("hotels"),
        )
        for table in refresh.REFRESHED_TABLES
    ]
    return reduce(DataFrame.union, table_stats)


_REFRESHED_TABLE_SOURCES = {
    "raw_bookings": "ingested",
    "clean_bookings": "clean",
    "occupancy_raw": f"{sql.explode_stay_nights('clean')} WHERE is_canceled = 0",
    "occupancy": sql.occupancy("clean"),
    "inventory": sql.compute_capacities("clean"),
    "bar_by_roomtype": sql.compute_room_type_rates("clean"),
    "cpor": sql.compute_room_type_rates("clean"),
}
FULL_REFRESH_JOB_SQL = f"""
WITH ingested AS MATERIALIZED (
    SELECT line_id AS row_id, {sql.COLUMNS} FROM {PARSED_LINES_SQL} WHERE reason IS NULL
), clean AS MATERIALIZED {sql.clean_table("ingested")}
""" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT hotel) AS hotels "
    f"FROM {source_sql}"
    for table, source_sql in _REFRESHED_TABLE_SOURCES.items()
)


def clean_bookings_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysts' lightweight cleaning job and read back its CSV export."""
    export_dir = files.join_path(create_scratch_dir(spark, "export"), "bookings")
    exported, _ = export_for_analysts(
        inputs.open_input_warehouse(spark, data_dir), export_dir
    )
    return exported


_UNFLAGGED = f"""(SELECT * EXCLUDE (system_error) REPLACE (is_canceled != 0 AS is_canceled,
    is_repeated_guest != 0 AS is_repeated_guest, {sql.STATUS_DATE} AS reservation_status_date)
    FROM {sql.FLAGGED} WHERE NOT system_error)"""
CLEAN_BOOKINGS_EXPLORATORY_SQL = f"""
SELECT * RENAME (roomtype_match AS room_type_match, potencial_revenue AS potential_revenue)
FROM {sql.with_seasons(sql.with_features(_UNFLAGGED, sql.COARSE_STAY_PATTERN))}
"""


def append_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming bookings, refresh the clean table and compare old and new monthly seasons."""
    warehouse = Warehouse.temporary(spark)
    copy_table(
        inputs.open_input_warehouse(spark, data_dir), warehouse, schema.RAW_BOOKINGS
    )
    return refresh.append_and_refresh(
        warehouse, inputs.incoming_bookings(spark, data_dir)
    )


APPEND_AND_REFRESH_SQL = f"""
SELECT hotel, arrival_date_month, count(*) AS bookings,
    count(*) FILTER (row_id NOT IN (SELECT row_id FROM raw_bookings)) AS new_bookings,
    sum(potencial_revenue) AS potencial_revenue, seasonality, previous_seasonality
FROM {sql.clean_table(sql.HISTORY_AND_INCOMING)}
LEFT JOIN (SELECT DISTINCT hotel, arrival_date_month, seasonality AS previous_seasonality
    FROM {sql.CLEAN_TABLE}) USING (hotel, arrival_date_month)
GROUP BY hotel, arrival_date_month, seasonality, previous_seasonality
"""


def _merge_feeds(warehouse: Warehouse, data_dir: str) -> None:
    incoming_bookings = inputs.incoming_bookings(warehouse.spark, data_dir)
    status_changes = inputs.status_changes(warehouse.spark, data_dir)
    incremental.merge_deliveries(warehouse, incoming_bookings, status_changes)


def status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming bookings and status changes, and return each booking's current status."""
    warehouse = Warehouse.temporary(spark)
    incremental.bootstrap_from_history(warehouse, inputs.raw_bookings(spark, data_dir))
    _merge_feeds(warehouse, data_dir)
    merged = warehouse.read(incremental.CURRENT_BOOKINGS)
    return merged.select("row_id", "hotel", *STATUS_COLUMNS, "change_id")


_MERGED = sql.with_latest_status(sql.HISTORY_AND_INCOMING)
STATUS_UPSERT_SQL = f"""
SELECT row_id, hotel, is_canceled, reservation_status, reservation_status_date, change_id
FROM {_MERGED}
"""


def deposit_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the booking and status feeds, then settle deposits by each booking's latest status."""
    warehouse = Warehouse.temporary(spark)
    incremental.bootstrap_from_history(warehouse, inputs.raw_bookings(spark, data_dir))
    _merge_feeds(warehouse, data_dir)
    settle_deposits(inputs.open_input_warehouse(spark, data_dir), warehouse)
    return warehouse.read(SETTLED_DEPOSITS)


DEPOSIT_SETTLEMENT_SQL = f"""
WITH dated AS (
    SELECT *, {sql.STATUS_DATE} AS canceled_on, {sql.parse_iso_date("due_date")} AS due_on
    FROM {sql.fill_nulls(_MERGED)}
    JOIN {sql.nans_to_nulls("booking_deposits", ["nightly_deposit"])} USING (row_id)
)
SELECT row_id, hotel, {sql.BILLED_NIGHTS} * greatest(coalesce(nightly_deposit, 0), 0) AS amount,
    CASE WHEN is_canceled = 0 THEN if(reservation_status = 'Check-Out', 'credited', 'open')
        WHEN canceled_on < due_on THEN 'never_due'
        WHEN canceled_on >= due_on THEN if(deposit_type = 'Non Refund', 'forfeited', 'refunded')
        ELSE 'unclear' END AS outcome,
    if(is_canceled = 0, 0, {sql.VALUE}) AS lost_revenue,
    lost_revenue - if(outcome = 'forfeited', amount, 0) AS net_loss
FROM dated
"""


def incremental_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical occupancy, update it from both feeds and return the nights that changed."""
    warehouse = Warehouse.temporary(spark)
    stays = inputs.raw_bookings(spark, data_dir).select(
        "row_id", *STAY_COLUMNS, *STATUS_COLUMNS
    )
    incremental.bootstrap_from_history(warehouse, stays)
    incremental.update_occupancy(warehouse)
    _merge_feeds(warehouse, data_dir)
    return incremental.update_occupancy(warehouse)


INCREMENTAL_OCCUPANCY_SQL = f"""
SELECT hotel, room_type, stay_date, coalesce(earlier.rooms_occupied, 0) AS rooms_before,
    coalesce(later.rooms_occupied, 0) AS rooms_after
FROM {sql.OCCUPANCY} earlier
FULL JOIN {sql.occupancy(sql.fill_nulls(_MERGED))} later USING (hotel, room_type, stay_date)
WHERE rooms_before != rooms_after
"""
