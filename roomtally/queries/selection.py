"""Projections, filters, previews and samples of the raw bookings."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.operators import selection
from roomtally.queries import shared_sql as sql
from roomtally.queries.inputs import raw_bookings


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each booking's hotel, room type and rate, and add a constant currency column."""
    return selection.project(
        raw_bookings(spark, data_dir),
        keep=["row_id", "hotel", "assigned_room_type", "adr"],
        rename={"assigned_room_type": "room_type"},
        constants={"currency": "EUR"},
    )


PROJECT_COLUMNS_SQL = """
SELECT row_id, hotel, assigned_room_type AS room_type, adr, 'EUR' AS currency FROM raw_bookings
"""


def filter_not_canceled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings that were not cancelled."""
    return selection.filter_non_canceled(raw_bookings(spark, data_dir))


FILTER_NOT_CANCELED_SQL = (
    "SELECT * FROM raw_bookings WHERE coalesce(is_canceled, 0) = 0"
)


def filter_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Resort Hotel bookings for separate analysis."""
    return selection.filter_by_hotel(raw_bookings(spark, data_dir), "Resort Hotel")


FILTER_HOTEL_SQL = "SELECT * FROM raw_bookings WHERE hotel = 'Resort Hotel'"


def filter_direct_transient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings made directly by guests, the only ones the booking form can duplicate."""
    return selection.filter_self_booked(raw_bookings(spark, data_dir))


FILTER_DIRECT_TRANSIENT_SQL = f"""
SELECT * FROM raw_bookings WHERE row_id IN (SELECT row_id FROM {sql.FILLED} WHERE {sql.SELF_BOOKED})
"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bookings in load order."""
    return selection.get_first_rows(raw_bookings(spark, data_dir), count=5)


HEAD_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY row_id) AS row_position, * FROM raw_bookings
QUALIFY row_position <= 5
"""


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of ten bookings for a spot check."""
    return selection.sample_random_rows(raw_bookings(spark, data_dir), count=10, seed=0)
