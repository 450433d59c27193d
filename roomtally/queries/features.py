"""Queries for derived booking features, combined and individually, keyed by ``row_id``."""

from pyspark.sql import Column, DataFrame, SparkSession

from roomtally.functions import dates
from roomtally.functions import bookings as booking
from roomtally.operators.cleaning import cast_integers, fill_by_type
from roomtally.operators.features import build_feature_columns
from roomtally.queries import shared_sql as sql
from roomtally.queries.inputs import raw_bookings

_FEATURES = sql.with_features(sql.truncate_to_integers(sql.FILLED))


def _select_features(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    imputed = cast_integers(fill_by_type(raw_bookings(spark, data_dir)))
    return imputed.select(
        "row_id", *(column.alias(name) for name, column in columns.items())
    )


def booking_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ten features: stay length, guests, upgrade, revenue, ratios and stay pattern."""
    return _select_features(spark, data_dir, **build_feature_columns())


BOOKING_FEATURES_SQL = f"SELECT * EXCLUDE ({sql.COLUMNS}) FROM {_FEATURES}"


def total_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each stay in nights."""
    return _select_features(spark, data_dir, total_nights=booking.total_nights())


TOTAL_NIGHTS_SQL = f"SELECT row_id, total_nights FROM {_FEATURES}"


def total_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of guests on each booking."""
    return _select_features(spark, data_dir, total_guests=booking.total_guests())


TOTAL_GUESTS_SQL = f"SELECT row_id, total_guests FROM {_FEATURES}"


def roomtype_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each booking's assigned room type matches the reserved type."""
    return _select_features(spark, data_dir, roomtype_match=booking.room_type_match())


ROOMTYPE_MATCH_SQL = f"SELECT row_id, roomtype_match FROM {_FEATURES}"


def assigned_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each room assignment as an upgrade, a downgrade or neither."""
    return _select_features(spark, data_dir, assigned_status=booking.assigned_status())


ASSIGNED_STATUS_SQL = f"SELECT row_id, assigned_status FROM {_FEATURES}"


def potential_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's potential revenue, regardless of cancellation status."""
    return _select_features(
        spark, data_dir, potencial_revenue=booking.potential_revenue()
    )


POTENTIAL_REVENUE_SQL = f"SELECT row_id, potencial_revenue FROM {_FEATURES}"


def adr_per_guest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's average daily rate (ADR) per guest."""
    return _select_features(spark, data_dir, adr_per_guest=booking.adr_per_guest())


ADR_PER_GUEST_SQL = f"SELECT row_id, adr_per_guest FROM {_FEATURES}"


def lead_stay_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's lead time in days divided by its number of nights."""
    return _select_features(
        spark, data_dir, lead_stay_ratio=booking.per_night("lead_time")
    )


LEAD_STAY_RATIO_SQL = f"SELECT row_id, lead_stay_ratio FROM {_FEATURES}"


def cancellation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each guest's previous bookings that were cancelled."""
    return _select_features(
        spark, data_dir, cancellation_ratio=booking.cancellation_ratio()
    )


CANCELLATION_RATIO_SQL = f"SELECT row_id, cancellation_ratio FROM {_FEATURES}"


def stay_duration_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stay into one of six weekend/weekday patterns."""
    return _select_features(spark, data_dir, stay_duration_bias=booking.stay_pattern())


STAY_DURATION_BIAS_SQL = f"SELECT row_id, stay_duration_bias FROM {_FEATURES}"


def stay_duration_bias_coarse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stay into one of the analysts' four weekend/weekday patterns."""
    return _select_features(
        spark, data_dir, stay_duration_bias=booking.coarse_stay_pattern()
    )


STAY_DURATION_BIAS_COARSE_SQL = f"""
SELECT row_id, {sql.COARSE_STAY_PATTERN} AS stay_duration_bias FROM {sql.FILLED}
"""


def changes_per_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of changes to each booking per night of stay."""
    return _select_features(
        spark, data_dir, changes_per_night=booking.per_night("booking_changes")
    )


CHANGES_PER_NIGHT_SQL = f"SELECT row_id, changes_per_night FROM {_FEATURES}"


def arrival_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each arrival date from its year, month and day, returning null for invalid dates."""
    return _select_features(spark, data_dir, arrival_date=dates.arrival_date())


ARRIVAL_DATE_SQL = f"SELECT row_id, {sql.ARRIVAL} AS arrival_date FROM raw_bookings"
