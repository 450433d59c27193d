"""Derived feature columns for booking analysis."""

from pyspark.sql import Column, DataFrame

from roomtally.functions import bookings as booking

# The analysts' export uses different names for two of the columns.
_EXPLORATORY_NAMES = {
    "roomtype_match": "room_type_match",
    "potencial_revenue": "potential_revenue",
}


def build_feature_columns() -> dict[str, Column]:
    """Return the ten feature expressions, using the clean table's column names and order."""
    return {
        "total_nights": booking.total_nights(),
        "total_guests": booking.total_guests(),
        "roomtype_match": booking.room_type_match(),
        "assigned_status": booking.assigned_status(),
        "potencial_revenue": booking.potential_revenue(),
        "adr_per_guest": booking.adr_per_guest(),
        "lead_stay_ratio": booking.per_night("lead_time"),
        "cancellation_ratio": booking.cancellation_ratio(),
        "stay_duration_bias": booking.stay_pattern(),
        "changes_per_night": booking.per_night("booking_changes"),
    }


def add_features(bookings: DataFrame) -> DataFrame:
    """Append the feature columns. Expects the bookings' count columns to be integers."""
    return bookings.withColumns(build_feature_columns())


def add_exploratory_features(bookings: DataFrame) -> DataFrame:
    """Append the feature columns in the analysts' export format, with four stay categories."""
    columns = build_feature_columns() | {
        "stay_duration_bias": booking.coarse_stay_pattern()
    }
    return bookings.withColumns(columns).withColumnsRenamed(_EXPLORATORY_NAMES)
