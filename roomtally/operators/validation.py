"""Data quality checks for bookings with unparseable dates or invalid values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions.dates import arrival_date
from roomtally.functions.missing import nan_to_null, coalesce_zero
from roomtally.operators.cleaning import has_invalid_status_date


def get_booking_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A null result is not a violation."""
    children = nan_to_null("children")
    canceled = F.col("is_canceled")
    status = F.col("reservation_status")
    non_negative_columns = (
        "lead_time",
        "adr",
        "stays_in_weekend_nights",
        "stays_in_week_nights",
    )
    return {
        "bad_arrival_date": arrival_date().isNull(),
        "bad_status_date": has_invalid_status_date(),
        "negative_value": F.least(*non_negative_columns) < 0,
        "fractional_children": children != F.rint(children),
        "no_guests": (coalesce_zero("adults") == 0)
        & (coalesce_zero(children) == 0)
        & (coalesce_zero("babies") == 0),
        "status_conflict": ((canceled == 0) & status.isin("Canceled", "No-Show"))
        | ((canceled != 0) & (status == "Check-Out")),
    }


def find_invalid_bookings(
    bookings: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per rule violation, with all booking columns and the ``rule_name``."""
    violations = [
        F.when(condition, name)
        for name, condition in (rules or get_booking_rules()).items()
    ]
    invalid_bookings = bookings.filter(F.coalesce(*violations).isNotNull())
    return invalid_bookings.withColumn(
        "rule_name", F.explode(F.array(*violations))
    ).dropna(subset="rule_name")
