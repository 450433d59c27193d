"""Row-level predicates and derived columns for bookings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally.functions.missing import is_true, nan_to_null, coalesce_zero
from roomtally.functions.numbers import safe_divide

# Inclusive upper bound, in days, of each lead-time bucket except the final open-ended one.
LEAD_TIME_UPPER_BOUNDS = (7, 30, 60, 90, 180)


def is_not_canceled() -> Column:
    """True if ``is_canceled`` is 0 or null. Both predicates are pushed down to a Parquet scan."""
    return F.col("is_canceled").isNull() | (F.col("is_canceled").cast("bigint") == 0)


def is_canceled() -> Column:
    return ~is_not_canceled()


def is_direct_transient() -> Column:
    """True if the booking was sold through the hotel's direct channel to an individual guest."""
    return (
        F.col("market_segment").eqNullSafe("Direct")
        & F.col("distribution_channel").eqNullSafe("Direct")
        & F.col("customer_type").eqNullSafe("Transient")
    )


def has_no_intermediary() -> Column:
    """True if the booking has no agent or company, meaning both ids are missing or 0."""
    return (coalesce_zero(nan_to_null("agent")) == 0) & (
        coalesce_zero(nan_to_null("company")) == 0
    )


def is_self_booked() -> Column:
    """True if the guest submitted the booking through the hotel's booking form.

    Only these bookings can be duplicate form submissions. Identical rows from an agency or a
    company are valid: each is a separate room in a block booking.
    """
    return is_direct_transient() & has_no_intermediary()


def total_nights() -> Column:
    return F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")


def billable_nights() -> Column:
    """Return total nights, clamped to a minimum of 0."""
    return F.greatest(total_nights(), F.lit(0))


def stay_value() -> Column:
    """Return the revenue if the stay takes place: ADR times billable nights."""
    return F.col("adr") * billable_nights()


def total_guests() -> Column:
    return F.col("adults") + F.col("children") + F.col("babies")


def potential_revenue() -> Column:
    """Return ADR times recorded nights, regardless of cancellation status."""
    return F.col("adr") * total_nights()


def adr_per_guest() -> Column:
    return safe_divide("adr", total_guests(), otherwise=0.0)


def per_night(col_name: str) -> Column:
    """Divide a column by total nights; day-use bookings keep the original value."""
    return safe_divide(col_name, total_nights(), otherwise=F.col(col_name))


def cancellation_ratio() -> Column:
    """Return the cancellation rate of the guest's previous bookings, or 0 if there are none."""
    previous_bookings = F.col("previous_cancellations") + F.col(
        "previous_bookings_not_canceled"
    )
    return safe_divide("previous_cancellations", previous_bookings, otherwise=0.0)


def room_type_match() -> Column:
    return is_true(F.col("reserved_room_type") == F.col("assigned_room_type"))


def assigned_status() -> Column:
    """Classify the room assignment as normal, upgrade or downgrade by alphabetical room type."""
    reserved = F.col("reserved_room_type")
    assigned = F.col("assigned_room_type")
    return (
        F.when(reserved == assigned, "Normal")
        .when(reserved < assigned, "Upgrade")
        .when(reserved > assigned, "Downgrade")
        .otherwise("Desconocido")
    )


def stay_pattern() -> Column:
    """Classify the stay into one of six categories by its weekend and weekday nights."""
    weekend = F.col("stays_in_weekend_nights")
    week = F.col("stays_in_week_nights")
    return (
        F.when(
            weekend > week, F.when(week == 0, "Pure Weekend").otherwise("Weekend Heavy")
        )
        .when(
            week > weekend, F.when(weekend == 0, "Pure Week").otherwise("Weekday Heavy")
        )
        .when((weekend > 0) & (week > 0), "Mixed Stay")
        .otherwise("Day use")
    )


def coarse_stay_pattern() -> Column:
    """Classify the stay into one of the four categories used in the analyst export."""
    weekend = F.col("stays_in_weekend_nights")
    week = F.col("stays_in_week_nights")
    return (
        F.when(weekend > week, "Weekend Heavy")
        .when(week > weekend, "Weekday Heavy")
        .when((weekend > 0) & (week > 0), "Mixed")
        .otherwise("Day Use")
    )


def lead_band() -> Column:
    """Bucket lead time into labels from '0-7' to '181+'. Negative values map to '0-7'."""
    lower_bounds = (0, *(upper + 1 for upper in LEAD_TIME_UPPER_BOUNDS))
    buckets = [
        F.when(F.col("lead_time") <= upper, f"{lower}-{upper}")
        for lower, upper in zip(lower_bounds, LEAD_TIME_UPPER_BOUNDS)
    ]
    return F.coalesce(*buckets, F.lit(f"{lower_bounds[-1]}+"))
