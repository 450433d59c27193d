"""Deposit settlement based on booking outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions.bookings import (
    billable_nights,
    is_canceled,
    is_not_canceled,
    stay_value,
)
from roomtally.functions.dates import parse_iso_date
from roomtally.operators.cleaning import STATUS_DATE, fill_by_type
from roomtally.operators.joins import Lookup
from roomtally.schema import BOOKING_DEPOSITS_SCHEMA, ROW_ID


def settle(deposits: DataFrame, bookings: DataFrame) -> DataFrame:
    """Inner-join deposits to bookings and compute each one's ``amount``, ``outcome`` and losses.

    ``lost_revenue`` is the value of a cancelled stay. ``net_loss`` subtracts any forfeited deposit
    and is negative if the deposit is larger. Missing values default to 0 or 'Unknown', and negative
    deposits are clamped to 0. ``row_id`` is unique in both tables, so the join has no key skew.
    """
    deposit_lookup = Lookup(deposits.select(BOOKING_DEPOSITS_SCHEMA.names), [ROW_ID])
    settled = fill_by_type(deposit_lookup.pick_from(bookings, "inner")).select(
        ROW_ID,
        "hotel",
        (billable_nights() * F.greatest("nightly_deposit", F.lit(0.0))).alias("amount"),
        _settlement_outcome().alias("outcome"),
        F.when(is_canceled(), stay_value()).otherwise(0.0).alias("lost_revenue"),
    )
    forfeited_amount = F.when(
        F.col("outcome") == "forfeited", F.col("amount")
    ).otherwise(0.0)
    return settled.withColumn("net_loss", F.col("lost_revenue") - forfeited_amount)


def unsettled(deposits: DataFrame, settled: DataFrame) -> DataFrame:
    """Return the deposits that ``settle`` could not match to a booking, unchanged."""
    return Lookup(settled.select(ROW_ID), [ROW_ID]).join_to(
        deposits, "left_anti", unique=True
    )


def compute_settlement_totals(settled: DataFrame) -> DataFrame:
    """Aggregate deposit count, amount, gross loss and net loss by hotel and outcome."""
    sums = (F.sum(name).alias(name) for name in ("amount", "lost_revenue", "net_loss"))
    return settled.groupBy("hotel", "outcome").agg(
        F.count("*").alias("deposits"), *sums
    )


def _settlement_outcome() -> Column:
    """Classify a deposit's outcome.

    No deposit is owed for a cancellation before the due date. On or after that date, the deposit
    type determines whether it is forfeited or refunded.
    """
    due_date = parse_iso_date("due_date")
    canceled_on = parse_iso_date(STATUS_DATE)
    return (
        F.when(
            is_not_canceled() & (F.col("reservation_status") == "Check-Out"), "credited"
        )
        .when(is_not_canceled(), "open")
        .when(due_date.isNull() | canceled_on.isNull(), "unclear")
        .when(canceled_on < due_date, "never_due")
        .when(F.col("deposit_type") == "Non Refund", "forfeited")
        .otherwise("refunded")
    )
