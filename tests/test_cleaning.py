"""Tests for missing value imputation, type casting and booking validation."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from roomtally.operators import cleaning
from roomtally.operators.validation import find_invalid_bookings
from tests.comparison import collect_in_load_order, collect_sorted_tuples
from tests.rows import NAN, booking, history, make_dirty_bookings


def test_imputes_missing_rate_with_median_by_hotel_and_customer_type(spark):
    rows = [booking(adr=rate) for rate in (1.0, 2.0, None, 10.0, 11.0, NAN)]
    rows += [booking(adr=rate, customer_type="Group") for rate in (500.0, None)]
    cleaned_df = cleaning.clean(history(spark, rows))
    assert collect_in_load_order(cleaned_df, "adr") == [1, 2, 6, 10, 11, 6, 500, 500]


def test_missing_rate_without_median_defaults_to_zero_and_existing_rate_is_preserved(
    spark,
):
    rows = [
        booking(adr=None),
        booking(hotel=None, adr=80.0),
        booking(hotel=None, adr=None),
        booking(hotel="Unknown", adr=70.0),
    ]
    cleaned_df = cleaning.clean(history(spark, rows))
    assert collect_in_load_order(cleaned_df, "adr") == [0, 80, 0, 70]
    assert collect_in_load_order(cleaned_df, "hotel") == [
        "Harbour",
        "Unknown",
        "Unknown",
        "Unknown",
    ]


def test_clean_fills_nulls_in_standard_and_extra_columns_except_status_date(spark):
    raw_df = history(spark, make_dirty_bookings(300)).withColumn(
        "floor", F.lit(None).cast("double")
    )
    cleaned_df = cleaning.clean(raw_df).drop(cleaning.STATUS_DATE)
    assert cleaned_df.dropna().count() == 300
    assert [name for name, dtype in cleaned_df.dtypes if dtype == "double"] == ["adr"]


def test_counts_are_truncated_toward_zero(spark):
    raw_df = history(
        spark, [booking(children=number) for number in (1.9, -1.9, NAN, 9e18)]
    )
    assert collect_in_load_order(cleaning.cast_integers(raw_df), "children") == [
        1,
        -1,
        None,
        9 * 10**18,
    ]


def test_agent_integer_overflow_raises_instead_of_returning_null(spark):
    with pytest.raises(
        SparkRuntimeException, match="Too large for a whole number: 1.0E300"
    ):
        cleaning.cast_integers(history(spark, [booking(agent=1e300)])).collect()


def test_fill_missing_values_leaves_rate_and_meal_null(spark):
    raw_df = history(
        spark, [booking(children=NAN, agent=None, country=None, adr=NAN, meal=None)]
    )
    filled_df = cleaning.fill_missing_values(raw_df)
    assert collect_sorted_tuples(
        filled_df, "children", "agent", "country", "adr", "meal"
    ) == [(0, 0, "Unknown", None, None)]


def test_status_date_requires_exact_iso_format(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-7-9",
        "2024-07-09\n",
        "2024-07-09T10",
        "",
        None,
    ]
    raw_df = history(
        spark, [booking(reservation_status_date=text) for text in date_strings]
    )
    parsed = collect_in_load_order(
        cleaning.parse_status_date(raw_df), cleaning.STATUS_DATE
    )
    assert parsed == [date(2024, 2, 29)] + [None] * 6
    with pytest.raises(PySparkException, match="Unreadable reservation_status_date"):
        cleaning.parse_status_date(raw_df, strict=True).collect()


def test_report_counts_filled_nulls_and_missing_and_unparseable_dates(spark):
    rows = [
        booking(adr=NAN, country=None, meal=""),
        booking(reservation_status_date=None),
        booking(reservation_status_date="soon"),
    ]
    assert cleaning.build_cleaning_report(
        history(spark, rows)
    ) == cleaning.CleaningReport(
        rows=3, nulls_filled=2, nulls_left=1, unreadable_status_dates=1
    )


def test_validation_reports_each_rule_violation(spark):
    rows = [
        booking(adr=NAN, children=NAN, is_canceled=None, reservation_status_date=None),
        booking(arrival_date_month=None, reservation_status_date=""),
        booking(lead_time=-1, children=0.5),
        booking(adults=None, is_canceled=1),
    ]
    assert collect_sorted_tuples(
        find_invalid_bookings(history(spark, rows)), "row_id", "rule_name"
    ) == [
        (2, "bad_arrival_date"),
        (2, "bad_status_date"),
        (3, "fractional_children"),
        (3, "negative_value"),
        (4, "no_guests"),
        (4, "status_conflict"),
    ]
