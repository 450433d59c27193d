"""Missing value imputation and column type casting."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions.dates import parse_iso_date
from roomtally.functions.missing import (
    is_not_null_or_nan,
    is_floating,
    nan_to_null,
    coalesce_unknown,
)
from roomtally.functions.names import quoted
from roomtally.functions.numbers import sum_if, truncate
from roomtally.operators.joins import Lookup
from roomtally.operators.quantiles import compute_exact_quantiles
from roomtally.schema import ROW_ID, UNKNOWN

STATUS_DATE = "reservation_status_date"

# Grouping keys used to impute missing rates.
RATE_GROUP_KEYS = ("hotel", "customer_type")

# Defaults for columns where a missing value has a well-defined meaning.
OPTIONAL_DEFAULTS = {"children": 0, "agent": 0, "company": 0, "country": UNKNOWN}

FLAG_COLUMNS = ("is_canceled", "is_repeated_guest")


@dataclass(frozen=True)
class CleaningReport:
    rows: int
    nulls_filled: int
    nulls_left: int
    unreadable_status_dates: int


def nans_to_nulls(rows: DataFrame) -> DataFrame:
    float_columns = [field.name for field in rows.schema if is_floating(field)]
    return rows.withColumns({name: nan_to_null(name) for name in float_columns})


def fill_by_type(rows: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Fill missing numbers with 0 and strings with 'Unknown', except in ``skip`` and the row id."""
    columns = [name for name in rows.columns if name != ROW_ID and name not in skip]
    return rows.fillna(0, subset=columns).fillna(UNKNOWN, subset=columns)


def fill_missing_values(
    rows: DataFrame, defaults: Mapping[str, Any] = OPTIONAL_DEFAULTS
) -> DataFrame:
    """Fill only the given columns, truncating those with an integer default to integers."""
    integer_columns = [
        name for name, default in defaults.items() if isinstance(default, int)
    ]
    truncated_df = rows.withColumns({name: truncate(name) for name in integer_columns})
    return nans_to_nulls(truncated_df).fillna(dict(defaults))


def cast_integers(rows: DataFrame, skip: Collection[str] = ("adr",)) -> DataFrame:
    """Truncate the floating-point columns, which hold counts and ids, to integers."""
    float_columns = [field.name for field in rows.schema if is_floating(field)]
    return rows.withColumns(
        {name: truncate(name) for name in float_columns if name not in skip}
    )


def cast_flags(rows: DataFrame, columns: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Cast 0/1 columns to booleans. Any nonzero value is true and nulls are preserved."""
    return rows.withColumns({name: F.col(name) != 0 for name in columns})


def has_invalid_status_date() -> Column:
    return F.col(STATUS_DATE).isNotNull() & parse_iso_date(STATUS_DATE).isNull()


def parse_status_date(bookings: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the status date. Invalid values become null, or fail the job if ``strict`` is set."""
    parsed_date = parse_iso_date(STATUS_DATE)
    if strict:
        parse_error = F.raise_error(
            F.concat(F.lit(f"Unreadable {STATUS_DATE}: "), STATUS_DATE)
        )
        parsed_date = F.when(has_invalid_status_date(), parse_error).otherwise(
            parsed_date
        )
    return bookings.withColumn(STATUS_DATE, parsed_date)


def compute_group_medians(
    rows: DataFrame, column: str = "adr", keys: Sequence[str] = RATE_GROUP_KEYS
) -> Lookup:
    """Compute the exact median per group, excluding groups with a null key or no values."""
    return Lookup(compute_exact_quantiles(rows, keys, column, {"_median": 0.5}), keys)


def impute_median(rows: DataFrame, medians: Lookup, column: str = "adr") -> DataFrame:
    """Impute a column from ``compute_group_medians``. Nulls remain if a group has no median."""
    imputed = F.coalesce(nan_to_null(column), "_median")
    return (
        medians.join_where(rows, ~is_not_null_or_nan(column))
        .withColumn(column, imputed)
        .drop("_median")
    )


def clean(bookings: DataFrame, medians: Lookup | None = None) -> DataFrame:
    """Impute rates with group medians, cast columns, and fill other missing values by type.

    The status date is never filled because it has no meaningful default. If ``medians`` is not
    provided, it is computed from ``bookings``.
    """
    return (
        impute_median(bookings, medians or compute_group_medians(bookings))
        .transform(cast_integers)
        .transform(parse_status_date)
        .transform(fill_by_type)
    )


def cleaning_count_aggs(bookings: DataFrame) -> list[Column]:
    """Return aggregates that count the effects of ``clean``, aliased as in ``CleaningReport``."""
    missing_count_sql = " + ".join(
        (
            f"count_if(nanvl({quoted(field.name)}, NULL) IS NULL)"
            if is_floating(field)
            else f"count_if({quoted(field.name)} IS NULL)"
        )
        for field in bookings.schema
        if field.name not in (ROW_ID, STATUS_DATE)
    )
    return [
        F.count("*").alias("rows"),
        F.expr(missing_count_sql).alias("nulls_filled"),
        F.count_if(F.isnull(STATUS_DATE)).alias("nulls_left"),
        F.count_if(has_invalid_status_date()).alias("unreadable_status_dates"),
    ]


def build_cleaning_report(bookings: DataFrame) -> CleaningReport:
    return CleaningReport(*bookings.agg(*cleaning_count_aggs(bookings)).first())


def count_imputations_by_hotel(bookings: DataFrame) -> DataFrame:
    """Count the values ``clean`` imputes with each rule, per hotel and column that has nulls."""
    column_names = [name for name in bookings.columns if name != ROW_ID]
    null_counts_sql = ", ".join(
        f"count(*) - count({quoted(name)})" for name in column_names
    )
    has_median = "count(adr) > 0 AND hotel IS NOT NULL AND customer_type IS NOT NULL"
    group_null_counts = (
        nans_to_nulls(bookings)
        .groupBy(*RATE_GROUP_KEYS)
        .agg(
            F.expr(has_median).alias("has_median"),
            F.map_from_arrays(
                F.lit(column_names), F.expr(f"array({null_counts_sql})")
            ).alias("nulls"),
        )
    )
    column = F.col("column_name")
    uses_median = F.col("has_median") & (column == "adr")
    stays_null = column == STATUS_DATE
    return (
        group_null_counts.select(
            "hotel", "has_median", F.explode("nulls").alias("column_name", "nulls")
        )
        .filter("nulls > 0")
        .groupBy(coalesce_unknown("hotel").alias("hotel"), column)
        .agg(
            F.sum("nulls").alias("nulls_before"),
            sum_if(uses_median, "nulls").alias("filled_by_median"),
            sum_if(~uses_median & ~stays_null, "nulls").alias("filled_by_constant"),
            sum_if(stays_null, "nulls").alias("nulls_left"),
        )
    )
