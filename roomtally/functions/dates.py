"""Date expressions. Invalid dates evaluate to null instead of failing the job."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally.functions.names import quoted

# Month names as they appear in the hotels' source systems, in calendar order.
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_MICROS_PER_DAY = 86_400_000_000


def month_names() -> Column:
    """Return ``MONTHS`` as an array column."""
    return F.expr(f"array{MONTHS}")


def is_month_name(col_name: str) -> Column:
    """True if the column exactly matches one of ``MONTHS`` (case-sensitive)."""
    return F.expr(f"{quoted(col_name)} IN {MONTHS}")


def month_number(col_name: str) -> Column:
    """Map a full English month name (case-insensitive) to 1-12, or null if unrecognized.

    Nearly all values match exactly, so lowercasing is only a fallback.
    """

    def build_lookup_sql(key_sql: str, months: Iterable[str]) -> str:
        map_entries = ", ".join(
            f"'{month}', {n}" for n, month in enumerate(months, start=1)
        )
        return f"try_element_at(map({map_entries}), {key_sql})"

    lowercased = (
        f"translate({quoted(col_name)}, '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    exact = build_lookup_sql(quoted(col_name), MONTHS)
    case_insensitive = build_lookup_sql(lowercased, map(str.lower, MONTHS))
    return F.expr(f"coalesce({exact}, {case_insensitive})")


def arrival_date() -> Column:
    """Build the arrival date; null unless the four-digit year, month name and day are valid."""
    year = F.when(
        F.col("arrival_date_year").between(1000, 9999), F.col("arrival_date_year")
    )
    month = month_number("arrival_date_month")
    day = F.col("arrival_date_day_of_month").try_cast("int")
    midnight = [F.lit(0)] * 3
    # ``make_date`` has no ``try_`` variant for invalid dates such as February 30.
    return F.try_make_timestamp_ntz(year, month, day, *midnight).cast("date")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for anything else."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.cast("string").rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_epoch_day(date: Column | str) -> Column:
    """Return days since the Unix epoch as a bigint, so date arithmetic cannot overflow."""
    return F.unix_date(date).cast("bigint")


def from_epoch_day(epoch_day: Column | str) -> Column:
    """Convert an epoch day to a date; the inverse of ``to_epoch_day``."""
    return F.date_from_unix_date(epoch_day)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return from_epoch_day(F.floor(F.unix_micros(timestamp) / _MICROS_PER_DAY))


def month_index(date: Column | str) -> Column:
    """Return months since year 0, so that consecutive months have consecutive indexes."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a ``month_index`` value."""
    return F.make_date(F.floor(index / 12), index % 12 + 1, F.lit(1))


def days_within_month(
    first_of_month: Column | str, start_day: Column, end_day: Column
) -> Column:
    """Count the epoch days in the half-open range ``[start_day, end_day)`` that fall in a month."""
    start = F.greatest(start_day, to_epoch_day(first_of_month))
    end = F.least(end_day, to_epoch_day(F.last_day(first_of_month)) + 1)
    return F.greatest(end - start, F.lit(0))
