"""Division, rounding and conditional sums that are safe under ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally.functions.missing import coalesce_zero


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def safe_divide(
    numerator: Column | str,
    denominator: Column | str,
    otherwise: Column | float | None = None,
) -> Column:
    """Return the quotient if the denominator is positive, else ``otherwise``."""
    divisor = _to_column(denominator)
    return F.when(divisor > 0, _to_column(numerator) / divisor).otherwise(otherwise)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Aggregate: sum ``value`` over the rows that match the condition, or 0 if none match."""
    return coalesce_zero(F.sum(F.when(condition, _to_column(value))))


def truncate(value: Column | str) -> Column:
    """Truncate to a bigint. NaN becomes null, and overflow fails the job."""
    number = _to_column(value)
    overflow_error = F.raise_error(
        F.concat(F.lit("Too large for a whole number: "), number)
    )
    return F.coalesce(
        number.try_cast("bigint"),
        F.when(~F.isnan(number) & (number != 0), overflow_error),
    )


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round a double by scaling it, rounding half to even, and scaling back.

    This matches NumPy's rounding of monetary amounts. ``round`` and ``bround`` use the decimal
    representation instead, so their last digit differs on near-ties.
    """
    scale = 10**decimals
    return F.rint(_to_column(value) * scale) / scale


def mean_to_cents(value: Column | str) -> Column:
    """Aggregate: the exact mean of amounts cast to four decimals, rounded half-even to cents.

    Decimal arithmetic makes the result independent of summation order. The quotient keeps 18
    decimal places, enough to distinguish exact ties from near-ties for up to 10**13 rows.
    Falls back to doubles if an amount reaches 10**14 or the sum 10**20, so no value is dropped.
    """
    amount = _to_column(value).try_cast("decimal(18, 4)")
    mean = F.try_divide(F.try_sum(amount).try_cast("decimal(24, 4)"), F.count(amount))
    exact_mean = F.when(
        F.count(amount) == F.count(value), F.bround(mean, 2).cast("double")
    )
    return F.coalesce(exact_mean, round_half_even(F.avg(value), 2))
