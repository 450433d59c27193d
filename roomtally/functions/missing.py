"""Missing-value helpers. Null and NaN both count as missing; an empty string does not."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from roomtally.schema import UNKNOWN


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null in a floating-point column so that aggregates skip it."""
    return F.nanvl(col_name, F.lit(None))


def coalesce_unknown(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(UNKNOWN))


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that the result and its negation cover all rows."""
    return condition.eqNullSafe(True)


def is_not_null_or_nan(col_name: str) -> Column:
    return F.col(col_name).isNotNull() & ~F.isnan(col_name)


def is_positive(col_name: str) -> Column:
    """True if a floating-point column is > 0. Excludes NaN, which Spark sorts above all numbers."""
    return (F.col(col_name) > 0) & ~F.isnan(col_name)
