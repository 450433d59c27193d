"""Compact grouping keys that avoid shuffling all thirty columns of a wide group-by."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from roomtally.functions.names import quoted

DIGEST_COLUMNS = ("_digest_high", "_digest_low")


def digest(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of the column values, split across the two ``DIGEST_COLUMNS``.

    The probability of any collision among 10**12 rows is about 10**-15. Even so, use it only for
    counting; code that flags or deletes a booking must compare the actual values.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each nullable column.
    null_flags = [
        f"isnull({quoted(name)})" for name in columns if df.schema[name].nullable
    ]
    hash_args = ", ".join([*map(quoted, columns), *null_flags])
    return [
        F.expr(f"xxhash64('{name}', {hash_args}) AS {name}") for name in DIGEST_COLUMNS
    ]


def serialize_columns(df: DataFrame, columns: Sequence[str]) -> Column:
    """Serialize the columns into a string key that is equal if and only if all values are equal.

    The key roughly halves the shuffle size and needs only one comparison. Strings are
    length-prefixed so embedded commas cannot be read as delimiters; adding 0 turns -0.0 into 0.0.
    """

    def serialize_field(field: StructField) -> str:
        identifier = quoted(field.name)
        if isinstance(field.dataType, NumericType):
            return f"coalesce(string({identifier} + 0), '')"
        return f"coalesce(string(octet_length(string({identifier}))), ''), string({identifier})"

    return F.expr(
        f"concat_ws(',', {', '.join(serialize_field(df.schema[name]) for name in columns)})"
    )
