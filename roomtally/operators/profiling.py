"""Exact data profiling for any table: row counts, nulls, distinct values and frequencies."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from roomtally.functions.missing import is_floating
from roomtally.functions.names import quoted
from roomtally.operators.cleaning import nans_to_nulls
from roomtally.operators.ranking import top_n_per_group, with_group_row_number
from roomtally.schema import ROW_ID
from roomtally.scratch import checkpointed

# Categorical booking columns.
LABEL_COLUMNS = (
    "hotel",
    "arrival_date_year",
    "arrival_date_month",
    "meal",
    "market_segment",
    "distribution_channel",
    "deposit_type",
    "customer_type",
    "reservation_status",
)

# SQL expressions that format a value as a string, keyed by widened data type.
_TO_STRING_EXPRS = {
    "bigint": "string(value)",
    "double": "if(value IS NULL, NULL, format_string('%.2f', round(value, 2)))",
    "string": "value",
}


def get_data_fields(rows: DataFrame) -> list[StructField]:
    """Return all schema fields except the row ID, which only records load order."""
    return [field for field in rows.schema if field.name != ROW_ID]


def aggregate_per_column(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Return one row per column with its name, position, type and aggregates, in a single pass.

    Each aggregate is a SQL template with ``{0}`` as the column placeholder. NaN is treated as null.
    """
    fields = get_data_fields(rows)
    agg_template = ", ".join(
        f"{aggregate} AS {name}" for name, aggregate in aggregates.items()
    )
    entries_sql = ", ".join(
        f"struct({position}L AS column_position, '{field.dataType.simpleString()}' AS data_type, "
        f"{agg_template.format(quoted(field.name))})"
        for position, field in enumerate(fields, start=1)
    )
    entries_by_name = F.map_from_arrays(
        F.lit([field.name for field in fields]), "entries"
    )
    return (
        nans_to_nulls(rows)
        .selectExpr(f"array({entries_sql}) AS entries")
        .select(F.explode(entries_by_name).alias("column_name", "entry"))
        .select("column_name", "entry.*")
    )


def build_column_profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, and total, non-null and null counts."""
    counts = aggregate_per_column(
        rows, total_rows="count(*)", non_null_count="count({0})"
    )
    return counts.withColumn(
        "null_count", F.col("total_rows") - F.col("non_null_count")
    )


def find_columns_with_nulls(rows: DataFrame) -> DataFrame:
    """Return the name and null count of each column that has missing values."""
    return (
        build_column_profile(rows)
        .filter("null_count > 0")
        .select("column_name", "null_count")
    )


def profile_distinct_values(
    rows: DataFrame, max_cardinality: int = 10, preview_size: int = 5
) -> DataFrame:
    """Return each column's exact distinct count, including null, with its first-seen values.

    Columns with at most ``max_cardinality`` distinct values list them all. Other columns list only
    the first ``preview_size``.
    """
    dtypes = dict.fromkeys(map(_widened_type, get_data_fields(rows)))
    values = checkpointed(
        reduce(DataFrame.union, (_find_first_occurrences(rows, t) for t in dtypes))
    )
    distinct_counts = values.groupBy("column_name").agg(
        F.count("*").alias("distinct_count")
    )
    first_seen = top_n_per_group(
        values,
        ["column_name"],
        ["first_row_id"],
        max(max_cardinality, preview_size),
        "seen_order",
    )
    return (
        first_seen.join(distinct_counts, "column_name")
        .filter(
            (F.col("distinct_count") <= max_cardinality)
            | (F.col("seen_order") <= preview_size)
        )
        .select(
            "column_name", "seen_order", "value_text", "first_row_id", "distinct_count"
        )
    )


def _widened_type(field: StructField) -> str:
    if is_floating(field):
        return "double"
    return "bigint" if isinstance(field.dataType, IntegralType) else "string"


def _find_first_occurrences(rows: DataFrame, dtype: str) -> DataFrame:
    """Return each distinct value and its lowest row ID for the columns that widen to ``dtype``."""
    names = [
        quoted(field.name)
        for field in get_data_fields(rows)
        if _widened_type(field) == dtype
    ]
    return (
        nans_to_nulls(
            rows.selectExpr(ROW_ID, *(f"{dtype}({name}) AS {name}" for name in names))
        )
        .unpivot(ROW_ID, names, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.min(ROW_ID).alias("first_row_id"))
        .selectExpr(
            "column_name", f"{_TO_STRING_EXPRS[dtype]} AS value_text", "first_row_id"
        )
    )


def _count_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    names = [quoted(name) for name in columns]
    return (
        nans_to_nulls(rows)
        .selectExpr(*(f"string({name}) AS {name}" for name in names))
        .unpivot([], names, "column_name", "value_text")
        .dropna(subset="value_text")
        .groupBy("column_name", "value_text")
        .agg(F.count("*").alias("bookings"))
    )


def compute_value_frequencies(
    rows: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Count each non-null value and rank it within its column by descending frequency."""
    order_by = [F.desc("bookings"), "value_text"]
    return with_group_row_number(
        _count_values(rows, columns), ["column_name"], order_by, "frequency_rank"
    )


def find_spelling_variants(
    rows: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Return values that differ only in case or padding from a canonical spelling, paired with it.

    All jobs compare strings exactly, so each variant becomes a separate hotel or segment. The
    canonical spelling is the most frequent one, with ties broken by sort order.
    """
    variant_window = Window.partitionBy("column_name", F.lower(F.trim("value_text")))
    canonical = F.first("value_text").over(
        variant_window.orderBy(F.desc("bookings"), "value_text")
    )
    spellings = _count_values(rows, columns).withColumn("usual_text", canonical)
    return spellings.filter("value_text != usual_text")
