"""Approximate single-pass profiling with mergeable sketches. Only the sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions.bookings import is_canceled
from roomtally.functions.missing import (
    is_not_null_or_nan,
    nan_to_null,
    coalesce_unknown,
    coalesce_zero,
)
from roomtally.functions.names import quoted
from roomtally.operators.cleaning import RATE_GROUP_KEYS, fill_by_type
from roomtally.operators.duplicates import get_fingerprint_columns
from roomtally.operators.joins import lookup_join
from roomtally.operators.profiling import aggregate_per_column
from roomtally.schema import ROW_ID

# A HyperLogLog sketch with 2**16 registers takes 64 kB and has a standard error of 0.4%.
_HLL_LOG_REGISTERS = 16
# A quantile sketch's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1000

PERCENTILES = (5, 25, 50, 75, 95, 99)


def _approx_distinct_sql(columns_sql: str) -> str:
    """Build SQL for the approximate count of distinct value combinations, capped at the row count.

    Values are hashed first so that nulls and empty strings, which the sketch skips, are counted.
    """
    sketch = f"hll_sketch_agg(xxhash64({columns_sql}), {_HLL_LOG_REGISTERS})"
    return f"least(hll_sketch_estimate({sketch}), count(*))"


def estimate_distinct_values(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count, counting null as one value."""
    aggregates = {
        "non_null_count": "count({0})",
        "distinct_estimate": _approx_distinct_sql("{0}"),
    }
    return aggregate_per_column(df, **aggregates).select("column_name", *aggregates)


def estimate_duplicate_share(
    bookings: DataFrame, group_col: str = "market_segment"
) -> DataFrame:
    """Estimate the percentage of duplicate bookings in each group."""
    distinct_sql = _approx_distinct_sql(
        ", ".join(map(quoted, get_fingerprint_columns(bookings)))
    )
    counts = (
        fill_by_type(bookings)
        .groupBy(group_col)
        .agg(
            F.count("*").alias("bookings"),
            F.expr(distinct_sql).alias("distinct_estimate"),
        )
    )
    duplicate_count = F.col("bookings") - F.col("distinct_estimate")
    return counts.withColumn("duplicate_pct", 100 * duplicate_count / F.col("bookings"))


def estimate_missing_rates(bookings: DataFrame) -> DataFrame:
    """Impute each missing rate as its group's approximate median, or 0 if the group has none."""
    medians = (
        bookings.filter(is_not_null_or_nan("adr"))
        .groupBy(*RATE_GROUP_KEYS)
        .agg(
            F.count("*").alias("known_rates"),
            F.percentile_approx("adr", 0.5, _QUANTILE_ACCURACY).alias("filled_adr"),
        )
    )
    missing_rates = bookings.filter(~is_not_null_or_nan("adr")).select(
        ROW_ID, *RATE_GROUP_KEYS
    )
    return lookup_join(missing_rates, medians, RATE_GROUP_KEYS).select(
        ROW_ID,
        *(coalesce_zero(name).alias(name) for name in ("known_rates", "filled_adr")),
    )


def estimate_percentiles(
    bookings: DataFrame,
    measures: Sequence[str] = ("adr", "lead_time"),
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of each measure, grouped by hotel and cancellation status."""
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarise_measure(name: str) -> Column:
        value = nan_to_null(name).cast("double")
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("value_count"),
            F.percentile_approx(value, probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )

    estimates_by_percentile = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), "estimates"
    )
    return (
        bookings.groupBy(
            coalesce_unknown("hotel").alias("hotel"), is_canceled().alias("canceled")
        )
        .agg(F.array(*map(summarise_measure, measures)).alias("summaries"))
        .select("hotel", "canceled", F.inline("summaries"))
        .filter("value_count > 0")
        .select("*", F.explode(estimates_by_percentile).alias("pct", "estimate"))
        .select("hotel", "canceled", "measure", "pct", "value_count", "estimate")
    )
