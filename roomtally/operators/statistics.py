"""Hypothesis tests and correlations, computed for all hotels at once from sums and counts."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.distributions import (
    chi_square_upper_tail,
    student_t_lower_tail,
)
from roomtally.functions.missing import is_not_null_or_nan, is_true
from roomtally.functions.names import quoted
from roomtally.functions.numbers import safe_divide
from roomtally.operators.cancellations import booking_count_aggs
from roomtally.operators.cleaning import fill_by_type

SIGNIFICANCE_LEVEL = 0.05
# Smaller p-values add no useful information, so they are clamped to this minimum.
MIN_P_VALUE = 1e-9

# Default categorical columns to test for association with cancellation.
TESTED_LABELS = (
    "deposit_type",
    "market_segment",
    "distribution_channel",
    "customer_type",
    "meal",
)


def _with_significance(results: DataFrame, p_value: Column, alpha: float) -> DataFrame:
    raw_p_value = F.col("p_value")
    clamped_p_value = F.when(raw_p_value < MIN_P_VALUE, MIN_P_VALUE).otherwise(
        raw_p_value
    )
    return results.withColumn("p_value", p_value).withColumns(
        {"p_value": clamped_p_value, "significant": is_true(raw_p_value < alpha)}
    )


def _sample_variance(value: Column | str) -> Column:
    """Return a sample variance aggregate, forced to 0 for constants to avoid rounding error."""
    variance = F.when(F.min(value) < F.max(value), F.var_samp(value)).otherwise(0.0)
    return F.when(F.count(value) > 1, variance)


def run_cancellation_chi_square(
    bookings: DataFrame,
    columns: Sequence[str] = TESTED_LABELS,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run Pearson's chi-square test of independence from cancellation, per hotel and column."""
    test_keys = ["hotel", "column_name"]
    value_counts = (
        fill_by_type(bookings)
        .select(
            "hotel", "is_canceled", *(F.col(name).cast("string") for name in columns)
        )
        .unpivot(["hotel", "is_canceled"], list(columns), "column_name", "value")
        .groupBy(*test_keys, "value")
        .agg(*booking_count_aggs())
    )
    count = F.col("bookings")
    canceled = F.col("cancellations")
    test_window = Window.partitionBy(*test_keys)
    with_totals = value_counts.withColumns(
        {
            "all": F.sum(count).over(test_window).cast("double"),
            "all_canceled": F.sum(canceled).over(test_window).cast("double"),
        }
    )
    # With a binary outcome, a category's two cells deviate equally and combine into one term.
    total = F.col("all")
    total_canceled = F.col("all_canceled")
    deviation = canceled * total - count * total_canceled
    term = safe_divide(
        deviation * deviation, count * total_canceled * (total - total_canceled)
    )
    degrees_of_freedom = F.greatest(F.count(term) - 1, F.lit(0))
    results = with_totals.groupBy(*test_keys).agg(
        F.sum(count).alias("bookings"),
        degrees_of_freedom.alias("degrees_of_freedom"),
        F.when(degrees_of_freedom > 0, F.sum(term)).alias("chi_square"),
    )
    p_value = chi_square_upper_tail(F.col("chi_square"), F.col("degrees_of_freedom"))
    return _with_significance(results, p_value, alpha)


def run_non_refundable_t_test(
    bookings: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run Welch's one-sided t-test per hotel for a lower mean rate on non-refundable bookings."""
    is_non_refund = F.col("deposit_type") == "Non Refund"
    non_refund_adr = F.when(is_non_refund, F.col("adr"))
    other_adr = F.when(~is_non_refund, F.col("adr"))
    sample_stats = (
        fill_by_type(bookings.filter(is_not_null_or_nan("adr")))
        .groupBy("hotel")
        .agg(
            F.count(non_refund_adr).alias("n_non_refund"),
            F.count(other_adr).alias("n_other"),
            F.avg(non_refund_adr).alias("mean_non_refund"),
            F.avg(other_adr).alias("mean_other"),
            safe_divide(
                _sample_variance(non_refund_adr), F.count(non_refund_adr)
            ).alias("first_error"),
            safe_divide(_sample_variance(other_adr), F.count(other_adr)).alias(
                "second_error"
            ),
        )
    )
    non_refund_mean_var = F.col("first_error")
    other_mean_var = F.col("second_error")
    mean_diff_var = non_refund_mean_var + other_mean_var
    dof_denominator = safe_divide(
        non_refund_mean_var**2, F.col("n_non_refund") - 1
    ) + safe_divide(other_mean_var**2, F.col("n_other") - 1)
    results = sample_stats.withColumns(
        {
            "t_statistic": safe_divide(
                F.col("mean_non_refund") - F.col("mean_other"), F.sqrt(mean_diff_var)
            ),
            "degrees_of_freedom": safe_divide(mean_diff_var**2, dof_denominator),
        }
    ).drop("first_error", "second_error")
    p_value = student_t_lower_tail(F.col("t_statistic"), F.col("degrees_of_freedom"))
    return _with_significance(results, p_value, alpha)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass. Columns must have no missing values.

    Values are shifted by those of the first row before summing. This avoids catastrophic
    cancellation and makes the variance of a constant column exactly 0.
    """
    names = sorted(columns)
    values = df.selectExpr(*(f"double({quoted(name)})" for name in names)).toDF(*names)
    offsets = values.first() or dict.fromkeys(names, 0.0)
    shifted = values.select(
        *((F.col(n) - offsets[n]).alias(f"x{i}") for i, n in enumerate(names))
    )

    def build_co_moment_sql(a: int, b: int) -> str:
        return f"(sum(x{a} * x{b}) - sum(x{a}) * try_divide(sum(x{b}), count(*)))"

    pairs_sql = ", ".join(
        f"struct({a} AS a, {b} AS b, {build_co_moment_sql(a, b)} AS moment)"
        for a, b in combinations(range(len(names)), 2)
    )
    norms_sql = ", ".join(
        f"sqrt({build_co_moment_sql(a, a)})" for a in range(len(names))
    )
    moments = shifted.selectExpr(
        "count(*) AS bookings",
        f"array({norms_sql}) AS spreads",
        f"array({pairs_sql}) AS pairs",
    )
    coefficient = safe_divide("moment", F.expr("spreads[a] * spreads[b]"))
    feature_names = F.lit(names)
    return moments.select("*", F.inline("pairs")).select(
        F.get(feature_names, "a").alias("feature_a"),
        F.get(feature_names, "b").alias("feature_b"),
        "bookings",
        (coefficient / F.greatest(F.abs(coefficient), F.lit(1.0))).alias("correlation"),
    )
