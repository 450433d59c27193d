"""Tail probabilities, evaluated in the JVM by the Commons Math library that ships with Spark."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = F.java_method(
        F.lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), F.lit(method), *double_args
    )
    return result.cast("double")


def _incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    return _call_special_function("Beta", "regularizedBeta", x, a, b)


def chi_square_upper_tail(statistic: Column, dof: Column) -> Column:
    """Return P(X > statistic) for a chi-square variable, or null if the statistic is null."""
    tail = _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
    return F.when(statistic.isNotNull(), tail)


def student_t_lower_tail(statistic: Column, dof: Column) -> Column:
    """Return P(T <= statistic) for Student's t, or null if the statistic is null.

    Supports fractional degrees of freedom.
    """
    x = dof / (dof + statistic * statistic)
    one_tail = _incomplete_beta(x, dof / 2, F.lit(0.5)) / 2
    return F.when(statistic <= 0, one_tail).when(statistic > 0, 1 - one_tail)


def binomial_upper_tail(limit: Column, trials: Column, success_prob: Column) -> Column:
    """Return P(more than ``limit`` successes in ``trials`` independent trials)."""
    tail = _incomplete_beta(success_prob, limit + 1, trials - limit)
    return F.when(trials > limit, tail).otherwise(0.0)


def expected_excess(limit: Column, trials: Column, success_prob: Column) -> Column:
    """Return the expected number of successes above ``limit``.

    The fractional part of ``trials`` is treated as the probability of one additional trial.
    """
    n = F.floor(trials)
    partial_expectation = (
        n * success_prob * binomial_upper_tail(limit - 1, n - 1, success_prob)
    )
    fractional_term = (
        (trials - n) * success_prob * binomial_upper_tail(limit - 1, n, success_prob)
    )
    return (
        partial_expectation
        - limit * binomial_upper_tail(limit, n, success_prob)
        + fractional_term
    )


def max_trials_within_risk(limit: Column, success_prob: Column, risk: float) -> Column:
    """Return the largest number of trials for which P(successes > ``limit``) <= ``risk``.

    The search starts at ``limit`` trials, where the probability is 0, and ends where the expected
    successes reach ``limit`` + 1. The probability there is at least 0.5, so ``risk`` must be lower.
    """
    if not 0 <= risk < 0.5:
        raise ValueError(f"risk must be at least 0 and below 0.5, not {risk}")
    upper_bound = F.ceil((limit + 1) / success_prob)
    return bisect_last_true(
        limit,
        upper_bound,
        lambda n: binomial_upper_tail(limit, n, success_prob) <= risk,
    )


def bisect_last_true(
    low: Column, high: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search ``[low, high]`` for the last integer satisfying ``predicate``, else ``low``."""

    def make_bounds(lower: Column, upper: Column) -> Column:
        return F.struct(
            lower.cast("bigint").alias("good"), upper.cast("bigint").alias("bad")
        )

    def bisect_step(bounds: Column, _step: Column) -> Column:
        mid = F.shiftright(bounds["good"] + bounds["bad"], 1)
        upper_half = F.when(predicate(mid), make_bounds(mid, bounds["bad"]))
        return upper_half.otherwise(make_bounds(bounds["good"], mid))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(high + 1 - low)))
    return F.aggregate(steps, make_bounds(low, high + 1), bisect_step)["good"]
