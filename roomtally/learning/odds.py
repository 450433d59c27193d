"""Adjusted cancellation odds ratios for selected booking features.

The coefficients are the output here, so they are solved to machine precision with Newton's method.
Each iteration is one aggregation; only the small gradient and Hessian are collected to the driver.
"""

from collections.abc import Iterable
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.errors import NotConvergedError
from roomtally.functions.missing import coalesce_zero
from roomtally.learning.inputs import with_outcome
from roomtally.operators.cleaning import fill_by_type
from roomtally.scratch import checkpoint_with_metrics

# Newton's method converges quadratically, so the remaining error is about this value squared.
_STEP_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200


def _build_regression_terms() -> dict[str, Column]:
    return {
        "intercept": F.lit(1),
        "log_lead": F.log1p(F.greatest("lead_time", F.lit(0))),
        "non_refund": F.col("deposit_type") == "Non Refund",
        "direct": F.col("market_segment") == "Direct",
        "transient": F.col("customer_type") == "Transient",
        "repeated_guest": F.col("is_repeated_guest") > 0,
        "canceled_before": F.col("previous_cancellations") > 0,
        "has_requests": F.col("total_of_special_requests") > 0,
    }


class _Objective(NamedTuple):
    """The penalised log-likelihood and Newton step at a given coefficient vector."""

    value: float
    step: np.ndarray


def compute_odds_ratios(bookings: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Return one odds ratio per logistic regression term, or no rows unless both classes occur.

    Half of ``l2_penalty`` times the squared coefficients, excluding the intercept, is subtracted
    from the log-likelihood. This keeps the odds finite when a feature occurs with only one class.
    """
    terms = _build_regression_terms()
    # Group identical feature values into weighted examples so iterations do not rescan bookings.
    patterns_df, totals = checkpoint_with_metrics(
        fill_by_type(with_outcome(bookings))
        .groupBy(*(term.cast("double").alias(name) for name, term in terms.items()))
        .agg(F.count("*").alias("bookings"), F.count_if("canceled").alias("canceled")),
        bookings=coalesce_zero(F.sum("bookings")),
        canceled=coalesce_zero(F.sum("canceled")),
    )
    has_both_classes = 0 < totals["canceled"] < totals["bookings"]
    coefficients = np.zeros(len(terms))
    if has_both_classes:
        coefficients[0] = np.log(
            totals["canceled"] / (totals["bookings"] - totals["canceled"])
        )
        coefficients = _maximise_likelihood(
            patterns_df, list(terms), coefficients, l2_penalty
        )
    odds_ratios = F.map_from_arrays(F.lit(list(terms)), F.lit(np.exp(coefficients)))
    return (
        patterns_df.agg(F.sum("bookings").alias("bookings"))
        .filter(F.lit(has_both_classes))
        .select(F.explode(odds_ratios).alias("term", "odds_ratio"), "bookings")
    )


def _maximise_likelihood(
    patterns_df: DataFrame,
    terms: list[str],
    initial_guess: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit coefficients with Newton's method, halving any step that would lower the objective."""
    coefficients = initial_guess
    objective = _evaluate_objective(patterns_df, terms, initial_guess, l2_penalty)
    step = objective.step
    for _ in range(_MAX_ITERATIONS):
        if np.abs(objective.step).max() < _STEP_TOLERANCE:
            return coefficients + objective.step
        candidate = _evaluate_objective(
            patterns_df, terms, coefficients + step, l2_penalty
        )
        if candidate.value >= objective.value or np.isclose(
            candidate.value, objective.value, rtol=1e-12
        ):
            coefficients = coefficients + step
            objective = candidate
            step = candidate.step
        else:
            step = step / 2
    raise NotConvergedError(f"The odds did not converge in {_MAX_ITERATIONS} passes")


def _evaluate_objective(
    patterns_df: DataFrame,
    terms: list[str],
    coefficients: np.ndarray,
    l2_penalty: float,
) -> _Objective:
    term_pairs = list(combinations_with_replacement(terms, 2))
    margin = sum(
        F.col(name) * float(weight) for name, weight in zip(terms, coefficients)
    )
    log_likelihood, gradient_sums, hessian_sums = (
        patterns_df.withColumn("margin", margin)
        .withColumn("chance", F.expr("1 / (1 + exp(-margin))"))
        .selectExpr(
            "sum(canceled * margin - bookings * (greatest(margin, 0) + log1p(exp(-abs(margin)))))",
            _build_sum_array_sql(
                f"(canceled - bookings * chance) * {name}" for name in terms
            ),
            _build_sum_array_sql(
                f"bookings * chance * (1 - chance) * {a} * {b}" for a, b in term_pairs
            ),
        )
        .first()
    )
    upper_triangle = np.zeros((len(terms), len(terms)))
    upper_triangle[np.triu_indices(len(terms))] = hessian_sums
    penalties = np.array([0.0] + [l2_penalty] * (len(terms) - 1))
    hessian = upper_triangle + np.triu(upper_triangle, 1).T + np.diag(penalties)
    gradient = np.array(gradient_sums) - penalties * coefficients
    value = log_likelihood - penalties @ coefficients**2 / 2
    return _Objective(value, np.linalg.solve(hessian, gradient))


def _build_sum_array_sql(expressions: Iterable[str]) -> str:
    return f"array({', '.join(f'sum({expression})' for expression in expressions)})"
