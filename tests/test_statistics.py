"""Validate hypothesis tests against textbook formulas and numerically integrated densities."""

import math
import random
from collections import Counter
from statistics import mean, variance

import numpy as np
import pytest

from roomtally.operators import statistics
from tests.rows import booking, history, make_dirty_bookings, table

ROWS = make_dirty_bookings(900)


def _label(row: dict, column: str) -> str:
    return "Unknown" if row[column] is None else row[column]


def _integrate(density, upper_bound: float) -> float:
    """Integrate ``density`` from 0 to ``upper_bound`` using Gauss-Legendre quadrature."""
    points, weights = np.polynomial.legendre.leggauss(200)
    return float(weights @ density((points + 1) * upper_bound / 2) * upper_bound / 2)


def _chi_square_upper_tail(statistic: float, k: int) -> float:
    scale = 2 ** (k / 2 - 1) * math.gamma(k / 2)
    return 1 - _integrate(
        lambda x: x ** (k - 1) * np.exp(-x * x / 2) / scale, math.sqrt(statistic)
    )


def _student_lower_tail(statistic: float, k: float) -> float:
    scale = math.exp(math.lgamma((k + 1) / 2) - math.lgamma(k / 2)) / math.sqrt(
        k * math.pi
    )
    return 0.5 + _integrate(
        lambda x: scale * (1 + x * x / k) ** (-(k + 1) / 2), statistic
    )


def test_chi_square_matches_sum_over_full_contingency_table(spark):
    results = statistics.run_cancellation_chi_square(history(spark, ROWS)).collect()
    assert len(results) == 5 * len({_label(row, "hotel") for row in ROWS})
    for result in results:
        hotel_rows = [row for row in ROWS if _label(row, "hotel") == result.hotel]
        pairs = [
            (_label(row, result.column_name), bool(row["is_canceled"]))
            for row in hotel_rows
        ]
        observed, (value_counts, outcome_counts) = Counter(pairs), map(
            Counter, zip(*pairs)
        )
        dof = (len(value_counts) - 1) * (len(outcome_counts) - 1)
        assert (result.bookings, result.degrees_of_freedom) == (len(hotel_rows), dof)
        if dof == 0:
            assert (result.chi_square, result.p_value, result.significant) == (
                None,
                None,
                False,
            )
            continue
        expected = {
            (v, o): value_counts[v] * outcome_counts[o] / len(hotel_rows)
            for v in value_counts
            for o in outcome_counts
        }
        statistic = sum((observed[cell] - e) ** 2 / e for cell, e in expected.items())
        assert result.chi_square == pytest.approx(statistic, abs=1e-9)
        assert result.p_value == pytest.approx(_chi_square_upper_tail(statistic, dof))
        assert result.significant == (result.p_value < 0.05)


def test_chi_square_clamps_p_value_to_minimum_for_strong_dependence(spark):
    rows = [booking(), booking(deposit_type="Non Refund", is_canceled=1)] * 100
    result = statistics.run_cancellation_chi_square(
        history(spark, rows), ["deposit_type"]
    ).first()
    assert (result.chi_square, result.p_value, result.significant) == (200, 1e-9, True)


def test_welch_t_test_matches_textbook_formula(spark):
    rows_with_adr = [
        row for row in ROWS if row["adr"] is not None and not math.isnan(row["adr"])
    ]
    results = statistics.run_non_refundable_t_test(history(spark, ROWS)).collect()
    assert {result.hotel for result in results} == {
        _label(row, "hotel") for row in rows_with_adr
    }
    for result in results:
        hotel_rows = [
            row for row in rows_with_adr if _label(row, "hotel") == result.hotel
        ]
        non_refund_adrs = [
            row["adr"] for row in hotel_rows if row["deposit_type"] == "Non Refund"
        ]
        other_adrs = [
            row["adr"] for row in hotel_rows if row["deposit_type"] != "Non Refund"
        ]
        assert (result.n_non_refund, result.n_other) == (
            len(non_refund_adrs),
            len(other_adrs),
        )
        if (
            min(len(non_refund_adrs), len(other_adrs)) < 2
            or variance(non_refund_adrs) == variance(other_adrs) == 0
        ):
            assert (result.t_statistic, result.degrees_of_freedom, result.p_value) == (
                None,
                None,
                None,
            )
            continue
        a = variance(non_refund_adrs) / len(non_refund_adrs)
        b = variance(other_adrs) / len(other_adrs)
        statistic = (mean(non_refund_adrs) - mean(other_adrs)) / math.sqrt(a + b)
        dof = (a + b) ** 2 / (
            a * a / (len(non_refund_adrs) - 1) + b * b / (len(other_adrs) - 1)
        )
        assert (result.t_statistic, result.degrees_of_freedom) == pytest.approx(
            (statistic, dof)
        )
        assert result.p_value == pytest.approx(_student_lower_tail(statistic, dof))


def test_t_test_returns_null_when_both_samples_have_zero_variance(spark):
    rows = [booking(adr=100.1), booking(adr=80.7, deposit_type="Non Refund")] * 7
    result = statistics.run_non_refundable_t_test(history(spark, rows)).first()
    assert (result.t_statistic, result.p_value, result.significant) == (
        None,
        None,
        False,
    )


def test_correlations_are_stable_with_large_offset_and_null_for_constant_column(spark):
    rng = random.Random(3)
    points = [
        (1e9 + x, x + rng.random(), 0.1) for x in (rng.random() for _ in range(200))
    ]
    df = table(spark, "a double, b double, c double", points)
    actual = {
        row[:2]: row.correlation
        for row in statistics.compute_correlations(df, "abc").collect()
    }
    expected = np.corrcoef(np.array(points)[:, :2].T)[0, 1]
    assert actual == {
        ("a", "b"): pytest.approx(expected),
        ("a", "c"): None,
        ("b", "c"): None,
    }
