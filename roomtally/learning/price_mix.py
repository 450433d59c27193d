"""Decomposition of hotel rates into price seasonality and sales mix effects.

A month's mean rate rises both when prices rise and when the mix shifts to more expensive rooms or
segments. Fitting rate = month effect * room-type effect * segment effect separates the two.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.functions.bookings import is_not_canceled
from roomtally.functions.dates import is_month_name
from roomtally.functions.missing import is_positive
from roomtally.operators.cleaning import fill_by_type

# The first factor absorbs the price level; the others are normalised to a weighted mean of 1.
FACTORS = ("arrival_date_month", "reserved_room_type", "market_segment")

_EFFECTS_SCHEMA = (
    "hotel string, factor string, factor_value string, bookings bigint, mean_adr double, "
    "effect double"
)


def fit_rate_effects(
    bookings: DataFrame, tolerance: float = 1e-6, max_sweeps: int = 50_000
) -> DataFrame:
    """Fit effects that reproduce each level's mean rate, with one row per hotel, factor and level.

    Spark aggregates bookings into cells by hotel, month, room type and segment. The cell count is
    bounded by factor cardinality regardless of booking volume, so each hotel is fitted in one task.
    The job fails if a hotel has not converged to within ``tolerance`` after ``max_sweeps``.
    """
    is_eligible = (
        is_not_canceled() & is_positive("adr") & is_month_name("arrival_date_month")
    )
    cells_df = (
        fill_by_type(bookings.where(is_eligible))
        .groupBy("hotel", *FACTORS)
        .agg(F.count("*").alias("bookings"), F.sum("adr").alias("adr_total"))
    )
    return cells_df.groupBy("hotel").applyInPandas(
        _make_ipf_fitter(tolerance, max_sweeps), _EFFECTS_SCHEMA
    )


def _make_ipf_fitter(
    tolerance: float, max_sweeps: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return an iterative proportional fitting closure, so executors need not import this module."""

    def fit(cells_pdf: pd.DataFrame) -> pd.DataFrame:
        factor_codes, factor_levels = zip(
            *(pd.factorize(cells_pdf[factor]) for factor in FACTORS)
        )
        counts = [np.bincount(codes, cells_pdf["bookings"]) for codes in factor_codes]
        totals = [np.bincount(codes, cells_pdf["adr_total"]) for codes in factor_codes]
        effects = [np.ones(len(levels)) for levels in factor_levels]
        fitted = cells_pdf["bookings"].to_numpy(dtype=float)
        for _ in range(max_sweeps):
            max_error = 0.0
            for codes, total, effect in zip(factor_codes, totals, effects):
                correction = total / np.bincount(codes, fitted)
                effect *= correction
                fitted *= correction[codes]
                max_error = max(max_error, np.abs(correction - 1).max())
            if max_error < tolerance:
                break
        else:
            hotel = cells_pdf["hotel"].iloc[0]
            raise ArithmeticError(
                f"The effects of {hotel} did not settle in {max_sweeps} sweeps"
            )
        for count, effect in zip(counts[1:], effects[1:]):
            mean = np.average(effect, weights=count)
            effect /= mean
            effects[0] *= mean
        return pd.DataFrame(
            {
                "hotel": cells_pdf["hotel"].iloc[0],
                "factor": np.repeat(FACTORS, [len(levels) for levels in factor_levels]),
                "factor_value": np.concatenate(factor_levels),
                "bookings": np.concatenate(counts).astype(np.int64),
                "mean_adr": np.concatenate(totals) / np.concatenate(counts),
                "effect": np.concatenate(effects),
            }
        )

    return fit
