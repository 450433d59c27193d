"""Evaluation metrics for risk models. Rows need a ``risk`` score and boolean ``canceled`` label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.functions.numbers import safe_divide
from roomtally.operators.joins import lookup_join
from roomtally.operators.ranking import with_group_row_number, with_running_total
from roomtally.schema import ROW_ID


def compute_roc_auc(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC ``auc`` for each group.

    This is the probability that a cancelled booking scores higher than a non-cancelled one, with
    ties counting as 0.5. It is null unless both classes are present.
    """
    counts_df = scored_df.groupBy(*keys, "risk").agg(
        F.count_if("canceled").alias("positives"),
        F.count_if(~F.col("canceled")).alias("negatives"),
    )
    # Use one global running total; each group subtracts the offset from the preceding groups.
    cumulative_df = with_running_total(
        counts_df, [*keys, "risk"], "negatives", "so_far"
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    running_negatives = F.col("so_far")
    mean_negatives_below = safe_divide(
        F.sum(positives * (running_negatives - negatives / 2)), F.sum(positives)
    )
    auc = safe_divide(
        mean_negatives_below - F.min(running_negatives - negatives), F.sum(negatives)
    )
    return cumulative_df.groupBy(*keys).agg(auc.alias("auc"))


def count_cancellations_in_riskiest_half(
    scored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the cancellations in each group's top half by risk (rounded down), as ``caught``.

    Ties are broken by ascending row id.
    """
    ranked_df = with_group_row_number(scored_df, keys, [F.desc("risk"), ROW_ID], "rank")
    group_sizes_df = ranked_df.groupBy(*keys).agg(F.count("*").alias("size"))
    is_true_positive = F.col("canceled") & (2 * F.col("rank") <= F.col("size"))
    joined_df = lookup_join(ranked_df, group_sizes_df, keys)
    return joined_df.groupBy(*keys).agg(F.count_if(is_true_positive).alias("caught"))


def compute_calibration(scored_df: DataFrame, bands: int = 10) -> DataFrame:
    """Compute the mean predicted risk and observed cancellation rate per equal-width risk bin.

    Forecasts sum risk scores as probabilities, which is only valid if they are well calibrated.
    """
    bin_index = F.least(F.floor(F.col("risk") * bands), F.lit(bands - 1))
    return scored_df.groupBy((bin_index / bands).alias("risk_from")).agg(
        F.count("*").alias("bookings"),
        F.avg("risk").alias("mean_risk"),
        (F.count_if("canceled") / F.count("*")).alias("cancellation_rate"),
    )
