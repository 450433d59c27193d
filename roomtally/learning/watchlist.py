"""Ranking of open bookings by revenue at risk, while their rooms can still be resold.

A booking that has been open for months is less likely to cancel than when it was made. The model is
therefore trained on snapshots of past bookings that were still open at several pre-arrival horizons.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions.bookings import stay_value
from roomtally.functions.dates import arrival_date, to_epoch_day
from roomtally.functions.missing import is_true
from roomtally.learning.inputs import TIMING_FEATURES, DEFAULT_FEATURES
from roomtally.learning.risk import MAX_EXAMPLES, train
from roomtally.operators.cleaning import fill_by_type
from roomtally.operators.pace import with_time_on_books
from roomtally.operators.ranking import with_group_row_number
from roomtally.schema import ROW_ID
from roomtally.scratch import staged

RESALE_DAYS = 30

# Ratio between consecutive snapshot horizons (days before arrival).
_HORIZON_GROWTH_FACTOR = 1.4


def rank_open_bookings(
    bookings: DataFrame,
    cutoff: date,
    resale_days: int = RESALE_DAYS,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Rank bookings open at the start of ``cutoff`` with more than ``resale_days`` until arrival.

    ``risk`` is the probability of cancellation given that the booking is still open. The model is
    fitted on at most about ``max_examples`` rows and uses no information from the cutoff onward.
    ``priority`` ranks each hotel's bookings by ``revenue_at_risk``, breaking ties by ``row_id``.
    Missing values become 0 or 'Unknown'; bookings with an undated arrival or cancellation are dropped.
    """
    if resale_days < 0:
        raise ValueError("resale_days must not be negative")
    cutoff_day = to_epoch_day(F.lit(cutoff))
    cleaned_df = fill_by_type(bookings).withColumn(
        "arrival_day", to_epoch_day(arrival_date())
    )
    timeline_df = with_time_on_books(
        cleaned_df.filter(F.col("lead_time") > resale_days)
    )
    day_cols = "arrival_day", "booked_day", "released_day"
    booked_value = stay_value().alias("booked_value")
    timeline_df = staged(
        timeline_df.select(ROW_ID, "hotel", booked_value, *day_cols, *DEFAULT_FEATURES)
    )

    train_df = _build_historical_snapshots(timeline_df, cutoff_day, resale_days + 1)
    model = train(
        train_df, inputs=DEFAULT_FEATURES + TIMING_FEATURES, max_examples=max_examples
    )
    scored_df = model.score(
        _get_open_bookings_as_of(timeline_df, cutoff_day).filter(
            F.col("days_left") > resale_days
        )
    )
    revenue_at_risk = (F.col("risk") * F.col("booked_value")).alias("revenue_at_risk")
    scored_df = scored_df.select(
        ROW_ID, "hotel", "days_left", "booked_value", "risk", revenue_at_risk
    )
    return with_group_row_number(
        scored_df, ["hotel"], [F.desc("revenue_at_risk"), ROW_ID], "priority"
    )


def _get_open_bookings_as_of(timeline_df: DataFrame, day: Column) -> DataFrame:
    """Return bookings open at the start of ``day``, with ``TIMING_FEATURES`` as of that day."""
    is_open = (F.col("booked_day") < day) & ~is_true(F.col("released_day") < day)
    timing_cols = {
        "days_left": F.col("arrival_day") - day,
        "days_held": day - F.col("booked_day"),
    }
    return timeline_df.filter(is_open).withColumns(timing_cols)


def _build_historical_snapshots(
    timeline_df: DataFrame, cutoff_day: Column, min_horizon: int
) -> DataFrame:
    """Snapshot bookings due before the cutoff at ``min_horizon`` or more days before arrival.

    Later arrivals are excluded: only their cancellations are known yet, which would inflate the risk.
    """
    max_step = F.ceil(F.log(_HORIZON_GROWTH_FACTOR, F.col("lead_time") / min_horizon))
    history_df = timeline_df.filter(F.col("arrival_day") < cutoff_day)
    history_df = history_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), max_step))
    )
    snapshot_day = F.col("arrival_day") - F.floor(
        min_horizon * F.pow(_HORIZON_GROWTH_FACTOR, "step")
    )
    return _get_open_bookings_as_of(history_df, snapshot_day).withColumn(
        "canceled", is_true(F.col("released_day") < cutoff_day)
    )
