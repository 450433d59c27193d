"""Occupancy forecasts and overbooking policies based on predicted cancellation risk."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.bookings import is_not_canceled, total_nights
from roomtally.functions.dates import from_epoch_day, month_names
from roomtally.functions.distributions import (
    binomial_upper_tail,
    expected_excess,
    bisect_last_true,
)
from roomtally.functions.missing import coalesce_unknown, coalesce_zero
from roomtally.functions.numbers import safe_divide, sum_if
from roomtally.learning.risk import RiskModel
from roomtally.operators.cleaning import fill_by_type
from roomtally.operators.intervals import sum_overlapping_intervals
from roomtally.operators.joins import Lookup
from roomtally.operators.occupancy import (
    explode_span_dates,
    explode_stay_nights,
    get_valid_stays,
    with_capacity,
)
from roomtally.operators.pace import with_time_on_books
from roomtally.operators.seasons import MONTH, build_season_lookup
from roomtally.schema import ROW_ID
from roomtally.session import get_shuffle_partitions

_MARKET_KEYS = ("hotel", "seasonality")


@dataclass(frozen=True)
class PolicyAssumptions:
    """Assumed effects of overbooking and deposits.

    Alternative policies were never tested, so guest response cannot be estimated from the data.
    """

    # Cost of walking (relocating) a guest, as a multiple of the nightly rate.
    walk_cost: float = 2.0
    # Fraction of the stay's price paid as a deposit and forfeited on late cancellation.
    deposit_share: float = 0.2
    # Fraction of late cancellations that the deposit prevents.
    deterrence: float = 0.15
    # Fraction of demand lost for each day earlier that the deposit is due.
    demand_lost_per_day: float = 0.001
    # Weight of the historical predicted risk as a prior, in incoming room-nights.
    history_weight: float = 100.0


def score_stays(bookings: DataFrame, model: RiskModel) -> DataFrame:
    """Return valid stays with their predicted ``risk``, deduplicated by row ID."""
    scored_df = model.score(get_valid_stays(bookings))
    return scored_df.select(
        ROW_ID, "hotel", "arrival_day", "departure_day", "risk"
    ).dropDuplicates([ROW_ID])


def forecast_occupancy(incoming_df: DataFrame, model: RiskModel) -> DataFrame:
    """Return booked and expected occupied rooms per hotel and night."""
    return (
        explode_stay_nights(score_stays(incoming_df, model))
        .groupBy("hotel", "stay_date")
        .agg(
            F.count("*").alias("rooms_booked"),
            F.sum(1 - F.col("risk")).alias("expected_rooms"),
        )
    )


def recommend_policy(
    history_df: DataFrame,
    incoming_df: DataFrame,
    model: RiskModel,
    assumptions: PolicyAssumptions = PolicyAssumptions(),
) -> DataFrame:
    """Find the booking limit and deposit deadline maximising expected RevPAR per hotel and season.

    Nightly demand, capacity, rates and cancellation notice come from ``history_df``. The model
    predicts the risk of incoming bookings. ``booking_limit`` can be any number of rooms up to peak
    demand. The deposit can be due any number of days before arrival, where a deadline of 0 means
    no deposit.
    """
    seasons = build_season_lookup(fill_by_type(history_df, skip=["adr"]))
    terms_df = _build_candidate_deposit_terms(
        history_df, incoming_df, model, seasons, assumptions
    )
    return select_best_policies(
        terms_df.join(
            _compute_demand_distribution(history_df, seasons), list(_MARKET_KEYS)
        ),
        assumptions,
    )


def _with_season(df: DataFrame, date: Column, seasons: Lookup) -> DataFrame:
    with_month_df = df.withColumn(MONTH, F.element_at(month_names(), F.month(date)))
    return seasons.join_to(with_month_df).withColumn(
        "seasonality", coalesce_unknown("seasonality")
    )


def _compute_demand_distribution(history_df: DataFrame, seasons: Lookup) -> DataFrame:
    """Build ``levels``, a histogram of ``nights`` by room ``demand``, per hotel and season."""
    spans_df = sum_overlapping_intervals(
        get_valid_stays(history_df),
        ["hotel"],
        F.col("arrival_day"),
        F.col("departure_day"),
        {"demand": F.lit(1), "rooms_occupied": is_not_canceled()},
        with_gaps=True,
    )
    nightly_df = explode_span_dates(
        with_capacity(spans_df, ["hotel"]).filter("capacity > 0")
    )
    return (
        _with_season(nightly_df, F.col("stay_date"), seasons)
        .groupBy(*_MARKET_KEYS, "capacity", "demand")
        .agg(F.count("*").alias("nights"))
        .groupBy(*_MARKET_KEYS, "capacity")
        .agg(F.sort_array(F.collect_list(F.struct("demand", "nights"))).alias("levels"))
    )


def _build_candidate_deposit_terms(
    history_df: DataFrame,
    incoming_df: DataFrame,
    model: RiskModel,
    seasons: Lookup,
    assumptions: PolicyAssumptions,
) -> DataFrame:
    """Return the ``late_share`` of cancellations after each ``deadline``, per hotel and season.

    Only deadlines one day before an observed cancellation can be optimal: an earlier one covers no
    more cancellations and loses more demand. Each row includes its market's ``mean_adr`` and
    ``predicted_risk``. All metrics are weighted by nights.
    """
    arrival = from_epoch_day("arrival_day")
    risk = F.col("risk")
    nights = total_nights()
    notice_days = F.col("arrival_day") - F.col("released_day")
    deadline = F.when(notice_days.isNull(), 0).otherwise(
        F.greatest(notice_days, F.lit(0)) + 1
    )
    candidate = F.struct(deadline.alias("deadline"), nights.alias("nights"))
    no_deposit = F.struct(F.lit(0).alias("deadline"), F.lit(0).alias("nights"))
    deadline_totals_df = (
        _with_season(
            model.score(with_time_on_books(get_valid_stays(history_df))),
            arrival,
            seasons,
        )
        .select(*_MARKET_KEYS, "adr", "risk", F.inline(F.array(candidate, no_deposit)))
        .groupBy(*_MARKET_KEYS, "deadline")
        .agg(
            F.sum("nights").alias("nights"),
            F.sum(risk * F.col("nights")).alias("past_at_risk"),
            sum_if(F.col("adr") > 0, F.col("adr") * F.col("nights")).alias("value"),
            sum_if(F.col("adr") > 0, "nights").alias("paid_nights"),
        )
    )
    stay_length = F.col("departure_day") - F.col("arrival_day")
    incoming_totals_df = (
        _with_season(score_stays(incoming_df, model), arrival, seasons)
        .groupBy(*_MARKET_KEYS)
        .agg(
            F.sum(stay_length).alias("on_books"),
            F.sum(risk * stay_length).alias("at_risk"),
        )
    )

    window = Window.partitionBy(*_MARKET_KEYS)
    canceled_nights = F.sum(F.when(F.col("deadline") > 0, F.col("nights")).otherwise(0))
    prior_risk = F.sum("past_at_risk").over(window) / F.sum("nights").over(window)
    prior_weight = assumptions.history_weight
    nights_at_risk = coalesce_zero("at_risk") + prior_weight * prior_risk
    metrics = {
        "mean_adr": safe_divide(
            F.sum("value").over(window), F.sum("paid_nights").over(window), 0.0
        ),
        "late_share": safe_divide(
            canceled_nights.over(window.orderBy("deadline")),
            canceled_nights.over(window),
            0.0,
        ),
        "predicted_risk": safe_divide(
            nights_at_risk,
            coalesce_zero("on_books") + prior_weight,
            otherwise=prior_risk,
        ),
    }
    terms_df = deadline_totals_df.join(
        incoming_totals_df, list(_MARKET_KEYS), "left"
    ).withColumns(metrics)
    return terms_df.select(*_MARKET_KEYS, "deadline", *metrics)


def select_best_policies(
    terms_df: DataFrame, assumptions: PolicyAssumptions
) -> DataFrame:
    """Find the optimal booking limit for each deadline, then select each market's best deadline.

    Each night the hotel accepts demand up to its limit. Guests show up independently, and those
    over capacity are walked at a cost. Marginal revenue decreases with each booking, so on any
    night the optimal limit is the last at which it is positive. Ties go to the most lenient terms.
    """
    capacity = F.col("capacity")
    deadline = F.col("deadline")
    limit = F.col("booking_limit")
    late_risk = F.col("predicted_risk") * F.col("late_share")
    show_rate = F.least(
        1 - F.col("predicted_risk") + assumptions.deterrence * late_risk, F.lit(1.0)
    )
    unit_revenue = (
        show_rate + late_risk * (1 - assumptions.deterrence) * assumptions.deposit_share
    )
    loss_per_walk = 1 + assumptions.walk_cost
    demand_retention = (1 - assumptions.demand_lost_per_day) ** deadline

    def is_profitable(nth_booking: Column) -> Column:
        return unit_revenue > loss_per_walk * show_rate * binomial_upper_tail(
            capacity - 1, nth_booking - 1, show_rate
        )

    def average_per_night(value: Column) -> Column:
        return F.sum(F.col("nights") * value) / F.sum("nights")

    max_limit = F.greatest(
        capacity, F.ceil(F.array_max("levels.demand") * demand_retention)
    )
    accepted = F.least(F.col("demand") * demand_retention, limit)
    walked = F.col("walked")
    revpar_factor = F.col("mean_adr") / capacity
    market_cols = [*_MARKET_KEYS, "capacity", "predicted_risk"]
    outcomes_df = (
        # Few rows, but each is expensive: repartition so Spark does not coalesce them by size.
        terms_df.repartition(
            get_shuffle_partitions(terms_df.sparkSession), *_MARKET_KEYS, deadline
        )
        .withColumn(
            "booking_limit", bisect_last_true(capacity, max_limit, is_profitable)
        )
        .select("*", F.inline("levels"))
        .withColumn("walked", expected_excess(capacity, accepted, show_rate))
        .groupBy(*market_cols, deadline, limit)
        .agg(
            average_per_night(
                (accepted * unit_revenue - walked * loss_per_walk) * revpar_factor
            ).alias("expected_revpar"),
            average_per_night(
                F.least("demand", capacity) * unit_revenue * revpar_factor
            ).alias("without_overselling"),
            average_per_night(1000 * walked).alias("walks_per_1000_nights"),
        )
    )
    policy = F.struct(
        limit,
        (100 * (limit - capacity) / capacity).alias("oversell_pct"),
        deadline.cast("bigint").alias("deposit_deadline_days"),
        "walks_per_1000_nights",
        "expected_revpar",
    )
    return (
        outcomes_df.groupBy(*market_cols)
        .agg(
            F.max_by(policy, F.struct(F.round("expected_revpar", 6), -deadline)).alias(
                "best"
            ),
            F.min_by("without_overselling", deadline).alias("baseline_revpar"),
        )
        .select(*market_cols, "best.*", "baseline_revpar")
    )
