"""Queries that fit machine learning models and return their results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomtally.learning import experiments, forecast
from roomtally.learning.demand_patterns import cluster_hotels
from roomtally.learning.evaluation import compute_calibration
from roomtally.learning.inputs import split_by_year, with_outcome
from roomtally.learning.odds import compute_odds_ratios
from roomtally.learning.price_mix import fit_rate_effects
from roomtally.learning.risk import train
from roomtally.learning.watchlist import rank_open_bookings
from roomtally.plans.training import judge, train_and_store
from roomtally.queries.inputs import incoming_bookings, raw_bookings
from roomtally.scratch import create_scratch_dir, staged


def cancellation_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cancellation odds ratios for deposit policy, lead time and guest history."""
    return compute_odds_ratios(raw_bookings(spark, data_dir))


def mix_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hotel's monthly price level, controlling for room type and segment mix."""
    return fit_rate_effects(raw_bookings(spark, data_dir))


def hotel_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hotels into two groups by seasonal demand pattern."""
    return cluster_hotels(raw_bookings(spark, data_dir))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a risk model on arrivals before 2025, then score the holdout set."""
    training, holdout = split_by_year(
        raw_bookings(spark, data_dir), experiments.HOLDOUT_YEAR
    )
    model = train_and_store(training, create_scratch_dir(spark, "risk-model"))
    scores = staged(
        model.score(holdout).select("row_id", "canceled", "risk", "flagged")
    )
    judge(scores)
    return scores


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the holdout calibration of a risk model trained on arrivals before 2025."""
    training, holdout = split_by_year(
        raw_bookings(spark, data_dir), experiments.HOLDOUT_YEAR
    )
    return compute_calibration(train(training).score(holdout))


def cancellation_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a random forest and boosted trees by missed cancellations in 2024 and 2025."""
    return experiments.compare_models(raw_bookings(spark, data_dir))


def cancellation_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cancellation model's features by permutation importance, highest first."""
    return experiments.compute_permutation_importance(raw_bookings(spark, data_dir))


def expected_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast nightly occupancy for the rooms currently on the books."""
    model = train(with_outcome(raw_bookings(spark, data_dir)))
    return forecast.forecast_occupancy(incoming_bookings(spark, data_dir), model)


def overbooking_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the overbooking level and deposit deadline with the best RevPAR per hotel and season."""
    history = raw_bookings(spark, data_dir)
    model = train(with_outcome(history))
    return forecast.recommend_policy(history, incoming_bookings(spark, data_dir), model)


def resale_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hotel's open bookings by revenue at risk as of 2025-01-01.

    Only bookings arriving more than 30 days after that date are included.
    """
    return rank_open_bookings(raw_bookings(spark, data_dir), date(2025, 1, 1))
