"""Tests for the ML models, using synthetic bookings with known cancellation risks and rates."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from roomtally.errors import MissingInputError, NotConvergedError
from roomtally.functions.dates import MONTHS
from roomtally.learning import experiments, forecast
from roomtally.learning.demand_patterns import cluster_hotels
from roomtally.learning.evaluation import (
    compute_roc_auc,
    compute_calibration,
    count_cancellations_in_riskiest_half,
)
from roomtally.learning.inputs import Encoding, split_by_year, with_outcome
from roomtally.learning.odds import compute_odds_ratios
from roomtally.learning.price_mix import FACTORS, fit_rate_effects
from roomtally.learning.risk import LOGISTIC, MODEL_KINDS, RiskModel, train
from roomtally.plans.training import judge, train_and_store
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.rows import (
    booking,
    make_feed_row,
    make_feed_df,
    history,
    make_dirty_bookings,
    stay,
    table,
)


def _make_learnable_bookings(count: int) -> list[dict]:
    """Generate bookings whose cancellation risk rises only with lead time and the Groups segment."""
    rng, rows = random.Random(11), []
    for _ in range(count):
        lead_time = int(math.exp(rng.uniform(0, 6)))
        segment = rng.choice(["Direct", "Groups"])
        risk = 1 / (
            1 + math.exp(4 - math.log1p(lead_time) - 1.5 * (segment == "Groups"))
        )
        rows.append(
            booking(
                is_canceled=int(rng.random() < risk),
                arrival_date_year=rng.choice([2023, 2024, 2025]),
                lead_time=lead_time,
                market_segment=segment,
                meal=rng.choice(["BB", "HB"]),
            )
        )
    return rows


ROWS = _make_learnable_bookings(3000) + make_dirty_bookings(150)


def _make_constant_risk_model(risk: float) -> RiskModel:
    return RiskModel(LOGISTIC, Encoding(), [math.log(risk / (1 - risk))])


@pytest.fixture(scope="module")
def raw(spark):
    return history(spark, ROWS).coalesce(2).checkpoint()


def test_roc_auc_equals_fraction_of_concordant_pairs(spark, as_if_large):
    rng = random.Random(2)
    scores = [
        (rng.choice("ab"), rng.randrange(20) / 20, rng.random() < 0.4)
        for _ in range(300)
    ]
    scored_df = table(
        spark, "key string, risk double, canceled boolean", scores + [("c", 0.5, True)]
    )
    expected = {"c": None}
    for key in "ab":
        risks = [
            [r for k, r, c in scores if k == key and c == label]
            for label in (True, False)
        ]
        expected[key] = np.mean([(a > b) + (a == b) / 2 for a, b in product(*risks)])
    assert dict(compute_roc_auc(scored_df, ["key"]).collect()) == pytest.approx(
        expected
    )


def test_riskiest_half_rounds_down_and_breaks_ties_by_lowest_row_id(spark):
    scores = [
        (1, 0.5, False),
        (2, 0.5, True),
        (3, 0.9, True),
        (4, 0.5, True),
        (5, 0.1, True),
    ]
    scored_df = table(spark, "row_id long, risk double, canceled boolean", scores)
    counts_df = count_cancellations_in_riskiest_half(
        scored_df.withColumn("key", F.lit("a")), ["key"]
    )
    assert collect_sorted_tuples(counts_df) == [("a", 1)]


def test_saved_model_is_accurate_on_holdout_year_without_target_leakage(
    spark, raw, tmp_path
):
    train_df, holdout_df = split_by_year(raw, 2025)
    model = train_and_store(train_df, str(tmp_path))
    report = judge(model.score(holdout_df))
    assert report.auc > 0.8 and 0.8 < report.recall < 0.92 and report.precision > 0.65

    leakage_columns = [
        "is_canceled",
        "canceled",
        "reservation_status",
        "reservation_status_date",
    ]
    features_df = holdout_df.drop(
        *leakage_columns, "assigned_room_type", "booking_changes"
    )
    rescored_df = RiskModel.load(spark, str(tmp_path)).score(features_df)
    assert_same_rows(rescored_df, model.score(holdout_df).select(*rescored_df.columns))
    assert rescored_df.filter("risk BETWEEN 0 AND 1").count() == holdout_df.count()


def test_risk_scores_are_calibrated(raw):
    train_df, holdout_df = split_by_year(raw, 2025)
    bins = collect_sorted_tuples(
        compute_calibration(train(train_df).score(holdout_df), bands=4)
    )
    assert sum(bookings for _, bookings, _, _ in bins) == holdout_df.count()
    for risk_from, _, mean_risk, cancellation_rate in bins:
        assert risk_from <= mean_risk < risk_from + 0.25
        assert cancellation_rate == pytest.approx(mean_risk, abs=0.1)


def test_random_forest_scores_match_after_save_and_load(spark, raw, tmp_path):
    model = train(with_outcome(raw), "random_forest", ["lead_time", "market_segment"])
    model.save(spark, str(tmp_path))
    assert_same_rows(RiskModel.load(spark, str(tmp_path)).score(raw), model.score(raw))


def test_loads_latest_complete_model_and_retains_earlier_versions(spark, raw, tmp_path):
    model = train(with_outcome(raw), inputs=["market_segment"])
    replace(model, threshold=0.1).save(spark, str(tmp_path))
    first_version_paths = set(tmp_path.rglob("*"))
    (tmp_path / "version-000002" / "labels").mkdir(parents=True)
    assert RiskModel.load(spark, str(tmp_path)).threshold == 0.1
    replace(model, threshold=0.2).save(spark, str(tmp_path))
    assert RiskModel.load(spark, str(tmp_path)).threshold == 0.2
    assert first_version_paths < set(tmp_path.rglob("*"))


def _generate_bookings_df(spark, count: int, **column_exprs: str):
    """Generate bookings with columns defined by SQL expressions over ``row_id``."""
    df = spark.range(count).toDF("row_id")
    return df.withColumns({name: F.expr(sql) for name, sql in column_exprs.items()})


def _collect_risk_scores(model: RiskModel, df, key_column: str) -> dict:
    return dict(model.score(df).select(key_column, "risk").distinct().collect())


@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_model_learns_label_determined_by_deposit_type(spark, kind):
    deposit_expr = "if(row_id % 3 = 0, 'Non Refund', 'No Deposit')"
    df = _generate_bookings_df(
        spark, 3000, deposit_type=deposit_expr, canceled="row_id % 3 = 0"
    )
    risks = _collect_risk_scores(train(df, kind, ["deposit_type"]), df, "deposit_type")
    assert risks["No Deposit"] < 0.1 and risks["Non Refund"] > 0.9


def test_model_learns_rare_categories(spark, as_if_large):
    segment_expr = (
        "CASE row_id % 1000 WHEN 0 THEN 'Crew' WHEN 1 THEN NULL ELSE 'Direct' END"
    )
    df = _generate_bookings_df(
        spark, 100_000, market_segment=segment_expr, canceled="row_id % 5 = 0"
    )
    model = train(df, inputs=["market_segment"], max_examples=30_000)
    test_rows = [(1, "Crew"), (2, None), (3, "Direct"), (4, "Never seen")]
    risks = _collect_risk_scores(
        model, table(spark, "row_id long, market_segment string", test_rows), "row_id"
    )
    assert risks[1] > 0.85 and risks[2] < 0.05
    assert [risks[3], risks[4]] == pytest.approx([0.2, 0.2], abs=0.01)


def test_large_numeric_features_retain_precision(spark):
    df = _generate_bookings_df(
        spark, 400, adr="2e6 + row_id % 2 / 100", canceled="row_id % 2 = 1"
    )
    risks = _collect_risk_scores(train(df, "random_forest", ["adr"]), df, "canceled")
    assert risks[False] < 0.1 and risks[True] > 0.9


def test_fitting_raises_on_non_convergence(spark, raw, monkeypatch):
    monkeypatch.setattr("roomtally.learning.risk._LOGISTIC_SETTINGS", {"maxIter": 2})
    with pytest.raises(NotConvergedError, match="2 steps"):
        train(with_outcome(raw))
    with pytest.raises(NotConvergedError, match="0 steps"):
        cluster_hotels(raw, max_steps=0)
    with pytest.raises(PythonException, match="did not settle in 1 sweeps"):
        fit_rate_effects(raw, max_sweeps=1).collect()


def test_train_rejects_target_leakage_columns(raw):
    with pytest.raises(ValueError, match="reservation_status"):
        train(with_outcome(raw), inputs=["lead_time", "reservation_status"])


def test_training_without_cancellations_predicts_constant_low_risk(raw):
    model = train(with_outcome(raw).filter("NOT canceled"))
    assert collect_sorted_tuples(model.score(raw).select("risk").distinct()) == [
        (pytest.approx(0, abs=1e-3),)
    ]


def test_loading_missing_model_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no risk model"):
        RiskModel.load(spark, str(tmp_path))


def test_compare_models_validates_on_unseen_years_and_selects_best(raw):
    labeled_rows = [
        r for r in ROWS if None not in (r["is_canceled"], r["arrival_date_year"])
    ]
    trials = experiments.compare_models(raw).collect()
    true_positives = Counter()
    assert len(trials) == 4
    for trial in trials:
        validation_rows = [
            r for r in labeled_rows if r["arrival_date_year"] == trial.validation_year
        ]
        train_rows = [
            r for r in labeled_rows if r["arrival_date_year"] < trial.validation_year
        ]
        assert (trial.train_rows, trial.validation_rows) == (
            len(train_rows),
            len(validation_rows),
        )
        assert trial.cancellations == sum(
            r["is_canceled"] != 0 for r in validation_rows
        )
        assert (
            trial.auc > 0.75
            and trial.recall == trial.caught / trial.cancellations > 0.7
        )
        true_positives[trial.model] += trial.caught
    best_model = max(experiments.CANDIDATE_MODELS, key=true_positives.get)
    assert [trial.model for trial in trials if trial.chosen] == [best_model, best_model]


def test_permutation_importance_ranks_predictive_features_first(raw):
    importance_df = experiments.compute_permutation_importance(raw)
    ranked = collect_sorted_tuples(
        importance_df, "importance_rank", "feature", "auc_drop"
    )
    assert [row[:2] for row in ranked[:2]] == [(1, "lead_time"), (2, "market_segment")]
    assert len(ranked) == 10 and all(
        abs(auc_drop) < 0.01 for _, _, auc_drop in ranked[2:]
    )


def test_odds_ratios_maximize_penalized_likelihood(raw):
    def extract_features(row: dict) -> dict[str, float]:
        return {
            "intercept": 1,
            "log_lead": math.log1p(max(row["lead_time"] or 0, 0)),
            "non_refund": row["deposit_type"] == "Non Refund",
            "direct": row["market_segment"] == "Direct",
            "transient": row["customer_type"] == "Transient",
            "repeated_guest": (row["is_repeated_guest"] or 0) > 0,
            "canceled_before": (row["previous_cancellations"] or 0) > 0,
            "has_requests": (row["total_of_special_requests"] or 0) > 0,
        }

    weights = {
        term: math.log(odds_ratio)
        for term, odds_ratio, _ in compute_odds_ratios(raw).collect()
    }
    gradient = Counter(
        {term: -weight for term, weight in weights.items() if term != "intercept"}
    )
    for row in (row for row in ROWS if row["is_canceled"] is not None):
        risk = 1 / (
            1
            + math.exp(
                -sum(weights[term] * x for term, x in extract_features(row).items())
            )
        )
        gradient.update(
            {
                t: (bool(row["is_canceled"]) - risk) * x
                for t, x in extract_features(row).items()
            }
        )
    assert dict(gradient) == pytest.approx(dict.fromkeys(weights, 0), abs=1e-7)
    assert compute_odds_ratios(raw.filter("is_canceled = 0")).isEmpty()


def test_rate_effects_control_for_room_type_mix(spark):
    month_price = {"January": 50, "July": 100}
    type_effect = {"A": 0.5, "B": 1.5}
    booking_counts = {
        ("January", "A"): 9,
        ("January", "B"): 1,
        ("July", "A"): 1,
        ("July", "B"): 9,
    }
    rows = [
        booking(
            arrival_date_month=m,
            reserved_room_type=t,
            adr=month_price[m] * type_effect[t],
        )
        for (m, t), count in booking_counts.items()
        for _ in range(count)
    ]
    effects = dict(
        collect_sorted_tuples(
            fit_rate_effects(history(spark, rows)), "factor_value", "effect"
        )
    )
    assert effects == pytest.approx(month_price | type_effect | {"Direct": 1}, rel=1e-4)


def test_rate_effects_reproduce_mean_adr_per_factor_level(spark):
    rows = make_dirty_bookings(500)
    effects = {row[:3]: row for row in fit_rate_effects(history(spark, rows)).collect()}
    fitted_rates = defaultdict(list)
    for row in rows:
        if (
            not row["is_canceled"]
            and (row["adr"] or 0) > 0
            and row["arrival_date_month"] in MONTHS
        ):
            imputed_row = {
                name: "Unknown" if value is None else value
                for name, value in row.items()
            }
            keys = [
                (imputed_row["hotel"], factor, imputed_row[factor])
                for factor in FACTORS
            ]
            for key in keys:
                fitted_rates[key].append(
                    math.prod(effects[factor_key].effect for factor_key in keys)
                )
    assert fitted_rates.keys() == effects.keys()
    for key, rates in fitted_rates.items():
        assert effects[key].bookings == len(rates)
        assert effects[key].mean_adr == pytest.approx(np.mean(rates), rel=1e-4)


def test_clustering_separates_summer_and_winter_hotels(spark):
    seasonal_counts = {
        "Alpine": (9, 1),
        "Bay": (1, 9),
        "Cove": (6, 24),
        "Peak": (14, 6),
    }
    rows = [
        booking(hotel=hotel, arrival_date_month=month)
        for hotel, (winter_count, summer_count) in seasonal_counts.items()
        for month in ["January"] * winter_count + ["July"] * summer_count + ["JULY"]
    ]
    clusters_df = cluster_hotels(history(spark, rows + [booking(hotel=None)]))
    centroids = {0: 23 / 30, 1: 7 / 40}
    assert collect_sorted_tuples(clusters_df, "hotel", "peak_month", "cluster_id") == [
        ("Alpine", "January", 0),
        ("Bay", "July", 1),
        ("Cove", "July", 1),
        ("Peak", "January", 0),
    ]
    for hotel, bookings, _, cluster_id, distance in clusters_df.collect():
        winter_share = seasonal_counts[hotel][0] / bookings
        assert distance == pytest.approx(
            math.sqrt(2) * abs(winter_share - centroids[cluster_id])
        )


def test_hotels_with_identical_seasonality_form_one_cluster(spark):
    clusters_df = cluster_hotels(
        history(spark, [booking(hotel=name) for name in "AAB"])
    )
    assert collect_sorted_tuples(clusters_df, "hotel", "cluster_id", "distance") == [
        ("A", 0, 0),
        ("B", 0, 0),
    ]


def test_expected_rooms_equal_sum_of_show_probabilities(spark):
    long_stay = make_feed_row(1, stay("2025-08-01", 2))
    short_stay = make_feed_row(2, stay("2025-08-02", 1))
    feed_df = make_feed_df(
        spark,
        [
            long_stay,
            long_stay,
            short_stay,
            make_feed_row(3, booking(arrival_date_month=None)),
        ],
    )
    forecast_df = forecast.forecast_occupancy(feed_df, _make_constant_risk_model(0.25))
    assert collect_sorted_tuples(
        forecast_df, "stay_date", "rooms_booked", "expected_rooms"
    ) == [
        (date(2025, 8, 1), 1, pytest.approx(0.75)),
        (date(2025, 8, 2), 2, pytest.approx(1.5)),
    ]


def _brute_force_revpar(
    capacity: int, accepted: float, show_rate: float, forfeited_share: float = 0.0
) -> float:
    """Compute expected RevPAR over all guest counts, with a rate of 100 and a walk cost of 200."""

    def compute_expected_revenue(bookings: int) -> float:
        return bookings * forfeited_share + sum(
            math.comb(bookings, n)
            * show_rate**n
            * (1 - show_rate) ** (bookings - n)
            * (min(n, capacity) - 2 * max(n - capacity, 0))
            for n in range(bookings + 1)
        )

    whole, fraction = divmod(accepted, 1)
    return (
        100
        * (
            (1 - fraction) * compute_expected_revenue(int(whole))
            + fraction * compute_expected_revenue(int(whole) + 1)
        )
        / capacity
    )


@pytest.mark.parametrize(("risk", "oversell_pct"), [(0.2, 20), (0.5, 85)])
def test_recommended_booking_limit_maximizes_revpar(spark, risk, oversell_pct):
    rows = [stay("2024-07-05", 1, is_canceled=flag) for flag in [0] * 20 + [1] * 40]
    rows += [stay("2024-07-05", 1, hotel="Quiet")] * 20
    no_deposits = forecast.PolicyAssumptions(walk_cost=2, deposit_share=0, deterrence=0)
    policies_df = forecast.recommend_policy(
        history(spark, rows),
        make_feed_df(spark, []),
        _make_constant_risk_model(risk),
        no_deposits,
    )
    best_revpar, best_limit = max(
        (_brute_force_revpar(20, limit, 1 - risk), limit) for limit in range(20, 61)
    )
    baseline = pytest.approx(100 * (1 - risk))
    metric_columns = [
        "booking_limit",
        "oversell_pct",
        "expected_revpar",
        "baseline_revpar",
    ]
    assert collect_sorted_tuples(
        policies_df, "hotel", "deposit_deadline_days", *metric_columns
    ) == [
        ("Harbour", 0, best_limit, oversell_pct, pytest.approx(best_revpar), baseline),
        ("Quiet", 0, 20, 0, baseline, baseline),
    ]


@pytest.mark.parametrize(
    ("notices", "deadline"), [([20] * 30, 21), ([-2, 900, *[150] * 8], 151)]
)
def test_recommended_deposit_deadline_and_booking_limit_maximize_revpar(
    spark, notices, deadline
):
    def compute_revpar(deadline_days: int, limit: int) -> float:
        late_risk = 0.3 * np.mean(
            [deadline_days > max(notice, 0) for notice in notices]
        )
        accepted = min((10 + len(notices)) * 0.999**deadline_days, limit)
        return _brute_force_revpar(
            10, accepted, 0.7 + 0.15 * late_risk, late_risk * 0.85 * 0.2
        )

    cancellation_dates = [
        (date(2024, 7, 25) - timedelta(days)).isoformat() for days in notices
    ]
    rows = [
        stay("2024-07-25", 1, is_canceled=1, reservation_status_date=day)
        for day in cancellation_dates
    ]
    history_df = history(spark, rows + [stay("2024-07-25", 1)] * 10)
    incoming_df = make_feed_df(spark, [make_feed_row(99)])
    policies_df = forecast.recommend_policy(
        history_df, incoming_df, _make_constant_risk_model(0.3)
    )
    best_policy = max(
        product(range(1000), range(10, 20)), key=lambda policy: compute_revpar(*policy)
    )
    actual = collect_sorted_tuples(
        policies_df, "deposit_deadline_days", "booking_limit", "expected_revpar"
    )
    assert (
        actual == [(*best_policy, pytest.approx(compute_revpar(*best_policy)))]
        and best_policy[0] == deadline
    )
