"""Tests for Spark execution: physical plans, shared checkpoint storage and task retries."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from roomtally import scratch
from roomtally.errors import ConfigurationError
from roomtally.plans.etl import clean_and_deduplicate, enrich
from roomtally.queries import get_all_queries
from roomtally.session import overridden, run_concurrently, apply_codegen_limit
from tests.comparison import assert_same_rows
from tests.rows import history, make_dirty_bookings

QUERIES = get_all_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, str(sample_dir)).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "cancellation_chi_square",
        "clean_bookings",
        "dashboard_extract",
        "distinct_profile",
        "occupancy_calendar",
        "overbooking_exposure",
        "overbooking_limits",
        "season_catalog",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(plan_of, name):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_of(name)
    )


def test_hotel_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(hotel,Resort Hotel\)", plan_of("filter_hotel")
    )


def test_occupancy_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("daily_occupancy")
    assert re.search(r"PushedFilters: .*EqualTo\(is_canceled,0\)", plan)
    assert [
        columns.count(":") for columns in re.findall(r"ReadSchema: (.*)", plan)
    ] == [8]


def test_top_rates_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("top_rates"))


def test_room_costs_skip_ranking_for_second_rate(plan_of):
    assert "WindowGroupLimit" not in plan_of("cpor_by_room_type")


@pytest.mark.parametrize("name", ["booking_features", "room_nights", "feature_stage"])
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert not re.search(r"\bExchange\b", plan_of(name))


def test_intermediate_results_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    assert all(
        checkpoint_dir in path for path in scratch.staged(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_apply_codegen_limit_preserves_explicit_setting(spark):
    with overridden(spark, {"spark.sql.codegen.hugeMethodLimit": "12345"}):
        assert (
            apply_codegen_limit(spark).conf.get("spark.sql.codegen.hugeMethodLimit")
            == "12345"
        )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    raw_df = history(spark, make_dirty_bookings(300)).coalesce(2)
    retried_df, report = clean_and_deduplicate(
        raw_df.mapInArrow(fail_first_attempt, raw_df.schema)
    )
    load_report = warehouse.load("clean", enrich(retried_df))
    expected_df, expected_report = clean_and_deduplicate(raw_df)
    assert (
        report == expected_report and load_report.rows_sent == expected_report.rows_out
    )
    assert_same_rows(warehouse.read("clean"), enrich(expected_df))
