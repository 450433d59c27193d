"""Out-of-time validation and feature importance for cancellation models."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.missing import coalesce_zero
from roomtally.functions.numbers import safe_divide
from roomtally.learning.evaluation import (
    compute_roc_auc,
    count_cancellations_in_riskiest_half,
)
from roomtally.learning.inputs import split_by_year, with_outcome
from roomtally.learning.risk import LOGISTIC, train
from roomtally.operators.ranking import with_global_row_number
from roomtally.schema import ROW_ID
from roomtally.scratch import checkpointed
from roomtally.session import run_concurrently

HOLDOUT_YEAR = 2025
VALIDATION_YEARS = (2024, 2025)
CANDIDATE_MODELS = ("random_forest", "boosted_trees")

# Features whose importance is of interest to revenue managers.
IMPORTANCE_FEATURES = (
    "lead_time",
    "deposit_type",
    "market_segment",
    "customer_type",
    "total_of_special_requests",
    "previous_cancellations",
    "required_car_parking_spaces",
    "adr",
    "meal",
    "babies",
)


def compare_models(
    bookings: DataFrame,
    kinds: Sequence[str] = CANDIDATE_MODELS,
    years: Sequence[int] = VALIDATION_YEARS,
) -> DataFrame:
    """Evaluate each model kind on each validation year, training on all earlier years.

    ``chosen`` marks the kind that captures the most cancellations in the highest-risk half of
    bookings, summed over all validation years. Ties go to the kind listed first.
    """
    spark = bookings.sparkSession
    trial_keys = ["model", "validation_year"]
    year = F.col("arrival_date_year")

    def train_and_score(kind: str, validation_year: int) -> DataFrame:
        train_df, holdout_df = split_by_year(bookings, validation_year)
        model = train(train_df, kind)
        return model.score(holdout_df.filter(year == validation_year)).select(
            F.lit(kind).alias("model"),
            year.alias("validation_year"),
            ROW_ID,
            "risk",
            "canceled",
        )

    # Each fit is a long sequence of short jobs, so run fits concurrently to keep the cluster busy.
    trial_dfs = run_concurrently(
        spark, *(partial(train_and_score, *pair) for pair in product(kinds, years))
    )
    scored_df = checkpointed(reduce(DataFrame.union, trial_dfs))

    results_df = (
        _count_split_sizes(bookings, years)
        .withColumn("model", F.explode(F.lit(list(kinds))))
        .join(
            count_cancellations_in_riskiest_half(scored_df, trial_keys),
            trial_keys,
            "left",
        )
        .join(compute_roc_auc(scored_df, trial_keys), trial_keys, "left")
        .withColumn("caught", coalesce_zero("caught"))
        .withColumn("all_caught", F.sum("caught").over(Window.partitionBy("model")))
    )
    ranking_key = F.struct(
        "all_caught", -F.array_position(F.lit(list(kinds)), F.col("model"))
    )
    has_both_classes = F.col("both_outcomes")
    trial_struct = F.struct(
        *trial_keys,
        "train_rows",
        "validation_rows",
        "cancellations",
        "caught",
        F.when(has_both_classes, safe_divide("caught", "cancellations")).alias(
            "recall"
        ),
        F.when(has_both_classes, F.col("auc")).alias("auc"),
    )
    trials_df = results_df.agg(
        F.collect_list(trial_struct).alias("trials"),
        F.max_by("model", ranking_key).alias("best"),
    )
    return (
        trials_df.select(F.inline("trials"), "best")
        .withColumn("chosen", F.col("model") == F.col("best"))
        .drop("best")
    )


def _count_split_sizes(bookings: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return training and validation set sizes for each validation year, including empty splits."""
    year = F.col("arrival_date_year")
    canceled = F.col("canceled")

    def build_split_counts(validation_year: int) -> Column:
        is_train = year < validation_year
        is_validation = year == validation_year
        class_counts = [
            F.count_if(s & c)
            for s, c in product((is_train, is_validation), (canceled, ~canceled))
        ]
        return F.struct(
            F.lit(validation_year).cast("bigint").alias("validation_year"),
            F.count_if(is_train).alias("train_rows"),
            F.count_if(is_validation).alias("validation_rows"),
            F.count_if(is_validation & canceled).alias("cancellations"),
            (F.least(*class_counts) > 0).alias("both_outcomes"),
        )

    counts_df = with_outcome(bookings).agg(
        F.array(*map(build_split_counts, years)).alias("sizes")
    )
    return counts_df.select(F.inline("sizes"))


def compute_permutation_importance(
    bookings: DataFrame,
    inputs: Sequence[str] = IMPORTANCE_FEATURES,
    holdout_year: int = HOLDOUT_YEAR,
    kind: str = LOGISTIC,
    seed: int = 0,
) -> DataFrame:
    """Compute the drop in holdout AUC when each feature is permuted across the holdout set."""
    train_df, holdout_df = split_by_year(bookings, holdout_year)
    model = train(train_df, kind, inputs)
    holdout_count = holdout_df.count()

    # Score each booking once unchanged (``feature`` is null) and once per permuted feature.
    paired_df = _with_permuted_values(
        holdout_df.select(ROW_ID, "canceled", *inputs), holdout_count, seed
    )
    feature = F.col("feature")
    permuted_cols = {
        n: F.when(feature == n, F.col(f"stranger.{n}")).otherwise(F.col(n))
        for n in inputs
    }
    variants_df = paired_df.withColumn(
        "feature", F.explode(F.lit([None, *inputs]))
    ).withColumns(permuted_cols)
    auc_df = compute_roc_auc(model.score(variants_df), ["feature"])

    base_auc = F.max(F.when(feature.isNull(), F.col("auc")))
    auc_deltas = {
        name: F.max(F.when(feature == name, F.col("auc"))) - base_auc for name in inputs
    }
    delta_structs = [
        F.struct(auc_deltas[name].alias("by"), F.lit(name).alias("of"))
        for name in inputs
    ]
    return (
        auc_df.agg(
            base_auc.alias("base_auc"),
            F.sort_array(F.array(*delta_structs)).alias("changes"),
        )
        .select("base_auc", F.posexplode("changes").alias("position", "change"))
        .select(
            F.col("change.of").alias("feature"),
            F.lit(holdout_count).cast("bigint").alias("holdout_rows"),
            "base_auc",
            (0 - F.col("change.by")).alias("auc_drop"),
            (F.col("position") + 1).cast("bigint").alias("importance_rank"),
        )
    )


def _with_permuted_values(df: DataFrame, row_count: int, seed: int) -> DataFrame:
    """Add a ``stranger`` struct holding another row's values, using each row exactly once.

    Rows are ordered by a seeded hash and shifted cyclically, so each gets its predecessor's values.
    """
    numbered_df = with_global_row_number(
        df, [F.xxhash64(F.lit(seed), ROW_ID), ROW_ID], "seat"
    )
    next_position = F.when(F.col("seat") < row_count, F.col("seat") + 1).otherwise(1)
    shifted_df = numbered_df.select(
        next_position.alias("seat"), F.struct(*df.columns).alias("stranger")
    )
    return numbered_df.join(shifted_df, "seat").drop("seat")
