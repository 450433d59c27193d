"""Feature definitions, training splits and feature encoding for cancellation models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions.missing import coalesce_unknown, coalesce_zero
from roomtally.operators.joins import Lookup

# Allowed model features. Status columns are excluded because they leak the target, and the
# assigned room and amendments because they are not known at booking time.
NUMERIC_FEATURES = (
    "lead_time",
    "adr",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adults",
    "children",
    "babies",
    "is_repeated_guest",
    "previous_cancellations",
    "previous_bookings_not_canceled",
    "required_car_parking_spaces",
    "total_of_special_requests",
)
CATEGORICAL_FEATURES = (
    "deposit_type",
    "market_segment",
    "distribution_channel",
    "customer_type",
    "meal",
)

# Additional features available when a booking is scored after its booking date.
TIMING_FEATURES = ("days_left", "days_held")

# Features used when the caller does not specify any.
DEFAULT_FEATURES = (
    "lead_time",
    "adr",
    "is_repeated_guest",
    "previous_cancellations",
    "required_car_parking_spaces",
    "total_of_special_requests",
    "deposit_type",
    "market_segment",
    "customer_type",
)

# Weak smoothing prior: the pseudo-count of average-risk bookings added to each category.
PRIOR_BOOKINGS = 10


def with_outcome(bookings: DataFrame) -> DataFrame:
    """Filter to bookings with a known outcome and add it as the boolean ``canceled`` column."""
    labeled_df = bookings.filter(F.col("is_canceled").isNotNull())
    return labeled_df.withColumn("canceled", F.col("is_canceled") != 0)


def split_by_year(bookings: DataFrame, split_year: int) -> tuple[DataFrame, DataFrame]:
    """Split bookings with a known outcome into arrivals before ``split_year`` and from it onward."""
    labeled_df = with_outcome(bookings)
    year = F.col("arrival_date_year")
    return labeled_df.filter(year < split_year), labeled_df.filter(year >= split_year)


def log_odds(canceled_count: float, booking_count: float) -> float:
    """Return the log-odds of cancellation, adding 0.5 to each class count to keep them finite."""
    return math.log((canceled_count + 0.5) / (booking_count - canceled_count + 0.5))


@dataclass(frozen=True)
class Encoding:
    """Encodes each model input as a single numeric feature.

    Numeric columns (``numbers``) get a signed log transform, which keeps distinct values distinct.
    Categorical columns (``labels``) are target-encoded as the category's log-odds of cancellation
    minus those of the whole training set, or 0 for unseen categories. These ``weights`` are stored
    in a lookup table, so there is no limit on cardinality.
    """

    numbers: Sequence[str] = ()
    labels: Sequence[str] = ()
    weights: Lookup | None = None

    @classmethod
    def learn(
        cls, train_df: DataFrame, inputs: Sequence[str], base_log_odds: float
    ) -> "Encoding":
        """Fit a smoothed weight for each observed category, using all of its training rows."""
        numeric_cols = [
            name for name in inputs if name in NUMERIC_FEATURES + TIMING_FEATURES
        ]
        categorical_cols = [name for name in inputs if name in CATEGORICAL_FEATURES]
        invalid_cols = [
            name for name in inputs if name not in numeric_cols + categorical_cols
        ]
        if invalid_cols:
            raise ValueError(
                f"Not among the inputs that a model may use: {', '.join(invalid_cols)}"
            )
        if not categorical_cols:
            return cls(numeric_cols)

        base_risk = 1 / (1 + math.exp(-base_log_odds))
        canceled_count = F.count_if("canceled") + PRIOR_BOOKINGS * base_risk
        not_canceled_count = F.count_if(~F.col("canceled")) + PRIOR_BOOKINGS * (
            1 - base_risk
        )
        weights_df = (
            train_df.unpivot("canceled", categorical_cols, "input", "label")
            .groupBy("input", coalesce_unknown("label").alias("label"))
            .agg(
                (F.log(canceled_count / not_canceled_count) - base_log_odds).alias(
                    "weight"
                )
            )
        )
        return cls(numeric_cols, categorical_cols, build_weight_lookup(weights_df))

    def with_weights(self, bookings: DataFrame) -> DataFrame:
        """Join the category weights as the temporary columns required by ``features``."""
        for name in self.labels:
            join_key = f"_{name}_label"
            weights_df = self.weights.rows.filter(F.col("input") == name)
            weights_df = weights_df.select(
                F.col("label").alias(join_key), F.col("weight").alias(f"_{name}_weight")
            )
            keyed_df = bookings.withColumn(join_key, coalesce_unknown(name))
            bookings = self.weights.narrowed(weights_df, [join_key]).join_to(keyed_df)
        return bookings

    def features(self) -> list[Column]:
        """Return one non-null numeric column per input, even for missing or unseen values."""
        return [
            *map(_signed_log, self.numbers),
            *(coalesce_zero(f"_{name}_weight") for name in self.labels),
        ]

    def with_vector(self, bookings: DataFrame) -> DataFrame:
        """Add the MLlib ``features`` vector column."""
        vector = array_to_vector(F.array(*self.features()))
        metadata = {"ml_attr": {"num_attrs": len(self.numbers) + len(self.labels)}}
        return self.with_weights(bookings).select(
            "*", vector.alias("features", metadata=metadata)
        )


def build_weight_lookup(weights_df: DataFrame) -> Lookup:
    return Lookup(weights_df, ["input", "label"])


def _signed_log(name: str) -> Column:
    """Apply signed log1p to dampen long tails and mistyped rates. Null and non-finite map to 0."""
    value = f"double({name})"
    return F.expr(
        f"if(abs({value}) < double('inf'), signum({value}) * log1p(abs({value})), 0)"
    )
