"""Cancellation risk models based on features known at booking time."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import classification
from pyspark.ml.classification import (
    LogisticRegression,
    ProbabilisticClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally import files
from roomtally.errors import MissingInputError, NotConvergedError
from roomtally.learning.inputs import (
    DEFAULT_FEATURES,
    Encoding,
    log_odds,
    build_weight_lookup,
)
from roomtally.schema import ROW_ID
from roomtally.scratch import checkpoint_with_metrics, released_afterwards

# Training sample cap: fitting takes dozens of passes, and a dozen features need far fewer rows.
MAX_EXAMPLES = 2_000_000

# A missed cancellation leaves a room empty, so the threshold favours recall.
TARGET_RECALL = 0.85
# Number of equal-width risk bins used for threshold tuning.
_THRESHOLD_STEPS = 1000

LOGISTIC = "logistic"
_LOGISTIC_SETTINGS = {"regParam": 1e-4, "maxIter": 500, "tol": 1e-5}

# Maps each tree ensemble kind to (estimator class, model class for loading, hyperparameters).
_ENSEMBLES = {
    "random_forest": (
        classification.RandomForestClassifier,
        classification.RandomForestClassificationModel,
        {"numTrees": 30, "maxDepth": 8, "minInstancesPerNode": 10, "seed": 7},
    ),
    "boosted_trees": (
        classification.GBTClassifier,
        classification.GBTClassificationModel,
        {
            "maxIter": 15,
            "maxDepth": 4,
            "stepSize": 0.25,
            "minInstancesPerNode": 10,
            "seed": 7,
        },
    ),
}

MODEL_KINDS = (LOGISTIC, *_ENSEMBLES)

_VERSION_GLOB = "version-" + "[0-9]" * 6
_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class RiskModel:
    """A fitted model: either logistic ``coefficients``, with the intercept first, or ``trees``."""

    kind: str
    encoding: Encoding
    coefficients: Sequence[float] = ()
    trees: ProbabilisticClassificationModel | None = None
    threshold: float = 0.5

    def score(self, bookings: DataFrame) -> DataFrame:
        """Add the predicted ``risk`` and ``flagged``, which is true at or above the threshold."""
        if self.kind == LOGISTIC:
            terms = zip([F.lit(1.0), *self.encoding.features()], self.coefficients)
            transformed_df = self.encoding.with_weights(bookings)
            risk = 1 / (1 + F.exp(-sum(x * weight for x, weight in terms)))
        else:
            transformed_df = self.trees.transform(self.encoding.with_vector(bookings))
            risk = vector_to_array(F.col("probability"))[1]
        scored_df = transformed_df.select(*bookings.columns, risk.alias("risk"))
        return scored_df.withColumn("flagged", F.col("risk") >= self.threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, encoding and threshold as the next version under ``path``.

        Earlier versions are unchanged, and ``load`` ignores the new one until it is fully written.
        """
        latest_path = files.find_last_matching_path(
            spark, files.join_path(path, _VERSION_GLOB)
        )
        version = int(latest_path.rpartition("-")[2]) + 1 if latest_path else 1
        path = files.join_path(path, f"version-{version:06d}")
        if self.kind != LOGISTIC:
            self.trees.save(files.join_path(path, "trees"))
        if self.encoding.labels:
            self.encoding.weights.rows.write.parquet(files.join_path(path, "labels"))
        settings = {
            name: getattr(self, name) for name in ("kind", "coefficients", "threshold")
        }
        settings["inputs"] = self.encoding.numbers, self.encoding.labels
        files.write_text(
            spark, files.join_path(path, _SETTINGS_FILE), json.dumps(settings)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load the latest complete model version under ``path``."""
        latest_path = files.find_last_matching_path(
            spark, files.join_path(path, _VERSION_GLOB, _SETTINGS_FILE)
        )
        if latest_path is None:
            raise MissingInputError(f"There is no risk model at {path}")
        path = latest_path.removesuffix(_SETTINGS_FILE)
        settings = json.loads(files.read_text(spark, latest_path))
        if settings["kind"] != LOGISTIC:
            _, model_cls, _ = _ENSEMBLES[settings["kind"]]
            settings["trees"] = model_cls.load(files.join_path(path, "trees"))
        numeric_cols, categorical_cols = settings.pop("inputs")
        weights = (
            build_weight_lookup(spark.read.parquet(files.join_path(path, "labels")))
            if categorical_cols
            else None
        )
        return cls(
            encoding=Encoding(numeric_cols, categorical_cols, weights), **settings
        )


def train(
    train_df: DataFrame,
    kind: str = LOGISTIC,
    inputs: Sequence[str] = DEFAULT_FEATURES,
    recall: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> RiskModel:
    """Fit one of the ``MODEL_KINDS`` using the boolean ``canceled`` column as the target.

    Larger datasets are downsampled by row ID hash to about ``max_examples`` rows for the fit.
    Category weights and threshold tuning always use the full dataset. If ``recall`` is given, the
    threshold is the highest that achieves it. Unless both classes are present, the model is
    intercept-only and predicts a constant risk.
    """
    canceled_count, booking_count = train_df.agg(
        F.count_if("canceled"), F.count("*")
    ).first()
    base_log_odds = log_odds(canceled_count, booking_count)
    encoding = Encoding.learn(train_df, inputs, base_log_odds)
    sample_df = train_df.filter(
        F.pmod(F.xxhash64(ROW_ID), F.lit(max(booking_count, 1))) < max_examples
    )
    model = _fit_model(kind, encoding, sample_df) or RiskModel(
        LOGISTIC, encoding, [base_log_odds]
    )
    return (
        model if recall is None else _tune_threshold_for_recall(model, train_df, recall)
    )


@released_afterwards()
def _fit_model(kind: str, encoding: Encoding, bookings: DataFrame) -> RiskModel | None:
    label = F.col("canceled").cast("double").alias("label")
    examples_df = encoding.with_vector(bookings).select("features", label)
    examples_df, metrics = checkpoint_with_metrics(
        examples_df, differ=F.min("label") < F.max("label")
    )
    if not metrics["differ"]:
        return None
    if kind != LOGISTIC:
        estimator_cls, _, params = _ENSEMBLES[kind]
        # Copy to drop the training summary, which would serialise the session into every task.
        return RiskModel(
            kind, encoding, trees=estimator_cls(**params).fit(examples_df).copy()
        )
    lr_model = LogisticRegression(**_LOGISTIC_SETTINGS).fit(examples_df)
    if lr_model.summary.totalIterations >= lr_model.getMaxIter():
        raise NotConvergedError(
            f"The risk model did not settle in {lr_model.getMaxIter()} steps"
        )
    return RiskModel(
        kind, encoding, [lr_model.intercept, *map(float, lr_model.coefficients)]
    )


def _tune_threshold_for_recall(
    model: RiskModel, train_df: DataFrame, recall: float
) -> RiskModel:
    risk_bin = F.floor(F.col("risk") * _THRESHOLD_STEPS)
    histogram = (
        model.score(train_df.filter("canceled")).groupBy(risk_bin).count().collect()
    )
    remaining_to_flag = recall * sum(count for _, count in histogram)
    for bin_index, count in sorted(histogram, reverse=True):
        remaining_to_flag -= count
        if remaining_to_flag <= 0:
            return replace(model, threshold=bin_index / _THRESHOLD_STEPS)
    return model
