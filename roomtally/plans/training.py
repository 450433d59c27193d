"""Training, persistence and evaluation of the cancellation model used by the scoring jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.functions.numbers import safe_divide
from roomtally.learning.evaluation import compute_roc_auc
from roomtally.learning.risk import LOGISTIC, TARGET_RECALL, RiskModel, train
from roomtally.plans.reporting import job

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelReport:
    """Evaluation metrics. A metric is None if it is undefined for the scored bookings."""

    recall: float | None
    precision: float | None
    auc: float | None


@job("training")
def train_and_store(training: DataFrame, path: str, kind: str = LOGISTIC) -> RiskModel:
    """Fit a model, tune its threshold on the same training data, and save both to ``path``."""
    model = train(training, kind, recall=TARGET_RECALL)
    model.save(training.sparkSession, path)
    return model


def judge(predictions: DataFrame) -> ModelReport:
    """Compute recall, precision and ROC AUC from predictions on held-out bookings."""
    true_positives = F.count_if(F.col("flagged") & F.col("canceled"))
    recall, precision = predictions.agg(
        safe_divide(true_positives, F.count_if("canceled")),
        safe_divide(true_positives, F.count_if("flagged")),
    ).first()
    report = ModelReport(recall, precision, compute_roc_auc(predictions).first().auc)
    log.info("%s", report)
    return report
