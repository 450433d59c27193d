"""Enrich and score bookings as they arrive, using statistics and models built from historical data."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roomtally.functions.missing import is_not_null_or_nan
from roomtally.learning.risk import RiskModel
from roomtally.operators.cleaning import clean, fill_by_type, compute_group_medians
from roomtally.operators.features import add_features
from roomtally.operators.seasons import attach_seasons, build_season_lookup
from roomtally.schema import ROW_ID
from roomtally.streaming.landing import deduplicate_bookings
from roomtally.streaming.sinks import Sink

ENRICHED_BOOKINGS = "enriched_bookings"
RISK_SCORES = "risk_scores"


def enrich_bookings(
    bookings: DataFrame, history: DataFrame, sink: Sink
) -> StreamingQuery:
    """Append deduplicated bookings to ``enriched_bookings``, with the same cleaning as the batch job.

    Medians and seasons are computed from ``history`` at startup and are not updated by the stream.
    """
    medians = compute_group_medians(history)
    seasons = build_season_lookup(fill_by_type(history, skip=["adr"]))

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        flagged_df = batch_df.withColumn("adr_imputed", ~is_not_null_or_nan("adr"))
        return attach_seasons(add_features(clean(flagged_df, medians)), seasons)

    return sink.append_batches(
        deduplicate_bookings(bookings), ENRICHED_BOOKINGS, enrich_batch
    )


def score_bookings(bookings: DataFrame, model_path: str, sink: Sink) -> StreamingQuery:
    """Score each booking's cancellation risk with the saved model and append it to ``risk_scores``."""
    model = RiskModel.load(bookings.sparkSession, model_path)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return model.score(batch_df).select(
            ROW_ID, "hotel", "booked_at", "risk", "flagged"
        )

    return sink.append_batches(deduplicate_bookings(bookings), RISK_SCORES, score_batch)
