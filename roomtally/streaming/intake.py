"""Monitor incoming bookings for duplicate form submissions, daily pickup and the highest rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomtally.functions.bookings import billable_nights, is_self_booked, stay_value
from roomtally.functions.dates import to_utc_date
from roomtally.functions.numbers import safe_divide, sum_if
from roomtally.operators.cleaning import fill_by_type
from roomtally.operators.duplicates import find_fault_groups, get_fingerprint_columns
from roomtally.operators.joins import filter_by_keys
from roomtally.operators.rates import gap_pct, get_paid_rates, summarise_rates
from roomtally.schema import ROOM_TYPE_KEYS, ROW_ID
from roomtally.scratch import checkpointed
from roomtally.sources.keyed import (
    SINGLE_PARTITION,
    partition_by_hash,
    partition_by_month,
)
from roomtally.streaming.landing import deduplicate_bookings
from roomtally.streaming.sinks import Sink

SUSPECT_GROUPS = "suspect_groups"
DAILY_PICKUP = "daily_pickup"
RUNNING_RATES = "running_rates"

TRAILING_DAYS = 7


def watch_for_copies(bookings: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain ``suspect_groups``: self-booked fingerprints that occur three or more times."""
    groups_df = find_fault_groups(
        deduplicate_bookings(bookings.filter(is_self_booked())),
        F.min("booked_at").alias("first_booked_at"),
        F.max("booked_at").alias("last_booked_at"),
    )
    partition_expr = partition_by_hash("arrival_date_year", "arrival_date_month")
    return sink.upsert(
        groups_df, SUSPECT_GROUPS, get_fingerprint_columns(bookings), partition_expr
    )


def track_pickup(bookings: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain ``daily_pickup``: each hotel's booking totals per UTC date and over the trailing week.

    A booking counts towards its own date and the next six, so late-arriving data updates all seven.
    """
    measures = {
        "bookings": F.lit(1),
        "room_nights": billable_nights(),
        "revenue": stay_value(),
    }
    measures_df = fill_by_type(bookings).withColumns(measures)
    days_later = F.col("days_later")
    keys = ["hotel", "pickup_date"]
    totals_df = (
        deduplicate_bookings(
            measures_df.select("row_id", "hotel", "booked_at", *measures)
        )
        .withColumn("days_later", F.explode(F.lit(list(range(TRAILING_DAYS)))))
        .withColumn("pickup_date", F.date_add(to_utc_date("booked_at"), days_later))
        .groupBy(*keys)
        .agg(
            *(sum_if(days_later == 0, name).alias(name) for name in measures),
            *(F.sum(name).alias(f"{name}_{TRAILING_DAYS}d") for name in measures),
        )
    )
    return sink.upsert(totals_df, DAILY_PICKUP, keys, partition_by_month("pickup_date"))


def track_best_rates(
    bookings: DataFrame, history: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain ``running_rates``: the top two rates, their gap and the mean rate per room type.

    The table is seeded from ``history``, whose highest rate is preserved as ``previous_bar``.
    Bookings already present in ``history`` are ignored.
    """
    table = sink.warehouse.keyed(RUNNING_RATES)
    initial_df = _compute_partial_aggregates(get_paid_rates(history)).withColumn(
        "previous_bar", F.col("bar")
    )
    table.create_if_missing(_add_ratios(initial_df), ROOM_TYPE_KEYS, SINGLE_PARTITION)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpointed(batch_df)
        existing_ids_df = filter_by_keys(
            history.select(ROW_ID), incoming_df.select(ROW_ID)
        )
        new_df = _compute_partial_aggregates(
            checkpointed(incoming_df.join(existing_ids_df, ROW_ID, "left_anti"))
        )
        table.upsert(
            _add_ratios(_merge_aggregates(new_df, table.read(as_of=batch_id - 1))),
            batch_id,
        )

    return sink.each_batch(
        deduplicate_bookings(get_paid_rates(bookings)), RUNNING_RATES, upsert_batch
    )


def _compute_partial_aggregates(rates_df: DataFrame) -> DataFrame:
    """Compute partial aggregates per room type that can be merged with those of later batches."""
    return summarise_rates(rates_df, F.sum("adr").alias("adr_total"))


def _merge_aggregates(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge new and existing aggregates for the room types present in ``new_df``."""
    joined_df = new_df.alias("new").join(
        existing_df.alias("old"), list(ROOM_TYPE_KEYS), "left"
    )
    # With only one booking, the second-highest rate is a placeholder and must not be ranked.
    second_rates = [
        F.when(F.col(f"{side}.total_reservas") > 1, F.col(f"{side}.segundo_valor"))
        for side in ("new", "old")
    ]
    sorted_rates = F.sort_array(F.array("new.bar", "old.bar", *second_rates), asc=False)
    sums = [
        (F.col(f"new.{name}") + F.coalesce(f"old.{name}", F.lit(0))).alias(name)
        for name in ("adr_total", "total_reservas")
    ]
    return joined_df.select(
        *ROOM_TYPE_KEYS,
        sorted_rates[0].alias("bar"),
        F.coalesce(sorted_rates[1], sorted_rates[0]).alias("segundo_valor"),
        *sums,
        "old.previous_bar",
    )


def _add_ratios(summary_df: DataFrame) -> DataFrame:
    return summary_df.withColumns(
        {"gap_pct": gap_pct(), "mean_adr": safe_divide("adr_total", "total_reservas")}
    )
