"""Streaming ingestion of hotel CSV exports and the live booking feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomtally.functions.dates import to_utc_date
from roomtally.functions.numbers import sum_if
from roomtally.schema import ROW_ID
from roomtally.scratch import checkpointed
from roomtally.session import run_concurrently
from roomtally.sources.exports import (
    ACCEPTED,
    REJECTED,
    get_accepted_bookings,
    parse_with_line_ids,
    parse_lines,
    get_rejected_lines,
)
from roomtally.sources.keyed import partition_by_hash
from roomtally.streaming.sinks import Sink, create_empty_batch

LANDED_EXPORTS = "landed_raw_bookings"
LANDED_REJECTS = "landed_rejected_lines"
LOAD_LOG = "export_load_log"
LANDED_BOOKINGS = "landed_bookings"

LATE_AFTER_HOURS = 24

# Line ids restart at 1 in each batch; this stride keeps row ids unique and ordered across batches.
_ROW_IDS_PER_BATCH = 10**12


def deduplicate_bookings(bookings: DataFrame) -> DataFrame:
    """Deduplicate bookings by row id, regardless of how late a duplicate arrives."""
    return bookings.dropDuplicates([ROW_ID])


def deduplicate_status_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate status changes by ``change_id``."""
    return changes.dropDuplicates(["change_id"])


def land_bookings(bookings: DataFrame, sink: Sink) -> StreamingQuery:
    """Append deduplicated bookings to ``landed_bookings``, with ``booked_date`` and ``is_late``."""
    delay_micros = F.unix_micros("sent_at") - F.unix_micros("booked_at")
    enriched = deduplicate_bookings(bookings).withColumns(
        {
            "booked_date": to_utc_date("booked_at"),
            "is_late": delay_micros > LATE_AFTER_HOURS * 3600 * 10**6,
        }
    )
    return sink.append(enriched, LANDED_BOOKINGS)


def land_exports(lines: DataFrame, sink: Sink) -> StreamingQuery:
    """Load lines from ``stream_export_lines``, quarantine rejects, and log per-file totals."""
    load_log = sink.warehouse.keyed(LOAD_LOG)
    empty_log = _aggregate_by_file(parse_lines(create_empty_batch(lines)))
    load_log.create_if_missing(empty_log, ["file_name"], partition_by_hash("file_name"))

    def update_load_log(totals: DataFrame, batch_number: int) -> None:
        # A multipart export can span batches, so include any totals already logged for it.
        previous = load_log.read(batch_number - 1, near=totals).join(
            totals, "file_name", "left_semi"
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in totals.columns if name != "file_name"
        ]
        load_log.upsert(
            totals.unionByName(previous).groupBy("file_name").agg(*sum_exprs),
            batch_number,
        )

    def write_batch(batch: DataFrame, batch_number: int) -> None:
        line_id = F.col("line_id") + batch_number * _ROW_IDS_PER_BATCH
        parsed = parse_with_line_ids(batch, pin=checkpointed).withColumn(
            "line_id", line_id
        )
        write_table = partial(sink.warehouse.put_batch, batch=batch_number)
        run_concurrently(
            batch.sparkSession,
            lambda: write_table(
                LANDED_EXPORTS, get_accepted_bookings(parsed, "file_name")
            ),
            lambda: write_table(LANDED_REJECTS, get_rejected_lines(parsed)),
            lambda: update_load_log(_aggregate_by_file(parsed), batch_number),
        )

    return sink.each_batch(lines, LANDED_EXPORTS, write_batch)


def _aggregate_by_file(parsed: DataFrame) -> DataFrame:
    is_accepted = F.col("outcome") == ACCEPTED
    return parsed.groupBy("file_name").agg(
        F.count_if(is_accepted).alias("loaded_rows"),
        F.count_if(F.col("outcome") == REJECTED).alias("rejected_rows"),
        sum_if(is_accepted, "adr").alias("adr_total"),
    )
