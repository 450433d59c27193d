"""Test data builders for valid and deliberately invalid bookings, feed rows and CSV lines."""

import csv
import io
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtally import schema
from roomtally.functions.dates import MONTHS

NAN = float("nan")
FEED_START = datetime(2025, 7, 1, 12, tzinfo=timezone.utc)

# A direct, non-cancelled booking that passes every validation rule.
VALID_BOOKING = {
    "hotel": "Harbour",
    "is_canceled": 0,
    "lead_time": 30,
    "arrival_date_year": 2024,
    "arrival_date_month": "July",
    "arrival_date_week_number": 27,
    "arrival_date_day_of_month": 5,
    "stays_in_weekend_nights": 1,
    "stays_in_week_nights": 3,
    "adults": 2,
    "children": 0.0,
    "babies": 0,
    "meal": "BB",
    "country": "PRT",
    "market_segment": "Direct",
    "distribution_channel": "Direct",
    "is_repeated_guest": 0,
    "previous_cancellations": 0,
    "previous_bookings_not_canceled": 0,
    "reserved_room_type": "A",
    "assigned_room_type": "A",
    "booking_changes": 0,
    "deposit_type": "No Deposit",
    "agent": 0.0,
    "company": 0.0,
    "days_in_waiting_list": 0,
    "customer_type": "Transient",
    "adr": 100.0,
    "required_car_parking_spaces": 0,
    "total_of_special_requests": 0,
    "reservation_status": "Check-Out",
    "reservation_status_date": "2024-07-09",
}

_EDGE_CASE_VALUES = {
    "hotel": [
        "Harbour ",
        "harbour",
        "Unknown",
        "",
        'The "Ritz", Spa',
        "Caf\u00e9",
        "Cafe\u0301",
    ],
    "is_canceled": [2, -1],
    "lead_time": [-4, 0, 900],
    "arrival_date_year": [24, 0, -2024, 10_000],
    "arrival_date_month": ["JULY", "july ", "Jul.", ""],
    "arrival_date_day_of_month": [0, 29, 30, 31, 32, -1, 2**40],
    "stays_in_week_nights": [-9, -1, 0, 400],
    "adults": [0],
    "children": [NAN, 0.5, 1.9, -1.9],
    "country": ["", " ", "NULL", 'see note,\n"second" line\\', "日本\U0001f3e8"],
    "market_segment": ["direct", "Direct "],
    "assigned_room_type": ["a", "", "Ä"],
    "agent": [NAN, 0.5, -0.0],
    "adr": [NAN, 0.0, -6.38, 5400.0, 0.125],
    "reservation_status_date": [
        "09/07/2024",
        "2024-02-30",
        "2024-7-9",
        "2024-07-09 ",
        "soon",
        "",
    ],
}


def booking(**changes) -> dict:
    return VALID_BOOKING | changes


def stay(arrival: str, nights: int, **changes) -> dict:
    """Build a booking with the given ISO arrival date and number of nights."""
    arrival_date = date.fromisoformat(arrival)
    stay_fields = {
        "arrival_date_year": arrival_date.year,
        "arrival_date_month": MONTHS[arrival_date.month - 1],
        "arrival_date_week_number": arrival_date.isocalendar().week,
        "arrival_date_day_of_month": arrival_date.day,
        "stays_in_weekend_nights": 0,
        "stays_in_week_nights": nights,
    }
    return VALID_BOOKING | stay_fields | changes


def add_row_ids(rows: Iterable[Mapping], start: int = 1) -> list[dict]:
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows, start)]


def make_feed_row(
    row_id: int, row: Mapping = VALID_BOOKING, hour: float = 0, delay_hours: float = 0
) -> dict:
    """Build a booking feed row, booked ``hour`` hours after ``FEED_START``."""
    booked_at = FEED_START + timedelta(hours=hour)
    sent_at = booked_at + timedelta(hours=delay_hours)
    return {**row, "row_id": row_id, "booked_at": booked_at, "sent_at": sent_at}


def change(
    change_id: int, row_id: int, is_canceled: int | None, hour: float = 0
) -> dict:
    """Build a row for the status change feed."""
    changed_at = FEED_START + timedelta(hours=hour)
    return {
        "change_id": change_id,
        "row_id": row_id,
        "changed_at": changed_at,
        "sent_at": changed_at,
        "is_canceled": is_canceled,
        "reservation_status": {0: "Booked", 1: "Canceled"}.get(is_canceled),
        "reservation_status_date": changed_at.date().isoformat(),
    }


def csv_line(row: Mapping) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        row[name] for name in schema.BOOKING_COLUMNS
    )
    return buffer.getvalue()


CSV_HEADER = ",".join(schema.BOOKING_COLUMNS)


def make_dirty_bookings(count: int, seed: int = 0) -> list[dict]:
    """Generate random bookings that include nulls, NaN, invalid values and duplicates."""
    rng, rows = random.Random(seed), []
    while len(rows) < count:
        arrival = date(2023, 11, 1) + timedelta(days=rng.randrange(500))
        canceled = rng.random() < 0.35
        row = stay(
            arrival.isoformat(),
            rng.randrange(9),
            hotel=rng.choice(["Harbour", "Harbour", "Alpine", "Dunes"]),
            is_canceled=int(canceled),
            lead_time=rng.randrange(200),
            stays_in_weekend_nights=rng.randrange(3),
            market_segment=rng.choice(["Direct", "Online TA", "Groups"]),
            customer_type=rng.choice(["Transient", "Transient", "Contract"]),
            deposit_type=rng.choice(["No Deposit", "No Deposit", "Non Refund"]),
            reserved_room_type=rng.choice("ABC"),
            assigned_room_type=rng.choice("AABCDEF"),
            agent=rng.choice([0.0, None, 9.0]),
            adr=rng.randrange(4000, 20000) / 100,
            reservation_status="Canceled" if canceled else "Check-Out",
            reservation_status_date=(
                arrival - timedelta(days=rng.randrange(-3, 60))
            ).isoformat(),
        )
        for name in rng.sample(schema.BOOKING_COLUMNS, rng.randrange(4)):
            row[name] = rng.choice([None, *_EDGE_CASE_VALUES.get(name, [])])
        rows += [row] * rng.choices([1, 2, 3, 5], [90, 5, 4, 1])[0]
    rng.shuffle(rows)
    return rows[:count]


def make_arrow_table(rows: Iterable[Mapping], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    spark_schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        make_arrow_table((dict(zip(spark_schema.names, r)) for r in rows), spark_schema)
    )


def history(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a raw bookings DataFrame, defaulting row_id to each row's 1-based position."""
    return spark.createDataFrame(
        make_arrow_table(add_row_ids(rows), schema.RAW_BOOKINGS_SCHEMA)
    )


def make_feed_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema.INCOMING_BOOKINGS_SCHEMA)
    )


def changes(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema.STATUS_CHANGES_SCHEMA))
