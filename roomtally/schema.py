"""Names and declared schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_BOOKINGS = "raw_bookings"
CSV_LINES = "booking_csv_lines"
INCOMING_BOOKINGS = "incoming_bookings"
STATUS_CHANGES = "status_changes"
ROOM_TYPE_NAMES = "room_type_names"
BOOKING_DEPOSITS = "booking_deposits"

CLEAN_BOOKINGS = "clean_bookings"
ROOM_NIGHTS = "occupancy_raw"
OCCUPANCY = "occupancy"
INVENTORY = "inventory"
BEST_RATES = "bar_by_roomtype"
ROOM_COSTS = "cpor"

# Bookings have no business key. The load position is a surrogate key and also orders duplicates.
ROW_ID = "row_id"

# Fill value for missing strings.
UNKNOWN = "Unknown"

# The grain of the inventory and rate tables.
ROOM_TYPE_KEYS = ("hotel", "room_type")

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_INSTANT = TimestampType()


def _fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


BOOKING_SCHEMA = StructType(
    _fields(
        hotel=_TEXT,
        is_canceled=_WHOLE,
        lead_time=_WHOLE,
        arrival_date_year=_WHOLE,
        arrival_date_month=_TEXT,
        arrival_date_week_number=_WHOLE,
        arrival_date_day_of_month=_WHOLE,
        stays_in_weekend_nights=_WHOLE,
        stays_in_week_nights=_WHOLE,
        adults=_WHOLE,
        children=_REAL,
        babies=_WHOLE,
        meal=_TEXT,
        country=_TEXT,
        market_segment=_TEXT,
        distribution_channel=_TEXT,
        is_repeated_guest=_WHOLE,
        previous_cancellations=_WHOLE,
        previous_bookings_not_canceled=_WHOLE,
        reserved_room_type=_TEXT,
        assigned_room_type=_TEXT,
        booking_changes=_WHOLE,
        deposit_type=_TEXT,
        agent=_REAL,
        company=_REAL,
        days_in_waiting_list=_WHOLE,
        customer_type=_TEXT,
        adr=_REAL,
        required_car_parking_spaces=_WHOLE,
        total_of_special_requests=_WHOLE,
        reservation_status=_TEXT,
        reservation_status_date=_TEXT,
    )
)
BOOKING_COLUMNS = tuple(BOOKING_SCHEMA.names)

RAW_BOOKINGS_SCHEMA = StructType([*_fields(row_id=_WHOLE), *BOOKING_SCHEMA])

INCOMING_BOOKINGS_SCHEMA = StructType(
    [*_fields(row_id=_WHOLE, booked_at=_INSTANT, sent_at=_INSTANT), *BOOKING_SCHEMA]
)

STATUS_CHANGES_SCHEMA = StructType(
    _fields(
        change_id=_WHOLE,
        row_id=_WHOLE,
        changed_at=_INSTANT,
        sent_at=_INSTANT,
        is_canceled=_WHOLE,
        reservation_status=_TEXT,
        reservation_status_date=_TEXT,
    )
)

CSV_LINES_SCHEMA = StructType(_fields(line_id=_WHOLE, file_name=_TEXT, line_text=_TEXT))

ROOM_TYPE_NAMES_SCHEMA = StructType(
    _fields(hotel=_TEXT, room_type=_TEXT, room_name=_TEXT)
)

BOOKING_DEPOSITS_SCHEMA = StructType(
    _fields(row_id=_WHOLE, nightly_deposit=_REAL, due_date=_TEXT)
)
