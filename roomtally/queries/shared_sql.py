"""SQL fragments shared by multiple queries.

Subquery builders take a table name or parenthesised subquery and return a parenthesised subquery.
"""

from collections.abc import Sequence

from roomtally.functions.dates import MONTHS
from roomtally.schema import BOOKING_COLUMNS, BOOKING_SCHEMA

MONTH_LIST = str(list(MONTHS))

COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in BOOKING_SCHEMA}
COLUMNS = ", ".join(BOOKING_COLUMNS)
COUNT_AND_ID_COLUMNS = ("children", "agent", "company")
FINGERPRINT = ", ".join(
    column for column in BOOKING_COLUMNS if "reservation_status" not in column
)
NEAR_FINGERPRINT = """hotel, lead_time, arrival_date_year, arrival_date_month,
    arrival_date_day_of_month, country, market_segment, distribution_channel, customer_type, adr,
    total_of_special_requests"""

SELF_BOOKED = """(market_segment = 'Direct' AND distribution_channel = 'Direct'
    AND customer_type = 'Transient' AND agent = 0 AND company = 0)"""

NIGHTS = "(stays_in_weekend_nights + stays_in_week_nights)"
BILLED_NIGHTS = f"greatest({NIGHTS}, 0)"
VALUE = f"(adr * {BILLED_NIGHTS})"

ARRIVAL = f"""CASE WHEN arrival_date_year BETWEEN 1000 AND 9999
    AND arrival_date_day_of_month BETWEEN 1 AND 31 THEN try_cast(arrival_date_year || '-'
        || list_position({MONTH_LIST.lower()}, lower(arrival_date_month)) || '-'
        || arrival_date_day_of_month AS DATE) END"""


def parse_iso_date(column: str) -> str:
    """Build an expression that strictly parses a yyyy-MM-dd column, yielding null if invalid."""
    return rf"""CASE WHEN regexp_full_match({column}, '\d{{4}}-\d{{2}}-\d{{2}}')
        AND {column} >= '0001' THEN try_cast({column} AS DATE) END"""


STATUS_DATE = parse_iso_date("reservation_status_date")

ASSIGNED_STATUS = """CASE WHEN reserved_room_type = assigned_room_type THEN 'Normal'
    WHEN reserved_room_type < assigned_room_type THEN 'Upgrade'
    WHEN reserved_room_type > assigned_room_type THEN 'Downgrade' ELSE 'Desconocido' END"""

STAY_PATTERN = """CASE
    WHEN stays_in_weekend_nights > 0 AND stays_in_week_nights = 0 THEN 'Pure Weekend'
    WHEN stays_in_weekend_nights > stays_in_week_nights THEN 'Weekend Heavy'
    WHEN stays_in_week_nights > 0 AND stays_in_weekend_nights = 0 THEN 'Pure Week'
    WHEN stays_in_week_nights > stays_in_weekend_nights THEN 'Weekday Heavy'
    WHEN stays_in_week_nights > 0 AND stays_in_weekend_nights > 0 THEN 'Mixed Stay'
    ELSE 'Day use' END"""

COARSE_STAY_PATTERN = """CASE
    WHEN stays_in_weekend_nights > stays_in_week_nights THEN 'Weekend Heavy'
    WHEN stays_in_week_nights > stays_in_weekend_nights THEN 'Weekday Heavy'
    WHEN stays_in_week_nights > 0 AND stays_in_weekend_nights > 0 THEN 'Mixed'
    ELSE 'Day Use' END"""


def nans_to_nulls(
    source: str, double_columns: Sequence[str] = (*COUNT_AND_ID_COLUMNS, "adr")
) -> str:
    """Replace NaN with null in the given columns."""
    replacements = ", ".join(
        f"CASE WHEN NOT isnan({column}) THEN {column} END AS {column}"
        for column in double_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {source})"


def fill_nulls(source: str, skip: str = "") -> str:
    """Fill missing numbers with 0 and missing strings with 'Unknown', except in column ``skip``."""
    defaults = {"string": "'Unknown'", "bigint": "0", "double": "0"}
    replacements = ", ".join(
        f"coalesce({column}, {defaults[data_type]}) AS {column}"
        for column, data_type in COLUMN_TYPES.items()
        if column != skip
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {nans_to_nulls(source)})"


def truncate_to_integers(source: str) -> str:
    """Truncate ``children``, ``agent`` and ``company`` to integers."""
    replacements = ", ".join(
        f"trunc({column})::BIGINT AS {column}" for column in COUNT_AND_ID_COLUMNS
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {source})"


def impute_rates(source: str) -> str:
    """Impute missing rates with the median for their hotel and customer type."""
    return f"""(SELECT * REPLACE (coalesce(adr, CASE WHEN hotel IS NOT NULL
        AND customer_type IS NOT NULL THEN median(adr) OVER (PARTITION BY hotel, customer_type) END)
        AS adr) FROM {nans_to_nulls(source, ["adr"])})"""


def apply_cleaning(source: str) -> str:
    """Fill missing values and cast columns to match the clean table."""
    filled_source = truncate_to_integers(
        fill_nulls(impute_rates(source), skip="reservation_status_date")
    )
    return f"(SELECT * REPLACE ({STATUS_DATE} AS reservation_status_date) FROM {filled_source})"


def with_duplicate_flags(filled_source: str) -> str:
    """Number null-filled bookings within each fingerprint group and flag duplicates to remove."""
    return f"""(SELECT *, {SELF_BOOKED} AND group_size >= 3 AND copy_number > 1 AS surplus FROM (
        SELECT *, count(*) OVER copies AS group_size, min(row_id) OVER copies AS first_row_id,
            row_number() OVER (copies ORDER BY row_id) AS copy_number
        FROM {filled_source} WINDOW copies AS (PARTITION BY {FINGERPRINT})))"""


def deduplicate(filled_source: str) -> str:
    """Drop flagged duplicates from null-filled bookings, unless they exceed 5% of all rows."""
    return f"""(SELECT row_id, {COLUMNS} FROM {with_duplicate_flags(filled_source)}
        QUALIFY NOT surplus OR 100 * sum(surplus::INT) OVER () > 5 * count(*) OVER ())"""


def with_features(source: str, stay_pattern: str = STAY_PATTERN) -> str:
    """Add the ten derived feature columns."""
    previous_bookings = "(previous_cancellations + previous_bookings_not_canceled)"
    return f"""(SELECT *, {NIGHTS} AS total_nights, adults + children + babies AS total_guests,
        coalesce(reserved_room_type = assigned_room_type, false) AS roomtype_match,
        {ASSIGNED_STATUS} AS assigned_status, adr * total_nights AS potencial_revenue,
        if(total_guests > 0, adr / total_guests, 0) AS adr_per_guest,
        if(total_nights > 0, lead_time / total_nights, lead_time) AS lead_stay_ratio,
        if({previous_bookings} > 0, previous_cancellations / {previous_bookings}, 0) AS cancellation_ratio,
        {stay_pattern} AS stay_duration_bias,
        if(total_nights > 0, booking_changes / total_nights, booking_changes) AS changes_per_night
        FROM {source})"""


def seasons(source: str) -> str:
    """Assign a season by revenue proxy tercile to each hotel and month that has a rate."""
    return f"""(WITH proxies AS (
            SELECT hotel, arrival_date_month, round(sum(adr), 4) AS proxy FROM {source}
            WHERE adr IS NOT NULL AND arrival_date_month IN {MONTH_LIST} GROUP BY ALL)
        SELECT hotel, own.arrival_date_month, CASE
            WHEN 3 * count_if(other.proxy < own.proxy) <= count(*) - 1 THEN 'Low'
            WHEN 3 * count_if(other.proxy < own.proxy) <= 2 * (count(*) - 1) THEN 'Medium'
            ELSE 'High' END AS seasonality
        FROM proxies own JOIN proxies other USING (hotel) GROUP BY hotel, own.arrival_date_month)"""


def with_seasons(source: str) -> str:
    """Compute season labels from the bookings and join them back onto each booking."""
    return f"""(WITH unlabelled AS MATERIALIZED (FROM {source}) SELECT * FROM unlabelled
        LEFT JOIN {seasons("unlabelled")} USING (hotel, arrival_date_month))"""


def clean_table(source: str) -> str:
    """Clean, deduplicate and enrich raw bookings, matching the main ETL job."""
    return with_seasons(with_features(deduplicate(apply_cleaning(source))))


def with_valid_arrival(filled_source: str) -> str:
    """Add an ``arrival`` date column and drop bookings whose date is invalid."""
    return f"(FROM (SELECT *, {ARRIVAL} AS arrival FROM {filled_source}) WHERE arrival IS NOT NULL)"


def explode_stay_nights(filled_source: str) -> str:
    """Explode each booking, including cancelled ones, into one row per ``stay_date``."""
    return f"""(SELECT *, assigned_room_type AS room_type,
        arrival + unnest(range({NIGHTS}))::INT AS stay_date FROM {with_valid_arrival(filled_source)})"""


def occupancy(filled_source: str) -> str:
    return f"""(SELECT hotel, room_type, stay_date, count(*) AS rooms_occupied
        FROM {explode_stay_nights(filled_source)} WHERE is_canceled = 0 GROUP BY ALL)"""


def compute_capacities(filled_source: str) -> str:
    return f"""(SELECT hotel, room_type, max(rooms_occupied) AS capacity
        FROM {occupancy(filled_source)} GROUP BY ALL)"""


def compute_room_type_rates(clean_source: str) -> str:
    """Compute best rates, mean rate (in exact integer arithmetic), tier and cost per room type."""
    return f"""(WITH totals AS (
            SELECT hotel, assigned_room_type AS room_type, max(adr) AS top,
                coalesce(max(adr, 2)[2], max(adr)) AS next, count(*) AS total_reservas,
                sum(round(adr * 10000)::BIGINT) AS units, 100 * count(*) AS units_per_cent
            FROM {clean_source} WHERE is_canceled = 0 GROUP BY ALL
        ), rates AS (
            SELECT hotel, room_type, round_even(top * 100, 0) / 100 AS bar,
                round_even(next * 100, 0) / 100 AS segundo_valor,
                round_even(if(top > 0, (top - next) / top * 100, 0) * 10, 0) / 10 AS gap_pct,
                sign(units) * (cents + (twice_rest > units_per_cent
                    OR (twice_rest = units_per_cent AND cents % 2 = 1))::INT) / 100
                    AS adr_promedio_referencia,
                total_reservas
            FROM (SELECT *, abs(units) // units_per_cent AS cents,
                2 * (abs(units) % units_per_cent) AS twice_rest FROM totals)
        ), tiers AS (
            SELECT *, 1 + 4 * (row_number() OVER (PARTITION BY hotel ORDER BY bar DESC, room_type)
                - 1) // count(*) OVER (PARTITION BY hotel) AS tier FROM rates)
        SELECT * EXCLUDE (tier), ['Premium', 'Superior', 'Standard', 'Economy'][tier] AS categoria,
            [0.18, 0.22, 0.27, 0.33][tier]::DOUBLE AS cost_ratio,
            round_even(adr_promedio_referencia * cost_ratio * 100, 0) / 100 AS cpor FROM tiers)"""


NANS_AS_NULLS = nans_to_nulls("raw_bookings")
FILLED = fill_nulls("raw_bookings")
FILLED_EXCEPT_RATE = fill_nulls("raw_bookings", skip="adr")
PARTIALLY_FILLED = truncate_to_integers(
    f"""(SELECT * REPLACE (coalesce(children, 0) AS children, coalesce(agent, 0) AS agent,
    coalesce(company, 0) AS company, coalesce(country, 'Unknown') AS country) FROM {NANS_AS_NULLS})"""
)
FLAGGED = f"""(SELECT *, coalesce({SELF_BOOKED}
    AND count(*) OVER copies >= 3 AND row_id > min(row_id) OVER copies
    AND {NEAR_FINGERPRINT.replace(",", " IS NOT NULL AND")} IS NOT NULL, false) AS system_error
    FROM {PARTIALLY_FILLED} WINDOW copies AS (PARTITION BY {NEAR_FINGERPRINT}))"""
CLEAN_TABLE = clean_table("raw_bookings")
ROOM_TYPE_RATES = compute_room_type_rates(CLEAN_TABLE)
STAY_NIGHTS = explode_stay_nights(FILLED)
OCCUPANCY = occupancy(FILLED)
CAPACITIES = compute_capacities(FILLED)

INCOMING = "(SELECT DISTINCT * FROM incoming_bookings)"
HISTORY_AND_INCOMING = f"""(SELECT row_id, {COLUMNS} FROM raw_bookings UNION ALL
    SELECT row_id, {COLUMNS} FROM {INCOMING} ANTI JOIN raw_bookings USING (row_id))"""
LATEST_CHANGES = """(FROM status_changes QUALIFY
    row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1)"""


def with_latest_status(source: str) -> str:
    """Apply each booking's latest status change and add its ``change_id``."""
    replacements = ", ".join(
        f"if(change_id IS NULL, booking.{column}, change.{column}) AS {column}"
        for column in ("is_canceled", "reservation_status", "reservation_status_date")
    )
    return f"""(SELECT booking.* REPLACE ({replacements}), change_id
        FROM {source} booking LEFT JOIN {LATEST_CHANGES} change USING (row_id))"""
