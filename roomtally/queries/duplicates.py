"""Queries that detect, audit and remove duplicate bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.operators import duplicates
from roomtally.operators.cleaning import fill_missing_values
from roomtally.operators.ranking import with_group_size
from roomtally.queries import shared_sql as sql
from roomtally.queries.inputs import raw_bookings

_WITH_DUPLICATE_FLAGS = sql.with_duplicate_flags(sql.FILLED)


def exact_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings that are exact duplicates of an earlier booking."""
    return duplicates.count_exact_duplicates(
        fill_missing_values(raw_bookings(spark, data_dir))
    )


EXACT_DUPLICATE_COUNT_SQL = f"""
SELECT coalesce(sum(n), 0)::BIGINT AS total_rows, count(*) AS distinct_rows,
    total_rows - distinct_rows AS duplicate_rows, count(*) FILTER (n > 1) AS repeated_groups,
    coalesce(max(n), 0) AS largest_group
FROM (SELECT count(*) AS n FROM {sql.PARTIALLY_FILLED} GROUP BY {sql.COLUMNS})
"""


def flag_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's duplicate group size and its position within the group."""
    return duplicates.mark_duplicates(raw_bookings(spark, data_dir))


FLAG_REPEATED_ROWS_SQL = f"""
SELECT row_id, first_row_id, group_size, copy_number, group_size > 1 AS is_repeated FROM {_WITH_DUPLICATE_FLAGS}
"""


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's near-duplicate group size (including itself) and first row ID."""
    bookings = fill_missing_values(raw_bookings(spark, data_dir))
    group_sizes = with_group_size(bookings, duplicates.NEAR_DUPLICATE_KEYS)
    return group_sizes.select("row_id", "first_row_id", "group_size")


GROUP_SIZE_SQL = f"""
SELECT row_id, min(row_id) OVER copies AS first_row_id, count(*) OVER copies AS group_size
FROM {sql.PARTIALLY_FILLED} WINDOW copies AS (PARTITION BY {sql.NEAR_FINGERPRINT})
"""


def flag_later_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bookings that are near-duplicates of a previously loaded booking."""
    is_later_copy = F.col("row_id") > F.col("first_row_id")
    return group_size(spark, data_dir).select(
        "row_id", is_later_copy.alias("is_later_copy")
    )


FLAG_LATER_COPIES_SQL = f"""
SELECT row_id, row_number() OVER (PARTITION BY {sql.NEAR_FINGERPRINT} ORDER BY row_id) > 1
    AS is_later_copy
FROM {sql.PARTIALLY_FILLED}
"""


def frequent_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fingerprints shared by three or more self-booked reservations."""
    return duplicates.find_fault_groups(raw_bookings(spark, data_dir))


FREQUENT_FINGERPRINTS_SQL = f"""
SELECT {sql.FINGERPRINT}, min(row_id) AS first_row_id, count(*) AS copies FROM {sql.FILLED}
WHERE {sql.SELF_BOOKED} GROUP BY ALL HAVING copies >= 3
"""


def fingerprint_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bookings duplicated by the booking form fault, including the originals."""
    members = duplicates.get_fault_group_members(raw_bookings(spark, data_dir))
    return members.select("row_id", "hotel", "first_row_id", "copies")


FINGERPRINT_SEMI_JOIN_SQL = f"""
SELECT row_id, hotel, first_row_id, group_size AS copies FROM {_WITH_DUPLICATE_FLAGS}
WHERE {sql.SELF_BOOKED} AND group_size >= 3
"""


def drop_system_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop form-generated duplicates from the raw bookings, unless they exceed 5% of rows."""
    guard = duplicates.DuplicateGuard(threshold_pct=5, on_exceed="keep")
    deduplicated, _ = duplicates.deduplicate_bookings(
        raw_bookings(spark, data_dir), guard
    )
    return deduplicated


DROP_SYSTEM_DUPLICATES_SQL = f"""
SELECT * FROM raw_bookings WHERE row_id IN (SELECT row_id FROM {sql.deduplicate(sql.FILLED)})
"""


def removed_duplicates_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each surplus duplicate with the booking that deduplication would retain."""
    return duplicates.audit_duplicates(raw_bookings(spark, data_dir))


REMOVED_DUPLICATES_AUDIT_SQL = f"""
SELECT extra.row_id, kept.row_id AS kept_row_id, extra.hotel, extra.group_size,
    extra.reservation_status != kept.reservation_status
        OR extra.reservation_status_date != kept.reservation_status_date AS status_differs,
    extra.adr * (extra.stays_in_weekend_nights + extra.stays_in_week_nights) AS phantom_revenue
FROM {_WITH_DUPLICATE_FLAGS} extra JOIN {sql.FILLED} kept ON kept.row_id = extra.first_row_id WHERE surplus
"""


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts before and after deduplication, with the duplicate count and percentage."""
    totals = duplicates.count_surplus_duplicates(raw_bookings(spark, data_dir))
    return totals.withColumn("rows_out", F.col("rows_in") - F.col("surplus_rows"))


DEDUP_REPORT_SQL = f"""
SELECT count(*) AS rows_in, count(*) FILTER (surplus) AS surplus_rows,
    if(rows_in > 0, 100 * surplus_rows / rows_in, 0) AS surplus_pct,
    rows_in - surplus_rows AS rows_out
FROM {_WITH_DUPLICATE_FLAGS}
"""


def dedup_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each duplicate guard policy for an unattended run at thresholds of 1% and 5%."""
    guards = [
        duplicates.DuplicateGuard(threshold, policy)
        for threshold in (1, 5)
        for policy in duplicates.ON_EXCEED_POLICIES
    ]
    totals = duplicates.count_surplus_duplicates(raw_bookings(spark, data_dir))
    outcomes = duplicates.evaluate_guards(totals, guards)
    return outcomes.withColumn("threshold_pct", F.col("threshold_pct").cast("bigint"))


DEDUP_GUARD_SQL = f"""
SELECT threshold_pct, on_exceed, rows_in, surplus_rows, surplus_pct,
    100 * surplus_rows > threshold_pct * rows_in AS exceeded,
    CASE WHEN NOT exceeded OR on_exceed = 'drop' THEN rows_out
        WHEN on_exceed = 'keep' THEN rows_in END AS rows_out
FROM (SELECT *, unnest(['drop', 'keep', 'raise']) AS on_exceed
    FROM (SELECT *, unnest([1, 5])::BIGINT AS threshold_pct FROM ({DEDUP_REPORT_SQL})))
"""


def flag_system_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag form-generated duplicates using the analysts' broader near-duplicate rule."""
    flagged = duplicates.flag_near_copies(
        fill_missing_values(raw_bookings(spark, data_dir))
    )
    return flagged.select("row_id", "system_error")


FLAG_SYSTEM_ERRORS_SQL = f"SELECT row_id, system_error FROM {sql.FLAGGED}"


def drop_flagged_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partially imputed bookings, excluding those flagged by the analysts' rule."""
    flagged = duplicates.flag_near_copies(
        fill_missing_values(raw_bookings(spark, data_dir))
    )
    return duplicates.drop_flagged(flagged)


DROP_FLAGGED_ERRORS_SQL = f"""
SELECT * EXCLUDE (system_error) FROM {sql.FLAGGED} WHERE NOT system_error
"""


def dedup_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bookings and revenue that each deduplication rule would remove per hotel.

    The rules are ``blind`` (exact duplicates), ``strict`` (form-generated duplicates) and
    ``wide`` (the analysts' near-duplicate rule).
    """
    return duplicates.compare_deduplication_rules(raw_bookings(spark, data_dir))


DEDUP_RULE_COMPARISON_SQL = f"""
WITH judged AS (
    SELECT hotel, adr * {sql.NIGHTS} AS revenue, surplus,
        row_id > min(row_id) OVER (PARTITION BY {sql.COLUMNS}) AS blind,
        {sql.SELF_BOOKED} AND count(*) OVER near >= 3 AND row_id > min(row_id) OVER near AS wide
    FROM {_WITH_DUPLICATE_FLAGS} WINDOW near AS (PARTITION BY {sql.NEAR_FINGERPRINT}))
SELECT hotel, count(*) AS bookings,
    count(*) FILTER (blind) AS blind_rows, sum(if(blind, revenue, 0)) AS blind_revenue,
    count(*) FILTER (surplus) AS strict_rows, sum(if(surplus, revenue, 0)) AS strict_revenue,
    count(*) FILTER (wide) AS wide_rows, sum(if(wide, revenue, 0)) AS wide_revenue
FROM judged GROUP BY hotel
"""


def block_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agency and company room blocks with their cancelled room counts."""
    return duplicates.find_room_blocks(raw_bookings(spark, data_dir))


BLOCK_BOOKINGS_SQL = f"""
SELECT min(row_id) AS first_row_id, hotel, agent, company, count(*) AS rooms,
    count(*) FILTER (is_canceled != 0) AS canceled_rooms, {sql.NIGHTS} AS nights,
    sum(adr * {sql.NIGHTS}) AS block_revenue
FROM {sql.truncate_to_integers(sql.FILLED)} WHERE agent != 0 OR company != 0
GROUP BY hotel, agent, company, lead_time, arrival_date_year, arrival_date_month,
    arrival_date_day_of_month, stays_in_weekend_nights, stays_in_week_nights
HAVING rooms >= 2
"""
