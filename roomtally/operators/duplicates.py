"""Detect and remove duplicates caused by a faulty booking form, preserving real room blocks.

Bookings have no natural key, so duplicates are identified by a fingerprint of their columns. A
fault group is three or more identical self-booked rows. A pair may be two real rooms, and identical
bookings through an agency or company are a room block; neither is ever removed.

Duplicate groups can be arbitrarily large. To handle this skew, every operator here either
pre-aggregates a group before the shuffle or distributes it across several tasks.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.errors import TooManyDuplicatesError
from roomtally.functions.bookings import (
    has_no_intermediary,
    is_canceled,
    is_direct_transient,
    is_self_booked,
    potential_revenue,
    total_nights,
)
from roomtally.functions.fingerprints import DIGEST_COLUMNS, digest, serialize_columns
from roomtally.functions.missing import is_floating, is_true, coalesce_zero
from roomtally.functions.numbers import safe_divide, sum_if
from roomtally.operators.cleaning import cast_integers, fill_by_type
from roomtally.operators.joins import Lookup, lookup_join
from roomtally.operators.ranking import number_duplicates
from roomtally.schema import ROW_ID
from roomtally.scratch import staged

log = logging.getLogger(__name__)

# Minimum number of identical self-booked rows attributed to the form fault.
MIN_FAULT_GROUP_SIZE = 3

# Duplicates of a booking can end up with different statuses, so the fingerprint excludes these.
STATUS_COLUMNS = ("reservation_status", "reservation_status_date")
_DELIVERY_COLUMNS = (ROW_ID, "booked_at", "sent_at")

# The analysts' fingerprint, which excludes the columns in which near-duplicates differ.
NEAR_DUPLICATE_KEYS = (
    "hotel",
    "lead_time",
    "arrival_date_year",
    "arrival_date_month",
    "arrival_date_day_of_month",
    "country",
    "market_segment",
    "distribution_channel",
    "customer_type",
    "adr",
    "total_of_special_requests",
)

# Rooms in a block share the same booking party, booking date and stay dates.
ROOM_BLOCK_KEYS = (
    "hotel",
    "agent",
    "company",
    "lead_time",
    "arrival_date_year",
    "arrival_date_month",
    "arrival_date_day_of_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
)

ON_EXCEED_POLICIES = ("drop", "keep", "raise")


@dataclass(frozen=True)
class DuplicateGuard:
    """Safety threshold on the share of rows that an unattended run may delete.

    Deleting strictly more than ``threshold_pct`` percent of all rows requires opting in with
    ``on_exceed='drop'``. Above the threshold, 'keep' deletes nothing and 'raise' fails the job.
    """

    threshold_pct: float = 5
    on_exceed: str = "keep"

    def __post_init__(self) -> None:
        if self.on_exceed not in ON_EXCEED_POLICIES:
            raise ValueError(
                f"on_exceed must be one of {ON_EXCEED_POLICIES}, not {self.on_exceed!r}"
            )


@dataclass(frozen=True)
class DuplicateReport:
    rows_in: int
    surplus_rows: int
    surplus_pct: float
    exceeded: bool
    rows_out: int


def get_fingerprint_columns(bookings: DataFrame) -> list[str]:
    """Return the deduplication key: all columns except status and ingestion metadata."""
    return [
        name
        for name in bookings.columns
        if name not in STATUS_COLUMNS + _DELIVERY_COLUMNS
    ]


def count_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return a single-row summary of exact duplicates, ignoring the row id."""
    group_size = F.col("count")
    groups = df.groupBy(digest(df, df.drop(ROW_ID).columns)).count()
    return groups.agg(
        coalesce_zero(F.sum(group_size)).alias("total_rows"),
        F.count("*").alias("distinct_rows"),
        coalesce_zero(F.sum(group_size - 1)).alias("duplicate_rows"),
        F.count_if(group_size > 1).alias("repeated_groups"),
        coalesce_zero(F.max(group_size)).alias("largest_group"),
    )


def mark_duplicates(bookings: DataFrame) -> DataFrame:
    """Return each booking's row number within its fingerprint group, and the group size."""
    filled = fill_by_type(bookings)
    keyed = filled.withColumn(
        "fingerprint", serialize_columns(filled, get_fingerprint_columns(bookings))
    )
    numbered = number_duplicates(
        keyed, ["fingerprint"], telling=["hotel", "lead_time", "adr"]
    )
    return numbered.withColumn("is_repeated", F.col("group_size") > 1)


def find_fault_groups(bookings: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the fingerprint, ``first_row_id`` and ``copies`` of each fault group.

    Additional ``aggregates`` are evaluated after missing values are filled. Supports streaming.
    """
    return (
        fill_by_type(bookings.filter(is_self_booked()))
        .groupBy(*get_fingerprint_columns(bookings))
        .agg(
            F.min(ROW_ID).alias("first_row_id"),
            F.count("*").alias("copies"),
            *aggregates,
        )
        .filter(F.col("copies") >= MIN_FAULT_GROUP_SIZE)
    )


def get_fault_group_members(bookings: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the bookings in fault groups, with missing values filled and group aggregates added."""
    candidates = fill_by_type(bookings.filter(is_self_booked()))
    groups = find_fault_groups(bookings, *aggregates)
    return lookup_join(candidates, groups, get_fingerprint_columns(bookings), "inner")


def audit_duplicates(bookings: DataFrame) -> DataFrame:
    """List each surplus duplicate with the row id to be retained, for review before deletion."""
    status = F.struct(*STATUS_COLUMNS)
    members = get_fault_group_members(
        bookings, F.min_by(status, ROW_ID).alias("_kept_status")
    )
    return members.filter(F.col(ROW_ID) != F.col("first_row_id")).select(
        ROW_ID,
        F.col("first_row_id").alias("kept_row_id"),
        "hotel",
        F.col("copies").alias("group_size"),
        (status != F.col("_kept_status")).alias("status_differs"),
        potential_revenue().alias("phantom_revenue"),
    )


def count_surplus_duplicates(bookings: DataFrame) -> DataFrame:
    """Return a single row with ``rows_in``, ``surplus_rows`` and ``surplus_pct``."""
    return _compute_surplus_totals(
        bookings.selectExpr("1L AS n"), find_fault_groups(bookings)
    )


def _compute_surplus_totals(sizes: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute surplus duplicate totals. Column ``n`` of ``sizes`` must sum to the booking count."""
    fault_groups = groups.filter(F.col("copies") >= MIN_FAULT_GROUP_SIZE)
    counts = sizes.selectExpr("n AS rows_in", "0L AS surplus_rows").union(
        fault_groups.selectExpr("0L", "copies - 1")
    )
    totals = counts.agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in counts.columns)
    )
    percentage = safe_divide(100 * F.col("surplus_rows"), "rows_in", otherwise=0.0)
    return totals.withColumn("surplus_pct", percentage)


def evaluate_guards(totals: DataFrame, guards: Sequence[DuplicateGuard]) -> DataFrame:
    """Evaluate each guard against the output of ``count_surplus_duplicates``.

    ``rows_out`` is null if the guard would fail the job.
    """
    settings = [
        F.struct(
            F.lit(guard.threshold_pct).alias("threshold_pct"),
            F.lit(guard.on_exceed).alias("on_exceed"),
        )
        for guard in guards
    ]
    rows_in = F.col("rows_in")
    surplus = F.col("surplus_rows")
    policy = F.col("on_exceed")
    exceeded = 100 * surplus > F.col("threshold_pct").cast("decimal(12, 6)") * rows_in
    rows_out = F.when(~exceeded | (policy == "drop"), rows_in - surplus).when(
        policy == "keep", rows_in
    )
    return totals.select(F.inline(F.array(*settings)), "*").withColumns(
        {"exceeded": exceeded, "rows_out": rows_out}
    )


def deduplicate_bookings(
    bookings: DataFrame,
    guard: DuplicateGuard = DuplicateGuard(),
    sizes: DataFrame | None = None,
    self_booked: DataFrame | None = None,
) -> tuple[DataFrame, DuplicateReport]:
    """Keep only the first booking of each fault group, subject to the guard's policy.

    Retained bookings keep their original values. Only self-booked rows are shuffled, and only once.
    Two optional inputs each save a scan of the bookings: ``sizes``, whose column ``n`` sums to the
    booking count, and ``self_booked``, a materialized copy of the self-booked rows.
    """
    deduplicated = staged(
        _deduplicate_self_booked(bookings if self_booked is None else self_booked)
    )
    totals = _compute_surplus_totals(
        bookings.selectExpr("1L AS n") if sizes is None else sizes, deduplicated
    )
    guard_result = evaluate_guards(totals, [guard])
    report = DuplicateReport(
        **guard_result.drop("threshold_pct", "on_exceed").first().asDict()
    )
    if report.exceeded:
        message = (
            f"{report.surplus_rows} surplus copies are {report.surplus_pct:.2f}% of "
            f"{report.rows_in} bookings, above the limit of {guard.threshold_pct}%"
        )
        if guard.on_exceed == "raise":
            raise TooManyDuplicatesError(message)
        log.warning("%s; the policy is to %s them", message, guard.on_exceed)
    log.info("%s", report)
    if report.rows_out == report.rows_in:
        return bookings, report
    return (
        bookings.filter(~is_self_booked()).unionByName(deduplicated.drop("copies")),
        report,
    )


def _deduplicate_self_booked(bookings: DataFrame) -> DataFrame:
    """Deduplicate the self-booked rows, adding each row's original group size as ``copies``.

    A pair keeps its first and last row; any other group keeps only its first. The rule can
    therefore be computed as an aggregation, with no window or self-join.
    """
    fingerprint_columns = get_fingerprint_columns(bookings)
    # Columns unaffected by filling can be read from the grouping key, so the payload omits them.
    fillable = {
        field.name for field in bookings.schema if field.nullable or is_floating(field)
    }
    key_only_columns = [name for name in fingerprint_columns if name not in fillable]
    payload = F.struct(
        *(name for name in bookings.columns if name not in key_only_columns)
    )
    groups = (
        fill_by_type(bookings.filter(is_self_booked()).withColumn("_carried", payload))
        # This aggregation requires a sort; the leading hash resolves nearly all its comparisons.
        .groupBy(F.xxhash64(*fingerprint_columns), *fingerprint_columns).agg(
            F.count("*").alias("copies"),
            F.min_by("_carried", ROW_ID).alias("_first"),
            F.max_by("_carried", ROW_ID).alias("_last"),
        )
    )
    retained = F.when(F.col("copies") == 2, F.array("_first", "_last")).otherwise(
        F.array("_first")
    )
    return groups.select("copies", *key_only_columns, F.inline(retained))


def flag_near_copies(bookings: DataFrame) -> DataFrame:
    """Flag near-duplicates as ``system_error`` using the analysts' rule.

    Expects bookings filled with ``fill_missing_values``. The analysts' fingerprint excludes agent
    and company, so an agency booking can be the original of a later self-booked row. Rows with a
    null in the fingerprint match no group.
    """
    groups = (
        bookings.filter(is_direct_transient())
        .groupBy(*NEAR_DUPLICATE_KEYS)
        .agg(F.min(ROW_ID).alias("_original"), F.count("*").alias("_copies"))
        .filter(F.col("_copies") >= MIN_FAULT_GROUP_SIZE)
        .drop("_copies")
    )
    joined = Lookup(groups, NEAR_DUPLICATE_KEYS).join_where(bookings, is_self_booked())
    is_error = is_true(F.col(ROW_ID) != F.col("_original"))
    return joined.select(*bookings.columns, is_error.alias("system_error"))


def drop_flagged(flagged: DataFrame) -> DataFrame:
    """Remove the rows flagged by ``flag_near_copies`` and drop the flag column."""
    return flagged.filter(~F.col("system_error")).drop("system_error")


def compare_deduplication_rules(bookings: DataFrame) -> DataFrame:
    """Compute the bookings and revenue that each deduplication rule would remove per hotel.

    'blind' removes all exact duplicates, 'strict' those from the form fault, and 'wide' the fault's
    near-duplicates too. Each booking is assigned to one group per applicable rule, so all three are
    evaluated in a single pass.
    """
    filled = fill_by_type(bookings)
    fingerprint_columns = get_fingerprint_columns(bookings)
    all_rows = F.lit(True)
    self_booked = is_self_booked()
    # Each rule is (row filter, grouping keys, condition for a row to be removable).
    rules = {
        "blind": (all_rows, [*fingerprint_columns, *STATUS_COLUMNS], all_rows),
        "strict": (self_booked, fingerprint_columns, all_rows),
        "wide": (is_direct_transient(), NEAR_DUPLICATE_KEYS, self_booked),
    }
    group_assignments = [
        F.when(
            row_filter,
            F.struct(
                F.lit(rule).alias("rule"),
                *digest(filled, group_keys),
                F.when(is_removable, potential_revenue()).alias("at_stake"),
            ),
        )
        for rule, (row_filter, group_keys, is_removable) in rules.items()
    ]
    retained_revenue = F.min_by("at_stake", ROW_ID)
    groups = (
        filled.select(ROW_ID, "hotel", F.inline(F.array(*group_assignments)))
        .dropna(subset="rule")
        .groupBy("hotel", "rule", *DIGEST_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            (F.count("at_stake") - retained_revenue.isNotNull().cast("bigint")).alias(
                "rows"
            ),
            (F.sum("at_stake") - coalesce_zero(retained_revenue)).alias("revenue"),
        )
    )
    is_blind = F.col("rule") == "blind"
    return (
        groups.filter(is_blind | (F.col("copies") >= MIN_FAULT_GROUP_SIZE))
        .groupBy("hotel")
        .agg(
            sum_if(is_blind, "copies").alias("bookings"),
            *(
                sum_if(F.col("rule") == rule, measure).alias(f"{rule}_{measure}")
                for rule in rules
                for measure in ("rows", "revenue")
            ),
        )
    )


def find_room_blocks(bookings: DataFrame) -> DataFrame:
    """Return one row per block of two or more rooms booked together by an agency or company."""
    return (
        cast_integers(fill_by_type(bookings))
        .filter(~has_no_intermediary())
        .groupBy(*ROOM_BLOCK_KEYS)
        .agg(
            F.min(ROW_ID).alias("first_row_id"),
            F.count("*").alias("rooms"),
            F.count_if(is_canceled()).alias("canceled_rooms"),
            F.sum(potential_revenue()).alias("block_revenue"),
        )
        .filter("rooms > 1")
        .select(
            "first_row_id",
            "hotel",
            "agent",
            "company",
            "rooms",
            "canceled_rooms",
            total_nights().alias("nights"),
            "block_revenue",
        )
    )
