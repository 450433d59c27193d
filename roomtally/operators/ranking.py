"""Distributed row numbers and running totals for data too large to sort in one task.

Spark processes each window partition in a single task. These operators range-partition the data
instead, compute within each partition, and add an offset for the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.operators.joins import KEY_HASH, find_skewed_keys, lookup_join
from roomtally.schema import ROW_ID
from roomtally.scratch import checkpointed

Ordering = Sequence[Column | str]

# ``monotonically_increasing_id`` stores a row's index within its partition in the low 33 bits.
_INDEX_MASK = (1 << 33) - 1


def _range_partition_and_sort(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Sort rows and add their partition ID (``_range``) and index within it (``_index``).

    Range boundaries are resampled on every evaluation, so the result is checkpointed.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index = F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    return checkpointed(
        sorted_df.withColumns({"_range": F.spark_partition_id(), "_index": index})
    )


def _partition_offset(partitioned: DataFrame, agg_expr: Column) -> Column:
    """Return each row's offset: an integer aggregate summed over all preceding partitions.

    Collects one value per partition to the driver.
    """
    totals = dict(partitioned.groupBy("_range").agg(agg_expr).collect())
    ordered_totals = (
        totals.get(partition_id) or 0 for partition_id in range(max(totals, default=0))
    )
    offsets = np.fromiter(accumulate(ordered_totals, initial=0), dtype=np.int64)
    return F.get(F.lit(offsets), "_range")


def with_global_row_number(
    df: DataFrame, order_by: Ordering, output_col: str = "row_position"
) -> DataFrame:
    """Add a 1-based global row number and return the rows sorted by ``order_by``."""
    partitioned = _range_partition_and_sort(df, order_by)
    row_number = _partition_offset(partitioned, F.count("*")) + F.col("_index") + 1
    return partitioned.select(*df.columns, row_number.alias(output_col))


def with_running_total(
    df: DataFrame, order_by: Ordering, value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running total of an integer column over all rows, in the given order."""
    partitioned = _range_partition_and_sort(df, order_by)
    local_total = F.sum(value_col).over(Window.partitionBy("_range").orderBy("_index"))
    running_total = _partition_offset(partitioned, F.sum(value_col)) + local_total
    return partitioned.select(*df.columns, running_total.alias(output_col))


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, output_col: str
) -> DataFrame:
    """Add a per-group ``row_number`` for a few groups of any size. Grouping is null-safe."""
    numbered = with_global_row_number(df, [*keys, *order_by], "_position")
    numbered = numbered.withColumn("_group", F.struct(*keys))
    group_starts = numbered.groupBy("_group").agg(F.min("_position").alias("_start"))
    row_number = F.col("_position") - F.col("_start") + 1
    return lookup_join(numbered, group_starts, ["_group"]).select(
        *df.columns, row_number.alias(output_col)
    )


def number_duplicates(
    df: DataFrame, keys: Sequence[str], telling: Sequence[str] = ()
) -> DataFrame:
    """Return each ``row_id`` with its ``first_row_id``, ``group_size`` and ``copy_number`` by key.

    Designed for high-cardinality keys where a few groups may be heavily skewed. Small groups use a
    single window; skewed groups use range partitioning. Grouping is null-safe. If given,
    ``telling`` replaces ``keys`` for skew detection and should list a few columns that are cheap to
    read and constant within a group.
    """
    skewed_keys = find_skewed_keys(df, telling or keys)
    if skewed_keys is None:
        return _number_small_groups(df, keys)
    hashed = df.withColumn(KEY_HASH, F.xxhash64(*(telling or keys)))
    non_skewed, skewed = (
        hashed.join(F.broadcast(skewed_keys), KEY_HASH, how) for how in ("anti", "semi")
    )
    return _number_small_groups(non_skewed, keys).unionByName(
        _number_large_groups(skewed, keys)
    )


def _number_small_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Sorting on the hash first resolves nearly all comparisons; the keys still define the group.
    ordered_window = Window.partitionBy(KEY_HASH, *keys).orderBy(ROW_ID)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumn(KEY_HASH, F.xxhash64(*keys)).select(
        ROW_ID,
        F.min(ROW_ID).over(group_window).alias("first_row_id"),
        F.count("*").over(group_window).alias("group_size"),
        F.row_number().over(ordered_window).cast("bigint").alias("copy_number"),
    )


def _number_large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # ``first_row_id`` identifies the group, so only row IDs need to be sorted.
    row_ids = with_group_size(df, keys).select(ROW_ID, "first_row_id", "group_size")
    return with_group_row_number(
        checkpointed(row_ids), ["first_row_id"], [ROW_ID], "copy_number"
    )


def with_group_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``first_row_id`` and ``group_size`` of the rows that share each row's keys.

    Groups are partially aggregated before the shuffle, and only those with two or more rows are
    joined back. Grouping is null-safe.
    """
    keyed = df.withColumn("_group", F.struct(*keys))
    group_stats = keyed.groupBy("_group").agg(
        F.min(ROW_ID).alias("first_row_id"), F.count("*").alias("group_size")
    )
    return lookup_join(keyed, group_stats.filter("group_size > 1"), ["_group"]).select(
        *df.columns,
        F.coalesce("first_row_id", ROW_ID).alias("first_row_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``output_col``.

    Up to its window group limit threshold, Spark truncates each group before the shuffle, so a
    skewed group costs no more than a small one. Larger values of ``n`` use range partitioning.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(threshold):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        ranked = df.withColumn(output_col, row_number)
    else:
        ranked = with_group_row_number(df, keys, order_by, output_col)
    return ranked.filter(F.col(output_col) <= n).withColumn(
        output_col, F.col(output_col).cast("bigint")
    )
