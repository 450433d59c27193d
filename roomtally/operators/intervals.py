"""Aggregate overlapping intervals, such as stay date ranges, without exploding them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_overlapping_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    weights: Mapping[str, Column],
    with_gaps: bool = False,
) -> DataFrame:
    """Sum the integer weights of half-open intervals [start, end) along an integer axis.

    Returns one row per key and span [``span_start``, ``span_end``) over which the sums are
    constant, with one column per weight. Gaps between intervals, where all sums are 0, are omitted
    unless ``with_gaps`` is set.

    Uses a sweep line: each interval emits a positive delta at its start and a negative delta at its
    end, so cost is independent of interval length. Deltas are pre-aggregated per point before the
    shuffle, so a key's running sum processes at most one row per point regardless of interval count.
    """

    def build_delta(point: Column, sign: int) -> Column:
        signed = [
            (weight.cast("bigint") * sign).alias(name)
            for name, weight in weights.items()
        ]
        return F.struct(point.alias("span_start"), *signed)

    deltas = (
        intervals.select(
            *keys, F.inline(F.array(build_delta(start, 1), build_delta(end, -1)))
        )
        .groupBy(*keys, "span_start")
        .agg(*(F.sum(name).alias(name) for name in weights))
    )
    ordered_window = Window.partitionBy(*keys).orderBy("span_start")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spans = deltas.select(
        *keys,
        "span_start",
        F.lead("span_start").over(ordered_window).alias("span_end"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in weights),
    )
    if with_gaps:
        return spans.dropna(subset="span_end")
    return spans.filter(" OR ".join(f"{name} != 0" for name in weights))


def span_length() -> Column:
    return F.col("span_end") - F.col("span_start")


def explode_spans(spans: DataFrame, output_column: str) -> DataFrame:
    """Explode each span into one row per point, replacing its bounds with ``output_column``."""
    points = F.explode(F.sequence("span_start", F.col("span_end") - 1))
    return spans.withColumn(output_column, points).drop("span_start", "span_end")
