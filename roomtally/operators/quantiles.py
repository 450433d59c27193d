"""Exact per-group quantiles without collecting a group's values in a single task.

Spark's ``percentile`` and ``median`` hold every distinct value of a group in one buffer. This
module only counts values per histogram bucket. The counts identify the buckets that contain the
target ranks, and the next pass subdivides those buckets, until each holds one distinct value.
Prices usually take two passes over two or three columns.

Each bucket is a row with its minimum (``_low``), maximum (``_high``), value count (``_count``),
the number of smaller values in the group (``_below``) and the group size (``_total``).
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.missing import is_not_null_or_nan
from roomtally.operators.joins import Lookup
from roomtally.schema import ROW_ID
from roomtally.session import get_hot_key_threshold

# Bounds are unknown in the first pass, so its buckets are logarithmic and about 3% wide.
_INITIAL_BUCKET_EXPR = "rint(32 * signum(_value) * log1p(abs(double(_value))))"
# Later passes split each parent bucket into equal-width buckets.
_REFINED_BUCKET_EXPR = "floor(1024 * try_divide(_value - _low, _high - _low))"


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with one quantile column per entry in ``probabilities``.

    For a group of n sorted values, quantile p is the value at zero-based position p(n-1), with
    linear interpolation. Null and NaN values and rows with a null key are excluded.
    """
    values = (
        df.filter(is_not_null_or_nan(column))
        .dropna(subset=list(keys))
        .select(
            *keys, *{ROW_ID}.intersection(df.columns), F.col(column).alias("_value")
        )
    )
    candidates = values.selectExpr("*", "0L AS _below", "bigint(NULL) AS _total")
    bucket_expr = _INITIAL_BUCKET_EXPR
    while True:
        buckets = Lookup(
            _find_quantile_buckets(
                candidates, keys, bucket_expr, probabilities.values()
            ),
            keys,
            fullest=F.expr("max(if(_low < _high, _count, NULL))"),
        )
        if buckets.totals["fullest"] is None:
            return _interpolate(buckets.rows, keys, probabilities)
        candidates = buckets.join_to(values, "inner").filter(
            "_value BETWEEN _low AND _high"
        )
        if buckets.totals["fullest"] <= get_hot_key_threshold(df.sparkSession):
            single_value_buckets = _find_quantile_buckets(
                candidates, keys, "_value", probabilities.values()
            )
            return _interpolate(single_value_buckets, keys, probabilities)
        bucket_expr = _REFINED_BUCKET_EXPR


def _position(probability: float) -> str:
    return f"((_total - 1) * {float(probability)!r}D)"


def _adjacent_rank_conditions(probability: float) -> list[str]:
    """Return two SQL predicates: a bucket contains the floor or ceiling of a quantile position."""
    ranks = (f"{round_fn}({_position(probability)})" for round_fn in ("floor", "ceil"))
    return [f"(_below <= {rank} AND {rank} < _below + _count)" for rank in ranks]


def _find_quantile_buckets(
    candidates: DataFrame,
    keys: Sequence[str],
    bucket_expr: str,
    probabilities: Iterable[float],
) -> DataFrame:
    """Split each parent bucket, keeping buckets with a rank adjacent to a quantile position.

    ``_total`` is null in the first pass, where the only parent bucket is the entire group.
    """
    buckets = candidates.groupBy(
        *keys, "_below", "_total", F.expr(f"{bucket_expr} AS _cell")
    ).agg(
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.count("*").alias("_count"),
    )
    running_window = Window.partitionBy(*keys, "_below").orderBy("_low")
    parent_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Partition by group rather than by parent bucket so interpolation needs no extra shuffle.
    with_offsets = buckets.repartition(*keys).select(
        *keys,
        "_low",
        "_high",
        "_count",
        (F.expr("_below - _count") + F.sum("_count").over(running_window)).alias(
            "_below"
        ),
        F.coalesce("_total", F.sum("_count").over(parent_window)).alias("_total"),
    )
    return with_offsets.filter(
        " OR ".join(
            cond for p in probabilities for cond in _adjacent_rank_conditions(p)
        )
    )


def _interpolate(
    single_value_buckets: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    def build_quantile_sql(probability: float) -> str:
        lower, upper = (
            f"double(max(if({cond}, _low, NULL)))"
            for cond in _adjacent_rank_conditions(probability)
        )
        weight = f"max({_position(probability)} % 1)"
        return f"if({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"

    return single_value_buckets.groupBy(*keys).agg(
        *(
            F.expr(build_quantile_sql(probability)).alias(name)
            for name, probability in probabilities.items()
        )
    )
