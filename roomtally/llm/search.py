"""Exact top-k inner product search, implemented as a Voronoi join of two vector tables.

Both tables are partitioned by nearest pivot. Per-cell statistics prune the data that is shuffled
to each query group, and each block of comparisons runs in a single task.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from roomtally.llm.columns import column
from roomtally.llm.voronoi import (
    SphereProjection,
    top_k_per_row,
    choose_pivots,
    compute_pairwise_distances,
    compute_pruning_bounds,
    pack_cells,
)
from roomtally.operators.ranking import top_n_per_group
from roomtally.scratch import checkpointed, checkpoint_with_metrics
from roomtally.session import get_shuffle_partitions

# The pruning bounds have one entry per pivot pair; this caps them at about a million entries.
MAX_PIVOTS = 1024

# Each vector is replicated once per block it is compared with, so use the largest that fit a task.
_TARGET_BLOCK_BYTES = 16 << 20
_MIN_DATA_BLOCK_ROWS = 8192

_SAMPLES_PER_PIVOT = 8
_ROW_BATCH_SIZE = 128


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own_id: bool = False,
    query_block: int | None = None,
    data_block: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` vectors per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Ties go to the smaller id, and all vectors are returned if there are fewer than ``k``. Scores
    are 64-bit integers if both tables hold integers, and doubles otherwise. Each task compares
    about ``query_block`` queries with ``data_block`` vectors regardless of cell skew; by default up
    to 16 MB of each. Raises ``OverflowError`` if the inner products could overflow.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    if any(size is not None and size < 1 for size in (k, query_block, data_block)):
        raise ValueError("k and the block sizes must be positive")
    spark = data.sparkSession
    queries, query_stats = _prepare_vectors(queries, id_column, vector_column)
    data, data_stats = _prepare_vectors(data, id_column, vector_column)
    element_types = (df.schema["vector"].dataType.elementType for df in (queries, data))
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    query_id_type, vec_id_type = (
        df.schema["id"].dataType.simpleString() for df in (queries, data)
    )
    schema = f"query_id {query_id_type}, vec_id {vec_id_type}, score {'long' if is_integral else 'double'}"

    candidates_df = spark.createDataFrame([], schema)
    if query_stats["count"] and data_stats["count"]:
        score_bound = query_stats["longest"] * data_stats["longest"]
        if not score_bound < (2**63 if is_integral else math.inf):
            raise OverflowError("The inner products of these vectors could overflow")
        sphere = SphereProjection(
            max(query_stats["dimensions"], data_stats["dimensions"]),
            data_stats["longest"],
        )
        pivots = _sample_pivots(
            data, sphere, min(MAX_PIVOTS, math.isqrt(data_stats["count"]))
        )
        queries, data = _assign_cells(queries, sphere, pivots, True), _assign_cells(
            data, sphere, pivots
        )
        search_k = k + skip_own_id
        max_block_rows = _TARGET_BLOCK_BYTES // (8 * max(sphere.dimensions, 64)) + 1
        rows_per_task = (
            data_stats["count"]
            * math.ceil(query_stats["count"] / max_block_rows)
            // get_shuffle_partitions(spark)
        )
        data_block = data_block or min(
            max_block_rows, max(rows_per_task, _MIN_DATA_BLOCK_ROWS)
        )
        plan = _SearchPlan(
            queries, data, pivots, search_k, query_block or max_block_rows, data_block
        )
        # Doubles multiply much faster, and are exact for integers of up to 53 bits.
        working_type = np.int64 if is_integral and score_bound >= 2**53 else np.float64
        score_type = np.int64 if is_integral else np.float64
        solver = _TopKSolver(sphere, plan.needed, search_k, working_type, score_type)
        candidates_df = plan.blocks().applyInArrow(
            lambda left, right: solver.solve(left, right), schema
        )

    if skip_own_id:
        candidates_df = candidates_df.filter("query_id != vec_id")
    top_k_df = top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, dict]:
    """Return valid vectors deduplicated by id, with their count, max dimension and max L2 norm."""
    df = df.select(column(id_column).alias("id"), column(vector_column).alias("vector"))
    is_finite = F.forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    deduplicated_df = (
        df.dropna().filter(is_finite).groupBy("id").agg(F.max("vector").alias("vector"))
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2)
    )
    metrics = {
        "dimensions": F.max(F.size("vector")),
        "longest": F.sqrt(F.max(squared_norm)),
    }
    return checkpoint_with_metrics(deduplicated_df, count=F.count("*"), **metrics)


def _sample_pivots(
    data: DataFrame, sphere: SphereProjection, n_pivots: int
) -> np.ndarray:
    sample = (
        data.orderBy(F.xxhash64("id"), "id")
        .limit(_SAMPLES_PER_PIVOT * n_pivots)
        .toArrow()
    )
    return choose_pivots(sphere.points(sample["vector"], as_queries=False), n_pivots)


def _assign_cells(
    df: DataFrame,
    sphere: SphereProjection,
    pivots: np.ndarray,
    as_queries: bool = False,
) -> DataFrame:
    """Add each vector's ``cell`` (its nearest pivot) and its ``distance`` to that pivot."""

    def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
        cells = np.zeros(len(vectors), np.int64)
        min_distances = np.zeros(len(vectors))
        for start in range(0, len(vectors), 8 * _ROW_BATCH_SIZE):
            batch = slice(start, start + 8 * _ROW_BATCH_SIZE)
            distances = compute_pairwise_distances(
                sphere.points(vectors[batch], as_queries), pivots
            )
            cells[batch], min_distances[batch] = distances.argmin(
                axis=1
            ), distances.min(axis=1)
        return pa.StructArray.from_arrays([cells, min_distances], ["cell", "distance"])

    assignment = F.arrow_udf(find_nearest_pivots, "cell long, distance double")(
        "vector"
    )
    return checkpointed(
        df.withColumn("place", assignment).select("id", "vector", "place.*")
    )


class _SearchPlan:
    """Routes data to each ``group`` of query cells based on per-cell statistics.

    A group's queries are hash-partitioned by id into ``parts``, and its data into ``slices``. Each
    part is compared with each slice exactly once.
    """

    def __init__(
        self, queries, data, pivots, search_k: int, query_block: int, data_block: int
    ):
        self.queries, self.data = queries, data
        n_queries, query_radii = _compute_cell_stats(queries, len(pivots))
        n_vectors, data_radii = _compute_cell_stats(data, len(pivots))
        assignments_df = data.select("cell", "distance")
        nearest = top_n_per_group(assignments_df, ["cell"], ["distance"], search_k, "n")
        cells, nearest, _ = (values.to_numpy() for values in nearest.toArrow())
        pivot_distances = compute_pairwise_distances(pivots, pivots)
        self.needed = compute_pruning_bounds(
            pivot_distances, query_radii, cells, nearest, search_k
        )

        self.query_routes, self.data_routes = [], []
        for group, query_cells in enumerate(
            pack_cells(pivot_distances, n_queries, query_block)
        ):
            lower_bounds = self.needed[query_cells].min(axis=0)
            data_cells = np.flatnonzero((n_vectors > 0) & (data_radii >= lower_bounds))
            n_parts = math.ceil(n_queries[query_cells].sum() / query_block)
            n_slices = math.ceil(n_vectors[data_cells].sum() / data_block)
            layout = {"group": group, "parts": n_parts, "slices": n_slices}
            self.query_routes.append(_table(cell=query_cells, **layout))
            self.data_routes.append(
                _table(cell=data_cells, least=lower_bounds[data_cells], **layout)
            )

    def blocks(self):
        """Cogroup the queries and data by block: (group, part, slice)."""
        spark = self.data.sparkSession
        keys = ("group", "part", "slice")

        def join_routes(df: DataFrame, routes: list[pa.Table]) -> DataFrame:
            return df.join(
                F.broadcast(spark.createDataFrame(pa.concat_tables(routes))), "cell"
            )

        def group_by_block(df: DataFrame, part_id: Column, slice_id: Column):
            base_columns = ("id", "vector", "cell", "distance", "group")
            df = df.select(
                *base_columns, part_id.alias("part"), slice_id.alias("slice")
            )
            # Blocks are small but compute-heavy, so Spark must not coalesce these partitions.
            return df.repartition(get_shuffle_partitions(spark), *keys).groupBy(*keys)

        def hash_to_bucket(count_column: str) -> Column:
            return F.pmod(F.xxhash64("id"), F.col(count_column))

        def explode_buckets(count_column: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))

        queries = join_routes(self.queries, self.query_routes)
        data = join_routes(self.data, self.data_routes).filter("distance >= least")
        grouped_queries = group_by_block(
            queries, hash_to_bucket("parts"), explode_buckets("slices")
        )
        return grouped_queries.cogroup(
            group_by_block(data, explode_buckets("parts"), hash_to_bucket("slices"))
        )


@dataclass(frozen=True)
class _TopKSolver:
    sphere: SphereProjection
    needed: np.ndarray
    wanted: int
    working_type: type
    score_type: type

    def solve(self, queries: pa.Table, data: pa.Table) -> pa.Table:
        """Return each query's top-k vectors within one block, pruning by the cell bounds."""
        queries = queries.sort_by("cell")
        data = data.sort_by("id")
        query_matrix = self.sphere.matrix(queries["vector"], self.working_type)
        data_matrix = self.sphere.matrix(data["vector"], self.working_type)
        cells = data["cell"].to_numpy()
        distances = data["distance"].to_numpy()
        results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, self.working_type))]
        for start in range(0, len(queries), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            lower_bounds = self.needed[queries["cell"][batch].to_numpy()].min(axis=0)
            if len(candidates := np.flatnonzero(distances >= lower_bounds[cells])):
                scores = query_matrix[batch] @ data_matrix[candidates].T
                rows, columns = top_k_per_row(scores, self.wanted)
                results.append(
                    (start + rows, candidates[columns], scores[rows, columns])
                )
        rows, columns, scores = map(np.concatenate, zip(*results))
        ids = {"query_id": queries["id"].take(rows), "vec_id": data["id"].take(columns)}
        return pa.table(ids | {"score": scores.astype(self.score_type)})


def _compute_cell_stats(df: DataFrame, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's vector count and radius (maximum distance to its pivot)."""
    counts = np.zeros(n_cells, np.int64)
    radii = np.zeros(n_cells)
    for cell, *stats in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = stats
    return counts, radii


def _table(**columns: np.ndarray | int) -> pa.Table:
    return pa.table(
        list(map(np.array, np.broadcast_arrays(*columns.values()))), list(columns)
    )
