"""Exact top-k inner product search, implemented as a Voronoi-partitioned kNN join.

The join follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce"
(2012). Queries and candidates are assigned to the cell of their nearest pivot. Per-cell statistics
bound the search radius of every query in a cell, and each candidate is replicated only to the
cell groups where it could appear in a top-k result.

Inner product search is reduced to nearest-neighbour search: an extra coordinate lifts candidates
onto the unit sphere and queries are normalized, so a higher product means a shorter distance.
Distances are only used to route candidates. The scores themselves are exact integers.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    expr,
    floor,
    forall,
    row_number,
    transform,
    xxhash64,
)

from pulsefold.llm.words import concat_ranges
from pulsefold.storage import materialize

# Safety margin on pruning bounds, far larger than any rounding error in unit-sphere distances.
_TOLERANCE = 1e-5
_MAX_SCORE = 2**63 - 1
_SCORE_BATCH_SIZE = 1 << 21
_TASK_KEY = ["group", "block", "slice"]


def quantize(
    df: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Return `(id, vector)` with each component x quantized to floor(scale * x).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = col(vector_column).cast("array<double>")
    return df.filter(forall(vector, lambda x: F.abs(x) < math.inf)).select(
        col(id_column).alias("id"),
        transform(vector, lambda x: floor(x * scale)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    max_pivots: int = 1024,
    block_queries: int = 2048,
    block_candidates: int = 16_384,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query, breaking ties by ascending id.

    Both inputs are `(id, vector)` with integer components; other columns are ignored. A query never
    matches a candidate with the same id. Rows with a null id, vector or component are dropped.
    Shorter vectors are zero-padded, and scores are clamped to the bigint range.
    Duplicate candidates are ranked separately; queries are deduplicated.

    Args:
        max_pivots: Maximum number of cells. Limits the statistics collected and routes broadcast.
        block_queries: Approximate number of queries per task, regardless of cell skew.
        block_candidates: Approximate number of candidates per task, regardless of cell skew.

    Returns:
        `query_id`, 1-based `rank`, the candidate's `id`, and `score`.
    """
    routed_queries, routed_candidates = route_to_tasks(
        queries, candidates, k, max_pivots, block_queries, block_candidates
    )

    def compute_top_k(task_queries: pa.Table, task_candidates: pa.Table) -> pa.Table:
        return _local_top_k(task_queries, task_candidates, k)

    top_k_per_task = (
        routed_queries.groupBy(*_TASK_KEY)
        .cogroup(routed_candidates.groupBy(*_TASK_KEY))
        .applyInArrow(compute_top_k, "query_id long, variant long, id long, score long")
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(desc("score"), "id")
    ranked_df = top_k_per_task.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= k).select("query_id", "rank", "id", "score")


def route_to_tasks(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    max_pivots: int,
    block_queries: int,
    block_candidates: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and candidates to every `(group, block, slice)` task that needs them."""
    spark = candidates.sparkSession
    queries = _filter_valid_vectors(queries).distinct()
    candidates = materialize(_filter_valid_vectors(candidates))
    space = _Space.around(candidates, max_pivots)
    queries = materialize(space.place(queries, are_queries=True))
    candidates = materialize(space.place(candidates, are_queries=False))

    query_stats = _Cells.of(queries, space)
    candidate_stats = _Cells.of(candidates, space)
    pivot_distances = _distances(space.pivots, space.pivots)
    search_radius = query_stats.radius + _kth_distance_bound(
        candidates, pivot_distances, k
    )
    # A candidate in cell j that is closer than this to its pivot can be pruned for query cell i.
    lower_bounds = (
        pivot_distances - (query_stats.radius + search_radius + _TOLERANCE)[:, None]
    )

    query_routes, candidate_routes = [], []
    for group, cells in enumerate(
        _group_cells(query_stats.size, pivot_distances, block_queries)
    ):
        group_bounds = lower_bounds[cells].min(axis=0)
        candidate_cells = np.flatnonzero(
            (group_bounds <= candidate_stats.radius) & (candidate_stats.size > 0)
        )
        n_blocks = math.ceil(query_stats.size[cells].sum() / block_queries)
        n_slices = max(
            1, math.ceil(candidate_stats.size[candidate_cells].sum() / block_candidates)
        )
        query_routes += [(int(cell), group, n_blocks, n_slices, 0.0) for cell in cells]
        candidate_routes += [
            (int(c), group, n_blocks, n_slices, float(group_bounds[c]))
            for c in candidate_cells
        ]

    def apply_routes(
        df: DataFrame, routes: list[tuple], salt_column: str, explode_column: str
    ) -> DataFrame:
        columns = np.array(routes, float).reshape(-1, 5).T
        names = ["cell", "group", "blocks", "slices", "least"]
        routes_df = spark.createDataFrame(
            pa.table([*columns[:4].astype(np.int64), columns[4]], names)
        )
        return (
            df.join(broadcast(routes_df), "cell")
            .filter("distance >= least")
            .withColumn(salt_column, expr(f"pmod(xxhash64(id), {salt_column}s)"))
            .withColumn(
                explode_column, expr(f"explode(sequence(0L, {explode_column}s - 1))")
            )
            .select(*_TASK_KEY, "id", "vector")
        )

    routed_queries = apply_routes(queries, query_routes, "block", "slice")
    routed_candidates = apply_routes(candidates, candidate_routes, "slice", "block")
    return routed_queries.withColumn("variant", xxhash64("vector")), routed_candidates


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("id").cast("long"), col("vector").cast("array<long>"))
    return typed_df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


@dataclass(frozen=True)
class _Space:
    """Parameters for lifting vectors onto the unit sphere, and the pivots that partition it."""

    dimensions: int
    max_norm: float
    pivots: np.ndarray

    @classmethod
    def around(cls, candidates: DataFrame, max_pivots: int) -> "_Space":
        count, dimensions, max_norm = candidates.selectExpr(
            "count(*)",
            "greatest(1, max(size(vector)))",
            "greatest(1D, sqrt(max(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))))",
        ).first()
        hash_ordered_df = candidates.orderBy(xxhash64("id", "vector"))
        rows = hash_ordered_df.limit(min(max_pivots, math.isqrt(count) + 1)).collect()
        vectors = pa.array([row.vector for row in rows] or [[]], pa.list_(pa.int64()))
        pivots = _lift_candidates(_to_matrix(vectors, dimensions), max_norm)
        return cls(dimensions, max_norm, np.unique(pivots, axis=0))

    def place(self, df: DataFrame, are_queries: bool) -> DataFrame:
        """Assign each row the `cell` of its nearest pivot and its `distance` to that pivot."""

        @arrow_udf("cell long, distance double")
        def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
            matrix = _to_matrix(vectors, self.dimensions)
            points = (
                _lift_queries(matrix)
                if are_queries
                else _lift_candidates(matrix, self.max_norm)
            )
            batches = np.array_split(
                points, len(points) * len(self.pivots) // _SCORE_BATCH_SIZE + 1
            )
            cells = np.concatenate(
                [(batch @ self.pivots.T).argmax(axis=1) for batch in batches]
            )
            distances = np.linalg.norm(points - self.pivots[cells], axis=1)
            return pa.StructArray.from_arrays([cells, distances], ["cell", "distance"])

        return df.withColumn("place", find_nearest_pivot("vector")).select(
            "id", "vector", "place.*"
        )


@dataclass(frozen=True)
class _Cells:
    """Per-cell statistics: row count and maximum distance to the pivot."""

    size: np.ndarray
    radius: np.ndarray

    @classmethod
    def of(cls, assigned_df: DataFrame, space: _Space) -> "_Cells":
        size = np.zeros(len(space.pivots), int)
        radius = np.zeros(len(space.pivots))
        for cell, *stats in (
            assigned_df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        ):
            size[cell], radius[cell] = stats
        return cls(size, radius)


def _kth_distance_bound(
    candidates: DataFrame, pivot_distances: np.ndarray, k: int
) -> np.ndarray:
    """Return a radius per pivot that covers k + 1 distinct ids, allowing for one self-match."""
    distance_rank = row_number().over(
        Window.partitionBy("cell").orderBy("distance", "id")
    )
    ranked_df = candidates.select(
        "id", "cell", "distance", distance_rank.alias("nearness")
    )
    nearest_by_id = {
        row.id: row for row in ranked_df.filter(col("nearness") <= k + 1).collect()
    }
    if len(nearest_by_id) <= k:
        return np.full(len(pivot_distances), np.inf)
    cells = np.array([row.cell for row in nearest_by_id.values()])
    distances = np.array([row.distance for row in nearest_by_id.values()])
    return np.array(
        [
            np.partition(pivot_row[cells] + distances, k)[k]
            for pivot_row in pivot_distances
        ]
    )


def _group_cells(
    sizes: np.ndarray, pivot_distances: np.ndarray, block_queries: int
) -> list[np.ndarray]:
    """Group neighbouring cells, up to `block_queries` queries, so they can share candidates."""
    groups, unassigned = [], np.flatnonzero(sizes)
    while len(unassigned):
        unassigned = unassigned[
            np.argsort(pivot_distances[unassigned[0], unassigned], kind="stable")
        ]
        n_cells = max(
            1,
            np.searchsorted(np.cumsum(sizes[unassigned]), block_queries, side="right"),
        )
        groups.append(unassigned[:n_cells])
        unassigned = unassigned[n_cells:]
    return groups


def _to_matrix(vectors: pa.Array, dimensions: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `dimensions` (default: maximum length)."""
    lengths = vectors.value_lengths().to_numpy()
    width = max(lengths.max(initial=1), dimensions or 1)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix.ravel()[
        concat_ranges(np.arange(len(vectors)) * width, lengths)
    ] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _lift_candidates(matrix: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = matrix / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


def _lift_queries(matrix: np.ndarray) -> np.ndarray:
    # The zero vector stays at the origin, equidistant from all candidates.
    scaled = matrix / np.maximum(1, np.linalg.norm(matrix, axis=1, keepdims=True))
    return np.column_stack([scaled, np.zeros(len(matrix))])


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * left @ right.T))


def _local_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("id")
    candidate_ids = candidates["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    candidate_matrix = _to_matrix(candidates["vector"].combine_chunks())
    query_matrix = _to_matrix(
        queries["vector"].combine_chunks(), candidate_matrix.shape[1]
    )
    # Integer arithmetic in doubles is exact up to 2**53; fall back to Python ints beyond that.
    max_product = math.prod(
        np.abs(matrix, dtype=float).max(initial=0)
        for matrix in (query_matrix, candidate_matrix)
    )
    exact_dtype = float if max_product * candidate_matrix.shape[1] < 2**53 else object
    query_matrix, candidate_matrix = query_matrix.astype(
        exact_dtype
    ), candidate_matrix.astype(exact_dtype)

    results = [np.zeros((3, 0), np.int64)]
    batch_size = _SCORE_BATCH_SIZE // (len(candidate_ids) + 1) + 1
    for offset in range(0, len(query_matrix) if len(candidate_ids) else 0, batch_size):
        products = query_matrix[offset : offset + batch_size] @ candidate_matrix.T
        scores = products.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        is_self_match = query_ids[offset : offset + batch_size, None] == candidate_ids
        scores[is_self_match] = -_MAX_SCORE - 1
        rows, columns = np.nonzero(
            _top_k_mask(scores, min(k, len(candidate_ids))) & ~is_self_match
        )
        results.append(np.stack([rows + offset, columns, scores[rows, columns]]))
    rows, columns, scores = np.concatenate(results, axis=1)
    return pa.table(
        [
            query_ids[rows],
            queries["variant"].to_numpy()[rows],
            candidate_ids[columns],
            scores,
        ],
        ["query_id", "variant", "id", "score"],
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest scores per row, breaking ties by lowest column index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    return above | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1)[:, None]
    )
