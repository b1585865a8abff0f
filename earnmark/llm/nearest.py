"""Exact top-k inner product search as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Vectors are projected onto a unit sphere, where maximum inner product is minimum distance. Queries
and data are partitioned into Voronoi cells around pivots. Compact per-cell statistics bound the
search radius of each query cell, so a data row is replicated only to the groups of query cells for
which it is a candidate. Each group is processed in tiles of bounded size, which spreads a skewed
cell over many tasks. Distances are used only for routing; scores are exact integers.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    expr,
    row_number,
    struct,
    xxhash64,
)

from earnmark.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from earnmark.llm.frames import stored, stored_with_metrics

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_SCORES_PER_BATCH = 1 << 21
_SAMPLE_PER_PIVOT = 16

# Well above the floating-point error of a bound that sums a few distances on the unit sphere.
_DISTANCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class JoinSettings:
    """Tuning parameters for the join plan. None of them affects the result.

    Small query cells are merged into groups of about ``group_queries`` queries. A tile holds at
    most roughly ``tile_rows`` queries and the same number of data rows.
    """

    max_pivots: int = 512
    group_queries: int = 256
    tile_rows: int = 8192


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to a ``vector`` of floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    valid_embeddings = embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}")
    return valid_embeddings.selectExpr("bigint(vec_id) AS vec_id", vector_expr)


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the top ``k`` data rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize_embeddings``. A query never matches a
    row with its own id, and ties go to the smaller id. Shorter vectors are zero-padded, and scores
    are clamped to the int64 range. Duplicate data rows are ranked separately; queries that share
    an id share one result list.
    """
    replicated_queries, replicated_data = assign_tiles(queries, data, k, settings)
    tile_keys = ("group", "slice", "block")
    candidates = (
        replicated_queries.groupBy(*tile_keys)
        .cogroup(replicated_data.groupBy(*tile_keys))
        .applyInArrow(
            lambda tile_queries, tile_data: _search_tile(tile_queries, tile_data, k),
            _RESULT_SCHEMA,
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def assign_tiles(
    queries: DataFrame, data: DataFrame, k: int, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Replicate each input row to the tiles (``group``, ``slice``, ``block``) that need it."""
    norm_expr = "sqrt(aggregate(vector, 0D, (sum, x) -> sum + pow(x, 2)))"
    metric_exprs = {
        "rows": "count(*)",
        "width": "max(size(vector))",
        "norm": f"max({norm_expr})",
    }
    queries, query_metrics = stored_with_metrics(
        queries.select("vec_id", "vector").distinct(), **metric_exprs
    )
    data_metrics = data.agg(
        *(expr(sql).alias(name) for name, sql in metric_exprs.items())
    ).first()
    if not query_metrics["rows"] or not data_metrics["rows"]:
        placeholder_exprs = [
            "vec_id",
            "vector",
            "0 AS group",
            "0 AS slice",
            "0 AS block",
        ]
        return queries.selectExpr(*placeholder_exprs).limit(0), data.selectExpr(
            *placeholder_exprs
        ).limit(0)
    projection = _SphereProjection(
        max(query_metrics["width"], data_metrics["width"]), data_metrics["norm"] or 1.0
    )
    pivots = _choose_pivots(
        queries, projection, min(math.isqrt(query_metrics["rows"]), settings.max_pivots)
    )
    schema = "vec_id bigint, vector array<bigint>, cell int, distance double"
    queries = stored(
        queries.mapInArrow(partial(_assign_cells, projection.queries, pivots), schema)
    )
    data = data.select("vec_id", "vector")
    data = stored(
        data.mapInArrow(partial(_assign_cells, projection.data, pivots), schema)
    )
    plan = _plan_routing(
        pivots,
        _collect_cell_stats(queries),
        _collect_cell_stats(data),
        _collect_pivot_neighbors(data, k),
        k,
        settings,
    )
    # The plan has at most one row per pair of pivots, so it is small enough to broadcast.
    groups, routes = (
        broadcast(data.sparkSession.createDataFrame(table)) for table in plan
    )

    def replicate_to_tiles(
        df: DataFrame, hashed_key: str, replicated_key: str
    ) -> DataFrame:
        return df.selectExpr(
            "vec_id",
            "vector",
            "int(group) AS group",
            f"int(pmod(xxhash64(vec_id), {hashed_key}s)) AS {hashed_key}",
            f"explode(sequence(0, int({replicated_key}s) - 1)) AS {replicated_key}",
        )

    routed_data = data.join(routes, "cell").filter("distance >= least_distance")
    return replicate_to_tiles(
        queries.join(groups, "cell"), "slice", "block"
    ), replicate_to_tiles(routed_data, "block", "slice")


@dataclass(frozen=True)
class _SphereProjection:
    """Projection of data and query vectors onto the unit sphere.

    Data vectors are divided by the maximum ``norm`` and padded to unit length in an extra dimension.
    """

    width: int
    norm: float

    def data(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width) / self.norm
        return np.column_stack([points, np.sqrt(np.maximum(1 - (points**2).sum(1), 0))])

    def queries(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width + 1).astype(float)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def _choose_pivots(
    queries: DataFrame, projection: _SphereProjection, num_pivots: int
) -> np.ndarray:
    """Run farthest-first traversal on a bounded query sample and return the cell centroids."""
    sample = queries.orderBy(xxhash64("vec_id", "vector")).limit(
        num_pivots * _SAMPLE_PER_PIVOT
    )
    points = projection.queries(sample.toArrow()["vector"].combine_chunks())
    pivot_indices = []
    min_distances = np.full(len(points), np.inf)
    for _ in range(num_pivots):
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _pairwise_distances(points, points[pivot_indices[-1:]])[:, 0]
        )
    cells = _pairwise_distances(points, points[pivot_indices]).argmin(1)
    return np.stack([points[cells == cell].mean(0) for cell in np.unique(cells)])


def _assign_cells(
    lift: Callable[[pa.Array], np.ndarray],
    pivots: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = _pairwise_distances(lift(batch["vector"]), pivots)
        batch = batch.append_column("cell", pa.array(distances.argmin(1), pa.int32()))
        yield batch.append_column("distance", pa.array(distances.min(1)))


def _collect_cell_stats(df: DataFrame) -> list[np.ndarray]:
    """Collect the id, row count and radius of each non-empty cell."""
    cell_stats = (
        df.groupBy("cell").agg(count("*"), F.max("distance")).toArrow().sort_by("cell")
    )
    return [column.to_numpy() for column in cell_stats.columns]


def _collect_pivot_neighbors(data: DataFrame, k: int) -> list[np.ndarray]:
    """Collect the cell and distance of the k + 1 ids nearest to the pivot in each cell.

    The extra neighbor is needed because one of them may be the query's own id.
    """
    deduplicated = data.groupBy("vec_id").agg(
        F.min(struct("cell", "distance")).alias("at")
    )
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    neighbors = (
        deduplicated.select("at.*")
        .withColumn("rank", rank)
        .filter(f"rank <= {k + 1}")
        .drop("rank")
    )
    return [column.to_numpy() for column in neighbors.toArrow().columns]


def _plan_routing(
    pivots: np.ndarray,
    query_stats: list,
    data_stats: list,
    pivot_neighbors: list,
    k: int,
    settings: JoinSettings,
) -> tuple[pa.Table, pa.Table]:
    """Build the tables that route query cells and data cells to groups.

    A data row is sent to a group only if it is at least ``least_distance`` from its own pivot.
    """
    query_cells, query_counts, query_radii = query_stats
    data_cells, data_counts, data_radii = data_stats
    neighbor_cells, neighbor_distances = pivot_neighbors
    pivot_distances = _pairwise_distances(pivots[query_cells], pivots)
    # Every query in a cell has k + 1 rows within the search radius, so farther rows can be pruned.
    search_radii = np.full(len(query_cells), np.inf)
    if len(neighbor_cells) > k:
        search_radii = (
            query_radii
            + np.partition(
                pivot_distances[:, neighbor_cells] + neighbor_distances, k, axis=1
            )[:, k]
        )
    cell_bounds = (
        pivot_distances[:, data_cells]
        - (query_radii + search_radii + _DISTANCE_TOLERANCE)[:, None]
    )
    group_ids = _group_cells(
        pivot_distances[:, query_cells], query_counts, settings.group_queries
    )
    group_bounds = np.stack(
        [cell_bounds[group_ids == group].min(0) for group in range(group_ids.max() + 1)]
    )
    num_slices = np.ceil(
        np.bincount(group_ids, query_counts) / settings.tile_rows
    ).astype(int)
    num_blocks = np.ceil(
        (group_bounds <= data_radii) @ data_counts / settings.tile_rows
    ).astype(int)

    def build_table(
        cells: np.ndarray, groups: np.ndarray, **extra_columns: np.ndarray
    ) -> pa.Table:
        tile_columns = {
            "group": groups,
            "slices": num_slices[groups],
            "blocks": num_blocks[groups],
        }
        return pa.table({"cell": cells, **tile_columns, **extra_columns})

    groups, cells = np.nonzero(group_bounds <= data_radii)
    routes = build_table(
        data_cells[cells], groups, least_distance=group_bounds[groups, cells]
    )
    return build_table(query_cells, group_ids), routes


def _group_cells(
    distances: np.ndarray, counts: np.ndarray, target_size: int
) -> np.ndarray:
    """Greedily group cells and return each cell's group id.

    The largest unassigned cell is merged with its nearest unassigned neighbors until the group has
    at least ``target_size`` queries or no cells remain.
    """
    group_ids = np.full(len(counts), -1)
    while len(unassigned := np.flatnonzero(group_ids < 0)):
        nearest_cells = unassigned[
            np.argsort(
                distances[unassigned[counts[unassigned].argmax()], unassigned],
                kind="stable",
            )
        ]
        num_cells = np.searchsorted(np.cumsum(counts[nearest_cells]), target_size) + 1
        group_ids[nearest_cells[:num_cells]] = group_ids.max() + 1
    return group_ids


def _search_tile(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    data = data.sort_by("vec_id")
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(data):
        query_ids = queries["vec_id"].to_numpy()
        data_ids = data["vec_id"].to_numpy()
        data_matrix = _to_matrix(data["vector"].combine_chunks())
        query_matrix = _to_matrix(
            queries["vector"].combine_chunks(), data_matrix.shape[1]
        )[:, : data_matrix.shape[1]]
        batch_size = max(_SCORES_PER_BATCH // len(data_ids), 1)
        for row_slice in (
            slice(start, start + batch_size)
            for start in range(0, len(query_ids), batch_size)
        ):
            results.append(
                _select_top_k(
                    _exact_inner_products(query_matrix[row_slice], data_matrix),
                    query_ids[row_slice],
                    data_ids,
                    k,
                )
            )
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))


def _select_top_k(
    scores: np.ndarray, query_ids: np.ndarray, data_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the query ids, data ids and scores of each query's top k matches.

    ``data_ids`` must be sorted in ascending order so that ties go to the smaller id.
    """
    is_not_self = query_ids[:, None] != data_ids
    scores[~is_not_self] = np.iinfo(np.int64).min
    kth_index = max(len(data_ids) - k, 0)
    threshold = np.partition(scores, kth_index, axis=1)[:, kth_index, None]
    is_above = scores > threshold
    is_tied = (scores == threshold) & is_not_self
    is_tied &= np.cumsum(is_tied, axis=1, dtype=np.int32) <= k - is_above.sum(
        1, keepdims=True
    )
    query_indices, data_indices = np.nonzero(is_above | is_tied)
    return np.stack(
        [
            query_ids[query_indices],
            data_ids[data_indices],
            scores[query_indices, data_indices],
        ]
    )


def _exact_inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clamped to the int64 range.

    Doubles are fastest but only exact up to 2 ** 53, so larger values fall back to Python integers.
    """
    left = queries.astype(float)
    right = data.astype(float)
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * data.shape[1]
        < 2**52
    ):
        return (left @ right.T).astype(np.int64)
    limits = np.iinfo(np.int64)
    products = queries.astype(object) @ data.astype(object).T
    return np.clip(products, int(limits.min), int(limits.max)).astype(np.int64)


def _to_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[
        offsets_to_segment_ids(lengths_to_offsets(lengths)), concat_ranges(0, lengths)
    ] = vectors.flatten().to_numpy()
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(1)[:, None] - 2 * left @ right.T + (right**2).sum(1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))
