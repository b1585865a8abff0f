"""Test the Voronoi k-nearest-neighbor join against a brute-force reference."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from earnmark.llm import queries
from earnmark.llm.nearest import (
    JoinSettings,
    quantize_embeddings,
    assign_tiles,
    top_inner_products,
)
from tests.support import to_multiset, get_sample_data_dir

SMALL_TILES = JoinSettings(group_queries=5, tile_rows=40)


def make_vectors_df(spark, rows):
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    embeddings = pa.array([values for _, values in rows], pa.list_(pa.float64()))
    df = spark.createDataFrame(pa.table({"vec_id": ids, "embedding": embeddings}))
    return quantize_embeddings(
        df.selectExpr("*", "1 AS vector", "1 AS cell", "1 AS score")
    )


def brute_force_knn(rows, is_query, k):
    valid_vectors = [
        (vec_id, [math.floor(256 * x) for x in values])
        for vec_id, values in rows
        if None not in (vec_id, values)
        and all(x is not None and math.isfinite(x) for x in values)
    ]
    for query_id, query in (row for row in valid_vectors if is_query(row[0])):
        products = [
            (sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in valid_vectors
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id)
            for score, vec_id in products
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    points = np.eye(8)[rng.integers(0, 8, count)] + rng.normal(0, 0.005, (count, 8))
    return list(enumerate(points.tolist()))


def make_edge_case_vectors():
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(150, 4)) * rng.lognormal(size=(150, 1))
    edge_cases = [
        [0.0] * 4,
        None,
        [],
        [1.0],
        [None, 1.0],
        [math.nan],
        [0.1] * 6,
        [-math.inf, 2.0],
    ]
    rows = list(
        enumerate(
            [*edge_cases, *random_vectors.tolist(), *[[3.0, -1.0, 2.0, 2.0]] * 90]
        )
    )
    return [*rows, (None, [9.0] * 4), (1000, [8.0] * 4), (1000, [8.0] * 4)]


@pytest.mark.parametrize(
    "rows",
    [
        make_clustered_vectors(400),
        make_edge_case_vectors(),
        [(0, [3e6 + 0.5, 1.0]), (1, [3e6, 0.01]), (2, [3e6, 0.02]), (3, [1e15, 0.0])],
        [(0, [1.0])],
        [(1, [1.0])],
        [],
    ],
    ids=["clusters", "odd", "huge", "only a query", "no query", "empty"],
)
def test_results_equal_brute_force(spark, rows):
    vectors = make_vectors_df(spark, rows)
    actual = top_inner_products(
        vectors.filter("vec_id % 3 = 0"), vectors, 4, SMALL_TILES
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_knn(rows, lambda vec_id: vec_id % 3 == 0, 4)
    )


def test_clustered_data_is_replicated_only_to_nearby_groups(spark):
    vectors = make_vectors_df(spark, make_clustered_vectors(800))
    per_cell_settings = JoinSettings(group_queries=1)
    query_tiles, data_tiles = assign_tiles(
        vectors.filter("vec_id % 10 = 0"), vectors, 4, per_cell_settings
    )
    assert query_tiles.select("group").distinct().count() == 8
    assert data_tiles.count() == 800


def test_sample_nearest_neighbors_match_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.1")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        expected = connection.execute(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert to_multiset(queries.nearest_embeddings(spark, data_dir)) == to_multiset(
        expected
    )
