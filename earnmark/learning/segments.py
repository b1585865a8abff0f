"""Cluster marketing sources with k-means on their log-transformed totals.

MLlib's k-means samples initial centroids per partition, so its clusters depend on the input's
partitioning. Here k-means++ samples deterministically from all sources by hashing their names.
Lloyd's algorithm then runs until few sources are reassigned. Only centroids are collected.
"""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from earnmark.operators.frames import aggregate, sums_or_zero, with_columns
from earnmark.session import checkpoint

TOTALS = ("visits", "signups", "raw_earnings")
SEED_ATTEMPTS = 8

# Stop iterating when at most this fraction of sources is reassigned to another centroid.
CONVERGENCE_TOLERANCE = 0.005

_FEATURE_COLUMNS = [f"log_{total}" for total in TOTALS]


def segment_sources(network_df: DataFrame, segments: int = 5) -> DataFrame:
    """Return each source's totals and ``segment``, numbered from 0 for the smallest sources."""
    totals_df = aggregate(
        network_df.filter("marketing_source IS NOT NULL"),
        ["marketing_source"],
        **sums_or_zero(*TOTALS),
    )
    feature_exprs = {
        feature: f"log1p(greatest({total}, 0))"
        for feature, total in zip(_FEATURE_COLUMNS, TOTALS)
    }
    features_df = checkpoint(with_columns(totals_df, **feature_exprs))
    centres = _run_kmeans(features_df, _starting_centres(features_df, segments))
    return features_df.selectExpr(
        *totals_df.columns, f"{_nearest_centroid_sql(centres)} AS segment"
    )


def _run_kmeans(features_df: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm until the cluster assignments converge, and return the centroids.

    Every iteration that reassigns a source lowers the squared distances, so the loop terminates.
    """
    prev_centres = None
    while len(centres):
        is_reassigned = (
            "true"
            if prev_centres is None
            else f"segment != {_nearest_centroid_sql(prev_centres)}"
        )
        # Decimal sums are exact, so the means don't depend on row order.
        cluster_stats = aggregate(
            with_columns(features_df, segment=_nearest_centroid_sql(centres)),
            ["segment"],
            sources="count(*)",
            moved=f"count_if({is_reassigned})",
            **{
                feature: f"double(sum(cast({feature} AS decimal(22, 20)))) / count(*)"
                for feature in _FEATURE_COLUMNS
            },
        ).collect()
        if sum(row.moved for row in cluster_stats) <= CONVERGENCE_TOLERANCE * sum(
            row.sources for row in cluster_stats
        ):
            return prev_centres
        means = np.array(
            [
                [row[feature] for feature in _FEATURE_COLUMNS]
                for row in sorted(cluster_stats)
            ]
        )
        if len(means) == len(centres):
            prev_centres, centres = centres, means
        else:
            prev_centres = None
            centres = _reseed_empty_clusters(features_df, means, len(centres))
    return centres


def _reseed_empty_clusters(
    features_df: DataFrame, centres: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    while len(centres) < n_clusters:
        distance = expr(f"array_min({_squared_distances_sql(centres)})")
        farthest = (
            features_df.orderBy(distance.desc(), *_FEATURE_COLUMNS)
            .select(*_FEATURE_COLUMNS)
            .first()
        )
        centres = np.vstack([centres, farthest])
    return centres


def _starting_centres(features_df: DataFrame, segments: int) -> np.ndarray:
    """Return the best of several parallel k-means++ initializations, smallest centroid first."""
    candidates = np.zeros((SEED_ATTEMPTS, 0, len(_FEATURE_COLUMNS)))
    while candidates.shape[1] < segments:
        samples = features_df.selectExpr(
            *itertools.starmap(_weighted_sample_sql, enumerate(candidates))
        ).first()
        if samples[0] is None:
            break
        candidates = np.concatenate(
            [candidates, np.array(samples)[:, None, 1:]], axis=1
        )
    cost_exprs = (
        f"sum(cast(array_min({_squared_distances_sql(centres)}) AS decimal(20, 12)))"
        for centres in candidates
    )
    best = candidates[
        np.argmin([cost or 0 for cost in features_df.selectExpr(*cost_exprs).first()])
    ]
    return best[best.sum(axis=1).argsort()]


def _weighted_sample_sql(attempt: int, centres: np.ndarray) -> str:
    """Build an aggregate that samples a point, weighted by squared distance to its nearest centroid.

    Each source gets an exponentially distributed key with its weight as the rate, and the source
    with the smallest key is selected.
    """
    weight = f"nvl(array_min({_squared_distances_sql(centres)}), 1)"
    hash_bits = (
        f"shiftrightunsigned(xxhash64(marketing_source, {attempt}, {len(centres)}), 12)"
    )
    sample_key = f"-ln(({hash_bits} + 0.5D) / {1 << 52}) / {weight}"
    return f"min(if({weight} > 0, struct({sample_key}, {', '.join(_FEATURE_COLUMNS)}), NULL)) AS start_{attempt}"


def _squared_distances_sql(centres: Sequence[Sequence[float]]) -> str:
    distance_exprs = (
        " + ".join(
            f"pow({feature} - {float(value)!r}D, 2)"
            for feature, value in zip(_FEATURE_COLUMNS, centre)
        )
        for centre in centres
    )
    return f"cast(array({', '.join(distance_exprs)}) AS array<double>)"


def _nearest_centroid_sql(centres: Sequence[Sequence[float]]) -> str:
    return f"int(array_position({_squared_distances_sql(centres)}, array_min({_squared_distances_sql(centres)})) - 1)"
