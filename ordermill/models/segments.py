"""Segment delivery postcodes by order frequency, basket size and product mix using k-means.

Poor initialisation leaves k-means in a poor local optimum, and each restart on the full data would
cost one scan per iteration. Restarts therefore run on a fixed-size grid of counts, and only the
best centroids are refined on the full set of postcodes.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill import domain
from ordermill.functions.orders import is_model_4000, total
from ordermill.sources.workspace import materialise

_FEATURES = ("frequency", "basket", "taste")
_GRID_CELLS_PER_AXIS = 32
_N_INIT = 12
_MOST_STEPS = 1000
_CONVERGENCE_TOLERANCE = 0.005
_DISTANCE_EPSILON = 1e-12


def segment_postcodes(
    orders: DataFrame, n_segments: int = 4, seed: int = 42
) -> DataFrame:
    """Return order count, mean quantity, Model 4000 share and ``segment`` per delivery postcode."""
    is_valid_quantity = F.col("order_quantity").between(*domain.QUANTITY_RANGE)
    profiles = materialise(
        orders.where(F.col("delivery_postcode").isNotNull() & is_valid_quantity)
        .groupBy("delivery_postcode")
        .agg(
            total(),
            F.avg("order_quantity").alias("mean_quantity"),
            F.avg(is_model_4000().cast("int")).alias("share_4000"),
        )
    )
    points = _standardize_features(
        profiles, [F.ln("total"), F.col("mean_quantity"), F.col("share_4000")]
    )
    cells = _summarise(points, F.col("cell"))
    if not len(cells):
        return profiles.withColumn("segment", F.lit(0))
    initial_centroids = _init_centroids(
        cells[:, 2:], cells[:, 1], n_segments, np.random.default_rng(seed)
    )
    centroids = _refine_centroids(points, initial_centroids)
    return points.select(
        *profiles.columns, _nearest_centroid(centroids).alias("segment")
    )


def _standardize_features(profiles: DataFrame, features: list[Column]) -> DataFrame:
    """Add each feature scaled to zero mean and unit variance, plus each row's grid ``cell``."""
    statistics = (
        F.array(
            _round_aggregate(F.avg(c)),
            _round_aggregate(F.stddev_pop(c)),
            F.min(c),
            F.max(c),
        )
        for c in features
    )
    scaled_cols = dict.fromkeys(_FEATURES, F.lit(0.0))
    cell = F.lit(0)
    for name, feature, feature_stats in zip(
        _FEATURES, features, profiles.agg(*statistics).first()
    ):
        mean, stddev, low, high = feature_stats
        if low != high:
            scaled_cols[name] = (feature - mean) / stddev
            bin_index = F.floor(
                (feature - low) / (high - low) * (_GRID_CELLS_PER_AXIS - 1)
            )
            cell = cell * _GRID_CELLS_PER_AXIS + bin_index
    return profiles.withColumns({**scaled_cols, "cell": cell})


def _summarise(points: DataFrame, group_key: Column, *extra_aggs: Column) -> np.ndarray:
    """Collect each group's key, row count, feature means and extra aggregates, sorted by key."""
    means = (_round_aggregate(F.avg(name)) for name in _FEATURES)
    summary = points.groupBy(group_key.alias("group")).agg(total(), *means, *extra_aggs)
    return np.array(sorted(summary.collect()), dtype=float)


def _round_aggregate(aggregate: Column) -> Column:
    """Round to single precision, as the last digits of a sum of doubles vary between runs."""
    return aggregate.cast("float").cast("double")


def _init_centroids(
    cells: np.ndarray, weights: np.ndarray, n_segments: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the lowest-inertia centroids from several k-means++ runs on the weighted cells."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        sampling_weights, seed_indices = weights, []
        for _ in range(n_segments):
            seed_indices.append(
                rng.choice(
                    len(cells),
                    p=(
                        sampling_weights / sampling_weights.sum()
                        if sampling_weights.any()
                        else None
                    ),
                )
            )
            sampling_weights = weights * squared_distances(cells[seed_indices]).min(
                axis=1
            )
        centroids = cells[seed_indices]
        for _ in range(_MOST_STEPS):
            labels = squared_distances(centroids).argmin(axis=1)
            previous = centroids.copy()
            for segment in np.unique(labels):
                centroids[segment] = np.average(
                    cells, axis=0, weights=weights * (labels == segment)
                )
            if np.array_equal(centroids, previous):
                break
        return centroids

    runs = [run_kmeans() for _ in range(_N_INIT)]
    best = min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
    return best[np.lexsort(best.T[::-1])]


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm until the fraction of reassigned postcodes is within tolerance."""
    previous = None
    for _ in range(_MOST_STEPS):
        is_reassigned = (
            F.lit(True)
            if previous is None
            else _nearest_centroid(centroids) != _nearest_centroid(previous)
        )
        segment_stats = _summarise(
            points, _nearest_centroid(centroids), F.count_if(is_reassigned)
        )
        nonempty_segments = segment_stats[:, 0].astype(int)
        if len(nonempty_segments) < len(centroids):
            distance, *farthest = points.agg(
                F.max(F.struct(_min_squared_distance(centroids), *_FEATURES))
            ).first()[0]
            if distance < _DISTANCE_EPSILON:
                return centroids
            centroids[np.setdiff1d(range(len(centroids)), nonempty_segments)[0]] = (
                farthest
            )
            previous = None
        elif (
            segment_stats[:, -1].sum()
            <= _CONVERGENCE_TOLERANCE * segment_stats[:, 1].sum()
        ):
            return previous
        else:
            previous = centroids
            centroids = segment_stats[:, 2:-1]
    raise RuntimeError(f"the segments did not settle in {_MOST_STEPS} steps")


def _squared_distances(centroids: np.ndarray) -> Column:
    def square(diff: Column) -> Column:
        return diff * diff

    return F.array(
        *(
            sum(
                square(F.col(name) - coordinate)
                for name, coordinate in zip(_FEATURES, centroid)
            )
            for centroid in centroids.tolist()
        )
    )


def _min_squared_distance(centroids: np.ndarray) -> Column:
    return F.array_min(_squared_distances(centroids))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
