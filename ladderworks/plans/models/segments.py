"""Segment the current players by points, games played and win rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from ladderworks.catalog import query
from ladderworks.functions.players import win_rate
from ladderworks.operators.joins import filter_latest_snapshot_date
from ladderworks.operators.listings import MEMBER_KEY, listings
from ladderworks.sources.tables import read_table
from ladderworks.sources.workspace import cached, materialize

_FEATURES = ("league_points", "games", "win_rate")

# K-means can converge to a poor local optimum. Try up to this many initializations while a cluster is empty
# or the clusters leave more than this fraction of the variance unexplained.
_MAX_INITIALIZATIONS = 8
_MAX_UNEXPLAINED_VARIANCE = 0.5


def segment_players(entries: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign a `segment` to each player on the latest snapshot date who has played at least one game.

    Segments come from k-means on the three standardized features and are numbered by ascending mean points.
    """
    wins, losses = col("wins"), col("losses")
    with_games = filter_latest_snapshot_date(entries).filter(
        (wins >= 0) & (losses >= 0) & (wins + losses > 0)
    )
    player_features = listings(with_games).select(
        *MEMBER_KEY,
        "league_points",
        (wins + losses).alias("games"),
        win_rate().alias("win_rate"),
    )
    players = materialize(player_features, "segment-features")
    feature_stats = players.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in _FEATURES)
    ).first()
    scaled = {
        f"scaled_{name}": _standardize(name, *feature_stats[name]) for name in _FEATURES
    }

    # Aggregate players with identical features into one weighted sample.
    samples = players.groupBy(*_FEATURES).count().withColumns(scaled)
    with cached(
        VectorAssembler(inputCols=list(scaled), outputCol="features").transform(samples)
    ) as vectors:
        total_variance = sum(bool(stddev) for _, stddev in feature_stats)
        centroids = _fit_centroids(vectors, num_segments, total_variance)
        cluster_id = _nearest_centroid(list(scaled.values()), centroids)
        mean_points = F.sum(col("league_points") * col("count").cast("double")) / F.sum(
            "count"
        )
        cluster_means = (
            vectors.groupBy(cluster_id.alias("centre"))
            .agg(mean_points.alias("points"))
            .collect()
        )
    sorted_ids = [
        row.centre
        for row in sorted(cluster_means, key=lambda row: (row.points, row.centre))
    ]
    return players.withColumn(
        "segment", (array_position(lit(sorted_ids or [0]), cluster_id) - 1).cast("int")
    )


def _standardize(column: str, mean: float | None, stddev: float | None) -> Column:
    return (col(column) - mean) / stddev if stddev else lit(0.0)


def _fit_centroids(
    vectors: DataFrame, k: int, total_variance: float
) -> list[list[float]]:
    num_samples, num_players = vectors.agg(count("*"), F.sum("count")).first()
    if num_samples <= k:
        return [row.features.toArray().tolist() for row in vectors.take(k)] or [
            [0.0] * len(_FEATURES)
        ]
    runs = []
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(
            k=k, weightCol="count", seed=seed, initSteps=2 + seed, maxIter=100, tol=2e-3
        ).fit(vectors)
        num_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        runs.append(
            (
                num_empty,
                model.summary.trainingCost,
                [centroid.tolist() for centroid in model.clusterCenters()],
            )
        )
        if (
            not num_empty
            and model.summary.trainingCost
            <= _MAX_UNEXPLAINED_VARIANCE * total_variance * num_players
        ):
            break
    return min(runs)[-1]


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    """Return the 1-based index of the centroid nearest to each row."""
    distances = array(
        *(
            sum((x - c) * (x - c) for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return array_position(distances, array_min(distances))


@query
def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current players into five segments by points, games played and win rate."""
    return segment_players(read_table(spark, data_dir, "ladder_entries"))
