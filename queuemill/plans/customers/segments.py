"""Cluster customers into four segments by bet frequency, stake size and time of day.

Uses k-means initialized from the quartiles of the mean stake. Lloyd's iterations never increase
the sum of squared distances, so the segments always fit at least as well as those quartiles, and
the result is deterministic. MLlib's ``KMeans`` does not accept initial centroids, so it offers
neither guarantee.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
    transform,
    when,
    zip_with,
)

from queuemill.functions.envelope import fingerprint
from queuemill.functions.times import utc_hour
from queuemill.operators.running import row_numbers
from queuemill.plans.events import is_stake
from queuemill.sources.folders import Folder, materialize, work_folder
from queuemill.sources.formats import single_row_df
from queuemill.sources.outputs import store_versioned
from queuemill.sources.tables import read_table

NUM_SEGMENTS = 4

Point = list[float]

_MORNING_HOUR = 6
# K-means has converged once an iteration reassigns at most this fraction of customers.
_CONVERGENCE_THRESHOLD = 0.005


class UnsettledSegments(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


def build_betting_features(events: DataFrame) -> DataFrame:
    """Compute each customer's bet count, mean stake and fraction of bets received at night."""
    stake = col("Transaction.BaseAmount")
    bets = (
        events.filter(is_stake() & (stake > 0))
        .groupBy(fingerprint(), "customerid", stake.alias("stake"))
        .agg(F.min("received_at").alias("received_at"))
    )
    bet_count = count("*")
    return bets.groupBy("customerid").agg(
        bet_count.alias("bets"),
        (F.sum("stake") / bet_count).alias("mean_stake"),
        (count_if(utc_hour("received_at") < _MORNING_HOUR) / bet_count).alias(
            "night_share"
        ),
    )


def fit_segments(features: DataFrame, folder: Folder, max_steps: int = 1000) -> Row:
    """Fit, save and return a single-row model with ``means``, ``scales`` and ``centres``.

    Nothing is saved if k-means does not converge within ``max_steps`` iterations.
    """
    scale_exprs = [
        when(F.min(x) < F.max(x), 1 / stddev_pop(x)).otherwise(0.0)
        for x in _feature_columns()
    ]
    scaling = features.agg(
        count("*").alias("customers"),
        array(*[coalesce(avg(x), lit(0.0)) for x in _feature_columns()]).alias("means"),
        array(*scale_exprs).alias("scales"),
    ).first()

    ranked = row_numbers(features, [], ["mean_stake", "customerid"], "rank")
    points = materialize(
        ranked.select(
            _scaled_features(scaling).alias("point"),
            _quartile(scaling.customers).alias("start"),
        )
    )
    model = single_row_df(features.sparkSession).select(
        lit(scaling.means).alias("means"),
        lit(scaling.scales).alias("scales"),
        lit(_fit_kmeans(points, max_steps))
        .cast("array<array<double>>")
        .alias("centres"),
    )
    return store_versioned(model, folder).first()


def with_segment(features: DataFrame, model: Row) -> DataFrame:
    """Assign each customer to the ``segment`` with the nearest centroid."""
    scaled = features.withColumn("point", _scaled_features(model))
    return scaled.withColumn(
        "segment", _nearest_centroid(model.centres)["segment"]
    ).drop("point")


def segment_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster customers into four segments by bet frequency, stake size and time of day."""
    features = materialize(
        build_betting_features(read_table(spark, data_dir, "bet_events"))
    )
    return with_segment(
        features, fit_segments(features, work_folder(spark, work_dir) / "model")
    )


def _feature_columns() -> list[Column]:
    return [log("bets"), log("mean_stake"), col("night_share")]


def _scaled_features(scaling: Row) -> Column:
    terms = zip(_feature_columns(), scaling.means, scaling.scales, strict=True)
    return array(*[(feature - mean) * scale for feature, mean, scale in terms])


def _quartile(num_customers: int) -> Column:
    """Return the zero-based quartile of ``rank``. Any remainder goes to the first quartiles."""
    base_size, remainder = divmod(num_customers, NUM_SEGMENTS)
    upper_bounds = [n * base_size + min(n, remainder) for n in range(1, NUM_SEGMENTS)]
    return sum((col("rank") > bound).cast("int") for bound in upper_bounds)


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a (squared ``distance``, ``segment``) struct for the centroid nearest to ``point``."""

    def build_candidate(centroid: Column, segment: Column) -> Column:
        squared_diffs = zip_with("point", centroid, lambda x, y: (x - y) * (x - y))
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(distance.alias("distance"), segment.alias("segment"))

    return array_min(
        transform(lit(centroids).cast("array<array<double>>"), build_candidate)
    )


def _fit_kmeans(points: DataFrame, max_steps: int) -> list[Point]:
    """Run Lloyd's algorithm until the segment assignments converge, and return the centroids.

    Each iteration runs one aggregation and collects one row per segment.
    """
    centroid_expr = array(
        *[avg(col("point")[axis]) for axis in range(len(_feature_columns()))]
    )
    prev_segment, segment = lit(-1), col("start")
    centroids: list[Point] = []
    for _ in range(max_steps):
        assigned = points.select(
            "point", prev_segment.alias("before"), segment.alias("segment")
        )
        clusters = sorted(
            assigned.groupBy("segment")
            .agg(
                centroid_expr.alias("centre"),
                count("*").alias("size"),
                count_if(col("segment") != col("before")).alias("moved"),
            )
            .collect()
        )
        num_reassigned = sum(c.moved for c in clusters)
        num_customers = sum(c.size for c in clusters)
        means = [cluster.centre for cluster in clusters]
        new_centroids = _reseed_empty_clusters(points, means)
        if num_reassigned <= _CONVERGENCE_THRESHOLD * num_customers and len(
            new_centroids
        ) == len(means):
            return centroids
        centroids = new_centroids
        prev_segment = segment
        segment = _nearest_centroid(centroids)["segment"]
    raise UnsettledSegments(f"customers still change segments after {max_steps} steps")


def _reseed_empty_clusters(points: DataFrame, centroids: list[Point]) -> list[Point]:
    """Reseed one empty cluster with the point farthest from its nearest centroid."""
    if not 0 < len(centroids) < NUM_SEGMENTS:
        return centroids
    farthest = points.agg(
        F.max(struct(_nearest_centroid(centroids)["distance"], "point"))
    ).first()[0]
    return (
        centroids
        if math.isclose(farthest[0], 0, abs_tol=1e-18)
        else [*centroids, farthest.point]
    )
