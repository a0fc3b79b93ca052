"""Segment clients with k-means on recency, frequency and monetary (RFM) features."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from noonhouse.plans.reports.clients import compute_client_rfm
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import ORDER_HEADERS
from noonhouse.sources.scratch import checkpointed
from noonhouse.sources.warehouse import Table, Warehouse

FEATURES = ("log_orders", "log_paid", "log_idle")
CLUSTERS = 5
# k-means runs once per seed, and the fit with the lowest cost is kept.
SEEDS = (1, 2, 3)
# Stop once an iteration reduces the sum of squared distances by less than this fraction.
TOLERANCE = 0.002
MAX_ITERATIONS = 100

CLUSTER_MODELS = Table(
    "client_cluster_models",
    {
        "release": "bigint",
        "feature": "string",
        "mean": "double",
        "deviation": "double",
        "centres": "array<double>",
    },
    file_format="json",
)


class FeatureAxis(NamedTuple):
    """A feature's scaling parameters and the scaled coordinate of each cluster centre."""

    feature: str
    mean: float
    deviation: float
    centres: tuple[float, ...] = ()

    @property
    def scaled(self) -> str:
        """SQL that standardises the feature to mean 0 and variance 1, or to 0 if it is constant."""
        if not self.deviation:
            return "0D"
        return f"({self.feature} - {self.mean!r}D) / {self.deviation!r}D"


def build_client_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return log-scaled order count, amount paid and recency in days per client with orders."""
    last_order_ts = (
        ORDER_HEADERS.read(spark, source_dir).selectExpr("max(ordered_at)").scalar()
    )
    return (
        compute_client_rfm(spark, source_dir)
        .withColumn("last_day", last_order_ts)
        .selectExpr(
            "client_id",
            "ln(1 + order_count) AS log_orders",
            "ln(1 + greatest(paid_amount, 0)) AS log_paid",
            "ln(1 + datediff(last_day, last_order)) AS log_idle",
        )
    )


def fit_clusters(clients: DataFrame) -> list[FeatureAxis]:
    """Fit the feature scaling and cluster centres, numbering clusters by ascending coordinates.

    Iterations run over the exact distinct points, weighted by client count. Sums use decimals and
    sampling uses a hash of the point, so the model does not depend on how clients are partitioned.
    """
    feature_stats = clients.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in FEATURES)
    )
    axes = [
        FeatureAxis(name, *map(_round_significant, stats))
        for name, stats in zip(FEATURES, feature_stats.first())
    ]
    points = checkpointed(clients.groupBy(*FEATURES).count())
    if points.isEmpty():
        return [axis._replace(centres=(0.0,)) for axis in axes]
    fits = run_concurrently(
        clients.sparkSession,
        *(partial(_fit_kmeans, points, axes, seed) for seed in SEEDS),
    )
    return _with_centres(axes, sorted(min(fits)[1]))


def _with_centres(
    axes: list[FeatureAxis], centres: list[tuple[float, ...]]
) -> list[FeatureAxis]:
    return [axis._replace(centres=coords) for axis, coords in zip(axes, zip(*centres))]


def _fit_kmeans(
    points: DataFrame, axes: list[FeatureAxis], seed: int
) -> tuple[float, list[tuple[float, ...]]]:
    """Run Lloyd's algorithm from the global mean; return the sum of squared distances and centres.

    While there are too few centres, including after a cluster becomes empty, each iteration adds
    one by sampling a point in proportion to its weight times its squared distance, as in k-means++.
    """
    uniform_sql = (
        f"(pmod(xxhash64({', '.join(FEATURES)}, {seed}), {10**9}) + 0.5D) / 1e9D"
    )
    point_sql = ", ".join(axis.scaled for axis in axes)
    weighted_sums = [
        f"sum(CAST(count * {axis.scaled} AS decimal(38,18)))" for axis in axes
    ]
    agg_exprs = (
        f"array({', '.join(f'double({total}) / sum(count)' for total in weighted_sums)}) AS mean",
        "double(sum(CAST(count * distance AS decimal(38,18)))) AS cost",
        f"max(array(count * distance / -ln({uniform_sql}), {point_sql})) AS drawn",
        "count(*) AS points",
    )
    centres, cost = [(0.0,) * len(axes)], float("inf")
    for _ in range(MAX_ITERATIONS):
        assigned = _with_nearest_centre(points, _with_centres(axes, centres))
        clusters = sorted(
            assigned.groupBy("cluster_no").agg(*map(expr, agg_exprs)).collect()
        )
        cost, previous_cost = sum(cluster.cost for cluster in clusters), cost
        candidates = [cluster.drawn for cluster in clusters if cluster.points > 1]
        should_add_centre = len(clusters) < CLUSTERS and candidates
        if not should_add_centre and cost >= previous_cost * (1 - TOLERANCE):
            return cost, [centres[cluster.cluster_no] for cluster in clusters]
        centres = [tuple(cluster.mean) for cluster in clusters]
        if should_add_centre:
            centres.append(tuple(max(candidates)[1:]))
    return cost, centres


def _round_significant(value: float | None) -> float:
    return float(f"{value or 0:.9g}")


def _with_nearest_centre(clients: DataFrame, axes: list[FeatureAxis]) -> DataFrame:
    """Add the ``distance`` (squared) and ``cluster_no`` of the nearest centre.

    The centres form a single array literal, so every iteration reuses the same generated code.
    """
    points = zip(*(axis.centres for axis in axes))
    centres_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in point)})" for point in points
    )
    distance_sql = " + ".join(
        f"pow({axis.scaled} - centre[{i}], 2)" for i, axis in enumerate(axes)
    )
    candidate_sql = f"named_struct('distance', {distance_sql}, 'cluster_no', number)"
    nearest = expr(
        f"array_min(transform(array({centres_sql}), (centre, number) -> {candidate_sql}))"
    )
    return clients.withColumn("nearest", nearest).select(*clients.columns, "nearest.*")


def assign_clusters(clients: DataFrame, axes: list[FeatureAxis]) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centre."""
    return _with_nearest_centre(clients, axes).drop("distance")


def cluster_clients(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit five client clusters, save the model, and assign each client to a cluster."""
    clients = checkpointed(build_client_features(spark, source_dir))
    axes = fit_clusters(clients)
    with Warehouse(spark, warehouse_dir).draft() as draft:
        draft.log(
            CLUSTER_MODELS,
            ({"release": draft.number, **axis._asdict()} for axis in axes),
        )
    return assign_clusters(clients, axes)
