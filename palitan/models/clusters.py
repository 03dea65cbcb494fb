"""K-means clustering of currency pairs by risk profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr, lit

from palitan.defaults import ALERT_THRESHOLD_PCT
from palitan.functions.fixed_point import change_meets_threshold
from palitan.operators.series import compute_log_returns
from palitan.runtime import checkpoint

MIN_RETURNS = 30
FEATURES = ("mean_move", "drift", "alert_share")

MAX_STARTS = 32


def build_risk_profiles(
    quotes: DataFrame, threshold_pct: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Compute each pair's mean absolute return, mean return and share of alert-triggering returns.

    Pairs with fewer than ``MIN_RETURNS`` returns are omitted.
    """
    meets_threshold = change_meets_threshold("ticks", "previous_ticks", threshold_pct)
    profiles = (
        compute_log_returns(quotes)
        .groupBy("currency_pair")
        .agg(
            expr("count(*) AS n_returns"),
            expr("avg(abs(log_return)) AS mean_move"),
            expr("avg(log_return) AS drift"),
            avg(meets_threshold.cast("int")).alias("alert_share"),
        )
    )
    return profiles.filter(f"n_returns >= {MIN_RETURNS}").drop("n_returns")


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 5, max_spread: float = 0.6
) -> DataFrame:
    """Add a ``cluster_id`` by running k-means to convergence on the standardised profiles.

    Every cluster must be non-empty, and the within-cluster sum of squares must not exceed
    ``max_spread`` times the total sum of squares. Raises ``ValueError`` if no restart qualifies.
    """
    checkpointed = checkpoint(profiles)
    stats = checkpointed.selectExpr(
        "count(*) AS n_pairs",
        f"count(DISTINCT {', '.join(FEATURES)}) AS n_distinct",
        *(
            f"struct(avg({name}) AS mean, stddev_pop({name}) AS sd) AS {name}"
            for name in FEATURES
        ),
    ).first()
    k = min(n_clusters, stats.n_distinct)
    if k < 2:
        return checkpointed.withColumn("cluster_id", lit(0))

    z_scores = [
        (col(f) - stats[f].mean) / stats[f].sd for f in FEATURES if stats[f].sd > 0
    ]
    scaled = checkpointed.withColumn("features", array_to_vector(array(*z_scores)))
    model = _fit_kmeans_with_restarts(
        scaled, k, max_cost=max_spread * stats.n_pairs * len(z_scores)
    )
    return model.transform(scaled).drop("features")


def _fit_kmeans_with_restarts(
    features: DataFrame, k: int, max_cost: float
) -> KMeansModel:
    """Return the first model with no empty clusters and a training cost within ``max_cost``.

    Multiple seeds are tried because k-means can converge to a poor local optimum.
    """
    for seed in range(MAX_STARTS):
        kmeans = KMeans(k=k, seed=seed, initSteps=2 + seed, maxIter=1000, tol=1e-9)
        model = kmeans.setPredictionCol("cluster_id").fit(features)
        if all(model.summary.clusterSizes) and model.summary.trainingCost <= max_cost:
            return model
    raise ValueError(
        f"{MAX_STARTS} starts gave no {k} tight clusters; allow more, or more spread"
    )
