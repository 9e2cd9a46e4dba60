"""Clustering of assets by price, maintenance cost and age, for lifecycle planning."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.domain import DEFAULT_AS_OF
from fleetledger.functions.numbers import is_positive

# Initialisation steps per attempt. More are needed only when nearly all rows share a few points.
_KMEANS_INIT_STEPS = (2, 4, 8, 16)


def segment_assets(
    clean_assets: DataFrame, seed: int, n_segments: int = 5, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Assign a ``segment`` to each asset with a price, maintenance cost and purchase date.

    Runs k-means on log price, log maintenance cost and age, each standardised.
    """
    price = F.col("purchase_price_usd")
    maintenance_cost = F.col("maintenance_cost")
    age = F.datediff(F.lit(as_of), "purchase_date")
    valid_df = clean_assets.where(
        is_positive(price) & is_positive(maintenance_cost) & age.isNotNull()
    ).select(
        "asset_id", "serial_number", price, maintenance_cost, age.alias("age_days")
    )
    feature_cols = [F.log(price), F.log(maintenance_cost), F.col("age_days")]
    stats = valid_df.agg(
        *(
            F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x))
            for x in feature_cols
        )
    ).first()
    if stats[0][0] is None:
        return valid_df.withColumn("segment", F.lit(0))
    standardised = (
        (x - mean) / stddev if has_variance else F.lit(0.0)
        for x, (mean, stddev, has_variance) in zip(feature_cols, stats)
    )
    points = valid_df.withColumn("features", array_to_vector(F.array(*standardised)))
    return (
        _fit(points.select("features"), n_segments, seed)
        .transform(points)
        .drop("features")
    )


def _fit(points: DataFrame, n_segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with more initialisation steps if a cluster is avoidably empty."""
    for init_steps in _KMEANS_INIT_STEPS:
        model = KMeans(
            k=n_segments,
            seed=seed + init_steps,
            initSteps=init_steps,
            maxIter=60,
            tol=0.01,
            # The block solver fails when there are fewer distinct points than segments.
            solver="row",
            predictionCol="segment",
        ).fit(points)
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            n_nonempty == n_segments
            or len(points.distinct().take(n_nonempty + 1)) == n_nonempty
        ):
            break
    return model
