"""Predictions and rankings from the statistical models. All use the default seed."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.domain import DEFAULT_SEED
from fleetledger.models import behaviour, categories, pricing, risk, segments
from fleetledger.plans.cleaning import clean_assets
from fleetledger.sources.tables import read_table, read_tables


def price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each asset's purchase price with a model trained on 80% of the priced assets."""
    return pricing.estimate_prices(
        read_table(spark, data_dir, "master_assets"), DEFAULT_SEED
    )


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets whose recorded price is an outlier relative to the predicted price."""
    return pricing.find_price_outliers(price_estimate(spark, data_dir))


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each asset's category, primarily to impute missing values."""
    return categories.impute_categories(
        read_table(spark, data_dir, "master_assets"), DEFAULT_SEED
    )


def mismatch_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a user/owner mismatch for each enrolled laptop and desktop."""
    assets, enrollment = read_tables(
        spark, data_dir, "master_assets", "master_enrollment"
    )
    return risk.predict_mismatch_risk(assets, enrollment, DEFAULT_SEED)


def asset_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into five segments by price, maintenance cost and age."""
    assets = clean_assets(read_table(spark, data_dir, "master_assets"))
    return segments.segment_assets(assets, DEFAULT_SEED)


def device_behaviour_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank devices by anomalies in activity hours, frequency and users that suggest misuse."""
    assets, feed = read_tables(spark, data_dir, "master_assets", "enrollment_feed")
    return behaviour.rank_anomalies(assets, feed)
