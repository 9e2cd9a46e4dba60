"""Category imputation for uncategorised assets, which the audit would otherwise treat as managed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.models import features
from fleetledger.operators.joins import skew_join, lookup_join
from fleetledger.sources.scratch import new_scratch_path, materialize_as_parquet

SMOOTHING = 0.01

_CATEGORICAL_COLUMNS = ("manufacturer", "model_name", "operating_system")
_AMOUNT_COLUMNS = ("purchase_price_usd", "replacement_cost", "maintenance_cost")


def impute_categories(assets: DataFrame, seed: int) -> DataFrame:
    """Return every asset with a ``predicted_category``, null only if there is no training data.

    Trains a naive Bayes classifier on manufacturer, model, operating system and bucketed costs.
    The counts stay in a DataFrame, so any number of categories is supported, and each distinct
    feature combination is scored once.
    """
    category = F.col("device_category")
    split = F.when(category.isNull(), "unlabelled").otherwise(features.split_name(seed))
    feature_cols = features.as_categorical_features(*_CATEGORICAL_COLUMNS) | {
        name: features.log_bucket(name) for name in _AMOUNT_COLUMNS
    }
    feature_hashes = F.array(
        *(F.xxhash64(F.lit(name), value) for name, value in feature_cols.items())
    )
    feature_hashes = feature_hashes.cast("array<long>").alias("clues")
    encoded = assets.select(
        "asset_id", "serial_number", category, split.alias("split_name"), feature_hashes
    )
    scratch_dir = new_scratch_path(assets.sparkSession, "categories")
    counts = materialize_as_parquet(
        encoded.groupBy(category, "split_name", "clues").count(), f"{scratch_dir}/seen"
    )
    predictions = materialize_as_parquet(
        _predict(counts, len(feature_cols)), f"{scratch_dir}/predictions"
    )
    return lookup_join(encoded, predictions, "clues").drop("clues")


def _predict(counts: DataFrame, n_features: int) -> DataFrame:
    """Predict the most likely category for each distinct array of feature hashes (``clues``).

    A category's log score is a baseline that treats every feature as unseen, plus a gain for each
    feature observed with it in training. Of the categories with no gain, only the one with the
    highest baseline needs to be considered.
    """
    train_df = features.filter_training_rows(counts)
    n_rows = F.sum("count")
    exploded = train_df.withColumn("clue", F.explode("clues"))
    gains = exploded.groupBy("clue", "device_category").agg(
        F.log1p(n_rows / SMOOTHING).alias("gain")
    )
    vocab_size = exploded.select("clue").distinct().count()
    baseline = F.log(n_rows) - n_features * F.log(
        n_features * n_rows + SMOOTHING * vocab_size
    )
    baselines = train_df.groupBy("device_category").agg(baseline.alias("base"))
    inputs = counts.select("clues").distinct()
    matches = skew_join(inputs.withColumn("clue", F.explode("clues")), gains, "clue")
    (default_category,) = baselines.agg(
        F.max(F.struct("base", "device_category"))["device_category"]
    ).first()
    fallbacks = inputs.select(
        "clues", F.lit(default_category).cast("string"), F.lit(0.0)
    )
    candidates = matches.select("clues", "device_category", "gain").union(fallbacks)
    total_gains = candidates.groupBy("clues", "device_category").agg(
        F.sum("gain").alias("gain")
    )
    best_category = F.max(F.struct(F.col("base") + F.col("gain"), "device_category"))[
        "device_category"
    ]
    scored = lookup_join(total_gains, baselines, "device_category", "inner")
    return scored.groupBy("clues").agg(best_category.alias("predicted_category"))
