"""Purchase price estimation, used to impute missing prices and detect mistyped ones."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.dates import parse_iso_date
from fleetledger.functions.numbers import is_positive
from fleetledger.models import features
from fleetledger.sources.scratch import materialize

PRICE_OUTLIER_FACTOR = 3.0

# Either feature explains most of the price, so each must compensate when the other is missing.
_MAIN_FEATURES = ("device_category", "model_name")
_FEATURE_COLUMNS = (*_MAIN_FEATURES, "manufacturer", "year")


def estimate_prices(assets: DataFrame, seed: int) -> DataFrame:
    """Every asset with an ``estimated_price``. Having no price to learn from is an error.

    The model is a ridge regression of the price's logarithm, so category, maker, model and
    purchase year each contribute a factor. It is fitted to the median of each combination.
    That shrugs off mistyped prices, and the solver never passes over the register itself.
    """
    price = F.col("purchase_price_usd")
    split = F.when(is_positive(price), features.split_name(seed)).otherwise("unpriced")
    df = assets.withColumns(
        {"split_name": split, "year": F.year(parse_iso_date("purchase_date"))}
    )
    medians = materialize(
        features.filter_training_rows(df)
        .groupBy(*_FEATURE_COLUMNS)
        .agg(
            F.percentile_approx(F.log(price), 0.5, 200).alias("label"),
            F.count("*").alias("rows"),
        )
    )
    if medians.isEmpty():
        if not assets.isEmpty():
            raise ValueError(
                "No asset outside the test split has a price to learn from"
            )
        scored = df.withColumn("prediction", F.lit(None).cast("double"))
    else:
        estimator = LinearRegression(
            weightCol="rows", regParam=1e-5, standardization=False, maxIter=30, tol=1e-4
        )
        scored = estimator.fit(
            _encode_features(_augment_with_missing_features(medians))
        ).transform(_encode_features(df))
    return scored.select(
        "asset_id",
        "serial_number",
        "device_category",
        price,
        "split_name",
        F.exp("prediction").alias("estimated_price"),
    )


def find_price_outliers(
    estimates: DataFrame, factor: float = PRICE_OUTLIER_FACTOR
) -> DataFrame:
    """Return assets priced above or below their estimate by more than a factor of ``factor``.

    Unlike fleet-wide IQR fences, this catches a cheap device recorded at ten times its price
    without flagging a normally priced server.
    """
    ratio = F.col("purchase_price_usd") / F.col("estimated_price")
    priced = estimates.where(F.col("split_name") != "unpriced").drop("split_name")
    return priced.withColumn("price_ratio", ratio).where(
        ~ratio.between(1 / factor, factor)
    )


def _augment_with_missing_features(examples: DataFrame) -> DataFrame:
    """Add copies of each example with main features set to null, as they are often missing."""
    for name in _MAIN_FEATURES:
        variants = F.array_distinct(F.array(name, F.lit(None)))
        examples = examples.withColumn(name, F.explode(variants))
    return examples


def _encode_features(df: DataFrame) -> DataFrame:
    """Encode features so that each pattern of missing main features gets its own coefficients."""
    null_flags = [F.isnull(name) for name in _MAIN_FEATURES]
    return features.with_features(
        df, {name: F.concat_ws("|", *null_flags, name) for name in _FEATURE_COLUMNS}
    )
