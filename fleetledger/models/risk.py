"""Risk that a device's user is not its assigned owner, used to prioritise physical checks."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.domain import DEFAULT_AS_OF, is_active, is_managed
from fleetledger.functions.dates import parse_iso_date
from fleetledger.models import features
from fleetledger.operators.joins import lookup_join
from fleetledger.sources.scratch import materialize, new_scratch_path

# Ages are clipped to [0, MAX_AGE_YEARS] so that a mistyped year cannot dominate the fit.
MAX_AGE_YEARS = 15

_FEATURE_COLUMNS = (
    "device_category",
    "asset_status",
    "campus",
    "manufacturer",
    "operating_system",
)
_CATEGORICAL_FEATURES = (*_FEATURE_COLUMNS, "unowned", "undated")


def predict_mismatch_risk(
    assets: DataFrame, enrollment: DataFrame, seed: int, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict the ``risk`` of a user mismatch for every active, enrolled laptop and desktop.

    Enrollment data supplies only the label, ``is_mismatch``. All features of the logistic
    regression come from the asset register.
    """
    age = F.round(F.datediff(F.lit(as_of), parse_iso_date("purchase_date")) / 365.25)
    devices = assets.where(is_managed() & is_active()).select(
        "asset_id",
        "serial_number",
        "assigned_to_id",
        *_FEATURE_COLUMNS,
        F.isnull("assigned_to_id").alias("unowned"),
        age.isNull().alias("undated"),
        F.least(F.greatest(age, F.lit(0)), F.lit(MAX_AGE_YEARS)).alias("age"),
        features.split_name(seed).alias("split_name"),
    )
    labelled = materialize(_with_mismatch_label(devices, enrollment))
    train_df = features.filter_training_rows(labelled)
    if train_df.isEmpty():
        scored, risk = labelled, F.lit(0.5)
    else:
        scored = _fit(train_df).transform(_encode_features(labelled))
        risk = vector_to_array("probability")[1]
    output_cols = ("asset_id", "serial_number", "is_mismatch", "split_name")
    return scored.select(*output_cols, risk.alias("risk"))


def _encode_features(df: DataFrame) -> DataFrame:
    return features.with_features(
        df,
        features.as_categorical_features(*_CATEGORICAL_FEATURES),
        {"age": F.col("age")},
    )


def _fit(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit on aggregated rows weighted by count, so that the solver never scans every device."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = F.col("is_mismatch").cast("int").alias("label", metadata=label_metadata)
    examples = (
        train_df.groupBy(*_CATEGORICAL_FEATURES, "age", "is_mismatch")
        .count()
        .select("*", label)
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=2e-3, standardization=False, maxIter=30, tol=1e-4
    )
    path = new_scratch_path(train_df.sparkSession, "risk-model")
    # Save and reload: a newly fitted model references its session, which is not always serializable.
    estimator.fit(_encode_features(examples)).save(path)
    return LogisticRegressionModel.load(path)


def _with_mismatch_label(devices: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Add ``is_mismatch``, true if any enrollment of the serial has a user other than the owner.

    Enrollments are aggregated per serial first to avoid join fan-out.
    """
    # The wrapping struct is never null, which makes the comparisons null-safe.
    user, owner = (
        F.struct(F.col(name).alias("id")) for name in ("primary_user", "assigned_to_id")
    )
    user_bounds = enrollment.groupBy("serial_number").agg(
        F.min(user).alias("lowest"), F.max(user).alias("highest")
    )
    is_mismatch = (F.col("lowest") != owner) | (F.col("highest") != owner)
    enrolled = lookup_join(devices, user_bounds, "serial_number", "inner")
    return enrolled.withColumn("is_mismatch", is_mismatch).drop("lowest", "highest")
