"""Train/test splitting and feature encoding shared by the models."""

from collections.abc import Mapping

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.functions import draws
from fleetledger.functions.numbers import is_positive

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2
NUM_HASHED_FEATURES = 1 << 14


def split_name(seed: int) -> Column:
    """Label a random 20% of assets ``test`` and the rest ``train``; duplicates share a split."""
    random_value = draws.uniform(seed, "split", schemas.ASSETS.names)
    return F.when(random_value < TEST_FRACTION, TEST).otherwise(TRAIN)


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.where(F.col("split_name") == TRAIN)


def with_features(
    df: DataFrame,
    categorical: Mapping[str, Column],
    numeric: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a ``features`` vector of categorical indicators and unscaled numeric values.

    Feature hashing avoids collecting a vocabulary, fixes the model size, and needs no special
    handling for null or unseen values. Each categorical feature is hashed twice, so that two
    values that collide in one bucket can still be distinguished.
    """
    inputs = {
        f"_{name}_{hash_no}": value.cast("string")
        for name, value in categorical.items()
        for hash_no in (1, 2)
    }
    inputs |= {
        f"_{name}": value.cast("double") for name, value in (numeric or {}).items()
    }
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=list(inputs), outputCol="features"
    )
    return hasher.transform(df.withColumns(inputs)).drop(*inputs)


def as_categorical_features(*col_names: str) -> dict[str, Column]:
    """Map each name to its column, for direct use as a categorical feature."""
    return {name: F.col(name) for name in col_names}


def log_bucket(col_name: str) -> Column:
    """Bucket a positive amount on a log scale, with two buckets per doubling."""
    return F.when(is_positive(F.col(col_name)), F.floor(2 * F.log2(col_name)))
