"""Materialize intermediate results in shared storage so that they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.files import escape_glob

_LOCAL_MASTER_PATTERN = re.compile(r"local(-cluster)?(\[.*\])?")


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is unset, a session on one machine gets a temporary folder. On a cluster that
    folder would not be shared, so the setting is required there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="fleetledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch folder."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage with a reliable checkpoint."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back.

    A table gives the planner accurate size statistics, while a checkpoint inherits an estimate
    that compounds with every join. This matters in loops and for broadcast join candidates.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
