"""Hadoop FileSystem helpers that handle local, HDFS and object store paths uniformly."""

import re
import uuid

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

_GLOB_CHARACTERS = re.compile(r"([\\*?\[\]{}])")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every input path as a glob pattern."""
    return _GLOB_CHARACTERS.sub(r"\\\1", path)


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching ``pattern``, relative to ``folder``."""
    fs, hadoop_path = get_filesystem_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    hadoop_util = _get_java_class(
        spark, "org.apache.spark.deploy.SparkHadoopUtil"
    ).get()
    # Fetch the matches from the JVM as one string to avoid several Py4J calls per path.
    try:
        matches = hadoop_util.globPath(fs, hadoop_path).mkString("\0").split("\0")
    except IllegalArgumentException as error:
        if "URISyntaxException" not in str(error):
            raise
        raise ValueError(
            f"Hadoop cannot list {folder}: a file name has a colon"
        ) from error
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in matches if path)


def ensure_visible_path(spark: SparkSession, path: str, copies: str) -> str:
    """Return a path Spark can read, even for a hidden file (name starting with ``_`` or ``.``).

    Spark skips hidden files, so each is copied once to a folder of the same name under ``copies``.
    """
    name = path.rsplit("/", 1)[-1]
    if not name.startswith(("_", ".")):
        return path
    source_fs, source_path = get_filesystem_and_path(spark, path)
    if source_fs.getFileStatus(source_path).isDirectory():
        return path
    target_fs, target_path = get_filesystem_and_path(
        spark, f"{copies}/{name}/part-0.csv"
    )
    if not target_fs.exists(target_path):
        _, temp_path = get_filesystem_and_path(
            spark, f"{copies}/{name}/_{uuid.uuid4().hex}"
        )
        _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").copy(
            source_fs, source_path, target_fs, temp_path, False, target_fs.getConf()
        )
        if not target_fs.rename(temp_path, target_path):
            raise OSError(f"Could not copy {path} to {copies}")
    return f"{copies}/{name}"


def write_marked(rows: DataFrame, folder: str, **options: str) -> None:
    """Write a new Parquet folder with a success marker, even if the cluster disables markers."""
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.options(**options).parquet(folder)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the success marker written by :func:`write_marked`."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
