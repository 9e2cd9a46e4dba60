"""Data quality job that summarises the published relations, falling back to the raw files."""

import logging
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from fleetledger import domain, schemas
from fleetledger.plans.quality import QualityAnalysis, summary_text
from fleetledger.sources.csv_files import read_first_existing
from fleetledger.sources.scratch import materialize
from fleetledger.sources.store import Store

logger = logging.getLogger(__name__)

# A fresh extract takes precedence over the master file for the same dataset.
FILE_PREFIXES = ("extract", "master")


class QualityReport(NamedTuple):
    """A quality analysis, its summary (DataFrame and text) and its source: ``tables`` or ``csv``."""

    analysis: QualityAnalysis
    summary: DataFrame
    text: str
    source: str


def analyze_store(store: Store) -> QualityAnalysis:
    """Analyze the published relations, with column names lowercased."""
    relations = map(store.read, domain.REPORT_INPUTS)
    return QualityAnalysis(*(df.toDF(*map(str.lower, df.columns)) for df in relations))


def analyze_csv_files(spark: SparkSession, folder: str) -> QualityAnalysis:
    """Analyze the raw CSV files without cleaning them, with column names lowercased."""

    def read_dataset(dataset, schema):
        candidates = [f"{prefix}_{dataset}.csv" for prefix in FILE_PREFIXES]
        return read_first_existing(spark, folder, candidates, schema)

    return QualityAnalysis(
        read_dataset("assets", schemas.ASSETS),
        read_dataset("enrollment", schemas.ENROLLMENT),
        read_dataset("employees", schemas.EMPLOYEES),
    )


def build_quality_report(
    store: Store, fallback_folder: str | None = None
) -> QualityReport:
    """Summarise the published relations, falling back to CSV files if any cannot be read.

    All three inputs come from the same source, because mixing sources could compare snapshots
    from different days.
    """
    try:
        return _build_report(analyze_store(store), "tables")
    except (PySparkException, Py4JJavaError) as error:
        if fallback_folder is None:
            raise
        cause = str(error).partition("\n")[0]
        logger.warning(
            "Reading %s because a published relation failed: %s", fallback_folder, cause
        )
    return _build_report(analyze_csv_files(store.spark, fallback_folder), "csv")


def _build_report(analysis: QualityAnalysis, source: str) -> QualityReport:
    summary = materialize(analysis.summary())
    text = summary_text(summary)
    logger.info("%s", text)
    return QualityReport(analysis, summary, text, source)
