"""Batch refresh pipeline: extract the master files, stage them, publish the views and report.

Every stage fully overwrites its output, so the pipeline is idempotent and a failed run can
simply be rerun.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetledger import domain, schemas
from fleetledger.operators.profiling import (
    profile_schema,
    row_counts,
    union_with_label,
    table_totals,
)
from fleetledger.operators.ranking import NumberedRows
from fleetledger.operators.skew import find_skewed_keys_per_table
from fleetledger.plans import audit, cleaning, enrichment, faults
from fleetledger.plans.depreciation import RATE_BANDS, Bands, seed_rates
from fleetledger.plans.quality import QualityAnalysis
from fleetledger.session import run_concurrently
from fleetledger.sources.csv_files import read_csv, write_csv
from fleetledger.sources.download import Download
from fleetledger.sources.scratch import materialize
from fleetledger.sources.store import Store
from fleetledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DOWNLOAD_STAGING_TABLE = "stg_download"
DOWNLOAD_QUARANTINE_TABLE = "quarantine_download"


@dataclass(frozen=True)
class MasterFile:
    """A CSV input, its staging table and an optional transform applied before staging."""

    name: str
    table: str
    schema: StructType | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def path(self, folder: str) -> str:
        """Return the path of this file in ``folder``."""
        return f"{folder}/{self.name}"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the rows to stage, including columns not declared in the schema."""
        df = read_csv(spark, self.path(folder), self.schema, keep_all=True)
        return self.prepare(df) if self.prepare else df


ASSET_FILE = MasterFile("master_assets.csv", domain.STAGED_ASSETS, schemas.ASSETS)
EMPLOYEE_FILE = MasterFile(
    "master_employees.csv", domain.STAGED_EMPLOYEES, schemas.EMPLOYEES
)
ENROLLMENT_FILE = MasterFile(
    "master_enrollment.csv", domain.STAGED_ENROLLMENT, schemas.ENROLLMENT
)
MASTER_FILES = (ASSET_FILE, EMPLOYEE_FILE, ENROLLMENT_FILE)


class RefreshReport(NamedTuple):
    """The inventory report and audit summary produced by a refresh."""

    inventory: DataFrame
    audit_summary: DataFrame


class StageFailedError(RuntimeError):
    """Raised when a refresh stage fails; later stages are not run."""

    def __init__(self, stage: str) -> None:
        super().__init__(f"The refresh stopped at: {stage}")
        self.stage = stage


def run_full_refresh(
    folder: str,
    warehouse: Warehouse,
    seed: int = domain.DEFAULT_SEED,
    *,
    strict: bool = False,
    date_formats: Sequence[str] = (),
    bands: Bands = RATE_BANDS,
    policy: domain.AuditPolicy = domain.DEFAULT_POLICY,
) -> RefreshReport:
    """Stage the master files in ``folder`` with new depreciation rates, publish views and report.

    The rates are sampled while the register is loaded, so it is written only once. With
    ``strict``, reading a malformed date from the views raises an error instead of returning null.
    """
    _load_master_files(folder, warehouse, seed, bands)
    with _refresh_stage("publish views"):
        publish_views(
            warehouse, strict=strict, date_formats=date_formats, policy=policy
        )
    with _refresh_stage("report"):
        audit_inputs = [
            warehouse.read(name)
            for name in (domain.CLEAN_ASSETS, domain.STAGED_ENROLLMENT)
        ]
        inventory, summary = run_concurrently(
            warehouse.spark,
            lambda: materialize(build_inventory_report(warehouse)),
            lambda: materialize(audit.audit_summary(*audit_inputs, policy=policy)),
        )
        return RefreshReport(inventory, summary)


def run_database_refresh(
    folder: str,
    database: Store,
    seed: int = domain.DEFAULT_SEED,
    *,
    strict: bool = False,
    date_formats: Sequence[str] = (),
    bands: Bands = RATE_BANDS,
    policy: domain.AuditPolicy = domain.DEFAULT_POLICY,
) -> DataFrame:
    """Run the refresh against a SQL database and return a report on the stored tables.

    Spark computes the cleaned relations and the audit and writes them as tables, so results do
    not depend on the database's string and date semantics. The report has a ``row_count`` for
    each ``item`` in the sections ``staged``, ``audit`` and ``quality``.
    """
    _load_master_files(folder, database, seed, bands)
    with _refresh_stage("publish relations"):
        for staging_table, clean_fn, target_table in (
            (domain.STAGED_ASSETS, cleaning.clean_assets, domain.CLEAN_ASSETS),
            (domain.STAGED_EMPLOYEES, cleaning.clean_employees, domain.CLEAN_EMPLOYEES),
        ):
            cleaned_df = clean_fn(
                database.read(staging_table), strict=strict, date_formats=date_formats
            )
            database.replace(target_table, cleaned_df)
        # Materialize so each relation is fetched once, however often the analysis scans it.
        inputs = [materialize(database.read(name)) for name in domain.REPORT_INPUTS]
        database.replace(
            domain.AUDIT_VIEW, audit.asset_audit(*inputs[:2], policy=policy)
        )
    with _refresh_stage("report"):
        sections = {
            "staged": row_counts(
                {file.table: database.read(file.table) for file in MASTER_FILES}
            ),
            "audit": database.read(domain.AUDIT_VIEW).groupBy("audit_status").count(),
            "quality": QualityAnalysis(*inputs, policy)
            .summary()
            .select("metric", "row_count"),
        }
        section_counts = {
            name: df.toDF("item", "row_count") for name, df in sections.items()
        }
        return materialize(union_with_label(section_counts, "section"))


def refresh_from_download(
    download_folder: str,
    employees: DataFrame | None,
    profiles: DataFrame,
    folder: str,
    warehouse: Warehouse,
    seed: int = domain.DEFAULT_SEED,
    *,
    strict: bool = False,
    date_formats: Sequence[str] = (),
    bands: Bands = RATE_BANDS,
) -> RefreshReport:
    """Write the three master files into ``folder`` from an upstream download, then refresh.

    If ``employees`` is None, the existing employee file in the folder is used unchanged.
    """
    with _refresh_stage(f"prepare {EMPLOYEE_FILE.name}"):
        if employees is not None:
            write_csv(employees, EMPLOYEE_FILE.path(folder))
        roster = enrichment.build_employee_roster(
            EMPLOYEE_FILE.read(warehouse.spark, folder)
        )
    with _refresh_stage(f"write {ASSET_FILE.name}"):
        assets = extract_assets(download_folder, roster, folder, seed)
    with _refresh_stage(f"write {ENROLLMENT_FILE.name}"):
        extract_enrollment(assets, roster, profiles, folder, seed)
    return run_full_refresh(
        folder, warehouse, seed, strict=strict, date_formats=date_formats, bands=bands
    )


def extract_assets(
    download_folder: str, roster: NumberedRows, folder: str, seed: int
) -> DataFrame:
    """Write the master asset file from the download's valid records and return its rows."""
    downloaded_assets = materialize(
        Download.read(roster.rows.sparkSession, download_folder).assets()
    )
    assets = enrichment.enrich_assets(downloaded_assets, roster, seed)
    write_csv(assets, ASSET_FILE.path(folder))
    return assets


def extract_employees(employees: DataFrame, folder: str, seed: int) -> DataFrame:
    """Write a synthetic master employee file for the given IDs and return its rows."""
    synthetic_employees = enrichment.generate_synthetic_employees(employees, seed)
    write_csv(synthetic_employees, EMPLOYEE_FILE.path(folder))
    return synthetic_employees


def extract_enrollment(
    assets: DataFrame,
    roster: NumberedRows,
    profiles: DataFrame,
    folder: str,
    seed: int,
    fault_rates: faults.FaultRates = faults.FaultRates(),
) -> DataFrame:
    """Write a master enrollment file with injected faults, labelled only in the returned rows."""
    enrollment = faults.generate_enrollment(assets, roster, profiles, seed, fault_rates)
    write_csv(enrollment.select(schemas.ENROLLMENT.names), ENROLLMENT_FILE.path(folder))
    return enrollment


def load_files(
    folder: str, store: Store, manifest: Sequence[MasterFile] = MASTER_FILES
) -> None:
    """Overwrite each staging table from its file, in order, stopping at the first failure."""
    for entry in manifest:
        with _refresh_stage(f"load {entry.table}"):
            store.replace(entry.table, entry.read(store.spark, folder))


def load_staging(
    folder: str, store: Store, manifest: Sequence[MasterFile] = MASTER_FILES
) -> DataFrame:
    """Load the files and return the row and null counts of each stored table."""
    load_files(folder, store, manifest)
    return table_totals({entry.table: store.read(entry.table) for entry in manifest})


def load_download(download_folder: str, warehouse: Warehouse) -> DataFrame:
    """Stage the download's valid records, then quarantine and return the rejected ones."""
    download = Download.read(warehouse.spark, download_folder).parsed_once()
    warehouse.replace_all(
        {
            DOWNLOAD_STAGING_TABLE: download.accepted(),
            DOWNLOAD_QUARANTINE_TABLE: download.rejected(),
        }
    )
    return warehouse.read(DOWNLOAD_QUARANTINE_TABLE)


def publish_views(
    warehouse: Warehouse,
    *,
    strict: bool = False,
    date_formats: Sequence[str] = (),
    policy: domain.AuditPolicy = domain.DEFAULT_POLICY,
) -> None:
    """Publish the cleaned views and the audit view, skipping any whose source tables are missing."""
    if warehouse.exists(domain.STAGED_EMPLOYEES):
        expressions = cleaning.build_employee_cleaning_exprs(
            strict=strict, date_formats=date_formats
        )
        warehouse.publish_projection(
            domain.CLEAN_EMPLOYEES, domain.STAGED_EMPLOYEES, expressions
        )
    if warehouse.exists(domain.STAGED_ASSETS):
        expressions = cleaning.build_asset_cleaning_exprs(
            strict=strict, date_formats=date_formats
        )
        warehouse.publish_projection(
            domain.CLEAN_ASSETS, domain.STAGED_ASSETS, expressions
        )
    tables = (domain.CLEAN_ASSETS, domain.STAGED_ENROLLMENT)
    if all(map(warehouse.exists, tables)):
        skewed_keys = find_skewed_keys_per_table(
            *(warehouse.read(table).select("serial_number") for table in tables)
        )
        query = audit.audit_view_sql(*map(warehouse.name, tables), skewed_keys, policy)
        warehouse.publish(domain.AUDIT_VIEW, query)


def build_inventory_report(warehouse: Warehouse) -> DataFrame:
    """Return the schema, row count and null counts of the three report input relations."""
    return union_with_label(
        {name: profile_schema(warehouse.read(name)) for name in domain.REPORT_INPUTS}
    )


def _load_master_files(folder: str, store: Store, seed: int, bands: Bands) -> None:
    seeded_asset_file = replace(
        ASSET_FILE, prepare=partial(seed_rates, seed=seed, bands=bands)
    )
    load_files(folder, store, (seeded_asset_file, EMPLOYEE_FILE, ENROLLMENT_FILE))


@contextmanager
def _refresh_stage(name: str) -> Iterator[None]:
    logger.info("Stage: %s", name)
    try:
        yield
    except Exception as error:
        raise StageFailedError(name) from error
