"""Command-line interface: ``python -m fleetledger <command>``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetledger import domain, schemas
from fleetledger.plans import refresh, star_schema
from fleetledger.plans.dashboards import write_dashboard_tables
from fleetledger.plans.enrichment import generate_synthetic_employees
from fleetledger.plans.exploration import build_exploration_tables
from fleetledger.plans.profiles import build_default_profiles
from fleetledger.plans.quality_report import build_quality_report
from fleetledger.queries.catalog import discover_queries
from fleetledger.session import build_session
from fleetledger.sources.csv_files import read_csv
from fleetledger.sources.jdbc import SqlDatabase
from fleetledger.sources.scratch import materialize
from fleetledger.sources.warehouse import Warehouse
from fleetledger.streaming import checkins, ingest, live_tables
from fleetledger.streaming.job import read_parquet_stream

MAX_DISPLAY_ROWS = 50
HIDDEN_FILE_POLL_SECONDS = 60

# Job name -> (job class, CLI options for its input directories, tables for its initial state).
_STREAM_JOBS = {
    "download-ingest": (ingest.DownloadIngest, ("download",), ()),
    "feed-ingest": (ingest.FeedIngest, ("feed",), ()),
    "hourly-checkins": (checkins.HourlyCheckins, ("feed",), ()),
    "ghost-alerts": (checkins.GhostAlerts, ("feed",), (domain.STAGED_ASSETS,)),
    "user-swaps": (checkins.UserSwaps, ("feed",), ()),
    "sessions": (checkins.DeviceSessions, ("feed",), ()),
    "lost-devices": (checkins.LostDeviceCheckins, ("changes", "feed"), ()),
    "enrollment": (live_tables.LiveEnrollment, ("feed",), (domain.STAGED_ENROLLMENT,)),
    "audit-summary": (
        live_tables.LiveAuditSummary,
        ("changes", "feed"),
        (domain.STAGED_ASSETS, domain.STAGED_ENROLLMENT),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:<29}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(refresh.__name__).setLevel(logging.INFO)
    arguments.run(
        SparkSession.getActiveSession() or build_session(arguments.master), arguments
    )


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = _open_warehouse(spark, arguments)
    refresh_args = (arguments.masters, warehouse, arguments.seed)
    date_options = {"strict": arguments.strict, "date_formats": arguments.date_format}
    if arguments.download:
        employees_df = (
            _build_synthetic_employees(spark, arguments)
            if arguments.employee_ids
            else None
        )
        profiles_df = build_default_profiles(spark)
        if arguments.profiles:
            profiles_df = read_csv(spark, arguments.profiles, profiles_df.schema)
        report = refresh.refresh_from_download(
            arguments.download, employees_df, profiles_df, *refresh_args, **date_options
        )
    else:
        report = refresh.run_full_refresh(*refresh_args, **date_options)
    _show(report.inventory)
    _show(report.audit_summary.orderBy("audit_status"))


def _refresh_database(spark: SparkSession, arguments: argparse.Namespace) -> None:
    refresh_args = (arguments.masters, SqlDatabase.from_settings(spark), arguments.seed)
    date_options = {"strict": arguments.strict, "date_formats": arguments.date_format}
    _show(refresh.run_database_refresh(*refresh_args, **date_options))


def _build_synthetic_employees(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    ids_df = read_csv(
        spark,
        arguments.employee_ids,
        schemas.select_fields(schemas.EMPLOYEES, "employee_id"),
    )
    # Materialize first, since the synthetic employees may overwrite the file the ids come from.
    return materialize(generate_synthetic_employees(ids_df, arguments.seed))


def _quality(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.warehouse:
        store = _open_warehouse_with_views(spark, arguments)
    else:
        store = SqlDatabase.from_settings(spark)
    report = build_quality_report(store, arguments.masters)
    print(f"{report.text}\nRead from: {report.source}")
    if arguments.details:
        for name, df in build_exploration_tables(report.analysis).items():
            print(f"\n{name}")
            _show(df)


def _dashboards(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = _open_warehouse_with_views(spark, arguments)
    dashboard_tables = write_dashboard_tables(warehouse, arguments.as_of)
    source_dfs = map(warehouse.read, (domain.CLEAN_ASSETS, domain.STAGED_ENROLLMENT))
    star_schema.write_star_schema(warehouse, *source_dfs)
    print(
        "Stored:",
        *dashboard_tables,
        star_schema.FACT_TABLE,
        *star_schema.DIMENSIONS,
        sep="\n  ",
    )


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = _open_warehouse_with_views(spark, arguments)
    database = SqlDatabase.from_settings(spark)
    for relation in arguments.relations:
        database.replace(relation, warehouse.read(relation))


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df = discover_queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        _show(result_df)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job_class, input_options, tables = _STREAM_JOBS[arguments.job]
    for option in (*input_options, *(["warehouse"] if tables else [])):
        if getattr(arguments, option) is None:
            raise SystemExit(f"The job {arguments.job} needs --{option}")
    copies_dir = f"{arguments.state}/copies"
    readers = {
        "download": lambda path: ingest.read_download_stream(spark, path, copies_dir),
        "changes": lambda path: read_parquet_stream(spark, path, schemas.CHANGES),
        "feed": lambda path: read_parquet_stream(spark, path, schemas.FEED),
    }
    initial_dfs = (_open_warehouse(spark, arguments).read(table) for table in tables)
    job = job_class(spark, arguments.state, *initial_dfs)
    streams = (readers[option](getattr(arguments, option)) for option in input_options)
    query = job.start(*streams, interval=arguments.interval)
    while not query.awaitTermination(HIDDEN_FILE_POLL_SECONDS):
        if "download" in input_options:
            ingest.copy_hidden_files(spark, arguments.download, copies_dir)
    _show(job.result())


def _open_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, arguments.warehouse, arguments.database)


def _open_warehouse_with_views(
    spark: SparkSession, arguments: argparse.Namespace
) -> Warehouse:
    """Open the warehouse and recreate missing views, which don't persist without a metastore."""
    warehouse = _open_warehouse(spark, arguments)
    if not warehouse.exists(domain.CLEAN_ASSETS):
        refresh.publish_views(warehouse)
    return warehouse


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fleetledger", description="Asset reconciliation on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, handler, description, *, warehouse=None):
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        if warehouse:
            required = warehouse == "required"
            subparser.add_argument(
                "--warehouse", required=required, help="folder of the staged tables"
            )
            subparser.add_argument(
                "--database", help="catalog database that holds tables and views"
            )
        return subparser

    def add_refresh_options(subparser):
        subparser.add_argument(
            "--masters", required=True, help="folder of the three master CSV files"
        )
        subparser.add_argument("--seed", type=int, default=domain.DEFAULT_SEED)
        subparser.add_argument(
            "--strict", action="store_true", help="fail on a malformed date"
        )
        subparser.add_argument(
            "--date-format", action="append", default=[], help="e.g. dd/MM/yyyy"
        )

    subparser = add_command(
        "refresh", _refresh, "stage, publish and report", warehouse="required"
    )
    add_refresh_options(subparser)
    subparser.add_argument(
        "--download", help="first derive the master files from this download"
    )
    subparser.add_argument(
        "--employee-ids", help="with --download: CSV of ids for stand-in employees"
    )
    subparser.add_argument(
        "--profiles", help="with --download: CSV of weighted enrollment profiles"
    )

    add_refresh_options(
        add_command("refresh-database", _refresh_database, "refresh a SQL database")
    )

    description = (
        "print the data-quality summary of a warehouse, or else of the SQL database"
    )
    subparser = add_command("quality", _quality, description, warehouse="optional")
    subparser.add_argument("--masters", help="folder of CSV files to fall back on")
    subparser.add_argument(
        "--details", action="store_true", help="also print profiles and findings"
    )

    subparser = add_command(
        "dashboards", _dashboards, "store the dashboard tables", warehouse="required"
    )
    subparser.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="day of ages"
    )

    subparser = add_command(
        "export", _export, "copy relations to a SQL database", warehouse="required"
    )
    subparser.add_argument(
        "relations", nargs="+", help="tables or views of the warehouse"
    )

    add_command("list", None, "list the queries")
    subparser = add_command(
        "query", _query, "run one query on a folder of Parquet tables"
    )
    subparser.add_argument("name", choices=discover_queries(), metavar="name")
    subparser.add_argument("--data", required=True, help="folder of the Parquet tables")
    subparser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )

    subparser = add_command(
        "stream", _stream, "run one streaming job", warehouse="optional"
    )
    subparser.add_argument("job", choices=_STREAM_JOBS)
    subparser.add_argument(
        "--state", required=True, help="folder of the job's tables and checkpoint"
    )
    subparser.add_argument("--feed", help="folder in which device events land")
    subparser.add_argument("--changes", help="folder in which register changes land")
    subparser.add_argument("--download", help="folder in which upstream CSV files land")
    subparser.add_argument(
        "--interval", help="keep running, with a batch every e.g. '5 minutes'"
    )
    return parser
