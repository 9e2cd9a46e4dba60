"""Validation checks on the raw tables and fuzzy matching of unmatched serial numbers."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger import domain, schemas
from fleetledger.operators.profiling import union_with_label
from fleetledger.plans import refresh, serials, validation
from fleetledger.queries.audit import parse_date_sql, build_warehouse
from fleetledger.sources.tables import read_table, read_tables
from fleetledger.sources.warehouse import Warehouse

_DATES = {
    "master_assets": schemas.ASSET_DATE_COLUMNS,
    "master_employees": ("join_date",),
}
# Spark date formats seen in asset registers, in priority order, mapped to strptime equivalents.
DATE_FORMATS = {
    "yyyy-MM-dd": "%Y-%m-%d",
    "yyyy-MM-dd HH:mm:ss": "%Y-%m-%d %H:%M:%S",
    "yyyy/MM/dd": "%Y/%m/%d",
    "yyyyMMdd": "%Y%m%d",
    "MM/dd/yyyy": "%m/%d/%Y",
    "dd/MM/yyyy": "%d/%m/%Y",
    "dd-MMM-yyyy": "%d-%b-%Y",
}
_KEYS = {
    "master_assets": ("asset_id", "serial_number"),
    "master_enrollment": ("serial_number",),
    "master_employees": ("employee_id",),
}


def _is_malformed_date_sql(name: str) -> str:
    return f"({name} <> '' AND {parse_date_sql(name)} IS NULL)"


def date_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed date strings that would cause strict cleaning to fail."""
    return union_with_label(
        {
            table: validation.find_malformed_dates(
                read_table(spark, data_dir, table), columns
            )
            for table, columns in _DATES.items()
        }
    )


DATE_VALIDATION_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS bad_value,
           count(*) AS row_count
    FROM {table} WHERE {_is_malformed_date_sql(column)} GROUP BY {column}
    """ for table, columns in _DATES.items() for column in columns)


def mixed_format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned views using multiple date formats and report how each string was parsed."""
    warehouse = build_warehouse(spark, data_dir, *_DATES)
    formats = list(DATE_FORMATS)
    refresh.publish_views(warehouse, date_formats=formats)
    staged = zip(
        _DATES, map(warehouse.read, (domain.STAGED_ASSETS, domain.STAGED_EMPLOYEES))
    )
    return union_with_label(
        {
            table: validation.detect_date_formats(df, _DATES[table], formats)
            for table, df in staged
        }
    )


MIXED_FORMAT_DATES_SQL = """
    SELECT table_name, column_name, date_text, (coalesce({0})).format AS matched_format,
           (coalesce({0})).day::DATE AS parsed_date, row_count
    FROM (SELECT *, lower(trim(date_text, ' ')) AS bare, count(*) AS row_count FROM ({1})
          WHERE date_text <> '' GROUP BY ALL)
""".format(
    ", ".join(
        f"""CASE WHEN lower(strftime(try_strptime(bare, '{strptime_fmt}'), '{strptime_fmt}')) = bare
                  AND year(try_strptime(bare, '{strptime_fmt}')) BETWEEN 1 AND 9999
            THEN struct_pack(format := '{spark_fmt}', day := try_strptime(bare, '{strptime_fmt}')) END"""
        for spark_fmt, strptime_fmt in DATE_FORMATS.items()
    ),
    " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS date_text FROM {table}"
        for table, columns in _DATES.items()
        for column in columns
    ),
)


def asset_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the asset register into valid and quarantined rows, and count violations per rule."""
    assets = read_table(spark, data_dir, "master_assets")
    return validation.validate_assets(assets, Warehouse.in_scratch(spark))


ASSET_RULE_CHECK_SQL = f"""
WITH tested AS (
    SELECT coalesce(asset_id, '') = '' AS no_asset_id,
           coalesce(serial_number, '') = '' AS no_serial,
           (asset_status IN ('In_Use', 'Under_Maintenance', 'In_Storage', 'Retired', 'Lost'))
               IS NOT TRUE AS unknown_status,
           (purchase_price_usd > 0) IS NOT TRUE AS bad_price,
           ({" OR ".join(map(_is_malformed_date_sql, schemas.ASSET_DATE_COLUMNS))}) IS TRUE AS malformed_date,
           (asset_status IN ('In_Use', 'Under_Maintenance') AND assigned_to_id IS NULL)
               IS TRUE AS active_without_owner
    FROM master_assets
), sorted_out AS (
    SELECT *, greatest(*COLUMNS(*)) AS quarantined, NOT quarantined AS passed FROM tested
)
UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM sorted_out)
ON COLUMNS(*) INTO NAME rule_name VALUE row_count
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys that cause join fan-out in the audits."""
    return union_with_label(
        {
            table: validation.find_duplicate_keys(
                read_table(spark, data_dir, table), columns
            )
            for table, columns in _KEYS.items()
        }
    )


DUPLICATE_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS key_value,
           count(*) AS row_count, count(DISTINCT whole) AS distinct_rows
    FROM {table} whole WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1
    """ for table, columns in _KEYS.items() for column in columns)


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys among asset owners, enrolled users and enrolled serials."""
    return validation.find_foreign_key_violations(
        *read_tables(
            spark, data_dir, "master_assets", "master_enrollment", "master_employees"
        )
    )


REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{fk_name}' AS link_name, r.{fk_column} AS orphan_value, count(*) AS row_count
    FROM {table} r ANTI JOIN {ref_table} t ON r.{fk_column} = t.{ref_column}
    WHERE r.{fk_column} IS NOT NULL GROUP BY 2
    """
    for fk_name, table, fk_column, ref_table, ref_column in (
        (
            "asset_owner",
            "master_assets",
            "assigned_to_id",
            "master_employees",
            "employee_id",
        ),
        (
            "enrolled_user",
            "master_enrollment",
            "primary_user",
            "master_employees",
            "employee_id",
        ),
        (
            "enrolled_serial",
            "master_enrollment",
            "serial_number",
            "master_assets",
            "serial_number",
        ),
    )
)

_UNPAIRED_SERIALS = ", ".join(
    f"""
    {cte_name} AS (
        SELECT serial_number, upper(regexp_replace(serial_number, '[^A-Za-z0-9]', '', 'g')) AS form
        FROM (SELECT serial_number FROM {table} EXCEPT SELECT serial_number FROM {other_table})
    )"""
    for cte_name, table, other_table in (
        ("a", "master_assets", "master_enrollment"),
        ("e", "master_enrollment", "master_assets"),
    )
)


def serial_format_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of unmatched serials that differ only in case, whitespace or punctuation."""
    assets, enrollment = read_tables(
        spark, data_dir, "master_assets", "master_enrollment"
    )
    return serials.find_format_matches(assets, enrollment)


SERIAL_FORMAT_MATCHES_SQL = f"""
WITH {_UNPAIRED_SERIALS}
SELECT a.serial_number AS asset_serial, e.serial_number AS enrolled_serial, form AS normal_serial
FROM a JOIN e USING (form) WHERE form <> ''
"""


def serial_typo_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of unmatched serials with a Levenshtein distance of 1 after normalization."""
    assets, enrollment = read_tables(
        spark, data_dir, "master_assets", "master_enrollment"
    )
    return serials.find_typo_matches(assets, enrollment)


SERIAL_TYPO_MATCHES_SQL = f"""
WITH {_UNPAIRED_SERIALS}
SELECT a.serial_number AS asset_serial, e.serial_number AS enrolled_serial,
       ['deleted', 'substituted', 'inserted'][length(a.form) - length(e.form) + 2] AS edit_kind
FROM a JOIN e ON levenshtein(a.form, e.form) = 1
WHERE length(a.form) >= 6 AND length(e.form) >= 6
"""
