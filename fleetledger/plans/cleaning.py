"""Cleaning rules for the asset register and the employee list.

The rules are defined once, as SQL expressions, and used both on DataFrames and in the published
views. Cleaning never drops or merges rows. A malformed date becomes null, or fails the job
in strict mode. Dates are parsed as ``yyyy-MM-dd`` unless ``date_formats`` is given.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetledger import schemas
from fleetledger.functions.dates import date_sql


def build_asset_cleaning_exprs(
    *, strict: bool = False, date_formats: Sequence[str] = ()
) -> list[str]:
    """Build expressions for the 18 asset columns: parse the four dates and pass the rest through."""
    date_exprs = {
        name: date_sql(name, date_formats, strict=strict)
        for name in schemas.ASSET_DATE_COLUMNS
    }
    return [
        f"{date_exprs[name]} AS {name}" if name in date_exprs else name
        for name in schemas.ASSETS.names
    ]


def build_employee_cleaning_exprs(
    *, strict: bool = False, date_formats: Sequence[str] = ()
) -> list[str]:
    """Build expressions that parse ``join_date`` and trim the other columns except ``employee_id``."""
    join_date_expr = date_sql("join_date", date_formats, strict=strict)
    overrides = {"employee_id": "employee_id", "join_date": join_date_expr}
    return [
        f"{overrides.get(name, f'trim({name})')} AS {name}"
        for name in schemas.EMPLOYEES.names
    ]


def clean_assets(
    assets: DataFrame, *, strict: bool = False, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Apply the cleaning rules to the asset register."""
    return assets.selectExpr(
        *build_asset_cleaning_exprs(strict=strict, date_formats=date_formats)
    )


def clean_employees(
    employees: DataFrame, *, strict: bool = False, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Apply the cleaning rules to the employee list."""
    return employees.selectExpr(
        *build_employee_cleaning_exprs(strict=strict, date_formats=date_formats)
    )
