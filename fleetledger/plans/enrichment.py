"""Generate the fields missing from the upstream dataset: owners, campuses and employee details."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.domain import is_active
from fleetledger.functions import draws
from fleetledger.operators.injection import assign_foreign_key, build_key_index
from fleetledger.operators.ranking import NumberedRows

# Values to sample from when enriching assets and generating synthetic employees.
CAMPUSES = ("District 7", "Sala", "Garden Hills")
DEPARTMENTS = ("IT", "HR", "Finance", "Sales", "Academic", "Operations")
POSITIONS = ("Manager", "Staff", "Lead", "Coordinator")
JOIN_DATE_RANGE = (date(2020, 1, 1), date(2025, 1, 1))
STATUS_WEIGHTS = {"Working": 0.9, "Disabled": 0.1}


def build_employee_roster(employees: DataFrame) -> NumberedRows:
    """Index the distinct employee IDs so that they can be sampled by position."""
    return build_key_index(employees, "employee_id")


def enrich_assets(raw_assets: DataFrame, roster: NumberedRows, seed: int) -> DataFrame:
    """Assign a random owner from the roster to each active asset, and a campus to every asset."""
    owner_draw = draws.uniform(seed, "owner", raw_assets.columns)
    campus_draw = draws.uniform(seed, "campus", raw_assets.columns)
    with_owners = assign_foreign_key(
        raw_assets, "assigned_to_id", roster, owner_draw, where=is_active()
    )
    return with_owners.withColumn("campus", draws.choice(campus_draw, CAMPUSES))


def generate_synthetic_employees(employees: DataFrame, seed: int) -> DataFrame:
    """Generate an employee list with the same IDs but no personal data, for tests and demos."""

    def draw_uniform(salt: str):
        return draws.uniform(seed, salt, ["employee_id"])

    employee_number = F.regexp_replace("employee_id", "^NV-", "")
    employee_ids = employees.select("employee_id").distinct()
    return employee_ids.withColumns(
        {
            "full_name": F.concat(F.lit("Employee Name "), employee_number),
            "department": draws.choice(draw_uniform("department"), DEPARTMENTS),
            "position": draws.choice(draw_uniform("position"), POSITIONS),
            "join_date": draws.uniform_date(
                draw_uniform("join_date"), *JOIN_DATE_RANGE
            ),
            "status": draws.weighted_choice(draw_uniform("status"), STATUS_WEIGHTS),
        }
    )
