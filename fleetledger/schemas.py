"""Input table schemas. Dates remain strings until the cleaning views parse them."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_NUMBER = DoubleType()
_ID = LongType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


DOWNLOAD = _build_schema(
    asset_id=_TEXT,
    device_category=_TEXT,
    manufacturer=_TEXT,
    model_name=_TEXT,
    serial_number=_TEXT,
    purchase_date=_TEXT,
    warranty_end_date=_TEXT,
    eol_date=_TEXT,
    eos_date=_TEXT,
    physical_location=_TEXT,
    asset_status=_TEXT,
    purchase_price_usd=_NUMBER,
    depreciation_rate=_NUMBER,
    replacement_cost=_NUMBER,
    maintenance_cost=_NUMBER,
    operating_system=_TEXT,
)

ASSETS = _concat_schemas(DOWNLOAD, _build_schema(assigned_to_id=_TEXT, campus=_TEXT))
ASSET_DATE_COLUMNS = ("purchase_date", "warranty_end_date", "eol_date", "eos_date")

EMPLOYEES = _build_schema(
    employee_id=_TEXT,
    full_name=_TEXT,
    department=_TEXT,
    position=_TEXT,
    join_date=_TEXT,
    status=_TEXT,
)

ENROLLMENT_SETTINGS = _build_schema(
    entra_join_type=_TEXT,
    windows_device_autopilot=BooleanType(),
    windows_autopilot_profile=_TEXT,
    asm_state=_TEXT,
    os=_TEXT,
)

ENROLLMENT = _concat_schemas(
    _build_schema(serial_number=_TEXT, primary_user=_TEXT), ENROLLMENT_SETTINGS
)

PRIOR_ENROLLMENT = select_fields(
    ENROLLMENT,
    "primary_user",
    "serial_number",
    "os",
    "asm_state",
    "windows_autopilot_profile",
    "windows_device_autopilot",
    "entra_join_type",
)

PROFILES = _concat_schemas(
    _build_schema(profile_id=_ID, weight=_NUMBER), ENROLLMENT_SETTINGS
)

FEED = _concat_schemas(
    _build_schema(
        event_id=_ID, event_time=_INSTANT, received_at=_INSTANT, event_type=_TEXT
    ),
    ENROLLMENT,
)

CHANGES = _concat_schemas(
    _build_schema(
        change_id=_ID, changed_at=_INSTANT, received_at=_INSTANT, change_type=_TEXT
    ),
    ASSETS,
)

EXPORT_RECORDS = _build_schema(record_id=_ID, file_name=_TEXT, csv_text=_TEXT)

TABLES = {
    "master_assets": ASSETS,
    "master_employees": EMPLOYEES,
    "master_enrollment": ENROLLMENT,
    "prior_enrollment": PRIOR_ENROLLMENT,
    "enrollment_feed": FEED,
    "enrollment_profiles": PROFILES,
    "asset_changes": CHANGES,
    "asset_export": EXPORT_RECORDS,
}
