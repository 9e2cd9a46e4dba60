"""Small edge-case tables with many nulls, ties, duplicates and skewed keys.

All values, including the deliberately corrupted ones, are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from fleetledger import schemas
from tests.support import to_arrow_table

START = datetime(2025, 1, 20, tzinfo=UTC)

_EMPLOYEE_IDS = [
    None,
    "",
    "nv-2",
    "NV-999",
    *["NV-1"] * 6,
    *(f"NV-{n}" for n in range(2, 14)),
]
_SERIALS = [None, None, None, "", "N/A", "0000000000", *["CROWDED"] * 14]
_SERIALS += [f"SERIAL{n:02d}" for n in range(30)]
_REGISTER_ONLY_SERIALS = [
    "ab-12 34",
    "AB1234\u00a0",
    "AAAAAB",
    "QWERTY7",
    "ZXCVBN",
    "--",
    "SHORT",
]
_ENROLLMENT_ONLY_SERIALS = [
    "AB1234",
    "AAAAAAB",
    "qwerty",
    "ZXCVBM",
    "!!",
    "SHORE",
    "AB1235",
]
_DATES = [
    "2019-03-04",
    "2020-01-01",
    "2020-02-29",
    "2023-06-15",
    "2024-01-01",
    "2024-01-02",
]
_DATES += ["2024-12-31", "2025-01-01", "2025-01-02", "2027-08-09", "2031-01-01"]
_DATES += [
    None,
    "",
    " ",
    "2024",
    "2024-02-30",
    "0000-01-01",
    "2024-1-05 ",
    "2024-01-05\n",
]
_AMOUNTS = [
    None,
    0.0,
    -40.5,
    199.0,
    199.0,
    199.0,
    640.25,
    1021.5,
    1333.0,
    2477.75,
    91234.56,
]
_AMOUNT_STRINGS = ["1e3", "-.5", "+7.", "#N/A", " 5", "1,2", "12d", "3", "4"]
_VALUES_BY_COLUMN = {
    "device_category": [
        None,
        "",
        "laptop",
        "Server",
        "IoT",
        "Desktop",
        *["Laptop"] * 5,
    ],
    "manufacturer": [None, "Acme", "Bolt, Ltd.", "Ærø"],
    "model_name": [None, "NA", 'Slab 15"', "007"],
    "physical_location": [
        None,
        "",
        "  ",
        " a, b ",
        "x\ny",
        "x\r\ny",
        'say "hi"\\',
        "😀",
        "#1",
    ],
    "asset_status": [
        None,
        "In_Transit",
        "Retired",
        "Lost",
        "In_Storage",
        "Under_Maintenance",
    ]
    + ["in_use", "In_Use", "In_Use", "In_Use"],
    "depreciation_rate": [None, -0.1, 0.0, 0.15, 0.4, 1.0, 1.5],
    "operating_system": [None, "MacOS", "Windows 11"],
    "campus": [None, "Sala", "Sala", "District 7"],
    "full_name": [None, "  Ana  Bo ", "\tCy", "   "],
    "department": [None, "  ", " IT", "IT ", "it", "HR"],
    "position": [None, " Staff", "Lead"],
    "status": [None, "Working", " Working", "Disabled", "Disabled ", "Disabled"],
    "entra_join_type": [None, "Azure AD Join", "Hybrid Azure AD Join"],
    "windows_device_autopilot": [None, True, False],
    "windows_autopilot_profile": ["Assigned"],
    "asm_state": ["Not Registered"],
    "os": [None, "MacOS", "Windows 11"],
    "asset_id": [None, "", *["AST-0"] * 15, *(f"AST-{n}" for n in range(1, 40))],
    "serial_number": _SERIALS,
    "assigned_to_id": _EMPLOYEE_IDS,
    "primary_user": _EMPLOYEE_IDS,
    "employee_id": [*["NV-1"] * 6, *(f"NV-{n}" for n in range(2, 24))],
    "event_type": ["enroll", "unenroll", *["checkin"] * 8],
    "change_type": ["insert", "update", "update", "delete"],
    **dict.fromkeys((*schemas.ASSET_DATE_COLUMNS, "join_date"), _DATES),
    **dict.fromkeys(
        ("purchase_price_usd", "replacement_cost", "maintenance_cost"), _AMOUNTS
    ),
}


def csv_record(values: list) -> str:
    """Format values as one CSV record, quoting fields only where needed."""
    fields = ("" if value is None else str(value) for value in values)
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set(',"\r\n') else field
        for field in fields
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    choice = random.Random(seed).choice

    def make_row(schema, **overrides):
        return {
            name: choice(_VALUES_BY_COLUMN[name])
            for name in schema.names
            if name in _VALUES_BY_COLUMN
        } | overrides

    def add_duplicates(rows):
        return [*rows, *(choice(rows) for _ in range(len(rows) // 8)), *[rows[0]] * 9]

    def make_event(schema, id_column, time_column, event_id):
        offset = timedelta(
            days=choice([0, 0, 1, 7, 8, 20]), minutes=choice([0, 0, 30, 60, 61, 1439])
        )
        delay = timedelta(hours=choice([-1, 0, 0, 24, 25, 240]))
        event_time = START + offset
        return make_row(
            schema,
            **{id_column: event_id, time_column: event_time},
            received_at=event_time + delay,
        )

    def make_device_rows(schema, num_rows, unmatched_serials):
        unmatched_rows = [
            make_row(schema, serial_number=serial) for serial in unmatched_serials
        ]
        return add_duplicates(
            [make_row(schema) for _ in range(num_rows)] + unmatched_rows
        )

    events = [make_event(schemas.FEED, "event_id", "event_time", n) for n in range(260)]
    for event in events[5::29]:
        event["event_time"] = None
    setting_columns = schemas.ENROLLMENT_SETTINGS.names
    return {
        "master_assets": make_device_rows(schemas.ASSETS, 130, _REGISTER_ONLY_SERIALS),
        "master_enrollment": make_device_rows(
            schemas.ENROLLMENT, 50, _ENROLLMENT_ONLY_SERIALS
        ),
        "prior_enrollment": make_device_rows(schemas.PRIOR_ENROLLMENT, 50, ["GONE"]),
        "master_employees": add_duplicates(
            [make_row(schemas.EMPLOYEES) for _ in range(36)]
        ),
        "enrollment_feed": add_duplicates(events),
        "asset_changes": add_duplicates(
            [
                make_event(schemas.CHANGES, "change_id", "changed_at", n)
                for n in range(70)
            ]
        ),
        "asset_export": _generate_export_records(
            lambda: list(make_row(schemas.DOWNLOAD).values()), choice
        ),
        "enrollment_profiles": [
            dict(
                zip(
                    setting_columns, ("Join", n == 1, "Assigned", "Assigned", f"OS {n}")
                )
            )
            | {"profile_id": n, "weight": weight}
            for n, weight in enumerate((0.55, 0.3, 0.149, 0.001), start=1)
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``output_dir`` as Parquet; those missing from ``tables`` are empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_export_records(make_values, choice) -> list[dict]:
    records = []
    for name in (
        "b.csv",
        "a 1+1%.csv",
        "c[0].csv",
        "_é=1.csv",
        "old.csv.bak",
        "UPPER.CSV",
    ):
        records += [
            (name, ",".join(schemas.DOWNLOAD.names)),
            (name, ""),
            (name, '"lone, field"'),
        ]
        for _ in range(30):
            values = make_values()
            values[choice([11, 12, 14])] = choice(_AMOUNT_STRINGS)
            records.append(
                (name, csv_record([*values, "", "x"][: choice([7, 17, 18, *[16] * 9])]))
            )
    return [
        {"record_id": record_id, "file_name": name, "csv_text": text}
        for record_id, (name, text) in enumerate(records)
    ]
