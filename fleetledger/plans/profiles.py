"""Default distribution of enrollment settings, for callers without their own profile table."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger import schemas

# Fields: weight (fraction of devices), join type, operating system, provisioned by Autopilot,
# Autopilot profile state and school-manager state. The weights sum to 1.
_DEFAULT_PROFILE_ROWS = (
    (0.10, "Azure AD Join", "Windows 11", True, "Assigned", "Not Registered"),
    (0.04, "Azure AD Join", "Windows 11", False, "Assigned", "Not Registered"),
    (0.02, "Azure AD Join", "Windows 11", False, "Not Assigned", "Not Registered"),
    (0.01, "Azure AD Join", "Windows 11", False, "Not Registered", "Not Registered"),
    (0.05, "Azure AD Join", "Windows 10", True, "Assigned", "Not Registered"),
    (0.03, "Azure AD Join", "Windows 10", False, "Assigned", "Not Registered"),
    (0.02, "Azure AD Join", "Windows 10", False, "Not Assigned", "Not Registered"),
    (0.01, "Azure AD Join", "Windows 10", False, "Not Registered", "Not Registered"),
    (0.30, "Azure AD Join", "MacOS", False, "Not Registered", "Assigned"),
    (0.005, "Azure AD Join", "MacOS", False, "Not Registered", "Not Registered"),
    (0.10, "Hybrid Azure AD Join", "Windows 11", False, "Assigned", "Not Registered"),
    (
        0.02,
        "Hybrid Azure AD Join",
        "Windows 11",
        False,
        "Not Assigned",
        "Not Registered",
    ),
    (
        0.01,
        "Hybrid Azure AD Join",
        "Windows 11",
        False,
        "Not Registered",
        "Not Registered",
    ),
    (0.15, "Hybrid Azure AD Join", "Windows 10", False, "Assigned", "Not Registered"),
    (
        0.03,
        "Hybrid Azure AD Join",
        "Windows 10",
        False,
        "Not Assigned",
        "Not Registered",
    ),
    (
        0.01,
        "Hybrid Azure AD Join",
        "Windows 10",
        False,
        "Not Registered",
        "Not Registered",
    ),
    (0.01, "Azure AD Register", "Windows 11", False, "Assigned", "Not Registered"),
    (0.01, "Azure AD Register", "Windows 11", False, "Not Assigned", "Not Registered"),
    (
        0.01,
        "Azure AD Register",
        "Windows 11",
        False,
        "Not Registered",
        "Not Registered",
    ),
    (0.03, "Azure AD Register", "Windows 10", False, "Assigned", "Not Registered"),
    (0.01, "Azure AD Register", "Windows 10", False, "Not Assigned", "Not Registered"),
    (
        0.01,
        "Azure AD Register",
        "Windows 10",
        False,
        "Not Registered",
        "Not Registered",
    ),
    (0.01, "Azure AD Register", "MacOS", False, "Not Registered", "Assigned"),
    (0.005, "Azure AD Register", "MacOS", False, "Not Registered", "Not Registered"),
)


def build_default_profiles(spark: SparkSession) -> DataFrame:
    """Return the default enrollment profiles as a DataFrame."""
    rows = [
        (profile_id, weight, join_type, *provisioning, os)
        for profile_id, (weight, join_type, os, *provisioning) in enumerate(
            _DEFAULT_PROFILE_ROWS, start=1
        )
    ]
    return spark.createDataFrame(rows, schemas.PROFILES)
