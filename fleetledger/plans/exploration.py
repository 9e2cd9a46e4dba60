"""Summary tables for the charts in an exploratory data analysis of the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.operators import distribution, profiling
from fleetledger.operators.ranking import top_k
from fleetledger.plans.quality import QualityAnalysis

PRICE_COLUMN = "purchase_price_usd"


def get_most_expensive_assets(assets: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top assets by purchase price, breaking ties by serial, category and status."""
    selected = assets.select(
        "serial_number", "device_category", PRICE_COLUMN, "asset_status"
    )
    tie_breakers = map(F.asc_nulls_last, selected.drop(PRICE_COLUMN).columns)
    return top_k(
        selected.dropna(subset=PRICE_COLUMN),
        [F.desc(PRICE_COLUMN), *tie_breakers],
        limit,
    )


def find_price_outliers(assets: DataFrame) -> DataFrame:
    """Return the assets whose purchase price is outside the fleet-wide IQR fences."""
    selected = assets.select(
        "asset_id", "serial_number", "device_category", "asset_status", PRICE_COLUMN
    )
    return distribution.iqr_outliers(selected, PRICE_COLUMN)


def build_exploration_tables(analysis: QualityAnalysis) -> dict[str, DataFrame]:
    """Build the row count, null profile, distribution, findings and spend tables, keyed by name."""
    assets = analysis.assets
    inputs = {
        "assets": assets,
        "enrollment": analysis.enrollment,
        "employees": analysis.employees,
    }
    return {
        "row_counts": profiling.row_counts(inputs),
        "null_profile": profiling.null_profile(assets),
        "status_distribution": profiling.value_counts(assets, "asset_status"),
        "price_histogram": distribution.histogram(assets, PRICE_COLUMN).orderBy("bin"),
        "price_density": distribution.kernel_density(assets, PRICE_COLUMN).orderBy(
            "point"
        ),
        "price_box_stats": distribution.box_stats(assets, PRICE_COLUMN),
        "price_outliers": find_price_outliers(assets),
        "top_priced_assets": get_most_expensive_assets(assets),
        "findings_preview": analysis.findings_preview(),
        "department_investment": analysis.department_investment(),
    }
