"""Finance queries: costs, book values and replacement budgets."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.plans import finance
from fleetledger.plans.cleaning import clean_assets
from fleetledger.queries.audit import CLEAN_ASSETS_SQL
from fleetledger.sources.tables import read_table


def _read_clean_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_assets(read_table(spark, data_dir, "master_assets"))


def cost_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up asset counts and costs by campus, category and manufacturer, with a grand total."""
    return finance.build_cost_drilldown(_read_clean_assets(spark, data_dir))


COST_DRILLDOWN_SQL = """
SELECT (3 - grouping(campus) - grouping(device_category) - grouping(manufacturer))::INT AS depth,
       campus, device_category, manufacturer, count(*) AS asset_count,
       coalesce(sum(purchase_price_usd), 0) AS purchase_total,
       coalesce(sum(replacement_cost), 0) AS replacement_total,
       coalesce(sum(maintenance_cost), 0) AS maintenance_total
FROM master_assets GROUP BY ROLLUP (campus, device_category, manufacturer)
"""


def book_value_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's year-end book value by category, from 2020 to 2030."""
    return finance.build_book_value_schedule(_read_clean_assets(spark, data_dir))


BOOK_VALUE_SCHEDULE_SQL = f"""
SELECT book_year::INT AS book_year, device_category, count(*) AS asset_count,
       sum(purchase_price_usd) AS cost_total,
       sum(purchase_price_usd
           * greatest(0, 1 - depreciation_rate * (book_year - year(purchase_date)))) AS book_value
FROM ({CLEAN_ASSETS_SQL})
JOIN generate_series(2020, 2030) years(book_year) ON book_year >= year(purchase_date)
WHERE purchase_price_usd > 0 AND depreciation_rate BETWEEN 0 AND 1
GROUP BY 1, 2
"""


def replacement_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the budget for replacing active assets at end of life, by campus and quarter."""
    return finance.forecast_replacements(_read_clean_assets(spark, data_dir))


REPLACEMENT_FORECAST_SQL = f"""
SELECT *, sum(budget_usd) OVER (PARTITION BY campus ORDER BY quarter_start) AS cumulative_usd
FROM (SELECT campus,
             date_trunc('quarter', greatest(eol_date, DATE '2025-01-01'))::DATE AS quarter_start,
             count(*) AS asset_count, coalesce(sum(replacement_cost), 0) AS budget_usd
      FROM ({CLEAN_ASSETS_SQL})
      WHERE asset_status IN ('In_Use', 'Under_Maintenance') AND eol_date IS NOT NULL
      GROUP BY ALL)
"""


def daily_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily purchases, fleet size and warranty coverage over a 2020-2025 date spine."""
    return finance.compute_daily_fleet_size(_read_clean_assets(spark, data_dir))


DAILY_FLEET_SIZE_SQL = f"""
SELECT calendar_date, count(*) FILTER (purchase_date = calendar_date) AS bought,
       count(purchase_date) AS bought_to_date,
       count(*) FILTER (warranty_end_date >= calendar_date) AS under_warranty
FROM (SELECT DATE '2020-01-01' + days::INT AS calendar_date FROM range(1828) counted(days))
LEFT JOIN ({CLEAN_ASSETS_SQL}) ON purchase_date <= calendar_date
GROUP BY 1
"""
