"""Exact and approximate data profiling and distribution queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.domain import is_checkin
from fleetledger.functions.dates import utc_date
from fleetledger.operators import distribution, profiling, sketches
from fleetledger.plans import exploration
from fleetledger.sources.tables import read_table, read_tables

HOT_KEY_SHARE = 0.0015

_PRICE = exploration.PRICE_COLUMN
_MASTER_TABLES = ("master_assets", "master_employees", "master_enrollment")
_PRICES = (
    f"prices AS (SELECT {_PRICE} AS price FROM master_assets WHERE isfinite({_PRICE}))"
)
_QUARTILES = f"""{_PRICES}, quartiles AS (
    SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
           quantile_cont(price, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM prices
)"""


def _read_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "master_assets")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the three master tables."""
    tables = read_tables(spark, data_dir, *_MASTER_TABLES)
    return profiling.row_counts(dict(zip(_MASTER_TABLES, tables)))


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in _MASTER_TABLES
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column of the raw asset register, omitting columns with no nulls."""
    return profiling.null_profile(_read_assets(spark, data_dir))


NULL_PROFILE_SQL = """
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM master_assets)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
"""


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assets per status, ranked by descending frequency."""
    return profiling.value_counts(_read_assets(spark, data_dir), "asset_status")


STATUS_DISTRIBUTION_SQL = """
SELECT asset_status, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, asset_status)::INT AS rank_no
FROM master_assets WHERE asset_status IS NOT NULL GROUP BY 1
"""


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of purchase prices with 30 equal-width bins."""
    return distribution.histogram(_read_assets(spark, data_dir), _PRICE)


PRICE_HISTOGRAM_SQL = f"""
WITH {_PRICES}, span AS (
    SELECT if(min(price) = max(price), 0.5, 0) AS pad, min(price) - pad AS low,
           (max(price) + pad - low) / 30 AS width
    FROM prices HAVING count(*) > 0
), bins AS (SELECT unnest(range(30))::INT AS bin, low, width FROM span)
SELECT bin, low + bin * width AS lo, low + (bin + 1) * width AS hi,
       (SELECT count(*) FROM prices WHERE price >= lo AND (price < hi OR bin = 29)) AS row_count
FROM bins
"""


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of purchase prices, scaled to overlay the histogram."""
    return distribution.kernel_density(_read_assets(spark, data_dir), _PRICE)


PRICE_DENSITY_SQL = f"""
WITH {_PRICES}, shape AS (
    SELECT count(*) AS n, min(price) AS low, max(price) - low AS span,
           stddev_samp(price) * pow(n, -0.2) AS h
    FROM prices HAVING span > 0
), grid AS (SELECT unnest(range(200))::INT AS point, * FROM shape),
curve AS (
    SELECT *, low + point * span / 199 AS x,
           (SELECT avg(exp(-pow((x - price) / h, 2) / 2)) FROM prices) / (h * sqrt(2 * pi())) AS raw
    FROM grid
)
SELECT point, x, if(raw < 1e-15, 0, raw) AS density, density * n * span / 30 AS scaled_count
FROM curve
"""


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles and box plot whiskers of purchase prices."""
    return distribution.box_stats(_read_assets(spark, data_dir), _PRICE)


PRICE_BOX_STATS_SQL = f"""
WITH {_QUARTILES}
SELECT q1, median, q3,
       least(q1, (SELECT min(price) FROM prices WHERE price >= low)) AS whisker_lo,
       greatest(q3, (SELECT max(price) FROM prices WHERE price <= high)) AS whisker_hi
FROM quartiles
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets whose purchase price is an outlier under the 1.5 * IQR rule."""
    return exploration.find_price_outliers(_read_assets(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
WITH {_QUARTILES}
SELECT asset_id, serial_number, device_category, asset_status, {_PRICE},
       CASE WHEN {_PRICE} < (SELECT low FROM quartiles) THEN 'low'
            WHEN {_PRICE} > (SELECT high FROM quartiles) THEN 'high' END AS side
FROM master_assets WHERE isfinite({_PRICE}) AND side IS NOT NULL
"""


def top_priced_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most expensive assets."""
    return exploration.get_most_expensive_assets(_read_assets(spark, data_dir))


TOP_PRICED_ASSETS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_PRICE} DESC, serial_number, device_category, asset_status)::INT
           AS rank_no,
       serial_number, device_category, {_PRICE}, asset_status
FROM master_assets WHERE NOT isnan({_PRICE}) QUALIFY rank_no <= 5
"""


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles overall and per category in a single pass."""
    quartiles = sketches.approx_quartiles(
        _read_assets(spark, data_dir), _PRICE, "device_category"
    )
    return quartiles.withColumnRenamed("value_count", "price_count")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the three master tables."""
    return profiling.union_with_label(
        {
            table: sketches.column_cardinality(read_table(spark, data_dir, table))
            for table in _MASTER_TABLES
        }
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct devices that checked in per day and per trailing 7-day window."""
    checkins = read_table(spark, data_dir, "enrollment_feed").where(is_checkin())
    event_date = utc_date(F.col("event_time"))
    serial_number = F.col("serial_number")
    counts = sketches.rolling_distinct(checkins, event_date, serial_number, days=7)
    return counts.toDF("activity_date", "daily_devices", "weekly_devices")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the event feed, such as placeholder serials and shared accounts."""
    feed = read_table(spark, data_dir, "enrollment_feed")
    return sketches.frequent_values(
        feed, ["serial_number", "primary_user"], HOT_KEY_SHARE
    )
