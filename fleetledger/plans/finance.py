"""Financial reports on fleet cost, book value and replacement budget."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.domain import DEFAULT_AS_OF, is_active
from fleetledger.functions.dates import date_range
from fleetledger.functions.numbers import total

DRILLDOWN_COLUMNS = ("campus", "device_category", "manufacturer")

_COST_COLUMNS = {
    "purchase_total": "purchase_price_usd",
    "replacement_total": "replacement_cost",
    "maintenance_total": "maintenance_cost",
}


def build_cost_aggregates() -> list[Column]:
    """Build the sum expressions for purchase, replacement and maintenance cost."""
    return [
        total(source_column).alias(name)
        for name, source_column in _COST_COLUMNS.items()
    ]


def build_cost_drilldown(assets: DataFrame) -> DataFrame:
    """Roll up asset counts and costs at each drill-down level; ``depth`` 0 is the grand total."""
    leaf_totals = assets.groupBy(*DRILLDOWN_COLUMNS).agg(
        F.count("*").alias("asset_count"), *build_cost_aggregates()
    )
    sum_exprs = [total(name).alias(name) for name in ("asset_count", *_COST_COLUMNS)]
    grouping_sets = [
        DRILLDOWN_COLUMNS[:depth] for depth in range(1, len(DRILLDOWN_COLUMNS) + 1)
    ]
    depth = (len(DRILLDOWN_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth")
    subtotals = leaf_totals.groupingSets(grouping_sets, *DRILLDOWN_COLUMNS).agg(
        depth, *sum_exprs
    )
    # A rollup over empty input returns no rows, so compute the grand total separately.
    grand_total = leaf_totals.agg(F.lit(0).alias("depth"), *sum_exprs)
    all_levels = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return all_levels.select("depth", *DRILLDOWN_COLUMNS, "asset_count", *_COST_COLUMNS)


def build_book_value_schedule(
    clean_assets: DataFrame, first_year: int = 2020, last_year: int = 2030
) -> DataFrame:
    """Compute year-end cost and book value per category using straight-line depreciation."""
    price = F.col("purchase_price_usd")
    rate = F.col("depreciation_rate")
    purchase_year = F.year("purchase_date")
    book_years = F.sequence(
        F.greatest(purchase_year, F.lit(first_year)), F.lit(last_year)
    )
    remaining_fraction = F.greatest(
        1 - rate * (F.col("book_year") - purchase_year), F.lit(0)
    )
    return (
        clean_assets.where(
            (price > 0) & rate.between(0, 1) & (purchase_year <= last_year)
        )
        .withColumn("book_year", F.explode(book_years))
        .groupBy("book_year", "device_category")
        .agg(
            F.count("*").alias("asset_count"),
            F.sum(price).alias("cost_total"),
            F.sum(price * remaining_fraction).alias("book_value"),
        )
    )


def forecast_replacements(
    clean_assets: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast the budget per campus and quarter to replace active assets at end of life.

    Overdue assets are assigned to the quarter containing ``as_of``.
    """
    quarter = F.trunc(F.greatest("eol_date", F.lit(as_of)), "quarter").alias(
        "quarter_start"
    )
    cumulative_window = Window.partitionBy("campus").orderBy("quarter_start")
    return (
        clean_assets.where(is_active() & F.col("eol_date").isNotNull())
        .groupBy("campus", quarter)
        .agg(
            F.count("*").alias("asset_count"),
            total("replacement_cost").alias("budget_usd"),
        )
        .withColumn("cumulative_usd", F.sum("budget_usd").over(cumulative_window))
    )


def compute_daily_fleet_size(
    clean_assets: DataFrame, first: date = date(2020, 1, 1), last: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count assets purchased, purchased to date and under warranty for each day in the range.

    To avoid exploding assets into one row per day, each asset emits an increment on its first day
    in the range and a decrement the day after its warranty ends. Running sums give the totals.
    """
    purchase_date = F.col("purchase_date")
    warranty_end = F.col("warranty_end_date")
    effective_date = F.greatest(purchase_date, F.lit(first))
    warranty_flag = F.when(warranty_end >= effective_date, 1).otherwise(0)

    def build_delta(day, purchase_delta, owned_delta, warranty_delta):
        fields = {
            "calendar_date": day,
            "bought": purchase_delta,
            "owned": owned_delta,
            "warranted": warranty_delta,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    deltas = clean_assets.where(purchase_date <= last).select(
        F.inline(
            F.array(
                build_delta(
                    effective_date,
                    (purchase_date >= first).cast("int"),
                    1,
                    warranty_flag,
                ),
                build_delta(F.date_add(warranty_end, 1), 0, 0, -warranty_flag),
            )
        )
    )
    date_spine = date_range(clean_assets.sparkSession, first, last, "calendar_date")
    cumulative_window = Window.orderBy("calendar_date")
    return (
        deltas.where(F.col("calendar_date").between(first, last))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("calendar_date")
        .agg(*(total(name).alias(name) for name in ("bought", "owned", "warranted")))
        .select(
            "calendar_date",
            "bought",
            F.sum("owned").over(cumulative_window).alias("bought_to_date"),
            F.sum("warranted").over(cumulative_window).alias("under_warranty"),
        )
    )
