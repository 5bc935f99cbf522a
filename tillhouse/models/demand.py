"""Forecast weekly demand per category.

A single category's weekly sales are too noisy to show a trend, so the forecast is top-down: total
market demand is forecast first, then allocated by each category's share of recent sales.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from itertools import accumulate, combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_add,
    datediff,
    floor,
    lit,
    posexplode,
    when,
)

from tillhouse.functions.columns import total
from tillhouse.functions.times import PURCHASED_AT
from tillhouse.operators.joins import lookup
from tillhouse.plans.marketplace import Marketplace
from tillhouse.scratch import pin

FIRST_WEEK = "2023-09-04"
WEEKS_PER_YEAR = 52
# Half-life of the exponential decay, in weeks. Older sales are down-weighted but never dropped.
HALF_LIFE = 26


def forecast_market(units_by_week: Mapping[int, int], weeks: int) -> list[float]:
    """Forecast total units for weeks 0 to `weeks` - 1 from the history at negative week offsets.

    The trend is the recency-weighted median of pairwise slopes (Theil-Sen), which is robust to
    seasonal peaks. Missing weeks are zero-filled only within a year after a week with sales, so a
    mistyped date cannot add centuries of zeros.
    """
    active_weeks = {
        offset
        for week in units_by_week
        for offset in range(week, min(week + WEEKS_PER_YEAR, 0))
    }
    latest_week = max(active_weeks, default=-1)
    history = [
        (x, units_by_week.get(x, 0), 2 ** ((x - latest_week) / HALF_LIFE))
        for x in sorted(active_weeks)
    ]
    pairs = combinations(history if len(history) >= weeks else [], 2)
    slope = _weighted_median(
        ((y2 - y1) / (x2 - x1), w1 * w2) for (x1, y1, w1), (x2, y2, w2) in pairs
    )
    intercept = _weighted_median(
        (units - slope * week, weight) for week, units, weight in history
    )
    return [max(intercept + slope * week, 0.0) for week in range(weeks)]


def forecast_categories(
    sales: DataFrame, first_week: date, weeks: int = 8
) -> DataFrame:
    """Return weekly forecast and actual units per category from `first_week`, fitted on prior data.

    `sales` has one row per unit sold, with its `category` and purchase timestamp.
    """
    week, units = col("week"), col("count")
    week_offset = floor(datediff(PURCHASED_AT, lit(first_week)) / 7).alias("week")
    weekly_sales = pin(sales.groupBy("category", week_offset).count())
    market_history = dict(
        weekly_sales.filter(week < 0).groupBy("week").agg(F.sum(units)).collect()
    )

    decay = 2 ** (1 / HALF_LIFE)
    total_weight = (
        sum(count * decay**offset for offset, count in sorted(market_history.items()))
        or 1.0
    )
    category_stats = weekly_sales.groupBy("category").agg(
        bool_or(week < 0).alias("has_history"),
        (total(when(week < 0, units * F.pow(decay, week))) / total_weight).alias(
            "share"
        ),
        array(*(total(when(week == offset, units)) for offset in range(weeks))).alias(
            "actuals"
        ),
    )
    category_weeks = category_stats.filter("has_history").select(
        "*", posexplode("actuals")
    )
    market_forecast = lit(forecast_market(market_history, weeks))[col("pos")]
    return category_weeks.select(
        "category",
        date_add(lit(first_week), 7 * col("pos")).alias("week_start"),
        col("col").alias("actual_units"),
        (col("share") * market_forecast).alias("forecast_units"),
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = FIRST_WEEK
) -> DataFrame:
    """Forecast unit sales per category for the eight weeks starting at `cutoff`."""
    marketplace = Marketplace.open(spark, data_dir)
    product_categories = marketplace.product_categories.selectExpr(
        "product_id", "product_category_name AS category"
    )
    sales = lookup(
        marketplace.dated_sales,
        product_categories.filter("category IS NOT NULL"),
        "product_id",
        "inner",
    )
    return forecast_categories(sales, date.fromisoformat(cutoff))


def _weighted_median(weighted_values: Iterable[tuple[float, float]]) -> float:
    """Return the lower weighted median of (value, weight) pairs, or 0 for empty input."""
    sorted_pairs = sorted(weighted_values)
    cum_weights = list(accumulate(weight for _, weight in sorted_pairs))
    return next(
        (
            value
            for (value, _), cum_weight in zip(sorted_pairs, cum_weights)
            if 2 * cum_weight >= cum_weights[-1]
        ),
        0.0,
    )
