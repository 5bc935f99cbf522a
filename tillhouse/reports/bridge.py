"""Month-over-month revenue bridge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    lit,
    to_date,
    trunc,
    when,
)

from tillhouse.functions.columns import total
from tillhouse.functions.times import PURCHASED_AT
from tillhouse.plans.marketplace import Marketplace
from tillhouse.scratch import pin

# Change in units at the previous month's mean price. Integer division keeps the rounding exact.
_VOLUME_EFFECT_SQL = """
    bigint(sign(units - units_before) * sign(cents_before)) * (
        (2 * abs(CAST(cents_before AS decimal(19)) * (units - units_before)) + units_before)
        DIV (2 * nullif(units_before, 0))
    )
"""


def compute_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose the month-over-month revenue change for each category.

    `sales` holds dated order lines with a `category`. An offer is a seller-product pair, and lines
    without a price are skipped. A category that stops selling gets a row for the next month with
    all its revenue lost, unless that month is after the last sale across all categories.
    """
    offers = _align_offers_with_previous_month(sales.filter("price_cents IS NOT NULL"))
    is_sold = col("units") > 0
    was_sold = col("units_before") > 0
    volume_effect = expr(_VOLUME_EFFECT_SQL)
    delta = col("cents") - col("cents_before")
    monthly = pin(
        offers.groupBy("category", "month_start").agg(
            total("cents_before").alias("previous_cents"),
            total(when(~was_sold, delta)).alias("gained_cents"),
            total(when(~is_sold, -delta)).alias("lost_cents"),
            total(when(is_sold & was_sold, volume_effect)).alias("volume_effect_cents"),
            total(when(is_sold & was_sold, delta - volume_effect)).alias(
                "price_effect_cents"
            ),
            total("cents").alias("revenue_cents"),
            bool_or(is_sold).alias("has_sales"),
        )
    )
    last_month = monthly.filter("has_sales").agg(F.max("month_start")).scalar()
    return monthly.filter(col("month_start") <= last_month).drop("has_sales")


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's monthly revenue change into gained and lost offers, volume and price.

    Revenue = previous revenue + gained - lost + volume effect + price effect.
    """
    marketplace = Marketplace.open(spark, data_dir)
    return compute_revenue_bridge(marketplace.with_category(marketplace.dated_sales))


def _align_offers_with_previous_month(sales: DataFrame) -> DataFrame:
    """Aggregate each offer's units and revenue for the current and previous month.

    Each line is exploded into its own month and the next, so only one shuffle is needed.
    """
    exploded = sales.withColumn("months_on", explode(array(lit(0), lit(1))))
    month = add_months(trunc(to_date(PURCHASED_AT), "month"), "months_on").alias(
        "month_start"
    )
    is_current = col("months_on") == 0
    price = col("price_cents")
    return exploded.groupBy("category", "seller_id", "product_id", month).agg(
        count_if(is_current).alias("units"),
        count_if(~is_current).alias("units_before"),
        total(when(is_current, price)).alias("cents"),
        total(when(~is_current, price)).alias("cents_before"),
    )
