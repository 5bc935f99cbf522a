"""Product revenue and price trend reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    ln,
    map_concat,
    map_values,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_date,
    trunc,
    try_divide,
    try_element_at,
    when,
)

from tillhouse.functions.times import PURCHASED_AT
from tillhouse.operators.running import group_sum, group_and_order, sum_before
from tillhouse.plans.marketplace import Marketplace
from tillhouse.reports.sales import sales_aggregates
from tillhouse.scratch import pin


def product_totals(sales: DataFrame) -> DataFrame:
    """Aggregate line count and revenue per product."""
    return sales.groupBy("product_id").agg(*sales_aggregates()).drop("freight_cents")


def rank_products_by_category(
    categorized_totals: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each category's `top_n` products by revenue, with their share of category revenue."""
    products = pin(categorized_totals)
    category_totals = products.groupBy("category").agg(
        F.sum("revenue_cents").alias("category_cents")
    )
    # Spark applies this limit per task before the shuffle, which avoids shuffling whole categories.
    window = Window.partitionBy("category").orderBy(desc("revenue_cents"), "product_id")
    top_products = products.withColumn("place", row_number().over(window)).filter(
        f"place <= {top_n}"
    )
    return top_products.join(category_totals, "category").select(
        "category",
        "place",
        "product_id",
        "line_count",
        "revenue_cents",
        try_divide("revenue_cents", "category_cents").alias("category_share"),
    )


def assign_abc_classes(totals: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign each an ABC class.

    The class is based on the cumulative revenue share of all higher-ranked products.
    """
    with_revenue = totals.select("product_id", "revenue_cents").filter(
        col("revenue_cents") > 0
    )
    ranked = group_and_order(
        with_revenue, [], [desc("revenue_cents"), "product_id"]
    ).add(
        ahead=sum_before(lit(1)),
        cents_ahead=sum_before("revenue_cents"),
        all_cents=group_sum("revenue_cents"),
    )
    prior_cents, total_cents = (
        col(name).cast("decimal(19,0)") for name in ("cents_ahead", "all_cents")
    )
    abc_class = when(prior_cents * 100 < total_cents * 80, "A").when(
        prior_cents * 100 < total_cents * 95, "B"
    )
    return ranked.rows.select(
        "product_id",
        "revenue_cents",
        (col("ahead") + 1).alias("place"),
        expr("(cents_ahead + revenue_cents) / all_cents").alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def find_price_changes(dated_sales: DataFrame) -> DataFrame:
    """Find dates when a seller's lowest price for a product differs from the previous sale date."""
    offer_keys = ("seller_id", "product_id")
    price = col("price_cents")
    daily = dated_sales.groupBy(*offer_keys, to_date(PURCHASED_AT).alias("change_date"))
    daily = daily.agg(F.min(when(price > 0, price)).alias("price_cents")).filter(
        price.isNotNull()
    )
    # Each window partition holds at most one row per day, even for high-volume offers.
    window = Window.partitionBy(*offer_keys).orderBy("change_date")
    lagged = daily.select(
        *offer_keys,
        "change_date",
        lag("change_date").over(window).alias("previous_date"),
        lag(price).over(window).alias("previous_cents"),
        price,
    )
    changes = lagged.filter(price != col("previous_cents"))
    return changes.withColumn("price_ratio", price / col("previous_cents"))


def price_index(categorized_sales: DataFrame, outlier_ratio: float = 50) -> DataFrame:
    """Compute a like-for-like price index (base 100) per category and month with a priced sale.

    Each offer (seller-product pair) is compared with its price in the last month it sold. That
    price ratio times the earlier month's index estimates the current index, and the index is the
    geometric mean of these estimates. Changes in product mix therefore do not affect the index,
    and no price change is counted twice. A month with no matched offers carries the previous index
    forward and is flagged with `is_break`.

    A price change by a factor of `outlier_ratio` or more, in either direction, suggests cents
    entered as whole currency units. Such offers are skipped and counted in `excluded_offers`.
    Pass infinity to include them.
    """
    offer_keys = ("category", "seller_id", "product_id")
    price = col("price_cents")
    month = trunc(PURCHASED_AT, "month").alias("sales_month")
    priced = categorized_sales.filter(price > 0)
    monthly = priced.groupBy(*offer_keys, month).agg(F.min(price).alias("low"))
    # A window partition holds one row per month; a category collects at most one per month pair.
    window = Window.partitionBy(*offer_keys).orderBy("sales_month")
    lagged = monthly.withColumns(
        {"since": lag("sales_month").over(window), "was": lag("low").over(window)}
    )
    is_outlier = greatest("low", "was") / least("low", "was") >= outlier_ratio
    log_ratio = when(~is_outlier, ln(col("low") / col("was")))
    links = lagged.groupBy("category", "sales_month", "since").agg(
        count(log_ratio).alias("offers"),
        F.sum(log_ratio).alias("change"),
        count_if(is_outlier).alias("excluded"),
    )
    by_month = links.groupBy("category", "sales_month").agg(
        expr("sum(offers) AS matched_offers"),
        expr("sum(excluded) AS excluded_offers"),
        expr(
            "collect_list((since, offers, change)) FILTER (WHERE offers > 0) AS links"
        ),
    )
    sorted_months = sort_array(collect_list(struct(*by_month.columns[1:]))).alias(
        "months"
    )
    series = by_month.groupBy("category").agg(sorted_months)
    initial_levels = create_map().cast("map<date, double>")
    series = series.withColumn(
        "levels", aggregate("months", initial_levels, _append_index_level)
    )
    return series.select("category", "levels", posexplode("months")).selectExpr(
        "category",
        "col.* EXCEPT (links)",
        "pos > 0 AND col.matched_offers = 0 AS is_break",
        "100 * exp(levels[col.sales_month]) AS price_index",
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by revenue in each category."""
    marketplace = Marketplace.open(spark, data_dir)
    return rank_products_by_category(
        marketplace.with_category(product_totals(marketplace.sales))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A (first 80% of revenue), B (next 15%) or C (the rest)."""
    return assign_abc_classes(product_totals(Marketplace.open(spark, data_dir).sales))


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive price changes per seller and product from the sales history."""
    return find_price_changes(Marketplace.open(spark, data_dir).dated_sales)


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a monthly like-for-like price index per category, controlling for product mix."""
    marketplace = Marketplace.open(spark, data_dir)
    return price_index(marketplace.with_category(marketplace.dated_sales))


def _append_index_level(levels: Column, month: Column) -> Column:
    """Add the next month to `levels`, a map from month to log index level."""

    def add_link(acc: Column, link: Column) -> Column:
        return acc + link["offers"] * levels[link["since"]] + link["change"]

    mean = try_divide(
        aggregate(month["links"], lit(0.0), add_link), month["matched_offers"]
    )
    level = coalesce(mean, try_element_at(map_values(levels), lit(-1)), lit(0.0))
    return map_concat(levels, create_map(month["sales_month"], level))
