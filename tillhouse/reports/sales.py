"""Sales and payments over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    to_date,
    try_divide,
    when,
    year,
)

from tillhouse.functions.columns import ALL, coalesce_unknown, total
from tillhouse.functions.times import PERIOD_COLUMNS, PURCHASED_AT, period_columns
from tillhouse.operators.calendar import fill_missing_days
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import flatten_arrays
from tillhouse.plans.marketplace import Marketplace

SALES_MEASURES = ("line_count", "revenue_cents", "freight_cents")


def sales_aggregates() -> list[Column]:
    """Return the aggregate expressions for `SALES_MEASURES`. Unparseable amounts count as 0."""
    aggregates = (count("*"), total("price_cents"), total("freight_cents"))
    return [expr.alias(name) for name, expr in zip(SALES_MEASURES, aggregates)]


def sum_aggregates(*column_names: str) -> list[Column]:
    """Return expressions that sum the given subtotal columns, preserving their names."""
    return [F.sum(name).alias(name) for name in column_names]


def sales_by_month(dated_sales: DataFrame) -> DataFrame:
    """Compute monthly totals with month-over-month and year-over-year revenue ratios."""
    shipments = dated_sales.withColumns(period_columns()).groupBy(
        *PERIOD_COLUMNS, "order_id", "seller_id"
    )
    monthly_totals = (
        shipments.agg(*sales_aggregates())
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            *sum_aggregates("line_count"),
            count_distinct("order_id").alias("order_count"),
            count_distinct("seller_id").alias("seller_count"),
            *sum_aggregates("revenue_cents", "freight_cents"),
        )
    )
    # Replicate each month so it can serve as the baseline 1 and 12 months later.
    lagged = monthly_totals.select(
        struct("*").alias("month"), explode(lit([0, 1, 12])).alias("lag")
    )
    target_month = (
        col("month.purchase_year") * 12 + col("month.purchase_month") + col("lag")
    )
    current, last_month, last_year = (
        F.max(F.expr(f"IF(lag = {n}, month, NULL)")) for n in (0, 1, 12)
    )
    baselines = {"ratio_to_last_month": last_month, "ratio_to_last_year": last_year}
    with_ratios = lagged.groupBy(target_month).agg(
        current.alias("own"),
        *(
            try_divide(current.revenue_cents, prior.revenue_cents).alias(name)
            for name, prior in baselines.items()
        ),
    )
    return with_ratios.filter(isnotnull("own")).select("own.*", *baselines)


def build_daily_sales_series(categorized_sales: DataFrame) -> DataFrame:
    """Build a daily series from each category's first sale to its last, with trailing revenue."""
    by_day = categorized_sales.groupBy(
        "category", to_date(PURCHASED_AT).alias("sale_date")
    )
    daily_totals = by_day.agg(*sales_aggregates()).drop("freight_cents")
    window = Window.partitionBy("category").orderBy("sale_date")
    trailing_revenue = {
        f"revenue_{num_days}d_cents": F.sum("revenue_cents").over(
            window.rowsBetween(1 - num_days, 0)
        )
        for num_days in (7, 28)
    }
    return fill_missing_days(daily_totals, "category", "sale_date").withColumns(
        trailing_revenue
    )


def build_sales_cube(
    categorized_sales: DataFrame, orders: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Aggregate sales over all eight grouping sets of year, category and seller state.

    Lines are pre-aggregated by order, category and state, then rolled up per order so that each
    order counts once per cell. An order belongs to one year, so counts are additive across years.
    """
    lines = lookup(
        categorized_sales, sellers.select("seller_id", "seller_state"), "seller_id"
    )
    state = coalesce_unknown("seller_state").alias("seller_state")
    subtotals = lines.groupBy("order_id", "category", state).agg(*sales_aggregates())
    order_years = orders.select("order_id", year(PURCHASED_AT).alias("year"))
    subtotals = subtotals.join(order_years, "order_id", "left")
    subtotals = subtotals.withColumns(
        {"year_label": coalesce_unknown("year"), "total_level": lit(0)}
    )

    group_cols = ("total_level", "year_label", "category", "seller_state")
    yearly_totals = (
        add_rollup_rows(add_rollup_rows(subtotals, "category", 2), "seller_state", 1)
        .groupBy("order_id", *group_cols)
        .agg(*sum_aggregates(*SALES_MEASURES))
        .groupBy(*group_cols)
        .agg(count("*").alias("order_count"), *sum_aggregates(*SALES_MEASURES))
    )
    measures = sum_aggregates(
        "line_count", "order_count", "revenue_cents", "freight_cents"
    )
    return (
        add_rollup_rows(yearly_totals, "year_label", 4)
        .groupBy(*group_cols)
        .agg(*measures)
    )


def add_rollup_rows(df: DataFrame, dimension: str, level: int) -> DataFrame:
    """Add a copy of each row with `dimension` set to 'all' and `level` added to `total_level`."""
    exploded = df.withColumn("_added", explode(lit([0, level])))
    rollup_cols = {
        dimension: when(col("_added") == 0, col(dimension)).otherwise(ALL),
        "total_level": col("total_level") + col("_added"),
    }
    return exploded.withColumns(rollup_cols).drop("_added")


def aggregate_monthly_payments(
    purchases: DataFrame, order_payments: DataFrame
) -> DataFrame:
    """Aggregate order count, share, value and instalments by month and payment type combination."""
    dated_purchases = purchases.withColumns(period_columns())
    with_payments = flatten_arrays(
        dated_purchases.join(order_payments, "order_id", "left")
    )
    order_count = count("*")
    return with_payments.groupBy(*PERIOD_COLUMNS, "payment_types").agg(
        order_count.alias("order_count"),
        (
            order_count / F.sum(order_count).over(Window.partitionBy(*PERIOD_COLUMNS))
        ).alias("month_share"),
        total("paid_cents").alias("paid_cents"),
        count_if(col("max_installments") > 1).alias("instalment_orders"),
        avg("max_installments").alias("mean_installments"),
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines, orders, active sellers, revenue and freight per month, with revenue growth."""
    return sales_by_month(Marketplace.open(spark, data_dir).dated_sales)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily sales per category, with trailing 7-day and 28-day revenue."""
    marketplace = Marketplace.open(spark, data_dir)
    return build_daily_sales_series(marketplace.with_category(marketplace.dated_sales))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute dashboard totals by purchase year, English category and seller state.

    `total_level` is a bitmask of the dimensions rolled up to 'all': year 4, category 2, state 1.
    """
    marketplace = Marketplace.open(spark, data_dir)
    sales = marketplace.with_category(marketplace.sales, english=True)
    return build_sales_cube(sales, marketplace.purchases, marketplace.seller_addresses)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly payment mix. For unpaid orders, `payment_types` is an empty string."""
    marketplace = Marketplace.open(spark, data_dir)
    return aggregate_monthly_payments(marketplace.purchases, marketplace.order_payments)
