"""RFM and cohort retention reports. A buyer is one person across all their customer IDs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, trunc, unix_date

from tillhouse.functions.columns import total
from tillhouse.functions.times import PURCHASED_AT, month_index
from tillhouse.operators.running import percentile_rank, compute_order_statistics
from tillhouse.plans.marketplace import Marketplace
from tillhouse.scratch import pin

PERSON_ID_COL = "customer_unique_id"


def compute_rfm_measures(person_payments: DataFrame) -> DataFrame:
    """Compute recency in days, order count and cents paid per person.

    Recency is measured as of the latest purchase date in the dataset.
    """
    buyers = pin(
        person_payments.groupBy(PERSON_ID_COL).agg(
            F.max(unix_date(to_date(PURCHASED_AT))).alias("last_day"),
            count("*").alias("order_count"),
            total("paid_cents").alias("paid_cents"),
        )
    )
    as_of_day = lit(buyers.agg(F.max("last_day")).first()[0]).cast("int")
    recency = (as_of_day - col("last_day")).alias("recency_days")
    return buyers.select(PERSON_ID_COL, recency, "order_count", "paid_cents")


def score_buyers(measures: DataFrame) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the share of buyers with a strictly worse value.

    Each quintile boundary exceeded adds one point. Twelve exact boundaries determine all scores,
    which avoids a global ranking of buyers.
    """
    metrics = {
        "recency_score": -col("recency_days").cast("bigint"),
        "frequency_score": col("order_count"),
        "money_score": col("paid_cents"),
    }
    ranks = {f"p{percent}": percentile_rank(percent) for percent in (20, 40, 60, 80)}
    values = measures.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    boundaries = {
        row.score: row
        for row in compute_order_statistics(values, ["score"], "merit", ranks).collect()
    }
    scores = {}
    for name, metric in metrics.items():
        exceeded = (
            [metric > boundaries[name][label] for label in ranks] if boundaries else []
        )
        scores[name] = sum((flag.cast("int") for flag in exceeded), lit(1))
    return measures.withColumns(scores)


def compute_cohort_retention(person_orders: DataFrame) -> DataFrame:
    """Compute active buyers and retention rate by first-purchase month and months elapsed."""
    active = person_orders.groupBy(
        PERSON_ID_COL, trunc(PURCHASED_AT, "month").alias("month")
    ).count()
    # In both windows, a partition holds at most one row per month.
    active = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(PERSON_ID_COL))
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    buyer_count = count("*")
    cohort_size = F.max(buyer_count).over(Window.partitionBy("cohort_month"))
    return active.groupBy("cohort_month", months_since).agg(
        cohort_size.alias("cohort_size"),
        buyer_count.alias("active_buyers"),
        F.sum("count").alias("order_count"),
        (buyer_count / cohort_size).alias("retention"),
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value."""
    return score_buyers(
        compute_rfm_measures(Marketplace.open(spark, data_dir).person_payments)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for each cohort of first-time buyers."""
    return compute_cohort_retention(Marketplace.open(spark, data_dir).person_orders)
