"""Drivers of customer dissatisfaction. A low-scoring review has one or two stars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    lower,
    try_divide,
)

from tillhouse.functions.columns import true_rate
from tillhouse.functions.parsing import stars
from tillhouse.functions.text import terms
from tillhouse.functions.times import DELIVERED_AT, ESTIMATED_DELIVERY
from tillhouse.operators.rows import drop_null_keys
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.staging import stage_reviews
from tillhouse.plans.star import add_summary
from tillhouse.scratch import pin
from tillhouse.sources.raw import read_table

MESSAGE_COL = "review_comment_message"


def scores_by_delay(orders: DataFrame, review_summary: DataFrame) -> DataFrame:
    """Aggregate review scores by calendar days between the estimated and actual delivery dates."""
    orders_with_reviews = add_summary(
        drop_null_keys(orders, [DELIVERED_AT, ESTIMATED_DELIVERY]), review_summary
    )
    score = stars("review_score")
    return orders_with_reviews.groupBy(
        datediff(DELIVERED_AT, ESTIMATED_DELIVERY).alias("days_after_estimate")
    ).agg(
        count("*").alias("order_count"),
        count(score).alias("reviewed_orders"),
        avg(score).alias("mean_score"),
        true_rate(score <= 2).alias("low_share"),
    )


def compute_term_lift(raw_reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Compute each term's review count and the lift of its low-score rate over the overall rate."""
    reviews = stage_reviews(drop_null_keys(raw_reviews, [MESSAGE_COL]).distinct())
    score = col("review_score")
    term_stats = pin(
        reviews.filter(score.between(1, 5))
        .select(score, explode(terms(lower(MESSAGE_COL))).alias("term"))
        .groupBy("term")
        .agg(
            count("*").alias("review_count"),
            count_if(score <= 2).alias("low_count"),
            avg(score).alias("mean_score"),
        )
        .filter(col("review_count") >= min_reviews)
    )
    low_share = col("low_count") / col("review_count")
    baseline_share = term_stats.filter("term = ''").agg(F.max(low_share)).first()[0]
    lift = try_divide(low_share, lit(baseline_share).cast("double"))
    return term_stats.filter("term != ''").withColumn("low_lift", lift)


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores by delivery delay in days."""
    marketplace = Marketplace.open(spark, data_dir)
    return scores_by_delay(marketplace.orders, marketplace.review_summary)


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the low-score lift of each term that appears in at least five reviews."""
    return compute_term_lift(read_table(spark, data_dir, "raw_reviews"))
