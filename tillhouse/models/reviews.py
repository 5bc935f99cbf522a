"""Models that predict customer dissatisfaction from order features or review text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    ln,
    nullif,
    upper,
    when,
    zeroifnull,
)

from tillhouse.functions.parsing import read_score, read_time, stars
from tillhouse.functions.text import terms
from tillhouse.functions.times import PURCHASED_AT, timestamp_literal
from tillhouse.models import CUTOFF, learning
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import deduplicate_by_key, drop_null_keys
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.star import add_order_measures, add_summary
from tillhouse.reports.reviews import MESSAGE_COL
from tillhouse.scratch import resolve_output_path, pin
from tillhouse.sources.parquet import replace_table
from tillhouse.sources.raw import read_table

ORDER_FEATURES = (
    "is_late_delivery IS TRUE",
    "ln(1 + least(greatest(delivery_days - estimated_days, 0), 14))",
    "least(greatest(delivery_days, 0), 60)",
    "delivery_days IS NULL",
    "order_status IN ('created', 'approved')",
    "order_status IN ('processing', 'invoiced')",
    "order_status = 'shipped'",
    "order_status IN ('canceled', 'unavailable')",
    "ln(seller_count)",
)

# Smoothing prior: each term starts with this many average reviews, so rare terms get little weight.
PRIOR_REVIEWS = 10


def build_review_features(marketplace: Marketplace) -> DataFrame:
    """Return each order's features and its `is_low` label, which is null without a valid score."""
    seller_counts = marketplace.lines.groupBy("order_id").agg(
        expr("count(DISTINCT seller_id) seller_count")
    )
    orders = add_summary(
        add_summary(marketplace.orders, marketplace.review_summary), seller_counts
    )
    return add_order_measures(
        lookup(orders, marketplace.accounts, "customer_id", "left_semi")
    ).select(
        *("order_id", PURCHASED_AT, "order_status", "seller_count"),
        *("delivery_days", "estimated_days", "is_late_delivery"),
        (stars("review_score") <= 2).alias("is_low"),
    )


def tokenize_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return one row per dated review with a message, with its `terms` and `is_negative` label."""
    created_at = read_time("review_creation_date")
    valid_reviews = drop_null_keys(raw_reviews, ["review_id", "order_id", MESSAGE_COL])
    score = nullif(stars(read_score("review_score")), lit(3))
    return deduplicate_by_key(
        valid_reviews.filter(created_at.isNotNull()), ["review_id"]
    ).select(
        "review_id",
        created_at.alias("created_at"),
        (score < 3).alias("is_negative"),
        # Unlike lowercasing, uppercasing makes letters such as sharp s match their capitals (SS).
        terms(upper(MESSAGE_COL)).alias("terms"),
    )


def fit_sentiment(reviews: DataFrame) -> DataFrame:
    """Fit a naive Bayes model: the `weight` each `term` adds to the log-odds of a negative review.

    The empty term appears in every review and acts as the intercept. Weights are decimals, so
    their sum does not depend on summation order.
    """
    review_terms = drop_null_keys(reviews, ["is_negative"]).withColumn(
        "term", explode("terms")
    )
    count_exprs = count("*").alias("reviews"), count_if("is_negative").alias("negative")
    term_counts = pin(review_terms.groupBy("term").agg(*count_exprs))
    base_rate = term_counts.selectExpr(
        "(sum(negative) + 1) / (sum(reviews) + 2)"
    ).first()[0]
    prior = lit(base_rate).cast("double")
    smoothed_rate = (col("negative") + PRIOR_REVIEWS * prior) / (
        col("reviews") + PRIOR_REVIEWS
    )
    weight = _log_odds(smoothed_rate) - when(
        col("term") != "", _log_odds(prior)
    ).otherwise(0)
    return term_counts.select("term", weight.cast("decimal(8,6)").alias("weight"))


def predict_sentiment(reviews: DataFrame, weights: DataFrame) -> DataFrame:
    """Predict each review's `negativity`, from 0 to 1. Out-of-vocabulary terms are ignored."""
    weighted_terms = lookup(
        reviews.withColumn("term", explode("terms")), weights, "term"
    )
    negativity = zeroifnull(1 / (1 + exp(-F.sum("weight"))))
    return weighted_terms.groupBy("review_id", "is_negative").agg(
        negativity.alias("negativity")
    )


def low_review_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Predict the risk of a low score for orders from `cutoff` on, so support can act early."""
    marketplace = Marketplace.open(spark, data_dir)
    orders = pin(build_review_features(marketplace))
    is_new = col(PURCHASED_AT) >= timestamp_literal(cutoff)
    model = learning.fit_classifier(orders.filter(~is_new), ORDER_FEATURES, "is_low")
    learning.save_model(
        model, resolve_output_path(spark, output_dir, "low_review_model")
    )
    predictions = learning.predict(model, orders.filter(is_new), "risk")
    return predictions.select("order_id", "is_low", "risk")


def review_text_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Predict negativity from text alone for reviews from `cutoff` on, with or without a score."""
    reviews = pin(tokenize_reviews(read_table(spark, data_dir, "raw_reviews")))
    is_new = col("created_at") >= timestamp_literal(cutoff)
    path = resolve_output_path(spark, output_dir, "review_sentiment_model")
    weights = replace_table(fit_sentiment(reviews.filter(~is_new)), path)
    return predict_sentiment(reviews.filter(is_new), weights)


def _log_odds(probability: Column) -> Column:
    return ln(probability / (1 - probability))
