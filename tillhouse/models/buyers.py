"""Repeat purchase propensity and customer segmentation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    datediff,
    greatest,
    lit,
    log1p,
    rint,
    to_date,
    when,
)

from tillhouse.functions.columns import total
from tillhouse.functions.times import PURCHASED_AT
from tillhouse.models import learning
from tillhouse.operators.kmeans import nearest_centroid, fit_centroids
from tillhouse.operators.rows import stack
from tillhouse.plans.marketplace import Marketplace
from tillhouse.reports.buyers import PERSON_ID_COL, compute_rfm_measures
from tillhouse.scratch import resolve_output_path, pin

PROPENSITY_CUTOFF = "2023-10-01"
HORIZON_DAYS = 90

HISTORY_FEATURES = (
    "ln(prior_orders)",
    "prior_orders > 1",
    "ln(1 + orders_last_year)",
    "ln(days_since_last)",
    "days_since_last",
    "ln(days_since_first)",
)

# Initial k-means centroid of each segment, as z-scores of recency, order count and spend.
INITIAL_SEGMENT_CENTROIDS = {
    "lapsed small spenders": (0.5, -0.4, -1.2),
    "lapsed large spenders": (0.5, -0.4, 0.4),
    "recent buyers": (-0.7, -0.4, -0.2),
    "newest buyers": (-2.5, -0.2, 0.0),
    "returning buyers": (0.0, 1.5, 1.0),
    "regulars": (-1.0, 4.0, 2.0),
}


def count_daily_orders(person_orders: DataFrame) -> DataFrame:
    """Return the order `count` per person and `day`."""
    return person_orders.groupBy(
        PERSON_ID_COL, to_date(PURCHASED_AT).alias("day")
    ).count()


def build_history_features(daily_orders: DataFrame, as_of_date: date) -> DataFrame:
    """Build history features and the `bought_again` label for buyers seen before `as_of_date`."""
    days_ago = datediff(lit(as_of_date), "day")
    order_count = col("count")
    features = daily_orders.groupBy(PERSON_ID_COL).agg(
        total(when(days_ago > 0, order_count)).alias("prior_orders"),
        total(when(days_ago.between(1, 365), order_count)).alias("orders_last_year"),
        F.min(when(days_ago > 0, days_ago)).alias("days_since_last"),
        F.max(days_ago).alias("days_since_first"),
        bool_or(days_ago.between(1 - HORIZON_DAYS, 0)).alias("bought_again"),
    )
    return features.filter("prior_orders > 0")


def segment_buyers(rfm_measures: DataFrame) -> DataFrame:
    """Cluster buyers with k-means on their standardised log RFM measures.

    The added `segment` column is numbered in the order of `INITIAL_SEGMENT_CENTROIDS`.
    """
    log_features = {
        f"{name}_scaled": log1p(greatest(name, lit(0)))
        for name in ("recency_days", "order_count", "paid_cents")
    }
    scaled = learning.add_z_scores(rfm_measures, log_features)
    feature_cols = list(log_features)
    # Fit centroids on a fine grid weighted by buyer count, so the fit scans the buyers only once.
    grid_cells = scaled.groupBy(
        *((rint(col(name) * 20) / 20).alias(name) for name in feature_cols)
    )
    initial_centroids = list(INITIAL_SEGMENT_CENTROIDS.values())
    centroids = fit_centroids(
        pin(grid_cells.count()),
        feature_cols,
        "count",
        initial_centroids,
        tolerance=0.03,
    )
    return scaled.withColumn("segment", nearest_centroid(feature_cols, centroids)).drop(
        *feature_cols
    )


def repeat_purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = PROPENSITY_CUTOFF,
) -> DataFrame:
    """Predict each existing buyer's probability of ordering again in the 90 days from `cutoff`.

    The model trains on snapshots taken one and two horizons earlier, whose labels were known by
    the cut-off.
    """
    daily_orders = pin(
        count_daily_orders(Marketplace.open(spark, data_dir).person_orders)
    )
    cutoff_date = date.fromisoformat(cutoff)
    examples = stack(
        build_history_features(daily_orders, cutoff_date - timedelta(HORIZON_DAYS * n))
        for n in (1, 2)
    )
    model = learning.fit_classifier(pin(examples), HISTORY_FEATURES, "bought_again")
    learning.save_model(
        model, resolve_output_path(spark, output_dir, "repeat_purchase_model")
    )
    scored = learning.predict(
        model, build_history_features(daily_orders, cutoff_date), "propensity"
    )
    return scored.select(PERSON_ID_COL, "prior_orders", "bought_again", "propensity")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into up to six segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(
        compute_rfm_measures(Marketplace.open(spark, data_dir).person_payments)
    )
