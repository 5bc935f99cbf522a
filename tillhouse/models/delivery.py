"""Predict delivery time and late delivery risk at checkout.

Delivery time depends on the slowest seller's handling time, the distance, and carrier delays in
the buyer's state. Seller and state cardinality is too high for one coefficient each, so their mean
delays are stored in lookup tables. A small linear model combines these with the promised time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from tillhouse.functions.distance import great_circle_km
from tillhouse.functions.parsing import read_time
from tillhouse.functions.times import (
    DELIVERED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    days_between,
    timestamp_literal,
)
from tillhouse.geo.places import with_coordinates, materialise_zip_centres
from tillhouse.models import CUTOFF, learning
from tillhouse.operators.joins import lookup
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.star import add_order_measures, add_summary
from tillhouse.scratch import resolve_output_path, pin
from tillhouse.sources import files
from tillhouse.sources.parquet import replace_table

Learner = Callable[[DataFrame, Sequence[str], str], PipelineModel]

# Smooth each mean delay with a pseudo-count of this many average orders.
PRIOR_ORDERS = 2

FEATURES = (
    "seller_delay",
    "state_delay",
    "distance_km",
    "promised_days",
    "deadline_days",
    "ln(seller_count)",
    f"month({PURCHASED_AT}) = 11 AND day({PURCHASED_AT}) >= 22",
)


@dataclass(frozen=True)
class Checkouts:
    """Orders with distance and deadline features, and one `shipments` row per order and seller."""

    orders: DataFrame
    shipments: DataFrame

    @classmethod
    def of(cls, marketplace: Marketplace) -> "Checkouts":
        """Build features for all orders with a known customer id, even those without line items."""
        zip_centres = materialise_zip_centres(marketplace.raw("raw_geolocation"))
        deadline = F.max(read_time("shipping_limit_date")).alias("deadline")
        shipments = pin(
            marketplace.lines.groupBy("order_id", "seller_id").agg(deadline)
        )
        origins = lookup(
            shipments,
            with_coordinates(marketplace.seller_addresses, zip_centres, "seller"),
            "seller_id",
        )
        shipment_summary = origins.groupBy("order_id").agg(
            expr("count(*) AS seller_count"),
            expr("max(deadline) AS deadline"),
            expr("array(min(seller_lat), max(seller_lat)) AS lat_range"),
            expr("array(min(seller_lng), max(seller_lng)) AS lng_range"),
        )
        customers = with_coordinates(marketplace.accounts, zip_centres, "customer")
        orders = lookup(
            add_summary(marketplace.order_timelines, shipment_summary),
            customers,
            "customer_id",
            "inner",
        )
        distance = great_circle_km(
            _farthest_seller_coordinate("lat"),
            _farthest_seller_coordinate("lng"),
            "customer_lat",
            "customer_lng",
        )
        order_features = add_order_measures(orders).select(
            *(
                "order_id",
                "customer_state",
                "seller_count",
                "delivery_days",
                "is_late_delivery",
            ),
            *(PURCHASED_AT, SHIPPED_AT, DELIVERED_AT),
            distance.alias("distance_km"),
            days_between(PURCHASED_AT, "deadline").alias("deadline_days"),
            days_between(PURCHASED_AT, ESTIMATED_DELIVERY).alias("promised_days"),
        )
        return cls(pin(order_features), shipments)


@dataclass(frozen=True)
class DeliveryModel:
    """Delay statistics per seller and state, and the pipeline that uses them as features."""

    sellers: DataFrame
    states: DataFrame
    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, train: Checkouts, learner: Learner, label: str, path: str
    ) -> "DeliveryModel":
        """Train on delivered orders to predict `label`, and save the model under `path`."""
        orders = _add_order_delays(train.orders)
        seller_orders = lookup(train.shipments, orders, "order_id", "inner")
        seller_stats = _write_delay_stats(
            seller_orders, "seller_id", "seller", files.join(path, "sellers")
        )
        state_stats = _write_delay_stats(
            orders, "customer_state", "state", files.join(path, "states")
        )
        examples = pin(
            _add_leave_one_out_delays(
                orders, train.shipments, seller_stats, state_stats
            )
        )
        pipeline = learning.save_model(
            learner(examples, FEATURES, label), files.join(path, "pipeline")
        )
        return cls(seller_stats, state_stats, pipeline)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DeliveryModel":
        """Load the model that `fit` saved under `path`."""
        seller_stats, state_stats = (
            spark.read.parquet(files.join(path, name)) for name in ("sellers", "states")
        )
        return cls(
            seller_stats, state_stats, PipelineModel.load(files.join(path, "pipeline"))
        )

    def predict(self, checkouts: Checkouts, output_col: str) -> DataFrame:
        """Score the orders into `output_col`, using only information available at checkout."""
        null_delays = dict.fromkeys(
            ("own_seller_delay", "own_state_delay"), lit(None).cast("double")
        )
        orders = checkouts.orders.withColumns(null_delays)
        features = _add_leave_one_out_delays(
            orders, checkouts.shipments, self.sellers, self.states
        )
        return learning.predict(self.pipeline, features, output_col)


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Predict the probability of missing the promised date for each order from `cutoff` on."""
    train, test = _train_test_split(
        Checkouts.of(Marketplace.open(spark, data_dir)), cutoff
    )
    path = resolve_output_path(spark, output_dir, "late_delivery_model")
    model = DeliveryModel.fit(train, learning.fit_classifier, "is_late_delivery", path)
    return model.predict(test, "risk").select("order_id", "is_late_delivery", "risk")


def delivery_days_estimate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Predict the delivery time in days for each order from `cutoff` on."""
    train, test = _train_test_split(
        Checkouts.of(Marketplace.open(spark, data_dir)), cutoff
    )
    path = resolve_output_path(spark, output_dir, "delivery_days_model")
    label = "IF(delivery_days >= 0, delivery_days, NULL)"
    model = DeliveryModel.fit(train, learning.fit_regressor, label, path)
    scored = model.predict(test, "predicted_days")
    return scored.select("order_id", "delivery_days", "predicted_days")


def _train_test_split(checkouts: Checkouts, cutoff: str) -> tuple[Checkouts, Checkouts]:
    """Split into orders delivered before `cutoff` (train) and placed on or after it (test)."""
    is_test = col(PURCHASED_AT) >= timestamp_literal(cutoff)
    train = checkouts.orders.filter(
        ~is_test & (col(DELIVERED_AT) < timestamp_literal(cutoff))
    )
    test = checkouts.orders.filter(is_test)
    return Checkouts(train, checkouts.shipments), Checkouts(test, checkouts.shipments)


def _farthest_seller_coordinate(axis: str) -> Column:
    """Return the seller latitude or longitude that is farthest from the customer's."""
    low, high = f"{axis}_range[0]", f"{axis}_range[1]"
    return expr(
        f"IF(customer_{axis} - {low} > {high} - customer_{axis}, {low}, {high})"
    )


def _add_order_delays(orders: DataFrame) -> DataFrame:
    """Add each order's handling and distance-adjusted transit delays, in days above average.

    Handling time is attributed to a seller only for single-seller orders.
    """
    has_valid_timeline = col(SHIPPED_AT).between(col(PURCHASED_AT), col(DELIVERED_AT))
    handling_days = when(
        has_valid_timeline & (col("seller_count") == 1),
        days_between(PURCHASED_AT, SHIPPED_AT),
    )
    transit_days = when(has_valid_timeline, days_between(SHIPPED_AT, DELIVERED_AT))
    km = col("distance_km")
    baseline = orders.agg(
        avg(handling_days),
        regr_intercept(transit_days, km),
        regr_slope(transit_days, km),
    )
    mean_handling_days, base_days, days_per_km = (
        value or 0.0 for value in baseline.first()
    )
    return orders.withColumns(
        {
            "own_seller_delay": handling_days - mean_handling_days,
            "own_state_delay": transit_days - base_days - days_per_km * km,
        }
    )


def _write_delay_stats(df: DataFrame, key: str, entity: str, path: str) -> DataFrame:
    """Write the smoothed mean delay and order count (including the prior) for each `key`."""
    delay_col = f"own_{entity}_delay"
    order_count = count("*") + PRIOR_ORDERS
    aggs = (F.sum(delay_col) / order_count).alias(f"{entity}_mean"), order_count.alias(
        f"{entity}_orders"
    )
    return replace_table(df.filter(isnotnull(delay_col)).groupBy(key).agg(*aggs), path)


def _add_leave_one_out_delays(
    orders: DataFrame,
    shipments: DataFrame,
    seller_stats: DataFrame,
    state_stats: DataFrame,
) -> DataFrame:
    """Add the mean delays of each order's slowest seller and destination state.

    The order's own delay is excluded from both means to prevent target leakage.
    """
    slowest_seller = lookup(shipments, seller_stats, "seller_id", "inner").groupBy(
        "order_id"
    )
    slowest_seller = slowest_seller.agg(
        *(F.max(name).alias(name) for name in ("seller_mean", "seller_orders"))
    )
    delay_exprs = (
        f"""coalesce(({entity}_mean * {entity}_orders - own_{entity}_delay) / ({entity}_orders - 1),
                     {entity}_mean, 0) AS {entity}_delay"""
        for entity in ("seller", "state")
    )
    return lookup(
        add_summary(orders, slowest_seller), state_stats, "customer_state"
    ).selectExpr("*", *delay_exprs)
