"""Attribute delivery delays to sellers and destination states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from tillhouse.operators.joins import lookup
from tillhouse.operators.linear import solve_conjugate_gradient, solve_schur_complement
from tillhouse.plans.marketplace import Marketplace
from tillhouse.scratch import pin

# Convergence tolerance for each effect's residual, in days per shipment.
TOLERANCE_DAYS = 1e-10
# Use the direct solver for up to this many states, and the iterative solver above that.
STATE_COUNT_THRESHOLD = 100


def fit_delay_effects(
    lines: DataFrame,
    customer_orders: DataFrame,
    penalty: float = 10,
    max_direct_states: int = STATE_COUNT_THRESHOLD,
) -> DataFrame:
    """Fit delivery days as the overall mean plus one effect per seller and one per state.

    Uses ridge regression with L2 strength `penalty`, which shrinks sellers with few shipments
    towards the mean. `adjusted_days` is the overall mean plus the seller's or state's effect.
    """
    delivered = customer_orders.filter(
        "customer_state IS NOT NULL AND delivery_days >= 0"
    )
    shipments = lines.select("order_id", "seller_id").distinct()
    routes = pin(
        lookup(shipments, delivered, "order_id", "inner")
        .groupBy("seller_id", "customer_state")
        .agg(count("*").alias("coefficient"), F.sum("delivery_days").alias("days"))
    )
    mean = lit(routes.agg(F.sum("days") / F.sum("coefficient")).first()[0]).cast(
        "double"
    )
    edges = routes.selectExpr(
        """stack(2, 'seller', seller_id, 'state:' || customer_state,
                    'state', customer_state, 'seller:' || seller_id)
           AS (factor, member, neighbour)""",
        "coefficient",
        "days",
    ).withColumn("node", concat_ws(":", "factor", "member"))
    shipment_count = F.sum("coefficient")
    total_days = F.sum("days")
    nodes = edges.groupBy("node", "factor", "member").agg(
        shipment_count.alias("shipments"),
        (total_days / shipment_count).alias("mean_days"),
        (shipment_count + penalty).alias("diagonal"),
        (total_days - shipment_count * mean).alias("target"),
    )
    states = (
        nodes.filter("factor = 'state'").orderBy("node").take(max_direct_states + 1)
    )
    if 0 < len(states) <= max_direct_states:
        effects = solve_schur_complement(nodes, edges, states)
    else:
        effects = solve_conjugate_gradient(nodes, edges, TOLERANCE_DAYS)
    adjusted_days = (mean + col("solution")).alias("adjusted_days")
    return effects.select("factor", "member", "shipments", "mean_days", adjusted_days)


def delivery_delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery time per seller and per state, controlling for the other factor."""
    marketplace = Marketplace.open(spark, data_dir)
    return fit_delay_effects(marketplace.lines, marketplace.customer_orders)
