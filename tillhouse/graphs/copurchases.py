"""Co-purchase graph of products bought together in at least two orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.operators.communities import find_communities
from tillhouse.operators.joins import lookup
from tillhouse.operators.pagerank import pagerank
from tillhouse.operators.pairs import to_bidirectional_edges, find_cooccurring_pairs
from tillhouse.plans.marketplace import Marketplace
from tillhouse.scratch import pin


def compute_product_pairs(lines: DataFrame) -> DataFrame:
    """Compute order counts, confidence in both directions and lift for each product pair."""
    return find_cooccurring_pairs(lines, "order_id", "product_id").selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets_both AS orders_both",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "baskets_both / baskets_a AS confidence_a_to_b",
        "baskets_both / baskets_b AS confidence_b_to_a",
        "double(baskets_both) * baskets_all / (double(baskets_a) * baskets_b) AS lift",
    )


def build_product_graph(lines: DataFrame) -> DataFrame:
    """Materialise product pairs as bidirectional edges weighted by shared order count."""
    return pin(
        to_bidirectional_edges(
            find_cooccurring_pairs(lines, "order_id", "product_id")
        ).drop("node_baskets")
    )


def detect_product_communities(edges: DataFrame) -> DataFrame:
    """Label each product with its community's id (the minimum product id) and size."""
    members = find_communities(edges)
    communities = members.groupBy("community").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    labelled = lookup(members, communities, "community").drop("community")
    return labelled.withColumnRenamed("node", "product_id")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product pairs that share orders, as candidates for bundles and cross-selling."""
    return compute_product_pairs(Marketplace.open(spark, data_dir).lines)


def copurchase_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's centrality in the co-purchase graph using weighted PageRank."""
    edges = build_product_graph(Marketplace.open(spark, data_dir).lines)
    return pagerank(edges).withColumnRenamed("node", "product_id")


def copurchase_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of frequently co-purchased products to display together."""
    return detect_product_communities(
        build_product_graph(Marketplace.open(spark, data_dir).lines)
    )
