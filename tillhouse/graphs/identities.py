"""Identity resolution for customers with merged accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import stack
from tillhouse.plans.staging import drop_missing_ids
from tillhouse.scratch import pin
from tillhouse.sources.raw import read_table


def resolve_identities(raw_customers: DataFrame) -> DataFrame:
    """Label each customer id with its cluster's minimum id, customer id count and person id count.

    Only the few customer ids that map to several person ids create edges. Connected components
    therefore runs on person ids with just those edges, rather than on the whole table.
    """
    id_pairs = drop_missing_ids(raw_customers, "raw_customers").select(
        "customer_id", "customer_unique_id"
    )
    person_id = col("customer_unique_id")
    accounts = pin(
        id_pairs.groupBy("customer_id").agg(
            F.min(person_id).alias("node"),
            (F.min(person_id) < F.max(person_id)).alias("is_shared"),
        )
    )
    edges = lookup(id_pairs, accounts.filter("is_shared"), "customer_id", "inner")
    roots = find_connected_components(edges, "node", "customer_unique_id")

    linked = lookup(accounts.filter("node IS NOT NULL"), roots, "node")
    linked = linked.select("customer_id", coalesce("root", "node").alias("root"))
    # `roots` has a row for every person id in a cluster except the root, hence the + 1 below.
    clusters = stack([linked, roots]).groupBy("root")
    clusters = clusters.agg(
        F.min("customer_id").alias("cluster_id"),
        count("customer_id").alias("customer_ids"),
        (count("node") + 1).alias("person_ids"),
    )
    unlinked = accounts.filter("node IS NULL").selectExpr(
        "customer_id",
        "customer_id AS cluster_id",
        "1L AS customer_ids",
        "0L AS person_ids",
    )
    return lookup(linked, clusters, "root").drop("root").unionByName(unlinked)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by shared person ids."""
    return resolve_identities(read_table(spark, data_dir, "raw_customers"))
