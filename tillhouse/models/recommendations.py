"""Recommend products using item-to-item co-purchase counts.

A candidate's score for a person is its maximum confidence, P(candidate | anchor), over the anchor
products that person bought. Candidates sharing fewer than two buyers with every anchor rank after
these, by popularity.

This avoids a cross join of persons and the catalogue. For someone who bought n products, the first
n + k entries of any ranked list contain k new ones, so reading to that depth gives the exact top k.

Pairs and candidates far outnumber purchases, so they use numeric surrogate keys instead of the ids.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    row_number,
    sequence,
    when,
)

from tillhouse.functions.times import PURCHASED_AT, timestamp_literal
from tillhouse.models import CUTOFF
from tillhouse.operators.joins import lookup
from tillhouse.operators.pairs import to_bidirectional_edges, find_cooccurring_pairs
from tillhouse.operators.rows import stack
from tillhouse.operators.running import group_and_order, sum_before
from tillhouse.plans.marketplace import Marketplace
from tillhouse.reports.buyers import PERSON_ID_COL
from tillhouse.scratch import pin

# Candidate lists are joined on rank buckets (`section`) that start at this size and keep doubling.
FIRST_BUCKET_SIZE = 16


def recommend(purchases: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the `top_k` products that each person in `purchases` has not yet bought."""
    distinct_purchases = pin(purchases.select(PERSON_ID_COL, "product_id").distinct())
    search_depths = distinct_purchases.groupBy(PERSON_ID_COL).agg(
        (count("*") + top_k).alias("depth")
    )
    persons = _numbered(search_depths, PERSON_ID_COL, "person")
    # Assign surrogate keys in product id order, so that both break ties the same way.
    catalogue = distinct_purchases.select("product_id").distinct().orderBy("product_id")
    products = _numbered(catalogue, "product_id", "product")
    interactions = lookup(
        lookup(distinct_purchases, persons, PERSON_ID_COL), products, "product_id"
    )
    interactions = pin(interactions.select("person", "product", "depth"))
    top_products = _top_products_per_person(
        interactions, persons.select("person", "depth"), top_k
    )
    recommendations = lookup(
        lookup(top_products, products, "product"), persons, "person"
    )
    return recommendations.select(PERSON_ID_COL, "place", "product_id")


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Recommend ten new products to everyone who bought something before `cutoff`."""
    marketplace = Marketplace.open(spark, data_dir)
    prior_orders = marketplace.person_orders.filter(
        col(PURCHASED_AT) < timestamp_literal(cutoff)
    )
    return recommend(lookup(marketplace.lines, prior_orders, "order_id", "inner"))


def _numbered(rows: DataFrame, key: str, number: str) -> DataFrame:
    """Add a monotonically increasing surrogate key column `number`, null where `key` is null.

    The result is materialised so that the generated keys stay stable.
    """
    with_ids = rows.withColumn(number, monotonically_increasing_id())
    return pin(with_ids.withColumn(number, when(isnotnull(key), col(number))))


def _top_products_per_person(
    interactions: DataFrame, persons: DataFrame, top_k: int
) -> DataFrame:
    """Return the `top_k` unpurchased products for each `person`, with their rank in `place`."""
    max_depth = persons.agg(F.max("depth")).first()[0] or 0
    candidate_lists = pin(
        _build_candidate_lists(interactions).filter(col("ahead") < max_depth)
    )

    person_anchors = interactions.withColumnRenamed("product", "anchor")
    popular = candidate_lists.filter("anchor IS NULL")
    # Broadcast the first popularity bucket, since it has a fixed size and joins to every person.
    top_popular = broadcast(popular.filter("section = 0"))
    candidates = stack(
        [
            _fetch_top_candidates(person_anchors, candidate_lists, "anchor"),
            _fetch_top_candidates(persons, top_popular),
            _fetch_top_candidates(persons, popular, from_section=1),
            interactions.select("person", "product", lit(math.inf).alias("score")),
        ]
    )
    scored = candidates.groupBy("person", "product").agg(F.max("score").alias("score"))
    # Spark applies the rank limit per task before the shuffle, so only top rows are shuffled.
    rank = row_number().over(
        Window.partitionBy("person").orderBy(desc("score"), "product")
    )
    ranked = scored.filter(col("score") < math.inf).withColumn("place", rank)
    return ranked.filter(col("place") <= top_k).select("person", "place", "product")


def _build_candidate_lists(interactions: DataFrame) -> DataFrame:
    """Rank co-purchased products per `anchor`, and all products by popularity under a null anchor.

    Popularity scores are negative, so they always rank below co-purchase scores.
    """
    co_purchased = to_bidirectional_edges(
        find_cooccurring_pairs(interactions, "person", "product")
    ).selectExpr(
        "node AS anchor", "neighbour AS product", "weight / node_baskets AS score"
    )
    popular = interactions.groupBy("product").agg((-1 / count("*")).alias("score"))
    candidate_lists = group_and_order(
        stack([co_purchased, popular]), ["anchor"], [desc("score"), "product"]
    )
    return candidate_lists.add(ahead=sum_before(lit(1))).rows.withColumn(
        "section", _rank_bucket("ahead")
    )


def _fetch_top_candidates(
    persons: DataFrame, candidate_lists: DataFrame, *keys: str, from_section: int = 0
) -> DataFrame:
    """Return each person's top `depth` entries per list, skipping buckets before `from_section`."""
    buckets = explode(sequence(lit(0), _rank_bucket("depth")))
    person_buckets = persons.withColumn("section", buckets).filter(
        col("section") >= from_section
    )
    candidates = lookup(person_buckets, candidate_lists, [*keys, "section"], "inner")
    return candidates.filter("ahead < depth").select("person", "product", "score")


def _rank_bucket(place: str) -> Column:
    return log2(col(place) / FIRST_BUCKET_SIZE + 1).cast("int")
