"""Exact co-occurrence counts for item pairs that share at least two baskets.

Pair generation is quadratic in basket size, and one basket may hold a large fraction of all rows.
Items that occur in a single basket are therefore dropped first, and pairs are generated, in blocks,
only for baskets that are then within a size threshold. Oversized baskets are collected into a short
array per item, and their contribution to a pair's count is the size of the arrays' intersection.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    zeroifnull,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import repartition_evenly
from tillhouse.scratch import pin

# Baskets with up to this many rows are always cheap enough to expand into pairs.
SMALL_BASKET_SIZE = 256
# Approximate number of items per salted join key when self-joining a large group.
ITEMS_PER_SALT = 128
# Each block is one row that pairs this many of a basket's items with all subsequent items.
ITEMS_PER_BLOCK = 64


def find_cooccurring_pairs(
    rows: DataFrame,
    basket_col: str,
    item_col: str,
    small_basket_size: int = SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return one row per item pair (`item_a` < `item_b`) that co-occurs in at least two baskets.

    `baskets_both`, `baskets_a`, `baskets_b` and `baskets_all` count the baskets with both items,
    with each item, and in total. Duplicate rows count once.
    """
    members = rows.select(col(basket_col).alias("basket"), col(item_col).alias("item"))
    members = pin(members.distinct())
    basket_count = members.select("basket").distinct().count()
    item_counts = pin(members.groupBy("item").count().filter("count > 1"))
    members = pin(members.join(item_counts, "item", "left_semi"))
    basket_sizes = members.groupBy("basket").agg(count("*").alias("size"))
    size_bucket = ceil(log2("size"))
    histogram = {
        2**power: n for power, n in basket_sizes.groupBy(size_bucket).count().collect()
    }
    threshold = _basket_size_threshold(histogram, small_basket_size)
    if max(histogram, default=0) <= threshold:
        pairs = _count_cooccurrences(
            pairs_within(members, threshold <= SMALL_BASKET_SIZE)
        )
    else:
        pairs = _count_with_oversized(
            members, pin(basket_sizes.filter(col("size") > threshold))
        )

    pairs = pairs.filter("baskets_both > 1")
    for side in ("a", "b"):
        pairs = lookup(
            pairs, item_counts.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    count_exprs = (
        "baskets_both",
        "baskets_a",
        "baskets_b",
        f"{basket_count}L baskets_all",
    )
    return pairs.selectExpr("item_a", "item_b", *count_exprs)


def pairs_within(members: DataFrame, all_baskets_small: bool = False) -> DataFrame:
    """Return every `item` pair in each `basket` as `item_a` and `item_b`, with `met` set to 1.

    Baskets expand to far more rows than their size suggests, so they are spread across all
    partitions. Their blocks are also repartitioned unless `all_baskets_small` is set.
    """
    items = sort_array(collect_set("item")).alias("items")
    baskets = repartition_evenly(members, "basket").groupBy("basket").agg(items)
    block_starts = sequence(lit(1), F.size("items") - 1, lit(ITEMS_PER_BLOCK))
    blocks = baskets.filter("size(items) > 1").withColumn(
        "start", explode(block_starts)
    )
    blocks = blocks.withColumn("items", F.slice("items", col("start"), F.size("items")))
    item_a = posexplode(F.slice("items", 1, ITEMS_PER_BLOCK)).alias("place", "item_a")
    item_b = explode(F.slice("items", col("place") + 2, F.size("items"))).alias(
        "item_b"
    )
    exploded = (
        blocks if all_baskets_small else repartition_evenly(blocks, "basket", "start")
    ).select("items", item_a)
    return exploded.select("item_a", item_b, lit(1).alias("met"))


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Convert each pair to two directed edges: `node`, `neighbour`, `weight` and `node_baskets`."""
    return pairs.selectExpr("*", "explode(array(true, false)) AS forward").selectExpr(
        "IF(forward, item_a, item_b) AS node",
        "IF(forward, item_b, item_a) AS neighbour",
        "baskets_both AS weight",
        "IF(forward, baskets_a, baskets_b) AS node_baskets",
    )


def _basket_size_threshold(histogram: dict[int, int], small_basket_size: int) -> int:
    """Return the basket size above which there are fewer baskets than rows per basket.

    Above it, pairing an item with other baskets is cheaper than pairing it with other items. It
    also bounds expanded baskets and per-item arrays by about the square root of the row count.
    """
    cumulative_count = 0
    for size in sorted(histogram, reverse=True):
        cumulative_count += histogram[size]
        if cumulative_count >= size // 2:
            return max(size, small_basket_size)
    return small_basket_size


def _count_cooccurrences(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy("item_a", "item_b").agg(
        F.sum("met").alias("baskets_both")
    )


def _count_with_oversized(members: DataFrame, oversized: DataFrame) -> DataFrame:
    small, large = (
        lookup(members, oversized, "basket", how) for how in ("left_anti", "left_semi")
    )
    baskets_by_item = pin(
        large.groupBy("item").agg(sort_array(collect_set("basket")).alias("large"))
    )
    pairs = _count_cooccurrences(
        pairs_within(small).unionByName(_oversized_candidate_pairs(baskets_by_item))
    )
    for side in ("a", "b"):
        pairs = lookup(
            pairs, baskets_by_item.toDF(f"item_{side}", f"large_{side}"), f"item_{side}"
        )
    shared_count = zeroifnull(array_size(array_intersect("large_a", "large_b")))
    return pairs.withColumn("baskets_both", col("baskets_both") + shared_count)


def _oversized_candidate_pairs(baskets_by_item: DataFrame) -> DataFrame:
    """Return zero-count candidates that include every pair sharing two oversized baskets.

    Candidates come from pairwise basket intersections, in which every item pair qualifies. When
    many baskets are similar, the baskets themselves yield fewer pairs and are used instead.
    """
    intersections = _explode_pairs(baskets_by_item, "large", "one", "two").selectExpr(
        "item", "array(one, two) AS group"
    )
    baskets = baskets_by_item.selectExpr("item", "explode(large) AS group")
    members = min(intersections, baskets, key=_pairing_cost)
    salt_counts = members.groupBy("group").agg(
        ceil(count("*") / ITEMS_PER_SALT).alias("salts")
    )
    members = lookup(members, salt_counts, "group")
    left = members.selectExpr(
        "group", "pmod(hash(item), salts) AS salt", "item AS item_a"
    )
    right = members.selectExpr(
        "group", "explode(sequence(0, salts - 1)) AS salt", "item AS item_b"
    )
    candidates = repartition_evenly(left, "group", "salt").join(
        right, ["group", "salt"]
    )
    return candidates.filter("item_a < item_b").selectExpr(
        "item_a", "item_b", "0 AS met"
    )


def _pairing_cost(members: DataFrame) -> float:
    return (
        members.groupBy("group").count().agg(F.sum(F.pow("count", 2))).first()[0] or 0.0
    )


def _explode_pairs(
    df: DataFrame, array_col: str, earlier: str, later: str
) -> DataFrame:
    exploded = df.select("*", posexplode(array_col).alias("_place", earlier))
    remaining = F.slice(array_col, col("_place") + 2, F.size(array_col))
    return exploded.withColumn(later, explode(remaining)).drop("_place")
