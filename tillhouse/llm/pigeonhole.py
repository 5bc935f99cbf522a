"""Hamming distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

The method is from Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Split the bits into
m partitions and give each a threshold of at least -1, such that they sum to distance - (m - 1).
Fingerprints within the distance then differ by no more than the threshold in at least one
partition. Thresholds are chosen per fingerprint to minimise the estimated number of candidates.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    from_json,
    lit,
    posexplode,
)

from tillhouse.llm.arrays import to_list_array, to_struct_array
from tillhouse.llm.frames import Shared, make_arrow_udf, materialise, aggregate_array
from tillhouse.operators.joins import lookup

_BITS = 64
_MAX_HISTOGRAM_BUCKETS = 1 << 16
_ESTIMATES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class BitPartition:
    """A subset of the fingerprint bits, with a histogram of its bucket sizes.

    Attributes:
        mask: The bit mask, as a signed integer like the fingerprints.
        full_keys: The masked values of the largest buckets, in ascending order.
        full_sizes: The sizes of those buckets.
        usual_size: The expected size of any other bucket.
    """

    mask: int
    full_keys: np.ndarray
    full_sizes: np.ndarray
    usual_size: float

    def costs(self, fingerprints: np.ndarray, threshold: int) -> np.ndarray:
        """Estimate each fingerprint's cost at this threshold: probes plus expected candidates."""
        flips = enumerate_bit_flips(self.mask, threshold)
        costs = np.full(len(fingerprints), len(flips) * (1 + self.usual_size))
        if len(flips) and len(self.full_keys):
            step = _ESTIMATES_PER_BATCH // len(flips) + 1
            for start in range(0, len(fingerprints), step):
                keys = (fingerprints[start : start + step, None] & self.mask) ^ flips
                indices = self.full_keys.searchsorted(keys) % len(self.full_keys)
                in_histogram = self.full_keys[indices] == keys
                costs[start : start + step] += (
                    self.full_sizes[indices] * in_histogram
                ).sum(axis=1)
        return costs


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_probe_cost: float | None = None
) -> DataFrame:
    """Return edges (`one`, `other`) with the same components as all pairs within `max_distance`.

    `fingerprints` must have one row per distinct `fingerprint`. Each probes the buckets within its
    thresholds, and the candidates are verified. A fingerprint whose minimum cost exceeds
    `max_probe_cost` lies in a dense cluster, where probing would compare all pairs. Such
    fingerprints stay in the index, and are linked to each other by `_find_edges_by_midpoint`, so
    `max_probe_cost` does not affect connectivity. It defaults to the cost of that fallback plus
    the cost of an average fingerprint.
    """
    count, cooccurrence = _bit_counts(fingerprints)
    uniform_costs = {
        m: _estimate_uniform_cost(count, m, max_distance)
        for m in range(1, min(max_distance + 1, _BITS) + 1)
    }
    num_parts = min(uniform_costs, key=uniform_costs.get)
    if max_probe_cost is None:
        max_probe_cost = uniform_costs[num_parts] + _hamming_ball_size(
            _BITS, max_distance - max_distance // 2
        )
    masks = partition_correlated_bits(count, cooccurrence, num_parts)
    keys = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    index = fingerprints.select("fingerprint", posexplode(keys).alias("part", "key"))
    broadcast_histograms = Shared(
        fingerprints.sparkSession, _build_partition_histograms(index, masks, count)
    )

    def choose_thresholds(values: pa.Array) -> pa.Array:
        costs = np.full((len(values), num_parts, max_distance + 2), np.inf)
        for part_id, part in enumerate(broadcast_histograms.value):
            for threshold in _get_feasible_thresholds(
                part.mask, max_distance, max_probe_cost
            ):
                costs[:, part_id, threshold + 1] = part.costs(
                    values.to_numpy(), threshold
                )
        thresholds, cost = optimise_thresholds(costs)
        sizes = np.full(len(values), num_parts)
        return to_struct_array(
            thresholds=to_list_array(thresholds.ravel(), sizes), cost=cost
        )

    return_type = "thresholds array<int>, cost double"
    thresholds_udf = make_arrow_udf(
        fingerprints.sparkSession, choose_thresholds, return_type
    )
    plans = materialise(fingerprints.withColumn("plan", thresholds_udf("fingerprint")))
    is_dense = col("plan.cost") > max_probe_cost

    flips = array(
        *(
            array(
                *(
                    _long_array_literal(enumerate_bit_flips(mask, t))
                    for t in _get_feasible_thresholds(
                        mask, max_distance, max_probe_cost
                    )
                )
            )
            for mask in masks
        )
    )
    part = col("part")
    query_fingerprint = col("fingerprint").alias("one")
    probes = (
        plans.filter(~is_dense)
        .select("fingerprint", posexplode("plan.thresholds").alias("part", "threshold"))
        .withColumn("flip", explode(flips[part][col("threshold") + 1]))
        .select(
            query_fingerprint, "part", keys[part].bitwiseXOR(col("flip")).alias("key")
        )
    )
    candidates = probes.join(
        index.withColumnRenamed("fingerprint", "other"), ["part", "key"]
    )
    verified = candidates.filter(
        expr("bit_count(one ^ other)").between(1, max_distance)
    )
    return verified.select("one", "other").union(
        _find_edges_by_midpoint(plans.filter(is_dense), max_distance)
    )


def partition_correlated_bits(
    count: int, cooccurrence: np.ndarray, num_parts: int
) -> list[int]:
    """Build masks of nearly equal width, greedily adding the most correlated bit to each.

    `cooccurrence[i, j]` is how many of the `count` fingerprints have both bits set. Grouping
    correlated bits skews the bucket sizes, which unequal thresholds can exploit.
    """
    means = cooccurrence.diagonal() / max(count, 1)
    stddevs = np.sqrt(means * (1 - means)).clip(1e-9)
    correlations = np.abs(
        cooccurrence / max(count, 1) - np.outer(means, means)
    ) / np.outer(stddevs, stddevs)
    unassigned, masks = list(range(_BITS)), []
    for width in map(len, np.array_split(range(_BITS), num_parts)):
        bits = []
        for _ in range(width):
            bits.append(
                unassigned.pop(
                    correlations[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        masks.append(int(np.bitwise_or.reduce(np.int64(1) << bits)))
    return masks


def optimise_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's optimal thresholds and their cost, by dynamic programming over partitions.

    `costs[row, part, budget]` is the cost of the threshold budget - 1. A row's budgets sum to the
    largest possible budget, which is the maximum distance plus 1.
    """
    num_rows, num_parts, num_budgets = costs.shape
    min_costs, choices = costs[:, 0], []
    for part in range(1, num_parts):
        total_costs = np.full((num_rows, num_budgets, num_budgets), np.inf)
        for budget in range(num_budgets):
            total_costs[:, budget:, budget] = (
                min_costs[:, : num_budgets - budget] + costs[:, part, budget, None]
            )
        min_costs = total_costs.min(axis=2)
        choices.append(total_costs.argmin(axis=2))

    allocated = np.empty((num_rows, num_parts), np.int32)
    remaining = np.full(num_rows, num_budgets - 1)
    for part in range(num_parts - 1, 0, -1):
        allocated[:, part] = choices[part - 1][np.arange(num_rows), remaining]
        remaining -= allocated[:, part]
    allocated[:, 0] = remaining
    return allocated - 1, min_costs[:, -1]


def enumerate_bit_flips(mask: int, max_flips: int) -> np.ndarray:
    """Return all submasks of `mask` with at most `max_flips` bits set."""
    bits = [1 << bit for bit in range(_BITS) if mask >> bit & 1]
    flips = [
        sum(subset)
        for size in range(max_flips + 1)
        for subset in combinations(bits, size)
    ]
    return np.array(flips, np.uint64).view(np.int64)


def _find_edges_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges with a fixed amount of work per fingerprint, regardless of cluster density.

    Two fingerprints are within `max_distance` if and only if they share a midpoint within half of
    it (rounded down for one and up for the other). Fingerprints within the smaller radius of a
    point are all near-duplicates of each other, so the minimum serves as their representative.
    """

    def explode_hamming_ball(radius: int, alias: str) -> DataFrame:
        flipped = fingerprints.withColumn(
            "flip", explode(_long_array_literal(enumerate_bit_flips(-1, radius)))
        )
        return flipped.selectExpr(
            "fingerprint ^ flip AS point", f"fingerprint AS {alias}"
        )

    representatives = (
        explode_hamming_ball(max_distance // 2, "other")
        .groupBy("point")
        .agg(F.min("other").alias("other"))
    )
    matches = lookup(
        explode_hamming_ball(max_distance - max_distance // 2, "one"),
        representatives,
        "point",
        "inner",
    )
    return matches.filter("one != other").select("one", "other")


def _bit_counts(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    def accumulate_products(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = np.ones((len(batch), _BITS + 1))
        bits[:, :_BITS] = (
            batch["fingerprint"].to_numpy()[:, None] >> np.arange(_BITS) & 1
        )
        totals += bits.T @ bits

    totals = aggregate_array(fingerprints, accumulate_products, _BITS + 1, _BITS + 1)
    return int(totals[-1, -1]), totals[:_BITS, :_BITS]


def _build_partition_histograms(
    index: DataFrame, masks: list[int], count: int
) -> list[BitPartition]:
    """Build end-biased histograms: exact sizes for the largest buckets, uniform for the rest."""
    mean_sizes = [count / 2 ** _popcount(mask) for mask in masks]
    buckets = index.groupBy("part", "key").count()
    hot_buckets = buckets.filter(col("count") > 2 * lit(mean_sizes)[col("part")] + 2)
    hot_buckets = (
        hot_buckets.orderBy(desc("count"), "part", "key")
        .limit(_MAX_HISTOGRAM_BUCKETS)
        .toArrow()
    )
    part_ids, keys, sizes = (values.to_numpy() for values in hot_buckets.sort_by("key"))
    return [
        BitPartition(m, keys[part_ids == p], sizes[part_ids == p], mean_sizes[p])
        for p, m in enumerate(masks)
    ]


def _estimate_uniform_cost(count: int, num_parts: int, max_distance: int) -> float:
    """Estimate the cost per fingerprint for `num_parts` partitions with uniform bucket sizes."""
    widths = map(len, np.array_split(range(_BITS), num_parts))
    budgets = map(len, np.array_split(range(max_distance + 1), num_parts))
    return sum(
        _hamming_ball_size(w, budget - 1) * (1 + count / 2**w)
        for w, budget in zip(widths, budgets)
    )


def _get_feasible_thresholds(
    mask: int, max_distance: int, max_probes: float
) -> list[int]:
    """Return the thresholds, starting at -1, that need at most `max_probes` probes."""
    return [
        t
        for t in range(-1, max_distance + 1)
        if _hamming_ball_size(_popcount(mask), t) <= max_probes
    ]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def _popcount(mask: int) -> int:
    return (mask % (1 << _BITS)).bit_count()


def _long_array_literal(values: np.ndarray) -> Column:
    return from_json(lit(str(values.tolist())), "array<long>")
