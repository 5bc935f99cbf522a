"""Exact top-k search over integer vectors, with one KD-tree per shard.

Integer components make every score and bound exact, so pruning never drops a row because of
rounding error. Use `quantize` to convert embeddings to integer vectors.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.columns import ColumnOrName, column
from tillhouse.llm.arrays import segment_ids, segment_positions, find_runs
from tillhouse.llm.frames import map_batches, materialise
from tillhouse.operators.rows import repartition_evenly
from tillhouse.scratch import Relay

Metric = Literal["inner_product", "euclidean"]

_MIN_SCORE = -(1 << 63)
# The cumulative number of shards searched grows by this factor with each pass.
_GROWTH_FACTOR = 16
_HITS_SCHEMA = "query_id long, vec_id long, score long"
_TREE_ARRAYS = ("ids", "vectors", "leaf_bounds", "lows", "highs")


def quantize(embedding: ColumnOrName, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x). Null and non-finite values become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return transform(column(embedding), quantize_component)


class TopKAccumulator:
    """Tracks the running top `k` hits for each query in a block.

    Attributes:
        floors: Per-query score threshold. Rows that score lower cannot enter the top `k`.
        hits: Array of shape (3, n): query index within the block, candidate id and score.
    """

    def __init__(self, k: int, thresholds: np.ndarray) -> None:
        self.floors = thresholds.copy()
        self.hits = np.zeros((3, 0), np.int64)
        self._k = k
        self._last_ids = np.full(len(thresholds), np.iinfo(np.int64).max)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge in hits that outrank their query's k-th hit, and update the thresholds."""
        thresholds = self.floors[query_idx]
        is_better = (scores > thresholds) | (scores == thresholds) & (
            ids <= self._last_ids[query_idx]
        )
        if not is_better.any():
            return
        hits = np.hstack(
            [self.hits, [query_idx[is_better], ids[is_better], scores[is_better]]]
        )
        hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        ranks = segment_positions(find_runs(hits[0])[1])
        full_queries, kth_ids, kth_scores = hits[:, ranks == self._k - 1]
        self._last_ids[full_queries], self.floors[full_queries] = kth_ids, kth_scores
        self.hits = hits[:, ranks < self._k]


@dataclass(frozen=True)
class KdTree:
    """A KD-tree stored as a complete binary tree, where node n has children 2n + 1 and 2n + 2.

    Attributes:
        ids: Row ids, ordered by leaf.
        vectors: Row vectors, in the same order.
        leaf_bounds: Start offset of each leaf, followed by the end offset of the last leaf.
        lows: Per-component minimum of each node's bounding box.
        highs: Per-component maximum of each node's bounding box.
    """

    ids: np.ndarray
    vectors: np.ndarray
    leaf_bounds: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> "KdTree":
        """Build the tree level by level, splitting each node at the median of its widest axis."""
        level, lows, highs = [ids.argsort()], [], []
        while True:
            lows += [vectors[rows].min(axis=0) for rows in level]
            highs += [vectors[rows].max(axis=0) for rows in level]
            if len(level[0]) <= max(leaf_size, 2):
                break
            split_axes = np.argmax(
                np.subtract(highs[-len(level) :], lows[-len(level) :]), axis=1
            )
            ordered = (
                rows[vectors[rows, axis].argsort()]
                for rows, axis in zip(level, split_axes)
            )
            level = [half for rows in ordered for half in np.array_split(rows, 2)]
        order = np.concatenate(level)
        bounds = np.cumsum([0, *map(len, level)])
        return cls(ids[order], vectors[order], bounds, np.array(lows), np.array(highs))

    def search(
        self,
        queries: np.ndarray,
        metric: Metric,
        accumulator: TopKAccumulator,
        skipped_ids: np.ndarray | None,
    ) -> None:
        """Run a best-first search, passing rows that meet a query's threshold to `accumulator`.

        Queries traverse the tree as a batch, so each leaf costs one matrix product. A node is
        pruned for a query when its score upper bound is below that query's threshold.
        """
        queue, first_leaf = [], len(self.lows) // 2

        def enqueue(node: int, query_idx: np.ndarray) -> None:
            bounds = _score_upper_bounds(
                queries[query_idx], self.lows[node], self.highs[node], metric
            )
            heapq.heappush(queue, (-bounds.max(), node, query_idx, bounds))

        enqueue(0, np.arange(len(queries)))
        while queue:
            _, node, query_idx, bounds = heapq.heappop(queue)
            # A node whose bound equals the threshold may still win the tie with a smaller id.
            query_idx = query_idx[bounds >= accumulator.floors[query_idx]]
            if not len(query_idx):
                continue
            if node < first_leaf:
                enqueue(2 * node + 1, query_idx)
                enqueue(2 * node + 2, query_idx)
                continue
            leaf = slice(*self.leaf_bounds[node - first_leaf : node - first_leaf + 2])
            ids = self.ids[leaf]
            scores = _scores(queries[query_idx], self.vectors[leaf], metric)
            is_hit = scores >= accumulator.floors[query_idx, None]
            if skipped_ids is not None:
                is_hit &= ids != skipped_ids[query_idx, None]
            rows, cols = np.divmod(np.flatnonzero(is_hit), len(ids))
            accumulator.offer(query_idx[rows], ids[cols], scores[rows, cols])


def top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 10,
    metric: Metric = "inner_product",
    skip_own_id: bool = True,
    shard_size: int = 8192,
    leaf_size: int = 256,
    block_size: int = 512,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the inner product or the negative squared Euclidean distance. Candidates are
    hash-partitioned by integer id into shards of about `shard_size` rows, which spreads duplicate
    vectors across shards. Queries are grouped into blocks of about `block_size`. Each block
    searches one shard first and geometrically more in later passes, using each query's current
    k-th score as its pruning threshold for the next pass. Apart from ties, the hits emitted per
    query therefore grow only logarithmically with the number of shards. The size parameters do
    not affect the result.

    Ties go to the smaller id, and a query returns fewer than `k` rows only if there are too few
    candidates. Rows with a null id, vector or component are dropped. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Shorter vectors are zero-padded. Other columns
    are ignored. Empty input returns an empty DataFrame. Raises ValueError if components are large
    enough to overflow a score.
    """
    if metric not in ("inner_product", "euclidean") or k < 1:
        raise ValueError(
            "metric must be 'inner_product' or 'euclidean', and k at least 1"
        )
    candidate_df, query_df = (
        materialise(_clean_vectors(df, id_col, vector_col))
        for df in (candidates, queries)
    )
    dim = _validate_dimension(candidate_df.union(query_df))
    num_shards = candidate_df.count() // shard_size + 1
    num_blocks = query_df.count() // block_size + 1

    def build_tree(shard: pa.Table) -> pa.Table:
        vectors = _to_matrix(shard["vector"].combine_chunks(), dim)
        tree = KdTree.build(shard["id"].to_numpy(), vectors, leaf_size)
        arrays = {name: [getattr(tree, name).tobytes()] for name in _TREE_ARRAYS}
        return pa.table({"shard": shard["shard"][:1], **arrays})

    def search_trees(batch: pa.RecordBatch) -> Iterator[dict]:
        for row, block in enumerate(batch["queries"]):
            ids, vectors, thresholds = block.values.flatten()
            ids = ids.to_numpy()
            accumulator = TopKAccumulator(
                k, thresholds.fill_null(_MIN_SCORE).to_numpy()
            )
            tree = _read_tree(batch, row, dim)
            tree.search(
                _to_matrix(vectors, dim),
                metric,
                accumulator,
                ids if skip_own_id else None,
            )
            query_idx, hit_ids, scores = accumulator.hits
            yield {"query_id": ids[query_idx], "vec_id": hit_ids, "score": scores}

    shard = pmod(xxhash64("id"), lit(num_shards))
    block = pmod(F.hash("id"), lit(num_blocks))
    schema = ", ".join(["shard long", *(f"{name} binary" for name in _TREE_ARRAYS)])
    trees = materialise(
        candidate_df.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(build_tree, schema)
    )
    queries_agg = collect_list(struct("id", "vector", "floor")).alias("queries")

    empty_hits = query_df.selectExpr(
        "id AS query_id", "id AS vec_id", "0L AS score"
    ).filter("false")
    top_hits = _rank_hits(empty_hits, k)
    start_step = 0
    checkpointer = Relay()
    while start_step < num_shards:
        end_step = min(start_step * _GROWTH_FACTOR + 1, num_shards)
        thresholds = top_hits.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        query_blocks = (
            query_df.join(thresholds, "id", "left")
            .groupBy(block.cast("long").alias("block"))
            .agg(queries_agg)
            .withColumn("step", explode(sequence(lit(start_step), lit(end_step - 1))))
            .select(
                ((col("block") + col("step")) % num_shards).alias("shard"), "queries"
            )
        )
        joined_df = repartition_evenly(query_blocks, "shard").join(
            repartition_evenly(trees, "shard"), "shard"
        )
        hits = map_batches(joined_df, search_trees, _HITS_SCHEMA).union(
            top_hits.drop("rank")
        )
        top_hits = materialise(_rank_hits(hits, k), checkpointer)
        start_step = end_step
    return top_hits


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per query. Spark applies the limit per task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    if "int" not in df.schema[vector_col].dataType.simpleString():
        raise TypeError(f"{vector_col} must hold integers. Use quantize to make them.")
    rows = df.select(
        column(id_col).cast("long"), column(vector_col).cast("array<long>")
    )
    is_valid = "id IS NOT NULL AND forall(vector, component -> component IS NOT NULL)"
    return (
        rows.toDF("id", "vector")
        .filter(is_valid)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _validate_dimension(rows: DataFrame) -> int:
    """Return the maximum vector length, raising ValueError if a score could overflow."""
    dim, min_value, max_value = rows.selectExpr(
        "greatest(max(size(vector)), 1)",
        "least(min(array_min(vector)), 0)",
        "greatest(max(array_max(vector)), 0)",
    ).first()
    if dim * (max_value - min_value) ** 2 >= 1 << 63:
        raise ValueError(
            f"Components from {min_value} to {max_value} could overflow a 64-bit score"
        )
    return dim


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), dim), np.int64)
    matrix[segment_ids(sizes), segment_positions(sizes)] = vectors.flatten().to_numpy()
    return matrix


def _read_tree(batch: pa.RecordBatch, row: int, dim: int) -> KdTree:
    arrays = {
        name: np.frombuffer(batch[name][row].as_py(), np.int64) for name in _TREE_ARRAYS
    }
    matrices = {
        name: arrays[name].reshape(-1, dim) for name in ("vectors", "lows", "highs")
    }
    return KdTree(**arrays | matrices)


def _score_upper_bounds(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray, metric: Metric
) -> np.ndarray:
    """Return each query's maximum possible score within the bounding box."""
    if metric == "inner_product":
        return queries.clip(min=0) @ high + queries.clip(max=0) @ low
    return -np.square(queries - queries.clip(low, high)).sum(axis=1)


def _scores(queries: np.ndarray, points: np.ndarray, metric: Metric) -> np.ndarray:
    """Score all query-point pairs, using faster float64 products when exact (below 2 ** 53)."""
    max_product = (
        queries.shape[1] * int(np.abs(queries).max()) * int(np.abs(points).max())
    )
    dtype = np.float64 if max_product < 1 << 53 else np.int64
    products = (queries.astype(dtype) @ points.astype(dtype).T).astype(np.int64)
    if metric == "inner_product":
        return products
    return (
        2 * products
        - np.square(queries).sum(axis=1)[:, None]
        - np.square(points).sum(axis=1)
    )
