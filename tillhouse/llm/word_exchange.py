"""Distributed exchange clustering of a full vocabulary, iterating over word bigrams kept in Spark.

As in Uszkoreit and Brants, "Distributed word clustering for large scale class-based language
modeling" (2008), tasks choose moves against shared class bigram counts, which are then recomputed.
Word id n belongs to block n % num_blocks, and one row holds all bigrams of a block's words. Only
the class bigram counts and class assignments (one byte per word for up to 255 classes) are
broadcast.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    segment_offsets,
    bytes_needed,
    runs_from_boundaries,
    to_flat_bytes,
    from_flat_bytes,
    batch_by_size,
    to_narrow_bytes,
    pack_integers,
    find_runs,
    to_struct_array,
    unpack_integers,
    from_narrow_bytes,
)
from tillhouse.llm.exchange import find_best_moves, log_likelihood, may_move

_ADJACENCY_TYPE = "struct<keys binary, counts binary>"
BIGRAM_BLOCKS_SCHEMA = f"block long, after {_ADJACENCY_TYPE}, before {_ADJACENCY_TYPE}"

# Apply only a fraction of the moves. Otherwise two neighbouring words could oscillate forever.
_MOVE_FRACTION = 0.8
_BLOCKS_PER_TASK = 128
# Computing gains in batches lets words reuse the same logarithms.
_WORD_BATCH_SIZE = 2048
# Counts are shuffled as single bytes, so larger counts are split across multiple entries.
_MAX_RUN_LENGTH = 255


class _MoveCandidates(NamedTuple):
    """Words in one block that may gain from a move, with their inputs to `find_best_moves`."""

    block: int
    places: np.ndarray
    contexts: tuple[np.ndarray, ...]


def build_bigram_blocks(word_ids: np.ndarray, num_blocks: int, id_limit: int) -> dict:
    """Encode the bigrams of a circular sequence of word ids as `BIGRAM_BLOCKS_SCHEMA` rows.

    Each bigram is listed under both of its words. All ids must be below `id_limit`, a multiple of
    `num_blocks`. A bigram's key is the word's index in its block times `id_limit`, plus the
    neighbouring word's id.
    """
    keys_per_block = id_limit // num_blocks * id_limit
    columns = {}
    key_bytes = bytes_needed(keys_per_block)
    base_keys = (
        word_ids % num_blocks * keys_per_block + word_ids // num_blocks * id_limit
    )
    for direction, shift in (("after", -1), ("before", 1)):
        keys = base_keys + np.roll(word_ids, shift)
        keys.sort()
        is_boundary = keys[1:] != keys[:-1]
        is_boundary[_MAX_RUN_LENGTH - 1 :: _MAX_RUN_LENGTH] = True
        starts, counts = runs_from_boundaries(is_boundary, len(keys))
        keys = keys[starts]
        block_ids = keys // keys_per_block
        keys -= block_ids * keys_per_block
        block_starts, lengths = find_runs(block_ids)
        columns[direction] = to_struct_array(
            keys=from_flat_bytes(to_narrow_bytes(keys, key_bytes), lengths * key_bytes),
            counts=from_flat_bytes(counts.astype(np.uint8), lengths),
        )
    return {"block": block_ids[block_starts], **columns}


def aggregate_bigram_blocks(
    partial_counts: DataFrame, num_blocks: int, id_limit: int
) -> DataFrame:
    """Aggregate partial counts into one row per block, with one entry per distinct bigram.

    `after` and `before` are adjacency lists: each word's degree, the neighbour ids and the bigram
    counts. `doubled` counts how often each word follows itself.
    """
    block_size = id_limit // num_blocks

    def aggregate_block(rows: pa.Table) -> pa.Table:
        row = {"block": rows["block"][:1]}
        for direction in ("after", "before"):
            keys, counts = (
                to_flat_bytes(part)[0]
                for part in rows[direction].combine_chunks().flatten()
            )
            keys, counts = _sum_counts_by_key(
                from_narrow_bytes(keys, bytes_needed(block_size * id_limit)), counts
            )
            word_idx = keys // id_limit
            neighbour_ids = keys - word_idx * id_limit
            packed_ids = to_narrow_bytes(
                neighbour_ids, bytes_needed(id_limit)
            ).tobytes()
            row[direction] = [
                [
                    pack_integers(np.bincount(word_idx)),
                    packed_ids,
                    pack_integers(counts),
                ]
            ]
        is_self_loop = neighbour_ids == word_idx * num_blocks + rows["block"][0].as_py()
        self_loops = np.bincount(
            word_idx[is_self_loop], counts[is_self_loop], block_size
        )
        return pa.table(row | {"doubled": [pack_integers(self_loops)]})

    schema = "block long, after array<binary>, before array<binary>, doubled binary"
    return partial_counts.groupBy("block").applyInArrow(aggregate_block, schema)


def run_exchange_clustering(
    bigrams: DataFrame,
    num_blocks: int,
    assignments: np.ndarray,
    num_classes: int,
    tolerance: float = 1e-4,
) -> tuple[np.ndarray, np.ndarray]:
    """Refine the word-to-class `assignments` and return them with the class bigram counts.

    Each iteration finds the best class for every word. Simultaneous moves can conflict, so the
    fraction applied is halved until the recomputed log-likelihood improves by `tolerance` nats per
    token. The search stops when the estimated gain of the remaining moves is below that threshold.
    Class 0 is reserved for the end marker.
    """
    dim = num_classes + 1
    sc = bigrams.sparkSession.sparkContext
    # Coalesce because tasks process one block at a time, and in every iteration the startup
    # overhead of a task is as high as the cost of many blocks.
    bigrams = bigrams.coalesce(
        max(sc.defaultParallelism, num_blocks // _BLOCKS_PER_TASK)
    )

    def count_partition(
        batches: Iterator[pa.RecordBatch], assignments: np.ndarray
    ) -> Iterator[dict]:
        totals = np.zeros(dim * dim)
        for row in (row for batch in batches for row in batch.to_pylist()):
            degrees, neighbour_ids, counts = _unpack_adjacency_lists(
                row["after"], len(assignments)
            )
            row_offsets = (
                assignments[row["block"] :: num_blocks][: len(degrees)].astype(np.int64)
                * dim
            )
            totals += np.bincount(
                row_offsets.repeat(degrees) + assignments.take(neighbour_ids),
                counts,
                len(totals),
            )
        yield {"pairs": [totals.tobytes()]}

    def propose_moves(
        batches: Iterator[pa.RecordBatch], assignments: np.ndarray
    ) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        slope_cache = {}
        candidates = (
            _find_move_candidates(
                row, num_blocks, assignments, class_bigrams, slope_cache
            )
            for row in rows
        )
        for candidate_batch in batch_by_size(
            candidates, lambda c: len(c.places), _WORD_BATCH_SIZE
        ):
            yield _compute_moves(
                candidate_batch, num_blocks, assignments, class_bigrams
            )

    def map_and_collect(
        func: Callable, df: DataFrame, assignments: np.ndarray, schema: str
    ) -> list:
        broadcast = sc.broadcast(assignments)
        try:
            return df.mapInArrow(
                lambda batches: map(pa.record_batch, func(batches, broadcast.value)),
                schema,
            ).collect()
        finally:
            broadcast.destroy()

    def count_class_bigrams(assignments: np.ndarray) -> np.ndarray:
        parts = map_and_collect(
            count_partition,
            bigrams.select("block", "after"),
            assignments,
            "pairs binary",
        )
        matrices = (np.frombuffer(part.pairs).reshape(dim, dim) for part in parts)
        return sum(matrices, np.zeros((dim, dim)))

    class_bigrams, rng = count_class_bigrams(assignments), np.random.default_rng(0)
    min_gain = tolerance * class_bigrams.sum()
    while True:
        moves = map_and_collect(
            propose_moves, bigrams, assignments, "block long, best binary, gain double"
        )
        proposed = assignments.copy()
        estimated_gain = math.fsum(row.gain for row in moves)
        for block, best_classes, _ in moves:
            proposed[block::num_blocks] = np.frombuffer(best_classes, assignments.dtype)
        changed_ids = np.flatnonzero(proposed != assignments)
        fraction = _MOVE_FRACTION
        rng.shuffle(changed_ids)
        while fraction * estimated_gain > min_gain:
            trial = assignments.copy()
            moved_ids = changed_ids[: math.ceil(fraction * len(changed_ids))]
            trial[moved_ids] = proposed[moved_ids]
            trial_bigrams = count_class_bigrams(trial)
            if log_likelihood(trial_bigrams) - log_likelihood(class_bigrams) > min_gain:
                assignments, class_bigrams = trial, trial_bigrams
                break
            fraction /= 2
        else:
            return assignments, class_bigrams


def _find_move_candidates(
    row: dict,
    num_blocks: int,
    assignments: np.ndarray,
    class_bigrams: np.ndarray,
    slope_cache: dict,
) -> _MoveCandidates:
    current_classes = assignments[row["block"] :: num_blocks].astype(np.int64)
    dim = len(class_bigrams)
    adjacency = [
        _unpack_adjacency_lists(row[direction], len(assignments))
        for direction in ("after", "before")
    ]
    # float32 represents integers exactly up to 2 ** 24.
    dtype = np.float32 if adjacency[0][2].sum() < 2**23 else np.float64
    context_counts = np.zeros((len(current_classes), 2 * dim), dtype)
    for offset, (degrees, neighbour_ids, counts) in zip((0, dim), adjacency):
        flat_idx = (np.arange(len(degrees)) * 2 * dim + offset).repeat(degrees)
        flat_idx += assignments.take(neighbour_ids)
        np.add.at(context_counts.ravel(), flat_idx, counts.astype(dtype))
    self_loops = unpack_integers(row["doubled"])[0].astype(float)

    word_idx = np.flatnonzero(
        (self_loops > 0)
        | may_move(class_bigrams, current_classes, context_counts, slope_cache)
    )
    contexts = [half.astype(float) for half in np.hsplit(context_counts[word_idx], 2)]
    for context in contexts:
        context[np.arange(len(word_idx)), current_classes[word_idx]] -= self_loops[
            word_idx
        ]
    return _MoveCandidates(
        row["block"],
        word_idx,
        (current_classes[word_idx], *contexts, self_loops[word_idx]),
    )


def _compute_moves(
    candidates: list[_MoveCandidates],
    num_blocks: int,
    assignments: np.ndarray,
    class_bigrams: np.ndarray,
) -> dict:
    """Return, per block, each word's best class and the sum of the moves' individual gains."""
    block_ids, word_indices, contexts = zip(*candidates)
    target_classes, gains = find_best_moves(
        class_bigrams, *map(np.concatenate, zip(*contexts))
    )
    split_points = segment_offsets(np.array([len(part) for part in word_indices]))[1:-1]
    best_classes = [assignments[block::num_blocks].copy() for block in block_ids]
    for classes, word_idx, targets in zip(
        best_classes, word_indices, np.split(target_classes, split_points)
    ):
        classes[word_idx] = targets
    return {
        "block": list(block_ids),
        "best": [classes.tobytes() for classes in best_classes],
        "gain": [float(part.sum()) for part in np.split(gains, split_points)],
    }


def _unpack_adjacency_lists(
    packed: list[bytes], id_limit: int
) -> tuple[np.ndarray, ...]:
    degrees, neighbour_ids, counts = packed
    neighbour_ids = from_narrow_bytes(neighbour_ids, bytes_needed(id_limit))
    return unpack_integers(degrees)[0], neighbour_ids, unpack_integers(counts)[0]


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the one-byte counts for each key."""
    packed = keys << 8 | counts
    packed.sort()
    keys = packed >> 8
    starts, _ = find_runs(keys)
    prefix_sums = segment_offsets(packed & 0xFF)
    return keys[starts], np.diff(prefix_sums[starts], append=prefix_sums[-1])
