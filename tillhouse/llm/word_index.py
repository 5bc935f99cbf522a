"""Exact k-nearest-neighbour search by TF-IDF cosine similarity, where few examples are marked.

Nearly all texts share some terms, so block-level bounds prune little. However, the neighbours only
matter if they include a marked example. Marked examples are therefore scored first, then the rest
in segments ("waves") of increasing size, stopping early once k of them outscore every marked
example. All terms are indexed, each identified by a 64-bit hash.
"""

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tillhouse.llm.arrays import segment_offsets, segment_ids, concat_ranges, find_runs
from tillhouse.llm.frames import materialise
from tillhouse.operators.rows import repartition_evenly
from tillhouse.scratch import temporary_pins

_FIRST_WAVE, _LARGEST_WAVE = 256, 4096


@dataclass(frozen=True)
class Vocabulary:
    """Sorted term `hashes` and their `idf`, whose extra last entry is for unknown terms."""

    hashes: np.ndarray
    idf: np.ndarray

    def vectors(self, tokens: pa.Array) -> tuple[np.ndarray, ...]:
        """Return sparse, L2-normalised TF-IDF vectors as sizes, term ids and weights.

        Out-of-vocabulary terms contribute only to the norm.
        """
        doc_ids, term_ids, counts = compute_term_frequencies(tokens, self.hashes)
        weights = np.sqrt(counts) * self.idf[term_ids]
        weights /= np.sqrt(np.bincount(doc_ids, weights**2))[doc_ids]
        in_vocab = term_ids >= 0
        sizes = np.bincount(doc_ids[in_vocab], minlength=len(tokens))
        return (
            sizes,
            term_ids[in_vocab].astype(np.int32),
            weights[in_vocab].astype(np.float32),
        )


class WordIndex:
    """Inverted index of example vectors arranged by `order`. The first `marked` are marked."""

    def __init__(self, vectors: pa.Table, order: np.ndarray, marked: int) -> None:
        self._marked, self._unmarked = (
            [
                _build_index_segment(vectors.take(chunk))
                for chunk in np.split(
                    indices, _segment_boundaries(len(indices), first_size)
                )
            ]
            for indices, first_size in (
                (order[:marked], _LARGEST_WAVE),
                (order[marked:], _FIRST_WAVE),
            )
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` examples with positive cosine similarity.

        Both arrays are empty if none of those examples is marked. Ties go to the earlier example.
        """
        segment_scores = [segment.cosines(terms, weights) for segment in self._marked]
        best_marked_score = max(
            (scores.max(initial=0) for scores in segment_scores), default=0
        )
        segments, num_closer = iter(self._unmarked), 0
        while best_marked_score > 0 and num_closer < k:
            if (segment := next(segments, None)) is None:
                scores = np.concatenate(segment_scores)
                limit = min(k, np.count_nonzero(scores))
                top_indices = np.flatnonzero(
                    scores >= np.partition(scores, -limit)[-limit]
                )
                top_indices = top_indices[
                    (-scores[top_indices]).argsort(kind="stable")[:limit]
                ]
                return top_indices, scores[top_indices]
            segment_scores.append(segment.cosines(terms, weights))
            num_closer += np.count_nonzero(segment_scores[-1] > best_marked_score)
        return np.zeros(0, np.int64), np.zeros(0)


class BroadcastWordIndex(WordIndex):
    """An index backed by broadcast segments, so it holds no vectors itself."""

    def __init__(
        self, marked: list["_SharedWave"], unmarked: list["_SharedWave"]
    ) -> None:
        self._marked, self._unmarked = marked, unmarked


def build_broadcast_word_index(
    vectors: DataFrame, marked_draws: np.ndarray, unmarked_draws: np.ndarray
) -> BroadcastWordIndex:
    """Build index segments from `vectors` on the executors and broadcast them one at a time.

    Examples flagged as `marked` come first, and each group is ordered by `draw` and `id`.
    `marked_draws` and `unmarked_draws` hold the sorted `draw` values of each group.
    """
    return BroadcastWordIndex(
        _broadcast_segments(vectors.filter("marked"), marked_draws, _LARGEST_WAVE),
        _broadcast_segments(vectors.filter("NOT marked"), unmarked_draws, _FIRST_WAVE),
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word as a signed integer."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words)
    ).view(np.int64)


def compute_term_frequencies(
    tokens: pa.Array, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return document ids, term ids and counts as parallel arrays.

    A term id is the term's index in `hashes`, or -1 if it is out of vocabulary.
    """
    encoded = tokens.flatten().dictionary_encode()
    token_hashes = word_hashes(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    order = token_hashes.argsort()
    term_ids = np.full(len(token_hashes), -1)
    if len(hashes):
        positions = hashes.searchsorted(token_hashes[order]).clip(max=len(hashes) - 1)
        term_ids[order] = np.where(
            hashes[positions] == token_hashes[order], positions, -1
        )
    non_empty = pc.binary_length(encoded.dictionary).to_numpy() > 0
    pairs = np.sort(
        (segment_ids(tokens.value_lengths().to_numpy()) << 32 | codes)[non_empty[codes]]
    )
    starts, counts = find_runs(pairs)
    return pairs[starts] >> 32, term_ids[pairs[starts] & 0xFFFFFFFF], counts


def _segment_boundaries(num_examples: int, first_size: int) -> list[int]:
    """Return the start offset of every segment after the first.

    Each segment is as large as all previous ones combined, capped at `_LARGEST_WAVE`.
    """
    boundaries, offset = [], first_size
    while offset < num_examples:
        boundaries.append(offset)
        offset += min(offset, _LARGEST_WAVE)
    return boundaries


def _broadcast_segments(
    vectors: DataFrame, draws: np.ndarray, first_size: int
) -> list["_SharedWave"]:
    def build_segment(group: pa.Table) -> pa.Table:
        segment = _build_index_segment(
            group.sort_by([("draw", "ascending"), ("id", "ascending")])
        )
        return pa.table(
            {"wave": group["wave"][:1], "arrays": [pickle.dumps(vars(segment))]}
        )

    def broadcast_segment(segment_df: DataFrame) -> _SharedWave:
        arrays = pickle.loads(
            segment_df.select("arrays").toArrow()["arrays"][0].as_buffer()
        )
        return _SharedWave(spark.sparkContext.broadcast(arrays))

    if not len(draws):
        return []
    spark = vectors.sparkSession
    starts = np.unique(
        draws[[0, *_segment_boundaries(len(draws), first_size)]]
    ).tolist()
    segment_start = coalesce(
        *(when(col("draw") >= start, start) for start in starts[::-1])
    )
    groups = repartition_evenly(
        vectors.withColumn("wave", segment_start.cast("long")), "wave"
    ).groupBy("wave")
    with temporary_pins(spark):
        segments = materialise(
            groups.applyInArrow(build_segment, "wave long, arrays binary")
        )
        return [
            broadcast_segment(segments.filter(col("wave") == start)) for start in starts
        ]


@dataclass(frozen=True)
class _IndexSegment:
    """Inverted index over `count` examples.

    `bounds` holds the offsets of each term's postings in `places` (example indices) and `weights`.
    """

    terms: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    count: int

    def cosines(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        if not len(self.terms):
            return np.zeros(self.count)
        positions = self.terms.searchsorted(terms)
        starts = self.bounds[positions]
        sizes = (
            self.bounds[positions + (self.terms.take(positions, mode="clip") == terms)]
            - starts
        )
        postings = concat_ranges(starts, sizes)
        products = weights.repeat(sizes) * self.weights.take(postings)
        return np.bincount(self.places.take(postings), products, self.count)


@dataclass(frozen=True)
class _SharedWave:
    """A broadcast index segment, loaded lazily on a worker when a search first reaches it."""

    arrays: Broadcast

    def cosines(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return _IndexSegment(**self.arrays.value).cosines(terms, weights)


def _build_index_segment(vectors: pa.Table) -> _IndexSegment:
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    doc_ids = segment_ids(pc.list_value_length(vectors["terms"]).to_numpy())
    order, count = terms.argsort(), len(vectors)
    starts, sizes = find_runs(terms[order])
    offsets = segment_offsets(sizes).astype(np.int32)
    doc_ids = doc_ids.astype(np.min_scalar_type(count))
    return _IndexSegment(
        terms[order[starts]], offsets, doc_ids[order], weights[order], count
    )
