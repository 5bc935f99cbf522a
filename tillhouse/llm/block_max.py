"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index.

The index is from Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011).
All posting lists are split into segments at the same example block boundaries, and each segment
stores its maximum weight. The dot product of the query weights and those maxima is an upper bound
on the score of any example in the block.
"""

import numpy as np

from tillhouse.llm.arrays import concat_ranges, find_runs


class BlockMaxIndex:
    """Inverted index of `count` examples, built from parallel arrays. Weights must be positive."""

    def __init__(
        self,
        example_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        count: int,
        block_size: int = 64,
    ) -> None:
        order = np.lexsort((example_ids, terms))
        blocks, offsets = np.divmod(example_ids[order], block_size)
        self._block_size = block_size
        self._block_count = count // block_size + 1
        self._places = offsets.astype(np.int32)
        self._weights = weights[order]
        # A segment holds the postings for one term in one block.
        self._starts, self._sizes = find_runs(
            terms[order].astype(np.int64) * self._block_count + blocks
        )
        self._terms, self._blocks = terms[order][self._starts], blocks[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of a query's top `k` examples by positive cosine similarity.

        Blocks are scored in descending order of upper bound, in batches that double in size, until
        no remaining block can reach the k-th score. Ties are broken by lowest example id.
        """
        starts = self._terms.searchsorted(terms)
        counts = self._terms.searchsorted(terms, "right") - starts
        segments = concat_ranges(starts, counts)
        query_weights = weights.repeat(counts)
        upper_bounds = np.bincount(
            self._blocks[segments],
            query_weights * self._maxima[segments],
            self._block_count,
        )
        block_order = (-upper_bounds).argsort(kind="stable")
        block_ranks = block_order.argsort()[self._blocks[segments]]

        top_ids = np.zeros(0, np.int64)
        cosines = np.zeros(0)
        num_scored = 0
        num_candidates = np.count_nonzero(upper_bounds)
        while num_scored < num_candidates:
            batch = block_order[num_scored : min(2 * num_scored + 4, num_candidates)]
            in_batch = (block_ranks >= num_scored) & (
                block_ranks < num_scored + len(batch)
            )
            scores = self._scores(
                segments[in_batch],
                query_weights[in_batch],
                block_ranks[in_batch] - num_scored,
            )
            hits = np.flatnonzero(
                scores >= cosines[-1] if len(top_ids) == k else scores
            )
            hit_ids = (
                batch[hits // self._block_size] * self._block_size
                + hits % self._block_size
            )
            top_ids = np.concatenate([top_ids, hit_ids])
            cosines = np.concatenate([cosines, scores[hits]])
            top_k = np.lexsort((top_ids, -cosines))[:k]
            top_ids = top_ids[top_k]
            cosines = cosines[top_k]
            num_scored = num_scored + len(batch)
            if len(top_ids) == k:
                num_candidates = np.count_nonzero(upper_bounds >= cosines[-1])
        return top_ids, cosines

    def _scores(
        self,
        segments: np.ndarray,
        query_weights: np.ndarray,
        batch_positions: np.ndarray,
    ) -> np.ndarray:
        """Sum scores in the same order as the upper bounds, so rounding cannot exceed a bound."""
        sizes = self._sizes[segments]
        postings = concat_ranges(self._starts[segments], sizes)
        score_indices = (batch_positions * self._block_size).repeat(
            sizes
        ) + self._places[postings]
        return np.bincount(
            score_indices, query_weights.repeat(sizes) * self._weights[postings]
        )
