"""Exchange clustering on a bigram count matrix.

Follows Martin, Liermann and Ney, "Algorithms for bigram and trigram word clustering" (1998). The
objective is the log-likelihood of the Brown et al. class model. Up to a constant, this is the sum
of n log n over the class bigram counts, minus twice the same sum over the class counts.
"""

import numpy as np

from tillhouse.llm.arrays import find_runs

# Gain bounds are computed in tiers: words with up to this many neighbours, then its square, etc.
_TIER = 16
# Safety margin in nats per neighbour, well above the float32 rounding error in a bound.
_SLACK = 1e-3


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, tolerance: float = 1e-4
) -> np.ndarray:
    """Cluster units by their bigram counts and return each unit's class.

    Unit 0 is the end-of-text token and the only member of class 0. Every other unit is greedily
    moved to the class that maximises the likelihood, until a full pass gains no more than
    `tolerance` nats per token.
    """
    counts = bigrams.sum(axis=1)
    movable_units = 1 + np.argsort(-counts[1:], kind="stable")
    unit_classes = np.zeros(len(counts), np.int64)
    unit_classes[movable_units] = 1 + np.arange(len(movable_units)) % n_classes
    pair_counts = count_class_bigrams(bigrams, unit_classes, n_classes + 1)

    total_gain = np.inf
    while total_gain > tolerance * counts.sum():
        total_gain = 0.0
        for unit in movable_units[counts[movable_units] > 0]:
            old_class = unit_classes[unit]
            self_loops = bigrams[unit, unit]
            succ = np.bincount(unit_classes, bigrams[unit], n_classes + 1)
            pred = np.bincount(unit_classes, bigrams[:, unit], n_classes + 1)
            succ[old_class], pred[old_class] = (
                succ[old_class] - self_loops,
                pred[old_class] - self_loops,
            )
            _add_to_class(pair_counts, old_class, -succ, -pred, -self_loops)
            gains = _compute_class_gains(
                pair_counts, succ, pred, self_loops, counts[unit]
            )
            new_class = 1 + gains[1:].argmax()
            unit_classes[unit] = new_class = (
                new_class if gains[new_class] > gains[old_class] else old_class
            )
            _add_to_class(pair_counts, new_class, succ, pred, self_loops)
            total_gain += gains[new_class] - gains[old_class]
    return unit_classes


def count_class_bigrams(
    bigrams: np.ndarray, unit_classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into a class bigram count matrix."""
    membership = np.eye(n_classes)[unit_classes]
    return membership.T @ bigrams @ membership


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Return the log-likelihood of a class bigram count matrix in nats, up to a constant."""
    return _n_log_n(pair_counts).sum() - 2 * _n_log_n(pair_counts.sum(axis=1)).sum()


def find_best_moves(
    pair_counts: np.ndarray,
    old_classes: np.ndarray,
    succ: np.ndarray,
    pred: np.ndarray,
    self_loops: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's best class and the log-likelihood gain from moving only that word.

    `succ` and `pred` hold one row per word, counting its successors and predecessors by class.
    Bigrams of a word with itself are counted in `self_loops` instead. No word enters or leaves
    class 0.
    """
    rows = np.arange(len(old_classes))
    class_counts = pair_counts.sum(axis=1)
    word_counts = succ.sum(axis=1) + self_loops
    unique_counts, inverse = np.unique(word_counts, return_inverse=True)
    gains = (-2 * _n_log_n_delta(class_counts, unique_counts[:, None]))[inverse]
    gains += _row_n_log_n_delta(pair_counts, succ)
    gains += _row_n_log_n_delta(pair_counts.T, pred)

    # Correct the cells a move updates twice: those within and between its old and new classes.
    cells = np.flatnonzero((succ > 0) | (pred > 0) | (self_loops > 0)[:, None])
    word_idx, target = np.divmod(cells, len(pair_counts))
    source = old_classes[word_idx]
    to_target = succ.take(cells)
    from_target = pred.take(cells)
    diagonal = pair_counts[target, target]
    outgoing = pair_counts[source, target]
    incoming = pair_counts[target, source]
    intra_class = to_target + from_target + self_loops[word_idx]
    correction = _n_log_n_delta(
        diagonal + to_target, intra_class - to_target
    ) - _n_log_n_delta(diagonal, from_target)
    for counts, removed, context in (
        (incoming, from_target, succ),
        (outgoing, to_target, pred),
    ):
        added = context[rows, old_classes][word_idx]
        idx = np.flatnonzero(removed * added)
        correction[idx] += _n_log_n_delta(
            counts[idx] - removed[idx], added[idx]
        ) - _n_log_n_delta(counts[idx], added[idx])
    gains[word_idx, target] += correction

    removal_delta = _n_log_n_delta(
        outgoing, -np.where(target == source, intra_class, to_target)
    )
    removal_delta += _n_log_n_delta(
        incoming, -np.where(target == source, 0, from_target)
    )
    baseline = 2 * _n_log_n_delta(
        class_counts[old_classes], -word_counts
    ) - np.bincount(word_idx, removal_delta, len(old_classes))
    gains[rows, old_classes] = baseline
    gains[:, 0] = -np.inf
    best_classes = gains.argmax(axis=1)
    net_gains = gains[rows, best_classes] - baseline
    should_move = (net_gains > 0) & (old_classes > 0)
    return np.where(should_move, best_classes, old_classes), np.where(
        should_move, net_gains, 0
    )


def may_move(
    pair_counts: np.ndarray,
    old_classes: np.ndarray,
    neighbours: np.ndarray,
    bounds_cache: dict | None = None,
) -> np.ndarray:
    """Return a candidate mask that is false only where `find_best_moves` would find no move.

    Only valid for words with no self-loops. Each row of `neighbours` concatenates a word's
    successor and predecessor counts. Since n log n is convex, it lies below its chords and above
    its tangents. A move's gain is therefore bounded above by a linear function of that row, which
    needs one matrix product instead of many logarithms. Calls with the same `pair_counts` can
    reuse the coefficients through `bounds_cache`.
    """
    totals = neighbours @ np.ones(neighbours.shape[1], neighbours.dtype)
    is_candidate = old_classes > 0
    word_idx = np.arange(len(old_classes))
    max_neighbours = _TIER
    bounds_cache = {} if bounds_cache is None else bounds_cache
    while len(word_idx):
        if max_neighbours not in bounds_cache:
            bounds_cache[max_neighbours] = _gain_upper_bounds(
                pair_counts, max_neighbours
            )
        insertion_slopes, removal_slopes = bounds_cache[max_neighbours].astype(
            neighbours.dtype
        )
        insertion_bounds = insertion_slopes @ neighbours.T
        source = old_classes[word_idx]
        removal_bounds = np.einsum(
            "ij,ij->i", removal_slopes.take(source, axis=0), neighbours
        )
        insertion_bounds[0] = insertion_bounds[source, np.arange(len(word_idx))] = (
            -np.inf
        )
        exceeds_tier = totals[word_idx] > max_neighbours
        is_candidate[word_idx] &= exceeds_tier | (
            insertion_bounds.max(axis=0) + removal_bounds > 0
        )
        word_idx = word_idx[exceeds_tier]
        neighbours = neighbours[exceeds_tier]
        max_neighbours = max_neighbours * _TIER
    return is_candidate


def _gain_upper_bounds(pair_counts: np.ndarray, max_neighbours: int) -> np.ndarray:
    """Bound each class's per-neighbour insertion and removal gains, for up to `max_neighbours`."""
    cells = np.hstack([pair_counts, pair_counts.T])
    class_counts = pair_counts.sum(axis=1, keepdims=True)
    removed = cells.clip(1, max_neighbours)
    insertion_slopes = _n_log_n_delta(
        cells, max_neighbours
    ) / max_neighbours - _n_log_n_delta(class_counts, 1)
    removal_slopes = _n_log_n_delta(cells, -removed) / removed - _n_log_n_delta(
        class_counts, -1
    )
    return np.array([insertion_slopes, removal_slopes + _SLACK])


def _row_n_log_n_delta(pair_counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    """Return the change in sum(n log n) from adding each `added` row to each `pair_counts` row."""
    # Most counts are 1 and can be handled with a single matrix product.
    deltas = (added == 1).astype(float) @ _n_log_n_delta(pair_counts.T, 1)
    cells = np.flatnonzero(added > 1)
    word_idx, columns = np.divmod(cells, len(pair_counts))
    keys = added.take(cells).astype(np.int64) * len(pair_counts) + columns
    keys, inverse = np.unique(keys, return_inverse=True)
    increments, columns = np.divmod(keys, len(pair_counts))
    lookup = (
        _n_log_n(pair_counts.T[columns] + increments[:, None])
        - _n_log_n(pair_counts.T)[columns]
    )
    run_starts, run_lengths = find_runs(word_idx)
    for length in np.unique(run_lengths):
        starts = run_starts[run_lengths == length]
        deltas[word_idx[starts]] += lookup[
            inverse[starts + np.arange(length)[:, None]]
        ].sum(axis=0)
    return deltas


def _n_log_n_delta(counts: np.ndarray, added: np.ndarray | int) -> np.ndarray:
    return _n_log_n(counts + added) - _n_log_n(counts)


def _add_to_class(
    pair_counts: np.ndarray,
    target: int,
    succ: np.ndarray,
    pred: np.ndarray,
    self_loops: float,
) -> None:
    pair_counts[target] += succ
    pair_counts[:, target] += pred
    pair_counts[target, target] += self_loops


def _compute_class_gains(
    pair_counts: np.ndarray,
    succ: np.ndarray,
    pred: np.ndarray,
    self_loops: float,
    unit_count: float,
) -> np.ndarray:
    """Return the log-likelihood gain from adding an unassigned unit to each class."""
    baseline = _n_log_n(pair_counts)
    diagonal = pair_counts.diagonal()
    class_counts = pair_counts.sum(axis=1) + pred
    row_deltas = _n_log_n(pair_counts + succ) - baseline
    col_deltas = _n_log_n(pair_counts.T + pred) - baseline.T
    inter_class = (
        (row_deltas + col_deltas).sum(axis=1)
        - row_deltas.diagonal()
        - col_deltas.diagonal()
    )
    intra_class = _n_log_n(diagonal + succ + pred + self_loops) - baseline.diagonal()
    return (
        inter_class
        + intra_class
        - 2 * (_n_log_n(class_counts + unit_count) - _n_log_n(class_counts))
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
