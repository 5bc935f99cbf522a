"""Non-recursive suffix array construction by grouping on Lyndon prefixes (GSACA).

The method is from Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array
Construction" (2016). The suffixes in a group start with the same Lyndon word, and a group's id is
its first index in the suffix array. A text's groups must be processed sequentially, so the work is
vectorised across texts: each array operation processes one group from every text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import (
    segment_offsets,
    runs_from_boundaries,
    segment_ids,
    concat_ranges,
    find_runs,
)


class _FinishedGroups(NamedTuple):
    """One finalised group per text.

    Each member suffix is one or more repeats of the group's Lyndon word, then its follower suffix.
    """

    slots: np.ndarray
    members: np.ndarray
    group_and_repeats: np.ndarray
    followers: np.ndarray


def suffix_arrays(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build the suffix arrays of the texts concatenated in `data`, as positions in `data`."""
    # Terminate each text with a sentinel that sorts before all bytes.
    symbols = np.insert(data.astype(np.int16) + 1, np.cumsum(sizes), 0)
    bounds = segment_offsets(sizes + 1)
    length = len(symbols)
    descending_groups = list(_Grouping(symbols, sizes + 1).finish_descending(bounds))

    # A follower is in a lower group, so ascending order ensures its rank is already known.
    ranks = np.empty(length, np.int64)
    ranks[bounds[1:] - 1] = bounds[:-1]
    for groups in reversed(descending_groups):
        keys = groups.group_and_repeats * length + ranks[groups.followers]
        ranks[groups.members[keys.argsort(kind="stable")]] = groups.slots

    suffixes = np.empty(len(data), np.int64)
    suffixes[ranks[symbols > 0] - segment_ids(sizes) - 1] = np.arange(len(data))
    return suffixes


class _Grouping:
    """A partition of the suffixes into groups, initially by first symbol."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray) -> None:
        length = len(symbols)
        self.is_byte = symbols > 0
        # Per position: its group, and a doubly linked list of the positions in unfinished groups.
        self.group = np.empty(length, np.int64)
        self.left = np.arange(-1, length - 1)
        self.right = np.arange(1, length + 1)
        # Per group: its size and its slice of the `roster` member buffer, which keeps stale
        # entries for members that have moved to another group.
        self.size, self.listed_from, self.listed = np.empty((3, length), np.int64)
        self.roster = np.empty(2 * length, np.int64)
        self.roster_end = 0
        self.group_ending_at = np.empty(length + 1, np.int64)

        keys = np.sort((segment_ids(sizes) << 9 | symbols) << 32 | np.arange(length))
        run_starts, run_lengths = find_runs(keys >> 32)
        self._open(run_starts, run_lengths, keys & 0xFFFFFFFF, run_starts)

    def finish_descending(self, bounds: np.ndarray) -> Iterator[_FinishedGroups]:
        """Yield each text's groups in descending order. A group is final once it is reached."""
        sentinel_groups, groups = bounds[:-1], bounds[1:]
        while True:
            groups = self.group_ending_at[groups]
            is_unfinished = groups > sentinel_groups
            sentinel_groups = sentinel_groups[is_unfinished]
            groups = groups[is_unfinished]
            if not len(groups):
                return
            yield self._finish(groups)

    def _finish(self, groups: np.ndarray) -> _FinishedGroups:
        entry_counts = self.listed[groups]
        members = self.roster[concat_ranges(self.listed_from[groups], entry_counts)]
        group_ids = groups.repeat(entry_counts)
        is_current = self.group[members] == group_ids
        members = members[is_current]
        group_ids = group_ids[is_current]

        # Consecutive members share the same previous smaller suffix.
        left = self.left[members]
        run_starts, repeats = runs_from_boundaries(
            left[1:] != members[:-1], len(members)
        )
        run_ends = run_starts + repeats - 1
        previous_smaller = left[run_starts]
        followers = self.right[members[run_ends]]
        self.right[previous_smaller], self.left[followers] = followers, previous_smaller
        in_text = self.is_byte[previous_smaller]
        self._extend(previous_smaller[in_text], repeats[in_text])

        remaining_repeats = run_ends.repeat(repeats) - np.arange(len(members))
        slots = concat_ranges(groups, self.size[groups])
        return _FinishedGroups(
            slots, members, group_ids + remaining_repeats, followers.repeat(repeats)
        )

    def _extend(self, positions: np.ndarray, repeats: np.ndarray) -> None:
        """Append the finalised word to these Lyndon prefixes, moving them to new, higher groups."""
        old_groups = self.group[positions]
        keys = old_groups * len(self.group) + repeats
        order = keys.argsort(kind="stable")
        old_groups = old_groups[order]
        run_starts, moved_counts = find_runs(old_groups)
        old_groups = old_groups[run_starts]
        remaining_counts = self.size[old_groups] - moved_counts
        self.size[old_groups] = remaining_counts
        split_points = old_groups + remaining_counts
        is_nonempty = remaining_counts > 0
        self.group_ending_at[split_points[is_nonempty]] = old_groups[is_nonempty]

        run_starts, run_lengths = find_runs(keys[order])
        self._open(
            concat_ranges(split_points, moved_counts)[run_starts],
            run_lengths,
            positions[order],
            run_starts,
        )

    def _open(
        self,
        groups: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
    ) -> None:
        self.group[members] = groups.repeat(sizes)
        self.size[groups] = self.listed[groups] = sizes
        self.listed_from[groups] = self.roster_end + starts
        self.group_ending_at[groups + sizes] = groups
        self.roster[self.roster_end : self.roster_end + len(members)] = members
        self.roster_end += len(members)
