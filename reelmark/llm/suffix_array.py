"""Non-recursive suffix array construction by Lyndon grouping (Baier, "Linear-time Suffix Sorting", 2016).

The algorithm processes one suffix group at a time, which is too slow in interpreted Python. This
implementation vectorizes across many texts, advancing each of them by one group per step.
"""

from __future__ import annotations

import numpy as np

from reelmark.llm.arrays import ranges, find_runs


def build_suffix_arrays(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each text's suffix array as positions in ``data``, the concatenated bytes of all texts."""
    # Terminate each text with a sentinel that sorts before every byte.
    symbols = np.insert(data.astype(np.int16) + 1, sizes.cumsum(), 0)
    text_ids = np.arange(len(sizes)).repeat(sizes + 1)
    starts = (sizes + 1).cumsum() - sizes - 1
    groups = _SuffixGroups(text_ids * 257 + symbols)
    prefix_ends = _group_by_lyndon_prefix(groups, starts, sizes)
    _order_within_groups(groups, prefix_ends, starts, sizes)
    return np.delete(groups.order - text_ids, starts)


class _SuffixGroups:
    """Ordered groups of suffixes. Each occupies contiguous slots of ``order`` and uses its first slot as its id."""

    def __init__(self, keys: np.ndarray):
        self.order = keys.argsort()
        self.slot_of, self.group_of, self.end_of = np.zeros((3, len(keys)), np.int64)
        self.slot_of[self.order] = np.arange(len(keys))
        self._form(self.order, *find_runs(keys[self.order]))

    def promote(self, suffixes: np.ndarray, steps: np.ndarray) -> None:
        """Move suffixes into new groups directly after their current ones, in ascending order of ``steps``."""
        keys = self.group_of[suffixes] << 32 | steps
        sort_order = keys.argsort()
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        run_starts, moved_counts = find_runs(keys >> 32)
        source_groups = keys[run_starts] >> 32
        self.end_of[source_groups] -= moved_counts
        new_slots = ranges(self.end_of[source_groups], moved_counts)
        old_slots = self.slot_of[suffixes]

        self.order[old_slots] = -1
        displaced = self.order[new_slots]
        self._put(suffixes, new_slots)
        self._put(displaced[displaced >= 0], old_slots[self.order[old_slots] < 0])
        run_starts, sizes = find_runs(keys)
        self._form(suffixes, new_slots[run_starts], sizes)

    def _put(self, suffixes: np.ndarray, slots: np.ndarray) -> None:
        self.order[slots] = suffixes
        self.slot_of[suffixes] = slots

    def _form(
        self, suffixes: np.ndarray, first_slots: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.group_of[suffixes] = first_slots.repeat(sizes)
        self.end_of[first_slots] = first_slots + sizes


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Refine the groups until their members share their longest Lyndon prefix, and return each prefix's end.

    Groups are processed in descending order. A member's prefix is appended to that of its previous smaller
    suffix, which is then promoted above the rest of its own group. Processed suffixes are removed from a
    linked list, so the previous smaller suffix is always the list entry before a run of members.
    """
    prev_links = np.arange(len(groups.order)) - 1
    next_links = np.arange(len(groups.order)) + 1
    sentinels = starts + sizes
    prev_links[starts] = sentinels
    low, high = starts + 1, sentinels + 1
    while (is_active := high > low).any():
        low, high = low[is_active], high[is_active]
        current_groups = groups.group_of[groups.order[high - 1]]
        members = np.sort(groups.order[ranges(current_groups, high - current_groups)])
        high = current_groups

        predecessors = prev_links[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = predecessors[1:] != members[:-1]
        (bounds,) = is_boundary.nonzero()
        previous_smaller = predecessors[bounds[:-1]]
        ends = next_links[members[bounds[1:] - 1]]
        next_links[previous_smaller], prev_links[ends] = ends, previous_smaller
        groups.promote(previous_smaller, bounds[1:] - bounds[:-1])
    return next_links


def _order_within_groups(
    groups: _SuffixGroups,
    prefix_ends: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> None:
    """Sort each group's members in place with a single ascending scan of the slots.

    Members differ only in the suffix that follows their common prefix. That suffix is smaller than the
    member, so the scan visits it earlier and then assigns the member to its group's first free slot.
    """
    (tied,) = (groups.end_of[groups.group_of] > groups.group_of + 1).nonzero()
    pending = np.sort(prefix_ends[tied] << 32 | tied) & 0xFFFFFFFF
    counts = np.bincount(prefix_ends[tied], minlength=len(prefix_ends))
    offsets = counts.cumsum() - counts
    next_free_slot = np.arange(len(prefix_ends))
    for rank in range(sizes.max(initial=0)):
        current_suffixes = groups.order[starts[sizes > rank] + rank]
        ready = pending[ranges(offsets[current_suffixes], counts[current_suffixes])]
        group_ids = groups.group_of[ready]
        slots = next_free_slot[group_ids]
        groups.order[slots], next_free_slot[group_ids] = ready, slots + 1
