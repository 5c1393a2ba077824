"""Suffix array construction for the texts within a single task, using vectorized NumPy operations."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from feedworks.llm.arrays import concat_ranges, find_runs

# Three positions or counts are packed into one sort key.
_BITS = 21
_MASK = (1 << _BITS) - 1
MAX_GROUPED_BYTES = _MASK - 1
# Wide enough for any byte value plus the end-of-text sentinel.
_SYMBOL_BITS = 9
_INITIAL_BYTES = 4


class _GroupingStep(NamedTuple):
    """The groups finalized in one step, one per text. Each array has one entry per group member.

    A member's suffix is its group's Lyndon word, ``repeats`` more copies of it, and then the smaller suffix ``rest``.
    """

    members: np.ndarray
    groups: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray
    slots: np.ndarray


def sort_by_grouping(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts ``data[offsets[i]:offsets[i + 1]]``, as positions in ``data``.

    This follows Baier's non-recursive algorithm (GSACA, CPM 2016): suffixes are first grouped by their longest Lyndon
    prefix, and each group is then ordered by the suffixes that follow those prefixes. The groups of a text must be
    processed sequentially, so the work is vectorized across texts, with one group per text in each step. This is fast
    for many short texts of similar length. Each step sorts its members instead of filling buckets as in the paper,
    which adds a logarithmic factor.
    """
    if len(data) > MAX_GROUPED_BYTES:
        raise ValueError(f"at most {MAX_GROUPED_BYTES} bytes can be sorted at once")
    suffix_array, starts, sizes = _build_initial_groups(data, offsets)
    # A suffix comparison stops at the first position in a singleton group. A singleton that directly follows another
    # is therefore never reached, and is already in its final slot.
    is_reachable = np.zeros(len(data) + 1, bool)
    tied = suffix_array[(sizes > 1).repeat(sizes)]
    is_reachable[tied] = is_reachable[tied + 1] = True
    positions = is_reachable[:-1].nonzero()[0]
    slots = is_reachable[suffix_array].nonzero()[0]
    initial = np.empty(len(data), np.int64)
    initial[suffix_array[slots]] = starts.repeat(sizes)[slots]
    steps = _build_lyndon_groups(
        initial[positions], np.searchsorted(positions, offsets)
    )
    suffix_array[slots] = positions[_emit_groups(steps, len(positions))]
    return suffix_array


def _build_initial_groups(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all positions sorted by text and first few bytes, plus the start slot and size of each resulting group."""
    lengths = np.diff(offsets)
    position_bits = int(lengths.max(initial=0)).bit_length()
    prefix_length = min(
        _INITIAL_BYTES, (63 - position_bits - len(lengths).bit_length()) // _SYMBOL_BITS
    )
    keys = np.arange(len(lengths)).repeat(lengths)
    text_starts = offsets[:-1].repeat(lengths)
    symbols = data + np.uint16(1)
    last_positions = offsets[1:][lengths > 0] - 1
    for _ in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys |= symbols
        symbols = np.roll(symbols, -1)
        symbols[last_positions] = 0
    keys = np.sort(keys << position_bits | (np.arange(len(data)) - text_starts))
    return text_starts + (keys & ((1 << position_bits) - 1)), *find_runs(
        keys >> position_bits
    )


def _emit_groups(steps: list[_GroupingStep], num_suffixes: int) -> np.ndarray:
    """Build the suffix array by sorting the members of each group, taking groups in ascending lexicographic order."""
    # The extra position is a sentinel for the empty suffix, which has rank 0.
    rank = np.zeros(num_suffixes + 1, np.int64)
    suffix_array = np.empty(num_suffixes, np.int64)
    for step in reversed(steps):
        keys = step.groups << 2 * _BITS | step.repeats << _BITS | rank[step.rest]
        members = step.members[keys.argsort(kind="stable")]
        suffix_array[step.slots], rank[members] = members, step.slots + 1
    return suffix_array


def _build_lyndon_groups(
    initial: np.ndarray, offsets: np.ndarray
) -> list[_GroupingStep]:
    """Finalize each text's groups in descending lexicographic order, given the ``initial`` group of each position.

    The unprocessed positions of a text form a linked list, in which ``prev_ptr`` is the previous-smaller pointer of
    the greatest group's members. Finalizing a group appends its prefix to the prefixes at those pointers.
    """
    sentinel = len(initial)
    is_nonempty = offsets[:-1] < offsets[1:]
    text_starts = offsets[:-1][is_nonempty]
    pending_ends = offsets[1:][is_nonempty]
    prev_ptr, next_ptr = np.stack(
        [np.arange(-1, sentinel), np.arange(1, sentinel + 2)], axis=1
    ).T
    prev_ptr[text_starts] = next_ptr[pending_ends - 1] = sentinel
    groups, steps = _SuffixGroups(initial), []
    while len(pending_ends):
        current = groups.ending_at[pending_ends]
        members, group_ids = groups.members(current)
        # Adjacent members are repetitions of the same Lyndon word and are unlinked from the list together.
        rest = next_ptr[members]
        run_ends = (rest != np.append(members[1:], -1)).nonzero()[0]
        run_lengths = np.diff(run_ends, prepend=-1)
        parents = prev_ptr[members[run_ends - run_lengths + 1]]
        rest = rest[run_ends]
        prev_ptr[rest], next_ptr[parents] = parents, rest
        repeats = run_ends.repeat(run_lengths) - np.arange(len(members))
        steps.append(
            _GroupingStep(
                members,
                group_ids,
                repeats,
                rest.repeat(run_lengths),
                concat_ranges(current, groups.size[current]),
            )
        )
        has_parent = parents != sentinel
        groups.split_off(parents[has_parent], run_lengths[has_parent])
        is_unfinished = current > text_starts
        text_starts = text_starts[is_unfinished]
        pending_ends = current[is_unfinished]
    return steps


class _SuffixGroups:
    """Suffixes grouped by a common prefix. A group's id is its first slot in the suffix array."""

    def __init__(self, initial: np.ndarray):
        num_suffixes = len(initial)
        self.of = np.zeros(num_suffixes, np.int64)
        # Store each group's fields contiguously for cache locality, since they are read together.
        self.size, self.ending_at, self.listed, self.listed_at = np.zeros(
            (num_suffixes + 1, 4), np.int64
        ).T
        # Member lists are append-only; stale entries for members that changed group are skipped on read.
        self.lists = np.empty(2 * num_suffixes, np.int64)
        self.used = 0
        self._create(
            np.sort(initial << _BITS | np.arange(num_suffixes)), np.arange(num_suffixes)
        )

    def members(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``groups`` in ascending order, and the group id of each."""
        counts = self.listed[groups]
        members = self.lists[concat_ranges(self.listed_at[groups], counts)]
        group_ids = groups.repeat(counts)
        valid_indices = (self.of[members] == group_ids).nonzero()[0]
        return members[valid_indices], group_ids[valid_indices]

    def split_off(self, positions: np.ndarray, run_lengths: np.ndarray) -> None:
        """Move positions to the end of their groups, forming one new group per number of appended Lyndon word copies."""
        keys = np.sort(
            self.of[positions] << 2 * _BITS | run_lengths << _BITS | positions,
            kind="stable",
        )
        starts, moved_counts = find_runs(keys >> 2 * _BITS)
        old_groups = keys[starts] >> 2 * _BITS
        self.size[old_groups] = remaining = self.size[old_groups] - moved_counts
        self.ending_at[(old_groups + remaining)[remaining > 0]] = old_groups[
            remaining > 0
        ]
        self._create(keys, concat_ranges(old_groups + remaining, moved_counts))

    def _create(self, keys: np.ndarray, slots: np.ndarray) -> None:
        starts, sizes = find_runs(keys >> _BITS)
        positions = keys & _MASK
        new_groups = slots[starts]
        self.of[positions] = new_groups.repeat(sizes)
        self.size[new_groups] = self.listed[new_groups] = sizes
        self.listed_at[new_groups], self.ending_at[new_groups + sizes] = (
            self.used + starts,
            new_groups,
        )
        self.lists[self.used : self.used + len(positions)] = positions
        self.used += len(positions)


def sort_by_doubling(tokens: np.ndarray) -> np.ndarray:
    """Return the suffix array of the non-zero tokens using prefix doubling. Each suffix ends at the next zero.

    The last token must be zero. Each pass doubles the compared prefix length for the suffixes that are still tied.
    """
    suffix_array = tokens.nonzero()[0]
    terminators = (tokens == 0).nonzero()[0]
    suffix_lengths = terminators.repeat(np.diff(terminators, prepend=-1)) - np.arange(
        len(tokens)
    )
    rank = tokens.astype(np.int64)
    tied = np.arange(len(suffix_array))
    prefix_length = 1
    while len(tied):
        positions = suffix_array[tied]
        keys = rank[positions] << 32 | rank[positions + prefix_length]
        sort_order = keys.argsort()
        suffix_array[tied] = positions = positions[sort_order]
        starts, sizes = find_runs(keys[sort_order])
        rank[positions] = tied[starts].repeat(sizes) + 1
        prefix_length *= 2
        tied = tied[
            (sizes > 1).repeat(sizes) & (suffix_lengths[positions] >= prefix_length)
        ]
    return suffix_array
