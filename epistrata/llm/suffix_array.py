"""Suffix array construction by Lyndon prefix grouping (Baier, CPM 2016), and repeated substring detection."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from epistrata.llm.arrays import GOLDEN_GAMMA, sliding_uint64

_TRIGGER_BYTES = 8


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of a sequence of non-negative integers, in lexicographic suffix order.

    Runs in linear time after the initial sort by first symbol, without recursion or symbol renaming.
    """
    group_starts, prev_smaller = _group_by_lyndon_prefix(
        np.append(symbols, -1).astype(np.int64)
    )
    return np.array(_order_within_groups(group_starts, prev_smaller)[1:], np.int64)


def find_repeated_starts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions that start a repeated ``length``-byte substring contained in a single text.

    The suffix array is sparse: it only indexes suffixes at phrase boundaries. Equal substrings have their first phrase
    boundary at the same relative offset. Two substrings are therefore equal if the suffixes at that boundary fall in
    the same run of the array with a long enough common prefix (LCP), and the bytes before the boundary match.
    """
    starts, text_ends, symbols = _prefix_free_parse(data, offsets, length)
    lookbacks = np.where(np.isin(starts, offsets), 0, np.diff(starts, prepend=0))
    order = build_suffix_array(symbols)
    starts = starts[order]
    lookbacks = lookbacks[order]
    lcp = _compute_lcp_array(data, starts, text_ends[order] - starts, length)

    is_repeated = np.zeros(len(data), bool)
    lookbacks[np.maximum(lcp, np.append(lcp[1:], 0)) + lookbacks < length] = 0
    prefix_ids = np.zeros(len(lookbacks), np.int64)
    for distance in range(1, lookbacks.max(initial=0) + 1):
        ranks = np.flatnonzero(lookbacks >= distance)
        # The LCP of two newly adjacent suffixes is the minimum of the LCP values between them.
        lcp = np.minimum.reduceat(lcp[: ranks[-1] + 1], np.append(0, ranks[:-1] + 1))
        starts = starts[ranks]
        lookbacks = lookbacks[ranks]
        positions = starts - distance
        prefix_ids = np.unique(
            prefix_ids[ranks] << 8 | data[positions], return_inverse=True
        )[1]
        run_ids = np.cumsum(lcp < length - distance)
        _, substring_ids, counts = np.unique(
            run_ids * len(ranks) + prefix_ids, return_inverse=True, return_counts=True
        )
        is_repeated[positions[counts[substring_ids] > 1]] = True
    return is_repeated


def _group_by_lyndon_prefix(text: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group start in the suffix array and its previous smaller suffix (-1 if there is none).

    Suffixes are first grouped by their leading symbol, and groups are processed in descending order. Each member
    extends the Lyndon prefix of its previous smaller suffix, which moves to a new group directly after its old one.
    The text must end in a unique smallest sentinel, so every pointer traversal stops at index -1.
    """
    initial_order = np.argsort(text, kind="stable")
    initial_starts = np.searchsorted(text[initial_order], text)
    order = initial_order.tolist()
    ranks = np.argsort(initial_order).tolist()
    group_starts = initial_starts.tolist()
    group_sizes = np.bincount(initial_starts, minlength=len(text)).tolist()
    prev_smaller = [-1] * len(text)

    end = len(text)
    while end > 1:
        start = group_starts[order[end - 1]]
        next_sibling = {}
        first_children = []
        parents_by_child_count = {}
        for suffix in order[start:end]:
            candidate = suffix - 1
            while group_starts[candidate] > start:
                candidate = prev_smaller[candidate]
            if group_starts[candidate] == start:
                next_sibling[candidate] = suffix
            else:
                first_children.append((candidate, suffix))
        for parent, suffix in first_children:
            child_count = 0
            while suffix is not None:
                prev_smaller[suffix], suffix, child_count = (
                    parent,
                    next_sibling.get(suffix),
                    child_count + 1,
                )
            if parent >= 0:
                parents_by_child_count.setdefault(child_count, []).append(parent)

        for _, parents in sorted(parents_by_child_count.items(), reverse=True):
            for parent in parents:
                group_sizes[group_starts[parent]] -= 1
                old_rank = ranks[parent]
                new_rank = group_starts[parent] + group_sizes[group_starts[parent]]
                displaced = order[new_rank]
                order[old_rank], order[new_rank], ranks[displaced], ranks[parent] = (
                    displaced,
                    parent,
                    old_rank,
                    new_rank,
                )
            for parent in parents:
                group_starts[parent] += group_sizes[group_starts[parent]]
            for parent in parents:
                group_sizes[group_starts[parent]] += 1
        end = start
    return group_starts, prev_smaller


def _order_within_groups(group_starts: list[int], prev_smaller: list[int]) -> list[int]:
    """Induce the suffix order within each group.

    Scan suffixes in ascending order. For each one, put the suffixes whose Lyndon prefix ends immediately before it
    in the first free slot of their group.
    """
    sentinel = len(group_starts) - 1
    order = [sentinel] * len(group_starts)
    next_slot = list(range(len(group_starts)))
    placed = [False] * sentinel + [True]
    for rank in range(len(order)):
        suffix = order[rank] - 1
        while not placed[suffix]:
            placed[suffix] = True
            order[next_slot[group_starts[suffix]]] = suffix
            next_slot[group_starts[suffix]] += 1
            suffix = prev_smaller[suffix]
    return order


def _prefix_free_parse(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute a prefix-free parse (Boucher et al., 2019) and return each phrase's start, text end offset and rank.

    A phrase starts at each trigger (eight bytes whose hash is below a threshold) and at every byte with no trigger
    within the lookahead. Each phrase is ranked together with the bytes that determine the next boundary. As a result,
    no phrase is a prefix of another except at the end of a text, and rank sequences sort like their underlying bytes.
    """
    lookahead = length - _TRIGGER_BYTES - 1
    triggers = np.flatnonzero(
        sliding_uint64(data)[:-1] * GOLDEN_GAMMA < np.uint64(2**64 // (length // 8))
    )
    triggers = triggers[
        triggers + _TRIGGER_BYTES
        <= offsets[np.searchsorted(offsets, triggers, "right")]
    ]
    bounds = np.union1d(triggers, offsets)
    long_gaps = np.flatnonzero(np.diff(bounds) > lookahead + 1)
    starts = np.sort(
        np.concatenate(
            [
                bounds[:-1],
                *(
                    np.arange(bounds[i] + 1, bounds[i + 1] - lookahead)
                    for i in long_gaps
                ),
            ]
        )
    )

    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    next_bounds = np.minimum(
        bounds[np.searchsorted(bounds, starts, "right")], starts + lookahead + 1
    )
    raw = data.tobytes()
    ends = np.minimum(next_bounds + _TRIGGER_BYTES, text_ends)
    phrases = [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    ranks = {phrase: rank for rank, phrase in enumerate(sorted(set(phrases)))}
    return starts, text_ends, np.array([ranks[phrase] for phrase in phrases], np.int64)


def _compute_lcp_array(
    data: np.ndarray, starts: np.ndarray, suffix_lengths: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return the longest common prefix length of each sorted suffix and its predecessor, capped at ``max_lcp`` bytes."""
    windows = sliding_window_view(np.append(data, np.zeros(max_lcp, np.uint8)), max_lcp)
    lcp = np.zeros(len(starts), np.int64)
    batch_size = max(2**20 // max_lcp, 1)
    for batch_start in range(1, len(starts), batch_size):
        prefixes = windows[starts[batch_start - 1 : batch_start + batch_size]]
        mismatches = prefixes[1:] != prefixes[:-1]
        lcp[batch_start : batch_start + batch_size] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), max_lcp
        )
    return np.minimum(lcp, np.minimum(suffix_lengths, np.roll(suffix_lengths, 1)))
