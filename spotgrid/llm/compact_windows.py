"""Compact windows: represent all subsequences of a text that share a min-hash as one record.

See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). In the Cartesian tree over a text's token hashes, a node ``centre``
whose subtree spans ``left:right`` has the minimum hash of every subsequence within those bounds
that contains it. Only about ``2 / width`` of the nodes span at least ``width`` tokens.
"""

import numpy as np

from spotgrid.llm.arrays import changes, sizes_to_offsets, concat_ranges


def find_compact_windows(
    ranks: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Find the Cartesian tree nodes that span at least ``width`` tokens.

    The result has four rows: ``left``, ``centre``, ``right`` and ``next_occurrence``. The last is
    the next position of the centre's rank within those bounds, or ``right`` if there is none.

    Each ``ranks[start:end]`` is one text, and all trees are built together, level by level. Among
    tied ranks the leftmost is the ancestor. All tied minima split their segment in the same
    iteration, so repetitive text needs no extra iterations.
    """
    nodes = [np.empty((4, 0), np.int64)]
    while (is_wide_enough := ends - starts >= width).any():
        starts = starts[is_wide_enough]
        ends = ends[is_wide_enough]
        sizes = ends - starts
        offsets = sizes_to_offsets(sizes)[:-1]
        positions = concat_ranges(starts, sizes)
        level_ranks = ranks.take(positions)
        min_indices = np.flatnonzero(
            level_ranks == np.repeat(np.minimum.reduceat(level_ranks, offsets), sizes)
        )
        segments = np.searchsorted(offsets, min_indices, "right") - 1
        centres = positions[min_indices]
        is_first = changes(segments)
        is_last = np.roll(is_first, -1)
        lefts = np.where(is_first, starts[segments], np.roll(centres, 1) + 1)
        next_occurrences = np.where(is_last, ends[segments], np.roll(centres, -1))
        nodes.append(np.stack((lefts, centres, ends[segments], next_occurrences)))
        starts = np.concatenate((lefts, centres[is_last] + 1))
        ends = np.concatenate((centres, ends))
    nodes = np.concatenate(nodes, axis=1)
    return nodes[:, nodes[2] - nodes[0] >= width]


def sliding_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Return the Jaccard similarity of each ``left[i:i + width]`` and ``right[i:i + width]``."""
    union_sizes = _count_distinct_in_windows(np.column_stack((left, right)), width)
    total_sizes = _count_distinct_in_windows(
        left[:, None], width
    ) + _count_distinct_in_windows(right[:, None], width)
    return (total_sizes - union_sizes) / union_sizes


def _count_distinct_in_windows(rows: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct values in each sliding window of ``width`` rows.

    A value is counted in the windows that contain it and start after its previous occurrence.
    """
    order = np.argsort(rows, axis=None, kind="stable")
    positions = order // rows.shape[1]
    previous = np.where(changes(rows.ravel()[order]), -1, np.roll(positions, 1))
    entry_counts = np.bincount(
        np.maximum(previous, positions - width) + 1, minlength=len(rows)
    )
    n_windows = max(len(rows) - width + 1, 0)
    return np.cumsum(entry_counts[:n_windows]) - np.arange(n_windows) * rows.shape[1]
