"""Banded edit distance between two long sequences."""

import numpy as np

# Maximum number of elements compared in one step, across all diagonals.
STEP_ELEMENTS = 2**20


def banded_distance(left: np.ndarray, right: np.ndarray, band: int) -> int | None:
    """Return the Levenshtein distance between the two sequences, or None if it exceeds `band`.

    Uses Ukkonen's diagonal algorithm (1985), which tracks the furthest row reached on each diagonal of the alignment
    matrix for each edit count. Memory is linear, and time is quadratic in the distance rather than in the lengths.
    """
    target = len(right) - len(left)
    sentinel = -len(left) - len(right) - 2 * band - 2
    if abs(target) > band:
        return None
    if not len(left) or not len(right):
        return abs(target)
    furthest_rows = np.full(2 * band + 3, sentinel)
    furthest_rows[band + 1] = -1
    for edits in range(band + 1):
        # Prune diagonals that cannot reach the target diagonal within the remaining edit budget.
        budget = band - edits
        diagonals = np.arange(
            max(-edits, target - budget, -len(left)),
            min(edits, target + budget, len(right)) + 1,
        )
        idx = diagonals + band + 1
        rows = np.maximum(
            np.maximum(furthest_rows[idx], furthest_rows[idx + 1]) + 1,
            furthest_rows[idx - 1],
        )
        furthest_rows[idx] = _extend_diagonals(left, right, diagonals, rows)
        if furthest_rows[target + band + 1] == len(left):
            return edits
    return None


def _extend_diagonals(
    left: np.ndarray, right: np.ndarray, diagonals: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Advance each diagonal from its current row while the sequences match, comparing increasingly large windows."""
    ends = np.minimum(len(left), len(right) - diagonals)
    rows = np.minimum(rows, ends)
    active = np.flatnonzero(rows < ends)
    window_size = 1
    while len(active):
        window = rows[active, None] + np.arange(window_size)
        matches = left.take(window, mode="clip") == right.take(
            window + diagonals[active, None], mode="clip"
        )
        match_lengths = np.logical_and.accumulate(matches, axis=1).sum(axis=1)
        rows[active] = np.minimum(rows[active] + match_lengths, ends[active])
        active = active[(match_lengths == window_size) & (rows[active] < ends[active])]
        window_size = min(
            128 * window_size, len(left), STEP_ELEMENTS // (len(active) + 1) + 1
        )
    return rows
