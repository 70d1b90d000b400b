"""Multi-pattern search by Wu and Manber (1994), over integer symbols instead of characters."""

from collections.abc import Mapping

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from metricmill.llm.batches import concatenated_ranges, hash_rows

# Segment length. Each text segment has its own cursor, and all advance in one vectorized step.
STRETCH = 64
_SLOTS_PER_PATTERN = 16

Tables = Mapping[str, np.ndarray]


def build_tables(patterns: np.ndarray) -> Tables:
    """Build the shift table and hash buckets for a matrix of equal-length patterns.

    ``shift`` maps the hash of the block ending at a cursor to how far the cursor can advance
    without skipping a match. ``keys`` combines the hashes of each pattern's suffix and prefix
    blocks and is sorted, so each bucket is a contiguous range.
    """
    pattern_length = patterns.shape[1]
    block_length = _block_length(pattern_length)
    num_slots = 1 << (_SLOTS_PER_PATTERN * len(patterns)).bit_length()
    shift = np.full(
        num_slots, pattern_length - block_length + 1, np.min_scalar_type(pattern_length)
    )
    for end in range(block_length, pattern_length + 1):
        shift[_hash_slot(patterns[:, end - block_length : end], num_slots)] = (
            pattern_length - end
        )
    keys = _bucket_key(patterns, num_slots)
    order = np.argsort(keys, kind="stable")
    return {"patterns": patterns, "shift": shift, "keys": keys[order], "order": order}


def search(tables: Tables, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and pattern row index of every match, including overlapping ones."""
    patterns = tables["patterns"]
    shift = tables["shift"]
    if len(symbols) < patterns.shape[1]:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    windows = sliding_window_view(symbols, patterns.shape[1])
    candidates = _find_candidate_windows(windows, shift)

    keys = _bucket_key(windows[candidates], len(shift))
    offsets = np.searchsorted(tables["keys"], keys, "left")
    sizes = np.searchsorted(tables["keys"], keys, "right") - offsets
    starts = np.repeat(candidates, sizes)
    rows = tables["order"][concatenated_ranges(offsets, sizes)]
    is_match = (windows[starts] == patterns[rows]).all(axis=1)
    return starts[is_match], rows[is_match]


def _find_candidate_windows(windows: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Return the indices of the windows where a cursor finds a shift of zero."""
    suffix_blocks = windows[:, -_block_length(windows.shape[1]) :]
    cursors = np.arange(0, len(windows), STRETCH)
    segment_ends = np.minimum(cursors + STRETCH, len(windows))
    candidates = []
    while len(cursors):
        steps = shift[_hash_slot(suffix_blocks[cursors], len(shift))]
        candidates.append(cursors[steps == 0])
        cursors = cursors + np.maximum(steps, 1)
        is_active = cursors < segment_ends
        cursors = cursors[is_active]
        segment_ends = segment_ends[is_active]
    return np.concatenate(candidates)


def _block_length(pattern_length: int) -> int:
    return min(3, (pattern_length + 1) // 2)


def _hash_slot(blocks: np.ndarray, num_slots: int) -> np.ndarray:
    return (hash_rows(blocks) & (num_slots - 1)).astype(np.int64)


def _bucket_key(windows: np.ndarray, num_slots: int) -> np.ndarray:
    width = _block_length(windows.shape[1])
    return _hash_slot(windows[:, -width:], num_slots) * num_slots + _hash_slot(
        windows[:, :width], num_slots
    )
