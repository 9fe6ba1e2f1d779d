"""Simple-8b word-aligned coding of token ids, vectorised with numpy.

A 64-bit word holds a 4-bit selector and 60 bits of payload; the selector says how many ids of
which width the payload packs. Ids of ``2 ** ESCAPE_BITS`` and more are escapes: the stream holds
zero in their place and a side list holds their position and value, so that one wide id does not
widen its neighbours. Coding starts afresh every ``LANE`` ids, and the word offset of every such
lane is kept, so lanes are coded side by side and any of them can be decoded alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Selector s packs COUNTS[s] ids of WIDTHS[s] bits each.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE_BITS = 20
LANE = 1024

_BIT_LENGTH = np.array([int(v).bit_length() for v in range(1 << 10)], np.uint8)


class Packed(NamedTuple):
    """``count`` ids as words, the first word of each lane, and the escapes."""

    count: int
    words: np.ndarray
    lane_starts: np.ndarray
    escape_at: np.ndarray
    escape_ids: np.ndarray


def _selectors(widths: np.ndarray) -> np.ndarray:
    """For every position of every lane (one per row), the densest selector that fits there."""
    best = np.full(widths.shape, len(COUNTS) - 1, np.uint8)
    window, span = widths, 1  # window[:, i] is the largest width among ids i .. i + span - 1
    for selector in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[selector])
        while span < count:
            step = min(span, count - span)
            wider = np.full_like(window, 255)
            np.maximum(window[:, :-step], window[:, step:], out=wider[:, :-step])
            window, span = wider, span + step
        best[window <= WIDTHS[selector]] = selector
    return best


def pack(ids: np.ndarray) -> Packed:
    """Code an array of unsigned ids."""
    ids = np.asarray(ids, np.uint64)
    count = len(ids)
    escape_at = np.flatnonzero(ids >> np.uint64(ESCAPE_BITS))
    lanes = -(-count // LANE)
    padded = np.zeros(lanes * LANE + int(COUNTS[0]), np.uint64)
    padded[:count] = ids
    padded[escape_at] = 0
    low = padded[:lanes * LANE].astype(np.uint32)
    high = low >> 10
    widths = np.where(high > 0, _BIT_LENGTH[high] + 10, _BIT_LENGTH[low & 1023]).astype(np.uint8)
    best = _selectors(widths.reshape(lanes, LANE)).ravel() if lanes else np.zeros(0, np.uint8)
    # All lanes walk from word to word at once.
    begins, at, end = np.zeros(lanes * LANE, bool), np.arange(lanes) * LANE, (np.arange(lanes) + 1) * LANE
    while len(at):
        begins[at] = True
        at = at + COUNTS[best[at]]
        open_lanes = at < end
        at, end = at[open_lanes], end[open_lanes]
    starts = np.flatnonzero(begins)
    selectors = best[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        first = starts[rows]
        for k in range(COUNTS[selector]):
            words[rows] |= padded[first + k] << np.uint64(k * WIDTHS[selector])
    return Packed(count, words, np.searchsorted(starts, np.arange(lanes) * LANE).astype(np.uint32),
                  escape_at.astype(np.uint32), ids[escape_at])


def unpack(packed: Packed) -> np.ndarray:
    """The ids that ``pack`` coded."""
    selectors = (packed.words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            ids[starts[rows] + k] = (packed.words[rows] >> np.uint64(k * WIDTHS[selector])) & mask
    ids = ids[:packed.count]
    ids[packed.escape_at] = packed.escape_ids
    return ids
