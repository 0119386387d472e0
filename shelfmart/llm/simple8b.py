"""Simple-8b: unsigned integers packed into 64-bit words, vectorised both ways.

The top four bits of a word select how many values its other 60 bits hold, all of
one width. Selectors 0 to 13 hold the counts below. A value of more than 60 bits is
an escape: selector 14 holds its low half, selector 15 in the next word its high half.
"""

from __future__ import annotations

import numpy as np

COUNTS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
LOW, HIGH = 14, 15
HALF = np.uint64(0xFFFFFFFF)


def pack(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words for ``values``, and the number of words of each sequence.

    ``ends`` has the end of each sequence in ``values``. No word spans two of them,
    so each can be decoded alone.
    """
    values = values.astype(np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    sizes = np.diff(ends, prepend=0)
    room = np.repeat(ends, sizes) - np.arange(n)  # values left in the sequence
    # The most values that fit a word starting at each place: each count widens the window of the one before.
    selector = np.where(values >> np.uint64(60) > 0, LOW, 0)
    widest, width = values.copy(), 1  # bits set in the window; its length
    for s, count in enumerate(COUNTS[1:], 1):
        for i in range(width, count):
            widest[: n - i] |= values[i:]
        width = count
        fits = (room >= count) & (widest >> np.uint64(60 // count) == 0)
        if not fits.any():
            break
        selector[fits] = s
    steps = np.array([*COUNTS, 1, 1])[selector].tolist()
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i += steps[i]
    starts = np.array(starts)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        at = np.flatnonzero(chosen == s)
        if s == LOW:
            words[at] |= values[starts[at]] & HALF
            continue
        for i in range(COUNTS[s]):
            words[at] |= values[starts[at] + i] << np.uint64(i * (60 // COUNTS[s]))
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if len(escapes := np.flatnonzero(chosen == LOW)):
        counts += np.diff(np.searchsorted(starts[escapes], ends), prepend=0)
        high = (np.uint64(HIGH) << np.uint64(60)) | (values[starts[escapes]] >> np.uint64(32))
        words = np.insert(words, escapes + 1, high)
    return words, counts


def unpack(words: np.ndarray) -> np.ndarray:
    """The values of consecutive words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(np.array([*COUNTS, 1, 0])[selector])
    values = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for s in np.unique(selector):
        at = np.flatnonzero(selector == s)
        if s == HIGH:
            values[ends[at] - 1] |= (words[at] & HALF) << np.uint64(32)
        elif s == LOW:
            values[ends[at] - 1] |= words[at] & HALF
        else:
            count, width = COUNTS[s], 60 // COUNTS[s]
            for i in range(count):
                values[ends[at] - count + i] = words[at] >> np.uint64(i * width) & np.uint64((1 << width) - 1)
    return values
