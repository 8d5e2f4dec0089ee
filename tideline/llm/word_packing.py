"""Whole numbers packed into 64-bit words, as many as fit (Simple-8b).

The upper four bits of a word select how many numbers of how many bits share
the other 60. A number of more than 60 bits escapes: selector 0 announces that
the next word is the number itself. Numbers are packed in blocks of ``BLOCK``
that start with a word of their own, so any block is found by its offset and
decoded alone.
"""

from __future__ import annotations

import numpy as np

#: (numbers in a word, bits of each) of selectors 1 to 14; selector 0 escapes.
SELECTORS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
             (2, 30), (1, 60)]
BLOCK = 1024
#: Numbers that are packed or unpacked at once, in whole blocks.
SLICE = 512 * BLOCK
_SHIFT = np.uint64(60)


def encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, and the offset of each block's first word, one more at the end."""
    words, offsets, done = [], [np.zeros(1, np.int64)], 0
    for first in range(0, len(numbers), SLICE):
        some, sizes = _encode(numbers[first:first + SLICE].astype(np.uint64))
        words.append(some)
        offsets.append(done + np.cumsum(sizes))
        done += len(some)
    return np.concatenate(words or [np.zeros(0, np.uint64)]), np.concatenate(offsets)


def _encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(numbers)
    places = np.arange(n)
    # Bits of each number; rounding never takes one of 60 bits beyond.
    bits = np.where(numbers >> _SHIFT > 0, 61, np.minimum(np.frexp(numbers.astype(float))[1], 60)).astype(np.uint8)
    left = np.minimum(BLOCK, n - places // BLOCK * BLOCK) - places % BLOCK
    # From each number on, the selector of the word that takes most of them.
    best, taken = np.zeros(n, np.uint8), np.ones(n, np.int64)
    widest, span = bits, 1
    for selector in range(len(SELECTORS), 0, -1):
        count, most = SELECTORS[selector - 1]
        # The most bits in ``count`` numbers, from those in fewer ones.
        while span < count:
            step = min(span, count - span)
            widest, span = np.maximum(widest[:-step], widest[step:]), span + step
        fits = np.flatnonzero((widest <= most) & (left[:len(widest)] >= count))
        best[fits], taken[fits] = selector, count
    ends = places[::BLOCK] + left[::BLOCK]
    # Follow the words of all blocks at once.
    heads, at = np.zeros(n, bool), np.arange(0, n, BLOCK)
    stops = ends
    while len(at):
        heads[at] = True
        at = at + taken[at]
        going = at < stops
        at, stops = at[going], stops[going]
    heads = np.flatnonzero(heads)
    selectors = best[heads]
    after = np.cumsum(1 + (selectors == 0))
    words = np.zeros(after[-1], np.uint64)
    words[after[selectors == 0] - 1] = numbers[heads[selectors == 0]]
    for selector, (count, bits) in enumerate(SELECTORS, 1):
        own = selectors == selector
        shifts = np.arange(count, dtype=np.uint64) * np.uint64(bits)
        parts = numbers[heads[own][:, None] + np.arange(count)] << shifts
        words[after[own] - 1] = np.bitwise_or.reduce(parts, axis=1) | np.uint64(selector) << _SHIFT
    edges = np.r_[0, after][np.searchsorted(heads, np.r_[np.arange(0, n, BLOCK), n])]
    return words, np.diff(edges)


def decode(words: np.ndarray) -> np.ndarray:
    """The numbers of one or more whole blocks."""
    selectors = (words >> _SHIFT).astype(np.int64)
    # What follows an escape has more than 60 bits, so it never looks like one.
    escaped = np.r_[False, selectors[:-1] == 0][:len(words)]
    counts = np.array([0] + [count for count, _ in SELECTORS] + [0])[selectors]
    counts[escaped] = 1
    after = np.cumsum(counts)
    numbers = np.zeros(after[-1] if len(after) else 0, np.uint64)
    numbers[after[escaped] - 1] = words[escaped]
    for selector, (count, bits) in enumerate(SELECTORS, 1):
        own = (selectors == selector) & ~escaped
        shifts = np.arange(count, dtype=np.uint64) * np.uint64(bits)
        numbers[(after[own] - count)[:, None] + np.arange(count)] = \
            words[own][:, None] >> shifts & np.uint64((1 << bits) - 1)
    return numbers
