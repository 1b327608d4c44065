"""Simple-8b: whole numbers packed into 64-bit words, coded and decoded without a loop over numbers.

A word is a selector of 4 bits and 60 bits that hold as many equally wide
numbers as fit. Numbers come in blocks, each of which begins a new word, so all
blocks are packed at once and any of them can be decoded alone. A number that
needs more than 60 bits is an escape: its word holds a position in a list of
such numbers.
"""

from __future__ import annotations

import numpy as np

# How many numbers of which width in bits a word holds, by selector. Selector 0 is an escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK = 256


def block_starts(n: int, size: int = BLOCK) -> np.ndarray:
    return np.arange(0, max(n, 1), size)[:-(-n // size)]


def selectors(numbers: np.ndarray) -> np.ndarray:
    """For every position, the selector of the word that takes the most numbers from there on.

    The widest number among the next 1, 2, 3, ... is the larger one of two
    shorter stretches, so each selector costs one pass over bytes.
    """
    largest = int(numbers.max())
    narrow = numbers.astype(np.min_scalar_type(largest))  # the fewer bytes, the faster the passes
    needs = np.ones(len(numbers) + COUNTS.max(), np.uint8)
    for width in WIDTHS[1:-1].tolist():
        if largest >> width:
            needs[:len(numbers)] += narrow > (1 << width) - 1
    chosen = np.full(len(numbers), 14, np.uint8)
    for s in range(13, 0, -1):
        longer = COUNTS[s] - COUNTS[s + 1]
        needs = np.maximum(needs[:-longer], needs[longer:])
        chosen[needs[:len(numbers)] <= s] = s
    return chosen


def pack(numbers: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of ``numbers`` in blocks that begin at ``starts``, the first word of every block, and the escapes.

    All blocks take their next word in the same step, so the number of steps
    is that of the words in the longest block.
    """
    numbers = np.ascontiguousarray(numbers, np.uint64)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    chosen = selectors(numbers)
    room = COUNTS.astype(np.uint8)[chosen]
    ends, at, begins = np.r_[starts[1:], len(numbers)], np.array(starts), np.zeros(len(numbers), bool)
    while len(at):
        begins[at] = True
        at = at + room[at]
        inside = at < ends
        at, ends = at[inside], ends[inside]
    first = np.flatnonzero(begins)
    selector, values, escapes = chosen[first], numbers, numbers[:0]
    if int(numbers.max()) >> 60:
        escaped = numbers >> np.uint64(60) > 0
        escapes, selector = numbers[escaped], np.where(escaped[first], 0, selector)
        values = np.where(escaped, np.cumsum(escaped).astype(np.uint64) - np.uint64(1), numbers)
    sizes = np.diff(np.r_[first, len(numbers)])
    lane = (np.arange(len(numbers)) - np.repeat(first, sizes)).astype(np.uint8)
    words = selector.astype(np.uint64) << np.uint64(60)
    words += np.add.reduceat(values << lane * np.repeat(WIDTHS.astype(np.uint8)[selector], sizes), first)
    return words, np.searchsorted(first, starts), escapes


def unpack(words: np.ndarray, sizes: np.ndarray, first_words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Numbers of whole blocks: ``sizes`` says how many each holds and ``first_words`` where in ``words`` it begins."""
    if not len(sizes):
        return np.zeros(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    # Only the last word of a block may hold fewer numbers than it has room for.
    counts[np.r_[first_words[1:], len(words)] - 1] -= np.add.reduceat(counts, first_words) - sizes
    before = np.cumsum(counts) - counts
    lane = np.arange(counts.sum()) - np.repeat(before, counts)
    width = np.repeat(WIDTHS[selector], counts).astype(np.uint64)
    numbers = np.repeat(words, counts) >> (lane.astype(np.uint64) * width) & ((np.uint64(1) << width) - np.uint64(1))
    far = np.repeat(selector == 0, counts)
    if far.any():
        numbers[far] = escapes[numbers[far].astype(np.int64)]
    return numbers
