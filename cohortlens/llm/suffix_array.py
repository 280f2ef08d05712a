"""Suffix arrays by induced sorting, on numpy arrays."""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one isn't."""
    size = len(text)
    unlike = text[:-1] != text[1:]
    differs = np.flatnonzero(unlike)
    if not len(differs):
        return np.zeros(size, bool)
    following = np.append(0, np.cumsum(unlike))
    at = differs[np.minimum(following, len(differs) - 1)]
    return (text[at] < text[at + 1]) & (following < len(differs))


def _place(found: np.ndarray, text: np.ndarray, array: np.ndarray, next_free: np.ndarray, step: int) -> None:
    """Append suffixes to the buckets of their first letters, in order."""
    letters = text[found]
    order = np.argsort(letters, kind="stable")
    counts = np.bincount(letters, minlength=256)
    used = np.flatnonzero(counts)
    within = np.arange(len(found)) - np.repeat(np.cumsum(counts[used]) - counts[used], counts[used])
    array[np.repeat(next_free[used], counts[used]) + step * within] = found[order]
    next_free[used] += step * counts[used]


def _induce(text: np.ndarray, smaller: np.ndarray, sorted_lms: np.ndarray) -> np.ndarray:
    """The order of all suffixes that the order of the leftmost-smaller ones implies."""
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    array = np.full(len(text), -1, np.int64)
    lms_counts = np.bincount(text[sorted_lms], minlength=256)
    lms_ends = np.cumsum(lms_counts)

    larger_free = starts.copy()
    last = np.array([len(text) - 1])
    _place(last, text, array, larger_free, 1)
    for letter in np.flatnonzero(sizes).tolist():
        at = int(starts[letter])
        while at < larger_free[letter]:  # a run of one letter adds to its own bucket
            batch, at = array[at : larger_free[letter]], int(larger_free[letter])
            before = batch[batch > 0] - 1
            _place(before[~smaller[before]], text, array, larger_free, 1)
        batch = sorted_lms[lms_ends[letter] - lms_counts[letter] : lms_ends[letter]]
        before = batch[batch > 0] - 1
        _place(before[~smaller[before]], text, array, larger_free, 1)

    smaller_free = ends - 1
    for letter in np.flatnonzero(sizes)[::-1].tolist():
        at = int(ends[letter]) - 1
        while at > smaller_free[letter]:
            batch, at = array[smaller_free[letter] + 1 : at + 1][::-1], int(smaller_free[letter])
            before = batch[batch > 0] - 1
            _place(before[smaller[before]], text, array, smaller_free, -1)
        batch = array[starts[letter] : larger_free[letter]][::-1]
        before = batch[batch > 0] - 1
        _place(before[smaller[before]], text, array, smaller_free, -1)
    return array


def _ranks(names: np.ndarray, covered: int, depth: int) -> np.ndarray:
    """Ranks of the suffixes of a sequence of names, compared over ``depth`` names at least.

    Neighbouring names are joined and ranked anew, and the sequence of these is
    ranked in the same way, until all differ.
    """
    if covered >= depth or not len(names) or names.max() + 1 == len(names):
        return names
    beyond = np.append(names[covered:] + 1, np.zeros(min(covered, len(names)), np.int64))
    _, joined = np.unique(names * (len(names) + 2) + beyond, return_inverse=True)
    return _ranks(joined.astype(np.int64), 2 * covered, depth)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of a byte array, ordered by their first ``depth`` bytes at least."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _smaller_than_next(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(lms):
        return _induce(text, smaller, lms)
    first = lms[np.argsort(text[lms], kind="stable")]
    by_substring = _induce(text, smaller, first)
    is_lms = np.zeros(len(text), bool)
    is_lms[lms] = True
    order = by_substring[is_lms[by_substring]]
    length = np.zeros(len(text), np.int64)
    length[lms] = np.append(np.diff(lms), len(text) - lms[-1]) + 1
    a, b = order[1:], order[:-1]
    same = length[a] == length[b]
    offset, open_pairs = 0, np.flatnonzero(same)
    while len(open_pairs):
        x, y = a[open_pairs] + offset, b[open_pairs] + offset
        inside = np.maximum(x, y) < len(text)
        equal = inside & (text[np.minimum(x, len(text) - 1)] == text[np.minimum(y, len(text) - 1)])
        same[open_pairs[~equal]] = False
        offset += 1
        open_pairs = open_pairs[equal & (length[a[open_pairs]] > offset)]
    name = np.zeros(len(text), np.int64)
    name[order] = np.cumsum(np.append(False, ~same))
    ranks = _ranks(name[lms], 1, depth // 2 + 2)
    return _induce(text, smaller, lms[np.argsort(ranks, kind="stable")])
