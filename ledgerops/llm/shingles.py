"""Word shingles of texts as 64-bit hashes, worked out with numpy."""

from __future__ import annotations

from functools import cache

import numpy as np

SHINGLE_WORDS = 5

_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WEIGHTS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every bit over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    up = np.full(_SEGMENT + 1, _BASE, np.uint64)
    down = np.full(_SEGMENT + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word in at most a segment of bytes."""
    up, down = _powers()
    data = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up[: len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts])


def _long_word(data: np.ndarray, at: int) -> tuple[np.ndarray, int]:
    """Hash and end of the word that starts at ``at``, a segment at a time; equal to what :func:`_word_hashes` gives."""
    total, power, gaps = 0, 1, []
    while at < len(data) and not len(gaps):
        piece = data[at : at + _SEGMENT]
        gaps = np.flatnonzero((piece == 32) | ((piece >= 9) & (piece <= 13)))
        piece = piece[: gaps[0]] if len(gaps) else piece
        piece = piece + 32 * ((piece >= 65) & (piece <= 90)).astype(np.uint8)
        total += int((piece * _powers()[0][: len(piece)]).sum(dtype=np.uint64)) * power
        power = power * pow(_BASE, len(piece), 1 << 64) % (1 << 64)
        at += len(piece)
    return mix64(np.array([total % (1 << 64)], np.uint64)), at


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's 5-word shingles, A-Z lower-cased.

    With fewer words the whole sequence is the one shingle; without any the
    set is empty.
    """
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) <= _SEGMENT:
        words = _word_hashes(data)
    else:
        parts, at = [], 0
        while at < len(data):
            end = min(at + _SEGMENT, len(data))
            if end < len(data):  # back to the last white space
                piece = data[at:end]
                gaps = np.flatnonzero((piece == 32) | ((piece >= 9) & (piece <= 13)))
                if not len(gaps):
                    word, at = _long_word(data, at)
                    parts.append(word)
                    continue
                end = at + int(gaps[-1]) + 1
            parts.append(_word_hashes(data[at:end]))
            at = end
        words = np.concatenate(parts)
    if not len(words):
        return words
    if len(words) < SHINGLE_WORDS:
        return mix64((words * _WEIGHTS[: len(words)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(words)))
    n = len(words) - SHINGLE_WORDS + 1
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        total += words[k : k + n] * _WEIGHTS[k]
    return np.unique(mix64(total))


def similarity_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union of two sorted sets."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)) or not len(a):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(a) + len(b) - common)


def common_counts(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Sizes of the intersections sets[first] and sets[second], for many pairs among few sets.

    Hashes that several sets hold become bits, 16,384 at a time.
    """
    common = np.zeros(len(first), np.int64)
    values, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    column, row = np.cumsum(shared) - 1, np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    row, column = row[shared[place]], column[place[shared[place]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    slab = 1 << 14
    for low in range(0, int(shared.sum()), slab):
        start, end = np.searchsorted(column, [low, low + slab])
        held = np.zeros((len(sets), slab), bool)
        held[row[start:end], column[start:end] - low] = True
        bits = np.packbits(held, axis=1).view(np.uint64)[:, : (int(column[end - 1]) - low) // 64 + 1]
        for at in range(0, len(first), slab):
            pairs = slice(at, at + slab)
            common[pairs] += np.bitwise_count(bits[first[pairs]] & bits[second[pairs]]).sum(axis=1, dtype=np.int64)
    return common
