"""Word shingles as 64-bit hashes, for code that runs in Python workers."""

from __future__ import annotations

import functools

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_PIECE = 1 << 20  # bytes of a text hashed at once, more only for a longer word


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that leaves no visible order (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def factors(count: int, dtype: type = np.uint64) -> np.ndarray:
    """Odd factors, each of which turns hashes into another order of them."""
    values = mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_STEP))
    return (values >> np.uint64(64 - 8 * np.dtype(dtype).itemsize)).astype(dtype) | dtype(1)


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64) + np.uint64(_STEP))
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@functools.lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    up, down = np.full(count, _STEP, dtype=np.uint64), np.full(count, pow(_STEP, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _hashes_of(data: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes: a polynomial in them, from differences of one running sum."""
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if len(starts) == 0:
        return np.empty(0, dtype=np.uint64)
    up, down = _powers(max(_PIECE, 1 << int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE_VALUES[data] * up[: len(data)])])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """A hash per word; words are separated by U+0020 and U+0009 to U+000D, A-Z lower-cased."""
    raw = text if isinstance(text, bytes) else (text or "").encode()
    data = np.frombuffer(raw.lower(), dtype=np.uint8)  # bytes.lower() leaves all but A-Z
    if len(data) <= _PIECE:
        return _hashes_of(data)
    spaces = np.flatnonzero(_IS_SPACE[data])
    wanted = np.searchsorted(spaces, np.arange(_PIECE, len(data), _PIECE))
    cuts = np.unique(spaces[wanted[wanted < len(spaces)]])
    return np.concatenate([_hashes_of(part) for part in np.split(data, cuts)])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words, in text order; of fewer words, one for all."""
    if len(words) == 0:
        return words
    length = min(size, len(words))
    total = np.full(len(words) - length + 1, length, dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(_STEP) + words[i : len(words) - length + 1 + i]
    return mix(total)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    ordered = np.sort(hashes)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingle hashes of ``text``, sorted."""
    return distinct(shingle_hashes(word_hashes(text), size))
