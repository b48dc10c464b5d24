"""Hashed word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

#: A random value for each byte and an odd base; a word's hash is the sum of its bytes' values times powers of the base.
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: list[str | None], gaps: np.ndarray = _WHITE) -> tuple[np.ndarray, ...]:
    """Every lower-case word of the texts: hashes, first and end byte, the bytes, and where each text's words begin.

    ``gaps`` tells for each byte whether it separates words.
    """
    parts = [(t or "").encode().lower() + b"\n" for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    space = gaps[data]
    before = np.concatenate([[True], space[:-1]])
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(space & ~before)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * np.cumprod(np.full(len(data), _BASE)))])
    inverses = np.cumprod(np.full(len(data), _INVERSE))
    hashes = _mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    return hashes, starts, ends, data, np.concatenate([[0], np.searchsorted(starts, np.cumsum([len(p) for p in parts]))])


def shingle_sets(texts: list[str | None], words: int = 4) -> list[np.ndarray]:
    """The distinct shingles of ``words`` lower-case words of each text as sorted 64-bit hashes.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    hashes, _, _, _, bounds = word_hashes(texts)

    def joined(columns: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(columns[0]), len(columns), np.uint64)
        for column in columns:
            total = _mixed(total * _BASE + column)
        return total

    n = max(0, len(hashes) - words + 1)
    all_ = joined([hashes[k : k + n] for k in range(words)])
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= words:
            sets.append(np.unique(all_[a : b - words + 1]))
        else:
            sets.append(joined([hashes[k : k + 1] for k in range(a, b)]) if b > a else np.zeros(0, np.uint64))
    return sets
