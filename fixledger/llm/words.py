"""Vectorised 64-bit hashes of words and word shingles.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``; ``A-Z`` count as
``a-z``. Two different words share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes of text that are hashed at once; a longer single text is hashed alone.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Everything but ASCII letters, digits and the bytes of other characters.
PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_VALUE[65:91] = _VALUE[97:123]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        grown = []
        for base in (_BASE, _INVERSE):
            p = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            p[0] = 1
            grown.append(np.multiply.accumulate(p))
        _powers = (grown[0], grown[1])
    return _powers


def _hash_slice(texts: Sequence[bytes], gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    space = gaps[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    firsts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(start, firsts)


def slices(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of about ``SLICE_BYTES``: the first text's position and the bytes."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if held and size + len(raw) > SLICE_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield first, held


def word_hashes(texts: Sequence[str | None], gaps: np.ndarray = _SPACE) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order; a null text has none.

    ``gaps`` says for each byte whether it separates words; a space always has to.
    """
    for _, held in slices(texts):
        hashes, at = _hash_slice(held, gaps)
        for a, b in zip(at, at[1:]):
            yield hashes[a:b]


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct shingles of ``size`` words; fewer words form one shingle, none give none."""
    if not len(words):
        return words
    size = min(size, len(words))
    joined = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        joined = mix(joined) + words[k : len(words) - size + 1 + k]
    return np.unique(mix(joined + np.uint64(size)))
