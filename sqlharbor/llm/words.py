"""Word positions and hashes of many texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1  # odd, so it has an inverse modulo 2**64
MASK = (1 << 64) - 1
BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
GROUP_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII but letters and digits; bytes of other characters count as letters.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        size = max(2 * n, GROUP_BYTES)
        for i, factor in enumerate((BASE, pow(BASE, -1, MASK + 1))):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    up, _ = powers(len(data))
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * up[:len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each span, the same wherever they stand."""
    _, down = powers(len(prefix))
    return scramble((prefix[ends] - prefix[starts]) * down[starts])


@dataclass
class Words:
    """The words of several texts: hash and text number of each, and where a text's words start."""

    hashes: np.ndarray
    owner: np.ndarray
    first: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    def shingles(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; only those inside one text are meaningful."""
        n = max(0, len(self.hashes) - size + 1)
        out = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            out = out * np.uint64(BASE) + self.hashes[k:k + n]
        return scramble(out)


def find_words(texts: Sequence[bytes], separators: np.ndarray) -> Words:
    """Split texts at bytes marked in ``separators``, which must include the line feed."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
    inside = ~separators[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    lengths = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    text_starts = np.cumsum(lengths) - lengths + 1
    first = np.searchsorted(starts, np.append(text_starts, len(data)))
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(span_hash(prefix_hash(data), starts, ends), owner, first, data, text_starts)


def groups(sizes: Sequence[int], limit: int = GROUP_BYTES) -> Iterator[slice]:
    """Runs of neighbouring texts of about ``limit`` bytes together, or one longer text."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield slice(start, i)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield slice(start, len(sizes))
