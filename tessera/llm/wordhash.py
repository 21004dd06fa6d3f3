"""Hash the words of many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: ASCII white space: the characters between words.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: Texts are handled in groups of about this many bytes.
GROUP_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base modulo 2**64, and of its inverse."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(n, _BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_groups(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row starts) for runs of texts; nulls are empty.

    A zero byte's place is taken by a line feed before, between and after the
    texts, so no word or n-gram spans two of them. Row i has the bytes from
    starts[i] to starts[i + 1] - 1.
    """
    rows = [(x or "").encode("utf-8", "surrogatepass") for x in texts.to_pylist()]
    first = 0
    while first < len(rows):
        last, size = first, 0
        while last < len(rows) and (last == first or size + len(rows[last]) <= GROUP_BYTES):
            size += len(rows[last]) + 1
            last += 1
        data = np.frombuffer(b"\n" + b"\n".join(rows[first:last]) + b"\n", np.uint8)
        starts = np.cumsum([1, *(len(x) + 1 for x in rows[first:last])])
        yield first, data, starts
        first = last


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each run of bytes other than white space.

    Long input is cut at white space into pieces, so memory beyond the result
    stays bounded unless a single word is long.
    """
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + GROUP_BYTES, len(data))
        if end < len(data):
            spaces = np.flatnonzero(SPACES[data[at:end]])
            if len(spaces):
                end = at + int(spaces[-1]) + 1
            else:
                later = np.flatnonzero(SPACES[data[end:]])
                end = end + int(later[0]) + 1 if len(later) else len(data)
        piece = data[at:end]
        inside = np.concatenate(([False], ~SPACES[piece], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begin, stop = edges[::2], edges[1::2]
        up, down = _powers(max(GROUP_BYTES, 1 << int(len(piece)).bit_length()))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[: len(piece)])))
        starts.append(begin + at)
        hashes.append(mixed((sums[stop] - sums[begin]) * down[begin]))
        at = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)
