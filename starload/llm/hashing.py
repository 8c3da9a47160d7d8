"""Rolling hashes over whole columns of texts.

All hashes are 64-bit.  A sequence's hash is a polynomial in its elements, taken
from prefix sums, so the hashes of all windows of a column cost a few passes of
numpy and no loop over texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each number (splitmix64)."""
    x = x + np.uint64((salt * BASE + BASE) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64; kept for the next block."""
    if base not in _powers or len(_powers[base]) < count:
        steps = np.full(max(count, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:count]


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for each start and end."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(BASE, len(values)), dtype=np.uint64, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


BYTE_VALUES = mixed(np.arange(256, dtype=np.uint64), 1)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end (null: none), and where each starts, with the total last."""
    texts = texts.cast(pa.large_string()).fill_null("")
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[edges[0] : edges[-1]]
    return raw, edges - edges[0]


class Words:
    """The words of a column of texts: runs of anything but ASCII white space.

    ``starts`` and ``ends`` are byte positions in ``raw``, ``hashes`` the words'
    hashes, and ``edges`` the index of each text's first word, with the total last.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        raw, text_edges = text_bytes(texts)
        self.raw = _LOWER[raw] if fold_case else raw
        inside = ~_SPACE[self.raw]
        opens, closes = np.zeros(len(raw) + 1, dtype=bool), np.zeros(len(raw) + 1, dtype=bool)
        if len(raw):
            opens[text_edges[:-1]] = closes[text_edges[1:]] = True  # no word runs on into the next text
            opens[1:-1] |= ~inside[:-1]
            closes[1:-1] |= ~inside[1:]
            closes[len(raw)] = True
        self.starts = np.flatnonzero(opens[:-1] & inside)
        self.ends = np.flatnonzero(closes[1:] & inside) + 1
        self.edges = np.searchsorted(self.starts, text_edges)
        self.hashes = spans(BYTE_VALUES[self.raw], self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of ``size`` words that lies in one text."""
        first = np.arange(max(0, len(self.hashes) - size + 1))
        text = np.searchsorted(self.edges, first, side="right")
        first = first[first + size <= self.edges[np.minimum(text, len(self.edges) - 1)]]
        return first, spans(self.hashes, first, first + size)


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    width, least = 1, values
    while 2 * width <= size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(least) - (size - width)], least[size - width :]) if size > width else least


_PLACE = np.uint64((1 << 28) - 1)


def anchored_runs(first: np.ndarray, grams: np.ndarray, choices: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut the windows that start at ``first`` into runs with a common anchor.

    ``grams[i]`` hashes the short sequence from element i on.  A window's anchor is
    the one with the least hash among the ``choices`` short sequences in it (the
    leftmost of equals), so equal windows have equal anchors, wherever they are.
    Returns each run's position in ``first``, with the total last, and its anchor's hash.
    """
    if not len(first):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    least = sliding_least((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), choices)[first] & _PLACE
    edges = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1, [len(first)]])
    return edges, grams[least[edges[:-1]].astype(np.int64)]
