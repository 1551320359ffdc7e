"""Word, line and shingle arithmetic on whole Arrow text columns with numpy.

A batch of texts is handled as one byte array with document boundaries, so that counting,
hashing and comparing cost a few array passes instead of Python work per word. Words are the
maximal runs of bytes that are not ASCII white space; UTF-8 keeps white space bytes out of
longer characters, so byte and character boundaries agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything but ASCII letters and the bytes of longer characters separates plain terms.
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False

_BASE = 0x9E3779B97F4A7C15 | 1
#: What each byte adds to a hash.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20_240_607)).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
_powers: dict[str, np.ndarray] = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    if len(_powers["up"]) <= n:
        size = max(1 << 16, 1 << int(n + 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=U64)
    return _powers["up"][: n + 1], _powers["down"][: n + 1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = values ^ (values >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Prefix polynomial hashes H with H[i] = sum of values[j] * base**j for j < i."""
    up, _ = powers(len(values))
    out = np.zeros(len(values) + 1, U64)
    np.cumsum(values * up[: len(values)], out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end), equal for equal content wherever it stands."""
    _, down = powers(len(prefix))
    return (prefix[ends] - prefix[starts]) * down[starts]


def running(flags: np.ndarray) -> np.ndarray:
    """Counts before each position; a range's count is the difference at its ends."""
    out = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=out[1:])
    return out


class Texts:
    """Texts as one byte array; text i is ``data[starts[i]:ends[i]]``. Null texts are empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        first, last = (int(bounds[0]), int(bounds[-1])) if len(column) else (0, 0)
        self.data = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
        self.starts, self.ends = (bounds[:-1] - first, bounds[1:] - first) if len(column) else (bounds[:0],) * 2

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """The text each byte belongs to."""
        return np.repeat(np.arange(len(self)), self.ends - self.starts)

    def spans(self, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the index of each text's first word (one more at the end)."""
        inside = ~separators[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.starts] = edge[self.ends] = True
        before = np.concatenate(([False], inside))
        after = np.concatenate((inside, [False]))
        starts = np.flatnonzero(after & (~before | edge))
        ends = np.flatnonzero(before & (~after | edge))
        return starts, ends, np.searchsorted(starts, np.append(self.starts, len(self.data)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
        """64-bit hashes of byte ranges, with A-Z read as a-z where ``lower``."""
        return mix(range_hashes(prefix_hashes((_LOWER_VALUES if lower else BYTE_VALUES)[self.data]), starts, ends))

    def piece(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def shingle_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within a text, the text of each and its first word.

    ``first`` has the index of each text's first word and the number of words at its end.
    """
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    count = max(0, len(words) - n + 1)
    at = np.flatnonzero(owner[:count] == owner[n - 1 :]) if count else np.zeros(0, np.int64)
    total = np.zeros(count, U64)
    for k in range(n):
        total = total * U64(_BASE) + words[k : k + count]
    return mix(total[at]), owner[at], at


def owned(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Keys that are equal only for an equal key of the same owner."""
    return mix(keys + owner.astype(U64) * U64(_BASE))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every position: whether its key occurs twice or more, and whether it occurred before."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    found = twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
    at = np.flatnonzero(found)
    later = found.copy()
    later[at[np.unique(keys[at], return_index=True)[1]]] = False
    return found, later


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(lengths, dtype=np.int64), 0
        while at < len(lengths):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + size, "right")))
            yield batch.slice(at, to - at)
            at = to
