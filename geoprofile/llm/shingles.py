"""Word shingles of whole texts as 64-bit hashes, computed on raw UTF-8 with numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
Everything is vectorised over many documents at a time, so no Python object is
made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5
#: Texts are hashed in pieces of about this many bytes, which bounds the working arrays.
PIECE_BYTES = 1 << 18

#: Bytes that stand between words: ASCII white space, or everything in ASCII but letters and digits.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SHIFT = np.uint64(32)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte, the same for a letter in either case."""
    values = np.random.default_rng(5).integers(0, 1 << 64, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            steps = np.full(max(n, 2 * PIECE_BYTES), _BASE)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = _INVERSE
            self.down = np.multiply.accumulate(steps)


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over the whole word."""
    x = (x ^ (x >> _SHIFT)) * _MIX
    x = (x ^ (x >> _SHIFT)) * _MIX
    return x ^ (x >> _SHIFT)


def _piece_words(data: np.ndarray, breaks: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in data; a word also ends where a new text begins."""
    inside = ~between[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[breaks] = True
    starts = np.flatnonzero(inside & edge[:-1])
    ends = np.flatnonzero(inside & edge[1:]) + 1
    _POWERS.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _POWERS.up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _POWERS.down[starts]), starts


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets into them; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    return np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8), offsets


def _cut(data: np.ndarray, start: int, stop: int, between: np.ndarray) -> int:
    """A place near start + PIECE_BYTES where no word is torn."""
    at = start + PIECE_BYTES
    while at < stop:
        spaces = np.flatnonzero(between[data[at : at + PIECE_BYTES]])
        if len(spaces):
            return at + int(spaces[0])
        at += PIECE_BYTES
    return stop


def words_by_text(column: pa.Array, between: np.ndarray = SPACES) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(column)
    while row < rows:
        start = int(offsets[row])
        upto = max(row + 1, int(np.searchsorted(offsets, start + PIECE_BYTES, "right")) - 1)
        stop = int(offsets[upto])
        if upto == row + 1 and stop - start > PIECE_BYTES:
            parts = []
            while start < stop:
                cut = _cut(data, start, stop, between)
                parts.append(_piece_words(data[start:cut], np.zeros(0, np.int64), between)[0])
                start = cut
            yield np.concatenate(parts)
        else:
            bounds = offsets[row : upto + 1] - start
            words, starts = _piece_words(data[start:stop], bounds, between)
            yield from np.split(words, np.searchsorted(starts, bounds[1:-1]))
        row = upto


def word_runs(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the `size` words from each position on; none in a shorter text."""
    out = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size):
        out = (out ^ words[k : k + len(out)]) * _MIX
        out ^= out >> _SHIFT
    return out


def shingle_set(words: np.ndarray, size: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; a shorter text is one shingle."""
    if not len(words):
        return words
    out = word_runs(words, min(size, len(words)))
    out.sort()
    return out[np.concatenate(([True], out[1:] != out[:-1]))]


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """100 * intersection >= percent * union, for sorted sets; never true for an empty one."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)) or not len(a):
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)
