"""Words of whole texts as 64-bit hashes, computed on byte arrays inside Spark tasks.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, with A to Z lower-cased. Every word of an Arrow
column is hashed at once with numpy: a running polynomial sum over the bytes
gives the hash of any span as a difference of two entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once, so that working arrays stay small; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_RNG = np.random.default_rng(20240902)
_BYTE_VALUES = _RNG.integers(1, 2**64 - 1, size=256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return self.up, self.down


_POWERS = _PowerTable()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of the public splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str = "text", most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, cut so that each part's texts stay near ``most_bytes``."""
    if not batch.num_rows:
        return
    _, bounds = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(bounds, bounds[start] + most_bytes, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def hashed_words(texts: pa.Array, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``texts`` in order, and the offsets of each text's words.

    With ``prefixes``, the result has one more column per length: the hash of
    the word's first so many bytes (of the whole word if it is shorter).
    """
    raw, bounds = text_bytes(texts)
    n = len(raw)
    if not n:
        return np.zeros((0, 1 + len(prefixes)) if prefixes else 0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    up, down = _POWERS.upto(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * up[:n], out=total[1:])
    inside = ~_IS_SPACE[raw]
    first = np.zeros(n + 1, bool)
    first[bounds] = True
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    offsets = np.searchsorted(starts, bounds)
    own = [mix((total[ends] - total[starts]) * down[starts])]
    for length in prefixes:
        cut = np.minimum(starts + length, ends)
        own.append(mix((total[cut] - total[starts]) * down[starts] + np.uint64(length)))
    return (np.stack(own, axis=1) if prefixes else own[0]), offsets
