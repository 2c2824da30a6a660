"""Arrow batches of texts as byte arrays: words, word hashes and word shingles without a loop over words.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. Hashes have 64 bits and depend on the words alone, so equal
words get equal hashes in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 17
SHINGLE_WORDS = 5

_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_PLACE_VALUES = _RNG.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)  # by place in a shingle, of 64 words at most
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: All ASCII bytes but letters and digits: words without their punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES), base)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most `limit` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, one text after another, and the n + 1 offsets. Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """Words of the texts of a column: start, end (bytes), hash, and row_at[i]:row_at[i + 1] for row i."""

    def __init__(self, column: pa.Array, between: np.ndarray = WHITE_SPACE):
        self.data, self.offsets = text_bytes(column)
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~between[self.data]
        starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        joined = cuts[inside[cuts] & inside[cuts + 1]]  # a text that ends and one that begins without white space
        starts[joined] = ends[joined] = True
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends)
        self.row_at = np.searchsorted(self.start, self.offsets)
        up, down = _power_tables(len(self.data) + 1)
        self._total, self._down = np.zeros(len(self.data) + 1, np.uint64), down
        np.cumsum(_BYTE_VALUES[self.data] * up[:len(self.data)], out=self._total[1:])
        self.hash = self.span_hashes(self.start, self.end)

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end], equal for equal bytes wherever they stand."""
        return mix((self._total[end] - self._total[start]) * self._down[start])

    def content_hashes(self) -> np.ndarray:
        """Two 64-bit values per text, equal for texts with the same words in the same order."""
        place = mix(np.arange(len(self.hash), dtype=np.uint64) - np.repeat(self.row_at[:-1], np.diff(self.row_at)).astype(np.uint64))
        both = np.zeros((len(self.hash) + 1, 2), np.uint64)
        both[1:, 0] = mix(self.hash ^ place)
        both[1:, 1] = mix(self.hash + place)
        both = np.cumsum(both, axis=0)
        return both[self.row_at[1:]] - both[self.row_at[:-1]]

    def shingle_sets(self, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
        """Per text its sorted distinct shingles; a shorter text is one shingle, one without words has none."""
        n, h = len(self.hash), self.hash
        runs = np.zeros(max(0, n - words + 1), np.uint64)
        for k in range(words if len(runs) else 0):
            runs += h[k:n - words + 1 + k] * _PLACE_VALUES[k]
        runs = mix(runs)
        for a, b in zip(self.row_at[:-1].tolist(), self.row_at[1:].tolist(), strict=True):
            if b - a >= words:
                own = np.sort(runs[a:b - words + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                yield mix(np.sum(h[a:b] * _PLACE_VALUES[:b - a], keepdims=True) + np.uint64(b - a << 32))
            else:
                yield h[:0]


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of one key at a time, from batches in which equal keys stand together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
