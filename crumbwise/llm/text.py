"""Vectorised word hashing over Arrow text columns, shared by the text operators.

A word is a maximal run of bytes that are not separators. Its 64-bit hash is
a polynomial over its bytes, taken from one running sum over the buffer, so no
Python object is made per word. Hashes depend only on the bytes: every task,
executor and run gives the same ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
# Text bytes hashed in one step; bounds the working arrays, not the text.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def extended(schema: StructType, more: str) -> StructType:
    """A schema with further columns, given as DDL."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = powers(_BASE, BLOCK_BYTES + 1), powers(_BASE_INVERSE, BLOCK_BYTES + 1)


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut record batches so that each holds about ``max_bytes`` of text, or one text.

    Yields the slice and its text column with nulls as empty texts.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(at, to - at), texts.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets where each begins and ends."""
    wide = texts.cast(pa.large_string())
    offsets = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset:wide.offset + len(wide) + 1]
    data = wide.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """Words of a slice of texts: hash, byte range, and the word range of each text.

    ``fold`` maps bytes before hashing (for example to lower case).
    ``grams`` asks for the hash of the ``grams`` bytes from each byte on.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE,
                 fold: np.ndarray | None = None, grams: int = 0):
        raw, offsets = text_bytes(texts)
        apart = np.zeros(256, bool)
        apart[list(separators)] = True
        codes = _CODES if fold is None else _CODES[fold]
        inside = ~apart[raw]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(raw))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = np.empty(len(self.starts), np.uint64)
        self.grams = np.empty(len(raw), np.uint64) if grams else None
        at = 0
        while at < len(self.starts):
            begin = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, begin + BLOCK_BYTES, "right")))
            end = self.ends[to - 1]
            up, down = (_UP, _DOWN) if end - begin <= BLOCK_BYTES else (
                powers(_BASE, end - begin + 1), powers(_BASE_INVERSE, end - begin + 1))
            sums = np.zeros(end - begin + 1, np.uint64)
            np.cumsum(codes[raw[begin:end]] * up[:end - begin], out=sums[1:])
            s, e = self.starts[at:to] - begin, self.ends[at:to] - begin
            self.hashes[at:to] = (sums[e] - sums[s]) * down[s]
            if grams:
                tail = np.minimum(np.arange(end - begin) + grams, end - begin)
                self.grams[begin:end] = (sums[tail] - sums[:-1]) * down[:end - begin]
            at = to
        self.hashes = mix(self.hashes + (self.ends - self.starts).astype(np.uint64))


class WordTable:
    """Ids of words by their hash, in a table of fixed size where a newer word takes the place of an older one.

    ``encode`` gives the ids of a list of distinct words, one after the other,
    and how many each has. Memory stays bounded however many words there are.
    """

    SLOTS, KEPT_IDS = 1 << 21, 1 << 23

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], separators: bytes = WHITE_SPACE):
        self.encode, self.separators = encode, separators
        self.hashes, self.begins, self.sizes = (np.zeros(self.SLOTS, kind) for kind in (np.uint64, np.int64, np.int32))
        self.kept = np.zeros(0, "<u4")

    def ids(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """The words of ``texts``, their ids, and where the ids of each word begin; new words are encoded once."""
        if len(self.kept) > self.KEPT_IDS:
            self.hashes[:], self.kept = 0, self.kept[:0]
        words, raw = Words(texts, self.separators), text_bytes(texts)[0]
        slots = (words.hashes % np.uint64(self.SLOTS)).astype(np.int64)
        begins, sizes = self.begins[slots], self.sizes[slots]
        new = np.flatnonzero(self.hashes[slots] != words.hashes)
        _, first, which = np.unique(words.hashes[new], return_index=True, return_inverse=True)
        first = new[first]
        ids, counts = self.encode([raw[a:b].tobytes().decode() for a, b in zip(words.starts[first], words.ends[first])])
        starts = len(self.kept) + np.cumsum(counts) - counts
        begins[new], sizes[new] = starts[which], counts[which]
        self.kept = np.concatenate([self.kept, ids])
        # Of new words that share a slot one stays, with all its figures.
        used, one = np.unique(slots[first], return_index=True)
        self.hashes[used], self.begins[used], self.sizes[used] = words.hashes[first[one]], starts[one], counts[one]
        written = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        return words, self.kept[np.arange(written[-1]) + np.repeat(begins - written[:-1], sizes)], written


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the range of each text.

    A text of fewer words has one shingle of all of them; a text without
    words has none. Repeated shingles stay.
    """
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    take = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.cumsum(take)
    rolled = np.zeros(len(h), np.uint64)
    for k in range(min(size, len(h))):
        rolled[:len(h) - k] += h[k:] * _UP[k + 1]
    picked = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[:-1] - (ends - take), take)
    out = rolled[picked]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = h[bounds[i]:bounds[i + 1]]
        out[ends[i] - 1] = (own * _UP[1:len(own) + 1]).sum(dtype=np.uint64)
    return mix(out), np.concatenate([[0], ends])
