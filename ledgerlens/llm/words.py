"""Word and n-gram hashing over whole Arrow batches, without a Python step per word.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Every hash here is a function of the content
alone, so all tasks and reruns name equal text alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_IS_PLAIN = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)]) & ~_IS_SPACE


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_up, _down = _powers(_BASE, 1 << 12), _powers(_INVERSE, 1 << 12)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for every word, eight bytes a step."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), shape=(len(data) + 1,), strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) * np.uint64(_BASE) ^ _head(eights, starts, left))
    more = np.flatnonzero(left > 8)
    done = 8
    while len(more):
        if done >= 256:  # no word of a language: one running sum for each
            for i in more.tolist():
                rest = data[starts[i] + done : ends[i]].astype(np.uint64)
                out[i] = mix(out[i : i + 1] ^ span_hashes(mix(rest + np.uint64(1)), np.zeros(1, int), np.array([len(rest)])))[0]
            break
        out[more] = mix(out[more] * np.uint64(5) + _head(eights, starts[more] + done, left[more] - done))
        done += 8
        more = more[left[more] > done]
    return out


def _head(eights: np.ndarray, starts: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next eight bytes from each start, those past the word's end blanked."""
    unused = np.maximum(0, 8 - left).astype(np.uint64) * np.uint64(8)
    return eights[starts] << unused


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for every span; equal content gives equal hashes.

    One running polynomial sum serves all spans, whatever their lengths.
    """
    global _up, _down
    if len(values) >= len(_up):
        size = 1 << (len(values) + 1).bit_length()
        _up, _down = _powers(_BASE, size), _powers(_INVERSE, size)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _up[: len(values)], out=sums[1:])
    inner = (sums[ends] - sums[starts]) * _down[starts]
    return mix(inner + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@dataclass
class Words:
    """The words of some documents: byte spans into ``data``, hashes, and each document's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The document's position for every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def slices(batch: pa.RecordBatch | pa.Table, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into row ranges of about ``limit`` text bytes; a longer text comes alone and whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    at, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > at and total + size > limit:
            yield batch.slice(at, i - at)
            at, total = i, 0
        total += size
    if at < len(sizes):
        yield batch.slice(at)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's bounds in it. A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def words_of(texts: pa.Array | pa.ChunkedArray, lower: bool = False, marks: bool = False) -> Words:
    """Find and hash the words of every text. A null text has no words.

    ``lower`` folds A-Z only; with ``marks``, ASCII punctuation right after an ASCII letter
    or digit begins a word of its own.
    """
    data, bounds = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    solid = ~_IS_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    stops = solid.copy()
    stops[:-1] &= ~solid[1:]
    if marks:
        cut = _IS_PLAIN[data[:-1]] & _IS_MARK[data[1:]]
        begins[1:] |= cut
        stops[:-1] |= cut
    # A document's edges also end words.
    inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    begins[inner] = solid[inner]
    stops[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = _word_hashes(data, starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def ngram_starts(words: Words, n: int) -> np.ndarray:
    """Positions of the first words of all runs of ``n`` words inside one document."""
    ends = np.repeat(words.first[1:], words.counts())
    return np.flatnonzero(np.arange(n, len(ends) + n) <= ends)
