"""Words and word shingles of whole Arrow batches as 64-bit hashes.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``; A-Z are
lower-cased. All documents of a batch are hashed together with NumPy, so the
cost per document is a few array passes, not a Python loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text handled at once. The temporary arrays take about fifty times as much.
CHUNK_BYTES = 2_000_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_TABLE_WIDTH = 64


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(count: int, salt: int = 0) -> np.ndarray:
    """``count`` odd 64-bit multipliers."""
    return mix((np.arange(1, count + 1, dtype=np.uint64) + np.uint64(salt << 20)) * _GOLDEN) | np.uint64(1)


_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Hash of byte b at place p of its word, at 256 * p + b.
_PLACED = mix((np.arange(256 * _TABLE_WIDTH, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and their offsets; a null text is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of whole documents of about ``most``
    bytes: (first document, end document, bytes, offsets from 0)."""
    if not len(column):
        return
    data, offsets = text_buffers(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        end = min(end, len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each document's word count."""
    inside = np.empty(len(data) + 1, dtype=bool)
    np.logical_not(_IS_SPACE[data], out=inside[:-1])
    inside[-1] = False
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]  # a document's first byte starts a word even after another's last
    ends = inside[:-1] & ~inside[1:]
    tails = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    ends[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and each document's word count."""
    starts, ends, counts = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    letters = _LOWER[data[~_IS_SPACE[data]]].astype(np.int64)
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    far = np.flatnonzero(place >= _TABLE_WIDTH)
    placed = _PLACED[(place & (_TABLE_WIDTH - 1)) * 256 + letters]
    if len(far):
        placed[far] = mix((place[far] * 256 + letters[far] + 1).astype(np.uint64) * _GOLDEN)
    return mix(np.add.reduceat(placed, first) + lengths.astype(np.uint64)), counts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct ``width``-word shingles, sorted, one document
    after the other, and the set sizes. A document of fewer words has one
    shingle, the whole sequence; one without words has none."""
    words, counts = word_hashes(data, offsets)
    factors = seeds(width)
    ends = np.cumsum(counts)
    per_doc = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.cumsum(per_doc) - per_doc
    out = np.zeros(int(per_doc.sum()), dtype=np.uint64)
    if len(words) >= width:
        sums = sum(words[k:len(words) - width + 1 + k] * factors[k] for k in range(width))
        full = np.flatnonzero(counts >= width)
        take = np.repeat(ends[full] - counts[full], per_doc[full]) + _ramp(per_doc[full])
        out[np.repeat(first[full], per_doc[full]) + _ramp(per_doc[full])] = sums[take]
    for doc in np.flatnonzero((counts > 0) & (counts < width)):
        own = words[ends[doc] - counts[doc]:ends[doc]]
        out[first[doc]] = (own * factors[:len(own)]).sum() + np.uint64(len(own))
    out = mix(out)
    for a, b in zip(first.tolist(), (first + per_doc).tolist()):
        if b - a > 1:
            out[a:b].sort()
    keep = np.ones(len(out), dtype=bool)
    if len(out):
        keep[1:] = out[1:] != out[:-1]
        keep[first[per_doc > 0]] = True
    sizes = np.zeros(len(counts), dtype=np.int64)
    filled = per_doc > 0
    if filled.any():
        sizes[filled] = np.add.reduceat(keep.astype(np.int64), first[filled])
    return out[keep], sizes


def _ramp(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each length, one after the other."""
    return np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
