"""Words and hashes of whole batches of texts, as numpy arrays over their UTF-8 bytes.

A word is a run of characters other than space and the controls 9 to 13.  All
texts of a chunk lie in one byte array, so splitting and hashing cost a few
array operations per chunk and none per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = (9, 10, 11, 12, 13, 32)
CHUNK_BYTES = 2_000_000
# Arrays with several numbers per byte cover this much text at a time.
STRETCH_BYTES = 1 << 18

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


@dataclass
class Words:
    """Words of a chunk of texts.

    ``data`` holds the bytes of all texts; ``starts`` and ``ends`` bound each
    word in it; ``text_of`` names each word's text; text ``i`` has the words
    ``first[i]`` to ``first[i + 1]`` and the bytes ``edges[i]`` to ``edges[i + 1]``.
    """

    data: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray
    first: np.ndarray


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about ``max_bytes``; a longer text stays whole, on its own."""
    if len(texts) == 0:
        return
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0), dtype=np.int64)
    part = np.cumsum(sizes) // max_bytes
    cuts = np.flatnonzero(np.diff(part)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, len(texts)], strict=True):
        yield texts.slice(lo, hi - lo)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each begins; null is empty."""
    flat = pa.concat_arrays([pa.compute.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(flat.buffers()[1], dtype=np.int64)[flat.offset:flat.offset + len(flat) + 1]
    body = flat.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8)[offsets[0]:offsets[-1]] if body else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def split_words(data: np.ndarray, edges: np.ndarray) -> Words:
    space = np.zeros(256, bool)
    space[list(WHITE_SPACE)] = True
    inside = ~space[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    # A text's edge ends a word even where no white space stands there.
    edge = edges[(edges > 0) & (edges < len(data))]
    begins[edge] = inside[edge]
    finishes[edge - 1] = inside[edge - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    first = np.searchsorted(starts, edges)
    return Words(data, edges, starts, ends, np.repeat(np.arange(len(edges) - 1), np.diff(first)), first)


def stretches(words: Words) -> Iterator[tuple[slice, Words]]:
    """The words in runs of about ``STRETCH_BYTES`` bytes: their places, and the words over their own bytes only."""
    cuts = np.flatnonzero(np.diff(words.starts // STRETCH_BYTES)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, len(words.starts)], strict=True):
        if lo < hi:
            begin, end, at = words.starts[lo], words.ends[hi - 1], slice(lo, hi)
            yield at, Words(words.data[begin:end], np.array([0, end - begin]), words.starts[at] - begin, words.ends[at] - begin,
                            np.zeros(hi - lo, np.int64), np.array([0, hi - lo]))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over its bytes, taken from running sums.

    The sums run over one stretch of ``STRETCH_BYTES`` after the other, so a very
    long text needs no more room for them than a short one.
    """
    n = len(words.data)
    hashes, scale = np.zeros(len(words.starts), np.uint64), np.ones(len(words.starts), np.uint64)
    if not len(hashes):
        return hashes
    letters = mix(np.arange(1, 257, dtype=np.uint64))
    size = min(n, STRETCH_BYTES)
    powers, back = np.full(size, _HASH_BASE, np.uint64), np.full(size, _HASH_BASE_INVERSE, np.uint64)
    powers[0] = back[0] = 1
    np.cumprod(powers, out=powers)
    np.cumprod(back, out=back)
    total, before = np.zeros(size + 1, np.uint64), 0
    for at in range(0, n, size):
        part = letters[words.data[at:at + size]]
        stop = at + len(part)
        part *= powers[:len(part)]
        part *= np.uint64(pow(_HASH_BASE, at, 2**64))
        np.cumsum(part, out=total[1:len(part) + 1])
        total[:len(part) + 1] += np.uint64(before)
        begun = slice(*np.searchsorted(words.starts, (at, stop)))
        ended = slice(*np.searchsorted(words.ends, (at, stop), side="right"))
        hashes[begun] -= total[words.starts[begun] - at]
        scale[begun] = back[words.starts[begun] - at] * np.uint64(pow(_HASH_BASE_INVERSE, at, 2**64))
        hashes[ended] += total[words.ends[ended] - at]
        before, total[0] = int(total[len(part)]), 0
    return mix(hashes * scale)


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's runs begin.

    A text with fewer words has one run, all its words; one without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    stop = np.repeat(first[1:], runs)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        out = out * np.uint64(_HASH_BASE) + np.where(at + k < stop, padded[at + k], np.uint64(k + 1))
    return mix(out), begin


def sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring edges, 0 where two edges meet."""
    total = np.concatenate([np.zeros(1, np.result_type(values, np.int64)), np.cumsum(values, dtype=np.result_type(values, np.int64))])
    return total[edges[1:]] - total[edges[:-1]]
