"""Words of whole batches of texts as 64-bit hashes, in numpy.

A word is a run of characters other than the blank and the control characters
tab to carriage return. Equal words have equal hashes everywhere: on every
executor, in every run."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # text handled at once; a longer text is handled alone
WHITE = np.zeros(256, bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True
STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class Words(NamedTuple):
    hashes: np.ndarray  # uint64, one for each word
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (bijective)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache
def letter_codes(lower: bool) -> np.ndarray:
    """A 64-bit code for each byte; white space has 0."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))
    codes[WHITE] = 0
    if lower:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=8)
def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after the other, and where each begins."""
    texts = texts.cast(pa.large_string()) if texts.type != pa.large_string() else texts
    if texts.null_count:
        texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    data = texts.buffers()[2]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of `batch` that hold about SLICE_BYTES of `column` each."""
    _, bounds = text_bytes(batch[column])
    first = 0
    while first < batch.num_rows:
        end = np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right") - 1
        end = max(int(end), first + 1)
        yield batch.slice(first, end - first)
        first = end


def words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text; null counts as empty. `lower` folds A to Z."""
    body, bounds = text_bytes(texts)
    solid = ~WHITE[body]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = bounds[:-1][np.diff(bounds) > 0]
    begins[edges] = solid[edges]
    starts = np.flatnonzero(begins)
    counts = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), counts)
    size = 1 << max(20, (len(body) - 1).bit_length())
    codes = letter_codes(lower)[body] * powers(STEP, size)[:len(body)]
    sums = np.add.reduceat(codes, starts)
    back = powers(pow(STEP, -1, 1 << 64), size)[starts]
    return Words(mixed(sums * back), counts)


def shingles(found: Words, width: int, whole: bool = True) -> Words:
    """Hashes of every `width` consecutive words of each text, in order.

    A text with fewer words has one hash for its whole sequence if `whole`,
    else none; a text without words has none."""
    hashes, bounds = found
    count = np.diff(bounds)
    if not len(hashes):
        return found
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    last = np.repeat(bounds[1:], count) - np.arange(len(hashes))  # words left
    out = np.zeros(len(hashes), np.uint64)
    for k, factor in enumerate(powers(0xD1342543DE82EF95, width + 1)[1:]):
        part = padded[k:k + len(hashes)] * factor
        if whole:
            part[last <= k] = 0
        out += part
    keep = last >= width
    if whole:
        first = bounds[:-1][(count > 0) & (count < width)]
        keep[first] = True
        many = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    else:
        many = np.maximum(count - width + 1, 0)
    return Words(mixed(out[keep]), np.concatenate([[0], np.cumsum(many)]))


def distinct(found: Words) -> Words:
    """The distinct hashes of each text, ascending."""
    owners = found.owners()
    order = np.lexsort((found.hashes, owners))
    hashes, owners = found.hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    many = np.bincount(owners[new], minlength=len(found.bounds) - 1)
    return Words(hashes[new], np.concatenate([[0], np.cumsum(many)]))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of `values` within each pair of neighbouring bounds."""
    totals = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return totals[bounds[1:]] - totals[bounds[:-1]]


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list for each pair of neighbouring bounds (uint64 as signed)."""
    values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
