"""How likely a word is by its spelling: a byte n-gram trie in compact levels.

Level k holds all n-grams of k bytes, sorted by parent and last byte. So the
numbers parent * 256 + byte only grow, and Elias-Fano coding stores them in
little more than two bits each plus their low bits. Probabilities are smoothed
with the next shorter context and quantised to 16 bits. All levels lie in one
buffer, which each worker maps from a file of its own."""

from __future__ import annotations

import mmap
import tempfile
from functools import lru_cache
from typing import NamedTuple

import numpy as np

ORDER = 3  # bytes: there are at most 2**24 n-grams, whatever the corpus
STEP = 1 / 2048  # of a quantised natural logarithm


class Level(NamedTuple):
    low_bits: int
    low: np.ndarray  # low bits of each number
    high: np.ndarray  # high bits in unary: a one for each number, a zero after each value
    zeros: np.ndarray  # zeros before each 64 bits of `high`
    chance: np.ndarray  # quantised -log probability of each n-gram
    back: np.ndarray  # quantised -log weight of the shorter context below each n-gram


def level(numbers: np.ndarray, limit: int, chance: np.ndarray, back: np.ndarray) -> Level:
    """Sorted `numbers` below `limit` in Elias-Fano coding."""
    bits = max(0, int(limit // max(len(numbers), 1)).bit_length() - 1)
    highs = numbers >> bits
    marks = np.zeros(-(-(len(numbers) + (limit >> bits) + 1) // 64) * 64, bool)
    marks[highs + np.arange(len(numbers))] = True
    zeros = np.concatenate([[0], np.cumsum((~marks).reshape(-1, 64).sum(1))[:-1]])
    kind = np.uint16 if bits <= 16 else np.uint32
    return Level(bits, (numbers & ((1 << bits) - 1)).astype(kind), np.packbits(marks), zeros.astype(np.uint32),
                 quantised(chance), quantised(back))


def quantised(chance: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-np.log(chance) / STEP), 65535).astype(np.uint16)


def after_zero(at: Level, count: np.ndarray) -> np.ndarray:
    """How many numbers come before the `count`-th zero of the unary part."""
    word = np.searchsorted(at.zeros, count, "left") - 1
    word = np.maximum(word, 0)
    bits = np.unpackbits(at.high.reshape(-1, 8)[word], axis=1)
    seen = np.cumsum(bits == 0, axis=1) + at.zeros[word].astype(np.int64)[:, None]
    return np.where(count > 0, word * 64 + (seen < count[:, None]).sum(1) + 1 - count, 0)


def child(at: Level, parent: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """The n-gram below each parent that ends in `byte`; -1 where there is none."""
    out = np.full(len(parent), -1)
    there = np.flatnonzero(parent >= 0)
    if not len(there) or not len(at.low):
        return out
    number = parent[there] * 256 + byte[there]
    high, low = number >> at.low_bits, number & ((1 << at.low_bits) - 1)
    first, end = after_zero(at, high), after_zero(at, high + 1)
    while (first < end).any():  # the first of the few with these high bits that is not smaller
        middle = (first + end) // 2
        smaller = (first < end) & (at.low[np.minimum(middle, len(at.low) - 1)] < low)
        first, end = np.where(smaller, middle + 1, first), np.where(smaller | (first >= end), end, middle)
    stop = after_zero(at, high + 1)
    found = (first < stop) & (at.low[np.minimum(first, len(at.low) - 1)] == low)
    out[there[found]] = first[found]
    return out


def log_chance(levels: list[Level], root_back: float, grams: np.ndarray) -> np.ndarray:
    """Natural log probability of the last byte of each gram after the bytes before it.

    Grams are rows of bytes; zeros at the begin mean a shorter context."""
    rows = np.arange(len(grams))
    out = np.full(len(rows), np.log(1 / 256))
    width = grams.shape[1]
    for size in range(1, min(width, len(levels)) + 1):
        used = (grams[:, width - size:] > 0).all(1)
        context = np.where(used, 0, -1)
        for k in range(size - 1):
            context = child(levels[k], context, grams[:, width - size + k].astype(np.int64))
        found = child(levels[size - 1], context, grams[:, -1].astype(np.int64))
        weight = (np.full(len(rows), root_back) if size == 1 else
                  -STEP * levels[size - 2].back[np.maximum(context, 0)].astype(float))
        known = -STEP * levels[size - 1].chance[np.maximum(found, 0)].astype(float) if len(levels[size - 1].low) else out
        out = np.where(found >= 0, known, np.where(context >= 0, out + weight, out))
    return out


def build(grams: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> tuple[list[Level], float]:
    """The trie of n-grams: their bytes as whole numbers, their sizes and counts.

    An n-gram's beginning must be among them. Each context gives the shorter
    one as much weight as it has different next bytes (Witten-Bell)."""
    levels: list[Level] = []
    root_back, parents = 0.0, np.zeros(1, np.int64)  # sorted n-grams one byte shorter
    for size in range(1, ORDER + 1):
        order = np.argsort(grams[sizes == size])
        own, many = grams[sizes == size][order], counts[sizes == size][order].astype(float)
        parent = np.searchsorted(parents, own >> 8)
        total = np.bincount(parent, many, len(parents))
        kinds = np.bincount(parent, minlength=len(parents))
        back = np.where(kinds > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        if size == 1:
            root_back, shorter = float(np.log(back[0])), np.full(len(own), np.log(1 / 256))
        else:
            levels[-1] = levels[-1]._replace(back=quantised(back))
            tail = np.stack([(own >> 8 * k) & 255 for k in range(size - 2, -1, -1)], 1)
            shorter = log_chance(levels, root_back, tail)
        chance = many / (total + kinds)[parent] + back[parent] * np.exp(shorter)
        levels.append(level(parent * 256 + (own & 255), len(parents) * 256, chance, np.ones(len(own))))
        parents = own
    return levels, root_back


def packed(levels: list[Level]) -> tuple[bytes, list]:
    """All levels in one buffer, and where their parts lie."""
    body, places = bytearray(), []
    for at in levels:
        parts = []
        for array in at[1:]:
            body.extend(b"\0" * (-len(body) % 8))
            parts.append((len(body), len(array), array.dtype.str))
            body.extend(array.tobytes())
        places.append((at.low_bits, parts))
    return bytes(body), places


@lru_cache(maxsize=1)
def mapped(body: bytes, places: str) -> list[Level]:
    """The levels of a buffer, mapped from a nameless file of this worker."""
    file = tempfile.TemporaryFile()
    file.write(body or b"\0")
    file.flush()
    view = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    import ast
    return [Level(bits, *(np.frombuffer(view, kind, count, first) for first, count, kind in parts))
            for bits, parts in ast.literal_eval(places)]


def windows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every ORDER bytes that end in a byte of a word or its end, and each one's word.

    A word is written with a blank before and a line end after it."""
    body = np.frombuffer("".join(f" {w}\n" for w in words).encode(), np.uint8).astype(np.int64)
    begins = body == 32
    place = np.arange(len(body)) - np.maximum.accumulate(np.where(begins, np.arange(len(body)), 0))
    grams = body.copy()
    for k in range(1, ORDER):
        grams[k:] += np.where(place[k:] >= k, body[:-k] << 8 * k, 0)
    return grams[~begins], (np.cumsum(begins) - 1)[~begins]
