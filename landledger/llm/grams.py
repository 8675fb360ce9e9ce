"""Counts of words, and a trie of word pairs and triples, shared between blocks of texts and shards.

The trie's upper level holds word pairs, its lower level the words that follow them, so a
triple is found below its first two words. It is cut into shards by ranges of pairs. Both
levels are sorted numbers in Elias-Fano coding; each n-gram's probability, its share of all
training tokens, is quantised to a byte.

A block sends every shard the sorted pairs and triples it has there, in the same coding,
which takes little more than four bytes each, and gets back what the trie holds for them, in the
same order. Words that follow a pair of very common words are dealt over many shards: an
odd number, a limb, stands for the pair and a part of all words. Single words are counted by
60-bit hashes in shards of their own."""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from landledger.llm.words import mixed, slices, words

BITS = 50  # of a pair or limb
WORD_BITS = 60
NEXT_BITS = np.uint64(32)  # of a word below a pair
LIMB_BITS = np.uint64(24)  # of these, all but the first 8, which tell the limb
EDGE = np.uint64(0x5851F42D4C957F2D)  # stands before, between and after texts
FACTORS = np.array([0xD1342543DE82EF95, 0xDA942042E4DD58B5], np.uint64)
EXACT = 64  # training tokens below which probabilities are not rounded
SHARES = np.concatenate([np.arange(EXACT), np.round(EXACT * 1.1 ** np.arange(256 - EXACT))])  # in training tokens, by code
SIZES = 48  # groups of contexts: those seen once, 2 to 3 times, 4 to 7 times and so on


def stream(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts with an EDGE around each, and how many words each has."""
    found = [words(part["text"], lower=True) for batch in texts.select(["text"]).to_batches() for part in slices(batch)]
    counts = np.concatenate([np.diff(f.bounds) for f in found])
    edges = np.concatenate([[0], np.cumsum(counts)])
    return np.insert(np.concatenate([f.hashes for f in found]), edges, EDGE), counts


class Grams(NamedTuple):
    """The distinct pairs and triples of a stream as a trie of its own."""
    pairs: np.ndarray  # sorted: even numbers are pairs, odd ones limbs
    pair_at: np.ndarray  # for each word but the first EDGE the place of the pair it ends, then that of each limb
    triples: np.ndarray  # sorted: the place of the pair or limb, then the hash of the word below it
    triple_at: np.ndarray  # for each word of `third` the place of the triple it ends
    third: np.ndarray  # words (without the first EDGE) that end a triple; none reaches over an EDGE
    limbs: np.ndarray  # those of `third` that stand below a limb

    def edges(self, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the pairs and the triples of each shard begin and end."""
        starts = np.arange(shards + 1, dtype=np.uint64) * np.uint64(width(shards))
        pairs = np.searchsorted(self.pairs, starts)
        return pairs, np.searchsorted(self.triples, pairs.astype(np.uint64) << NEXT_BITS)

    def ordered(self, totals: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """The totals of each word's pair and of each triple, from the answers of all shards in order."""
        pairs, triples = self.edges(shards)
        upper = totals[np.arange(len(self.pairs)) + np.repeat(triples[:-1], np.diff(pairs))]
        lower = totals[np.arange(len(self.triples)) + np.repeat(pairs[1:], np.diff(triples))]
        return upper[self.pair_at[:len(self.pair_at) - len(self.limbs)]], lower[self.triple_at]


def width(shards: int) -> int:
    """How many numbers of pairs each shard has."""
    return -(-(1 << BITS) // shards)


def grams_of(line: np.ndarray, common: np.ndarray) -> Grams:
    """The pairs and triples of a stream; `common` has the sorted hashes of very common words."""
    pairs = mixed(line[:-1] * FACTORS[0] + line[1:]) >> np.uint64(65 - BITS) << np.uint64(1)
    third = np.flatnonzero(line[1:-1] != EDGE) + 1
    below = line[third + 1] >> np.uint64(64) - NEXT_BITS
    often = np.isin(line, common)
    limbs = np.flatnonzero(often[third - 1] & often[third])
    parts = mixed(pairs[third[limbs] - 1] * FACTORS[1] + (below[limbs] >> LIMB_BITS)) >> np.uint64(64 - BITS) | np.uint64(1)
    different, pair_at = ranked(np.concatenate([pairs, parts]))
    above = pair_at[third - 1]
    above[limbs] = pair_at[len(pairs):]
    return Grams(different, pair_at, *ranked(above.astype(np.uint64) << NEXT_BITS | below), third, limbs)


def word_keys(line: np.ndarray) -> np.ndarray:
    """The even number that stands for each word of a stream."""
    return line >> np.uint64(65 - WORD_BITS) << np.uint64(1)


def ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    places = np.empty(len(values), np.int64)
    places[order] = np.cumsum(new) - 1
    return ordered[new], places


def coded(numbers: np.ndarray, limit: int) -> bytes:
    """Sorted `numbers` below `limit` in Elias-Fano coding; low parts are whole bytes."""
    size = -(-max(0, (limit // max(len(numbers), 1)).bit_length() - 1) // 8)
    highs = (numbers >> np.uint64(8 * size)).astype(np.int64)
    marks = np.zeros(len(numbers) + (limit >> 8 * size) + 1, bool)
    marks[highs + np.arange(len(numbers))] = True
    low = np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8)[:, :size]
    return np.array([len(numbers), size], "<i8").tobytes() + low.tobytes() + np.packbits(marks).tobytes()


def decoded(body: bytes) -> np.ndarray:
    """The numbers that `coded` wrote."""
    count, size = np.frombuffer(body, "<i8", 2).tolist()
    parts = np.zeros((count, 8), np.uint8)
    parts[:, :size] = np.frombuffer(body, np.uint8, count * size, 16).reshape(count, size)
    highs = np.flatnonzero(np.unpackbits(np.frombuffer(body, np.uint8, -1, 16 + count * size))) - np.arange(count)
    return parts.view("<u8")[:, 0] | highs.astype(np.uint64) << np.uint64(8 * size)


def short(counts: np.ndarray) -> bytes:
    """Counts as single bytes, those from 255 on in full before them, all compressed: most are 0 or 1."""
    large = counts[counts >= 255]
    return zlib.compress(np.array([len(large), *large], "<i8").tobytes() + np.minimum(counts, 255).astype(np.uint8).tobytes(), 1)


def long(body: bytes) -> np.ndarray:
    """The counts that `short` wrote."""
    body = zlib.decompress(body)
    many = int(np.frombuffer(body, "<i8", 1)[0])
    counts = np.frombuffer(body, np.uint8, -1, 8 + 8 * many).astype(np.int64)
    counts[counts == 255] = np.frombuffer(body, "<i8", many, 8)
    return counts


class Level(NamedTuple):
    """Sorted numbers in Elias-Fano coding, each with a quantised probability."""
    low_bits: np.uint64
    low: np.ndarray  # low bits of each number
    high: np.ndarray  # high bits in unary: a one for each number, a zero after each value
    codes: np.ndarray  # places in SHARES


def level(numbers: np.ndarray, limit: int, counts: np.ndarray) -> Level:
    """The level of sorted `numbers` below `limit` that training holds `counts` times."""
    bits = np.uint64(max(0, (limit // max(len(numbers), 1)).bit_length() - 1))
    marks = np.zeros(len(numbers) + (limit >> int(bits)) + 1, bool)
    marks[(numbers >> bits).astype(np.int64) + np.arange(len(numbers))] = True
    low = numbers & (np.uint64(1) << bits) - np.uint64(1)
    return Level(bits, low.astype(np.uint32 if bits <= 32 else np.uint64), np.packbits(marks), quantised(counts))


def quantised(counts: np.ndarray) -> np.ndarray:
    """The nearest place in SHARES of each count."""
    return np.searchsorted((SHARES[1:] + SHARES[:-1]) / 2, counts).astype(np.uint8)


def places(at: Level, numbers: np.ndarray) -> np.ndarray:
    """Where each of `numbers` stands in a level; -1 for those it lacks."""
    if not len(at.low):
        return np.full(len(numbers), -1)
    zeros = np.flatnonzero(np.unpackbits(at.high) == 0)
    starts = np.concatenate([[0], zeros - np.arange(len(zeros))])
    high, low = (numbers >> at.low_bits).astype(np.int64), numbers & (np.uint64(1) << at.low_bits) - np.uint64(1)
    low = low.astype(at.low.dtype)
    first, stop = starts[high], starts[high + 1]
    end, left = stop.copy(), np.flatnonzero(first < stop)
    while len(left):  # halve what is left of the numbers with the same high bits
        middle = (first[left] + end[left]) // 2
        smaller = at.low[middle] < low[left]
        first[left[smaller]], end[left[~smaller]] = middle[smaller] + 1, middle[~smaller]
        left = left[first[left] < end[left]]
    return np.where((first < stop) & (at.low[np.minimum(first, len(at.low) - 1)] == low), first, -1)


def block_grams(texts: pa.Table, shards: int, common: np.ndarray = EDGE) -> pa.Table:
    """The pairs and triples of a block (block, text, learns) for each shard that has any, and their counts in texts that train."""
    line, counts = stream(texts)
    return _dealt_grams(texts, line, _learning(texts, counts), shards, common)


def block_counts(texts: pa.Table, shards: int, common: np.ndarray = EDGE) -> pa.Table:
    """What `block_grams` returns, and the same for single words, whose shards are -1, -2 and so on.

    A block has far fewer different words than n-grams, so words have an eighth of the shards."""
    line, counts = stream(texts)
    learns = _learning(texts, counts)
    return pa.concat_tables([_dealt_grams(texts, line, learns, shards, common),
                             _dealt_words(texts, word_keys(line[1:]), learns, -(-shards // 8))])


def _learning(texts: pa.Table, counts: np.ndarray) -> np.ndarray:
    """For each word of a stream but its first EDGE, whether its text trains."""
    return np.repeat(texts["learns"].to_numpy().astype(np.uint64), counts + 1)


def _dealt_grams(texts: pa.Table, line: np.ndarray, learns: np.ndarray, shards: int, common: np.ndarray) -> pa.Table:
    found = grams_of(line, common)
    below = learns[found.third]
    upper = np.bincount(found.pair_at, np.concatenate([learns, below[found.limbs]])).astype(np.int64)
    lower = np.bincount(found.triple_at, below, len(found.triples)).astype(np.int64)
    edges = [x.tolist() for x in found.edges(shards)]
    spans = [(k, *x) for k, x in enumerate(zip(edges[0], edges[0][1:], edges[1], edges[1][1:])) if x[0] < x[1]]
    return _message(texts, [k for k, *_ in spans],
                    [coded(found.pairs[a:b] - np.uint64(k * width(shards)), width(shards)) for k, a, b, _, _ in spans],
                    [coded(found.triples[c:d] - (np.uint64(a) << NEXT_BITS), b - a << int(NEXT_BITS)) for _, a, b, c, d in spans],
                    [short(np.concatenate([upper[a:b], lower[c:d]])) for _, a, b, c, d in spans])


def _dealt_words(texts: pa.Table, found: np.ndarray, learns: np.ndarray, shards: int) -> pa.Table:
    marked = found << np.uint64(1) | learns
    marked.sort()
    every = marked >> np.uint64(1)
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    trained, every = np.add.reduceat((marked & np.uint64(1)).astype(np.int64), first), every[first]
    size = -(-(1 << WORD_BITS) // shards)
    edges = np.searchsorted(every, np.arange(shards + 1, dtype=np.uint64) * np.uint64(size))
    spans = [(k, a, b) for k, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if a < b]
    return _message(texts, [-1 - k for k, _, _ in spans],
                    [coded(every[a:b] - np.uint64(k * size), size) for k, a, b in spans],
                    [None] * len(spans), [short(trained[a:b]) for _, a, b in spans])


def _message(texts: pa.Table, shards: list[int], grams: list[bytes], below: list[bytes | None], counts: list[bytes]) -> pa.Table:
    return pa.table({"block": pa.array([texts["block"][0].as_py()] * len(shards), pa.int64()),
                     "shard": pa.array(shards, pa.int64()), "grams": pa.array(grams, pa.binary()),
                     "below": pa.array(below, pa.binary()), "counts": pa.array(counts, pa.binary())})


def summed(numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers that training holds, in order, and how often."""
    numbers, counts = numbers[counts > 0], counts[counts > 0]
    different, at = ranked(numbers)
    return different, np.bincount(at, counts, len(different)).astype(np.int64)


def shard_counts(rows: pa.Table) -> pa.Table:
    """The totals of a shard's words or n-grams over all blocks, for each block in the order it sent them.

    Those of words are exact, those of n-grams are what the trie holds: pairs first, then triples.
    The first row also has what `prior` needs: how many pairs (or words) and triples training
    holds once, then the number of pairs (or words) in each size group, then their counts' sums."""
    own = [decoded(body) for body in rows["grams"].to_pylist()]
    sizes = np.array([len(x) for x in own])
    every = np.concatenate(own)
    counts = [long(body) for body in rows["counts"].to_pylist()]
    if rows["shard"][0].as_py() < 0:
        different, at = ranked(every)
        known = np.bincount(at, np.concatenate(counts), len(different)).astype(np.int64)
        answers = np.split(known[at], np.cumsum(sizes)[:-1])
        known, once = known[known > 0], 0
    else:
        pairs, known = summed(every, np.concatenate([c[:n] for c, n in zip(counts, sizes)]))
        upper = level(pairs, width(rows["shards"][0].as_py()), known)
        at = places(upper, every)
        below = [decoded(body) for body in rows["below"].to_pylist()]
        ends = np.cumsum([len(x) for x in below])[:-1]
        above = at[np.concatenate([(x >> NEXT_BITS).astype(np.int64) + n for x, n in zip(below, np.cumsum(sizes) - sizes)])]
        asked = np.maximum(above, 0).astype(np.uint64) << NEXT_BITS | np.concatenate(below) & (np.uint64(1) << NEXT_BITS) - np.uint64(1)
        triples, many = summed(asked, np.concatenate([c[n:] for c, n in zip(counts, sizes)]))
        lower = level(triples, len(pairs) << int(NEXT_BITS), many)
        below_at = np.full(len(asked), -1)
        below_at[above >= 0] = places(lower, asked[above >= 0])
        answers = [np.concatenate(x) for x in zip(np.split(shares(upper, at), np.cumsum(sizes)[:-1]),
                                                  np.split(shares(lower, below_at), ends))]
        known, once = known[pairs % np.uint64(2) == np.uint64(0)], (many == 1).sum()
    spread = pa.array([[float(x) for x in ((known == 1).sum(), once, *np.concatenate(size_groups(known)))],
                    *[None] * (len(own) - 1)], pa.list_(pa.float64()))
    return pa.table({"block": rows["block"], "shard": rows["shard"],
                     "totals": pa.array([short(part) for part in answers], pa.binary()), "spread": spread})


def shares(at: Level, found: np.ndarray) -> np.ndarray:
    """The probabilities at some places of a level, in training tokens; 0 where there is no place."""
    return np.where(found >= 0, SHARES[np.append(at.codes, 0)[found]], 0).astype(np.int64)


def size_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many counts lie in each size group, and their sums."""
    group = np.frexp(counts.astype(float))[1] - 1
    return np.bincount(group, minlength=SIZES), np.bincount(group, counts, SIZES)


def prior(once: float, many: np.ndarray, sums: np.ndarray) -> float:
    """The weight of shorter contexts that leaves new n-grams as much as those seen once have.

    `many` and `sums` describe the counts of the contexts in each size group."""
    mean = sums / np.maximum(many, 1)
    low, high = 1e-2, 1e12
    for _ in range(60):
        middle = (low * high) ** 0.5
        low, high = (middle, high) if (sums * middle / (mean + middle)).sum() < once else (low, middle)
    return min(low, 1e6)
