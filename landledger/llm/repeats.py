"""Substring deduplication: passages that already stand in an earlier document go.

A passage is found with suffix automata, which tell for each word of a
streamed text how long a run of words up to it occurs in what they have read.
Every document is a reference for the later ones, so one automaton for all, or
automata that all documents stream through, would not scale. Instead the
reference is dealt by content: each window of words belongs to the smallest
hash of the short word groups inside it. Equal windows share that anchor, so
an anchor's automaton sees every document that can match.

Where an anchor has very many runs, as a frequent line has with other words around
it each time, its windows are dealt one by one, each by the hash of all its words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm.marks import flagged
from landledger.llm.mixing import word_count
from landledger.llm.tables import pinned, table
from landledger.llm.words import Words, shingles, slices, words

GRAM = 5  # words in an anchor
CROWD = 5_000  # runs that one automaton reads at most
SLOTS = 1 << 27  # bits of the filter for shared anchors: 16 MB
WORD = re.compile("[^\x20\x09-\x0D]+")


class Runs(NamedTuple):
    """Windows that follow each other and share an anchor."""
    anchor: np.ndarray
    owner: np.ndarray  # number of the text
    first: np.ndarray  # first word of the first window, counted in its text
    many: np.ndarray  # windows
    at: np.ndarray  # first word, counted over all texts


def runs(found: Words, length: int) -> Runs:
    """The runs of all windows of `length` words."""
    grams = shingles(found, GRAM, whole=False)
    least = grams.hashes.copy()
    for k in range(1, length - GRAM + 1):
        least[:-k] = np.minimum(least[:-k], grams.hashes[k:])
    counts = np.diff(grams.bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(owner)) - np.repeat(grams.bounds[:-1], counts)
    whole = place <= np.repeat(counts, counts) - (length - GRAM + 1)
    anchor, owner, place = least[whole], owner[whole], place[whole]
    begins = np.ones(len(anchor), bool)
    begins[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(begins)
    many = np.diff(np.append(first, len(anchor)))
    return Runs(anchor[first], owner[first], place[first], many, found.bounds[owner[first]] + place[first])


class Automaton:
    """The suffix automaton of all word runs that were added."""

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.lengths, self.last, self.ends = [-1], [0], 0, 0

    def add(self, run: list[int]) -> None:
        """Read a run, then a word that occurs nowhere else."""
        self.ends -= 1
        for word in (*run, self.ends):
            new, back = len(self.steps), self.last
            self.steps.append({})
            self.lengths.append(self.lengths[back] + 1)
            self.links.append(0)
            while back >= 0 and word not in self.steps[back]:
                self.steps[back][word] = new
                back = self.links[back]
            if back >= 0:
                self.links[new] = self._split(back, word)
            self.last = new

    def _split(self, back: int, word: int) -> int:
        """The state for the longest run that ends in `word` after `back`."""
        reached = self.steps[back][word]
        if self.lengths[reached] == self.lengths[back] + 1:
            return reached
        copy = len(self.steps)
        self.steps.append(dict(self.steps[reached]))
        self.lengths.append(self.lengths[back] + 1)
        self.links.append(self.links[reached])
        self.links[reached] = copy
        while back >= 0 and self.steps[back].get(word) == reached:
            self.steps[back][word] = copy
            back = self.links[back]
        return copy

    def spans(self, run: list[int], length: int) -> Iterator[tuple[int, int]]:
        """Maximal spans of `run` made of known runs of `length` words or more."""
        state = matched = 0
        begin = end = -1
        for i, word in enumerate(run):
            while state and word not in self.steps[state]:
                state = self.links[state]
                matched = self.lengths[state]
            if word in self.steps[state]:
                state, matched = self.steps[state][word], matched + 1
            if matched >= length:
                if i + 1 - length > end:
                    if end >= 0:
                        yield begin, end
                    begin = i + 1 - length
                end = i + 1
        if end >= 0:
            yield begin, end


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = runs(words(part["text"]), length)
                ids = part["doc_id"].to_numpy()[found.owner]
                yield pa.RecordBatch.from_arrays([pa.array(found.anchor.view(np.int64)), pa.array(ids)], ["anchor", "doc_id"])

    return docs.mapInArrow(run, "anchor long, doc_id long")


def _slots(anchors: np.ndarray) -> np.ndarray:
    return (anchors.view(np.uint64) >> np.uint64(3)).astype(np.int64) % SLOTS


def shared_anchors(docs: DataFrame, length: int) -> tuple[Broadcast, Broadcast]:
    """Flags of the anchors that several documents have: those for automata, and the crowded ones."""
    shared = _anchors(docs, length).groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("many"))
    # Fixed size: more shared anchors let more runs pass, but never lose one.
    place = F.shiftrightunsigned("anchor", 3) % SLOTS + 1  # bitmaps count from 1
    found = (shared.where("low < high").select((F.col("many") > CROWD).alias("crowded"), place.alias("place"))
             .withColumn("bucket", F.bitmap_bucket_number("place")).repartition("bucket")
             .groupBy("bucket", "crowded").agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
             .toArrow())
    flags = np.zeros((2, SLOTS // 8), np.uint8)
    for bucket, crowded, bits in zip(*(found[c].to_pylist() for c in ("bucket", "crowded", "bits"))):
        own = np.packbits(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little"))
        flags[int(crowded), (bucket - 1) * len(own):bucket * len(own)] = own
    flags[0] &= ~flags[1]
    return tuple(docs.sparkSession.sparkContext.broadcast(own) for own in flags)


def dealt_runs(docs: DataFrame, length: int, flags: Broadcast) -> DataFrame:
    """anchor, doc_id, first and words of the runs whose anchor is flagged."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = words(part["text"])
                all_runs = runs(found, length)
                kept = flagged(flags.value, _slots(all_runs.anchor))
                anchor, owner, first, many, at = (x[kept] for x in all_runs)
                short = (found.hashes >> np.uint64(32)).astype(np.uint32)
                parts = [short[a:a + n + length - 1].tobytes() for a, n in zip(at.tolist(), many.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(part["doc_id"].to_numpy()[owner]),
                     pa.array(first), pa.array(parts, pa.binary())], ["anchor", "doc_id", "first", "words"])

    return docs.mapInArrow(texts, "anchor long, doc_id long, first long, words binary")


def dealt_windows(docs: DataFrame, length: int, flags: Broadcast) -> DataFrame:
    """window (hash), doc_id and first of each window whose anchor is flagged."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = words(part["text"])
                all_runs = runs(found, length)
                kept = flagged(flags.value, _slots(all_runs.anchor))
                _, owner, first, many, _ = (x[kept] for x in all_runs)
                step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                owner, first = np.repeat(owner, many), np.repeat(first, many) + step
                whole = shingles(found, length, whole=False)
                window = whole.hashes[whole.bounds[owner] + first].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window), pa.array(part["doc_id"].to_numpy()[owner]), pa.array(first)],
                    ["window", "doc_id", "first"])

    return docs.mapInArrow(texts, "window long, doc_id long, first long")


def repeated_spans(docs: DataFrame, length: int = 13) -> DataFrame:
    """doc_id, first and end (words) of spans that occur in a document with a smaller doc_id."""
    docs = docs.select("doc_id", "text").where("text is not null")
    flags, crowded = shared_anchors(docs, length)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(length)
        for batch in batches:
            out = [span for row in zip(*(column.to_pylist() for column in batch.columns)) for span in reader.read(*row)]
            columns = list(zip(*out)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "first", "end"])

    spans = (dealt_runs(docs, length, flags)
             .repartition("anchor").sortWithinPartitions("anchor", "doc_id")
             .mapInArrow(matched, "doc_id long, first long, end long"))
    if not crowded.value.any():
        return spans
    windows = pinned(dealt_windows(docs, length, crowded))
    earliest = (windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                .where("low < high").select("window", "low"))
    return spans.unionByName(windows.join(earliest, "window").where("doc_id > low")
                             .select("doc_id", "first", (F.col("first") + length).alias("end")))


class Reader:
    """Reads runs by anchor and doc_id; holds the distinct runs of one anchor at a time."""

    def __init__(self, length: int) -> None:
        self.length, self.anchor, self.doc = length, None, None

    def read(self, anchor: int, doc: int, first: int, run: bytes) -> Iterator[tuple[int, int, int]]:
        """The spans of a run that earlier documents hold."""
        if anchor != self.anchor:
            self.anchor, self.doc = anchor, doc
            self.seen, self.fresh, self.automaton = set(), {}, None
        if doc != self.doc:  # what one document holds counts for later ones only
            if self.automaton is None:
                self.automaton = Automaton()
            for known in self.fresh:
                self.automaton.add(np.frombuffer(known, np.uint32).tolist())
            self.seen |= self.fresh.keys()
            self.doc, self.fresh = doc, {}
        if run in self.seen:
            yield doc, first, first + len(run) // 4
            return
        self.fresh[run] = True
        if self.automaton is not None:
            for begin, end in self.automaton.spans(np.frombuffer(run, np.uint32).tolist(), self.length):
                yield doc, first + begin, first + end


def without_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """`docs` with repeated passages cut from `text`, n_words (before) and n_removed.

    A word goes if it lies in `length` consecutive words that also stand, in
    that order, in a document with a smaller doc_id. Everything is judged on the
    given texts, so the first document of a passage keeps it. Kept words
    keep the white space before them; untouched texts, null ones too, stay as
    they are. n_chars, where present, follows the text. doc_id must be unique."""
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("first", "end"))).alias("_spans"))
    counted = docs.drop("n_words", "n_removed").withColumn("n_words", word_count(F.col("text")))
    joined = counted.join(spans, "doc_id", "left")
    names = counted.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch["text"].to_pylist(), np.zeros(batch.num_rows, np.int64)
            for k, found in enumerate(batch["_spans"].to_pylist()):
                if found:
                    texts[k], removed[k] = shortened(texts[k], [(s["first"], s["end"]) for s in found])
            columns = [pa.array(texts, batch["text"].type) if n == "text" else batch[n] for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], [*names, "n_removed"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counted.schema.fields)
    done = joined.select(*names, "_spans").mapInArrow(cut, f"{kinds}, n_removed long")
    if "n_chars" in names:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done


def shortened(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """`text` without the words of the sorted `spans`, and how many they are."""
    ends = [0, *(m.end() for m in WORD.finditer(text))]
    kept, after, removed = [], 0, 0
    for first, end in spans:
        first = max(first, after)
        if first < end:
            kept.append(text[ends[after]:ends[first]])
            after, removed = end, removed + end - first
    return "".join([*kept, text[ends[after]:]]), removed


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 words or more that earlier ones hold."""
    done = without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    joined = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(joined, 256).alias("kept_sha256"))
