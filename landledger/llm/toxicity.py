"""Toxicity with a subsequence string kernel and a support vector machine.

Two words are alike by the letter triples they share in the same order, with
up to two other characters in between; each skipped character lowers the
weight. So `i.d.i.o.t` and `idxiot` stay close to `idiot`, and unseen endings
of a known stem are recognised. Single letters set apart by blanks are read
as one word.

Labels belong to whole texts, but an insult is a word. Words that are far more
common in toxic texts than in others are the first positive examples; clean
texts give the negative ones, and the clean words that the first fit scores
highest are added before the second. A text scores as its worst word does."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm.langid import remainder
from landledger.llm.tables import pinned, table
from landledger.llm.words import WHITE, slices, text_bytes

TRIPLES = 1 << 17  # hashed letter triples
DECAY = 0.6  # for each skipped character
MARKS = np.zeros(256, bool)
MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
STEPS = [(j, k) for k in range(2, 5) for j in range(1, k)]
PIECES = r"[\x20\x09-\x0D]+"


class ToxicityModel(NamedTuple):
    weights: np.ndarray  # one for each triple
    slope: float
    offset: float


class Units(NamedTuple):
    letters: np.ndarray  # folded bytes; white space is 32
    gaps: np.ndarray  # white space seen up to each byte
    owner: np.ndarray  # the word of each byte
    count: int
    text_of: np.ndarray  # the text of each word


def units(texts: pa.Array) -> Units:
    """The words of all texts, with single spaced letters joined."""
    body, bounds = text_bytes(texts)
    # A blank before and after every text keeps them apart.
    places = np.arange(len(body)) + np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    letters = np.full(len(body) + len(bounds), 32, np.uint8)
    letters[places] = np.where(WHITE[body], 32, np.where((body >= 65) & (body <= 90), body + 32, body))
    for _ in range(4):  # punctuation at the edge of a word is no part of it
        white = letters == 32
        edge = MARKS[letters]
        edge[1:-1] &= white[:-2] | white[2:]
        letters[edge] = 32
    white = letters == 32
    lone = np.zeros(len(letters), bool)
    lone[1:-1] = white[:-2] & ~white[1:-1] & white[2:]
    joins = np.zeros(len(letters), bool)
    joins[1:-1] = white[1:-1] & lone[:-2] & lone[2:]
    joins[bounds + np.arange(len(bounds))] = False
    letters[joins] = ord(".")
    white &= ~joins
    begins = ~white
    begins[1:] &= white[:-1]
    owner = np.cumsum(begins) - 1
    text_of = np.searchsorted(bounds + np.arange(len(bounds)), np.flatnonzero(begins), "right") - 1
    return Units(letters, np.cumsum(white), owner, int(begins.sum()), text_of)


def triples(words: Units) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Word, hashed triple and weight of all triples, one gap pattern at a time.

    White space counts as a letter at the edge of a word, never inside it."""
    codes = words.letters.astype(np.uint32)
    for j, k in STEPS:
        if len(codes) <= k:
            continue
        inside = words.gaps[k - 1:-1] == words.gaps[:-k]
        a, b, c = codes[:-k], codes[j:j - k], codes[k:]
        at = ((a << np.uint32(16) | b << np.uint32(8) | c) * np.uint32(2654435761)) >> np.uint32(15)
        yield words.owner[j:j - k][inside], at[inside], DECAY ** (k - 2)


def word_scores(words: Units, weights: np.ndarray) -> np.ndarray:
    """The sum of each word's triple weights, over the length of its kernel vector.

    The length is first taken as if no triple of the word repeated. That makes
    scores too high, never too low, so only the positive ones are set right."""
    total, length = np.zeros(words.count), np.zeros(words.count)
    for owner, at, weight in triples(words):
        total += weight * np.bincount(owner, weights[at], words.count)
        length += weight ** 2 * np.bincount(owner, minlength=words.count)
    doubtful = np.flatnonzero(total > 0)
    if len(doubtful):
        length[doubtful] = lengths(words, total > 0)[doubtful]
    return total / np.sqrt(np.maximum(length, 1e-9))


def lengths(words: Units, chosen: np.ndarray) -> np.ndarray:
    """The squared length of the kernel vector of each chosen word."""
    keys, parts = [], []
    for owner, at, weight in triples(words):
        kept = chosen[owner]
        keys.append(owner[kept] * TRIPLES + at[kept])
        parts.append(np.full(len(keys[-1]), weight))
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return np.bincount(found // TRIPLES, np.bincount(place, np.concatenate(parts)) ** 2, words.count)


def triple_table(words: list[str]) -> np.ndarray:
    """Each word's unit vector over all triples, as columns."""
    found = units(pa.array(words))
    out = np.zeros((TRIPLES, found.count), np.float32)
    for owner, at, weight in triples(found):
        np.add.at(out, (at, owner), weight)
    out /= np.maximum(np.sqrt(np.einsum("ij,ij->j", out, out)), 1e-9)  # in place: the table is large
    return out


def likeness(words: list[str], marks: np.ndarray) -> np.ndarray:
    """The kernel of each word with each landmark."""
    found = units(pa.array(words))
    out = np.zeros((found.count, marks.shape[1]))
    for owner, at, weight in triples(found):
        firsts = np.flatnonzero(np.diff(owner, prepend=-1))
        if len(firsts):
            out[owner[firsts]] += weight * np.add.reduceat(marks[at], firsts)
    return out / np.sqrt(np.maximum(lengths(found, np.ones(found.count, bool)), 1e-9))[:, None]


def machine(inputs: np.ndarray, signs: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; both classes weigh the same."""
    weigh = np.where(signs > 0, 0.5 / max((signs > 0).mean(), 1e-9), 0.5 / max((signs < 0).mean(), 1e-9))
    w, active = np.zeros(inputs.shape[1]), np.ones(len(signs), bool)
    for _ in range(30):
        x, c = inputs[active], (cost * weigh)[active]
        w = np.linalg.solve((x * c[:, None]).T @ x + np.eye(len(w)), (x * c[:, None]).T @ signs[active])
        now = signs * (inputs @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


def fit_words(insults: list[str], harmless: list[str], landmarks: int = 400) -> np.ndarray:
    """Triple weights that tell `insults` from `harmless` words.

    The first words of both lists are the landmarks."""
    marks = triple_table(insults[:landmarks // 2] + harmless[:landmarks // 2])
    values, vectors = np.linalg.eigh((marks.T @ marks).astype(float))
    kept = values > 1e-6 * values[-1]
    to_space = vectors[:, kept] / np.sqrt(values[kept])
    near = likeness(insults + harmless, marks)
    solved = machine(near @ to_space, np.repeat([1.0, -1.0], [len(insults), len(harmless)]))
    share = to_space @ solved
    return np.concatenate([part @ share for part in np.split(marks, 64)]).astype(np.float32)


def worst_words(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The highest word score of each text; -1 for a text without words."""
    words = units(texts)
    worst = np.full(len(texts), -1.0)
    if words.count:
        np.maximum.at(worst, words.text_of, word_scores(words, weights))
    return worst


def _scored(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """`docs` (doc_id, text, ...) with `worst` in place of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    others = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                worst = pa.array(worst_words(part["text"], shared.value))
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in others), worst],
                                                 [*(f.name for f in others), "worst"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return docs.mapInArrow(run, f"{kinds}, worst double")


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 8_000, most_words: int = 1_500) -> ToxicityModel:
    """A model from `docs` (doc_id, text) and `labels` (doc_id, toxic 0 or 1).

    It is fitted on about `most_rows` texts, drawn by a hash of the
    id, so the broadcast labels are few, and on at most
    `most_words` words for each of three groups: insults, common harmless words
    and harmless words that look like insults. Rows without text or label are
    left out. Without texts of both kinds every text scores 0."""
    labels = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(np.zeros(TRIPLES, np.float32), 0.0, -30.0)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("toxic") == 1, most_rows / 2 / counts[1]).otherwise(most_rows / 2 / counts[0])
    sample = pinned(docs.select("doc_id", "text").where("text is not null")
                    .join(F.broadcast(labels.where(draw < share)), "doc_id"))
    bare = F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\x20\x09-\x0D]+", ""), PIECES)
    # A word counts once after each other word: copies of a text prove nothing new.
    places = F.arrays_zip(bare.alias("word"), F.concat(F.array(F.lit("")), bare).alias("before"))
    counted = (sample.select("toxic", F.explode(places).alias("place"))
               .select("toxic", "place.*").where("length(word) between 2 and 40")
               .groupBy("word", "before").agg(F.max("toxic").alias("bad"), F.max(1 - F.col("toxic")).alias("good"))
               .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    counted = pinned(counted)
    # Chance alone brings a word to `bad` places in toxic texts and few others with a
    # probability of exp(-proof): insults must beat the number of words tried.
    n_bad, n_good = (min(most_rows / 2, counts[k]) for k in (1, 0))
    share = F.col("bad") / (F.col("bad") + F.col("good"))
    ranked = counted.withColumn("proof", F.col("bad") * F.log(share * (1 + n_good / n_bad)))
    tried = math.log(counted.where("bad + good > 2").count() + 1)

    def most(rows: DataFrame, by: str) -> list[str]:
        return [r["word"] for r in rows.orderBy(F.desc(by), "word").limit(most_words).collect()]

    insults = most(ranked.where((share > 0.8) & (F.col("proof") > tried)), "proof")
    harmless = most(ranked.where((F.col("good") > 1) & (share < 0.5)), "good")
    if not insults or not harmless:
        return ToxicityModel(np.zeros(TRIPLES, np.float32), 0.0, -30.0)
    looks = pinned(_scored(counted.select("word", "bad", "good", F.col("word").alias("text")),
                           fit_words(insults, harmless)))
    close = most(looks.where("good > 0"), "worst")
    mixture = [word for pair in zip_longest(close, harmless) for word in pair if word]
    weights = fit_words(insults, [w for w in dict.fromkeys(mixture) if w not in insults])
    margins = _scored(sample.select("toxic", "text"), weights).collect()
    return ToxicityModel(weights, *_curve(np.array([r["worst"] for r in margins]),
                                          np.array([r["toxic"] for r in margins], float)))


def _curve(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margin to probability."""
    inputs, w = np.stack([margins, np.ones(len(margins))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ w, -30, 30)))
        pull = inputs.T @ (toxic - p) - 0.1 * w
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2), pull)
        w = w + step
        if abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` with `score` (0 to 1, higher: more likely toxic) in place of `text`.

    Every whole text is read. Null and empty texts have no insult and get the
    score of that; equal texts get equal scores."""
    scored = _scored(docs.drop("worst", "score"), model.weights)
    line = F.col("worst") * model.slope + model.offset
    return scored.withColumn("score", 1 / (1 + F.exp(-line))).drop("worst")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.7) -> DataFrame:
    """The rows of `docs` that score below `limit`, with all their columns as they are.

    Null and empty texts have no insult and stay; equal texts stay or go together."""
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                line = worst_words(part["text"], shared.value) * model.slope + model.offset
                yield part.filter(pa.array(1 / (1 + np.exp(-line)) < limit))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(remainder(3) != 1).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model).select(
        "doc_id", (remainder(3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
