"""Language identification with a string kernel.

Two texts are alike by the share of character n-grams (1 to 3 bytes of UTF-8)
that occur in both: the blended-spectrum presence kernel. Landmark texts span
its feature space (Nystroem), and one ridge regression per language, one
against the rest, is fitted there. The kernel is linear in the n-gram flags,
so landmarks and regressions fold into one weight per n-gram and language, and
scoring a batch is one matrix product."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm.tables import table
from landledger.llm.words import slices, text_bytes

FLAGS = 1 << 15  # hashed n-grams
ROWS = 128  # texts in one matrix product


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # FLAGS x languages


def gram_flags(texts: pa.Array) -> Iterator[np.ndarray]:
    """Which hashed n-grams each text holds, ROWS texts at a time."""
    body, bounds = text_bytes(texts)
    body = np.where((body >= 65) & (body <= 90), body + 32, body).astype(np.uint32)
    for first in range(0, len(texts), ROWS):
        ends = bounds[first:first + ROWS + 1]
        part = body[ends[0]:ends[-1]]
        flags = np.zeros((len(ends) - 1, FLAGS), bool)
        rows = np.repeat(np.arange(len(ends) - 1) * FLAGS, np.diff(ends))
        grams = np.zeros(len(part), np.uint32)
        for n in range(1, 4):
            if len(part) < n:
                break
            grams = grams[:len(part) - n + 1] * np.uint32(256) + part[n - 1:]
            same = rows[:len(grams)] == rows[n - 1:]
            at = ((grams + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(17)
            flags.reshape(-1)[(rows[:len(grams)] + at)[same]] = True
        yield flags


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            packed = [row.tobytes() for flags in gram_flags(part["text"]) for row in np.packbits(flags, axis=1)]
            yield pa.RecordBatch.from_arrays([part["lang"], pa.array(packed, pa.binary())], ["lang", "flags"])


def fit_languages(labelled: DataFrame, per_language: int = 400, landmarks: int = 256,
                  ridge: float = 1e-3) -> LanguageModel:
    """A model of the languages in `labelled` (text, lang).

    It is fitted on about `per_language` different texts of each language, drawn by a
    hash of the text; the driver receives 4 KB for each. Rows without text or
    language are left out. Without rows the model knows no language."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    different = labelled.select("lang", F.xxhash64("text")).distinct()
    counts = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / count)).otherwise(share)
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    rows = labelled.select("text", "lang").where(draw < share).distinct().mapInArrow(_packed, "lang string, flags binary").collect()
    rows.sort(key=lambda r: (bytes(r["flags"][:64]), r["lang"]))
    if not rows:
        return LanguageModel([], np.zeros((FLAGS, 0), np.float32))
    languages = sorted({r["lang"] for r in rows})
    flags = np.unpackbits(np.frombuffer(b"".join(bytes(r["flags"]) for r in rows), np.uint8)
                          .reshape(len(rows), -1), axis=1).astype(np.float32)
    flags /= np.sqrt(np.maximum(flags.sum(1, keepdims=True), 1))
    wanted = np.array([[r["lang"] == lang for lang in languages] for r in rows], float)
    picked = np.random.default_rng(0).permutation(len(rows))[:landmarks]
    marks = flags[picked]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * values[-1]
    to_space = vectors[:, kept] / np.sqrt(values[kept])  # landmark similarities to features
    inputs = (flags @ marks.T) @ to_space
    solved = np.linalg.solve(inputs.T @ inputs + ridge * len(rows) * np.eye(inputs.shape[1]), inputs.T @ wanted)
    return LanguageModel(languages, (marks.T @ (to_space @ solved)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of `docs`, from the whole text alone.

    A text that is null or has no letter gets `und` and 0, as does every text
    if the model knows no language. Equal texts get equal results."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = shared.value
        names = np.array([*languages, "und"], object)
        for batch in batches:
            for part in slices(batch):
                values = np.concatenate([
                    (flags.astype(np.float32) @ weights) / np.sqrt(np.maximum(flags.sum(1, keepdims=True), 1))
                    for flags in gram_flags(part["text"])])
                known = part["text"].is_valid().to_numpy(zero_copy_only=False)
                best = np.where(known, values.argmax(1), len(languages))
                sure = np.where(known, np.clip(values.max(1), 0, 1), 0).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(names[best], pa.string()), pa.array(sure)],
                    ["doc_id", "lang_pred", "score"])

    letters = docs.select("doc_id", F.when(readable, F.col("text")).alias("text"))
    return letters.mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")


def remainder(of: int) -> Column:
    """crc32 of the id, written as text, modulo `of`: splits rows for good."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.where(remainder(4) != 2))
    return identify_languages(docs, model).select(
        "doc_id", (remainder(4) == 2).alias("held_out"), "lang_pred", "score")
