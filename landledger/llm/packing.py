"""Packing documents into training sequences along a space-filling curve.

Each document's hashed letter statistics are projected to three dimensions,
and its place is the Hilbert key of that point. Documents are range-sorted by
the key, so like stands beside like, and laid end to end into sequences of
fixed length: only what is left at the end of a partition is shorter, and it
is split into powers of two, which need no padding."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from landledger.llm.tables import pinned, table
from landledger.llm.words import slices, sums, text_bytes

END_ID = 1
DIMENSIONS, BITS = 3, 10
# How the tokenizer splits texts before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def tokenizer(path: str):
    """The byte-level BPE whose ranks lie in the file `path`."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of whole numbers below 2**bits."""
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations and reflections of each level
        low = q - 1
        for axis in x:
            flip = (axis & q) > 0
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
        q >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> bit) & 1
    return keys


def curve_keys(texts: pa.Array) -> np.ndarray:
    """The Hilbert key of each text's hashed pairs of bytes, projected at random."""
    body, bounds = text_bytes(texts)
    planes = np.random.default_rng(3).normal(size=(DIMENSIONS, 1 << 16)).astype(np.float32)
    pairs = body.astype(np.int32)
    pairs[1:] += pairs[:-1] * 256
    size = np.sqrt(np.maximum(np.diff(bounds), 1))
    points = np.stack([sums(plane[pairs].astype(float), bounds) / size for plane in planes], 1)
    spread = np.arctan(points / 4) / np.pi + 0.5
    return hilbert_keys(np.minimum((spread * (1 << BITS)).astype(np.int64), (1 << BITS) - 1))


def tokenized(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id, place (Hilbert key) and ids (binary, little-endian 16 bits each).

    Null counts as empty; every document ends with END_ID."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks).encode_to_numpy
        end = np.array([END_ID], "<u2").tobytes()
        for batch in batches:
            for part in slices(batch):
                ids = [encode(text or "", allowed_special="all").astype("<u2").tobytes() + end
                       for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(curve_keys(part["text"])), pa.array(ids, pa.binary())],
                    ["doc_id", "place", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, place long, ids binary")


def packed(docs: DataFrame, ranks: str | None = None, length: int = 2048) -> DataFrame:
    """All documents as pieces of sequences: doc_id, start, ids, doc_tokens, sequence_id, offset.

    A piece is `ids` (binary, 16 bits each) of a document from token `start`,
    and lies in a sequence from `offset`; the pieces of a sequence have no gaps.
    Long documents continue in the next sequence. Empty and null texts are one
    end token; equal texts lie side by side; repeated rows are packed each.
    `ranks` is a rank file of at most 65,536 ids, by default the public byte
    BPE of the folder TOKENIZER_DIR. Only the documents of one batch are held at once."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kind = docs.schema["doc_id"].dataType.simpleString()
    lined = pinned(tokenized(docs, ranks)).repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, used = TaskContext.get().partitionId() << 32, 0  # sequence being filled, tokens in it
        waiting: list[list] = []  # pieces of the sequence that is not full yet
        for batch in batches:
            done = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                at, count = 0, len(ids) // 2
                while at < count:
                    size = min(length - used, count - at)
                    waiting.append([doc_id, at, ids[2 * at:2 * (at + size)], count, first, used])
                    at, used = at + size, used + size
                    if used == length:
                        done, waiting, first, used = done + waiting, [], first + 1, 0
            yield rows(done)
        yield rows(split(waiting, first, used))

    def rows(pieces: list[list]) -> pa.RecordBatch:
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        columns = list(zip(*pieces)) or [[]] * len(names)
        kinds = [docs_kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    docs_kind = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    return lined.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def split(pieces: list[list], first: int, used: int) -> list[list]:
    """The pieces of an unfinished sequence, dealt into sequences of powers of two."""
    out, begin = [], 0
    while begin < used:
        end = begin + (1 << (used - begin).bit_length() - 1)
        for doc_id, start, ids, count, _, offset in pieces:
            low, high = max(begin, offset), min(end, offset + len(ids) // 2)
            if low < high:
                out.append([doc_id, start + low - offset, ids[2 * (low - offset):2 * (high - offset)],
                            count, first, low - begin])
        begin, first = end, first + 1
    return out


def checksums(ids: pa.Array) -> np.ndarray:
    """CRC-32 of each piece's ids as little-endian 32-bit numbers."""
    return np.array([zlib.crc32(np.frombuffer(x, "<u2").astype("<u4").tobytes()) for x in ids.to_pylist()], np.int64)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum for each piece."""
    pieces = packed(table(spark, folder, "documents"))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length = np.array([len(x) // 2 for x in b["ids"].to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["start"], pa.array(length), pa.array(checksums(b["ids"])),
                                              b["doc_tokens"], b["sequence_id"], b["offset"]], names)

    return pieces.mapInArrow(run, ", ".join(f"{name} long" for name in names))
