"""Packing documents into training sequences in the order of a space-filling curve.

Each document's token ids are hashed into a vector of counts, projected to four dimensions and
given a Hilbert key: documents with close keys have similar words. The rows are sorted by range
of key, and each range is cut into full sequences one after the other, so the documents of a
sequence are neighbours on the curve. What remains at the end of a range is cut at powers of
two, so that no sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.frames import documents, slices, store, tokenizer_file
from tablewright.llm.tokens import encoder, read_spec, release_encoders

SEQUENCE_LENGTH = 4096
DIMENSIONS, BITS, BUCKETS = 4, 12, 1024
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def document_vectors(ids: np.ndarray, counts: np.ndarray, seed: int = 7) -> np.ndarray:
    """A unit vector of hashed token counts for each document, projected to ``DIMENSIONS`` random directions."""
    directions = np.random.default_rng(seed).standard_normal((BUCKETS, DIMENSIONS))
    hashed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(54)).astype(np.int64)
    out = np.zeros((len(counts), DIMENSIONS))
    ends = np.cumsum(counts)
    for i, (a, b) in enumerate(zip(ends - counts, ends)):
        weights = np.sqrt(np.bincount(hashed[a:b], minlength=BUCKETS))
        out[i] = weights @ directions / max(np.linalg.norm(weights), 1)
    return out


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each integer point on the Hilbert curve that fills a cube of ``2**bits`` a side.

    Works from the highest bit down: each bit of the coordinates names a sub-cube, and the lower
    bits are then reflected or swapped into that sub-cube's own frame.
    """
    x = points.T.astype(np.int64).copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dims):
            inside = x[d] >> level & 1 == 1
            swap = np.where(inside, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[d] ^= swap
    for d in range(1, dims):  # from sub-cube numbers to their order on the curve
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            key = key << 1 | x[d] >> level & 1
    return key


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """Hilbert keys of projected vectors, whose coordinates lie within -2 and 2 (beyond, at the edge)."""
    cells = np.clip((vectors + 2) / 4 * (1 << BITS), 0, (1 << BITS) - 1)
    return hilbert_keys(cells.astype(np.int64))


def cut_lengths(first: int, total: int, length: int) -> Iterator[int]:
    """Lengths of the sequences that ``total`` ids fill: full ones, then descending powers of two."""
    yield from [length] * (total // length)
    rest = total % length
    while rest:
        size = 1 << rest.bit_length() - 1
        yield size
        rest -= size


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack every text's ids, each followed by ``end_id``, into sequences of at most ``length`` ids.

    Returns one row per piece of a document: where the piece starts in its document, its length
    and checksum, and its sequence and place there. A null text counts as empty and still has its
    end id; repeated rows are packed as often as they occur. Every id lies in exactly one piece.
    """
    spec = read_spec(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec)
        for batch in slices(batches, "text"):
            ids, counts = encode.encode(batch.column("text"))
            keys = curve_keys(document_vectors(ids, counts))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            kind = "<u2" if encode.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4"
            raw, ends = ids.astype(kind), np.cumsum(counts)
            data = [raw[a:b].tobytes() for a, b in zip(ends - counts, ends)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "curve_key": pa.array(keys, pa.int64()),
                "n_tokens": pa.array(counts, pa.int64()), "ids": pa.array(data, pa.binary())})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        part = TaskContext.get().partitionId()
        sequence, filled = part << 40, 0
        rest: list[tuple] = []  # pieces of the sequence that is being filled

        def place(doc: int | None, start: int, ids: np.ndarray, total: int, at: int, offset: int) -> tuple:
            return doc, start, len(ids), zlib.crc32(np.ascontiguousarray(ids)), total, at, offset

        for batch in slices(batches, "ids"):
            out = []
            for doc, n, data in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_tokens", "ids"))):
                ids = np.frombuffer(data, "<u2" if len(data) == 2 * n else "<u4").astype("<u4")
                start = 0
                while start < n:
                    piece = ids[start:start + length - filled]
                    rest.append((doc, start, piece, n))
                    start, filled = start + len(piece), filled + len(piece)
                    if filled == length:
                        offset = 0
                        for d, s, p, t in rest:
                            out.append(place(d, s, p, t, sequence, offset))
                            offset += len(p)
                        rest.clear()
                        sequence, filled = sequence + 1, 0
            if out:
                yield _rows(out)
        out = []
        for size in cut_lengths(0, filled, length):
            offset = 0
            while offset < size:
                d, s, p, t = rest.pop(0)
                head, tail = p[:size - offset], p[size - offset:]
                out.append(place(d, s, head, t, sequence, offset))
                offset += len(head)
                if len(tail):
                    rest.insert(0, (d, s + len(head), tail, t))
            sequence += 1
        if out:
            yield _rows(out)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    encoded = store(rows.mapInArrow(encode, "doc_id long, curve_key long, n_tokens long, ids binary"), "packing-ids")
    along = encoded.repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id")
    return along.mapInArrow(pack, PIECES)


def _rows(pieces: list[tuple]) -> pa.RecordBatch:
    names = [f.split()[0] for f in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pieces)], names=names)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 4096 tokens along the curve."""
    return pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), end_id=2)
