"""Token ids as Arrow files of equal-length sequences.

Each file is in the Arrow IPC file format: record batches with a fixed-size-list column of
token ids and one of mask bits, so sequence ``i`` lies at a computable place and a memory map
gives it without a copy (``read_sequence``). Documents follow each other in ascending id order,
within a file and from file to file; only the last sequence of a file is padded, with its mask
false. Beside each file, ``<file>.docs`` says where each document begins. Ids take two bytes
when the vocabulary allows it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.frames import documents, slices, tokenizer_file
from tablewright.llm.tokens import encoder, read_spec
from tablewright.session import materialize, new_output_dir

SEQUENCE_LENGTH = 2048
SEQUENCES_A_BATCH = 256
DOCS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
MANIFEST = "part int, path string, docs long, tokens long"


def sequence_schema(length: int, vocabulary: int) -> pa.Schema:
    kind = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Cuts a stream of ids into sequences of ``length`` and writes them batch by batch."""

    def __init__(self, where: fs.FileSystem, path: str, length: int, vocabulary: int):
        self.schema, self.length = sequence_schema(length, vocabulary), length
        self.sink = where.open_output_stream(path)
        self.out = ipc.new_file(self.sink, self.schema)
        self.kept: list[np.ndarray] = []
        self.waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.kept.append(ids)
        self.waiting += len(ids)
        if self.waiting >= self.length * SEQUENCES_A_BATCH:
            self._write(self.waiting // self.length * self.length)

    def _write(self, n: int) -> None:
        ids = np.concatenate(self.kept) if self.kept else np.zeros(0, np.uint32)
        padded = -(-n // self.length) * self.length
        full = np.zeros(padded, self.schema.field("ids").type.value_type.to_pandas_dtype())
        full[:n] = ids[:n]
        for at in range(0, padded, self.length * SEQUENCES_A_BATCH):
            part = full[at:at + self.length * SEQUENCES_A_BATCH]
            mask = pa.array(np.arange(at, at + len(part)) < n)
            self.out.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(part), self.length),
                pa.FixedSizeListArray.from_arrays(mask, self.length)], schema=self.schema))
        self.kept, self.waiting = [ids[n:]], len(ids) - n

    def close(self) -> None:
        self._write(self.waiting)
        self.out.close()
        self.sink.close()


def write_token_files(
    docs: DataFrame, root: str, tokenizer: str, end_id: int, length: int = SEQUENCE_LENGTH, id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``, under ``root``; returns one row per file.

    A null text counts as empty, and a null id comes first. Each range of ids is one task and one
    file; a task that runs again writes a new file, and only files in the returned table count.
    """
    spec = read_spec(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, folder = fs.FileSystem.from_uri(root)
        encode = encoder(spec)
        path = f"{folder}/tokens-{uuid.uuid4().hex}.arrow"
        out = index = None
        n_docs = n_tokens = 0
        for batch in slices(batches, "text"):
            if out is None:
                where.create_dir(folder, recursive=True)
                out = SequenceWriter(where, path, length, max(encode.tokenizer.get_vocab_size(), end_id + 1))
                index_sink = where.open_output_stream(f"{path}.docs")
                index = ipc.new_file(index_sink, DOCS)
            ids, counts = encode.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            out.add(ids)
            starts = n_tokens + np.cumsum(counts) - counts
            index.write_batch(pa.record_batch([batch.column("doc_id"), pa.array(starts), pa.array(counts)], schema=DOCS))
            n_docs, n_tokens = n_docs + len(counts), n_tokens + len(ids)
        if out is not None:
            out.close()
            index.close()
            index_sink.close()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "path": [path], "docs": [n_docs], "tokens": [n_tokens]})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, MANIFEST))


def read_token_files(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """One row per document, from the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files. The driver gets one
    row per file to add up the files' sizes.
    """
    files = manifest.orderBy("part").collect()
    before, rows = 0, []
    for f in files:
        rows.append((f["path"], before))
        before += f["tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, _ = fs.FileSystem.from_uri(root)
        for batch in batches:
            for path, offset in zip(*(batch.column(c).to_pylist() for c in ("path", "before"))):
                yield from _documents_of(where, path, offset)

    listed = spark.createDataFrame(rows, "path string, before long").repartition(max(1, len(rows)))
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents_of(where: fs.FileSystem, path: str, offset: int) -> Iterator[pa.RecordBatch]:
    with where.open_input_file(path) as f, where.open_input_file(f"{path}.docs") as g:
        sequences, index = ipc.open_file(f), ipc.open_file(g)
        chunks = (
            sequences.get_batch(i).column("ids").flatten().to_numpy().astype("<u4")
            for i in range(sequences.num_record_batches))
        held = np.zeros(0, "<u4")
        for i in range(index.num_record_batches):
            docs = index.get_batch(i)
            sums = []
            for n in docs.column("n_tokens").to_pylist():
                crc = 0
                while n > len(held):
                    crc, n = zlib.crc32(held, crc), n - len(held)
                    held = next(chunks)
                sums.append(zlib.crc32(np.ascontiguousarray(held[:n]), crc))
                held = held[n:]
            yield pa.RecordBatch.from_arrays(
                [docs.column("doc_id"), pc.add(docs.column("start"), offset), docs.column("n_tokens"), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_sequence(path: str, i: int) -> tuple[np.ndarray, pa.Array]:
    """Ids and mask of sequence ``i`` of a file on a local disk, taken from a memory map without a copy."""
    reader = ipc.open_file(pa.memory_map(path))
    batch = reader.get_batch(i // SEQUENCES_A_BATCH)
    row = i % SEQUENCES_A_BATCH
    return batch.column("ids")[row].values.to_numpy(zero_copy_only=True), batch.column("mask")[row].values


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into token files and list each document's place and checksum from them."""
    root = new_output_dir(spark, "token-files")
    manifest = write_token_files(documents(spark, folder), root, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, root, manifest)
