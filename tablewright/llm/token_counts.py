"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

A document longer than ``chunk`` characters is cut into chunks that each repeat the first
``overlap`` characters of the next one, so that many tasks share the work. Two neighbouring
chunks are joined where both encodings end a piece of text at the same character, before any
token that the left chunk's end could still change. Tokenizers of the supported kind look only
forward from such a point, so both sides equal the encoding of the whole text there. Documents
where some pair of chunks has no such point are tried again with a wider overlap, which in the
end covers the whole document. Chunks are at least as long as their overlap, so each try encodes
a document twice at most.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.frames import documents, slices, tokenizer_file
from tablewright.llm.tokens import cut_rule, encoder, read_spec
from tablewright.session import materialize

CHUNK, OVERLAP, WIDER = 32_768, 256, 8
#: Pieces such as 'll may still change until so many characters follow; added tokens can be longer.
LEAST_MARGIN = 3


def chunk_places(length: int, chunk: int, overlap: int) -> list[tuple[int, int]]:
    """First and last character (exclusive) of each chunk of a text; only the last one has nothing after it to repeat."""
    places = [(at, min(at + chunk + overlap, length)) for at in range(0, length, chunk)]
    last = next((k for k, (_, end) in enumerate(places) if end == length), 0)
    return places[:last + 1]


def piece_ends(encoding, text: str) -> list[tuple[int, int]]:
    """(character after a piece, ids up to there) for each piece of ``text`` that doesn't end in white space."""
    words, offsets = encoding.word_ids, encoding.offsets
    ends = []
    for i, (_, end) in enumerate(offsets):
        if (i + 1 == len(words) or words[i + 1] != words[i] or words[i] is None) and end and not text[end - 1].isspace():
            ends.append((end, i + 1))
    return ends


def join_counts(chunks: list[dict]) -> int | None:
    """Ids of the document that ``chunks`` cover, or None if two neighbours share no piece end.

    Each chunk has ``n`` ids and the piece ends in its ``head`` and ``tail``, as places in the document.
    """
    total, start = 0, 0
    for left, right in pairwise(chunks):
        heads = dict(right["head"])
        shared = next(((n, heads[at]) for at, n in left["tail"] if at in heads and n >= start), None)
        if shared is None:
            return None
        total += shared[0] - start
        start = shared[1]
    return total + chunks[-1]["n"] - start


def count_tokens(
    docs: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row; a null text counts as empty, repeated rows stay repeated."""
    spec = read_spec(tokenizer)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    splits = cut_rule(json.loads(spec)) == "before spaces"
    long = (F.length("text") > chunk) if splits else F.lit(False)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(encoder(spec).count(batch.column("text")), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    sized = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    short = sized.where(~long).mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    if not splits:
        return short
    # Numbers of rows, fixed by storing them with the chunks, tell repeated ids apart.
    huge = sized.where(long).withColumn("row", F.monotonically_increasing_id())
    return short.unionByName(_count_huge(huge, spec, kind, chunk, overlap))


def _count_huge(huge: DataFrame, spec: str, kind: str, chunk: int, overlap: int) -> DataFrame:
    ends = "array<struct<at:long,n:long>>"
    known = f"row long, doc_id {kind}, n_bytes long"
    columns = f"{known}, chunk int, n long, head {ends}, tail {ends}"

    def cut(chunk: int, width: int):
        def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                for row in batch.to_pylist():
                    text = row.pop("text")
                    places = chunk_places(len(text), chunk, width)
                    for k, (start, end) in enumerate(places):
                        yield pa.RecordBatch.from_pydict(
                            {n: pa.array([v], batch.schema.field(n).type) for n, v in row.items()}
                            | {"chunk": pa.array([k], pa.int32()), "last": [k == len(places) - 1], "text": [text[start:end]]})
        return chunks

    def encode(chunk: int, width: int):
        def chunk_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizer = encoder(spec).tokenizer
            margin = max([LEAST_MARGIN, *(len(t.content) for t in tokenizer.get_added_tokens_decoder().values())])
            place = pa.list_(pa.struct([("at", pa.int64()), ("n", pa.int64())]))
            for batch in slices(batches, "text"):
                out = []
                for text, k, last in zip(*(batch.column(c).to_pylist() for c in ("text", "chunk", "last"))):
                    encoding = tokenizer.encode(text, add_special_tokens=False)
                    found = piece_ends(encoding, text)
                    at = k * chunk
                    out.append((
                        len(encoding.ids),
                        [{"at": at + e, "n": n} for e, n in found if k and e <= width],
                        [{"at": at + e, "n": n} for e, n in found if not last and chunk < e <= len(text) - margin]))
                n, head, tail = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("row", "doc_id", "n_bytes", "chunk")), pa.array(n, pa.int64()), pa.array(head, place), pa.array(tail, place)],
                    names=["row", "doc_id", "n_bytes", "chunk", "n", "head", "tail"])
        return chunk_ends

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [
                join_counts([{"n": c["n"], **{s: [(e["at"], e["n"]) for e in c[s]] for s in ("head", "tail")}} for c in chunks])
                for chunks in batch.column("chunks").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "n_bytes")), pa.array(totals, pa.int64())],
                names=["row", "doc_id", "n_bytes", "n_tokens"])

    # The text must keep its row number when a task runs again, so the huge rows are stored first.
    waiting = materialize(huge.select("row", "doc_id", "n_bytes", "text"))
    parts, tasks = [], int(waiting.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        size = max(chunk, overlap)
        pieces = waiting.mapInArrow(cut(size, overlap), f"{known}, chunk int, last boolean, text string")
        # a fixed number of tasks: chunks are small for the time that they take
        spread = pieces.repartition(tasks, F.col("row"), F.col("chunk"))
        counted = spread.mapInArrow(encode(size, overlap), columns)
        by_row = counted.groupBy("row", "doc_id", "n_bytes").agg(
            F.sort_array(F.collect_list(F.struct("chunk", "n", "head", "tail"))).alias("chunks"))
        joined = materialize(by_row.mapInArrow(join, f"{known}, n_tokens long"))
        parts.append(joined.where("n_tokens IS NOT NULL").select("doc_id", "n_bytes", "n_tokens"))
        failed = joined.where("n_tokens IS NULL").select("row")
        if failed.isEmpty():
            break
        waiting, overlap = waiting.join(failed, "row", "left_semi"), overlap * WIDER
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = count_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
