"""Passages that occur more than once in a corpus, found with suffix arrays and cut out of the texts.

A byte goes when a string of ``LEAST_BYTES`` that covers it also starts anywhere else. All such
strings are compared, though not every suffix is sorted: each string is filed under one place
inside it, the one whose next ``GRAM`` bytes have the smallest hash, so equal strings are filed
alike wherever they lie. Strings next to each other share their place, and the bytes around it that
they cover form one piece of text. Only pieces whose gram occurs again can hold a repeat, and
equal pieces are counted before anything else.

Different pieces of a gram are compared in one task. Their suffixes from the place on are sorted, and
a scan with a stack turns the common prefixes of neighbours into a tree of intervals: the members
of an interval share so many bytes to the right. Sorted by what lies to the left, each member meets
the one that it shares most with there. If left and right add up to enough, both belong to a
repeated passage. So every occurrence of every maximal repeat is found, not only neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.frames import documents, slices, store
from tablewright.operators.lookup import broadcast_if_small

LEAST_BYTES, GRAM = 400, 128
#: Strings handled at once while places are chosen, and different pieces of a gram that one task compares.
STRINGS_AT_ONCE, MOST_IN_GROUP = 1 << 21, 50_000
#: Pieces gathered before a suffix array is built, and interval members compared at once.
PIECES_AT_ONCE, MEMBERS_AT_ONCE = 20_000, 100_000
_PLACE = np.uint64((1 << 31) - 1)
_PIECE = "start: int, at: int, end: int, gram: long, piece: long"


def _mix(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on; each step joins two neighbouring halves."""
    h = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    h, size = _mix(h * np.uint64(0x9E3779B97F4A7C15)), 8
    while size < GRAM:
        h, size = _mix(h[:-size] * np.uint64(0xA24BAED4963EE407) + h[size:]), 2 * size
    return h


def cut_pieces(data: bytes, sizes: np.ndarray, least: int = LEAST_BYTES) -> tuple[np.ndarray, ...]:
    """Text number, start, place, end, gram and hash of all pieces of texts that follow each other in ``data``."""
    whole, ends = np.frombuffer(data, np.uint8), np.cumsum(sizes)
    wide = least - GRAM + 1
    found = []
    for first in range(0, len(data) - least + 1, STRINGS_AT_ONCE):
        grams = gram_hashes(whole[first:first + STRINGS_AT_ONCE + least - 1])
        n = len(grams) - wide + 1
        # the smallest hash of each string: the low bits hold the place, so the first of equal grams wins
        keys = np.full(-(-len(grams) // wide) * wide, ~np.uint64(0))
        keys[:len(grams)] = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
        blocks = keys.reshape(-1, wide)
        after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        before = np.minimum.accumulate(blocks, 1).ravel()
        at = (np.minimum(after[:n], before[wide - 1:wide - 1 + n]) & _PLACE).astype(np.int64)
        late = np.zeros(n + 1, np.int32)  # places too close to a text's end for a string
        np.add.at(late, np.clip(np.maximum(ends - least + 1, ends - sizes) - first, 0, n), 1)
        np.add.at(late, np.clip(ends - first, 0, n), -1)
        starts = np.flatnonzero(np.cumsum(late[:n]) == 0)
        new = np.ones(len(starts), bool)
        new[1:] = (at[starts[1:]] != at[starts[:-1]]) | (np.diff(starts) > 1)
        last = np.append(new[1:], True)[:len(starts)]
        a, b = starts[new], starts[last]
        found.append((np.searchsorted(ends, a + first, "right"), a + first, at[a] + first, b + first + least, grams[at[a]].astype(np.int64)))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    text, start, at, end, gram = map(np.concatenate, zip(*found))
    view = memoryview(data)
    piece = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(start.tolist(), end.tolist())), np.uint64, len(start))
    begin = (ends - sizes)[text]
    return text, start - begin, at - begin, end - begin, gram, piece.astype(np.int64)


def _padded(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in parts])
    width = int(sizes.max(initial=1))
    return np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), np.uint8).reshape(-1, width), sizes


def _common(parts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first bytes parts ``a`` and ``b`` share."""
    out = np.zeros(len(a), np.int64)
    for i in range(0, len(a), MEMBERS_AT_ONCE):
        x, y = a[i:i + MEMBERS_AT_ONCE], b[i:i + MEMBERS_AT_ONCE]
        differ = parts[x] != parts[y]
        out[i:i + len(x)] = np.where(differ.any(1), differ.argmax(1), parts.shape[1])
    return np.minimum(out, np.minimum(sizes[a], sizes[b]))


def prefix_intervals(common: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """The interval tree of a suffix array as ``shared, first, end``, from what neighbouring suffixes share."""
    out, stack = [], []
    for i, shared in enumerate([*common.tolist(), 0], 1):
        first = i - 1
        while stack and stack[-1][0] > shared:
            value, first = stack.pop()
            out.append((value, first, i))
        if shared >= least and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))
    return out


def repeated_reach(pieces: list[bytes], at: np.ndarray, least: int = LEAST_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated strings reach to the left and right of each piece's place; 0 and 0 without any.

    ``pieces`` are different texts. Two of them share a repeated string if they agree on ``least``
    bytes around their places, the gram among them.
    """
    rights, lefts = [p[a:] for p, a in zip(pieces, at)], [p[:a][::-1] for p, a in zip(pieces, at)]
    suffixes = np.array(sorted(range(len(pieces)), key=rights.__getitem__), np.int64)
    left_rank = np.argsort(np.array(sorted(range(len(pieces)), key=lefts.__getitem__), np.int64))
    common = _common(*_padded(rights), suffixes[:-1], suffixes[1:])
    lefts, left_sizes = _padded(lefts)
    reach = np.zeros((2, len(pieces)), np.int64)
    tree = np.array(prefix_intervals(common, GRAM), np.int64).reshape(-1, 3)
    sizes = tree[:, 2] - tree[:, 1]
    for part in np.split(tree, np.flatnonzero(np.diff(np.cumsum(sizes) // MEMBERS_AT_ONCE)) + 1):
        sizes = part[:, 2] - part[:, 1]
        interval = np.repeat(np.arange(len(part)), sizes)
        member = suffixes[np.arange(len(interval)) - np.repeat(np.cumsum(sizes) - sizes - part[:, 1], sizes)]
        order = np.lexsort([left_rank[member], interval])
        interval, member = interval[order], member[order]
        pairs = np.flatnonzero(interval[1:] == interval[:-1])
        a, b, right = member[pairs], member[pairs + 1], part[interval[pairs], 0]
        left = _common(lefts, left_sizes, a, b)
        enough = left + right >= least
        for x in (a[enough], b[enough]):
            np.maximum.at(reach[0], x, left[enough])
            np.maximum.at(reach[1], x, right[enough])
    return reach[0], reach[1]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reach of each piece, for rows sorted by gram."""
    held = []

    def reach(rows: pa.Table) -> pa.RecordBatch:
        left, right = repeated_reach(rows["bytes"].to_pylist(), rows["before"].to_numpy())
        found = pa.array(right > 0)
        return pa.RecordBatch.from_arrays(
            [rows["gram"].combine_chunks().filter(found), rows["piece"].combine_chunks().filter(found),
             pa.array(left, pa.int32()).filter(found), pa.array(right, pa.int32()).filter(found)], names=["gram", "piece", "left", "right"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= PIECES_AT_ONCE:
            rows = pa.Table.from_batches(held)
            grams = rows["gram"].to_numpy()
            done = int(np.flatnonzero(grams == grams[-1])[0])  # the last gram may go on in the next batch
            if done:
                yield reach(rows.slice(0, done))
            held = rows.slice(done).to_batches()
    if held:
        yield reach(pa.Table.from_batches(held))


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of every string of each piece."""
    for batch in batches:
        for gram, piece, copies, before, data in zip(*(batch.column(c).to_pylist() for c in ("gram", "piece", "copies", "before", "bytes"))):
            n = len(data) - LEAST_BYTES + 1
            yield pa.RecordBatch.from_pydict({
                "gram": pa.array([gram] * n, pa.int64()), "piece": pa.array([piece] * n, pa.int64()), "copies": pa.array([copies] * n, pa.int64()),
                "before": pa.array([before - i for i in range(n)], pa.int32()),
                "string": pa.array([xxhash.xxh3_128_digest(data[i:i + LEAST_BYTES]) for i in range(n)], pa.binary())})


def _with_texts(rows: DataFrame, listed: DataFrame, columns: str, how: str) -> DataFrame:
    """``rows`` of texts joined with the values that ``listed`` has for them, as an array ``found``.

    Both sides are dealt by text, whatever their size: most texts of a large corpus have some.
    """
    per_text = listed.groupBy(F.col("id").alias("_id"), F.col("digest").alias("_digest")).agg(F.collect_list(F.struct(*columns.split())).alias("found"))
    per_text = per_text.hint("merge")
    return rows.join(per_text, rows["id"].eqNullSafe(per_text["_id"]) & (rows["digest"] == per_text["_digest"]), how).drop("_id", "_digest")


def repeated_passages(rows: DataFrame, most_in_group: int = MOST_IN_GROUP) -> DataFrame:
    """``id, digest, first, last`` (end exclusive) of repeated stretches, for ``rows`` of ``id, text, digest``; they may overlap."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t.as_buffer() for t in batch.column("text").cast(pa.large_binary())]
            text, *columns = cut_pieces(b"".join(texts), np.array([len(t) for t in texts], np.int64))
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))])
            kinds = [pa.int32()] * 3 + [pa.int64()] * 2
            pieces = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["start", "at", "end", "gram", "piece"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("digest"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)], names=["id", "digest", "pieces"])

    id_type = rows.schema["id"].dataType.simpleString()
    pieces = store(rows.where(F.octet_length("text") >= LEAST_BYTES).mapInArrow(
        cut, f"id {id_type}, digest binary, pieces array<struct<{_PIECE}>>"), "text-pieces").select("id", "digest", F.inline("pieces"))
    again = store(pieces.groupBy("gram").count().where("count > 1").select("gram"), "common-grams")
    pieces = store(pieces.join(broadcast_if_small(again), "gram", "left_semi"), "repeated-grams")

    # one row of each different piece, with one of its places
    different = pieces.groupBy("gram", "piece").agg(F.count("*").alias("copies"), F.min(F.struct("id", "digest", "start", "at", "end")).alias("one"))
    different = store(different.select("gram", "piece", "copies", "one.*"), "different-pieces")
    sizes = different.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    compared = store(different.join(broadcast_if_small(sizes), "gram"), "compared-pieces")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = batch.column("found")
            texts = [t.as_buffer() for t in batch.column("text").cast(pa.large_binary())]
            which = np.repeat(np.arange(len(texts)), np.diff(found.offsets.to_numpy()))
            flat = found.flatten()
            start, end = (flat.field(c).to_pylist() for c in ("start", "end"))
            data = [texts[i][a:b].to_pybytes() for i, a, b in zip(which, start, end)]
            before = flat.field("at").to_numpy() - flat.field("start").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [flat.field("gram"), flat.field("piece"), flat.field("copies"), flat.field("n"), pa.array(before, pa.int32()), pa.array(data, pa.binary())],
                names=["gram", "piece", "copies", "n", "before", "bytes"])

    texts = _with_texts(rows, compared, "gram piece copies n start at end", "inner").select("text", "found")
    texts = texts.mapInArrow(take, "gram long, piece long, copies long, n long, before int, bytes binary")
    crowded = not compared.where(F.col("n") > most_in_group).isEmpty()
    if crowded:
        texts = store(texts, "compared-texts")
    shape = "gram long, piece long, left int, right int"
    reach = texts.where(F.col("n") <= most_in_group).repartition("gram").sortWithinPartitions("gram").mapInArrow(_compare, shape)
    if crowded:  # too many different pieces for one task: their strings are counted instead, in all tasks
        strings = texts.where(F.col("n") > most_in_group).mapInArrow(_strings, "gram long, piece long, copies long, before int, string binary")
        twice = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1")
        reach = reach.union(strings.join(twice, "string", "left_semi").groupBy("gram", "piece").agg(
            F.max("before").alias("left"), (F.lit(LEAST_BYTES) - F.min("before")).alias("right")))
    copied = different.where("copies > 1").select("gram", "piece", (F.col("at") - F.col("start")).alias("left"), (F.col("end") - F.col("at")).alias("right"))
    reach = copied.union(reach).groupBy("gram", "piece").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    found = pieces.join(broadcast_if_small(store(reach, "repeat-reach")), ["gram", "piece"])
    return found.select("id", "digest", (F.col("at") - F.col("left")).alias("first"), (F.col("at") + F.col("right")).alias("last"))


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_in_group: int = MOST_IN_GROUP) -> DataFrame:
    """``id_col, n_bytes, removed, kept`` for every row: the stretches cut out of its text's UTF-8 bytes, and the rest.

    Matches lie within a text each, the same or another one; every copy of a repeated passage goes. A
    null text counts as empty. Repeated rows are copies of each other. ``kept`` is binary, as a cut may
    fall within a character. ``removed`` lists the stretches as ``first, last``, the end exclusive.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.md5("text")))
    passages = store(repeated_passages(rows, most_in_group), "repeated-passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, removed, sizes = [], [], []
            for text, found in zip(batch.column("text").cast(pa.large_binary()), batch.column("found").to_pylist()):
                data, merged = text.as_py(), []
                for a, b in sorted((f["first"], f["last"]) for f in found or ()):
                    if merged and a <= merged[-1]["last"]:
                        merged[-1]["last"] = max(b, merged[-1]["last"])
                    else:
                        merged.append({"first": a, "last": b})
                edges = [0, *(e for m in merged for e in (m["first"], m["last"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(merged)
                sizes.append(len(data))
            spans = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.binary())], names=[id_col, "n_bytes", "removed", "kept"])

    id_type = rows.schema["id"].dataType.simpleString()
    return _with_texts(rows, passages, "first last", "left").select("id", "text", "found").mapInArrow(
        cut, f"`{id_col}` {id_type}, n_bytes long, removed array<struct<first: long, last: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What cutting out repeated passages of 400 bytes or more leaves of every document."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])
    return cut_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
