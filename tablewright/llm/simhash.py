"""Near-duplicate documents by the Hamming distance of their fingerprints.

A document's fingerprint has a bit set where more than half of its shingles' hashes have it
set. Fingerprints within ``most_bits`` differing bits are linked, and linked documents form a
component. Links are found by joining a binary trie of the fingerprints with itself: pairs of
nodes go down together, differing bits add up, and a pair is given up once they exceed the
budget. Two fingerprints within the budget agree on one of ``most_bits + 1`` parts of their
bits at least, so there is a trie for each part with that part's bits first, and tasks get the
subtrees below them, where no difference is spent yet.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.frames import WORD, documents, keep_rows, slices
from tablewright.session import materialize

BITS, SEED = 64, 42
SHINGLE_WORDS, MOST_BITS = 4, 4
#: Fingerprints of a subtree that one task takes at once, and rows gathered before a join starts.
MOST_IN_BLOCK, ROWS_AT_ONCE = 100_000, 200_000
#: Node pairs of up to so many fingerprint pairs are compared directly; pairs held at once.
DIRECT, PAIRS_AT_ONCE = 64, 500_000
_LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
_WORD = re.compile(WORD)


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a whole text; 0 without words."""
    words = _WORD.findall((text or "").translate(_LOWER))
    if not words:
        return 0
    n = max(1, len(words) - words_each + 1)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 14):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(" ".join(words[i:i + words_each]), SEED) for i in range(at, min(n, at + (1 << 14)))), ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits``: the fingerprint of each row's text as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bits = np.array([fingerprint(t, words_each) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, "doc_id long, bits long")


class Trie:
    """Binary tries over sorted distinct values; a node is a range of places that share their first bits."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.ones: dict[int, np.ndarray] = {}
        self.label = np.arange(len(values))
        self.changes = np.arange(len(values) + 1)

    def middle(self, lo: np.ndarray, hi: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """Where the bit after ``depth`` turns from 0 to 1 in each node."""
        if depth not in self.ones:
            bit = self.values >> np.uint64(BITS - 1 - depth) & np.uint64(1)
            self.ones[depth] = np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]).astype(np.int32)
        ones = self.ones[depth]
        return hi - (ones[hi] - ones[lo])

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Unite the groups of places ``a`` and ``b``, pair by pair."""
        label = self.label
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            x, y = x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while ((above := label[label]) != label).any():
                label[:] = above
        self.changes = np.concatenate([[0], np.cumsum(label[1:] != label[:-1]), [0]]) if len(label) else self.changes

    def united(self, alo: np.ndarray, ahi: np.ndarray, blo: np.ndarray, bhi: np.ndarray) -> np.ndarray:
        """Whether all values of two nodes are in one group already, so that the pair can add nothing."""
        one = (self.changes[ahi - 1] == self.changes[alo]) & (self.changes[bhi - 1] == self.changes[blo])
        return one & (self.label[alo] == self.label[blo])

    def join(self, pairs: np.ndarray, depth: int, budget: int) -> None:
        """Unite all values within ``budget`` differing bits below ``pairs`` of nodes.

        Each row of ``pairs`` is (from, to) of one node, (from, to) of the other, and the
        differing bits so far; a node paired with itself stands for the pairs within it.
        """
        stack = [(depth, pairs)]
        while stack:
            depth, pairs = stack.pop()
            alo, ahi, blo, bhi, spent = pairs.T
            same = alo == blo
            pairs = pairs[~(self.united(alo, ahi, blo, bhi) | same & (ahi - alo < 2))]
            if len(pairs) > PAIRS_AT_ONCE:
                stack += [(depth, pairs[len(pairs) // 2:]), (depth, pairs[:len(pairs) // 2])]
                continue
            alo, ahi, blo, bhi, spent = pairs.T
            few = ((ahi - alo) * (bhi - blo) <= DIRECT) | (depth == BITS)
            self._compare(pairs[few], budget)
            if few.all():
                continue
            pairs = pairs[~few]
            alo, ahi, blo, bhi, spent = pairs.T
            a, b, same = self.middle(alo, ahi, depth), self.middle(blo, bhi, depth), alo == blo
            down = [
                np.stack([alo, a, blo, b, spent], 1), np.stack([a, ahi, b, bhi, spent], 1),
                np.stack([alo, a, b, bhi, spent + 1], 1), np.stack([a, ahi, blo, b, spent + 1], 1)[~same]]
            down = np.concatenate(down)
            stack.append((depth + 1, down[(down[:, 0] < down[:, 1]) & (down[:, 2] < down[:, 3]) & (down[:, 4] <= budget)]))

    def _compare(self, pairs: np.ndarray, budget: int) -> None:
        alo, ahi, blo, bhi, _ = pairs.T
        width, each = bhi - blo, (ahi - alo) * (bhi - blo)
        first = np.repeat(np.cumsum(each) - each, each)
        i = np.arange(len(first)) - first
        a, b = np.repeat(alo, each) + i // np.repeat(width, each), np.repeat(blo, each) + i % np.repeat(width, each)
        near = np.bitwise_count(self.values[a] ^ self.values[b]) <= budget
        if near.any():
            self.link(a[near], b[near])


def _below(subtrees: DataFrame, parts: int) -> DataFrame:
    """Each subtree's values in ``parts`` tries, with another part of the bits below ``depth`` first in each.

    Columns are ``node, path, depth, top, value``: ``path`` tells which parts came first, ``depth``
    how many bits they have, and ``top`` which bits these are; values with equal ones agree in them.
    """
    shift = lambda side, value, by: F.call_function(side, value, by.cast("int"))
    value, left, one = F.col("value"), F.lit(BITS) - F.col("depth"), F.lit(1).cast("long")
    lower = F.when(F.col("depth") == 0, F.lit(-1)).otherwise(shift("shiftleft", one, left) - 1)

    def turned(i: int):
        at, end = F.floor(left * i / parts), F.floor(left * (i + 1) / parts)
        rest = value.bitwiseAND(lower)
        first = rest if not i else shift("shiftleft", rest, at).bitwiseOR(shift("shiftrightunsigned", rest, left - at)).bitwiseAND(lower)
        return F.struct((F.col("path") * (parts + 1) + i + 1).alias("path"), (F.col("depth") + end - at).cast("int").alias("depth"),
                        value.bitwiseAND(F.bitwise_not(lower)).bitwiseOR(first).alias("value"))

    tries = subtrees.select("node", F.explode(F.array(*map(turned, range(parts)))).alias("t")).select("node", "t.*")
    return tries.withColumn("top", shift("shiftrightunsigned", F.col("value"), F.lit(BITS) - F.col("depth")))


def linked_fingerprints(distinct: DataFrame, most_bits: int = MOST_BITS, most_in_block: int = MOST_IN_BLOCK) -> DataFrame:
    """Links ``(a, b)`` between the fingerprints in ``distinct.bits`` that connect all within ``most_bits`` of each other.

    Enough links for the same components, not every pair: below one first part, a task returns
    each fingerprint once at most. A subtree of more than ``most_in_block`` fingerprints is dealt
    out by blocks of its values, and each pair of blocks is joined by itself, so a value is copied
    once for each block. Where that would be more than ``most_bits + 1`` copies, the subtree is
    first split like the whole: its fingerprints within the budget also agree on a part of the bits below.
    """
    parts, group = most_bits + 1, ["path", "top"]

    def crowded(tries: DataFrame) -> DataFrame:
        sizes = tries.groupBy(*group).agg(F.count("*").alias("n")).where(F.col("n") > most_in_block)
        return materialize(sizes.select(*group, F.ceil(F.col("n") / most_in_block).cast("int").alias("blocks")))

    tries = _below(distinct.select(F.col("bits").alias("node"), F.col("bits").alias("value"), F.lit(0).alias("path"), F.lit(0).alias("depth")), parts)
    large = crowded(tries)
    huge = large.where(F.col("blocks") > parts).select(*group)
    if not huge.isEmpty():
        deeper = _below(tries.join(huge, group, "left_semi"), parts)
        large = large.where(F.col("blocks") <= parts).unionByName(crowded(deeper))
        tries = tries.join(huge, group, "left_anti").unionByName(deeper)
    keyed = tries.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
    dealt = keyed.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    unit = dealt.select(
        *group, F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "depth", "value", "node")
    order = [*group, "x", "y"]
    sorted_units = unit.repartition(*order).sortWithinPartitions(*order, F.col("value").bitwiseXOR(F.lit(-(1 << 63))))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_units(batches, order):
            yield _spanning_links(table, order, most_bits)

    return sorted_units.mapInArrow(join, "a long, b long")


def _whole_units(batches: Iterator[pa.RecordBatch], order: list[str]) -> Iterator[pa.Table]:
    """The sorted rows in tables of about ``ROWS_AT_ONCE``, none of which ends within a unit."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows >= ROWS_AT_ONCE:
            table = pa.Table.from_batches(held)
            starts = _unit_starts(table, order)
            if starts[-1]:
                yield table.slice(0, starts[-1])
                rest = table.slice(starts[-1]).combine_chunks()
                held, rows = rest.to_batches(), rest.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _unit_starts(table: pa.Table, order: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for c in order:
        v = table.column(c).to_numpy()
        new[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(new)


def _spanning_links(table: pa.Table, order: list[str], budget: int) -> pa.RecordBatch:
    starts = _unit_starts(table, order)
    ends = np.append(starts[1:], table.num_rows)
    trie = Trie(table.column("value").to_numpy().view(np.uint64))
    depths = table.column("depth").to_numpy()[starts]
    for depth in np.unique(depths):  # below the bits that all values of a unit share
        a, b = starts[depths == depth], ends[depths == depth]
        trie.join(np.stack([a, b, a, b, np.zeros_like(a)], 1).astype(np.int64), int(depth), budget)
    node = table.column("node").to_numpy()
    moved = np.flatnonzero(trie.label != np.arange(len(node)))
    return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[trie.label[moved]])], names=["a", "b"])


def _grouped(prints: DataFrame, most_bits: int = MOST_BITS, most_in_block: int = MOST_IN_BLOCK) -> DataFrame:
    """``doc_id, bits, component_id, keep_bits`` of each row of ``prints(doc_id, bits)``.

    The row with the last two as its id and fingerprint stands for the component.
    """
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies")))
    groups = connected_components(linked_fingerprints(distinct, most_bits, most_in_block))
    united = distinct.join(groups.withColumnRenamed("node", "bits"), "bits")
    first = F.min(F.struct(F.col("least_id").isNull().alias("unnamed"), F.col("least_id").alias("component_id"), F.col("bits").alias("keep_bits")))
    least = united.groupBy("component").agg(first.alias("first")).select("component", "first.component_id", "first.keep_bits")
    shared = united.join(least, "component").select("bits", "component_id", "keep_bits")
    alone = distinct.where("copies > 1").join(groups, F.col("bits") == F.col("node"), "left_anti")
    components = shared.union(alone.select("bits", "least_id", "bits"))
    return prints.join(components, "bits", "left").select(
        "doc_id", "bits", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("keep_bits", "bits").alias("keep_bits"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_each: int = SHINGLE_WORDS, most_bits: int = MOST_BITS,
    most_in_block: int = MOST_IN_BLOCK,
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    The component is the smallest id reachable over links, null if all its ids are null. A null
    text has no words, and texts without words share the fingerprint zero. Repeated rows stay.
    """
    out = _grouped(materialize(fingerprints(docs, id_col, text_col, words_each)), most_bits, most_in_block)
    return out.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component stays, the one with the smallest id; all columns are kept.

    That is one row also if an id is repeated, has several texts or is null.
    """
    groups = _grouped(materialize(fingerprints(docs)))
    stays = F.col("component_id").eqNullSafe(F.col("doc_id")) & (F.col("bits") == F.col("keep_bits"))
    bits = F.udf(lambda text: np.array([fingerprint(text)], np.uint64).view(np.int64)[0].item(), "long")
    return keep_rows(docs, groups.select("doc_id", F.col("bits").alias("mark"), stays.alias("stays")), bits)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(documents(spark, folder))
