"""Periodic runs of words: stretches that repeat themselves, such as a sentence written ten times.

A run is a stretch in which words ``period`` apart are identical, at least twice as long as its
smallest period, that no neighbouring word goes on with. Texts are compressed with a grammar:
Re-Pair replaces pairs of neighbouring symbols that occur again by a new symbol, until none
does. Every run crosses the middle of the smallest symbol that contains it, so looking for runs
there, once for each symbol, finds them all; they are then carried over to every place where the
symbol occurs.

All texts of a batch share one grammar. Words outside any repeated window of half the least
length can't belong to a run, so the grammar leaves them out. Two places are compared through
names that equal stretches of 1, 2, 4, ... words share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import slices

LEAST_WORDS = 12
#: Combinations of a symbol and a period that are looked at together.
AT_ONCE = 2_000_000
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes: the group of each member, and the member's number within it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


class Stretches:
    """Compares stretches of a sequence of word ids."""

    def __init__(self, ids: np.ndarray, longest: int):
        self.names = [np.unique(ids, return_inverse=True)[1]]
        while (size := 1 << len(self.names)) <= longest:
            half, last = size // 2, self.names[-1]
            pairs = last[:-half].astype(np.int64) * len(ids) + last[half:]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))

    def equal(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``a`` and ``b`` on are the same, ``most`` at most; ``back``: from there backwards."""
        n = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            size, names = 1 << level, self.names[level]
            fits = np.flatnonzero(n + size <= most)
            step = 1 - size - n[fits] if back else n[fits]
            n[fits[names[a[fits] + step] == names[b[fits] + step]]] += size
        return n


class Grammar:
    """A grammar of a sequence of word ids: its symbols, and all places where each occurs.

    Negative ids separate texts; each occurs once. ``start``, ``left`` and ``size`` give a symbol's
    first place, the words of its left half and all its words.
    """

    def __init__(self, ids: np.ndarray):
        none = np.zeros(0, np.int64)
        self.symbols, self.places, self.count = [(none, none, none)], [(none, none)], 0
        random = np.random.default_rng(0)
        name = np.unique(ids, return_inverse=True)[1]
        self.free = len(ids)  # names of new symbols follow those of the words
        at, size, parts = np.arange(len(ids)), np.ones(len(ids), np.int64), ids >= 0
        while len(name) > 1:
            _, pair, count = np.unique(name[:-1] * (2 * len(ids)) + name[1:], return_inverse=True, return_counts=True)
            if count.max() < 2:
                break
            # the more frequent pair goes first where two overlap; chance decides between those of about the same count
            rank = np.floor(np.log2(count)) * len(count) + random.permutation(len(count))
            chosen = self._apart(pair, np.where(count > 1, rank, -1)[pair])
            name, at, size, parts = self._replace(chosen, pair[chosen], name, at, size, parts)
        while True:  # what is left has no repeated pair; neighbours of a text are joined until one symbol holds it
            inside = parts[:-1] & parts[1:]
            if not inside.any():
                break
            chosen = self._apart(np.where(inside, 0, -1 - np.arange(len(inside))), np.where(inside, 1, -1))
            name, at, size, parts = self._replace(chosen, np.arange(len(chosen)), name, at, size, parts)
        self.start, self.left, self.size = map(np.concatenate, zip(*self.symbols))
        self.symbol, self.place = map(np.concatenate, zip(*self.places))

    @staticmethod
    def _apart(pair: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Places of pairs to replace: the locally highest ranks, every other one where a pair overlaps itself."""
        edge = np.concatenate([[True], pair[1:] != pair[:-1], [True]])
        first = np.maximum.accumulate(np.where(edge[:-1], np.arange(len(pair)), 0))
        padded = np.concatenate([[-1], rank, [-1]])
        return np.flatnonzero((rank >= 0) & ((np.arange(len(pair)) - first) % 2 == 0) & (rank >= padded[:-2]) & (rank >= padded[2:]))

    def _replace(self, chosen, pair, name, at, size, parts):
        _, first, symbol = np.unique(pair, return_index=True, return_inverse=True)
        self.symbols.append((at[chosen[first]], size[chosen[first]], (size[chosen] + size[chosen + 1])[first]))
        self.places.append((self.count + symbol, at[chosen]))
        name[chosen] = self.free + self.count + symbol
        size[chosen] += size[chosen + 1]
        self.count += len(first)
        kept = np.ones(len(name), bool)
        kept[chosen + 1] = False
        return name[kept], at[kept], size[kept], parts[kept]


def _middle_runs(ids: np.ndarray, grammar: Grammar, stretches: Stretches, least: int) -> np.ndarray:
    """Rows ``symbol, start, end, period`` of the runs across the middle of each symbol, counted from its start."""
    large = np.flatnonzero(grammar.size >= least)
    found = [np.zeros((0, 4), np.int64)]
    combinations = np.cumsum(grammar.size[large] // 2)
    for group in np.split(large, np.searchsorted(combinations, np.arange(AT_ONCE, combinations[-1] if len(large) else 0, AT_ONCE))):
        which, period = _spread(grammar.size[group] // 2)
        symbol, period = group[which], period + 1
        start, middle = grammar.start[symbol], grammar.start[symbol] + grammar.left[symbol]
        end = start + grammar.size[symbol]
        # the words compared with those a period later: up to the last one before the middle, or the one a period earlier
        for seed in (middle - period, middle - 1):
            ok = (seed >= start) & (seed + period < end)
            ok[ok] = ids[seed[ok]] == ids[(seed + period)[ok]]
            a, p, s, e = seed[ok], period[ok], start[ok], end[ok]
            after = stretches.equal(a, a + p, e - a - p)
            before = stretches.equal(a, a + p, a - s + 1, back=True) - 1
            long = after + before >= np.maximum(p, least - p)
            found.append(np.column_stack([symbol[ok], a - before - s, a + p + after - s, p])[long])
    return _shortest_periods(np.concatenate(found))


def _shortest_periods(runs: np.ndarray) -> np.ndarray:
    """One row of each stretch, that with its smallest period; the period is the last column."""
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :-1] != runs[:-1, :-1]).any(1)
    return runs[new]


def runs_of(ids: np.ndarray, longest: int, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows ``start, end, period`` of all runs; negative ids lie between texts and at both ends."""
    grammar, stretches = Grammar(ids), Stretches(ids, longest)
    middle = _middle_runs(ids, grammar, stretches, least)
    order = np.argsort(grammar.symbol, kind="stable")
    counts = np.bincount(grammar.symbol, minlength=grammar.count)
    firsts = np.cumsum(counts) - counts
    which, nth = _spread(counts[middle[:, 0]])
    place = grammar.place[order[firsts[middle[which, 0]] + nth]]
    start, end, period = place + middle[which, 1], place + middle[which, 2], middle[which, 3]
    # a run that reaches the symbol's edge may go on beyond it: then a larger symbol has the whole run
    whole = (ids[start - 1] != ids[start - 1 + period]) & (ids[end] != ids[end - period])
    return _shortest_periods(np.column_stack([start, end, period])[whole])


def text_runs(words: np.ndarray, counts: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows ``start, end, period`` of the runs of texts of ``counts`` words each, numbered over all texts."""
    text = np.repeat(np.arange(len(counts)), counts)
    window = least // 2
    if len(words) < least:
        return np.zeros((0, 3), np.int64)
    multiply = np.random.default_rng(0).integers(1, 1 << 62, window + 1, np.uint64) * np.uint64(2) + np.uint64(1)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    n = len(words) - window + 1
    marks = text[:n].astype(np.uint64) * multiply[-1]
    for i in range(window):
        marks += mixed[i:i + n] * multiply[i]
    inside = text[:n] == text[window - 1:]
    order = np.argsort(marks)
    same = marks[order[1:]] == marks[order[:-1]]
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    starts = np.flatnonzero(again & inside)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    at = np.flatnonzero(np.cumsum(edges[:-1]))
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # stretches of repeated windows, with a separator before each and after the last
    new = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(text[at]) > 0)])
    moved = np.arange(len(at)) + np.cumsum(new)
    ids = -1 - np.arange(len(at) + new.sum() + 1)
    ids[moved] = words[at]
    original = np.zeros(len(ids), np.int64)
    original[moved] = at
    runs = runs_of(ids, int(np.diff(np.append(np.flatnonzero(new), len(at))).max()), least)
    return np.column_stack([original[runs[:, 0]], original[runs[:, 0]] + runs[:, 1] - runs[:, 0], runs[:, 2]])


def find_word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``id_col, runs, collapsed`` for every row: its runs by start, then period, and the text without repeats.

    Words are runs of anything but ASCII white space, numbered from 0. ``collapsed`` has the words
    joined by single spaces, leaving out those that any run contains after its first period. A null
    text counts as empty; repeated rows give repeated rows. Each text is looked at whole.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = pc.ascii_trim_whitespace(pc.fill_null(batch.column("text").cast(pa.string()), ""))
            words = pc.ascii_split_whitespace(texts)
            counts = np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(words).to_numpy())
            flat = words.flatten()
            flat = flat.filter(pc.not_equal(flat, ""))
            runs = text_runs(flat.dictionary_encode().indices.to_numpy(), counts, least)
            kept = np.zeros(len(flat) + 1, np.int64)
            np.add.at(kept, runs[:, 0] + runs[:, 2], 1)
            np.add.at(kept, runs[:, 1], -1)
            kept = np.cumsum(kept[:-1]) == 0
            firsts = np.concatenate([[0], np.cumsum(counts)])
            offsets = np.concatenate([[0], np.cumsum(kept)])[firsts]
            left = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat.filter(pa.array(kept)))
            # numbered over all texts of the batch until here
            text = np.searchsorted(firsts, runs[:, 0], "right") - 1
            fields = [runs[:, 0] - firsts[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(counts)))])
            yield pa.RecordBatch.from_arrays([
                batch.column("id"),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(map(pa.array, fields), fields=list(_RUNS.value_type))),
                pc.binary_join(left, " ")], names=[id_col, "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(find, f"`{id_col}` {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def describe_runs(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, its longest one (ties: the first), and digests of all runs and of the collapsed text."""
    found = find_word_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("less"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    found = found.withColumn("longest", longest)
    period = -F.col("longest.less")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), "longest.length",
        period.alias("period"), F.expr("1000 * longest.length DIV -longest.less").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
