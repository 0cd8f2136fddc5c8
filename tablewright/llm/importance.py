"""Choosing documents that read like good ones, by importance resampling.

Two models count hashed n-grams: runs of four bytes, words, and pairs of words. One counts texts
labelled good, the target, and one the whole corpus, the raw text. A document's importance is the
ratio of its likelihoods under both, as the mean over its n-grams counted ``EVIDENCE`` times, so
that long texts don't drown the noise. Each kind of n-gram weighs the same, few as words are. The sample takes documents without repetition with chances in proportion to the
ratio: each log-ratio gets Gumbel noise, and the k highest are taken. k is the number of
documents that pass a threshold found on labelled documents which the target model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.frames import documents, fresh_name, slices
from tablewright.llm.mixing import running_total
from tablewright.session import materialize

BUCKET_BITS, GRAM_BYTES = 16, 4
#: Labelled documents used at most, chosen by a hash of their id; this many ids and scores fit any machine.
MOST_LABELLED = 100_000
#: Observations that a bucket's ratio is drawn towards 1 with, so rare n-grams decide nothing.
PRIOR = 4.0
#: N-grams that a text's mean log-ratio counts for.
EVIDENCE = 200
#: Neutral n-grams added to a text: runs of bytes, words, and pairs of words.
NEUTRAL = (30, 6, 6)
BUCKETS = len(NEUTRAL) << BUCKET_BITS
#: An odd factor that spreads values over all high bits, and the base of the words' hashes with its inverse.
SPREAD, BASE, INVERSE = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(pow(0x85EBCA6B, -1, 1 << 32))
#: Share of good held-out documents that may lie below the threshold.
MOST_GOOD_LOST = 0.002
GOOD, GOOD_HELD, BAD = 1, 2, 3


def _buckets(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (hashes * SPREAD >> np.uint32(32 - BUCKET_BITS)).astype(np.int64) + (kind << BUCKET_BITS)


def _hashed_words(b: np.ndarray) -> np.ndarray:
    """A hash of each run of anything but ASCII white space: its bytes as digits of a number."""
    inside = (b != 32) & ((b < 9) | (b > 13))
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    if not len(starts):
        return np.zeros(0, np.uint32)
    digits = np.multiply.accumulate(np.full(len(b), BASE), dtype=np.uint32)
    digits *= (b + np.uint32(1)) * inside
    words = np.add.reduceat(digits, starts, dtype=np.uint32) * np.power(INVERSE, starts.astype(np.uint32))
    return (words ^ words >> np.uint32(15)) * SPREAD


def hashed_grams(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of each run of four bytes, each word and each pair of words.

    All pairs of a word with itself share a bucket: each such word may be rare, repeating one is not.
    """
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    n = max(0, len(b) - GRAM_BYTES + 1)
    runs = b[:n] | b[1:n + 1] << np.uint32(8) | b[2:n + 2] << np.uint32(16) | b[3:n + 3] << np.uint32(24) if n else b[:0]
    words = _hashed_words(b)
    first, second = words[:-1], words[1:]
    pairs = np.where(first == second, np.uint32(0), (first ^ first >> np.uint32(15)) * SPREAD + second)
    return _buckets(runs, 0), _buckets(words ^ words >> np.uint32(15), 1), _buckets(pairs ^ pairs >> np.uint32(15), 2)


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (x or b"" for x in column.cast(pa.large_binary()).to_pylist())


def gumbel(ids: pa.Array, seed: int = 11) -> np.ndarray:
    """Noise of each id, the same in every run; a null id counts as -1."""
    x = ids.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) + np.uint64(seed)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # the mixing steps of splitmix64
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    u = ((x ^ x >> np.uint64(31)) >> np.uint64(11)).astype(float) + 0.5
    return -np.log(-np.log(u / (1 << 53)))


@dataclass
class Sample:
    """Log-ratios by bucket, and the least noisy score in the sample."""

    ratios: np.ndarray
    least: float = -np.inf

    def scores(self, texts: pa.Array) -> np.ndarray:
        def mean(text: bytes) -> float:
            return sum(self.ratios[g].sum() / (len(g) + n) for g, n in zip(hashed_grams(text), NEUTRAL)) / len(NEUTRAL)

        return np.array([EVIDENCE * mean(t) for t in _texts(texts)], float)


def label_sample(labels: DataFrame) -> DataFrame:
    """``label_id, fold``: good documents for the model, good and bad ones held out; bounded in size."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, MOST_LABELLED / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    fold = F.when(F.col("quality") == 0, BAD).when(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0, GOOD_HELD).otherwise(GOOD)
    return known.where(place < int(share * (1 << 30))).select(F.col("doc_id").alias("label_id"), fold.alias("fold"))


def with_folds(docs: DataFrame, folds: DataFrame) -> DataFrame:
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    return rows.join(F.broadcast(folds), F.col("doc_id") == F.col("label_id"), "left").select("doc_id", "text", F.coalesce("fold", F.lit(0)).alias("fold"))


def fit_ratios(rows: DataFrame) -> np.ndarray:
    """Log-ratio of target to raw frequency for each bucket, from counts over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches, "text"):
            for text, fold in zip(_texts(batch.column("text")), batch.column("fold").to_pylist()):
                found = np.concatenate(hashed_grams(text))
                if len(text) > 1 << 14:
                    found = np.bincount(found, minlength=BUCKETS)
                for i in (0, 1) if fold == GOOD else (0,):
                    if len(text) > 1 << 14:
                        counts[i] += found
                    else:
                        np.add.at(counts[i], found, 1)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)], names=["bucket", "raw", "target"])

    sums = rows.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, r, t in sums:
        raw[bucket], target[bucket] = r, t
    raw, target = raw.reshape(len(NEUTRAL), -1), target.reshape(len(NEUTRAL), -1)
    expected = raw * target.sum(axis=1, keepdims=True) / np.maximum(1, raw.sum(axis=1, keepdims=True))
    return np.log((target + PRIOR) / (expected + PRIOR)).ravel()


def threshold(good: np.ndarray, bad: np.ndarray) -> float:
    """The limit with most bad held-out scores below it, and a share of ``MOST_GOOD_LOST`` of the good ones at most.

    It lies halfway between the lowest good score that must stay and the next bad one below.
    """
    if not len(good) or not len(bad):
        return -np.inf
    lowest = np.quantile(good, MOST_GOOD_LOST, method="lower")
    worse = bad[bad < lowest]
    return float((lowest + worse.max()) / 2 if len(worse) else lowest)


def score_documents(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Sample]:
    """``doc_id, log_ratio, kept`` of every row, and the sample's model and limit.

    A null or empty text has a log-ratio of 0. Without good and bad labels all are kept.
    """
    rows = with_folds(docs, label_sample(labels))
    sample = Sample(fit_ratios(rows))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ratios = sample.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("fold"), pa.array(ratios), pa.array(ratios + gumbel(batch.column("doc_id")))],
                names=["doc_id", "fold", "log_ratio", "noisy"])

    scored = materialize(rows.mapInArrow(score, "doc_id long, fold int, log_ratio double, noisy double"))
    held = np.array(scored.where(F.col("fold") >= GOOD_HELD).select("fold", "log_ratio").collect(), float).reshape(-1, 2)
    limit = threshold(held[held[:, 0] == GOOD_HELD, 1], held[held[:, 0] == BAD, 1])
    k = scored.where(F.col("log_ratio") >= limit).count()
    ranked = running_total(scored.select(F.lit(0).alias("all"), "noisy", F.lit(1).alias("one")), "all", [F.col("noisy").desc()], "one")
    least = ranked.where(F.col("before") < k).agg(F.min("noisy")).first()[0]
    sample.least = np.inf if least is None else least
    return scored.select("doc_id", "log_ratio", (F.col("noisy") >= sample.least).alias("kept")), sample


def keep_sampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` in the sample, with all columns as they are."""
    _, sample = score_documents(docs, labels)
    key = fresh_name("sample_id", docs.columns)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            noisy = sample.scores(batch.column("text")) + gumbel(batch.column(key))
            yield batch.filter(pa.array(noisy >= sample.least)).drop_columns([key])

    return docs.withColumn(key, F.col("doc_id").cast("long")).mapInArrow(keep, docs.schema)


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance and fate of every document."""
    return score_documents(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))[0]
