"""Quality rules learned from labelled documents, as an ordered decision list.

Every text gets a few statistics. Sequential covering then learns rules on the labelled ones:
a rule starts empty and takes on the threshold that best separates bad documents from good
ones, again and again; then thresholds that don't hold on documents set aside are dropped
from its end. Documents the rule covers are put aside and the next rule is learned. The list
comes out as one Spark conditional expression that people can read and any table can be
filtered with.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.frames import WHITE_SPACE, documents
from tablewright.session import materialize

SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW = 10, 20, 5
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "line_repeat_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "n_words": "n_words",
}
BINS, MOST_RULES, MOST_CONDITIONS = 64, 8, 3
#: A rule must be right about so much of what it covers, on the documents set aside as well.
LEAST_PRECISION = 0.9


def text_statistics(text: Column, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``rows``' columns ``keep`` with statistics of ``text``; null has no words.

    ``n_repeat_words`` counts the words that lie in a window of five words found more than once
    in the text. Most texts have no such window, which a set of the windows' hashes tells.
    """
    text = F.coalesce(text, F.lit(""))
    split = rows.select(*keep, text.alias("t"), F.filter(F.split(text, f"{WHITE_SPACE}+"), lambda w: w != "").alias("w"))
    lines = F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        *keep, F.size("w").cast("long").alias("n_words"),
        F.length(F.regexp_replace("t", f"{WHITE_SPACE}+", "")).cast("long").alias("word_chars"),
        *[F.length(F.regexp_replace("t", f"[^{p[1:]}+", "")).cast("long").alias(n) for n, p in
          (("n_symbols", SYMBOLS), ("n_capitals", r"[\p{Lu}]"), ("n_marks", r"[!?]"))],
        lines.alias("lines"), F.transform("w", lambda x: F.xxhash64(x)).alias("h"))
    place = lambda i, k: F.get("h", i + k)
    windows = F.when(F.size("h") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("h") - WINDOW), lambda i: F.xxhash64(*[place(i, k) for k in range(WINDOW)])))
    hashed = counted.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_capitals", "n_marks", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), F.coalesce(windows, F.array().cast("array<bigint>")).alias("g"))
    return hashed.select(*[c for c in hashed.columns if c != "g"], repeated_words(F.col("g")).alias("n_repeat_words"))


def repeated_words(windows: Column) -> Column:
    """Words that lie in a window whose hash occurs twice or more.

    Sorted with their places, equal windows are neighbours. In order of place, each repeated
    window then adds the words up to the next one, five at most.
    """
    pairs = F.array_sort(F.transform(windows, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    same = lambda s, k, x: F.coalesce(F.get(s, k)["g"] == x["g"], F.lit(False))
    bind = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))  # evaluates value once
    repeats = bind(pairs, lambda s: F.array_sort(F.transform(
        F.filter(s, lambda x, k: same(s, k - 1, x) | same(s, k + 1, x)), lambda x: x["i"])))
    words = bind(repeats, lambda p: F.aggregate(
        F.transform(p, lambda i, k: F.least(F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0).cast("long"), lambda a, x: a + x))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(words)


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``<`` if not ``above``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) >= self.threshold if self.above else F.col(self.feature) < self.threshold


def all_of(rule: Sequence[Condition]) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def verdict(rules: Sequence[Sequence[Condition]]) -> Column:
    """Whether the list keeps a document: the first rule that covers it rejects it, and none keeps it."""
    out = None
    for rule in rules:
        out = F.when(all_of(rule), False) if out is None else out.when(all_of(rule), False)
    return F.lit(True) if out is None else out.otherwise(True)


def learn_rules(labelled: DataFrame, features: Sequence[str]) -> list[list[Condition]]:
    """An ordered list of rules for the bad rows of ``labelled(bad boolean, held boolean, features)``.

    Thresholds lie halfway between neighbouring quantiles of each feature. Every step counts bad and good rows per
    feature and quantile in one pass, so the driver sees a fixed number of counts only.
    """
    shares = [i / BINS for i in range(BINS + 1)]
    cuts = labelled.select(*[F.percentile_approx(f, shares, 10_000).alias(f) for f in features]).first()
    edges = {f: [(a + b) / 2 for a, b in pairwise(sorted(set(cuts[f] or [])))] for f in features}
    place = lambda f: F.size(F.filter(F.array(*map(F.lit, edges[f])), lambda e: e <= F.col(f))) if edges[f] else F.lit(0)
    binned = materialize(labelled.select("bad", "held", *features, *[place(f).alias(f"{f}_bin") for f in features]))
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}_bin").alias("bin")) for f in features]))

    rules, left = [], F.lit(True)
    while len(rules) < MOST_RULES:
        rule: list[Condition] = []
        while len(rule) < MOST_CONDITIONS:
            covered = binned.where(left & all_of(rule) & ~F.col("held"))
            counts = covered.select("bad", pairs.alias("p")).groupBy("p.feature", "p.bin").agg(
                F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
            best = best_condition(counts, edges)
            if best is None:
                break
            rule.append(best)
        rule = pruned(binned.where(left & F.col("held")), rule)
        if not rule:
            break
        rules.append(rule)
        left = left & ~all_of(rule)
    return rules


def best_condition(counts: list, edges: dict[str, list[float]]) -> Condition | None:
    """The threshold with the largest gain: bad rows covered times the bits by which they stand out more."""
    best, most = None, 0.0
    for feature, cuts in edges.items():
        bins = [(r["bin"], r["bad"], r["good"]) for r in counts if r["feature"] == feature]
        bad, good = sum(b for _, b, _ in bins), sum(g for _, _, g in bins)
        if not bad or not good:
            return None
        before = math.log2(bad / (bad + good))
        for i, cut in enumerate(cuts):
            b = sum(x for k, x, _ in bins if k > i)
            g = sum(x for k, _, x in bins if k > i)
            for above, p, n in ((True, b, g), (False, bad - b, good - g)):
                gain = p * (math.log2(p / (p + n)) - before) if p else 0
                if gain > most * (1 + 1e-9):
                    best, most = Condition(feature, above, cut), gain
    return best


def pruned(held: DataFrame, rule: list[Condition]) -> list[Condition]:
    """The beginning of ``rule`` that is best on rows set aside; empty if none is precise enough there."""
    if not rule:
        return []
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    row = held.agg(*[F.count_if(all_of(r) & (F.col("bad") == bad)).alias(f"{i}_{bad}") for i, r in enumerate(starts) for bad in (True, False)]).first()
    scored = []
    for i, r in enumerate(starts):
        bad, good = row[f"{i}_True"], row[f"{i}_False"]
        if bad and bad / (bad + good) >= LEAST_PRECISION:
            scored.append(((bad - good) / (bad + good), bad, -i, r))
    return max(scored)[3] if scored else []


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict of every row of ``docs``; rules are learned from ``labels(doc_id, quality)``.

    Rows that repeat an id are judged each by its text. Labels without a quality or a document
    are left out, and without usable labels only the base rules reject.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    stats = materialize(text_statistics(F.col("text"), rows, ["doc_id"]).withColumn("base_failed", base_failed()))
    order = F.xxhash64("doc_id")
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    measured = stats.withColumns({f: F.expr(e).cast("double") for f, e in FEATURES.items() if f != e})
    labelled = measured.where("NOT base_failed").join(known, "doc_id").select(
        (F.col("quality") == 0).alias("bad"), (F.pmod(order, F.lit(3)) == 0).alias("held"), *FEATURES)
    rules = learn_rules(materialize(labelled), list(FEATURES))
    kept = ~F.col("base_failed") & verdict(rules)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the labelled ones."""
    return judge_quality(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
