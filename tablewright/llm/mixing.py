"""Mixing sources to target weights with Pareto order sampling.

Every source gets a target share of all words. A document's expected number of copies is in
proportion to its preference, up to a limit; what documents at the limit can't take goes to the
others of their source. The whole part of it is certain; the rest is the chance of one more
copy. Documents are ranked by random odds over the odds of that chance, and those ranked first
fill what the certain copies leave of the target. So each source comes down to a few numbers, its
highest rank taken among them, and any table of its documents can be mixed without moving their
texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.frames import documents, fresh_name, word_count
from tablewright.operators.lookup import broadcast_if_small
from tablewright.operators.ordering import dense_keys
from tablewright.session import materialize

WEIGHTS, MOST_COPIES = (5, 2, 1), 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``; there are as many rows as sources.

    Sources by code point, null last, have the ``weights`` in turn and share the sum of all
    sizes. A target stops at ``most_copies`` times its source's size, and the others share the
    excess by weight: in order of that limit over weight, the sources before some place are at
    their limit and those from there on share what is left.
    """
    numbered = dense_keys(sizes.select("source", "source_size"), [F.col("source").asc_nulls_last()], "turn")
    turn = F.col("turn") - 1
    listed = numbered.select(
        "source", "source_size", F.get(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights))).cast("int")).cast("double").alias("weight"),
        F.lit(0).alias("all"))
    limit = F.col("source_size") * most_copies
    place = limit / F.col("weight")
    # sums from the last place backwards: the rows after each one, then itself
    order = [place.desc(), F.col("source").desc_nulls_first()]
    after = running_total(listed, "all", order, "source_size").withColumnRenamed("before", "size_after")
    after = running_total(after, "all", order, "weight").withColumnRenamed("before", "weight_after")
    everything = sizes.agg(F.sum("source_size")).first()[0] or 0
    earlier = F.lit(everything) - F.col("size_after") - F.col("source_size")
    level = (F.lit(everything) - earlier * most_copies) / (F.col("weight_after") + F.col("weight"))
    levels = materialize(after.withColumn("level", level).withColumn("limit", limit))
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    shared = levels.withColumn("shared", F.lit(levels.agg(F.max(free)).first()[0]).cast("double"))
    target = F.least(F.col("limit").cast("double"), F.coalesce(F.col("shared") * F.col("weight"), F.col("limit").cast("double")))
    return shared.select("source", "source_size", target.alias("target"))


def running_total(rows: DataFrame, group: str, order: Sequence[Column], size: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``size`` over the rows of the same ``group`` that come earlier in ``order``.

    Rows are sorted by range and stored, so a large group spans many partitions; each
    partition's sums are added up apart, one row per partition and group.
    """
    by = [F.col(group).asc_nulls_first(), *order]
    part = fresh_name("part", rows.columns)
    ranged = materialize(rows.repartitionByRange(*by).withColumn(part, F.spark_partition_id()))
    sums = ranged.groupBy(group, part).agg(F.sum(size).alias("sum"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col(group).alias("offset_group"), F.col(part).alias("offset_part"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = ranged.withColumn("before", F.coalesce(F.sum(size).over(within), F.lit(0)))
    same = own[group].eqNullSafe(F.col("offset_group")) & (own[part] == F.col("offset_part"))
    return own.join(offsets, same).withColumn("before", F.col("before") + F.col("offset")).drop(
        part, "offset_group", "offset_part", "offset")


def chances(expected: Column, doc_id: Column, seed: int) -> tuple[Column, Column]:
    """Certain copies of a document, and its rank for one more: null if there is no chance of it."""
    certain = F.floor(expected)
    chance = expected - certain
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return certain, F.when(chance > 0, u / (1 - u) / (chance / (1 - chance)))


def preferred_length(text: Column) -> Column:
    """Preference of a text by its length, as long texts teach more than fragments: one more for each doubling."""
    return F.floor(F.log2(F.coalesce(F.length(text), F.lit(0)) + F.lit(2.0))).cast("double")


def copy_rates(sized: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """``source, source_size, target, rate``: at this rate times preference, a source's expected copies meet its target.

    In order of falling preference, the documents before some place are at their limit of
    copies, and those from there on share what is left in proportion to their preference.
    """
    groups = sized.groupBy("source", "preference").agg(F.sum("size").alias("size")).withColumn("preferred", F.col("size") * F.col("preference"))
    order = [F.desc("preference")]
    groups = running_total(groups, "source", order, "size").withColumnRenamed("before", "size_before")
    groups = running_total(groups, "source", order, "preferred").withColumnRenamed("before", "preferred_before")
    whole = groups.groupBy(F.col("source").alias("w")).agg(F.sum("preferred").alias("all_preferred"), F.min("preference").alias("least"))
    known = broadcast_if_small(materialize(targets.join(whole, F.col("source").eqNullSafe(F.col("w"))).drop("w").withColumnRenamed("source", "s")))
    level = F.try_divide(F.col("target") - F.col("size_before") * most_copies, F.col("all_preferred") - F.col("preferred_before"))
    free = F.when(level * F.col("preference") <= most_copies, level)
    joined = groups.join(known, F.col("source").eqNullSafe(F.col("s"))).groupBy("source", "source_size", "target", "all_preferred", "least")
    at_limit = F.when(F.col("all_preferred") > 0, F.lit(float(most_copies)) / F.col("least")).otherwise(F.lit(0.0))
    return joined.agg(F.max(free).alias("rate")).select("source", "source_size", "target", F.coalesce("rate", at_limit).alias("rate"))


def plan_mix(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 1
) -> DataFrame:
    """``source, source_size, target, rate, last_rank`` for ``sized(doc_id, source, size, preference)``.

    Preferences are positive. ``rate`` times a document's preference, ``most_copies`` at most, is
    its expected number of copies, and documents ranked up to ``last_rank`` get one more than is
    certain. The last one taken is that whose middle the target still reaches, so a source misses its target by half a document at most.
    """
    sums = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    plan = materialize(copy_rates(sized, source_targets(sums, weights, most_copies), most_copies))

    small = broadcast_if_small(plan.withColumnRenamed("source", "s"))
    expected = F.least(F.col("rate") * F.col("preference"), F.lit(float(most_copies)))
    certain, rank = chances(expected, F.col("doc_id"), seed)
    ranked = sized.join(small, F.col("source").eqNullSafe(F.col("s"))).select("source", "target", "size", certain.alias("certain"), rank.alias("rank"))
    left = ranked.groupBy("source").agg((F.first("target") - F.sum(F.col("certain") * F.col("size"))).alias("left"))
    totals = running_total(ranked.where("rank IS NOT NULL AND size > 0").select("source", "size", "rank"), "source", [F.col("rank")], "size")
    left = broadcast_if_small(materialize(left.withColumnRenamed("source", "s")))
    last = totals.join(left, F.col("source").eqNullSafe(F.col("s"))).where(F.col("before") + F.col("size") / 2 <= F.col("left"))
    last = last.groupBy("s").agg(F.max("rank").alias("last_rank"))
    return materialize(plan.join(last, F.col("source").eqNullSafe(F.col("s")), "left").drop("s"))


def copies(plan_columns: dict[str, str], doc_id: Column, preference: Column, most_copies: int = MOST_COPIES, seed: int = 1) -> Column:
    """How often the mix takes a document that is joined to its source's plan; ``plan_columns`` name its columns."""
    rate, last = F.col(plan_columns["rate"]), F.col(plan_columns["last_rank"])
    certain, rank = chances(F.least(rate * preference, F.lit(float(most_copies))), doc_id, seed)
    return certain + F.coalesce((rank <= last).cast("long"), F.lit(0))


def size_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, preference``, stored; the size is the number of words."""
    return materialize(docs.select(
        F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size"),
        preferred_length(F.col("text")).alias("preference")))


def mix_report(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies`` of every row; a null source is a source of its own."""
    small = broadcast_if_small(plan.withColumnRenamed("source", "s"))
    joined = sized.join(small, F.col("source").eqNullSafe(F.col("s")))
    times = copies({"rate": "rate", "last_rank": "last_rank"}, F.col("doc_id"), F.col("preference"))
    return joined.withColumn("copies", times).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns as they are."""
    plan = plan_mix(size_documents(docs))
    names = {c: fresh_name(c, docs.columns) for c in ("mix_source", "rate", "last_rank")}
    plan = broadcast_if_small(plan.select(
        F.col("source").alias(names["mix_source"]), F.col("rate").alias(names["rate"]), F.col("last_rank").alias(names["last_rank"])))
    joined = docs.join(plan, docs["source"].eqNullSafe(plan[names["mix_source"]]))
    times = F.array_repeat(F.lit(1), copies(names, docs["doc_id"], preferred_length(docs["text"])).cast("int"))
    again = fresh_name("again", [*docs.columns, *names.values()])
    return joined.withColumn(again, F.explode(times)).drop(again, *names.values())


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents with source weights 5, 2 and 1 takes of each."""
    sized = size_documents(documents(spark, folder))
    return mix_report(sized, plan_mix(sized))
