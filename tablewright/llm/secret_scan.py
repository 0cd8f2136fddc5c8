"""Secrets in documents, told from copied examples by who else has them.

Assignments of passwords and keys, access key ids and long hexadecimal strings are always
reported. Other long strings of mixed characters may be keys as well, or checksums, identifiers
and examples that everybody copies. For these the whole corpus decides: each candidate's hash
is counted over distinct documents and distinct owners, and one that stays with few owners is
reported, while a widely copied one is not. Both counts stand beside each reported string, so
one that a single owner copied into thousands of documents differs from a key found once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.frames import documents
from tablewright.session import materialize

#: Patterns by kind, the group that holds the value, and the least length of that group.
KINDS = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
    "owned": (r"[A-Za-z0-9+/_-]{20,}", 0, 20),
}
BASE = ("assign", "access", "hex")
#: A candidate is a widely copied example once so many owners have it.
EXAMPLE_OWNERS = 3
#: What an unnamed long string needs to look like a live key: digits, and letters of both cases.
LIVE = (r"[0-9][^0-9]*[0-9]", r"[A-Z]", r"[a-z]")
SPAN = "array<struct<start:bigint,kind:int,end:bigint,hash:bigint>>"


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(numbers: Column) -> Column:
    """The sum of the first 1, 2, ... of an array's numbers.

    Appending to an array copies it, so the sums are built in blocks of about the square root of
    the array's size, and each block then gets the total of those before it.
    """
    start = F.array(F.lit(0).cast("long"))

    def summed(parts: Column, size: Callable[[Column], Column]) -> Column:
        return F.aggregate(parts, start, lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + size(x))))

    def in_blocks(all_numbers: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(all_numbers))).cast("int")
        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_numbers), F.lit(1)), F.greatest(width, F.lit(1)))
        blocks = F.transform(firsts, lambda at: summed(F.slice(all_numbers, at, F.greatest(width, F.lit(1))), lambda x: x))
        return with_value(blocks, lambda sums: with_value(summed(sums, lambda b: F.element_at(b, -1)), lambda before: F.flatten(
            F.transform(sums, lambda b, i: F.transform(F.slice(b, F.lit(2), F.size(b)), lambda x: x + F.get(before, i))))))

    return with_value(numbers, in_blocks)


def spans(text: Column, kind: str) -> Column:
    """All spans of one kind in a text: leftmost matches without overlap, short ones dropped.

    Cutting the text at the matches gives the characters between them, and so their places.
    """
    pattern, group, least = KINDS[kind]
    number = list(KINDS).index(kind)
    # a run of a single class is as long as it can be, so its least length can be asked for at once
    pattern = pattern if group else pattern.replace("]+", f"]{{{least - 4 * (kind == 'access')},}}")
    between = F.split(text, pattern, -1)
    match = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else match
    ends = running_sums(F.zip_with(between, match, lambda b, m: (F.length(b) + F.coalesce(F.length(m), F.lit(0))).cast("long")))
    found = F.arrays_zip(ends.alias("end"), match.alias("match"), value.alias("value"))

    def keep(x: Column) -> Column:  # what follows the last match has none
        kept = x["match"].isNotNull() & (F.length(x["value"]) >= least)
        for looks in LIVE if kind not in BASE else ():
            kept = kept & x["value"].rlike(looks)
        return kept

    placed = F.transform(F.filter(found, keep), lambda x: F.struct(
        (x["end"] - F.length(x["match"])).alias("start"), F.lit(number).alias("kind"), x["end"].alias("end"), F.xxhash64(x["value"]).alias("hash")))
    return F.when(F.size(between) > 1, placed).otherwise(F.array().cast(SPAN))


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined with commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(F.array_sort(found), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))


def ownership(found: DataFrame) -> DataFrame:
    """``hash, repositories, owners`` of each candidate in ``found(repository, owner, hash)``.

    Repeated mentions are dropped before the shuffle, so a string that a third of the corpus
    copied costs one row per task and owner.
    """
    return found.groupBy("hash").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct(F.coalesce("owner", F.lit(""))).alias("owners"))


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", example_owners: int = EXAMPLE_OWNERS
) -> DataFrame:
    """Secrets of every row: counts and digest of the base kinds, all spans, and how many look live or copied.

    ``spread`` has ``repositories:owners`` of each span's string, in the order of ``spans``.
    A document counts as a repository and its source as the owner. A null text is an empty one,
    and null sources are one owner. Repeated rows are reported each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(owner_col).alias("owner"), F.monotonically_increasing_id().alias("row"),
        *[spans(text, k).alias(k) for k in KINDS]))
    base = F.concat(*BASE)
    overlaps = lambda s: F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    every = scanned.withColumn("base", base).withColumn("extra", F.filter("owned", lambda s: ~overlaps(s)))
    found = every.select("row", "owner", F.explode(F.concat("base", "extra")).alias("span"))
    owners = ownership(found.select(F.col("row").alias("repository"), "owner", F.col("span.hash").alias("hash")))
    copied = F.col("owners") >= example_owners
    reported = F.struct("span.start", "span.kind", "span.end", "repositories", "owners")
    judged = found.join(owners, F.col("span.hash") == F.col("hash")).groupBy("row").agg(
        F.collect_list(F.when(~copied | (F.col("span.kind") < len(BASE)), reported)).alias("reported"),
        F.count_if(~copied).alias("n_owned"), F.count_if(copied).alias("n_copied"))
    out = every.join(judged, "row", "left")
    return out.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in BASE], F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        F.coalesce(written(F.col("reported")), F.lit("")).alias("spans"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_owned", "n_copied")],
        F.concat_ws(",", F.transform(F.array_sort("reported"), lambda s: F.concat_ws(":", s["repositories"], s["owners"]))).alias("spread"))


def scanned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document."""
    return scan_secrets(documents(spark, folder))
