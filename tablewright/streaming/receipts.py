"""Receipt lines as a stream: running revenue per branch, an incrementally kept star, latest lines.

Revenue per branch: lines are de-duplicated (equal in everything but ``line_no``) against
all lines seen so far, tidied as in the batch job, appended to a cleaned-lines folder, and a
second stream keeps one running row per (branch, branch_city).

Incremental star: lines may arrive in any order. A streaming aggregation keyed on the line
content (everything but ``line_no``) keeps the times of the first and the last batch that had
it; in update mode each micro-batch hands over the lines it touched, and a line is new exactly
when both times are equal. New lines are tidied;
customers, branches and products not stored yet get the next keys of their dimension in order
of first line; fact lines carry the keys. Every batch writes its own folders and then a commit
marker, so readers only see whole batches, a replayed batch overwrites its own folders, and a
committed batch is never applied twice. Keys once given never change.

Latest lines: batches of cleaned lines are merged into a stored table keyed by ``sale_id``;
the line with the greatest ``line_no`` wins, so applying a batch twice changes nothing, and the
ids of applied batches are stored with the table so a restart skips them. The table is divided
into ranges of ids, and a batch rewrites only the ranges that it has lines for.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators import attach_key, dense_keys
from tablewright.plans.sales import CLEAN_COLUMNS, DIMENSIONS, FACT_COLUMNS, RECEIPT_COLUMNS, tidy_lines
from tablewright.session import materialize, new_output_dir
from tablewright.sources.store import TableStore
from tablewright.sources.tables import STORE_RECEIPTS
from tablewright.streaming.runner import read_table_stream, run_available
from tablewright.streaming.totals import merge_into_store, read_totals

CONTENT_COLUMNS = [c for c in RECEIPT_COLUMNS if c != "line_no"]


# ---------------------------------------------------------------------------------------------
# Running revenue per branch
# ---------------------------------------------------------------------------------------------

def clean_lines_stream(raw: DataFrame) -> DataFrame:
    """Drop lines equal (but for ``line_no``) to a line already seen, then tidy each kept line."""
    return tidy_lines(raw.dropDuplicates(CONTENT_COLUMNS))


def revenue_by_branch_stream(clean: DataFrame) -> DataFrame:
    return clean.groupBy("branch", "branch_city").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("total").cast("double").alias("revenue"),
    )


def receipts_stream_revenue_by_branch_query(spark: SparkSession, folder: str) -> DataFrame:
    work = new_output_dir(spark, "receipts_stream")
    out = f"{work}/clean"
    writer = clean_lines_stream(read_table_stream(spark, folder, STORE_RECEIPTS)).writeStream.format(
        "parquet").option("path", out).outputMode("append")
    run_available(writer, f"{work}/checkpoints/clean")
    clean = spark.readStream.schema(spark.read.parquet(out).schema).parquet(out)
    totals = revenue_by_branch_stream(clean).writeStream.outputMode("update").foreachBatch(
        merge_into_store(f"{work}/revenue", ["branch", "branch_city"]))
    run_available(totals, f"{work}/checkpoints/revenue")
    return read_totals(spark, f"{work}/revenue")


# ---------------------------------------------------------------------------------------------
# Incrementally kept star
# ---------------------------------------------------------------------------------------------

def first_lines_stream(raw: DataFrame) -> DataFrame:
    """Per distinct line content, its first line number and the times of the first and last batch that had it.

    Update mode emits the contents a batch touches; those seen before have an earlier first time.
    """
    return raw.withColumn("_batch_time", F.current_timestamp()).groupBy(*CONTENT_COLUMNS).agg(
        F.min("line_no").alias("line_no"), F.min("_batch_time").alias("_first_seen"), F.max("_batch_time").alias("_last_seen"))


class IncrementalStar:
    """The sales star stored batch by batch under ``root``.

    Layout: ``dims/<table>/batch=<id>/``, ``fact/batch=<id>/`` and ``commits/batch=<id>/``
    (a one-row marker). A line is new when its content arrives for the first time, in whatever
    order the files come.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _last_batch(self) -> int | None:
        """The highest committed batch; batches are committed in order, so all up to it are."""
        try:
            return self.spark.read.schema("batch_id long").json(f"{self.root}/commits").agg(F.max("batch_id")).first()[0]
        except Exception as exc:  # nothing committed yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _empty(self, table: str) -> DataFrame:
        if table == "sales_fact":
            return self.spark.createDataFrame([], _fact_schema(self.schema))
        dim = next(d for d in DIMENSIONS if d.table == table)
        fields = [T.StructField(dim.key, T.LongType())] + [self.schema[a] for a in dim.attributes]
        return self.spark.createDataFrame([], T.StructType(fields))

    def read(self, table: str) -> DataFrame:
        """A table as of the committed batches."""
        return self._read(table, self._last_batch())

    def _read(self, table: str, last: int | None) -> DataFrame:
        if last is None:
            return self._empty(table)
        sub = "fact" if table == "sales_fact" else f"dims/{table}"
        stored = self.spark.read.parquet(f"{self.root}/{sub}")
        return stored.where(F.col("batch") <= last).select(*self._empty(table).columns)

    def apply(self, emitted: DataFrame, batch_id: int) -> None:
        last = self._last_batch()
        if last is not None and batch_id <= last:
            return
        emitted = emitted.persist()
        try:
            lines = tidy_lines(emitted.where("_first_seen = _last_seen").select(*RECEIPT_COLUMNS))
            lines = lines.persist()
            dims = {}
            for dim in DIMENSIONS:
                known = self._read(dim.table, last)
                start = known.agg(F.max(dim.key)).first()[0] or 0
                first = lines.groupBy(*dim.attributes).agg(F.min("line_no").alias("_first_line"))
                cond = reduce(lambda a, b: a & b, [first[a].eqNullSafe(known[a]) for a in dim.attributes])
                fresh = first.join(known, cond, "left_anti")
                keyed = dense_keys(fresh, [F.col("_first_line").asc()], dim.key)
                keyed = keyed.select((F.col(dim.key) + F.lit(start)).alias(dim.key), *dim.attributes)
                keyed.write.mode("overwrite").parquet(f"{self.root}/dims/{dim.table}/batch={batch_id}")
                dims[dim.table] = known.unionByName(
                    self.spark.read.parquet(f"{self.root}/dims/{dim.table}/batch={batch_id}"))
            fact = lines
            for dim in DIMENSIONS:
                fact = attach_key(fact, dims[dim.table], dim.key, [(a, a) for a in dim.attributes])
            fact.select(*FACT_COLUMNS).write.mode("overwrite").parquet(f"{self.root}/fact/batch={batch_id}")
            marker = self.spark.createDataFrame([(batch_id,)], "batch_id long")
            marker.coalesce(1).write.mode("overwrite").json(f"{self.root}/commits/batch={batch_id}")
            lines.unpersist()
        finally:
            emitted.unpersist()


def _fact_schema(receipts: T.StructType) -> T.StructType:
    keys = {d.key for d in DIMENSIONS}
    types = {"sale_date": T.DateType(), "total": T.DoubleType()}
    return T.StructType([
        T.StructField(c, T.LongType() if c in keys else types.get(c, receipts[c].dataType if c in receipts.names
                                                                   else T.StringType()))
        for c in FACT_COLUMNS
    ])


def run_star(spark: SparkSession, raw: DataFrame, root: str, checkpoint: str) -> IncrementalStar:
    star = IncrementalStar(spark, root, raw.schema)
    writer = first_lines_stream(raw).writeStream.outputMode("update").foreachBatch(star.apply)
    run_available(writer, checkpoint)
    return star


def receipts_stream_star_query(spark: SparkSession, folder: str) -> DataFrame:
    work = new_output_dir(spark, "receipts_star_stream")
    star = run_star(spark, read_table_stream(spark, folder, STORE_RECEIPTS), f"{work}/star", f"{work}/checkpoint")
    return star.read("sales_fact")


# ---------------------------------------------------------------------------------------------
# Latest line per sale_id
# ---------------------------------------------------------------------------------------------

RANGES = "latest_line_ranges"
APPLIED = "applied_batches"


class LatestLines:
    """The latest line of every ``sale_id``, stored under ``root`` in ranges of neighbouring ids.

    Lines whose ids have the same first ``prefix`` characters share a range, so a batch of recent
    sales touches few of them. A merge reads and rewrites those only; files of other ranges stay as
    they are. Each range's folder is listed in a table that is published with the ids of the
    applied batches, so readers see a whole batch or nothing of it. Choose ``prefix`` so that a
    range fills a file or a few: the list has one row for each.
    """

    def __init__(self, spark: SparkSession, root: str, lines: T.StructType, prefix: int = 8):
        self.spark, self.root, self.prefix = spark, root.rstrip("/"), prefix
        self.columns = ["sale_id", *[c for c in CLEAN_COLUMNS if c != "sale_id"]]
        self.schema = T.StructType([lines[c] for c in self.columns])
        self.store = TableStore(spark, f"{self.root}/index")

    def _ranges(self) -> dict[str | None, str]:
        """Folder of each stored range."""
        return {r["first"]: r["folder"] for r in self.store.read(RANGES).collect()} if self.store.current_run() else {}

    def _read(self, folders: Iterable[str]) -> DataFrame:
        folders = sorted(folders)
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """All stored lines, as of the last applied batch."""
        return self._read(self._ranges().values())

    def merge(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge cleaned lines; False when ``batch_id`` was applied before."""
        known = self._ranges()
        applied = self.store.read(APPLIED) if self.store.current_run() else self.spark.createDataFrame([], "batch_id long")
        if not applied.where(F.col("batch_id") == batch_id).isEmpty():
            return False
        first = F.substring("sale_id", 1, self.prefix)
        batch = materialize(batch.select(*self.columns))
        touched = [r[0] for r in batch.select(first).distinct().collect()]
        stored = self._read([known[t] for t in touched if t in known])
        latest = stored.unionByName(batch).groupBy("sale_id").agg(F.max_by(F.struct(*self.columns), F.col("line_no")).alias("_row"))
        run = f"{self.root}/ranges/{uuid.uuid4().hex}"
        # folders are numbered, since a prefix may hold any character; there are as many as the batch touches
        numbers = F.broadcast(self.spark.createDataFrame([(t, i) for i, t in enumerate(touched)], "_first string, range int"))
        latest = latest.select("_row.*").join(numbers, first.eqNullSafe(F.col("_first"))).drop("_first")
        latest.repartition("range").write.partitionBy("range").parquet(run)
        ranges = known | {t: f"{run}/range={i}" for i, t in enumerate(touched)}
        self.store.publish({
            RANGES: self.spark.createDataFrame(list(ranges.items()), "first string, folder string").coalesce(1),
            APPLIED: applied.unionByName(self.spark.createDataFrame([(batch_id,)], "batch_id long")).coalesce(1),
        }, [RANGES, APPLIED])
        return True


def line_batches(clean: DataFrame, batches: int) -> DataFrame:
    """Tag each line with one of ``batches`` consecutive ``line_no`` ranges of equal width."""
    lo, hi = clean.agg(F.min("line_no"), F.max("line_no")).first()
    width = max(1, -(-((hi or 0) - (lo or 0) + 1) // batches))
    return clean.withColumn("_batch", F.floor((F.col("line_no") - F.lit(lo or 0)) / F.lit(width)).cast("long"))


def apply_in_batches(spark: SparkSession, clean: DataFrame, root: str, batches: int = 4) -> DataFrame:
    """Merge ``clean`` into the table at ``root`` as consecutive line_no batches; returns the stored table."""
    tagged = line_batches(materialize(clean), batches)
    latest = LatestLines(spark, root, clean.schema)
    for batch_id in range(batches):
        latest.merge(tagged.where(F.col("_batch") == F.lit(batch_id)).drop("_batch"), batch_id)
    return latest.read()


def receipts_latest_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    from tablewright.plans.sales import read_clean

    return apply_in_batches(spark, read_clean(spark, folder), new_output_dir(spark, "receipts_latest"))
