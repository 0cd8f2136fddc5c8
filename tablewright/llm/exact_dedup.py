"""Exact de-duplication by a stream whose state remembers every text ever seen.

Each row's digest arrives on a stream. State keyed by digest, kept on disk by RocksDB and never
expired, retains the row that stays (its id and the file that holds its text) and the number of
copies, so later files can be streamed against it. A digest that is hit twice is not trusted:
the full bytes of all its texts are compared, and should two texts ever share a digest, they
are grouped by the bytes themselves.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.frames import documents, keep_rows, store
from tablewright.operators.lookup import broadcast_if_small
from tablewright.session import new_output_dir
from tablewright.streaming.runner import run_available

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each partition takes megabytes while empty
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",  # later jobs need the memory
}
ROW = "doc_id long, row long, file string, digest binary"


def normal_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty.

    The pattern leaves single spaces alone, which need no replacement.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings that hold while a stream starts; it keeps a copy of them."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def stream_groups(spark: SparkSession, arrivals: str, state: str, updates: str, files_a_batch: int = 10_000) -> DataFrame:
    """Groups of two and more equal digests: ``digest, keep (unnamed, doc_id, row, file), group_size``.

    Streams the rows in folder ``arrivals`` through the state in ``state``. Calling it again
    after more files arrived goes on from there and reads only the new files.
    """
    rows = spark.readStream.schema(ROW).option("maxFilesPerTrigger", files_a_batch).parquet(arrivals)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "file"))
    groups = rows.groupBy("digest").agg(first.alias("keep"), F.count("*").alias("group_size"))

    def save(batch: DataFrame, number: int) -> None:
        batch.where("group_size > 1").withColumn("batch", F.lit(number).cast("long")).write.mode("overwrite").parquet(f"{updates}/{number}")

    with _settings(spark, STATE_SETTINGS):
        run_available(groups.writeStream.outputMode("update").foreachBatch(save), state)
    schema = "digest binary, keep struct<unnamed:boolean,doc_id:bigint,row:bigint,file:string>, group_size long, batch long"
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{updates}/none")
    saved = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(updates)
    last = F.max_by(F.struct("keep", "group_size"), "batch")
    return saved.groupBy("digest").agg(last.alias("last")).select("digest", "last.*")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256, files_a_batch: int = 10_000
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256, keep_file`` for every row.

    Texts are equal if they are so after replacing each run of white space by a space; a null
    text is an empty one. Of equal texts the row with the smallest id stays, one row only if
    that id is repeated; a null id stays only if all ids are null.
    """
    spark = docs.sparkSession
    work = new_output_dir(spark, "exact-dedup")
    text = normal_text(F.col(text_col))
    docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
        F.input_file_name().alias("file"), digest(text).alias("digest"), sha256(text).alias("sha")).write.parquet(f"{work}/arrivals")
    arrivals = spark.read.schema(f"{ROW}, sha binary").parquet(f"{work}/arrivals")
    groups = store(stream_groups(spark, f"{work}/arrivals", f"{work}/state", f"{work}/updates", files_a_batch), "exact-groups")

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.input_file_name().alias("file"), text.alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    hits = store(rows.join(broadcast_if_small(groups.select("digest")), "digest", "left_semi"), "exact-hits")
    differ = hits.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a <> b").select("digest")
    joined = arrivals.join(groups, "digest", "left").select(
        "doc_id", F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"), F.coalesce("keep.file", "file").alias("keep_file"), "digest")
    if not differ.isEmpty():
        joined = joined.join(differ, "digest", "left_anti").unionByName(_by_bytes(hits.join(differ, "digest", "left_semi")))
    return joined.drop("digest")


def _by_bytes(rows: DataFrame) -> DataFrame:
    """The result for texts that share their digest with another text, grouped by the texts themselves."""
    same = Window.partitionBy("text")
    first = same.orderBy(F.col("doc_id").asc_nulls_last())
    return rows.select(
        "doc_id", F.first("doc_id").over(first).alias("keep_id"), F.count("*").over(same).alias("group_size"),
        (F.row_number().over(first) == 1).alias("kept"), F.sha2("text", 256).alias("text_sha256"),
        F.first("file").over(first).alias("keep_file"), "digest")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Of equal texts the document with the smallest id stays, with all its columns.

    One row stays for each text, also if an id is repeated, has several texts or is null.
    """
    stays = F.col("keep_id").eqNullSafe(F.col("doc_id"))
    fates = exact_duplicates(docs).select("doc_id", F.unhex("text_sha256").alias("mark"), stays.alias("stays"))
    return keep_rows(docs, fates, lambda text: sha256(normal_text(text)))


def exactly_duplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group, size and fate of every document, dropped ones too."""
    return exact_duplicates(documents(spark, folder))
