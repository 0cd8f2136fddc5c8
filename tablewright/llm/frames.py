"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.lookup import broadcast_if_small
from tablewright.session import materialize, new_output_dir

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def fresh_name(wanted: str, taken: Iterable[str]) -> str:
    """``wanted``, with underscores put before it until no column in ``taken`` has that name in any case."""
    names = {c.lower() for c in taken}
    while wanted.lower() in names:
        wanted = f"_{wanted}"
    return wanted


def word_count(text: Column) -> Column:
    """Words (runs of anything but ASCII white space) in a text; 0 for null."""
    return F.coalesce(F.size(F.filter(F.split(text, f"{WHITE_SPACE}+"), lambda w: w != "")), F.lit(0)).cast("long")


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back.

    Cuts the lineage like a checkpoint but stays columnar and compressed, for wide rows.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in the one-column table ``ids``; a null id never matches.

    All columns of ``docs`` stay as they are, whatever their names. As long as the ids are found
    to be few enough to send to every task, the texts don't move.
    """
    key = fresh_name("dropped_id", docs.columns)
    ids = broadcast_if_small(ids.toDF(key))
    return docs.join(ids, docs[id_col] == ids[key], "left_anti")


def keep_rows(docs: DataFrame, fates: DataFrame, mark: Callable[[Column], Column]) -> DataFrame:
    """The rows of ``docs`` that stay by ``fates(doc_id, mark, stays)``, one of each id and mark.

    ``fates`` has every row of ``docs``, and ``mark`` computes a text's mark. An id alone tells the
    fate of its rows unless some of them stay and it has several, or it is null; only such rows are marked.
    """
    ids = fates.groupBy("doc_id").agg(F.count("*").alias("n"), F.count_if("stays").alias("n_stay"))
    ids = materialize(ids.where("n_stay < n OR n > 1"))
    out = drop_ids(docs, ids.select("doc_id"))
    unclear = ids.where("n_stay > 0 AND n > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("unclear_id"))
    if unclear.isEmpty():
        return out
    if not unclear.where("unclear_id IS NULL").isEmpty():
        out = out.where(docs["doc_id"].isNotNull())
    own, key_id, key_mark = (fresh_name(c, docs.columns) for c in ("own_mark", "kept_id", "kept_mark"))
    staying = fates.where("stays").join(unclear, F.col("doc_id").eqNullSafe(F.col("unclear_id")), "left_semi")
    staying = staying.select(F.col("doc_id").alias(key_id), F.col("mark").alias(key_mark)).distinct()
    unclear = broadcast_if_small(unclear.toDF(key_id))
    again = docs.join(unclear, docs["doc_id"].eqNullSafe(unclear[key_id]), "left_semi").withColumn(own, mark(F.col("text")))
    again = again.join(staying, F.col("doc_id").eqNullSafe(F.col(key_id)) & (F.col(own) == F.col(key_mark)), "left_semi")
    return out.union(again.dropDuplicates(["doc_id", own]).drop(own))


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose ``column`` holds about ``most_bytes``, one row at least.

    Keeps a task's working memory bounded when some texts are very long. What the work on one
    slice leaves free goes back to the system, since Python workers live on between tasks.
    """
    pool = pa.default_memory_pool()
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = total = 0
        for i, n in enumerate(sizes):
            if total and total + n > most_bytes:
                yield batch.slice(start, i - start)
                pool.release_unused()
                start, total = i, 0
            total += n
        if start < len(sizes):
            yield batch.slice(start)
            pool.release_unused()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
