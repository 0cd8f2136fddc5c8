"""Session-level helpers: the shared work folder and durable materialization."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder that checkpoints and job outputs go to.

    The folder is the one the cluster names in ``spark.checkpoint.dir``. When that setting is
    absent on a local master (a notebook or a test), a fresh private folder is created and used;
    on a cluster the setting is required, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tablewright-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work folder, unique to this call."""
    return f"{work_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it back.

    Used where one intermediate feeds several jobs, or where a sampled partitioning (range
    bounds) must stay fixed between two jobs. The checkpoint is reliable: it survives the loss
    of the executors that computed it and cuts the lineage behind it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def in_parallel(fn: Callable, items: Iterable, workers: int = 8) -> list:
    """``[fn(x) for x in items]`` with the calls (each one or more Spark jobs) running concurrently.

    Independent jobs then share the executors instead of waiting for each other, so their fixed
    scheduling costs overlap. Results keep the order of ``items``.
    """
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))
