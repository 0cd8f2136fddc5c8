"""Starting table streams and running them until the available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablewright.sources.tables import table_path

#: State lies on disk, so that a stream may remember more rows than fit an executor's memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each partition takes megabytes while empty
}


def stream_source_path(path: str) -> str:
    """A path pattern the file stream source accepts for a table stored as one file or one folder.

    The stream source needs a pattern rather than a single file; a one-character class on the
    last character matches exactly the given path either way.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` in ``folder`` (and of files added to it later) with its stored schema."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source_path(path))


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, in as many batches as the source limits allow, then stop.

    Progress is kept in ``checkpoint``: starting again with the same folder continues after
    the last committed batch, with the kind of state it began with. A failure inside a batch
    fails the call.
    """
    if name:
        writer = writer.queryName(name)
    conf = SparkSession.active().conf
    before = {k: conf.get(k, None) for k in STATE_SETTINGS}
    try:
        for k, v in STATE_SETTINGS.items():
            conf.set(k, v)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()  # copies the settings
    finally:
        for k, v in before.items():
            conf.unset(k) if v is None else conf.set(k, v)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream stopped with an error: {error}")
