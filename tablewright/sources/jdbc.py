"""Relational databases over Spark's JDBC source: query scans, batched appends, typed full refreshes.

Connection details (``url``, ``user``, ``password``, ``driver`` and any driver option) are
plain JDBC options supplied by the caller. These helpers only choose the Spark options that
give the intended behavior:

* ``read_query`` runs a SQL query on the database and returns its result as a table;
* ``append_batched`` inserts rows in batches of at most ``batch_rows`` per round trip, from at
  most ``connections`` tasks at once (each task commits its own partition);
* ``refresh_tables`` replaces each table, parents before children, creating it with declared
  column types.

Spark's JDBC writer commits per partition, so a database-side all-or-nothing load needs
staging tables promoted inside one database transaction; within Spark the equivalent
guarantee for files is ``tablewright.sources.store.TableStore``. These helpers were not run
against a database in this repository's tests.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, options: Mapping[str, str], sql: str) -> DataFrame:
    """The result of ``sql`` run by the database, as a DataFrame with the database's column types."""
    return spark.read.format("jdbc").options(**options).option("query", sql).load()


def read_table(spark: SparkSession, options: Mapping[str, str], table: str) -> DataFrame:
    return spark.read.format("jdbc").options(**options).option("dbtable", table).load()


def append_batched(
    df: DataFrame, options: Mapping[str, str], table: str, batch_rows: int = 5_000, connections: int = 8
) -> None:
    """Append ``df`` to ``table`` with inserts of at most ``batch_rows`` rows, over at most ``connections``."""
    (df.write.format("jdbc").options(**options)
     .option("dbtable", table)
     .option("batchsize", str(batch_rows))
     .option("numPartitions", str(connections))
     .mode("append").save())


def column_types(types: Mapping[str, str]) -> str:
    """The ``createTableColumnTypes`` text for ``{column: database type}``."""
    return ", ".join(f"{c} {t}" for c, t in types.items())


def refresh_tables(
    tables: Mapping[str, DataFrame],
    order: Sequence[str],
    options: Mapping[str, str],
    types: Mapping[str, Mapping[str, str]] | None = None,
    batch_rows: int = 5_000,
) -> dict[str, int]:
    """Replace every table (``order`` lists parents first) and return the row count read back from each."""
    stored = {}
    for name in order:
        writer = tables[name].write.format("jdbc").options(**options).option("dbtable", name)
        if types and types.get(name):
            writer = writer.option("createTableColumnTypes", column_types(types[name]))
        writer.option("batchsize", str(batch_rows)).mode("overwrite").save()
    spark = next(iter(tables.values())).sparkSession
    for name in order:
        stored[name] = read_query(spark, options, f"SELECT COUNT(*) AS n FROM {name}").first()[0]
    return stored
