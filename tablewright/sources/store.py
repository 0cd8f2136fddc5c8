"""A versioned store of related tables with all-or-nothing publication.

Each publication writes every table into a fresh run folder and checks what it reads back against
what was written: the number of rows, and a checksum of their values that ignores their order.
Only then does a small commit file make the run the current version. Readers resolve the latest
commit, so they see either the previous complete set of tables or the new one, never a mix; a run
that fails or is stopped midway leaves a folder nobody reads, and a rerun publishes a new one.

A commit file names all versions that are kept and the current one, so the newest file tells
everything. Going back to an earlier version or giving up old ones is a commit like any other:
data is only ever added before it and removed after it.

Layout::

    root/runs/<run_id>/<table>/      Parquet files of one table
    root/commits/<number>.json       versions kept, the current one, and the last number given
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewright.session import in_parallel


class ReconciliationError(RuntimeError):
    """Stored rows differ from the rows that were built."""


class RowCounts(NamedTuple):
    source: int
    stored: int


def content_columns(df: DataFrame) -> list[Column]:
    """Number of rows and a checksum of their values: equal tables agree in any row order, and hardly any others do."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    row = F.xxhash64(*columns, *[c.isNull() for c in columns])
    return [F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(20,0)")).alias("checksum")]


class TableStore:
    """Tables under ``root``. Old versions are removed only by the process that wrote them."""

    _written: set[str] = set()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _run_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    def _state(self) -> tuple[int, dict]:
        """Number and content of the latest commit; 0 and an empty state before the first one."""
        folder = self._path(f"{self.root}/commits")
        names = [s.getPath().getName() for s in self._files.listStatus(folder)] if self._files.exists(folder) else []
        number = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)
        if not number:
            return 0, {"current": None, "last": 0, "versions": {}}
        stream = self._files.open(self._path(folder, f"{number:012d}.json"))
        try:
            return number, json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, number: int, state: dict) -> None:
        """Make ``state`` the latest; fails if another job has committed since ``number`` was read."""
        final = self._path(f"{self.root}/commits/{number + 1:012d}.json")
        draft = self._path(f"{self.root}/commits/{uuid.uuid4().hex}.draft")
        out = self._files.create(draft, False)
        out.write(bytearray(json.dumps(state), "utf-8"))
        out.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"another job has changed {self.root} at the same time; run this one again")

    def current_run(self) -> str | None:
        """Id of the current run, or None when nothing was ever committed."""
        _, state = self._state()
        return state["versions"][str(state["current"])]["run"] if state["current"] else None

    def versions(self) -> dict[int, bool]:
        """The versions that are kept, oldest first, and whether each is the current one."""
        _, state = self._state()
        return {v: v == state["current"] for v in sorted(map(int, state["versions"]))}

    def tables(self, version: int | None = None) -> list[str]:
        return self._version(version)["tables"] if version or self.current_run() else []

    def _version(self, version: int | None) -> dict:
        _, state = self._state()
        found = state["versions"].get(str(version or state["current"]))
        if found is None:
            raise FileNotFoundError(f"version {version} is not stored under {self.root}" if version else f"nothing committed under {self.root}")
        return found

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """The table as of a version, the current one by default."""
        return self.spark.read.parquet(self._run_path(self._version(version)["run"], table))

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        order: Sequence[str],
        source_rows: Mapping[str, int] | None = None,
        after_table: Callable[[str], DataFrame | None] | None = None,
    ) -> dict[str, RowCounts]:
        """Write ``tables`` in ``order``, reconcile, then commit them as the next version, which becomes current.

        Rows are counted and summed up while they are written; if what is read back has other
        rows or values, or other counts than ``source_rows`` expects, ``ReconciliationError`` is
        raised and nothing is committed. ``after_table`` is called with each table name once it is
        written (progress reporting); a table that it returns is stored in place of the written one.
        """
        run_id = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:10]}"
        self._written.add(f"{self.root}/runs/{run_id}")

        def write(name: str, table: DataFrame, mode: str) -> dict:
            seen = Observation()
            table.observe(seen, *content_columns(table)).write.mode(mode).parquet(self._run_path(run_id, name))
            return seen.get

        built = {}
        for name in order:
            built[name] = write(name, tables[name], "errorifexists")
            instead = after_table(name) if after_table is not None else None
            if instead is not None:
                built[name] = write(name, instead, "overwrite")

        def read_back(name: str) -> dict:
            stored = self.spark.read.parquet(self._run_path(run_id, name))
            return stored.agg(*content_columns(stored)).first().asDict()

        stored = dict(zip(order, in_parallel(read_back, order)))
        expected = source_rows or {}
        differ = [n for n in order if built[n] != stored[n] or expected.get(n, stored[n]["rows"]) != stored[n]["rows"]]
        if differ:
            found = {n: (expected.get(n, built[n]["rows"]), stored[n]["rows"]) for n in differ}
            raise ReconciliationError(f"stored rows differ from built ones in number or value (built, stored): {found}")
        number, state = self._state()
        version = state["last"] + 1
        versions = state["versions"] | {str(version): {"run": run_id, "tables": list(order)}}
        self._commit(number, {"current": version, "last": version, "versions": versions})
        return {n: RowCounts(expected.get(n, built[n]["rows"]), stored[n]["rows"]) for n in order}

    def contents(self) -> DataFrame:
        """Rows read back from every table of every version that is kept: ``version, table_name, stored_rows, is_current``."""
        versions = self.versions()
        stored = [(v, t) for v in versions for t in self.tables(v)]
        rows = in_parallel(lambda at: self.read(at[1], at[0]).count(), stored)
        return self.spark.createDataFrame([(v, t, n, versions[v]) for (v, t), n in zip(stored, rows)],
                                          "version bigint, table_name string, stored_rows bigint, is_current boolean")

    def make_current(self, version: int) -> None:
        """Go back (or forward) to a stored version; one that is not stored fails and changes nothing."""
        self._version(version)
        number, state = self._state()
        self._commit(number, state | {"current": version})

    def keep_newest(self, count: int) -> list[str]:
        """Give up all but the newest ``count`` versions and the current one.

        They disappear from the commit first, so nobody starts reading them, then their files are
        removed. Returns the run folders of versions that another process wrote: they are left for
        whoever runs the store to remove.
        """
        number, state = self._state()
        newest = sorted(map(int, state["versions"]))[-count:] if count else []
        kept = {str(v) for v in [*newest, state["current"]]}
        given_up = [f"{self.root}/runs/{v['run']}" for n, v in state["versions"].items() if n not in kept]
        if given_up:
            self._commit(number, state | {"versions": {n: v for n, v in state["versions"].items() if n in kept}})
        for folder in self._written.intersection(given_up):
            self._files.delete(self._path(folder), True)
        return [folder for folder in given_up if folder not in self._written]
