"""Running totals kept in a small stored table that each micro-batch updates.

A streaming aggregation in update mode hands every micro-batch the groups whose totals changed.
``merge_into_store`` replaces those groups in the stored table and publishes the result as a
new complete version of a ``TableStore`` (readers always see one whole version). Replaying a
batch after a stop writes the same totals again, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tablewright.sources.store import TableStore

TOTALS = "totals"


def merge_into_store(root: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: upsert the batch's groups (matched null-safely on ``keys``) into ``root``."""

    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        store = TableStore(spark, root)
        changed = changed.persist()
        try:
            if store.current_run() is None:
                merged = changed
            else:
                old = store.read(TOTALS)
                cond = reduce(lambda a, b: a & b, [old[k].eqNullSafe(changed[k]) for k in keys])
                merged = old.join(changed, cond, "left_anti").unionByName(changed)
            store.publish({TOTALS: merged}, [TOTALS])
        finally:
            changed.unpersist()

    return write


def read_totals(spark, root: str) -> DataFrame:
    return TableStore(spark, root).read(TOTALS)
