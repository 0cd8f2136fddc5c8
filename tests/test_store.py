"""The versioned store: reconciliation by rows and values, earlier versions, removal of old ones."""

import os

import pytest
from pyspark.sql import functions as F

from tablewright.sources.store import ReconciliationError, TableStore


def numbers(spark, *values):
    return spark.createDataFrame([(v, f"n{v}") for v in values], "n bigint, name string")


@pytest.mark.parametrize("damage", [
    lambda df: df.withColumn("name", F.when(F.col("n") == 2, "other").otherwise(F.col("name"))),
    lambda df: df.where("n <> 2"),
    lambda df: df.where("n <> 2").union(df.where("n = 3")),
    lambda df: df.withColumn("name", F.when(F.col("n") != 2, F.col("name"))),
], ids=["changed value", "lost row", "one row for another", "value became null"])
def test_stored_rows_that_differ_stop_a_load(spark, scratch, damage):
    store = TableStore(spark, scratch)
    store.publish({"t": numbers(spark, 1)}, ["t"])
    built = numbers(spark, 1, 2, 3)

    def spoil(name):
        # the newest run is the one being written
        run = max((f"{scratch}/runs/{r}/t" for r in os.listdir(f"{scratch}/runs")), key=os.path.getmtime)
        damage(built).write.mode("overwrite").parquet(run)

    with pytest.raises(ReconciliationError, match="'t'"):
        store.publish({"t": built}, ["t"], after_table=spoil)
    assert [r["n"] for r in store.read("t").collect()] == [1] and store.versions() == {1: True}


def test_expected_rows_that_differ_stop_a_load(spark, scratch):
    with pytest.raises(ReconciliationError):
        TableStore(spark, scratch).publish({"t": numbers(spark, 1, 2)}, ["t"], {"t": 3})
    assert TableStore(spark, scratch).versions() == {}


def test_versions_can_be_made_current_and_given_up(spark, scratch):
    store = TableStore(spark, scratch)
    for v in range(1, 5):
        assert store.publish({"t": numbers(spark, *range(v))}, ["t"])["t"] == (v, v)
    first = f"{scratch}/runs/{store._version(1)['run']}"
    assert store.keep_newest(3) == [] and not os.path.exists(first)
    assert store.versions() == {2: False, 3: False, 4: True}
    store.make_current(3)
    with pytest.raises(FileNotFoundError):
        store.make_current(1)
    again = TableStore(spark, scratch)
    assert again.read("t").count() == 3 and again.read("t", 4).count() == 4
    again.publish({"t": numbers(spark, 9).limit(0)}, ["t"])
    assert again.versions() == {2: False, 3: False, 4: False, 5: True} and again.read("t").count() == 0
    again.make_current(2)
    again.keep_newest(1)
    assert again.versions() == {2: True, 5: False}


def test_runs_of_other_processes_stay_on_disk(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    store.publish({"t": numbers(spark, 1)}, ["t"])
    store.publish({"t": numbers(spark, 2)}, ["t"])
    run = f"{scratch}/runs/{store._version(1)['run']}"
    monkeypatch.setattr(TableStore, "_written", set())
    assert store.keep_newest(1) == [run] and os.path.exists(run) and store.versions() == {2: True}


def test_a_commit_made_meanwhile_is_not_overwritten(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish({"t": numbers(spark, 1)}, ["t"])
    number, state = store._state()
    store.publish({"t": numbers(spark, 2)}, ["t"])
    with pytest.raises(RuntimeError, match="another job"):
        store._commit(number, state)
    assert store.versions() == {1: False, 2: True}
