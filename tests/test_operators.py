"""Generic operators checked against brute force on small made-up tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators import duplicate_totals, exact_quantiles
from tablewright.operators import quantiles as quantiles_module
from tablewright.operators.lookup import fits_broadcast
from tablewright.operators.profile import profile_report

ROWS = [("a", v) for v in [1.0, 2.0, 4.0, 9.0, 9.0, None]] + [("b", 5.0)] + [(None, v) for v in [3.0, 1.0, 2.0]] \
    + [("c", None)] + [("d", float(v % 17)) for v in range(200)]


def _expected(group, probs):
    vals = [v for g, v in ROWS if g == group and v is not None]
    return (len(vals), [float(np.quantile(vals, p)) if vals else None for p in probs])


@pytest.mark.parametrize("rows_per_partition", [1_000_000, 10])
def test_grouped_quantiles_match_numpy(spark, monkeypatch, rows_per_partition):
    monkeypatch.setattr(quantiles_module, "ROWS_PER_PARTITION", rows_per_partition)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    df = spark.createDataFrame(ROWS, "g string, v double").repartition(3)
    got = {r["g"]: (r["n"], [r[f"q{i}"] for i in range(len(probs))])
           for r in exact_quantiles(df, "v", probs, by=["g"], names=[f"q{i}" for i in range(len(probs))]).collect()}
    for group in ["a", "b", None, "d"]:
        n, values = got[group]
        exp_n, exp_values = _expected(group, probs)
        assert n == exp_n
        assert values == pytest.approx(exp_values, rel=1e-12)
    assert "c" not in got or got["c"][0] == 0


def test_rows_are_numbered_within_groups(spark):
    from tablewright.operators.ordering import number_within

    df = spark.createDataFrame([(g, i * 7 % 31) for i, g in enumerate(["a"] * 20 + [None] * 8 + ["b"])], "g string, v bigint").repartition(5)
    got = {(r["g"], r["v"]): r["position"] for r in number_within(df, ["g"], [F.desc("v")]).collect()}
    rows = list(got)
    assert got == {(g, v): 1 + sum(h == g and w > v for h, w in rows) for g, v in rows} and len(got) == 29


def test_row_differences_count_every_copy(spark):
    from tablewright.operators.compare import row_differences

    source = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k bigint, v string")
    stored = spark.createDataFrame([("a", 1), (None, 2), (None, 2), ("C", 3)], "v string, k bigint")
    assert tuple(row_differences(source, stored).first()) == (4, 4, 2, 2)
    assert tuple(row_differences(source.limit(0), source.limit(0)).first()) == (0, 0, 0, 0)


def test_overall_quantile_of_empty_input_is_one_null_row(spark):
    df = spark.createDataFrame(ROWS, "g string, v double").where(F.col("g") == "zzz")
    rows = exact_quantiles(df, "v", [0.5], names=["m"]).collect()
    assert [(r["n"], r["m"]) for r in rows] == [(0, None)]


def test_column_date_format_picks_the_first_pattern_that_fits_every_value(spark):
    from tablewright.functions import column_date_format

    # made-up dates in two writing styles
    df = spark.createDataFrame([("2023-01-05",), ("2023-12-31",), (None,)], "d string")
    assert column_date_format(df, "d", ["dd/MM/yyyy", "yyyy-MM-dd"]) == "yyyy-MM-dd"
    mixed = spark.createDataFrame([("2023-01-05",), ("05/01/2023",)], "d string")
    with pytest.raises(ValueError):
        column_date_format(mixed, "d", ["dd/MM/yyyy", "yyyy-MM-dd"])


def test_broadcast_only_below_measured_rows_and_bytes(spark, capsys):
    from tablewright.operators.lookup import broadcast_if_small

    # made-up dimension rows with one long name
    dim = spark.createDataFrame([(1, "a"), (2, "b" * 1000)], "k long, name string")
    fact = spark.createDataFrame([(1,), (2,), (3,)], "k long")

    def plan(d):
        capsys.readouterr()
        fact.join(d, "k", "left").explain(extended=True)
        return capsys.readouterr().out.split("== Physical Plan ==")[0]

    assert "broadcast" in plan(broadcast_if_small(dim)).lower()
    assert "broadcast" not in plan(broadcast_if_small(dim, max_bytes=500)).lower()
    assert "broadcast" not in plan(broadcast_if_small(dim, max_rows=1)).lower()


def test_duplicates_are_counted_without_moving_texts(spark):
    """Made-up rows: nulls in different places, both zeros and joined texts, with a nested column."""
    rows = [(None, "a", 0.0, [1]), ("a", None, 0.0, [1]), ("a", None, -0.0, [1]), ("a", None, 0.0, [2]), ("ab", "c", None, None), ("a", "bc", None, None), ("a", "bc", None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z double, parts array<int>")
    assert tuple(duplicate_totals(df).first()) == (7, 5, 2)
    assert tuple(duplicate_totals(df, ["parts"]).first()) == (7, 4, 3)
    assert tuple(duplicate_totals(df.limit(0)).first()) == (0, 0, 0)
    for counted in (duplicate_totals(df), profile_report(df.drop("parts"), ["y"])):
        moved = [line for line in counted._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning(" in line]
        assert moved and not any("hashpartitioning(x#" in line for line in moved)


def test_tables_over_64_mb_are_not_sent_through_the_driver(spark):
    long = spark.range(1000).select(F.repeat(F.lit("x"), 70_000).alias("text"))
    assert not fits_broadcast(long) and fits_broadcast(long.limit(900))
