"""Data-contract rules for a model of related tables, evaluated as Spark queries.

A contract lists, per table, its columns, primary key, unique name, optional columns, foreign
keys and row-level rules (a predicate that is true for a violating row; null passes). All
row-level rules of a table, its not-null rule and its foreign keys are counted in one pass:
parent keys are joined on (broadcast when small) and one aggregate counts every rule. Key and
name uniqueness each take one grouped count. ``enforce`` raises before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.lookup import broadcast_if_small

VIOLATIONS_SCHEMA = "table_name string, rule string, violations bigint"


class ContractViolation(ValueError):
    """Raised when a model breaks its contract; ``failed`` lists (table, rule, violations)."""

    def __init__(self, failed: Sequence[tuple[str, str, int]]):
        self.failed = list(failed)
        names = ", ".join(f"{t}.{r} ({n})" for t, r, n in self.failed)
        super().__init__(f"data contract violated: {names}")


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str


@dataclass
class TableContract:
    name: str
    columns: Sequence[str]
    key: str | None = None
    unique_name: str | None = None
    optional: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()
    row_rules: Mapping[str, Sequence[Column]] = field(default_factory=dict)


def too_long(col: str, limit: int) -> Column:
    """Text longer than ``limit`` characters."""
    return F.length(F.col(col)) > F.lit(limit)


def beyond_digits(col: str, integer_digits: int, scale: int) -> Column:
    """A number that, rounded to ``scale`` decimals, needs more than ``integer_digits`` integer digits."""
    return F.abs(F.round(F.col(col), scale)) >= F.lit(float(10**integer_digits))


def outside_int32(col: str) -> Column:
    return (F.col(col) < F.lit(-(2**31))) | (F.col(col) > F.lit(2**31 - 1))


def any_of(preds: Sequence[Column]) -> Column:
    """Whether any of the predicates is true."""
    return reduce(lambda a, b: a | b, preds) if preds else F.lit(False)


def _count_true(pred: Column) -> Column:
    return F.count_if(F.coalesce(pred, F.lit(False)))


def table_violations(
    contract: TableContract, df: DataFrame, tables: Mapping[str, DataFrame], rules: Sequence[str]
) -> DataFrame:
    """One row per rule in ``rules`` for one table; rules that do not apply count 0."""
    spark = df.sparkSession
    present = set(df.columns)
    expected = list(contract.columns)
    column_errors = len(set(expected) - present) + len(present - set(expected))

    checks = df
    fk_flags = []
    for i, fk in enumerate(contract.foreign_keys):
        if fk.column not in present:
            continue
        parent = tables[fk.parent]
        keys = parent.where(F.col(fk.parent_key).isNotNull()).select(F.col(fk.parent_key).alias(f"_pk{i}")).distinct()
        keys = broadcast_if_small(keys.withColumn(f"_found{i}", F.lit(True)))
        checks = checks.join(keys, F.col(fk.column) == F.col(f"_pk{i}"), "left")
        fk_flags.append(F.col(f"_found{i}").isNull())

    required = [c for c in expected if c in present and c not in set(contract.optional)]
    counted = {
        "not_null": _count_true(any_of([F.col(c).isNull() for c in required])),
        "foreign_key": _count_true(any_of(fk_flags)) if fk_flags else F.lit(0),
    }
    for rule, preds in contract.row_rules.items():
        counted[rule] = _count_true(any_of(list(preds)))
    row_counts = checks.agg(*[v.cast("long").alias(k) for k, v in counted.items()])

    parts = []
    if contract.key and contract.key in present:
        per_key = df.groupBy(contract.key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.agg(F.coalesce(F.sum(F.when(
            F.col(contract.key).isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0)).cast("long").alias("primary_key")))
    else:
        parts.append(spark.range(1).select(F.lit(0).cast("long").alias("primary_key")))
    if contract.unique_name and contract.unique_name in present:
        per_name = df.where(F.col(contract.unique_name).isNotNull()).groupBy(contract.unique_name).agg(
            F.count(F.lit(1)).alias("_n"))
        parts.append(per_name.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("unique_name")))
    else:
        parts.append(spark.range(1).select(F.lit(0).cast("long").alias("unique_name")))

    # one-row frames side by side: a join on a constant key is a plain equi-join of single rows
    one = row_counts.withColumn("_one", F.lit(1))
    for p in parts:
        one = one.join(p.withColumn("_one", F.lit(1)), "_one")
    available = set(counted) | {"primary_key", "unique_name"}
    cells = []
    for rule in rules:
        if rule == "columns":
            value = F.lit(column_errors).cast("long")
        elif rule in available:
            value = F.col(rule).cast("long")
        else:
            value = F.lit(0).cast("long")
        cells.append(F.struct(F.lit(contract.name).alias("table_name"), F.lit(rule).alias("rule"), value.alias("violations")))
    return one.select(F.explode(F.array(*cells)).alias("_r")).select("_r.*")


def model_violations(
    contracts: Sequence[TableContract], tables: Mapping[str, DataFrame], rules: Sequence[str]
) -> DataFrame:
    """Violations of every rule for every table of a model: one row per (table_name, rule), zeros included."""
    frames = [table_violations(c, tables[c.name], tables, rules) for c in contracts]
    return reduce(lambda a, b: a.unionByName(b), frames)


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Names of the rules that a row breaks, in alphabetical order; ``rules`` are true for a violating row, null passes."""
    names = [F.when(rules[name], F.lit(name)) for name in sorted(rules)]
    return F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")


def enforce(violations: DataFrame) -> None:
    """Raise ``ContractViolation`` naming every rule with a violation; the input is a small table."""
    failed = [(r["table_name"], r["rule"], int(r["violations"])) for r in violations.collect() if r["violations"]]
    if failed:
        raise ContractViolation(failed)
