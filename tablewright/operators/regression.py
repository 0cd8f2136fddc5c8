"""Group-median regression: predict a numeric target from categorical attributes, minimizing absolute error.

For absolute error the best constant for a set of rows is their median, so the model predicts,
for each row, the exact median target of the training rows that share its attribute values.
Which attributes to group on is learned: every candidate grouping is fitted on most of the
training rows and scored by mean absolute error on a held-out slice of them (chosen by a hash
of a row identifier, so the split is stable across runs and executors). The winner is then
refitted on all training rows. A row whose group has no training rows falls back to the next
coarser candidate that has one, and finally to the overall median.

Everything runs as Spark jobs: exact per-group medians (see ``exact_quantiles``), one join per
candidate to score it, and one join per fallback level to predict. A candidate grouping with
very many groups makes the median table large; it is joined with a shuffle then, never
broadcast unless it is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.lookup import broadcast_if_small
from tablewright.operators.quantiles import exact_quantiles, quantile_values
from tablewright.session import materialize


@dataclass
class GroupMedianModel:
    """A fitted model: the chosen grouping, its fallbacks, and a median table per level."""

    target: str
    levels: list[list[str]]
    medians: list[DataFrame]
    overall: float | None
    scores: dict[tuple[str, ...], float]

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """``df`` with ``output``: the median of the finest level whose group was seen in training."""
        out = df
        guesses = []
        for i, (cols, table) in enumerate(zip(self.levels, self.medians)):
            name = f"_pred{i}"
            renamed = table.select(*[F.col(c).alias(f"_k{i}_{j}") for j, c in enumerate(cols)],
                                   F.col("_median").alias(name))
            cond = [F.col(c).eqNullSafe(F.col(f"_k{i}_{j}")) for j, c in enumerate(cols)]
            out = out.join(broadcast_if_small(renamed), _all(cond), "left").drop(
                *[f"_k{i}_{j}" for j in range(len(cols))])
            guesses.append(F.col(name))
        fallback = F.lit(self.overall).cast("double")
        out = out.withColumn(output, F.coalesce(*guesses, fallback))
        return out.drop(*[f"_pred{i}" for i in range(len(self.levels))])


def _all(conds: Sequence[Column]) -> Column:
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def _medians(train: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    return exact_quantiles(train, target, [0.5], by=list(cols), names=["_median"]).where(
        F.col("_median").isNotNull()).drop("n")


def holdout_flag(id_col: str, fraction: float, seed: int = 17) -> Column:
    """True for a stable ``fraction`` of rows, chosen by a hash of ``id_col``."""
    bucket = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(10_000))
    return bucket < F.lit(int(round(fraction * 10_000)))


def fit_group_median(
    train: DataFrame,
    target: str,
    candidates: Sequence[Sequence[str]],
    id_col: str,
    holdout_fraction: float = 0.2,
) -> GroupMedianModel:
    """Choose the grouping with the least held-out mean absolute error and refit it on all of ``train``.

    ``candidates`` are lists of attribute columns; the first one should be the coarsest (it is
    the fallback for groups the chosen one has not seen). Rows with a null target are ignored.
    """
    rows = materialize(train.where(F.col(target).isNotNull()).withColumn(
        "_held", holdout_flag(id_col, holdout_fraction)))
    fit_part = rows.where(~F.col("_held"))
    held = rows.where(F.col("_held"))
    scores: dict[tuple[str, ...], float] = {}
    for cols in candidates:
        level_model = GroupMedianModel(target, [list(candidates[0]), list(cols)][::-1] if cols != candidates[0]
                                       else [list(cols)],
                                       [], quantile_values(fit_part, target, [0.5])[0], {})
        level_model.medians = [_medians(fit_part, target, c) for c in level_model.levels]
        scored = level_model.predict(held, "_guess")
        mae = scored.agg(F.avg(F.abs(F.col("_guess") - F.col(target)))).first()[0]
        scores[tuple(cols)] = float("inf") if mae is None else float(mae)
    best = min(candidates, key=lambda c: (scores[tuple(c)], len(c)))
    levels = [list(best)] + ([list(candidates[0])] if list(best) != list(candidates[0]) else [])
    medians = [materialize(_medians(rows, target, c)) for c in levels]
    return GroupMedianModel(target, levels, medians, quantile_values(rows, target, [0.5])[0], scores)
