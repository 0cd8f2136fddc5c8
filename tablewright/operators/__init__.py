"""Table operators: de-duplication, exact quantiles, dense keys, key lookups, profiling, contracts."""

from tablewright.operators.aggregates import crosstab_counts, sum_or_zero, top_k
from tablewright.operators.contracts import (
    ContractViolation,
    ForeignKey,
    TableContract,
    enforce,
    model_violations,
)
from tablewright.operators.dedup import (
    copy_groups,
    drop_exact_copies,
    duplicate_totals,
    list_copies,
    repeat_rows,
)
from tablewright.operators.lookup import attach_key, broadcast_if_small
from tablewright.operators.ordering import dense_keys, number_bounded
from tablewright.operators.quantiles import exact_quantiles, quantile_label, quantile_values

__all__ = [
    "ContractViolation",
    "ForeignKey",
    "TableContract",
    "attach_key",
    "broadcast_if_small",
    "copy_groups",
    "crosstab_counts",
    "dense_keys",
    "drop_exact_copies",
    "duplicate_totals",
    "enforce",
    "exact_quantiles",
    "list_copies",
    "model_violations",
    "number_bounded",
    "quantile_label",
    "quantile_values",
    "repeat_rows",
    "sum_or_zero",
    "top_k",
]
