"""DataFrame-to-DataFrame operators shared by the analyses.

They are compositions of Spark SQL operators (aggregates, windows, joins,
unpivots) chosen for how they partition: every operator keeps a partial
aggregation before its shuffle where one is possible, so a hot key is
collapsed on the map side instead of landing whole in one task.
"""

from scoutbook.operators.correlation import correlation_matrix, correlations_with
from scoutbook.operators.joins import order_by_list
from scoutbook.operators.profiling import (
    approx_quantiles,
    column_info,
    describe,
    exact_quantiles,
    missing_audit,
    to_long,
)
from scoutbook.operators.ranking import global_index, top_k, top_k_distinct, top_k_per_group, with_rank
from scoutbook.operators.splits import hash_split, hash_uniform
from scoutbook.operators.versions import earliest_by, latest_by

__all__ = [
    "approx_quantiles",
    "column_info",
    "correlation_matrix",
    "correlations_with",
    "describe",
    "earliest_by",
    "exact_quantiles",
    "global_index",
    "hash_split",
    "hash_uniform",
    "latest_by",
    "missing_audit",
    "order_by_list",
    "to_long",
    "top_k",
    "top_k_distinct",
    "top_k_per_group",
    "with_rank",
]
