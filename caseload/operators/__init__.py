"""DataFrame-to-DataFrame building blocks."""

from caseload.operators.components import connected_components
from caseload.operators.latest import latest_before, next_in_group
from caseload.operators.lookup import (
    DEFAULT_MAX_BROADCAST_ROWS,
    DEFAULT_MAX_INLINE_VALUES,
    bounded_row_count,
    flag_tokens,
    lookup_array,
    semi_join_tokens,
    small_values,
)
from caseload.operators.nearest import nearest_site, site_pairs
from caseload.operators.relational import (
    add_counts,
    flag_totals,
    flatten_lists,
    merge_partials,
    sorted_lists,
    stack,
    top_k,
)
from caseload.operators.site_index import nearest_in_group

__all__ = [
    "DEFAULT_MAX_BROADCAST_ROWS",
    "DEFAULT_MAX_INLINE_VALUES",
    "add_counts",
    "bounded_row_count",
    "connected_components",
    "flag_tokens",
    "flag_totals",
    "flatten_lists",
    "latest_before",
    "lookup_array",
    "merge_partials",
    "nearest_in_group",
    "nearest_site",
    "next_in_group",
    "semi_join_tokens",
    "site_pairs",
    "small_values",
    "sorted_lists",
    "stack",
    "top_k",
]
