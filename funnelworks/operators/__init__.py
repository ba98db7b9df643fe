"""Table-level operators: keyed stores and merges, latest-version picks, top-k."""

from funnelworks.operators.latest import current_pages, latest_per_key
from funnelworks.operators.store import TableSpec, TableStore, conform, key_violations, store_for
from funnelworks.operators.topk import top_k_per_group

__all__ = [
    "TableSpec",
    "TableStore",
    "conform",
    "current_pages",
    "key_violations",
    "latest_per_key",
    "store_for",
    "top_k_per_group",
]
