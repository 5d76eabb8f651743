"""Top-k vector search by dot product, shared by every recommender that scores vectors.

`top_matches` deduplicates vectors, `exact` or `approximate` selects the item cells each query must probe, and
`tiles` scores them in bounded-size blocks that emit only their top `k` rows per query. When the items are also
the queries, `mutual_matches` scores each pair once. When a query is the mean of a subset of the items,
`matches_by_example` computes that mean inside the task that scores it.
"""

from broadsheet.operators.search.approximate import search_report
from broadsheet.operators.search.matches import (
    matches_by_example,
    mutual_matches,
    top_matches,
)

__all__ = ["matches_by_example", "mutual_matches", "search_report", "top_matches"]
