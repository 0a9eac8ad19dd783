"""DataFrame operators: projections, joins, groupings, windows and checks.

Operators are pure functions of DataFrames and Columns; they know no table
names and write nothing.
"""

from starforge.operators.relational import (project_rename, drop_null_keys, current_rows,
                                            enrich, lookup_keys, missing_keys,
                                            fold_group_agg, spread)
from starforge.operators.windows import latest_per_key, derive_end_date, surrogate_key

__all__ = [
    "project_rename", "drop_null_keys", "current_rows", "enrich", "lookup_keys",
    "missing_keys", "fold_group_agg", "spread",
    "latest_per_key", "derive_end_date", "surrogate_key",
]
