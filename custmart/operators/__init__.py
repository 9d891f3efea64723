"""DataFrame operators: columns, filters, joins, aggregates and ordering."""

from custmart.operators.aggregates import (
    agg_first_last,
    distinct_rows,
    invoice_payment_totals,
    window_group_max,
    window_group_sum,
    with_group_values,
)
from custmart.operators.columns import (
    MissingColumnError,
    apply_header,
    constant_columns,
    drop_columns,
    rename_columns,
    require_columns,
    select_columns,
)
from custmart.operators.filters import (
    filter_current_month,
    filter_equals,
    filter_in,
    filter_not_null,
    filter_recent_days,
)
from custmart.operators.grouping import linked_groups
from custmart.operators.ordering import (
    KeyPoolTooSmall,
    assign_from_pool,
    assign_positions,
    row_number_within,
    rows_before,
    top_n_to_columns,
)

__all__ = [
    "KeyPoolTooSmall", "MissingColumnError", "agg_first_last", "assign_from_pool", "apply_header", "assign_positions",
    "constant_columns", "distinct_rows", "drop_columns", "filter_current_month", "filter_equals", "filter_in", "filter_not_null",
    "filter_recent_days", "invoice_payment_totals",
    "linked_groups", "rename_columns", "require_columns",
    "row_number_within", "rows_before", "select_columns", "top_n_to_columns", "window_group_max",
    "window_group_sum", "with_group_values",
]
