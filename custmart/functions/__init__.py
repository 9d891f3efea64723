"""Column expressions: dates, text fitting, flags and money."""

from custmart.functions.dates import (
    date_prefix,
    in_month,
    iso_date,
    month_bounds,
    month_key,
    on_or_after_look_back,
    parse_date_lenient,
    parse_date_prefix,
    parse_date_strict,
    parse_timestamp,
    run_date_key,
)

__all__ = [
     "date_prefix",
    "in_month", "iso_date", "month_bounds", "month_key",
    "on_or_after_look_back", "parse_date_lenient", "parse_date_prefix", "parse_date_strict",
    "parse_timestamp",
    "run_date_key",
]
