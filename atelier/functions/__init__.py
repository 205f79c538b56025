"""Column expressions shared by every job: dates, money, statuses, text, ordering."""

from atelier.functions.columns import (
    age_days,
    age_years,
    case_when_status,
    days_between,
    empty_to_null,
    format_period,
    month_bucket,
    next_load_id,
    normalize_name,
    nulls_last_key,
    report_period,
    scale_amount,
    timestamp_literal,
)

__all__ = [
    "age_days",
    "age_years",
    "case_when_status",
    "days_between",
    "empty_to_null",
    "format_period",
    "month_bucket",
    "next_load_id",
    "normalize_name",
    "nulls_last_key",
    "report_period",
    "scale_amount",
    "timestamp_literal",
]
