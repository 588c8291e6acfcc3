"""Column expressions shared by operators and reports."""

from mixcast.functions.columns import (
    category_label,
    category_suffix,
    display_name,
    format_stat,
    is_mapped,
    percent_label,
    prior_period,
    report_title,
    safe_ratio,
    scale_to_domain,
)

__all__ = [
    "category_label",
    "category_suffix",
    "display_name",
    "format_stat",
    "is_mapped",
    "percent_label",
    "prior_period",
    "report_title",
    "safe_ratio",
    "scale_to_domain",
]
