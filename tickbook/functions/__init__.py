"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay inside codegen."""

from tickbook.functions.text import (
    UNICODE_SPACE_CLASS,
    money_units,
    normalize_symbol,
    parse_share_count,
    percent_text,
    signed_percent_text,
    usd_text,
)

__all__ = [
    "UNICODE_SPACE_CLASS", "money_units", "normalize_symbol", "parse_share_count", "percent_text",
    "signed_percent_text", "usd_text",
]
