"""Schemas, readers and writers of the tables, and the model registry."""

from tickbook.sources.schemas import SCHEMAS
from tickbook.sources.tables import (
    append_trades,
    read_accounts,
    read_bars,
    read_closures,
    read_order_requests,
    read_quote_payloads,
    read_quotes,
    read_signups,
    read_table,
    read_trades,
    write_snapshot,
)

__all__ = [
    "SCHEMAS", "append_trades", "read_accounts", "read_bars", "read_closures", "read_order_requests",
    "read_quote_payloads", "read_quotes", "read_signups", "read_table", "read_trades", "write_snapshot",
]
