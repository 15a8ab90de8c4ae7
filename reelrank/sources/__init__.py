"""Table schemas and readers."""

from reelrank.sources.tables import (
    SCHEMAS,
    ServiceTables,
    read_interactions,
    read_items,
    read_table,
    read_users,
    read_vocab,
)

__all__ = [
    "SCHEMAS",
    "ServiceTables",
    "read_interactions",
    "read_items",
    "read_table",
    "read_users",
    "read_vocab",
]
