"""Relational building blocks: keep-first dedup and versioned history."""

from orderlake.operators.dedup import duplicate_key_values, keep_first
from orderlake.operators.history import location_versions

__all__ = ["duplicate_key_values", "keep_first", "location_versions"]
