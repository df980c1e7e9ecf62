"""Declared schemas and readers for the raw extracts."""

from strata.sources.extracts import (
    bind_by_position,
    conform_to_schema,
    enforce_widths,
    raw_path,
    read_extract,
    read_raw,
)
from strata.sources.schemas import BRONZE, GOLD, LOAD_ORDER, SALES_CHANGES, SILVER

__all__ = [
    "BRONZE", "SILVER", "GOLD", "LOAD_ORDER", "SALES_CHANGES", "bind_by_position",
    "conform_to_schema", "enforce_widths", "raw_path", "read_extract", "read_raw",
]
