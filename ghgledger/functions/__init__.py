"""Column expressions shared by the jobs; all built-in Spark functions (no UDFs)."""

from ghgledger.functions.columns import (
    blank_to_null,
    normalize_nulls,
    null_token,
    parse_decimal,
    parse_integer,
    parse_whole_number,
    safe_ratio,
    trimmed,
)

__all__ = ["blank_to_null", "null_token", "parse_decimal", "parse_integer",
           "parse_whole_number", "safe_ratio", "trimmed"]
