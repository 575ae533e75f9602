"""Column expressions: missing-value tokens and strict text-to-number parsing.

Spark runs in ANSI mode, where a failed cast raises; every conversion here is a
``try_cast`` guarded by a pattern, so bad text becomes NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghgledger.schemas import NULL_TOKENS

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# An integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: Column | str) -> Column:
    """NULL when the text is exactly one of the missing-value tokens, else unchanged."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def blank_to_null(c: Column | str) -> Column:
    """NULL for an empty string, else unchanged."""
    c = _col(c)
    return F.when(c != "", c)


def normalize_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply the missing-value tokens to every string column (or the given ones).

    Only exact ``''`` and ``'null'`` change; ``'NULL'`` and ``' null'`` stay text.
    Idempotent, and done in one projection so it stays inside whole-stage codegen.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    wanted = set(columns)
    return df.select([null_token(name).alias(name) if name in wanted else F.col(name)
                      for name in df.columns])


def trimmed(c: Column | str) -> Column:
    """Text with surrounding whitespace removed."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal(c: Column | str) -> Column:
    """Text read as a double when it is a plain decimal number (spaces around allowed)."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Text read as a 32-bit integer: optional sign and digits, spaces around allowed."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_whole_number(c: Column | str) -> Column:
    """Text read as a decimal number whose value is whole, as a 32-bit integer.

    ``'2030'`` and ``'2030.0'`` both give 2030; ``'2030.5'`` gives NULL.
    """
    value = parse_decimal(c)
    return F.when((value == F.floor(value)) & (F.abs(value) <= 2147483647),
                  value.try_cast("int"))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is 0."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, n / d)
