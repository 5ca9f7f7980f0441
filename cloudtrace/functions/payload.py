"""Decoding of JSON payload values read as text.

Numbers and flags are extracted from the JSON image as variants, which keep the difference between the number
``1`` and the string ``"1"``; other fields, and those of SQL dumps, are text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^-?[0-9]+\z"


def json_int(col: Column) -> Column:
    """BIGINT from a JSON integer or a digit-only string; NULL for anything else (fractions, words, overflow)."""
    return F.when(col.rlike(_INTEGER_TEXT), col.try_cast("bigint"))


def json_flag(col: Column) -> Column:
    """True exactly for the JSON values ``1`` and ``true``; 0, false, NULL, missing and anything else are false."""
    return F.coalesce(col.isin("1", "true"), F.lit(False))


def variant_int(col: Column) -> Column:
    """BIGINT from a JSON integer or a string of digits only; NULL for anything else."""
    kind, text = F.schema_of_variant(col), F.try_variant_get(col, "$", "string")
    digits = (kind == "STRING") & text.rlike(r"^[0-9]+\z")
    return F.when((kind == "BIGINT") | digits, text.try_cast("bigint"))


def variant_flag(col: Column) -> Column:
    """True exactly for the JSON number ``1`` and ``true``; a string is never true."""
    kind, text = F.schema_of_variant(col), F.try_variant_get(col, "$", "string")
    return F.coalesce(kind.isin("BIGINT", "BOOLEAN") & text.isin("1", "true"), F.lit(False))
