"""Rendering of trace rows as JSON objects and CSV cells (JVM-side expressions)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unwrap(array_json: Column) -> Column:
    """``["x"]`` -> ``"x"``: the single element of a one-element JSON array."""
    return F.substr(array_json, F.lit(2), F.length(array_json) - 2)


def json_string(col: Column) -> Column:
    """The JSON text of a string value (quoted and escaped); ``null`` for NULL."""
    return F.when(col.isNull(), F.lit("null")).otherwise(_unwrap(F.to_json(F.array(col))))


def json_object_from_map(properties: Column, numeric_keys: Iterable[str]) -> Column:
    """A JSON object from a string map: values of ``numeric_keys`` as bare numbers, the others as strings.

    NULL values are written as ``null``; a NULL map gives ``{}``.
    """
    numeric = list(numeric_keys)

    def entry(e: Column) -> Column:
        is_numeric = e["key"].isin(*numeric) if numeric else F.lit(False)
        value = F.when(e["value"].isNull(), F.lit("null")).when(is_numeric, e["value"]).otherwise(json_string(e["value"]))
        return F.concat(json_string(e["key"]), F.lit(":"), value)

    entries = F.transform(F.map_entries(F.coalesce(properties, F.create_map().cast("map<string,string>"))), entry)
    return F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))


def json_number(col: Column) -> Column:
    """The JSON text of a numeric value; ``null`` for NULL."""
    return F.when(col.isNull(), F.lit("null")).otherwise(col.cast("string"))


def json_object(fields: list[tuple[str, Column]]) -> Column:
    """Concatenate (name, already-rendered JSON value) pairs into one JSON object text."""
    parts = []
    for i, (name, rendered) in enumerate(fields):
        parts.append(F.lit(("," if i else "{") + _quote(name) + ":"))
        parts.append(rendered)
    parts.append(F.lit("}"))
    return F.concat(*parts)


def _quote(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'
