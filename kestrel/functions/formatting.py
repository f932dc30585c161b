"""Rendering rows as report lines and JSON values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_line(orderkey: Column, totalprice: Column, part_names: Column) -> Column:
    """``Order #<key> $<price to two places>: <name>, <name>, ...``; null when the key or price is."""
    line = F.format_string("Order #%d $%.2f: %s", orderkey, totalprice, F.array_join(part_names, ", "))
    return F.when(orderkey.isNotNull() & totalprice.isNotNull(), line)


def json_object(key: Column, value: Column) -> Column:
    """A one-entry JSON object keyed by a data value, e.g. ``{"askscience":12.5}``."""
    return F.to_json(F.create_map(key, value))


def json_array(*cols: Column) -> Column:
    """A positional JSON array of mixed types, e.g. ``[1.5,"alice"]``."""
    return F.to_json(F.array(*[c.cast("variant") for c in cols]))


def encode_json(df: DataFrame, shape: str, cols: Sequence[str]) -> DataFrame:
    """(value): each row as JSON text.

    ``shape="object"`` takes two columns and keys the object by the first
    one's value (``{"askscience": 12.5}``); ``shape="array"`` lists the
    columns positionally (``[1.5,"alice"]``).
    """
    if shape == "object":
        key, value = cols
        return df.select(json_object(F.col(key), F.col(value)).alias("value"))
    if shape == "array":
        return df.select(json_array(*[F.col(c) for c in cols]).alias("value"))
    raise ValueError(f"unknown shape {shape!r}")
