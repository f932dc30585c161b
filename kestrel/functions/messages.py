"""Decoders for the message payloads of the point and call-record topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.logs import wall_clock

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_NUMBER = r"^[+-]?[0-9]+$"

# Call records: nine fields joined by ", "; times as yyyyMMdd HHmmss.
CALL_FIELD_SEPARATOR = ", "
CALL_TIME_FORMAT = "yyyyMMdd HHmmss"
CALL_TIME_TEXT = r"^[0-9]{8} [0-9]{6}$"
CALL_FIELDS = (
    "customer_id",
    "start",
    "end",
    "origin",
    "destination",
    "caller",
    "receiver",
    "flag_1",
    "flag_2",
)


def payload_text(value: Column) -> Column:
    """A binary payload as text; null if it is not UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def repaired_text(value: Column) -> Column:
    """A binary payload as text, with a replacement character for every byte that is not UTF-8."""
    return F.make_valid_utf8(value.cast("string"))


def finite_number(text: Column) -> Column:
    """The text as a double when it is a finite decimal number, else null."""
    as_double = text.try_cast("double")
    ok = text.rlike(DECIMAL_NUMBER) & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(float("inf")))
    return F.when(F.coalesce(ok, F.lit(False)), as_double)


def point_fields(text: Column) -> dict[str, Column]:
    """x and y of an ``x y`` message split on single spaces (extra fields ignored)."""
    parts = F.split(text, " ")
    return {"x": finite_number(F.get(parts, 0)), "y": finite_number(F.get(parts, 1))}


def integer_field(text: Column) -> Column:
    return F.when(F.coalesce(text.rlike(INTEGER_NUMBER), F.lit(False)), text.try_cast("int"))


def call_time(text: Column) -> Column:
    return F.when(F.coalesce(text.rlike(CALL_TIME_TEXT), F.lit(False)), wall_clock(text, CALL_TIME_FORMAT))


def call_record_columns(line: Column) -> tuple[Column, dict[str, Column]]:
    """(is_record, typed fields) for one line of a call-record message."""
    parts = F.split(line, CALL_FIELD_SEPARATOR)
    raw = {name: F.get(parts, i) for i, name in enumerate(CALL_FIELDS)}
    typed = dict(raw)
    typed["start"] = call_time(raw["start"])
    typed["end"] = call_time(raw["end"])
    typed["flag_1"] = integer_field(raw["flag_1"])
    typed["flag_2"] = integer_field(raw["flag_2"])
    valid = (
        (F.size(parts) == 9)
        & typed["start"].isNotNull()
        & typed["end"].isNotNull()
        & typed["flag_1"].isNotNull()
        & typed["flag_2"].isNotNull()
    )
    return F.coalesce(valid, F.lit(False)), typed
