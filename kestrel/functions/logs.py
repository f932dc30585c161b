"""The Common Log Format grammar as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# host - - [dd/MMM/yyyy:HH:mm:ss +zzzz] "METHOD path HTTP/d.d" status bytes
# The whole line must match; groups: 1 host, 2 time, 3 zone offset, 4 method,
# 5 path, 6 status, 7 bytes.
LOG_LINE = (
    r"^([^ \t\n\x0B\f\r]+) - - \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4})\] "
    r'"([A-Z]+) ([^ \t\n\x0B\f\r]+) HTTP/[0-9]\.[0-9]" ([0-9]+) ([0-9]+)\z'
)
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"


def is_log_line(line: Column) -> Column:
    """True when the whole line matches the grammar (false for null)."""
    return F.coalesce(line.rlike(LOG_LINE), F.lit(False))


def log_field(line: Column, group: int) -> Column:
    return F.regexp_extract(line, LOG_LINE, group)


def wall_clock(text: Column, fmt: str) -> Column:
    """Parse a zone-free timestamp, giving null instead of an error on bad text.

    ``try_to_timestamp`` is used only as a validity guard: it works in the
    session zone and could shift times in a daylight-saving gap, so the value
    itself comes from ``to_timestamp_ntz``.
    """
    return F.when(
        F.try_to_timestamp(text, F.lit(fmt)).isNotNull(),
        F.to_timestamp_ntz(text, F.lit(fmt)),
    )


def parsed_log_columns(line: Column) -> dict[str, Column]:
    """host, datetime (wall clock, offset ignored), path and bytes of a log line."""
    return {
        "host": log_field(line, 1),
        "datetime": wall_clock(log_field(line, 2), LOG_TIME_FORMAT),
        "path": log_field(line, 5),
        "bytes": log_field(line, 7).try_cast("bigint"),
    }


def hour_start(ts: Column) -> Column:
    """A zone-free timestamp truncated to its hour (null stays null)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
