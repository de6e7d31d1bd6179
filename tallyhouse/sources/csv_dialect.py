"""Column expressions for parsing and validating the feeds' CSV dialect, shared by all readers.

Spark's built-in parsing is lenient: it reads "12,50" as 1250 and assumes today's date for a time without one.
Fields are therefore read as strings and cast only if they match the dialect's format.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.model.table import TEXT, TIME, Table

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^",\r\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def typed(text: Column, data_type: str) -> Column:
    """Cast a string field to ``data_type``, returning null if it is not valid for that type."""
    if data_type == TEXT:
        return text
    pattern = (
        _TIME
        if data_type == TIME
        else _DECIMAL if data_type.startswith("decimal") else _INTEGER
    )
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def all_fields_valid(feed: Table) -> Column:
    """Check whether every raw string field in a record is null or valid for its declared type."""
    return reduce(
        and_,
        (
            F.isnull(name) | typed(F.col(name), data_type).isNotNull()
            for name, data_type in feed.columns.items()
        ),
    )


def typed_columns(feed: Table) -> list[Column]:
    """Return the feed's columns cast from strings to their declared types."""
    return [
        typed(F.col(name), data_type).alias(name)
        for name, data_type in feed.columns.items()
    ]


def split_records(content: Column | str) -> Column:
    """Split file content into raw records. On invalid quoting, treat only the current line as the record."""
    return F.array_remove(
        F.regexp_extract_all(content, F.lit(rf"\G({_RECORD}|[^\n]*?)(?:\r?\n|\z)"), 1),
        "",
    )


def has_valid_quotes(record: Column | str) -> Column:
    """Check whether all quotes are closed and enclose whole fields only."""
    return F.rlike(record, F.lit(rf"\A{_RECORD}\z"))


def split_fields(record: Column | str) -> Column:
    """Split a raw record into string fields. Unquoted empty fields become null."""

    def unquote_field(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).when(field != "", field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_QUOTED}|[^,]*+),"), 1
    )
    return F.transform(fields, unquote_field)
