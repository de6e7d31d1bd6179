"""Column helpers for deriving keys and hashes from strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    return F.nullif(text, F.lit(""))


def digest(text: Column | str) -> Column:
    """Return the 16-byte MD5 digest of a string, or null for null input."""
    return F.unhex(F.md5(text))


def row_to_json(columns: Iterable[Column | str]) -> Column:
    """Serialise columns to a JSON object, preserving nulls and microsecond precision."""
    return F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS)


def json_to_row(text: Column | str, schema: str) -> Column:
    """Parse the output of ``row_to_json`` back into a struct."""
    return F.from_json(text, schema, _LOSSLESS_JSON_OPTIONS)


def tuple_digest(*columns: Column | str) -> Column:
    """Hash string columns to a 16-byte digest that distinguishes ('a|', 'b') from ('a', '|b')."""
    return digest(F.to_json(F.array(*columns)))


def log_sequence(column: str = "event_ref") -> Column:
    """Parse a log sequence number from 1 to 2147483647, returning null for any other input.

    Surrounding spaces, a plus sign and leading zeros are allowed, so ' +007' parses as 7.
    """
    trimmed = f"trim({column})"
    return F.expr(
        rf"CASE WHEN {trimmed} RLIKE r'\A\+?[0-9]+\z' THEN nullif(try_cast({trimmed} AS int), 0) END"
    )
