"""Normalise a task's JSON parameters and extract their top-level members.

Spark's JSON functions rewrite 0.50 as 0.5, but the two identify different workloads, so both UDFs
parse with ``json_text`` instead. Each distinct document is parsed once per Arrow batch.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.json_text import (
    JsonValue,
    content,
    get_object_members,
    normalise,
    parse,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel for valid JSON, such as 1e9999999999, whose canonical form exceeds the maximum string length.
TOO_LARGE = ""

_POSITIVE_NUMBER_PATTERN = r"^([0-9]+)\.?([0-9]*)[eE]?(.*)"


def normalise_document(text: str) -> str | None:
    """Return the canonical form or ``TOO_LARGE``, or None if the text is not strict, UTF-8-encodable JSON."""
    try:
        return normalise(text)
    except OverflowError:
        return TOO_LARGE
    except ValueError:
        return None


def document_members(text: str) -> list[tuple[str, str | None, bool]] | None:
    """Return ``(key, value, is_number)`` for each member, or None if the text is not a JSON object."""

    def format_value(value: JsonValue) -> str | None:
        raw_text = text[value.start : value.end]
        return (
            content(text, value)
            if value.kind == "string"
            else None if raw_text == "null" else raw_text
        )

    try:
        document = parse(text)
    except ValueError:
        return None
    if document.kind != "{":
        return None
    return [
        (key, format_value(value), value.kind == "number")
        for key, value in get_object_members(text, document).items()
    ]


def _make_document_udf(
    parser: Callable[[str], object], arrow_type: pa.DataType, spark_type: str
) -> Callable[..., Column]:
    def parse_documents(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        return pa.array(
            [parser(text) for text in encoded.dictionary.to_pylist()], arrow_type
        ).take(encoded.indices)

    return F.arrow_udf(parse_documents, spark_type)


def normal_form(document: Column | str) -> Column:
    """Convert JSON text to the store's canonical form, or null if it is not a single strict JSON value.

    Members are sorted by UTF-8 key length, then by key bytes, keeping the last value for duplicate
    keys. One space follows each colon and comma. Exponents are expanded and trailing zeros are
    preserved. Returns ``TOO_LARGE`` if the result would exceed the maximum string length.
    """
    return _make_document_udf(normalise_document, pa.string(), "string")(document)


def members(document: Column | str) -> Column:
    """Extract the top-level members as an array, or null if the text is not a JSON object.

    ``tag_value`` is the decoded value for strings, null for JSON null, and the raw JSON text otherwise.
    """
    member_type = pa.struct(
        [
            ("tag_key", pa.string()),
            ("tag_value", pa.string()),
            ("is_number", pa.bool_()),
        ]
    )
    spark_type = "array<struct<tag_key: string, tag_value: string, is_number: boolean>>"
    return _make_document_udf(document_members, pa.list_(member_type), spark_type)(
        document
    )


def extract_log_values(parsed_members: Column | str) -> Column:
    """Return the natural log of each positive number in ``members`` as an array of (``tag_key``, ``log_value``)."""

    def to_log_entry(member: Column) -> Column:
        number = F.when(member.is_number, member.tag_value)
        integer_part, fraction, exponent = (
            F.regexp_extract(number, _POSITIVE_NUMBER_PATTERN, group)
            for group in (1, 2, 3)
        )
        # Decompose into 0.digits * 10^power to support numbers outside the range of a double.
        digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
        power = (
            F.length(digits)
            - F.length(fraction)
            + F.zeroifnull(exponent.try_cast("double"))
        )
        log_value = F.ln(
            F.concat(F.lit("0."), digits).cast("double")
        ) + power * math.log(10)
        return F.struct(member.tag_key.alias("tag_key"), log_value.alias("log_value"))

    return F.filter(
        F.transform(parsed_members, to_log_entry),
        lambda entry: F.abs(entry.log_value) < math.inf,
    )
