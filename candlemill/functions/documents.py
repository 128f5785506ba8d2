"""Strict JSON parsing. Unlike ``from_json``, it rejects trailing content and does not coerce numbers to strings."""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.numbers import finite_or_null

_END_SENTINEL = uuid.uuid4().hex


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this as a session-level setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column, schema: str) -> Column:
    """Parse JSON with the given schema, returning null unless the entire string is well-formed.

    The parser stops after the first complete value, so the text is wrapped in an envelope whose closing sentinel is
    reached only if there is no trailing content. The sentinel is random, so the input cannot spoof it. A field that
    does not match the schema becomes null without affecting other fields.
    """
    envelope = F.try_variant_get(
        F.try_parse_json(
            F.concat(F.lit('{"items":['), text, F.lit(f'],"seal":"{_END_SENTINEL}"}}'))
        ),
        "$",
        f"struct<items: array<{schema}>, seal: string>",
    )
    return F.when(
        (envelope["seal"] == _END_SENTINEL) & (F.size(envelope["items"]) == 1),
        F.get(envelope["items"], 0),
    )


def json_string(field: Column) -> Column:
    """Return a variant field as a string if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def json_number(field: Column) -> Column:
    """Return a variant field as a double if it is a finite JSON number, otherwise null."""
    return F.when(_may_be_number(field), finite_or_null(field.try_cast("double")))


def json_integer(field: Column) -> Column:
    """Return a variant field as a bigint if it is a JSON number without a fractional part, otherwise null."""
    integer = field.try_cast("bigint")
    return F.when(
        _may_be_number(field) & (integer == field.try_cast("double")), integer
    )


def _may_be_number(field: Column) -> Column:
    return ~F.schema_of_variant(field).isin("STRING", "BOOLEAN")
