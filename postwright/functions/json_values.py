"""Strict parsing of JSON files that may be truncated, have trailing data or contain values of the wrong type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_document(content: Column, value_type: str) -> Column:
    """Parse UTF-8 content as exactly one JSON value of `value_type`, or return null if it is anything else.

    Spark's parser returns partial results for truncated documents and ignores trailing data. Wrapping the content in
    an envelope detects both, because the parser then never reaches the envelope's final `seal` field. That field is
    a checksum of the content, so the content cannot forge it.
    """
    text = F.try_validate_utf8(content.cast("string"))
    checksum = F.sha2(content, 256)
    envelope = F.concat(
        F.lit('{"values":['), text, F.lit('],"seal":"'), checksum, F.lit('"}')
    )
    parsed = F.from_json(
        envelope, f"values array<{value_type}>, seal string", _STRICT_JSON_OPTIONS
    )
    is_valid = (
        (parsed["seal"] == checksum)
        & (F.size(F.json_object_keys(envelope)) == 2)
        & (F.size(parsed["values"]) == 1)
    )
    return F.when(is_valid, parsed["values"][0])


def json_string(value: Column) -> Column:
    """Cast a variant to string if it holds a JSON string, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint if it holds a JSON integer, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
