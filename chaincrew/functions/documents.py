"""Serialization and parsing of chart documents: JSON arrays of scatter or bubble records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    format_string,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from chaincrew.functions.predicates import is_finite

# Combined schema for both record types. A scatter record has data.x, data.y, name, logo and color;
# a bubble record has data.x, data.y, data.r, data.name, `primary color` and `secondary color`.
RECORD_SCHEMA = """struct<
    data: struct<x: double, y: double, r: double, name: string>,
    name: string,
    logo: string,
    color: string,
    `primary color`: string,
    `secondary color`: string
>"""

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# From the end of the previous match, skip string literals and other text up to the next NaN.
# Nothing is matched twice, so the scan is linear in the length of the document.
BARE_NAN_PATTERN = r'(?s)\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'


def scatter_record(name: str) -> Column:
    """Build a scatter record from x, y, logo and color, labelled by the column ``name``."""
    data = struct(_finite_or_null("x"), _finite_or_null("y"))
    return struct(data.alias("data"), col(name).alias("name"), "logo", "color")


def bubble_record(name: str) -> Column:
    """Build a bubble record from x, y, r and two colors, labelled by the column ``name``."""
    data = struct(
        _finite_or_null("x"),
        _finite_or_null("y"),
        _finite_or_null("r"),
        col(name).alias("name"),
    )
    return struct(
        data.alias("data"),
        col("primary_color").alias("primary color"),
        col("secondary_color").alias("secondary color"),
    )


def serialize_record(record: Column) -> Column:
    """Serialize a record to JSON, including null fields."""
    return to_json(record, {"ignoreNullFields": "false"})


def replace_bare_nan(body: Column) -> Column:
    """Replace each unquoted NaN, which is invalid JSON, with null. Strings are left unchanged."""
    sanitized = regexp_replace(body, BARE_NAN_PATTERN, "$1null")
    return when(body.contains("NaN"), sanitized).otherwise(body)


def parse_document(body: Column) -> Column:
    """Parse a document into an array of flat structs, or return null if it is malformed.

    A valid document is one complete JSON array of objects. Spark's parser stops after the first
    value and returns partial results for truncated input. To detect both cases, the body is wrapped
    in a two-element array with its checksum as a trailing sentinel. The checksum is only parsed
    back from that position if the body is well-formed.
    """
    checksum = xxhash64(body).cast("string")
    suffix = format_string(',[{"name":"%s"}]]', checksum)
    envelope = concat(lit("["), replace_bare_nan(body), suffix)
    parsed = from_json(envelope, f"array<array<{RECORD_SCHEMA}>>", STRICT_JSON_OPTIONS)

    def extract_records_if_valid(parts: Column) -> Column:
        records = get(parts, 0)
        parsed_checksum = get(get(parts, 1), 0)["name"]
        is_valid = (parsed_checksum == checksum) & forall(records, isnotnull)
        return when(is_valid, transform(records, _flatten_record))

    # Bind the result to a lambda argument so the document is parsed once, not once per reference.
    return transform(array(parsed), extract_records_if_valid)[0]


def parse_record(record_json: Column) -> Column:
    """Parse a single JSON record into the same flat struct that `parse_document` produces."""
    return transform(
        array(from_json(record_json, RECORD_SCHEMA, STRICT_JSON_OPTIONS)),
        _flatten_record,
    )[0]


def _finite_or_null(name: str) -> Column:
    """Replace NaN and infinity with null, since JSON cannot represent them."""
    return when(is_finite(name), col(name)).alias(name)


def _flatten_record(record: Column) -> Column:
    data = record["data"]
    return struct(
        coalesce(record["name"], data["name"]).alias("name"),
        data["x"].alias("x"),
        data["y"].alias("y"),
        data["r"].alias("r"),
        record["logo"].alias("logo"),
        coalesce(record["color"], record["primary color"]).alias("color"),
        record["secondary color"].alias("secondary_color"),
    )
