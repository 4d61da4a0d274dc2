"""JSON expressions over Spark's VARIANT type.

``try_parse_json`` rejects malformed text and repeated field names at any
depth, so one parse answers both validity questions the jobs ask.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "DOUBLE", "FLOAT")
INTEGER_TEXT = "^[+-]?[0-9]+$"


def parse_marked(text: Column) -> Column:
    """The text and its hash as the two elements of a JSON array.  The parser
    ignores what follows a complete value; with the hash behind the text,
    :func:`marked_object` sees whether anything did."""
    array = F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))
    return F.when(text.rlike("^[ \\t\\r\\n]*\\{"), F.try_parse_json(array))


def marked_object(marked: Column, text: Column) -> Column:
    """The text as a VARIANT when it is one well-formed JSON object without
    repeated field names and nothing else, else null."""
    return F.when(F.try_variant_get(marked, "$[1]", "bigint") == F.xxhash64(text),
                  F.try_variant_get(marked, "$[0]", "variant"))


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path``; SQL null when missing, a VARIANT null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def field_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(field(v, path))


def has_field(v: Column, path: str) -> Column:
    """True when the field exists; a JSON null counts as present."""
    return field(v, path).isNotNull()


def text_field(v: Column, path: str) -> Column:
    """The field as text; JSON null gives null."""
    return F.try_variant_get(v, path, "string")


def whole_number(v: Column, path: str, type_name: str = "bigint") -> Column:
    """A JSON integer, or a string of decimal digits with optional sign.

    Fractions, exponents, null, other types and values beyond ``type_name``
    give null.  JSON numbers with a fraction part (even ``100.0``) arrive as
    DECIMAL or DOUBLE and are rejected by their type.
    """
    kind = field_type(v, path)
    as_text = text_field(v, path)
    return (F.when(kind.isin(*INTEGER_TYPES), F.try_variant_get(v, path, type_name))
            .when((kind == "STRING") & as_text.rlike(INTEGER_TEXT), as_text.try_cast(type_name)))


def number_parts(v: Column, path: str, prefix: str) -> list[Column]:
    """The raw pieces a number is read from: its VARIANT type name, its text
    and its value as a 64-bit integer.  Extract them once, then combine them
    with :func:`whole_number_of` or :func:`truncated_number_of`."""
    return [field_type(v, path).alias(f"{prefix}_type"), text_field(v, path).alias(f"{prefix}_text"),
            F.try_variant_get(v, path, "bigint").alias(f"{prefix}_long")]


def whole_number_of(kind: Column, as_text: Column, as_long: Column) -> Column:
    """:func:`whole_number` from pieces extracted by :func:`number_parts`."""
    return (F.when(kind.isin(*INTEGER_TYPES), as_long)
            .when((kind == "STRING") & as_text.rlike(INTEGER_TEXT), as_text.try_cast("bigint")))


def truncated_number_of(kind: Column, as_text: Column, as_long: Column) -> Column:
    """:func:`truncated_number` from pieces extracted by :func:`number_parts`."""
    numeric = F.lit(False)
    for prefix in NUMBER_PREFIXES:
        numeric = numeric | kind.startswith(prefix)
    return (F.when(numeric, as_long)
            .when((kind == "STRING") & as_text.rlike(INTEGER_TEXT), as_text.try_cast("bigint")))


def json_integer(v: Column, path: str, type_name: str = "int") -> Column:
    """A JSON integer that fits ``type_name``; text, fractions and null give null."""
    return F.when(field_type(v, path).isin(*INTEGER_TYPES), F.try_variant_get(v, path, type_name))


def truncated_number(v: Column, path: str) -> Column:
    """A count read leniently: integers as they are, fractions cut toward zero,
    integer strings as their value.  Anything else gives null."""
    kind = field_type(v, path)
    as_text = text_field(v, path)
    numeric = F.lit(False)
    for prefix in NUMBER_PREFIXES:
        numeric = numeric | kind.startswith(prefix)
    return (F.when(numeric, F.try_variant_get(v, path, "bigint"))
            .when((kind == "STRING") & as_text.rlike(INTEGER_TEXT), as_text.try_cast("bigint")))
