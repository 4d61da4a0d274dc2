"""Record-level operators: decode, re-key, map values, split, flatten, filter."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions import binary, json, text


def map_values(df: DataFrame, expr: Column, name: str = "value") -> DataFrame:
    """Replace the value and keep the key and the order columns."""
    return df.withColumn(name, expr)


def select_key(df: DataFrame, expr: Column, name: str = "key") -> DataFrame:
    """Derive a new key from the record, keeping the order columns."""
    return df.withColumn(name, expr)


def text_lines(df: DataFrame) -> DataFrame:
    """Values as lower-cased UTF-8 text (invalid bytes become U+FFFD)."""
    return df.withColumn("line", F.lower(text.utf8(F.col("value"))))


def tokenize(df: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per word occurrence with its 0-based position in the line."""
    return df.select("*", F.posexplode(text.split_words(F.col(line_col))).alias("position", "word"))


def flatten_values(df: DataFrame, col: str, out: str = "element") -> DataFrame:
    """The elements of an array of arrays, in order, with their positions."""
    return df.select("*", F.posexplode(F.flatten(F.col(col))).alias("position", out))


def parse_pairs(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep lines that split into exactly two comma fields; add ``user`` and ``colour``.

    Trailing commas are dropped first and fields are not trimmed, so
    ``a,b,`` and ``,b`` are pairs while ``a,``, ``a,b,c`` and ``a`` are not.
    """
    fields = text.comma_fields(F.col(line_col))
    return (df.withColumn("_f", fields)
            .filter(F.col(line_col).isNotNull() & (F.size("_f") == 2))
            .withColumn("user", F.col("_f")[0])
            .withColumn("colour", F.col("_f")[1])
            .drop("_f"))


def filter_terms(df: DataFrame, text_col: Column, terms: Iterable[str]) -> DataFrame:
    """Keep records whose text mentions any term as a whole term, case ignored."""
    return df.filter(text.mentions(text_col, list(terms)))


def filter_json_threshold(df: DataFrame, number: Column, threshold: int) -> DataFrame:
    """Keep records whose number is strictly above ``threshold`` (null counts as 0)."""
    return df.filter(F.coalesce(number, F.lit(0)) > threshold)


def decode_key_int32(df: DataFrame, out: str = "account") -> DataFrame:
    return df.withColumn(out, binary.decode_int32(F.col("key")))


def json_value(df: DataFrame, out: str = "doc") -> DataFrame:
    """Parse the value as a JSON object (VARIANT); null when it is not valid
    UTF-8, malformed, not an object or has repeated field names."""
    value_text = F.col("value").cast("string")
    marked = df.withColumn("_marked", F.when(text.is_utf8(F.col("value")), json.parse_marked(value_text)))
    return marked.withColumn(out, json.marked_object(F.col("_marked"), value_text)).drop("_marked")


KEY_DECODERS = {
    "string": lambda c: text.utf8(c),
    "int32": binary.decode_int32,
    "int64": binary.decode_int64,
    "bytes": lambda c: c,
}


def decode_records(df: DataFrame, key_format: str = "string", value_format: str = "string",
                   value_schema: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Turn envelope records into typed ``key`` and ``value`` columns.

    ``key_format`` is ``string``, ``int32``, ``int64`` or ``bytes``;
    ``value_format`` is ``string``, ``int64`` or ``json`` (with a DDL
    ``value_schema``, read from a VARIANT so that numbers in quotes still
    cast).  Returns ``(decoded, rejects)``: a record is rejected when a
    non-null key or value does not decode; rejects keep the raw bytes.
    """
    key = KEY_DECODERS[key_format](F.col("key"))
    if value_format == "json":
        df = json_value(df, "_json")
        value = F.try_variant_get(F.col("_json"), "$", value_schema) if value_schema else F.col("_json")
    else:
        value = KEY_DECODERS[value_format](F.col("value"))
    staged = df.withColumns({"_k": key, "_v": value})
    staged = staged.drop("_json")
    bad = ((F.col("key").isNotNull() & F.col("_k").isNull()) | (F.col("value").isNotNull() & F.col("_v").isNull()))
    decoded = staged.filter(~bad).drop("key", "value").withColumnsRenamed({"_k": "key", "_v": "value"})
    rejects = staged.filter(bad).drop("_k", "_v")
    return decoded, rejects


def encode_records(df: DataFrame, key: Column | None, value: Column) -> DataFrame:
    """Typed columns to key and value bytes."""
    key_col = key if key is not None else F.lit(None).cast("binary")
    return df.withColumn("key", key_col).withColumn("value", value)
