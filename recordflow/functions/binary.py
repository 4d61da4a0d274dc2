"""Fixed-width big-endian integer codecs for record keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_2_31 = 2 ** 31
_2_32 = 2 ** 32


def decode_int32(b: Column) -> Column:
    """Exactly 4 bytes as a big-endian signed 32-bit integer, else null."""
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = F.when(unsigned >= _2_31, unsigned - _2_32).otherwise(unsigned)
    return F.when(F.octet_length(b) == 4, signed.cast("int"))


def encode_int32(x: Column) -> Column:
    """A 32-bit integer as 4 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(x.cast("bigint").bitwiseAND(F.lit(_2_32 - 1))), 8, "0"))


def decode_int64(b: Column) -> Column:
    """Exactly 8 bytes as a big-endian signed 64-bit integer, else null."""
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("bigint"))


def encode_int64(x: Column) -> Column:
    """A 64-bit integer as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(x.cast("bigint")), 16, "0"))


def encode_utf8(s: Column) -> Column:
    return F.encode(s, "UTF-8")
