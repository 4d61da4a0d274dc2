"""Schema of what the stream of running balances writes."""

from __future__ import annotations

from pyspark.sql import types as T

RUNNING_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("account", T.IntegerType()),
    T.StructField("amount", T.LongType()),
    T.StructField("count", T.LongType()),
    T.StructField("balance", T.LongType()),
])
