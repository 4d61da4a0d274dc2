"""Purchases joined with the profiles of their time, as both topics arrive.

A purchase waits until both topics are complete up to its time, so how they are cut into
files or batches doesn't matter.  Batches only store what arrives.  Settling joins the
purchases that are due in one pass and publishes them together with what later ones need:
each user's last profile, later profile changes and the purchases that still wait.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import joins
from recordflow.sources import logs
from recordflow.sources.versions import BatchTable

ARRIVED = "topic string, partition int, offset long, timestamp timestamp, user string, profile string, purchase string"
ENRICHED = "partition int, offset long, user string, purchase string, profile string, joined string"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _changes_and_purchases(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    bought = F.col("purchase").isNotNull()
    return rows.filter(~bought), rows.filter(bought)


def settle(arrived: BatchTable, enriched: BatchTable, until: dt.datetime) -> None:
    """Join all purchases before ``until`` that no earlier call has joined."""
    spark = arrived.spark
    entries = enriched.entries()
    last = json.loads(entries[-1].input_id) if entries else {"until": EPOCH.isoformat(), "arrived": -1}
    since, newest = dt.datetime.fromisoformat(last["until"]), arrived.entries()[-1].version if arrived.entries() else -1
    until = max(until, since)
    if newest < 0 or (newest == last["arrived"] and until == since):
        return
    read = lambda paths: spark.read.schema(ARRIVED).parquet(*paths) if paths else spark.createDataFrame([], ARRIVED)
    changes, purchases = _changes_and_purchases(read([e.data_path for e in arrived.entries() if e.version > last["arrived"]]))
    # Purchases from before the last settling are copies of joined ones, or came too late.
    late = purchases.filter(F.col("timestamp") < F.lit(since))
    if entries and not late.isEmpty():
        done = spark.read.schema(ENRICHED).parquet(*(e.data_path for e in entries)).select("partition", "offset")
        late = late.join(done, ["partition", "offset"], "left_anti").select(purchases.columns)
    old_changes, waiting = _changes_and_purchases(read([f"{e.data_path}-open" for e in entries[-1:]]))
    changes = changes.unionByName(old_changes)
    purchases = purchases.filter(F.col("timestamp") >= F.lit(since)).unionByName(waiting).unionByName(late)
    due = F.col("timestamp") < F.lit(until)
    rest = ["topic", "partition", "offset", "timestamp", "profile"]
    current = (changes.filter(due).groupBy("user").agg(F.max_by(F.struct(*rest), logs.log_order()).alias("_l"))
               .select("user", "_l.*", F.lit(None).cast("string").alias("purchase")))
    still_open = current.unionByName(changes.filter(~due)).unionByName(purchases.filter(~due))
    enriched.write(
        joins.lookup_join_asof(changes.filter(due), purchases.filter(due)), len(entries),
        json.dumps({"until": until.isoformat(), "arrived": newest}),
        inner=lambda rows: rows.filter(F.col("profile").isNotNull()),
        open=lambda _: still_open)
