"""Topics copied under new offsets, and ranks found by ranges.  Records are made up for the tests."""

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from recordflow.operators import aggregates
from recordflow.sources import logs
from recordflow.sources.versions import BatchTable
from recordflow.streaming import migration

START = dt.datetime(2026, 6, 1)


def records(topic, partition, offsets):
    return [(topic, partition, o, START + dt.timedelta(seconds=(o * 7) % 50), 0, None if o % 3 else b"k", str(o).encode())
            for o in offsets]


def add(spark, folder, rows):
    spark.createDataFrame(rows, logs.ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_topics_move_once_across_stops(spark, scratch, monkeypatch):
    rng = random.Random(1)
    first = {("a", 0): sorted(rng.sample(range(100, 400), 90)), ("a", 1): [7], ("b", 0): sorted(rng.sample(range(70), 30))}
    later = {("a", 0): list(range(400, 420, 3)), ("a", 2): [0, 5], ("b", 0): [80]}
    commits = [("g", "a", 0, 250, START, None), ("g", "a", 0, 300, START + dt.timedelta(hours=1), None),
               ("h", "a", 0, 10_000, START, None), ("h", "b", 0, 0, START, None), ("h", "gone", 4, 9, START, None)]
    commits = spark.createDataFrame(commits, logs.COMMITS_SCHEMA)

    def arrive(offsets):
        for (topic, partition), own in offsets.items():
            # Some positions are stored twice, in one file or in the next.
            half = len(own) // 2
            add(spark, f"{scratch}/{topic}", records(topic, partition, own[:half] + own[:3]))
            add(spark, f"{scratch}/{topic}", records(topic, partition, own[max(0, half - 2):]))

    run = lambda: migration.run_migrate_topics(spark, [f"{scratch}/a", f"{scratch}/b"], commits, f"{scratch}/out", max_records=25)
    arrive(first)
    write, calls = BatchTable.append_next, []

    def stopped(self, df, input_id):
        calls.append(input_id)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        write(self, df, input_id)

    monkeypatch.setattr(BatchTable, "append_next", stopped)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.setattr(BatchTable, "append_next", write)
    run()
    arrive(later)
    run()

    every = {key: first.get(key, []) + later.get(key, []) for key in first | later}
    expected = sorted((topic, p, o, i, START + dt.timedelta(seconds=(o * 7) % 50), 0, None if o % 3 else b"k", str(o).encode())
                      for (topic, p), own in every.items() for i, o in enumerate(own))
    found = migration.migrated_records(spark, f"{scratch}/out").collect()
    assert sorted((r[0], r[1], r[2], r[3], r[4].replace(tzinfo=None), r[5], r[6] and bytes(r[6]), bytes(r[7])) for r in found) == expected
    table = BatchTable(spark, f"{scratch}/out/records")
    assert max(spark.read.parquet(e.data_path).count() for e in table.entries()) <= 25
    assert json.loads(table.last_input())["a"]["0"] == [418, len(every["a", 0])]
    positions = {(r.group_id, r.topic, r.partition): r.committed_offset for r in migration.migrated_positions(spark, f"{scratch}/out").collect()}
    assert positions == {("g", "a", 0): sum(o < 300 for o in every["a", 0]), ("h", "a", 0): len(every["a", 0]),
                         ("h", "b", 0): 0, ("h", "gone", 4): 0}


def test_each_batch_reads_its_own_records_only(spark, scratch, monkeypatch):
    add(spark, f"{scratch}/a", records("a", 0, range(100)))
    write, read = BatchTable.append_next, []

    def noted(self, df, input_id):
        read.append(sum(spark.read.parquet(path).count() for path in df.inputFiles()))
        write(self, df, input_id)

    monkeypatch.setattr(BatchTable, "append_next", noted)
    migration.copy_in_batches(spark.read.schema(logs.ENVELOPE_SCHEMA).parquet(f"{scratch}/a"), BatchTable(spark, f"{scratch}/out"), 26)
    assert read == [25, 25, 25, 25]


def test_ranks_go_on_from_range_to_range(spark):
    offsets = [0, 3, 9, 10, 10, 25, 26, 70]
    ranked = migration.distinct_ranks(spark.createDataFrame(records("a", 0, offsets), logs.ENVELOPE_SCHEMA), chunk_offsets=10)
    assert sorted((r.offset, r["rank"], r.total) for r in ranked.collect()) == [
        (o, i, 7) for i, o in enumerate(sorted(set(offsets)), 1)]


def test_positions_in_one_range_and_beyond_it(spark):
    copied = spark.createDataFrame([("a", 0, o) for o in range(0, 100, 7)], "topic string, partition int, source_offset long")
    positions = spark.createDataFrame([(str(o), "a", 0, o) for o in (0, 1, 13, 14, 56, 99, 500)],
                                      "group_id string, topic string, partition int, committed_offset long")
    found = migration.new_positions(copied, positions, chunk_offsets=20).collect()
    assert {r.source_offset: r.committed_offset for r in found} == {
        o: sum(x < o for x in range(0, 100, 7)) for o in (0, 1, 13, 14, 56, 99, 500)}


def test_ranks_match_sorted_values(spark):
    rng = random.Random(2)
    values = {"a": [rng.randint(-2**62, 2**62) for _ in range(300)], "b": [rng.randint(-3000, 3000) for _ in range(301)],
              "c": [5], "d": [-1, -1, 2**63 - 1, -2**63]}
    counts = (spark.createDataFrame([(k, v) for k, own in values.items() for v in own], "k string, value long")
              .groupBy("k", "value").agg(F.count("*").alias("n")))
    ranks = {"half": F.ceil(F.col("total") / 2), "most": F.ceil(F.col("total") * 99 / 100), "first": F.lit(1)}
    found = aggregates.values_at_ranks(counts, ["k"], ranks)
    at = lambda own, rank: sorted(own)[rank - 1]
    assert {tuple(r) for r in found.collect()} == {
        (k, at(own, math.ceil(len(own) / 2)), at(own, math.ceil(len(own) * 99 / 100)), min(own)) for k, own in values.items()}
