"""Hand-built cases with odd rows: each test writes a few records as log
tables in a fresh folder and runs the jobs on them.  All records here are
made up for the tests."""

import datetime as dt
import json
import os
import struct

from pyspark.sql import functions as F

from recordflow.functions import binary
from recordflow.operators import records
from recordflow.plans import accounts, colours, logs as log_jobs, posts, profiles, words
from recordflow.sources import logs
from tests.test_jobs import rows

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def envelope(topic, values, keys=None, partition=0, offsets=None, times=None):
    out = []
    for i, v in enumerate(values):
        out.append((topic, partition, offsets[i] if offsets else i, times[i] if times else T0 + dt.timedelta(seconds=i),
                    1, keys[i] if keys else None, v))
    return out


def write(spark, folder, name, rows_, schema=logs.ENVELOPE_SCHEMA):
    spark.createDataFrame(rows_, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def b(s):
    return None if s is None else s.encode("utf-8")


def test_word_splitting(spark, scratch):
    lines = [b("Red fish red"), b("fish,\tRED  "), b(" fish"), b(""), b("   "), None, b"caf\xe9 x", b("a b")]
    data = envelope("word-input", lines)
    write(spark, scratch, "word_lines", data + data[:2])  # the first two positions stored twice
    got = dict(rows(words.word_count(spark, scratch)))
    assert got == {"red": 3, "fish": 2, "fish,": 1, "": 2, "caf�": 1, "x": 1, "a b": 1}
    tokens = rows(words.tokenize_lines(spark, scratch).filter("offset = 2"))
    assert tokens == [(0, 2, 0, ""), (0, 2, 1, "fish")]


def test_preferences(spark, scratch):
    lines = ["u1,blue", "u2,green", "U1,RED", "u3,red,", "u2,", "u4,red,x", ",teal", "u5, red", "u6", None]
    write(spark, scratch, "colour_lines", envelope("colour-input", [b(v) for v in lines]))
    assert rows(colours.preference_count(spark, scratch)) == [(" red", 1), ("green", 1), ("red", 2), ("teal", 1)]
    changes = rows(colours.preference_count_changelog(spark, scratch))
    assert changes[:4] == [(0, 0, 1, "blue", 1), (0, 1, 1, "green", 1), (0, 2, 0, "blue", 0), (0, 2, 1, "red", 1)]
    pairs = rows(colours.parse_colour_pairs(spark, scratch).select("offset", "user", "colour"))
    assert pairs == [(0, "u1", "blue"), (1, "u2", "green"), (2, "u1", "red"), (3, "u3", "red"), (6, "", "teal"),
                     (7, "u5", " red")]


def txn(acct_no, name, amount, ts, **extra):
    body = {"accountNo": acct_no, "name": name, "amount": amount, "timestamp": ts, **extra}
    return json.dumps({k: v for k, v in body.items() if v is not Ellipsis}).encode()


def test_transactions(spark, scratch):
    k1, k2 = struct.pack(">i", 1), struct.pack(">i", 2)
    values = [txn(9, "a", 100, "2024-01-02T00:00:00Z"), txn(9, "b", 2147483647, "2024-01-02T00:00:05Z"),
              txn(9, "a2", -30, "2024-01-01T00:00:00Z"), txn(9, "b", 1, "2024-01-02T00:00:10Z"),
              txn(9, "c", ..., "t"), txn(9, "c", "12", "t"), txn(9, "c", 100.0, "t"),
              b'{"amount":1,"amount":2,"name":"c","timestamp":"t"}', txn(9, None, 5, None), txn(9, "c", 5, ...),
              txn(9, "c", 5, "t")]
    keys = [k1, k2, k1, k2, k1, k1, k1, k1, k1, k1, struct.pack(">q", 1)]
    write(spark, scratch, "txn_records", envelope("bank-transactions", values, keys))
    got = rows(accounts.account_balance(spark, scratch))
    assert got == [(1, 4, None, 87, None), (2, 2, "b", 2147483648, "2024-01-02T00:00:10Z")]
    reasons = rows(accounts.transaction_rejects(spark, scratch).select("offset", "reason"))
    assert reasons == [(4, "amount"), (6, "amount"), (7, "json"), (9, "field"), (10, "key")]
    running = rows(accounts.running_balance(spark, scratch).select("offset", "count", "balance"))
    assert running[:4] == [(0, 1, 100), (1, 1, 2147483647), (2, 2, 70), (3, 2, 2147483648)]
    encoded = {r.account: (bytes(r.key), bytes(r.value).decode()) for r in accounts.encode_balances(spark, scratch).collect()}
    assert encoded[2] == (k2, '{"count":2,"name":"b","balance":2147483648,"timestamp":"2024-01-02T00:00:10Z"}')
    assert encoded[1][1] == '{"count":4,"name":null,"balance":87,"timestamp":null}'


def test_profiles_and_purchases(spark, scratch):
    seq = [(1, "p", "u1", "p1"), (2, "b", "u1", "i1"), (3, "b", "u2", "i2"), (4, "p", "u1", "p2"), (5, "b", "u1", "i3"),
           (6, "b", "u3", "i4"), (7, "p", "u3", "p3"), (8, "b", "u3", "i5"), (9, "p", "u3", None), (10, "p", "u4", "p4"),
           (11, "p", "u4", None), (12, "b", "u4", "i6")]
    prof = [s for s in seq if s[1] == "p"]
    buys = [s for s in seq if s[1] == "b"]
    at = [T0 + dt.timedelta(seconds=s[0]) for s in seq]
    write(spark, scratch, "profile_changes", envelope("user-profiles", [b(s[3]) for s in prof], [b(s[2]) for s in prof],
                                                      offsets=[s[0] for s in prof], times=[at[s[0] - 1] for s in prof]))
    write(spark, scratch, "purchase_records", envelope("user-purchases", [b(s[3]) for s in buys], [b(s[2]) for s in buys],
                                                       offsets=[s[0] for s in buys], times=[at[s[0] - 1] for s in buys]))
    left = rows(profiles.enrich_purchases_left(spark, scratch).select("offset", "profile", "joined"))
    assert left == [(2, "p1", "User Details: p1 Purchase Details: i1"), (3, None, " Purchase Details: i2"),
                    (5, "p2", "User Details: p2 Purchase Details: i3"), (6, None, " Purchase Details: i4"),
                    (8, "p3", "User Details: p3 Purchase Details: i5"), (12, None, " Purchase Details: i6")]
    assert len(rows(profiles.enrich_purchases_inner(spark, scratch))) == 3
    snap = rows(profiles.lookup_join_snapshot_left(spark, scratch).select("offset", "profile"))
    assert snap == [(2, "p2"), (3, None), (5, "p2"), (6, None), (8, None), (12, None)]
    assert rows(profiles.latest_profiles(spark, scratch).select("user", "profile")) == [("u1", "p2")]
    misses = rows(profiles.enrichment_misses(spark, scratch))
    assert misses == [("u1", 2, 0, 0, 0, 0), ("u2", 1, 1, 1, 0, 1), ("u3", 2, 1, 1, 0, 0), ("u4", 1, 1, 0, 1, 0)]


def test_followers_and_terms(spark, scratch):
    values = ['{"id_str":"1","text":"COVID-19 news","user":{"followers_count":10001}}',
              '{"id_str":"2","text":"#covid-19!","user":{"followers_count":10000}}',
              '{"id_str":"3","text":"covid-19","user":{"followers_count":"20000"}}',
              '{"id_str":"4","text":"covid-19","user":{"followers_count":10000.9}}',
              '{"id_str":"5","text":"covid-19s","user":{}}', '{"id_str":"6","text":"postcovid-19","user":null}',
              '{bad', '{"id_str":"8","text":"covid19","user":{"followers_count":50000}}',
              '{"id_str":"9","id_str":"9","text":"covid-19","user":{"followers_count":50000}}']
    write(spark, scratch, "post_records", envelope("post-feed", [b(v) for v in values]))
    followers = rows(posts.filter_followers(spark, scratch).select("offset", "followers"))
    assert followers == [(0, 10001), (2, 20000), (7, 50000)]
    assert [r[0] for r in rows(posts.filter_terms(spark, scratch).select("offset"))] == [0, 1, 2, 3]
    assert [r[0] for r in rows(posts.popular_posts(spark, scratch).select("offset"))] == [0, 2]
    assert rows(posts.post_rejects(spark, scratch).select("offset", "reason")) == [(6, "json"), (8, "json")]


def test_document_index(spark, scratch):
    values = ['{"id_str":"1","a":1,"text":"covid-19"}', '{"id_str":"2","text":"covid-19"}',
              '{"id_str":"1","b":2,"text":"covid-19"}', '{"c":3,"text":"covid-19"}']
    write(spark, scratch, "post_records", envelope("post-feed", [b(v) for v in values]))
    docs = [("0", "{}", T0 - dt.timedelta(days=3))]
    write(spark, scratch, "post_documents", docs, logs.DOCUMENTS_SCHEMA)
    table = os.path.join(scratch, "index")
    upserted = rows(posts.index_posts_upsert(spark, scratch, table))
    assert upserted == [("0", "{}"), ("1", values[2]), ("2", values[1])]
    assert rows(posts.index_posts_upsert(spark, scratch, table)) == upserted
    appended = rows(posts.index_posts_append(spark, scratch))
    assert [d for d, _ in appended] == ["0"] + [f"post-feed-0-{i}" for i in range(4)]
    changes = rows(posts.index_changes(spark, scratch))
    assert changes == [("0", "untouched", 0), ("1", "new", 2), ("2", "new", 1)]


def test_replay_observe_codecs(spark, scratch):
    offsets = [8, 10, 11, 14, 15, 17, 20]
    data = envelope("bank-transactions", [b"v"] * 7, [b"k"] * 7, partition=2, offsets=offsets)
    write(spark, scratch, "txn_records", data + data[:1])
    got = [r[1] for r in rows(log_jobs.replay_log(spark, scratch))]
    assert got == [10, 11, 14, 15, 17]
    df = spark.createDataFrame([(258, 3), (-1, 3)], "i int, l long")
    out = df.select(F.hex(binary.encode_int32(F.col("i"))).alias("h"), F.hex(binary.encode_int64(F.col("l"))).alias("g"),
                    binary.decode_int32(binary.encode_int32(F.col("i"))).alias("back"))
    assert rows(out) == [("00000102", "0000000000000003", 258), ("FFFFFFFF", "0000000000000003", -1)]
    nested = spark.createDataFrame([(1, [["p", "q"], [], ["r"]])], "id int, a array<array<string>>")
    assert rows(records.flatten_values(nested, "a").select("position", "element")) == [(0, "p"), (1, "q"), (2, "r")]


def test_redeliveries(spark, scratch):
    data = envelope("bank-transactions", [b"a", b"a", b"a", None, None], [b"1", b"1", b"2", None, None])
    write(spark, scratch, "txn_records", data)
    kept = [r[2] for r in rows(log_jobs.drop_redeliveries(spark, scratch))]
    assert kept == [0, 2, 3]


def test_bucketed_index_rewrites_only_touched_buckets(spark, scratch):
    from recordflow.sources.versions import BucketedTable

    table = BucketedTable(spark, os.path.join(scratch, "t"), "id", buckets=8)
    base = spark.createDataFrame([(str(i), "old") for i in range(40)], "id string, doc string")
    table.create(base, "base")
    before = dict(table.entries()[-1].buckets)
    change = spark.createDataFrame([("3", "new"), ("100", "added")], "id string, doc string")

    def merge(old, new):
        kept = old.join(new.select("id"), "id", "left_anti") if old is not None else None
        return new if kept is None else kept.unionByName(new)

    table.upsert(change, merge, "change")
    after = dict(table.entries()[-1].buckets)
    touched = {r.b for r in change.select(table.bucket_of(F.col("id")).alias("b")).collect()}
    assert {b for b in after if after[b] != before.get(b)} == touched
    got = dict(rows(table.read()))
    assert len(got) == 41 and got["3"] == "new" and got["100"] == "added" and got["7"] == "old"
    assert table.has_input("change")


def test_observe_records_passes_data_through(spark, scratch):
    from recordflow.operators import health

    data = envelope("bank-transactions", [b"v", None, b"w"], [b"k", None, None], partition=2, offsets=[8, 10, 11])
    df = spark.createDataFrame(data, logs.ENVELOPE_SCHEMA)
    observed, observation = health.observe_records(df)
    assert rows(observed) == rows(df)
    metrics = observation.get
    assert (metrics["records"], metrics["null_keys"], metrics["null_values"]) == (3, 2, 1)
    assert (metrics["min_offset"], metrics["max_offset"]) == (8, 11)
