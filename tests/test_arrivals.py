"""Records that arrive later, jobs that were stopped, and values at the edge of
what jobs accept.  All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import shutil

from pyspark.sql import functions as F

from recordflow.functions import text
from recordflow.plans import accounts, posts, profiles, words
from recordflow.sources import logs, versions


def record(table, offset, key, value, day=20):
    when = dt.datetime(2026, 6, 1) + dt.timedelta(days=day - 1, seconds=offset)
    encode = lambda x: x if x is None or isinstance(x, bytes) else x.encode()
    return table, 0, offset, when, 1, encode(key), encode(value)


def write(spark, folder, table, rows):
    spark.createDataFrame(rows, logs.ENVELOPE_SCHEMA).write.mode("append").parquet(f"{folder}/{table}.parquet")


def payment(offset, amount, day=20, account=7, tail=""):
    value = json.dumps({"accountNo": account, "name": "a", "amount": amount, "timestamp": "x"}) + tail
    return record("txn", offset, account.to_bytes(4, "big"), value, day)


def test_text_after_the_object_is_no_transaction(spark, scratch):
    write(spark, scratch, "txn_records", [payment(1, 5), payment(2, 6, tail=" xyz"), payment(3, 7, tail='{"a":1}'),
                                          payment(4, 8, tail=",1"), payment(5, 9, tail=" \n"), payment(6, 1, tail="]")])
    assert {r.amount for r in accounts.decode_transactions(spark, scratch).collect()} == {5, 9}
    rejects = accounts.transaction_rejects(spark, scratch).collect()
    assert {(r.offset, r.reason) for r in rejects} == {(2, "json"), (3, "json"), (4, "json"), (6, "json")}


def test_text_after_the_object_is_no_post(spark, scratch):
    post = json.dumps({"id_str": "1", "text": "COVID-19", "user": {"followers_count": 20000}})
    write(spark, scratch, "post_records", [record("post", 1, None, post), record("post", 2, None, post + post)])
    assert [r.offset for r in posts.popular_posts(spark, scratch).collect()] == [1]
    assert [(r.offset, r.reason) for r in posts.post_rejects(spark, scratch).collect()] == [(2, "json")]


def test_later_loads_add_what_has_arrived_once(spark, scratch):
    write(spark, scratch, "word_lines", [record("w", 1, None, "a b", 3), record("w", 2, None, "a")])
    write(spark, scratch, "txn_records", [payment(1, 5, 3), payment(2, 6)])
    write(spark, scratch, "profile_changes", [record("p", 1, "u", "old", 3), record("p", 2, "v", "x")])
    write(spark, scratch, "post_records", [record("post", 1, None, '{"id_str":"1","text":"COVID-19"}')])
    spark.createDataFrame([], "doc_id string, document string, indexed_at timestamp").write.parquet(
        f"{scratch}/post_documents.parquet")

    def load():
        return ({r.word: r["count"] for r in words.word_count_merge(spark, scratch, f"{scratch}/w").collect()},
                [r.balance for r in accounts.balance_merge_incremental(spark, scratch, f"{scratch}/b").collect()],
                {r.user: r.profile for r in profiles.profile_snapshot_merge(spark, scratch, f"{scratch}/p").collect()},
                {r.doc_id for r in posts.index_posts_upsert(spark, scratch, f"{scratch}/i").collect()})

    assert load() == load() == ({"a": 2, "b": 1}, [11], {"u": "old", "v": "x"}, {"1"})
    write(spark, scratch, "word_lines", [record("w", 3, None, "b c", 45)])
    write(spark, scratch, "txn_records", [payment(3, 7, 2)])
    write(spark, scratch, "profile_changes", [record("p", 3, "u", "new", 45)])
    write(spark, scratch, "post_records", [record("post", 2, None, '{"id_str":"2","text":"COVID-19"}', 45)])
    assert load() == load() == ({"a": 2, "b": 2, "c": 1}, [18], {"u": "new", "v": "x"}, {"1", "2"})


def test_a_stopped_log_write_blocks_no_retry(spark, scratch):
    table = versions.BatchTable(spark, f"{scratch}/t")
    table.append(spark.range(2), 0)
    os.makedirs(f"{scratch}/t/_log/00000001-stopped/_temporary/0")
    os.makedirs(f"{scratch}/t/_log/00000001")
    again = versions.BatchTable(spark, f"{scratch}/t")
    assert again.append(spark.range(3), 1) and not again.append(spark.range(3), 1)
    assert versions.BatchTable(spark, f"{scratch}/t").read().count() == 5


def test_a_repeated_run_replaces_a_stopped_one_and_sees_new_records(spark, scratch):
    write(spark, scratch, "txn_records", [payment(1, 5), payment(2, None)])
    write(spark, scratch, "profile_changes", [record("p", 1, "u", "x", 3)])
    write(spark, scratch, "purchase_records", [record("q", 1, "u", "Pen (3)"), record("q", 2, "v", "Pen (1)")])

    def run(out):
        return ([r.balance for r in accounts.account_balance(spark, scratch, f"{out}/b").collect()],
                versions.VersionedTable(spark, f"{out}/b").read(output="rejects").count(),
                profiles.enrich_purchases_left(spark, scratch, f"{out}/e").count(),
                profiles.enrich_purchases_inner(spark, scratch, f"{out}/e").count())

    assert run(f"{scratch}/whole") == run(f"{scratch}/whole") == ([5], 1, 2, 1)
    assert len(versions.VersionedTable(spark, f"{scratch}/whole/b").entries()) == 1
    # A job stopped after its files were moved into place, before it published them.
    for table in "be":
        shutil.copytree(f"{scratch}/whole/{table}/data", f"{scratch}/stopped/{table}/data")
    assert run(f"{scratch}/stopped") == ([5], 1, 2, 1)
    write(spark, scratch, "txn_records", [payment(3, 4), payment(4, None)])
    write(spark, scratch, "purchase_records", [record("q", 3, "u", "Ink (3)")])
    assert run(f"{scratch}/whole") == run(f"{scratch}/stopped") == ([9], 2, 3, 2)


def test_item_quantity_ends_the_text(spark, scratch):
    write(spark, scratch, "purchase_records", [record("q", 1, "u", "Pen (3)"), record("q", 2, "u", "Pen (4)\n")])
    assert [(r.item, r.quantity) for r in profiles.item_totals(spark, scratch).collect()] == [("Pen", 3)]


def test_terms_ignore_case_in_any_script(spark):
    row = spark.range(1).select(text.mentions(F.lit("Das ist ÜBER alles"), ["über"]).alias("a"),
                                text.mentions(F.lit("ÜBERALL"), ["über"]).alias("b")).first()
    assert (row.a, row.b) == (True, False)


def test_index_loads_in_batches_and_keeps_rejects(spark, scratch):
    post = lambda i, more: record("post", i, None, '{"text":"COVID-19"' + more + "}")
    write(spark, scratch, "post_records", [post(i, f',"id_str":"{i % 3}","n":{i}') for i in range(5, 12)] + [post(12, "")])
    spark.createDataFrame([("0", "old", None), ("x", "old", None)], "doc_id string, document string, indexed_at timestamp"
                          ).write.parquet(f"{scratch}/post_documents.parquet")
    for more in ([], [post(13, ""), post(14, ',"id_str":"9"')]):
        if more:
            write(spark, scratch, "post_records", more)
        index = posts.index_posts_upsert(spark, scratch, f"{scratch}/i", batch_offsets=3)
        archive = posts.index_posts_append(spark, scratch, f"{scratch}/a", batch_offsets=3)
        assert {r.doc_id for r in index.collect()} == {"0", "1", "2", "x"} | ({"9"} if more else set())
        assert '"n":11' in {r.doc_id: r.document for r in index.collect()}["2"]
        assert sorted(r.doc_id for r in archive.collect()) == sorted(["0", "x", *(f"post-0-{i}" for i in range(5, 13 + len(more)))])
        rejects = versions.BatchTable(spark, f"{scratch}/i/rejects").read().collect()
        assert {(r.offset, r.reason) for r in rejects} == {(12, "id")} | ({(13, "id")} if more else set())
    assert len(posts.document_index(spark, f"{scratch}/i").entries()) == 5


def test_rejected_transactions_are_written_with_the_typed_ones(spark, scratch):
    write(spark, scratch, "txn_records", [payment(1, 5), payment(2, None)])
    assert accounts.decode_transactions(spark, scratch, f"{scratch}/out").count() == 1
    assert [(r.offset, r.reason) for r in versions.VersionedTable(spark, f"{scratch}/out").read(output="rejects").collect()] == [(2, "amount")]


def test_corrections_give_the_balance_without_retries(spark, scratch):
    rows = [payment(1, 5), payment(2, 5), payment(3, -4), payment(4, 5), payment(5, 8, account=9), payment(6, None), payment(7, None)]
    write(spark, scratch, "txn_records", rows + rows[:2])
    assert [tuple(r) for r in accounts.balance_corrections(spark, scratch).collect()] == [(7, 11, 2, -10, 1)]


def test_search_scores_match_the_formula(spark):
    texts = {"a": "Covid-19 covid news", "b": "vaccine", "c": "nothing here at all", "d": "COVID vaccine ÜBER", "e": ""}
    rows = [*((i, json.dumps({"text": t})) for i, t in texts.items()), ("f", '{"text":5}'), ("g", "covid")]
    found = posts.search_documents(spark.createDataFrame(rows, "doc_id string, document string"), ["covid vaccine", "über", "zzz"])
    split = {i: t.lower().replace("-", " ").split() for i, t in texts.items()}
    mean = sum(map(len, split.values())) / len(split)
    want = []
    for search in ("covid vaccine", "über"):
        scores = {}
        for term in search.split():
            n = sum(term in w for w in split.values())
            for i, w in split.items():
                if f := w.count(term):
                    scores[i] = scores.get(i, 0) + math.log(1 + (5 - n + 0.5) / (n + 0.5)) * f / (
                        f + 1.2 * (0.25 + 0.75 * len(w) / mean))
        order = sorted(scores, key=lambda i: (-round(scores[i], 6), i))
        want += [(search, k, i, round(scores[i], 6)) for k, i in enumerate(order, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
