"""Properties: splitting rules on generated text, codec round trips, and
invariants between jobs; plus plan checks for the batch jobs."""

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.functions import binary, text
from recordflow.plans import accounts, colours, consumers, logs, posts, profiles, words
from tests.conftest import data_root
from tests.test_jobs import rows

BLANKS = "[ \t\n\x0b\x0c\r]+"
LINES = st.lists(st.text(alphabet=" \t\x0b\x0c\r\n\xa0ab,.Ä", max_size=12), min_size=1, max_size=40)


def java_words(line):
    stripped = re.sub(BLANKS + r"\Z", "", line)
    if stripped == "" and line != "":
        return []
    return re.split(BLANKS, stripped)


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_split_words_matches_java_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r.i: list(r.w) for r in df.select("i", text.split_words(F.col("s")).alias("w")).collect()}
    assert got == {i: java_words(s) for i, s in enumerate(lines)}


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_comma_fields_match_java_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r.i: list(r.f) for r in df.select("i", text.comma_fields(F.col("s")).alias("f")).collect()}
    assert got == {i: re.sub(r",+\Z", "", s).split(",") for i, s in enumerate(lines)}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-(2 ** 31), 2 ** 31 - 1), min_size=1, max_size=30),
       st.lists(st.integers(-(2 ** 63), 2 ** 63 - 1), min_size=1, max_size=30))
def test_integer_codecs_round_trip(spark, ints, longs):
    df = spark.createDataFrame([(i,) for i in ints], "x int")
    back = df.select(binary.decode_int32(binary.encode_int32(F.col("x"))).alias("y"),
                     binary.encode_int32(F.col("x")).alias("b")).collect()
    assert [r.y for r in back] == ints
    assert [bytes(r.b) for r in back] == [i.to_bytes(4, "big", signed=True) for i in ints]
    dl = spark.createDataFrame([(i,) for i in longs], "x long")
    assert [r.y for r in dl.select(binary.decode_int64(binary.encode_int64(F.col("x"))).alias("y")).collect()] == longs


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


def test_last_running_balance_equals_balance(spark, folder):
    run = accounts.running_balance(spark, folder)
    last = run.groupBy("account").agg(F.max_by(F.struct("count", "balance"), "count").alias("l"))
    got = rows(last.select("account", "l.count", "l.balance"))
    assert got == rows(accounts.account_balance(spark, folder).select("account", "count", "balance"))


def test_colour_counts_sum_to_users(spark, folder):
    total = sum(c for _, c in rows(colours.preference_count(spark, folder)))
    users = colours.parse_colour_pairs(spark, folder).select("user").distinct().count()
    assert total == users


def test_decoded_and_rejected_cover_every_record(spark, folder):
    decoded = accounts.decode_transactions(spark, folder).select("partition", "offset")
    rejected = accounts.transaction_rejects(spark, folder).select("partition", "offset")
    both = rows(decoded.unionByName(rejected))
    assert both == sorted(set(both))
    assert len(both) == logs.read_log(spark, folder).filter("topic = 'bank-transactions'").count()


PLAN_JOBS = [words.word_count, words.top_words, colours.preference_count, colours.preference_count_changelog,
             accounts.account_balance, accounts.running_balance, accounts.top_accounts_by_turnover,
             profiles.enrich_purchases_left, profiles.lookup_join_snapshot_left, posts.popular_posts,
             posts.distinct_posts, logs.late_records, logs.offset_gaps, logs.hot_keys, consumers.consumer_lag]


def bracket_groups(line):
    """Top-level [...] groups of a plan line."""
    groups, depth, start = [], 0, None
    for i, ch in enumerate(line):
        if ch == "[":
            depth += 1
            if depth == 1:
                start = i
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(line[start + 1:i])
    return groups


def unpartitioned_windows(plan):
    """Window operators printed without partition keys (expressions, order only)."""
    return [line for line in plan.splitlines()
            if re.search(r"[+-] Window \[", line) and len(bracket_groups(line.split("Window", 1)[1])) < 3]


@pytest.mark.parametrize("job", PLAN_JOBS, ids=lambda j: j.__name__)
def test_batch_plans_stay_in_the_jvm(spark, folder, job, capsys):
    job(spark, folder).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "ArrowEval" not in plan
    # A window without partition keys may only rank an already limited top-k.
    assert not unpartitioned_windows(plan) or "TakeOrderedAndProject" in plan


def test_window_check_sees_unpartitioned_windows(spark, folder, capsys):
    words.top_words(spark, folder).explain()
    assert unpartitioned_windows(capsys.readouterr().out)
