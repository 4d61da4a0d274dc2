"""Every batch job against its record-at-a-time model, on the small tables
and on the odd tables (nulls, copies, repeated keys, malformed payloads)."""

import datetime as dt
import os

import pytest

from recordflow.operators import scan
from recordflow.plans import accounts, colours, consumers, logs, posts, profiles, words
from tests import brute
from tests.conftest import data_root

CUTOFF = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)
REPLAY_START = dt.datetime(2026, 6, 20, tzinfo=dt.timezone.utc)


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def null_safe(t):
    return [(True, 0) if v is None else (False, v) for v in t]


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=null_safe)


def model(seq):
    return sorted((tuple(norm(v) for v in t) for t in seq), key=null_safe)


def drop_last(seq):
    return [t[:-1] for t in seq]


CASES = {
    "word_count": (words.word_count, brute.word_count),
    "tokenize_lines": (words.tokenize_lines, brute.tokenize_lines),
    "preference_count": (colours.preference_count, brute.preference_count),
    "preference_count_as_of": (colours.preference_count_as_of, lambda f: brute.preference_count(f, CUTOFF)),
    "preference_count_changelog": (colours.preference_count_changelog, lambda f: drop_last(brute.preference_changelog(f))),
    "parse_colour_pairs": (colours.parse_colour_pairs, brute.colour_pairs),
    "colour_switches": (colours.colour_switches, brute.colour_switches),
    "colour_daily_moves": (colours.colour_daily_moves, brute.colour_daily_moves),
    "account_balance": (accounts.account_balance, brute.account_balance),
    "balance_as_of": (accounts.balance_as_of,
                      lambda f: [(a, c, b, n, t) for a, c, n, b, t in brute.account_balance(f, CUTOFF)]),
    "decode_transactions": (accounts.decode_transactions, lambda f: [
        (t["partition"], t["offset"], t["timestamp"], t["account"], t["account_no"], t["name"], t["amount"],
         t["event_time"]) for t in brute.valid_transactions(f)]),
    "transaction_rejects": (accounts.transaction_rejects, brute.transaction_rejects),
    "encode_balances": (accounts.encode_balances, lambda f: [brute.encode_balance(r) for r in brute.account_balance(f)]),
    "running_balance": (accounts.running_balance, lambda f: drop_last(brute.running_balance(f))),
    "overdrawn_accounts": (accounts.overdrawn_accounts, brute.overdrawn_accounts),
    "late_payload_transactions": (accounts.late_payload_transactions, brute.late_payload_transactions),
    "name_changes": (accounts.name_changes, brute.name_changes),
    "account_key_mismatch": (accounts.account_key_mismatch, brute.account_key_mismatch),
    "daily_account_totals": (accounts.daily_account_totals, brute.daily_account_totals),
    "top_accounts_by_turnover": (accounts.top_accounts_by_turnover, brute.top_accounts_by_turnover),
    "balance_merge_incremental": (accounts.balance_merge_incremental,
                                  lambda f: [(a, c, b, n, t) for a, c, n, b, t in brute.account_balance(f)]),
    "latest_profiles": (profiles.latest_profiles, brute.latest_profiles),
    "profile_snapshot_merge": (profiles.profile_snapshot_merge, brute.latest_profiles),
    "deleted_users": (profiles.deleted_users, brute.deleted_users),
    "profile_activity": (profiles.profile_activity, brute.profile_activity),
    "enrich_purchases_left": (profiles.enrich_purchases_left, brute.enrich_left),
    "enrich_purchases_inner": (profiles.enrich_purchases_inner, lambda f: [r for r in brute.enrich_left(f) if r[4] is not None]),
    "lookup_join_snapshot_left": (profiles.lookup_join_snapshot_left, lambda f: brute.snapshot_join(f, False)),
    "lookup_join_snapshot_inner": (profiles.lookup_join_snapshot_inner, lambda f: brute.snapshot_join(f, True)),
    "enrichment_misses": (profiles.enrichment_misses, brute.enrichment_misses),
    "purchases_per_user": (profiles.purchases_per_user, brute.purchases_per_user),
    "item_totals": (profiles.item_totals, brute.item_totals),
    "popular_posts": (posts.popular_posts, brute.popular_posts),
    "filter_followers": (posts.filter_followers, brute.filter_followers),
    "filter_terms": (posts.filter_terms, brute.filter_terms),
    "flatten_hashtags": (posts.flatten_hashtags, brute.flatten_hashtags),
    "hashtag_counts": (posts.hashtag_counts, brute.hashtag_counts),
    "author_reach": (posts.author_reach, brute.author_reach),
    "term_mentions_daily": (posts.term_mentions_daily, brute.term_mentions_daily),
    "post_edits": (posts.post_edits, brute.post_edits),
    "distinct_posts": (posts.distinct_posts, brute.distinct_posts),
    "post_rejects": (posts.post_rejects, brute.post_rejects),
    "index_posts_upsert": (posts.index_posts_upsert, brute.index_posts_upsert),
    "index_posts_append": (posts.index_posts_append, brute.index_posts_append),
    "index_changes": (posts.index_changes, brute.index_changes),
    "duplicate_positions": (logs.duplicate_positions, brute.duplicate_positions),
    "observe_log": (logs.observe_log, brute.observe_log),
    "offset_gaps": (logs.offset_gaps, brute.offset_gaps),
    "late_records": (logs.late_records, brute.late_records),
    "hourly_topic_volume": (logs.hourly_topic_volume, brute.hourly_topic_volume),
    "hot_keys": (logs.hot_keys, brute.hot_keys),
    "replay_log": (logs.replay_log, brute.replay_log),
    "replay_from_time": (logs.replay_from_time, lambda f: brute.replay_from_time(f, REPLAY_START)),
    "resume_positions": (consumers.resume_positions, brute.resume_positions),
    "consumer_lag": (consumers.consumer_lag, brute.consumer_lag),
    "commit_rewinds": (consumers.commit_rewinds, brute.commit_rewinds),
    "unconsumed_transactions": (consumers.unconsumed_transactions, brute.unconsumed_transactions),
}


def folders():
    root = data_root()
    return [p for p in (os.path.join(root, "odd"), os.path.join(root, "sf0.001")) if os.path.isdir(p)]


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_model(spark, name, folder):
    job, reference = CASES[name]
    assert rows(job(spark, folder)) == model(reference(folder))


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_read_log_and_redeliveries(spark, folder):
    got = rows(logs.read_log(spark, folder), ["topic", "partition", "offset"])
    assert got == sorted({(r["topic"], r["partition"], r["offset"]) for r in brute.all_rows(folder)})
    got = rows(logs.drop_redeliveries(spark, folder), ["topic", "partition", "offset"])
    assert got == brute.drop_redeliveries(folder)


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_word_rankings_and_sketches(spark, folder):
    exact = dict(brute.word_count(folder))
    top = rows(words.top_words(spark, folder))
    ranked = sorted(exact.items(), key=lambda kv: (-kv[1], [ord(c) for c in kv[0]]))[:100]
    assert top == [(i + 1, w, c) for i, (w, c) in enumerate(ranked)]
    total = sum(exact.values())
    freq = dict(rows(words.frequent_words_approx(spark, folder)))
    assert all(w in freq for w, c in exact.items() if c >= 0.001 * total)
    assert all(exact[w] >= 0.0009 * total and abs(c - exact[w]) <= 0.0001 * total for w, c in freq.items())
    per_part = {}
    for p, o, _, w in brute.tokenize_lines(folder):
        per_part.setdefault(p, set()).add(w)
    per_part[None] = set(exact)
    for p, est in rows(words.approx_distinct_words(spark, folder)):
        true = len(per_part[p])
        assert est == true if true <= 100 else abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_daily_sketches(spark, folder):
    valid = brute.valid_transactions(folder)
    by_day = {}
    for t in valid:
        by_day.setdefault(t["timestamp"].date(), []).append(t)
    for day, est in rows(accounts.approx_active_accounts_daily(spark, folder)):
        true = len({t["account"] for t in by_day[day]})
        assert est == true if true <= 100 else abs(est - true) <= 0.05 * true
    for day, n, p50, p99 in rows(accounts.amount_quantiles_daily(spark, folder)):
        amounts = sorted(t["amount"] for t in by_day[day])
        assert n == len(amounts)
        for q, got in ((0.5, p50), (0.99, p99)):
            target = -(-int(q * 1000) * n // 1000)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_republish_by_id_properties(spark, folder, scratch):
    out = rows(posts.republish_posts_by_id(spark, folder, os.path.join(scratch, "by-id")))
    source = {(r["partition"], r["offset"]): r for r in brute.post_rows(folder) if r["doc"] is not None}
    assert sorted((s_p, s_o) for s_p, s_o, *_ in out) == sorted(source)
    by_partition, key_partition, key_rows = {}, {}, {}
    for s_p, s_o, p, o, key, value in out:
        src = source[(s_p, s_o)]
        assert key == src["id_str"] and value == src["value_text"] and 0 <= p < 8
        by_partition.setdefault(p, []).append(o)
        if key is not None:
            assert key_partition.setdefault(key, p) == p
            key_rows.setdefault(key, []).append((o, brute.order_key(src)))
    assert all(sorted(offs) == list(range(len(offs))) for offs in by_partition.values())
    assert all([k for _, k in sorted(v)] == sorted(k for _, k in v) for v in key_rows.values())


def test_a_long_partition_is_scanned_in_short_ranges(spark, monkeypatch):
    """Records and the commit are made up for the test."""
    records = spark.range(200_000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp")
    commits = spark.sql("SELECT 'g' AS group_id, 't' AS topic, 0 AS partition, 150000L AS committed_offset, timestamp_seconds(200000) AS commit_ts")
    carry, longest = scan.carry_last, []

    def noted(df, keys, *rest):
        longest.append(df.groupBy(*keys, scan.CHUNK).count().agg({"count": "max"}).first()[0])
        return carry(df, keys, *rest)

    monkeypatch.setattr(scan, "carry_last", noted)
    assert consumers.processed_times(records, commits).filter("processed_at IS NOT NULL").count() == 150_000
    assert longest[0] < 70_000
