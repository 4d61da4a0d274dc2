"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from recordflow.plans import colours, consumers, logs, profiles
from tests.test_jobs import folders, model, rows

TABLES = ["txn_records", "word_lines", "colour_lines", "profile_changes", "purchase_records", "post_records",
          "offset_commits", "restored_commits", "post_documents"]

CASES = {
    "read_log": (logs.read_log, logs.READ_LOG_SQL),
    "replay_log": (logs.replay_log, logs.REPLAY_LOG_SQL),
    "duplicate_positions": (logs.duplicate_positions, logs.DUPLICATE_POSITIONS_SQL),
    "observe_log": (logs.observe_log, logs.OBSERVE_LOG_SQL),
    "offset_gaps": (logs.offset_gaps, logs.OFFSET_GAPS_SQL),
    "late_records": (logs.late_records, logs.LATE_RECORDS_SQL),
    "hourly_topic_volume": (logs.hourly_topic_volume, logs.HOURLY_TOPIC_VOLUME_SQL),
    "hot_keys": (logs.hot_keys, logs.HOT_KEYS_SQL),
    "drop_redeliveries": (logs.drop_redeliveries, logs.DROP_REDELIVERIES_SQL),
    "resume_positions": (consumers.resume_positions, consumers.RESUME_POSITIONS_SQL),
    "consumer_lag": (consumers.consumer_lag, consumers.CONSUMER_LAG_SQL),
    "commit_rewinds": (consumers.commit_rewinds, consumers.COMMIT_REWINDS_SQL),
    "unconsumed_transactions": (consumers.unconsumed_transactions, consumers.UNCONSUMED_TRANSACTIONS_SQL),
    "offset_commit_audit": (consumers.offset_commit_audit, consumers.OFFSET_COMMIT_AUDIT_SQL),
    "processing_delays": (consumers.processing_delays, consumers.PROCESSING_DELAYS_SQL),
    "sales_by_city": (profiles.sales_by_city, profiles.SALES_BY_CITY_SQL),
    "profile_history": (profiles.profile_history, profiles.PROFILE_HISTORY_SQL),
    "recommend_items": (profiles.recommend_items, profiles.RECOMMEND_ITEMS_SQL),
    "erase_deleted_users": (profiles.erase_deleted_users, profiles.ERASE_DELETED_USERS_SQL),
    "latest_profiles": (profiles.latest_profiles, profiles.LATEST_PROFILES_SQL),
    "deleted_users": (profiles.deleted_users, profiles.DELETED_USERS_SQL),
    "purchases_per_user": (profiles.purchases_per_user, profiles.PURCHASES_PER_USER_SQL),
    "item_totals": (profiles.item_totals, profiles.ITEM_TOTALS_SQL),
    "lookup_join_snapshot_left": (profiles.lookup_join_snapshot_left, profiles.LOOKUP_JOIN_SNAPSHOT_LEFT_SQL),
    "lookup_join_snapshot_inner": (profiles.lookup_join_snapshot_inner, profiles.LOOKUP_JOIN_SNAPSHOT_INNER_SQL),
    "enrich_purchases_left": (profiles.enrich_purchases_left, profiles.ENRICH_PURCHASES_LEFT_SQL),
    "enrich_purchases_inner": (profiles.enrich_purchases_inner, profiles.ENRICH_PURCHASES_INNER_SQL),
    "parse_colour_pairs": (colours.parse_colour_pairs, colours.PARSE_COLOUR_PAIRS_SQL),
    "preference_count": (colours.preference_count, colours.PREFERENCE_COUNT_SQL),
    "preference_count_as_of": (colours.preference_count_as_of, colours.PREFERENCE_COUNT_AS_OF_SQL),
}


def run_sql(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    assert rows(job(spark, folder)) == model(run_sql(folder, sql))
