"""Profile changelog and purchase jobs: latest-value tables, as-of and
snapshot enrichment, and per-user summaries.

Keys and values are read as UTF-8 and keys compare exactly.  A null profile
value deletes the user; an empty value is an empty profile; profile records
with a null key are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions import text
from recordflow.operators import joins, scan, tables
from recordflow.session import new_run_dir
from recordflow.sources import logs, versions

PROFILE_TABLE = "profile_changes"
PURCHASE_TABLE = "purchase_records"


def keyed_text(df: DataFrame, key_name: str, value_name: str) -> DataFrame:
    """Envelope records with key and value as UTF-8 text."""
    return df.withColumn(key_name, text.utf8(F.col("key"))).withColumn(value_name, text.utf8(F.col("value")))


def profile_changes(spark: SparkSession, folder: str, dedup: bool = False) -> DataFrame:
    """Profile records with a non-null key, as text; with ``dedup`` one per
    position (copies are dropped on the raw bytes, before decoding)."""
    rows = logs.read_log_table(spark, folder, PROFILE_TABLE).filter(F.col("key").isNotNull())
    if dedup:
        rows = logs.distinct_records(rows, "timestamp", "key", "value")
    return keyed_text(rows, "user", "profile")


def purchases(spark: SparkSession, folder: str, dedup: bool = False) -> DataFrame:
    """Purchase records with a non-null key and value, as text; with
    ``dedup`` one per position."""
    rows = logs.read_log_table(spark, folder, PURCHASE_TABLE).filter(
        F.col("key").isNotNull() & F.col("value").isNotNull())
    if dedup:
        rows = logs.distinct_records(rows, "timestamp", "key", "value")
    return keyed_text(rows, "user", "purchase")


def latest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current profile, deletions applied."""
    return tables.latest_by_key(profile_changes(spark, folder), ["user"], "profile")


def deleted_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose last record is a deletion, with when it happened."""
    rows = profile_changes(spark, folder, dedup=True)
    last = F.max_by(F.struct("profile", "timestamp", "partition", "offset"),
                    F.struct(*[F.col(c) for c in logs.LOG_ORDER]))
    per_user = rows.groupBy("user").agg(last.alias("_l"), F.count_if(F.col("profile").isNotNull()).alias("versions"))
    return per_user.filter(F.col("_l.profile").isNull()).select(
        "user", F.col("_l.timestamp").alias("deleted_at"), F.col("_l.partition").alias("partition"),
        F.col("_l.offset").alias("offset"), "versions")


def profile_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: updates, deletions, repeated values, first and last change, live."""
    rows = tables.ordered_by_key(profile_changes(spark, folder), ["user"])
    prev = joins.previous_value(rows, ["user"], F.col("value"), "_prev")
    repeat = F.col("value").isNotNull() & F.col("_prev").isNotNull() & (F.col("value") == F.col("_prev.v"))
    last = F.max_by(F.col("value").isNotNull(), F.struct(*[F.col(c) for c in logs.LOG_ORDER]))
    return prev.groupBy("user").agg(
        F.count_if(F.col("value").isNotNull()).alias("updates"),
        F.count_if(F.col("value").isNull()).alias("deletes"),
        F.count_if(repeat).alias("repeats"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        last.alias("live"))


def enriched_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the buyer's profile as it stood when the purchase arrived."""
    return joins.lookup_join_asof(profile_changes(spark, folder), purchases(spark, folder))


def publish_enrichment(spark: SparkSession, folder: str, out_dir: str | None = None) -> versions.VersionedTable:
    """Write every purchase with its profile, and those that found one as the output
    ``inner``, to one version of the table in ``out_dir``: readers see both or neither."""
    sources = [logs.read_log_table(spark, folder, table) for table in ("profile_changes", "purchase_records")]
    return versions.publish(spark, lambda: enriched_purchases(spark, folder), out_dir, "enrichment", sources,
                            inner=lambda rows: rows.filter(F.col("profile").isNotNull()))


def enrich_purchases_left(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The published left output: each purchase with its as-of profile or null."""
    return publish_enrichment(spark, folder, out_dir).read()


def enrich_purchases_inner(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The published inner output: purchases whose buyer had a live profile."""
    return publish_enrichment(spark, folder, out_dir).read(output="inner")


def lookup_join_snapshot_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with the buyer's final profile (null when none)."""
    final = latest_profiles(spark, folder)
    return joins.lookup_join(purchases(spark, folder, dedup=True), final, "left")


def lookup_join_snapshot_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose buyer has a final profile, with it."""
    final = latest_profiles(spark, folder)
    return joins.lookup_join(purchases(spark, folder, dedup=True), final, "inner")


def enrichment_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: purchases, misses, and why they missed (before the first
    profile or after a deletion), and whether the buyer never had a profile."""
    rows = joins.asof_rows(profile_changes(spark, folder), purchases(spark, folder))
    before_first = F.col("_state").isNull()
    after_delete = F.col("_state").isNotNull() & F.col("_state.v").isNull()
    per_user = rows.groupBy("user").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(before_first | after_delete).alias("misses"),
        F.count_if(before_first).alias("before_first"),
        F.count_if(after_delete).alias("after_delete"))
    has_profile = (profile_changes(spark, folder).groupBy("user")
                   .agg(F.max(F.col("profile").isNotNull()).alias("_has")))
    return (per_user.join(has_profile, "user", "left")
            .withColumn("never", F.when(F.coalesce(F.col("_has"), F.lit(False)), 0).otherwise(1).cast("int"))
            .drop("_has"))


def purchases_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase records per buyer key."""
    return (purchases(spark, folder, dedup=True).groupBy("user")
            .agg(F.count(F.lit(1)).alias("purchases")))


def bought_items(rows: DataFrame) -> DataFrame:
    """Purchases whose text reads ``Item name (qty)``, with ``item`` and ``qty``."""
    pattern = r"(?s)^(.*) \(([0-9]+)\)\z"
    return (rows.filter(F.col("purchase").rlike(pattern))
            .withColumn("item", F.regexp_extract("purchase", pattern, 1))
            .withColumn("qty", F.regexp_extract("purchase", pattern, 2).try_cast("bigint")))


def sales(rows: DataFrame, *by: str) -> DataFrame:
    """Purchases, total quantity (null beyond 64 bits) and distinct buyers of bought items per ``by``."""
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("purchases"),
                                 F.sum(F.col("qty").cast("decimal(20,0)")).try_cast("bigint").alias("quantity"),
                                 F.count_distinct("user").alias("buyers"))


def item_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, total quantity and distinct buyers per item."""
    return sales(bought_items(purchases(spark, folder, dedup=True)), "item")


def profile_field(profile, name: str) -> F.Column:
    """The value of the first ``name=value`` field of a comma-separated profile."""
    found = F.filter(F.split(profile, ",", -1), lambda f: f.startswith(f"{name}="))
    return F.substr(F.get(found, F.lit(0)), F.lit(len(name) + 2))


def sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per city, customer tier and item, by the profile each buyer had at the
    time of the purchase; city and tier are null where that profile lacks them."""
    rows = bought_items(enriched_purchases(spark, folder))
    return sales(rows.withColumns({"city": profile_field(F.col("profile"), "City"),
                                   "tier": profile_field(F.col("profile"), "Tier")}), "city", "tier", "item")


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which profile each user had from when to when.

    A change is a record that sets another value than the one in force, or deletes
    it.  Changes are numbered per user, and each version ends at the time of the
    change numbered one higher, so no step holds all records of a user.
    """
    changes = profile_changes(spark, folder).select(*logs.POSITION, "timestamp", "user", "profile")
    rows = joins.previous_value(tables.ordered_by_key(changes, ["user"]), ["user"], F.col("profile"), "_before")
    changed = rows.filter(~F.col("profile").eqNullSafe(F.col("_before.v")))
    numbered = scan.running_sums(changed, ["user"], logs.LOG_ORDER, {
        "_n": F.lit(1).cast("bigint"), "version": F.col("profile").isNotNull().cast("bigint")})
    ends = numbered.select("user", (F.col("_n") - 1).alias("_n"), F.col("timestamp").alias("valid_to"))
    return (numbered.filter(F.col("profile").isNotNull()).join(ends, ["user", "_n"], "left")
            .select("user", "version", "profile", F.col("timestamp").alias("valid_from"), "valid_to"))


def recommend_items(spark: SparkSession, folder: str, count: int = 3) -> DataFrame:
    """Up to ``count`` items that a buyer hasn't bought, by what buyers of the same items bought.

    Two items are as similar as the buyers they share over the root of the product
    of their buyers; an item scores the sum of its similarities to what was bought.
    """
    bought = scan.materialize(bought_items(purchases(spark, folder)).select("user", "item").distinct())
    buyers = bought.groupBy("item").agg(F.count("*").alias("buyers"))
    both = (bought.join(bought.withColumnRenamed("item", "other"), "user").filter(F.col("item") != F.col("other"))
            .groupBy("item", "other").agg(F.count("*").alias("shared")))
    similar = (both.join(buyers, "item").join(buyers.select(F.col("item").alias("other"), F.col("buyers").alias("_b")),
                                              "other")
               .select("item", "other", (F.col("shared") / F.sqrt(F.col("buyers") * F.col("_b"))).alias("similarity")))
    scores = (bought.join(similar, "item").groupBy("user", F.col("other").alias("item"))
              .agg(F.round(F.sum("similarity"), 6).alias("score"))
              .join(bought, ["user", "item"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return scores.withColumn("rank", rank).filter(F.col("rank") <= count).select("user", "rank", "item", "score")


def erase_deleted_users(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Both topics without the records of users whose profile is deleted, as erasure demands.

    The deletion itself stays, so that readers of the new topics drop the user too.
    Each topic becomes a new version of a table in ``out_dir``, named as the one it was
    read from; the table ``erased`` gets the number of erased records per topic.
    """
    out_dir = out_dir or new_run_dir(spark, "erased-users")
    changes = logs.read_log_table(spark, folder, PROFILE_TABLE)
    gone = (tables.latest_changes(changes.filter(F.col("key").isNotNull()), ["key"], "value")
            .filter(F.col("value").isNull())
            .select("key", F.struct("partition", "offset").alias("_deletion")))
    kept, erased = [], []
    for name in (PROFILE_TABLE, PURCHASE_TABLE):
        rows = logs.distinct_records(logs.read_log_table(spark, folder, name)).join(gone, "key", "left")
        stays = F.col("_deletion").isNull()
        if name == PROFILE_TABLE:
            stays = stays | (F.struct("partition", "offset") == F.col("_deletion"))
        table = versions.VersionedTable(spark, f"{out_dir}/{name}")
        table.commit(rows.filter(stays).select(*logs.ENVELOPE_COLUMNS))
        kept.append(table.read())
        erased.append(rows.filter(~stays).groupBy("topic").agg(F.count("*").alias("erased")))
    versions.VersionedTable(spark, f"{out_dir}/erased").commit(erased[0].unionByName(erased[1]))
    return kept[0].unionByName(kept[1])


def profile_snapshot_merge(spark: SparkSession, folder: str, table_dir: str | None = None,
                           cutoff: str = "2026-06-15T00:00:00Z") -> DataFrame:
    """Upsert profile changes at or after ``cutoff`` into the profile table
    stored at the cut-off, deletions included. A later call adds the changes that have arrived since."""
    table = versions.VersionedTable(spark, table_dir or new_run_dir(spark, "profiles"))
    versions.keep_current(table, profile_changes(spark, folder), cutoff,
                          lambda changes: tables.latest_by_key(changes, ["user"], "profile"),
                          lambda stored, changes: tables.upsert_latest(stored, changes, ["user"], "profile"))
    return table.read().select("user", "profile", "partition", "offset", "timestamp")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return.  Keys and values are decoded as UTF-8.

PROFILE_RECORDS_SQL = """
WITH prof AS (SELECT DISTINCT partition, "offset", "timestamp", decode("key") AS "user", decode("value") AS profile
              FROM profile_changes WHERE "key" IS NOT NULL),
last_prof AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "user"
                                       ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn FROM prof)
              WHERE rn = 1),
buys AS (SELECT DISTINCT partition, "offset", "timestamp", decode("key") AS "user", decode("value") AS purchase
         FROM purchase_records WHERE "key" IS NOT NULL AND "value" IS NOT NULL)
"""

LATEST_PROFILES_SQL = PROFILE_RECORDS_SQL + """
SELECT "user", profile, partition, "offset", "timestamp" FROM last_prof WHERE profile IS NOT NULL
"""

DELETED_USERS_SQL = PROFILE_RECORDS_SQL + """
SELECT l."user", l."timestamp" AS deleted_at, l.partition, l."offset",
       (SELECT count(*) FROM prof p WHERE p."user" = l."user" AND p.profile IS NOT NULL) AS versions
FROM last_prof l WHERE l.profile IS NULL
"""

PURCHASES_PER_USER_SQL = PROFILE_RECORDS_SQL + """
SELECT "user", count(*) AS purchases FROM buys GROUP BY "user"
"""

ITEM_TOTALS_SQL = PROFILE_RECORDS_SQL + """
SELECT regexp_extract(purchase, '^(.*) \\(([0-9]+)\\)$', 1) AS item, count(*) AS purchases,
       CAST(sum(CAST(regexp_extract(purchase, '^(.*) \\(([0-9]+)\\)$', 2) AS BIGINT)) AS BIGINT) AS quantity,
       count(DISTINCT "user") AS buyers
FROM buys WHERE regexp_matches(purchase, '^(.*) \\(([0-9]+)\\)$') GROUP BY 1
"""

SNAPSHOT_JOIN_SQL = PROFILE_RECORDS_SQL + """
SELECT b.partition, b."offset", b."user", b.purchase, l.profile,
       CASE WHEN l.profile IS NOT NULL THEN 'User Details: ' || l.profile || ' Purchase Details: ' || b.purchase
            ELSE ' Purchase Details: ' || b.purchase END AS joined
FROM buys b LEFT JOIN (SELECT * FROM last_prof WHERE profile IS NOT NULL) l ON b."user" = l."user"
"""

LOOKUP_JOIN_SNAPSHOT_LEFT_SQL = SNAPSHOT_JOIN_SQL
LOOKUP_JOIN_SNAPSHOT_INNER_SQL = "SELECT * FROM (" + SNAPSHOT_JOIN_SQL + ") WHERE profile IS NOT NULL"

ENRICH_PURCHASES_LEFT_SQL = PROFILE_RECORDS_SQL + """
, merged AS (
  SELECT partition, "offset", "timestamp", 0 AS side, "user", {'v': profile} AS ver, NULL AS purchase FROM prof
  UNION ALL
  SELECT partition, "offset", "timestamp", 1 AS side, "user", NULL AS ver, purchase FROM buys),
scanned AS (
  SELECT *, last_value(ver IGNORE NULLS) OVER (PARTITION BY "user" ORDER BY "timestamp", side, partition, "offset"
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state
  FROM merged)
SELECT partition, "offset", "user", purchase, state.v AS profile,
       CASE WHEN state.v IS NOT NULL THEN 'User Details: ' || state.v || ' Purchase Details: ' || purchase
            ELSE ' Purchase Details: ' || purchase END AS joined
FROM scanned WHERE side = 1
"""

ENRICH_PURCHASES_INNER_SQL = "SELECT * FROM (" + ENRICH_PURCHASES_LEFT_SQL + ") WHERE profile IS NOT NULL"

SALES_BY_CITY_SQL = """
SELECT nullif(regexp_extract(',' || profile, ',City=([^,]*)', 0), '')[7:] AS city,
       nullif(regexp_extract(',' || profile, ',Tier=([^,]*)', 0), '')[7:] AS tier,
       regexp_extract(purchase, '^(.*) \\(([0-9]+)\\)$', 1) AS item, count(*) AS purchases,
       CAST(sum(CAST(regexp_extract(purchase, '^(.*) \\(([0-9]+)\\)$', 2) AS BIGINT)) AS BIGINT) AS quantity,
       count(DISTINCT "user") AS buyers
FROM (""" + ENRICH_PURCHASES_LEFT_SQL + """) WHERE regexp_matches(purchase, '^(.*) \\(([0-9]+)\\)$') GROUP BY ALL
"""

PROFILE_HISTORY_SQL = PROFILE_RECORDS_SQL + """
, changes AS (
  SELECT *, lead("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp", partition, "offset") AS valid_to
  FROM (SELECT *, lag(profile) OVER (PARTITION BY "user" ORDER BY "timestamp", partition, "offset") AS before FROM prof)
  WHERE profile IS DISTINCT FROM before)
SELECT "user", row_number() OVER (PARTITION BY "user" ORDER BY "timestamp", partition, "offset") AS version, profile,
       "timestamp" AS valid_from, valid_to
FROM changes WHERE profile IS NOT NULL
"""

RECOMMEND_ITEMS_SQL = PROFILE_RECORDS_SQL + """
, bought AS (SELECT DISTINCT "user", regexp_extract(purchase, '^(.*) \\(([0-9]+)\\)$', 1) AS item
             FROM buys WHERE regexp_matches(purchase, '^(.*) \\(([0-9]+)\\)$')),
buyers AS (SELECT item, count(*) AS n FROM bought GROUP BY item),
alike AS (SELECT a.item, b.item AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS s
            FROM bought a JOIN bought b ON a."user" = b."user" AND a.item != b.item
            JOIN buyers x ON x.item = a.item JOIN buyers y ON y.item = b.item GROUP BY ALL),
scores AS (SELECT b."user", s.other AS item, round(sum(s.s), 6) AS score FROM bought b JOIN alike s USING (item)
           WHERE NOT EXISTS (SELECT 1 FROM bought h WHERE h."user" = b."user" AND h.item = s.other) GROUP BY ALL)
SELECT * FROM (SELECT "user", row_number() OVER (PARTITION BY "user" ORDER BY score DESC, item) AS rank, item, score
               FROM scores) WHERE rank <= 3
"""

ERASE_DELETED_USERS_SQL = """
WITH gone AS (
  SELECT "key", arg_max({'p': partition, 'o': "offset"}, ("timestamp", partition, "offset")) AS deletion
  FROM profile_changes WHERE "key" IS NOT NULL
  GROUP BY "key" HAVING arg_max({'v': "value"}, ("timestamp", partition, "offset")).v IS NULL)
SELECT DISTINCT r.topic, r.partition, r."offset", r."timestamp", r.timestampType, r."key", r."value"
FROM (SELECT *, true AS changelog FROM profile_changes UNION ALL SELECT *, false FROM purchase_records) r
LEFT JOIN gone g ON r."key" = g."key"
WHERE g."key" IS NULL OR (changelog AND r.partition = deletion.p AND r."offset" = deletion.o)
"""
