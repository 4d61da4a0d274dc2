"""Post-feed jobs: term and follower filters, hashtags, authors, redeliveries,
rejects and the document index.

A post is a UTF-8 JSON object.  It is readable when it is well-formed and has
no repeated field name at any depth.  The tracked term matches as a literal,
case ignored, when no letter (any script), digit or underscore touches it.
Followers are ``user.followers_count``: an integer as is, an integer string as
its value, a fraction cut toward zero, and 0 otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions import utc_day
from recordflow.functions import json, text
from recordflow.operators import records, scan
from recordflow.session import new_run_dir
from recordflow.sources import logs, sinks, versions

POST_TABLE = "post_records"
TRACKED_TERMS = ["COVID-19"]
FOLLOWER_THRESHOLD = 10000


def post_fields(df: DataFrame, terms=TRACKED_TERMS) -> DataFrame:
    """Envelope records with the post's fields decoded.

    The value is parsed once and each field extracted once, inside a
    generator, so later filters on the fields cannot be pushed down into
    copies of the parse.
    """
    parsed = records.json_value(df, "doc")
    d = F.col("doc")
    pieces = F.struct(
        text.utf8(F.col("value")).alias("value_text"),
        json.text_field(d, "$.text").alias("text"),
        json.text_field(d, "$.id_str").alias("id_str"),
        json.text_field(d, "$.user.id_str").alias("author"),
        json.text_field(d, "$.user.screen_name").alias("screen_name"),
        *json.number_parts(d, "$.user.followers_count", "_f"))
    flat = parsed.select(*df.columns, "doc", F.inline(F.array(pieces)))
    followers = F.coalesce(json.truncated_number_of(F.col("_f_type"), F.col("_f_text"), F.col("_f_long")), F.lit(0))
    return flat.select(*df.columns, "doc", "value_text", "text", "id_str", "author", "screen_name",
                       followers.alias("followers"), text.mentions(F.col("text"), terms).alias("tracked"))


def posts(spark: SparkSession, folder: str, dedup: bool = True) -> DataFrame:
    rows = logs.read_log_table(spark, folder, POST_TABLE)
    return post_fields(logs.distinct_records(rows) if dedup else rows)


def filter_followers(spark: SparkSession, folder: str, threshold: int = FOLLOWER_THRESHOLD) -> DataFrame:
    """Posts whose author has strictly more than ``threshold`` followers."""
    return (records.filter_json_threshold(posts(spark, folder), F.col("followers"), threshold)
            .select("partition", "offset", "followers", F.col("value_text").alias("value")))


def filter_terms(spark: SparkSession, folder: str, terms=TRACKED_TERMS) -> DataFrame:
    """Posts whose text mentions a tracked term."""
    return (posts(spark, folder).filter(text.mentions(F.col("text"), terms))
            .select("partition", "offset", "text", F.col("value_text").alias("value")))


def popular_posts_of(rows: DataFrame, threshold: int = FOLLOWER_THRESHOLD) -> DataFrame:
    """Tracked posts by authors above the follower threshold, values unchanged."""
    return rows.filter(F.col("tracked") & (F.col("followers") > threshold))


def popular_posts(spark: SparkSession, folder: str, topic_dir: str | None = None) -> DataFrame:
    """Tracked posts by authors with more than 10,000 followers, written
    unchanged and keyless to an output topic folder (a fresh folder below the
    shared folder when not given) and read back from it."""
    topic_dir = topic_dir or new_run_dir(spark, "popular-posts")
    kept = popular_posts_of(posts(spark, folder))
    sinks.write_log(sinks.as_records(kept, "popular-posts", key=None, value=F.col("value")), topic_dir)
    back = spark.read.schema(logs.ENVELOPE_SCHEMA).parquet(topic_dir)
    return back.select("partition", "offset", text.utf8(F.col("value")).alias("value"))


def tags_of(d) -> F.Column:
    """Hashtag texts, then mention screen names, with kinds, in array order;
    elements without the field give nothing."""
    hashtags = F.transform(F.try_variant_get(d, "$.entities.hashtags", "array<variant>"),
                           lambda e: F.struct(F.lit("hashtag").alias("kind"),
                                              F.try_variant_get(e, "$.text", "string").alias("tag")))
    mentions = F.transform(F.try_variant_get(d, "$.entities.user_mentions", "array<variant>"),
                           lambda e: F.struct(F.lit("mention").alias("kind"),
                                              F.try_variant_get(e, "$.screen_name", "string").alias("tag")))
    both = F.concat(F.coalesce(hashtags, F.array()), F.coalesce(mentions, F.array()))
    return F.filter(both, lambda s: s["tag"].isNotNull())


def flatten_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hashtag, then per mention, of each readable post, in order."""
    rows = posts(spark, folder).filter(F.col("doc").isNotNull())
    flat = rows.select("partition", "offset", F.posexplode(tags_of(F.col("doc"))).alias("position", "_t"))
    return flat.select("partition", "offset", F.col("position").cast("int").alias("position"),
                       F.col("_t.kind").alias("kind"), F.col("_t.tag").alias("tag"))


def post_identity(df: DataFrame) -> list:
    """Grouping columns that take a post once per id_str; records without an
    id stand alone (keyed by their position)."""
    no_id = F.col("id_str").isNull()
    return [F.col("id_str"), F.when(no_id, F.col("partition")).alias("_np"),
            F.when(no_id, F.col("offset")).alias("_no")]


def hashtags_of(doc: Column) -> Column:
    """The distinct hashtags of a parsed post, lower-cased."""
    tags = F.transform(F.try_variant_get(doc, "$.entities.hashtags", "array<variant>"),
                       lambda e: F.lower(F.try_variant_get(e, "$.text", "string")))
    return F.array_distinct(F.filter(F.coalesce(tags, F.array()), lambda t: t.isNotNull()))


def trending_hashtags(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The hashtags of each UTC day whose posts rose most above the daily mean of the seven
    days before.  A post counts once, on the day of its first delivery."""
    rows = posts(spark, folder, dedup=False).filter(F.col("doc").isNotNull())
    rows = rows.withColumns({"_tags": hashtags_of(F.col("doc")), "day": utc_day("timestamp")})
    first = F.min_by(F.struct("day", "_tags"), logs.log_order())
    daily = (rows.groupBy(*post_identity(rows)).agg(first.alias("_p"))
             .select("_p.day", F.explode("_p._tags").alias("hashtag")).groupBy("day", "hashtag").agg(F.count("*").alias("posts")))
    week = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    rise = F.col("posts") * 7 - F.col("previous_posts")  # sevenths of a post, so nothing is rounded
    order = Window.partitionBy("day").orderBy(rise.desc(), "hashtag")
    return (daily.withColumn("previous_posts", F.coalesce(F.sum("posts").over(week), F.lit(0))).filter(rise > 0)
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("day", "rank", "hashtag", "posts", "previous_posts"))


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and distinct authors per lower-cased hashtag; each post (last
    delivery per id) counted once per hashtag."""
    rows = posts(spark, folder, dedup=False).filter(F.col("doc").isNotNull())
    rows = rows.withColumn("_tags", hashtags_of(F.col("doc")))
    last = F.max_by(F.struct("_tags", "author"), logs.log_order())
    per_post = rows.groupBy(*post_identity(rows)).agg(last.alias("_p"))
    exploded = per_post.select(F.explode("_p._tags").alias("hashtag"), F.col("_p.author").alias("author"))
    return exploded.groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"),
                                           F.count_distinct("author").alias("authors"))


def author_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: distinct posts, latest screen name and followers, tracked posts."""
    rows = posts(spark, folder).filter(F.col("doc").isNotNull() & F.col("author").isNotNull())
    no_id = F.col("id_str").isNull()
    last = F.max_by(F.struct("screen_name", "followers"), logs.log_order())
    agg = rows.groupBy("author").agg(
        (F.count_distinct("id_str") + F.count_if(no_id)).alias("posts"),
        last.alias("_l"),
        (F.count_distinct(F.when(F.col("tracked"), F.col("id_str")))
         + F.count_if(no_id & F.col("tracked"))).alias("tracked_posts"))
    return agg.select("author", "posts", F.col("_l.screen_name").alias("screen_name"),
                      F.col("_l.followers").alias("followers"), "tracked_posts")


def term_mentions_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: records mentioning the term, those above the follower
    threshold, and distinct post ids among them."""
    rows = posts(spark, folder).filter(F.col("tracked")).withColumn("day", utc_day("timestamp"))
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("mentions"),
                                   F.count_if(F.col("followers") > FOLLOWER_THRESHOLD).alias("popular"),
                                   F.count_distinct("id_str").alias("posts"))


def post_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Post ids delivered more than once, with deliveries and distinct versions."""
    rows = posts(spark, folder).filter(F.col("doc").isNotNull() & F.col("id_str").isNotNull())
    return (rows.groupBy("id_str")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("value").alias("versions"),
                 F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
            .filter(F.col("deliveries") >= 2))


def distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records without redeliveries: the first delivery of each post id,
    and every record without a usable id.

    The first delivery per id is found by aggregation and matched back by
    position, so a much-redelivered id never lands in one task.
    """
    rows = posts(spark, folder)
    usable = F.col("doc").isNotNull() & F.col("id_str").isNotNull()
    firsts = (rows.filter(usable).groupBy("id_str")
              .agg(F.min(F.struct(*[F.col(c) for c in logs.LOG_ORDER])).alias("_f"))
              .select(F.col("_f.partition").alias("partition"), F.col("_f.offset").alias("offset")))
    kept = rows.filter(~usable).unionByName(rows.filter(usable).join(firsts, ["partition", "offset"], "left_semi"))
    return kept.select("partition", "offset", F.when(usable, F.col("id_str")).alias("id_str"),
                       F.col("value_text").alias("value"))


def classify_posts(rows: DataFrame) -> DataFrame:
    """Add ``reason``: 'json' (null, malformed, not an object, repeated field
    names at any depth) or 'id' (id_str missing or JSON null); null otherwise."""
    return rows.withColumn("reason", F.when(F.col("doc").isNull(), F.lit("json"))
                           .when(F.col("id_str").isNull(), F.lit("id")))


def rejected_posts(rows: DataFrame) -> DataFrame:
    """Classified records that failed a check, with their text."""
    return rows.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", F.col("value_text").alias("value"))


def post_rejects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the feed records that no post job can read to the quarantine table in
    ``out_dir``, with the first reason each fails, and return them."""
    rejects = lambda: rejected_posts(classify_posts(posts(spark, folder)))
    feed = logs.read_log_table(spark, folder, POST_TABLE)
    return versions.publish(spark, rejects, out_dir, "post-rejects", [feed]).read()


# ---------------------------------------------------------------- document index

def documents(spark: SparkSession, folder: str) -> DataFrame:
    return logs.read_documents(spark, folder).select("doc_id", "document")


def tracked_for_upsert(rows: DataFrame) -> DataFrame:
    """Tracked posts split into stored (usable id) and rejected records."""
    return classify_posts(rows.filter(F.col("tracked")))


def upsert_documents(index: DataFrame, posts_rows: DataFrame) -> DataFrame:
    """Upsert stored posts into a document index by id; the last post in log
    order replaces the whole document.  Copies and replays cannot change it."""
    stored = posts_rows.filter(F.col("reason").isNull())
    latest = (stored.groupBy(F.col("id_str").alias("doc_id"))
              .agg(F.max_by("value_text", logs.log_order()).alias("document")))
    kept = index.select("doc_id", "document").join(latest.select("doc_id"), "doc_id", "left_anti")
    return kept.unionByName(latest)


INDEX_COLUMNS = ["doc_id", "document", "timestamp", "partition", "offset"]


def indexed_documents(documents_df: DataFrame) -> DataFrame:
    """Stored documents with empty log positions: older than any feed record."""
    return documents_df.select("doc_id", "document", F.lit(None).cast("timestamp").alias("timestamp"),
                               F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"))


def stored_posts(rows: DataFrame) -> DataFrame:
    """Tracked posts with a usable id, as index rows with their log position."""
    return rows.filter(F.col("tracked") & F.col("reason").isNull()).select(
        F.col("id_str").alias("doc_id"), F.col("value_text").alias("document"), "timestamp", "partition", "offset")


def merge_documents(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Per doc_id keep the document of the last record in log order; stored
    documents without a position count as oldest.  Replays change nothing."""
    both = new if old is None else old.select(*INDEX_COLUMNS).unionByName(new.select(*INDEX_COLUMNS))
    order = F.struct(F.coalesce("timestamp", F.lit(0).cast("timestamp")), F.coalesce("partition", F.lit(-1)),
                     F.coalesce("offset", F.lit(-1)))
    last = F.max_by(F.struct("document", "timestamp", "partition", "offset"), order)
    return both.groupBy("doc_id").agg(last.alias("_l")).select("doc_id", "_l.*")


def document_index(spark: SparkSession, path: str, buckets: int | None = None) -> versions.BucketedTable:
    return versions.BucketedTable(spark, path, "doc_id", buckets)


# Offsets of each partition that one load of the index covers.
BATCH_OFFSETS = 10_000_000


def index_posts_upsert(spark: SparkSession, folder: str, table_dir: str | None = None,
                       batch_offsets: int = BATCH_OFFSETS) -> DataFrame:
    """The document index after loading the tracked feed posts by post id.

    The index is a bucketed, versioned table in ``table_dir`` (a fresh
    folder below the shared folder when not given).  Posts are loaded in
    batches of at most ``batch_offsets`` offsets per partition.  Each batch with
    posts writes a new version that rewrites only the buckets they touch, never the
    version being read, and records how far it read: a later call, also after a
    stop, goes on from there.  Tracked records without a usable id go to
    ``<table_dir>/rejects``, which keeps a record of its own of how far it read.
    """
    table_dir = table_dir or new_run_dir(spark, "post-index")
    index = document_index(spark, table_dir)
    if index.current() is None:
        index.create(indexed_documents(documents(spark, folder)), input_id="{}")
    feed = logs.read_log_table(spark, folder, POST_TABLE)
    for rows, ends in logs.offset_batches(feed, index.entries()[-1].input_id, batch_offsets):
        index.upsert(stored_posts(classify_posts(post_fields(rows))), merge_documents, input_id=ends)
    rejects = versions.BatchTable(spark, f"{table_dir}/rejects")
    for rows, ends in logs.offset_batches(feed, rejects.last_input() or "{}", batch_offsets):
        tracked = classify_posts(post_fields(logs.distinct_records(rows))).filter(F.col("tracked"))
        rejects.append_next(rejected_posts(tracked), ends)
    return index.read(schema="doc_id string, document string").select("doc_id", "document")


def positioned_documents(rows: DataFrame) -> DataFrame:
    """Tracked, well-formed posts as documents under ids made of their log position."""
    return (rows.filter(F.col("tracked") & F.col("doc").isNotNull())
            .select(F.concat_ws("-", "topic", F.col("partition").cast("string"),
                                F.col("offset").cast("string")).alias("doc_id"),
                    F.col("value_text").alias("document"))
            .dropDuplicates(["doc_id"]))


def index_posts_append(spark: SparkSession, folder: str, table_dir: str | None = None,
                       batch_offsets: int = BATCH_OFFSETS) -> DataFrame:
    """The document index after appending every tracked post as a document of its own.

    The index is a table of batches in ``table_dir``: first the stored documents, then
    the posts of at most ``batch_offsets`` offsets per partition each.  A batch
    records how far it read, so a later call, also after a stop, adds only what follows.
    """
    index = versions.BatchTable(spark, table_dir or new_run_dir(spark, "post-archive"))
    stored = documents(spark, folder)
    if index.last_input() is None:
        index.append_next(stored, "{}")
    for rows, ends in logs.offset_batches(logs.read_log_table(spark, folder, POST_TABLE), index.last_input(),
                                          batch_offsets):
        index.append_next(positioned_documents(post_fields(rows)).join(stored, "doc_id", "left_anti"), ends)
    return index.read().select("doc_id", "document")


SEARCHES = ["covid-19 vaccine", "school closed", "ticket queue help"]


def search_terms(text_col) -> F.Column:
    """Lower-cased runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"([\p{L}\p{Nd}]+)"))


def search_documents(index: DataFrame, searches: list[str], best: int = 10) -> DataFrame:
    """The ``best`` documents (doc_id, document) of each search by BM25 over their
    posts' text (k1 1.2, b 0.75, rounded to 6 decimals).

    Of each document only its length and the searched terms are kept; how many
    documents hold a term and each term's count are then partial aggregations.
    """
    spark = index.sparkSession
    wanted = (spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
              .select("search", F.explode(F.array_distinct(search_terms(F.col("search")))).alias("term")))
    terms = [r.term for r in wanted.select("term").distinct().collect()]
    parsed = records.json_value(index.select("doc_id", F.encode("document", "UTF-8").alias("value")), "doc")
    words = F.when(json.field_type(F.col("doc"), "$.text") == "STRING",
                   search_terms(json.text_field(F.col("doc"), "$.text")))
    docs = scan.materialize(
        parsed.select("doc_id", F.inline(F.array(F.struct(words.alias("words"))))).filter(F.col("words").isNotNull())
        .select("doc_id", F.size("words").alias("length"), F.filter("words", lambda w: w.isin(terms)).alias("words")))
    size = docs.agg(F.count("*").alias("documents"), F.avg("length").alias("length")).first()
    found = (docs.select("doc_id", "length", F.explode("words").alias("term"))
             .groupBy("doc_id", "length", "term").agg(F.count("*").alias("f")))
    holders = found.groupBy("term").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.lit(size.documents) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = F.col("f") / (F.col("f") + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(size.length)))
    scores = (found.join(wanted.join(holders, "term"), "term").groupBy("search", "doc_id")
              .agg(F.round(F.sum(rarity * weight), 6).alias("score")))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "doc_id"))
    return scores.withColumn("rank", rank).filter(F.col("rank") <= best).select("search", "rank", "doc_id", "score")


def search_posts(spark: SparkSession, folder: str, searches: list[str] = SEARCHES,
                 table_dir: str | None = None) -> DataFrame:
    """Load the feed's tracked posts into the document index, then search it."""
    return search_documents(index_posts_upsert(spark, folder, table_dir), searches)


def index_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How loading the feed changed each document id: new, replaced, unchanged or untouched."""
    rows = tracked_for_upsert(posts(spark, folder))
    before = documents(spark, folder)
    after = upsert_documents(before, rows)
    loads = (rows.filter(F.col("reason").isNull()).groupBy(F.col("id_str").alias("doc_id"))
             .agg(F.count(F.lit(1)).alias("loaded_deliveries")))
    both = (after.select("doc_id", F.col("document").alias("_after"))
            .join(before.select("doc_id", F.col("document").alias("_before")), "doc_id", "full")
            .join(loads, "doc_id", "left"))
    change = (F.when(F.col("_before").isNull(), F.lit("new"))
              .when(F.col("loaded_deliveries").isNull(), F.lit("untouched"))
              .when(F.col("_after") == F.col("_before"), F.lit("unchanged"))
              .otherwise(F.lit("replaced")))
    return both.select("doc_id", change.alias("change"),
                       F.coalesce(F.col("loaded_deliveries"), F.lit(0)).cast("bigint").alias("loaded_deliveries"))


# ---------------------------------------------------------------- republishing

def republish_by_id(rows: DataFrame, topic: str, partitions: int = 8) -> DataFrame:
    """Readable posts as records of ``topic`` keyed by post id.

    Equal keys hash to one of ``partitions``; offsets within each output
    partition run 0, 1, 2, ... in source log order, computed by a chunked
    running count so no output partition becomes one task.  The source
    position travels in the record headers.
    """
    usable = rows.filter(F.col("doc").isNotNull())
    hashed = F.xxhash64(F.coalesce(F.col("id_str"), F.concat_ws("-", "topic", "partition", "offset")))
    staged = usable.withColumn("_out", F.pmod(hashed, F.lit(partitions)).cast("int"))
    staged = scan.cluster_by_chunk(scan.with_chunk(staged), ["_out"])
    numbered = scan.running_sums(staged, ["_out"], logs.LOG_ORDER, {"_n": F.lit(1).cast("bigint")})
    headers = F.array(
        F.struct(F.lit("src_partition").alias("key"), F.col("partition").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("src_offset").alias("key"), F.col("offset").cast("string").cast("binary").alias("value")))
    return numbered.select(
        F.lit(topic).alias("topic"), F.col("_out").alias("partition"), (F.col("_n") - 1).alias("offset"),
        "timestamp", F.lit(0).alias("timestampType"),
        F.encode(F.col("id_str"), "UTF-8").alias("key"), F.col("value"), headers.alias("headers"))


def republish_posts_by_id(spark: SparkSession, folder: str, topic_dir: str | None = None) -> DataFrame:
    """Write readable posts to topic ``post-feed-by-id`` (8 partitions, keyed by
    post id) and read them back with their source positions."""
    topic_dir = topic_dir or new_run_dir(spark, "post-feed-by-id")
    out = republish_by_id(posts(spark, folder), "post-feed-by-id")
    sinks.write_log(out, topic_dir)
    back = sinks.read_log_folder(spark, topic_dir)
    src = F.map_from_entries(F.col("headers"))
    return back.select(src["src_partition"].cast("string").cast("int").alias("src_partition"),
                       src["src_offset"].cast("string").cast("bigint").alias("src_offset"),
                       "partition", "offset", text.utf8(F.col("key")).alias("key"),
                       text.utf8(F.col("value")).alias("value"))
