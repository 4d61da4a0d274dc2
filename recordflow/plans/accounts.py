"""Account jobs over the transaction topic.

A transaction is valid when its key is exactly 4 bytes (a big-endian signed
32-bit account) and its value is a well-formed UTF-8 JSON object, without
repeated field names, holding ``name``, ``timestamp`` and a whole-number
``amount`` (a JSON integer or a string of decimal digits with optional sign,
within 64 bits).  Grouping always uses the key; the payload ``accountNo`` is
only reported.  Balances are 64-bit and never wrap: a sum
beyond 64 bits is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions import utc_day
from recordflow.functions import binary, json
from recordflow.operators import records, scan
from recordflow.session import new_run_dir
from recordflow.sources import logs, versions

TXN_TABLE = "txn_records"


def classify_transactions(df: DataFrame) -> DataFrame:
    """Decode envelope records and give each the first reason it fails.

    Checks in order: ``key`` (not exactly 4 bytes), ``json`` (null, not UTF-8,
    malformed, not an object or with a repeated field name), ``field`` (name or
    timestamp missing; JSON null is present), ``amount`` (missing, null,
    fractional, not a whole number or beyond 64 bits).  ``reason`` is null for
    valid records.

    The value is parsed once.  Its fields are extracted once, inside a
    generator, so later filters on ``reason`` cannot be pushed down into
    copies of the parse.
    """
    parsed = records.json_value(df, "_doc")
    v = F.col("_doc")
    pieces = F.struct(
        binary.decode_int32(F.col("key")).alias("account"),
        json.json_integer(v, "$.accountNo", "int").alias("account_no"),
        json.text_field(v, "$.name").alias("name"),
        json.text_field(v, "$.timestamp").alias("event_time"),
        v.isNull().alias("_bad_json"),
        (json.has_field(v, "$.name") & json.has_field(v, "$.timestamp")).alias("_has_fields"),
        *json.number_parts(v, "$.amount", "_amount"))
    flat = parsed.select(*df.columns, F.inline(F.array(pieces)))
    amount = json.whole_number_of(F.col("_amount_type"), F.col("_amount_text"), F.col("_amount_long"))
    reason = (F.when(F.col("key").isNull() | (F.octet_length("key") != 4), F.lit("key"))
              .when(F.col("_bad_json"), F.lit("json"))
              .when(~F.col("_has_fields"), F.lit("field"))
              .when(amount.isNull(), F.lit("amount")))
    return flat.select(*df.columns, "account", "account_no", "name", "event_time", amount.alias("amount"),
                       reason.alias("reason"))


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return logs.read_log_table(spark, folder, TXN_TABLE)


def valid_transactions(df: DataFrame, dedup: bool = True) -> DataFrame:
    """Valid transactions of an envelope DataFrame, one row per position."""
    rows = logs.distinct_records(df) if dedup else df
    return classify_transactions(rows).filter(F.col("reason").isNull())


def fold_balances(valid: DataFrame) -> DataFrame:
    """Count, 64-bit balance, and name and timestamp of the last record in log order."""
    last = F.max_by(F.struct("name", "event_time"), logs.log_order())
    return (valid.groupBy("account")
            .agg(F.count(F.lit(1)).alias("count"), F.try_sum("amount").alias("balance"), last.alias("_last"))
            .select("account", "count", F.col("_last.name").alias("name"), "balance",
                    F.col("_last.event_time").alias("timestamp")))


def decode_transactions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the valid transaction records.

    One pass writes all records to the table in ``out_dir``, whose output ``rejects``
    holds the invalid ones with the reason and their raw key and value."""
    rejected = F.col("reason").isNotNull()
    typed = ["partition", "offset", "timestamp", "account", "account_no", "name", "amount", "event_time"]
    rows = classify_transactions(logs.distinct_records(transactions(spark, folder), "timestamp", "key", "value")).select(
        *typed, "reason", *(F.when(rejected, F.col(c)).alias(c) for c in ("key", "value")))
    table = versions.publish(
        spark, lambda: rows, out_dir, "transactions", [transactions(spark, folder)],
        rejects=lambda written: written.filter(rejected).select("partition", "offset", "reason", "key", "value"))
    return table.read().filter(~rejected).select(*typed)


def transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot be decoded, each with the first reason it fails."""
    rows = classify_transactions(logs.distinct_records(transactions(spark, folder)))
    return rows.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason", "key", "value")


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: count, balance, and name and timestamp of its last transaction."""
    return fold_balances(valid_transactions(transactions(spark, folder)))


def balance_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose balance counts retried sends, and what to add to put it right.

    A valid record with the key and value of an earlier one in its partition is a
    retry.  Equal records are counted first, so each payload is decoded once and
    a hot account arrives as partial sums.  Sums beyond 64 bits are null.
    """
    sends = (logs.distinct_records(transactions(spark, folder), "key", "value")
             .groupBy("partition", "key", "value").agg(F.count("*").alias("sends")))
    valid = classify_transactions(sends).filter(F.col("reason").isNull())
    amount = F.col("amount").cast("decimal(19,0)")
    total = lambda times: F.sum(amount * times.cast("decimal(18,0)"))
    sums = valid.groupBy("account").agg(
        total(F.col("sends")).alias("all"), total(F.lit(1)).alias("once"),
        F.sum(F.col("sends") - 1).alias("redeliveries"))
    return sums.filter(F.col("redeliveries") > 0).select(
        "account", F.col("all").try_cast("bigint").alias("balance"), "redeliveries",
        (F.col("once") - F.col("all")).try_cast("bigint").alias("correction"),
        F.col("once").try_cast("bigint").alias("corrected_balance"))


BALANCE_VALUE = "struct<count:bigint,name:string,balance:bigint,timestamp:string>"


def account_balance(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fold transactions into balances in one pass over the decoded records, and
    publish both outputs together in the table in ``out_dir``: ``rejects``, invalid
    records with their reason, and ``balances`` as keyed records (4-byte account,
    compact JSON value).  Returns the published balances, decoded."""
    decoded = classify_transactions(logs.distinct_records(transactions(spark, folder), "timestamp", "key", "value"))
    rejected = F.col("reason").isNotNull()
    # Raw bytes are kept only where the quarantine needs them.
    classified = decoded.select(
        "partition", "offset", "timestamp", "account", "name", "event_time", "amount", "reason",
        F.when(rejected, F.col("key")).alias("key"), F.when(rejected, F.col("value")).alias("value"))
    table = versions.publish(
        spark, lambda: classified, out_dir, "balances", [transactions(spark, folder)],
        rejects=lambda rows: rows.filter(rejected).select("partition", "offset", "reason", "key", "value"),
        balances=lambda rows: encode_balance_records(fold_balances(rows.filter(~rejected))).drop("account"))
    value = F.from_json(F.decode("value", "UTF-8"), BALANCE_VALUE)
    return table.read(output="balances").select(binary.decode_int32(F.col("key")).alias("account"), value.alias("v")).select(
        "account", "v.count", "v.name", "v.balance", "v.timestamp")


def balance_record() -> dict[str, F.Column]:
    """Key and value of a balance's record: 4-byte account, compact JSON with the
    fields count, name, balance, timestamp in that order (nulls kept)."""
    body = F.to_json(F.struct("count", "name", "balance", "timestamp"), {"ignoreNullFields": "false"})
    return {"key": binary.encode_int32(F.col("account")), "value": binary.encode_utf8(body)}


def encode_balance_records(balances: DataFrame) -> DataFrame:
    return balances.withColumns(balance_record()).select("account", "key", "value")


def encode_balances(spark: SparkSession, folder: str) -> DataFrame:
    return encode_balance_records(account_balances(spark, folder))


def balance_as_of(spark: SparkSession, folder: str, cutoff: str = "2026-06-15T00:00:00Z") -> DataFrame:
    """Balances over the records with record time before ``cutoff``.

    The time filter is pushed into the parquet scan.
    """
    before = transactions(spark, folder).filter(F.col("timestamp") < F.to_timestamp(F.lit(cutoff)))
    return fold_balances(valid_transactions(before)).select(
        "account", "count", "balance", "name", "timestamp")


def ordered_valid(df: DataFrame) -> DataFrame:
    """Valid transactions clustered by (account, time chunk), ready for
    ordered per-account scans.  The account comes from the key alone, so
    copies are dropped in the same shuffle and payloads are decoded after
    it."""
    keyed = scan.with_chunk(df.withColumn("_acct", binary.decode_int32(F.col("key"))))
    clustered = scan.cluster_by_chunk(keyed, ["_acct"], dedup=True)
    valid = classify_transactions(clustered).filter(F.col("reason").isNull())
    # Keep the clustering column itself as the account, so the partitioning
    # carries over to the scans; the raw bytes are no longer needed.
    return valid.select("partition", "offset", "timestamp", scan.CHUNK, F.col("_acct").alias("account"),
                        "account_no", "name", "event_time", "amount")


def running_balances(df: DataFrame) -> DataFrame:
    """Count and balance (as decimal) of the account after each valid transaction."""
    return scan.running_sums(ordered_valid(df), ["account"], logs.LOG_ORDER,
                             {"count": F.lit(1).cast("bigint"), "balance": F.col("amount").cast("decimal(20,0)")})


def running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count and balance after every valid transaction; a balance beyond 64 bits is null."""
    return running_balances(transactions(spark, folder)).select(
        "partition", "offset", "account", "amount", "count", F.col("balance").try_cast("bigint").alias("balance"))


def overdrawn_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose running balance fell below zero, with the first such record."""
    neg = running_balances(transactions(spark, folder)).filter(F.col("balance") < 0)
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (neg.groupBy("account")
            .agg(first.alias("_f"), F.min("balance").alias("min_balance"), F.count(F.lit(1)).alias("times"))
            .select("account", F.col("_f.partition").alias("first_partition"),
                    F.col("_f.offset").alias("first_offset"), F.col("_f.timestamp").alias("first_time"),
                    F.col("min_balance").try_cast("bigint").alias("min_balance"), "times"))


def parse_instant(text: F.Column) -> F.Column:
    """An ISO-8601 instant with a Z zone and up to nine fraction digits,
    truncated to the microsecond; anything else gives null."""
    pattern = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?Z$"
    base = F.regexp_extract(text, pattern, 1)
    frac = F.rpad(F.substring(F.regexp_extract(text, pattern, 2), 1, 6), 6, "0")
    # The zone letter is part of the pattern, so the session time zone plays no part.
    stamp = F.try_to_timestamp(F.concat(base, F.lit("."), frac, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"))
    return F.when(text.rlike(pattern), stamp)


def late_payload_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions whose payload time is earlier than that of the
    account's previous valid transaction."""
    rows = ordered_valid(transactions(spark, folder)).withColumn("event_ts", parse_instant(F.col("event_time")))
    prev = scan.carry_last(rows, ["account"], logs.LOG_ORDER, F.struct(F.col("event_ts").alias("t")), "_prev")
    late = prev.filter(F.col("_prev.t").isNotNull() & F.col("event_ts").isNotNull()
                       & (F.col("event_ts") < F.col("_prev.t")))
    return late.select("partition", "offset", "account", F.col("event_ts").alias("event_time"),
                       F.col("_prev.t").alias("previous_event_time"),
                       F.floor((F.unix_micros(F.col("_prev.t")) - F.unix_micros(F.col("event_ts"))) / 1000)
                       .cast("bigint").alias("behind_ms"))


def name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid transaction whose name differs from the account's previous one."""
    rows = ordered_valid(transactions(spark, folder))
    prev = scan.carry_last(rows, ["account"], logs.LOG_ORDER, F.struct(F.col("name").alias("n")), "_prev")
    changed = prev.filter(F.col("_prev").isNotNull() & ~F.col("name").eqNullSafe(F.col("_prev.n")))
    return changed.select("partition", "offset", "account", F.col("_prev.n").alias("old_name"),
                          F.col("name").alias("new_name"))


def account_key_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions whose payload account number is absent or differs from the key."""
    rows = valid_transactions(transactions(spark, folder))
    return rows.filter(F.col("account_no").isNull() | (F.col("account_no") != F.col("account"))).select(
        "partition", "offset", "account", "account_no")


def _total(amounts: F.Column) -> F.Column:
    """Their sum, 0 without any and null beyond 64 bits."""
    return F.when(F.count(amounts) == 0, F.lit(0).cast("bigint")).otherwise(F.try_sum(amounts))


def daily_account_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits, withdrawals and net per account per UTC day of record time."""
    rows = valid_transactions(transactions(spark, folder)).withColumn("day", utc_day("timestamp"))
    amount = F.col("amount")
    return (rows.groupBy("account", "day")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 _total(F.when(amount > 0, amount)).alias("deposits"),
                 _total(F.when(amount < 0, amount)).alias("withdrawals"))
            .withColumn("net", F.try_add(F.col("deposits"), F.col("withdrawals"))))


def top_accounts_by_turnover(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` accounts that moved the most money; ties by smaller account."""
    per_account = (valid_transactions(transactions(spark, folder)).groupBy("account")
                   .agg(F.sum(F.abs(F.col("amount").cast("decimal(20,0)"))).alias("turnover"),
                        F.count(F.lit(1)).alias("transactions"), F.try_sum("amount").alias("balance")))
    top = per_account.orderBy(F.desc("turnover"), F.asc("account")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("turnover"), F.asc("account")))
    return top.select(rank.cast("int").alias("rank"), "account", F.col("turnover").try_cast("bigint").alias("turnover"),
                      "transactions", "balance")


def approx_active_accounts_daily(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct accounts per UTC day (HLL sketches, exact while small).

    Copies cannot change a distinct count, so positions are not de-duplicated.
    """
    rows = valid_transactions(transactions(spark, folder), dedup=False).withColumn("day", utc_day("timestamp"))
    return rows.groupBy("day").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("account", lg_k))).cast("bigint").alias("accounts"))


def amount_quantiles_daily(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 99th percentile of amounts per day.

    ``percentile_approx`` returns values that occur in the data, with rank
    error about 1/``accuracy`` of the day's count.
    """
    rows = valid_transactions(transactions(spark, folder)).withColumn("day", utc_day("timestamp"))
    q = F.percentile_approx("amount", [0.5, 0.99], accuracy)
    return (rows.groupBy("day").agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
            .select("day", "transactions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


def merge_balances(stored: DataFrame, new_valid: DataFrame) -> DataFrame:
    """Merge balances of new transactions into a stored balance table.

    Counts and balances add up; name and timestamp come from the last new
    transaction of the account when it has one.
    """
    fresh = fold_balances(new_valid).select(
        "account", F.col("count").alias("n_count"), F.col("balance").alias("n_balance"),
        F.col("name").alias("n_name"), F.col("timestamp").alias("n_ts"), F.lit(True).alias("_new"))
    merged = stored.join(fresh, "account", "full")
    is_new = F.col("_new").isNotNull()
    return merged.select(
        "account",
        (F.coalesce(F.col("count"), F.lit(0)) + F.coalesce(F.col("n_count"), F.lit(0))).alias("count"),
        (F.when(F.col("_new").isNull(), F.col("balance")).when(F.col("count").isNull(), F.col("n_balance"))
         .otherwise(F.try_add(F.col("balance"), F.col("n_balance")))).alias("balance"),
        F.when(is_new, F.col("n_name")).otherwise(F.col("name")).alias("name"),
        F.when(is_new, F.col("n_ts")).otherwise(F.col("timestamp")).alias("timestamp"))


def balance_merge_incremental(spark: SparkSession, folder: str, table_dir: str | None = None,
                              cutoff: str = "2026-06-15T00:00:00Z") -> DataFrame:
    """Bring a stored balance table up to date with transactions at or after ``cutoff``.

    The table lives in ``table_dir`` as immutable versions.  The stored
    version is the balance as of the cut-off; the merge writes a new version
    and records how far it read, so each transaction counts once and a later
    call adds those that have arrived since.
    """
    table = versions.VersionedTable(spark, table_dir or new_run_dir(spark, "balance"))
    versions.keep_current(table, transactions(spark, folder), cutoff,
                          lambda records: fold_balances(valid_transactions(records)),
                          lambda stored, records: merge_balances(stored, valid_transactions(records)))
    return table.read().select("account", "count", "balance", "name", "timestamp")
