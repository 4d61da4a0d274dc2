"""Quality rules with DataFrame functions: what a text repeats, and the lines it
shares with many documents of its host.

A line of a host is boilerplate if many documents that otherwise differ have it. It
is taken out of their texts, and a document that loses most of its letters so, or
fails a rule of its own, is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordflow.llm import tables

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Differing documents of a host that may share a line.
MAX_SHARING = 20
# Documents that share all but this part of their letters are near copies of each other.
MIN_DIFFERENT = 0.2
# Part of a document's letters that must lie outside boilerplate.
MIN_OWN_LETTERS = 0.3

_SPACE = "\t\n\x0b\f\r "
_SYMBOLS = "#*$%&|<>"
_INDEX_BITS = 24


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and outer white space."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(_SPACE))))


def _has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(_SPACE)) != ""


def _repeated_words(words: Column, order: Column) -> Column:
    """Words in three-word windows that the text has twice or more. ``order`` sorts the
    windows: a hash of each and its place below, so that equal ones are neighbours."""
    place = lambda x: x.bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    hashed = lambda x: F.shiftright(x, _INDEX_BITS)

    def same(x: Column, k: Column) -> Column:
        other = F.get(order, k)
        return F.coalesce((hashed(x) == hashed(other))
                          & (F.slice(words, place(x).cast("int") + 1, 3)
                             == F.slice(words, place(other).cast("int") + 1, 3)), F.lit(False))

    found = F.transform(F.filter(order, lambda x, k: same(x, k - 1) | same(x, k + 1)), place)
    ahead = lambda n: F.transform(found, lambda x: x + n)
    return F.size(F.array_union(F.array_union(found, ahead(1)), ahead(2)))


def measure(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with the measures of every text in the struct ``_measures``: words,
    letters, symbols, repeated lines and words, and the hash and letters of each line."""
    body = F.coalesce(F.col(text), F.lit(""))
    spaced = F.translate(body, _SPACE, " " * len(_SPACE))
    lines = F.filter(F.split(body, "\n"), _has_word)
    first = docs.withColumns({"_words": F.array_remove(F.split(spaced, " "), ""), "_lines": lines})
    last = F.size("_words") - 2
    windows = F.transform("_words", lambda w, i: F.shiftleft(
        F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)), _INDEX_BITS)
        .bitwiseOR(i.cast("long")))
    second = first.withColumns({
        "_order": F.sort_array(F.slice(windows, 1, F.greatest(last, F.lit(0)))),
        "_hashed": F.transform("_lines", lambda x: F.struct(F.length(x).alias("letters"), line_hash(x).alias("hash")))})
    letters = F.length(body)
    return second.withColumn("_measures", F.struct(
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate(body, _SPACE, "")).cast("long").alias("word_chars"),
        (letters - F.length(F.translate(body, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words"), F.col("_order")).cast("long").alias("n_repeat_words"),
        F.col("_hashed").alias("lines"),
        # Near copies mostly share their two longest lines, other documents don't.
        F.xxhash64(F.slice(F.sort_array("_hashed", False), 1, 2)).alias("content"))
    ).drop("_words", "_lines", "_order", "_hashed")


def boilerplate(measured: DataFrame, max_sharing: int = MAX_SHARING) -> DataFrame:
    """(host, hash) of lines that more than ``max_sharing`` different documents of a host
    have. What counts is a document without the lines that many rows share: pages stored
    several times have the same rest and count once. A document whose rest is a small part
    of it is a near copy of others; those with the same two longest lines count once."""
    lines = measured.select("_row", "_measures.host", F.explode(F.array_distinct("_measures.lines.hash")).alias("hash"))
    often = lines.groupBy("host", "hash").agg(F.count("*").alias("n")).where(F.col("n") > max_sharing)
    shared = lines.join(often, ["host", "hash"]).groupBy("_row").agg(F.collect_set("hash").alias("_shared"))
    letters = lambda found: F.aggregate(found.letters, F.lit(0).cast("long"), lambda a, b: a + b)
    every = F.col("_measures.lines")
    rest = F.filter(every, lambda line: ~F.array_contains("_shared", line["hash"]))
    content = F.when(letters(rest) >= MIN_DIFFERENT * letters(every), F.xxhash64(F.lit(1), rest["hash"])).otherwise(
        F.col("_measures.content"))
    return (measured.join(shared, "_row").select("_measures.host", content.alias("content"), F.explode("_shared").alias("hash"))
            .groupBy("host", "hash", "content").agg(F.count("*").alias("copies"))
            .groupBy("host", "hash").agg(F.count("*").alias("contents"))
            .where(F.col("contents") > max_sharing).select("host", "hash"))


def judge(docs: DataFrame, columns: list[str], host: str = "source", text: str = "text") -> DataFrame:
    """The ``columns`` of ``docs`` with the struct ``_measures``, ``_common`` (hashes of the document's
    boilerplate lines, or null), ``_base_failed`` and ``_kept``.

    Null texts have no words and fail. A null host is a host of its own; repeated rows
    are judged alike. Names that start with an underscore are taken."""
    measured = tables.write_once(
        measure(docs, host, text).select(*columns, "_measures", F.monotonically_increasing_id().alias("_row")),
        "measured")
    lines = measured.select("_row", "_measures.host", F.inline("_measures.lines"))
    common = (lines.join(boilerplate(measured), ["host", "hash"]).groupBy("_row")
              .agg(F.sum("letters").alias("_lost"), F.collect_set("hash").alias("_common")))
    letters = F.aggregate("_measures.lines.letters", F.lit(0).cast("long"), lambda a, b: a + b)
    failed = ((F.col("_measures.n_words") < MIN_WORDS)
              | (100 * F.col("_measures.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("_measures.n_words")))
    own = letters - F.coalesce("_lost", F.lit(0)) >= MIN_OWN_LETTERS * letters
    return (measured.join(common, "_row", "left")
            .withColumns({"_base_failed": failed, "_kept": ~failed & own}).drop("_row", "_lost"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without boilerplate lines, with the columns they had. Null
    texts fail; repeated rows are judged alike."""
    left = F.array_join(F.filter(F.split("text", "\n"),
                                 lambda x: ~F.array_contains("_common", line_hash(x))), "\n")
    judged = judge(docs, docs.columns).where("_kept").withColumn(
        "text", F.when(F.col("_common").isNull(), F.col("text")).otherwise(left))
    if "n_chars" in docs.columns:
        judged = judged.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return judged.select(docs.columns)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(tables.read(spark, folder, "documents"), ["doc_id"]).select(
        "doc_id", *(f"_measures.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))
