"""Texts that mention any of many terms, found by an index of the terms' words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import WORD_CHARACTER


def find_mentions(texts: DataFrame, terms: DataFrame, key: Sequence[str]) -> DataFrame:
    """(``key``, term) once for each row of ``texts`` (key, text) and ``terms`` (term) where
    the text holds the term with no letter, digit or underscore directly before or after.
    Upper and lower case differ.

    A term's longest word stands as a whole word in each text that mentions the term.  So
    terms and texts are joined by words, which takes any number of terms, and only terms of
    more than one word are looked up in the texts so found.  A term without a word is
    joined by its first character.
    """
    key = list(key)
    words = lambda text: F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), F.lit(0))
    signs = F.regexp_extract_all("text", F.lit(f"[^{WORD_CHARACTER[1:-1]}]"), F.lit(0))
    longest = F.array_max(F.transform(words(F.col("term")), lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]
    indexed = terms.filter("term <> ''").select("term", F.coalesce(longest, F.left("term", F.lit(1))).alias("piece")).distinct()
    pieces = texts.select(*key, F.explode(F.array_distinct(F.concat(words(F.col("text")), signs))).alias("piece"))
    near = pieces.join(indexed, "piece")
    literal = F.concat(F.lit("\\Q"), F.replace("term", F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    whole = F.concat(F.lit(f"(?<!{WORD_CHARACTER})"), literal, F.lit(f"(?!{WORD_CHARACTER})"))
    one_word = (F.col("term") == F.col("piece")) & F.col("piece").rlike(WORD_CHARACTER)
    looked_up = near.filter(~one_word).join(texts.select(*key, "text"), key).filter(
        F.contains("text", "term") & F.regexp_like("text", whole))
    return near.filter(one_word).select(*key, "term").unionByName(looked_up.select(*key, "term"))
