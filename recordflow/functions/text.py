"""Text expressions: UTF-8 decoding, word splitting, pair splitting, terms."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII blanks that separate words: space, tab, LF, VT, FF, CR.
BLANK_RUN = "[ \\t\\n\\x0B\\f\\r]+"
# What may not touch a term that is mentioned as a whole: letters of any script, digits, underscores.
WORD_CHARACTER = "[\\p{L}\\p{N}_]"


def utf8(col: Column) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def is_utf8(col: Column) -> Column:
    """True when the bytes are valid UTF-8 (null stays null)."""
    return F.is_valid_utf8(col.cast("string"))


def split_words(line: Column) -> Column:
    """Split a line at runs of ASCII blanks, the way Java's ``split("\\s+")`` does.

    A leading run gives one empty word, trailing runs give nothing, an empty
    line gives one empty word and a line of blanks only gives none.  Null
    lines give no words.
    """
    stripped = F.regexp_replace(line, BLANK_RUN + "\\z", "")
    return (F.when(line.isNull(), F.array().cast("array<string>"))
            .when((stripped == "") & (line != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, BLANK_RUN, -1)))


def comma_fields(line: Column) -> Column:
    """Split at commas after dropping all trailing commas; fields are kept untrimmed."""
    return F.split(F.regexp_replace(line, ",+\\z", ""), ",", -1)


def term_pattern(terms: Iterable[str]) -> str:
    """A regex that finds any of ``terms`` as a whole term, case ignored.

    A term matches as a literal when no letter (any script), digit or
    underscore touches it on either side.
    """
    alternatives = "|".join("\\Q" + t.replace("\\E", "\\E\\\\E\\Q") + "\\E" for t in terms)
    return f"(?iu)(?<!{WORD_CHARACTER})(?:{alternatives})(?!{WORD_CHARACTER})"


def mentions(text: Column, terms: Iterable[str]) -> Column:
    """True when ``text`` mentions any term; false for a null text."""
    return F.coalesce(text.rlike(term_pattern(terms)), F.lit(False))
