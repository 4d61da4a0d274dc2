"""Account checks and hashtag trends against plain counts.  Terms and links are made up for the tests."""

import datetime as dt
import os
import re
from collections import Counter

import pytest

from recordflow.operators import terms
from recordflow.plans import posts
from tests import brute
from tests.test_jobs import folders, model, rows


def test_mentions_of_many_terms_match_single_searches(spark):
    texts = ["kalo-3 and kalo", "kalo_3 kalo3", "a---b", "Über den ñandú!", "x " * 2000 + "new\tyork", "new york", "", None,
             "\\E (a+b) \\Q", "字と字", "字 と", "the  end", "c++ or c+", "-- start"]
    wanted = ["kalo", "kalo-3", "3", "--", "-", "Über", "ñandú", "new york", "new\tyork", "(a+b)", "\\E", "字", "the end", "c++", "c+", ""]
    found = terms.find_mentions(spark.createDataFrame(list(enumerate(texts)), "i int, text string"),
                                spark.createDataFrame([(t,) for t in wanted], "term string"), ["i"])
    edge = r"\w"
    expected = {(i, t) for i, text in enumerate(texts) for t in wanted
                if t and text and re.search(f"(?<!{edge}){re.escape(t)}(?!{edge})", text)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) == 15


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_trending_hashtags(spark, folder):
    first = {}
    for r in sorted(brute.post_rows(folder), key=brute.order_key):
        if r["doc"] is not None:
            first.setdefault(r["id_str"] if r["id_str"] is not None else (r["partition"], r["offset"]), r)
    used = Counter()
    for r in first.values():
        entities = r["doc"].get("entities")
        tags = entities.get("hashtags") if isinstance(entities, dict) else None
        own = {t["text"].lower() for t in tags or [] if isinstance(t, dict) and isinstance(t.get("text"), str)} if isinstance(tags, list) else set()
        used.update((r["timestamp"].date(), tag) for tag in own)
    expected = []
    for day in {d for d, _ in used}:
        week = lambda tag: sum(used[day - dt.timedelta(days=k), tag] for k in range(1, 8))
        rising = sorted((week(t) - 7 * n, t.encode(), t, n) for (d, t), n in list(used.items()) if d == day and 7 * n > week(t))
        expected += [(day, rank, t, n, week(t)) for rank, (_, _, t, n) in enumerate(rising[:10], 1)]
    assert rows(posts.trending_hashtags(spark, folder)) == sorted(expected)
