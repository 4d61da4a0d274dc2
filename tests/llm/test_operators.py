"""Corpus operators on small tables with odd rows, each against a plain version, an exact
round trip or held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import os
import random
import re
import textwrap
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordflow.llm import (
    bpe, decontamination, language, language_model, licenses, near_duplicates, quality,
    token_archive, toxicity, warc)

VOWELS, CONSONANTS = "aeiou", "bdfgklmnprst"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(CONSONANTS) + rng.choice(VOWELS) for _ in range(rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    plain = [" ".join(words(rng, rng.randint(60, 300))) for _ in range(40)]
    return [*plain, plain[0], plain[0], None, "", " \t\n", "one", "a b a b a b", "é  ü  x\r\n<|endoftext|>ok",
            "\n".join([plain[1], "same line", "same line"]), "na " * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Each text under its number, one repeated row, one without an id, and columns that clash."""
    rows = [(i, t, "en", "host", 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[3], None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars int, score string").repartition(3)


def by_id(df) -> dict:
    return {row[0]: row[1:] for row in df.collect()}


def test_quality_measures_match_a_plain_count(docs, texts):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = by_id(quality.judge(docs, ["doc_id"]).select("doc_id", *(f"_measures.{x}" for x in names)))
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        counts = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if counts[x] > 1 for j in range(3)}
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        assert found[i] == (len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated))


def test_lines_of_many_documents_are_removed_but_not_those_of_copies(spark):
    rng = random.Random(5)
    bodies = ["\n".join(" ".join(words(rng, 20)) for _ in range(5)) for _ in range(60)]
    banner = " ".join(words(rng, 9))
    rows = [(i, f"{banner.upper() if i % 2 else banner} \n{x}", "a") for i, x in enumerate(bodies[:30])]
    rows += [(100 + i, bodies[40], "b") for i in range(30)] + [(200, f"{banner}\n" * 20 + bodies[41], "a")]
    kept = {r.doc_id: r.text for r in quality.clean_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept[0] == bodies[0] and kept[29] == bodies[29]
    assert all(kept[100 + i] == bodies[40] for i in range(30))
    assert 200 not in kept  # little is left of it


def test_lines_of_pages_stored_twice_and_of_two_long_notices_are_removed(spark):
    rng = random.Random(6)
    text = lambda lines, n: "\n".join(" ".join(words(rng, n)) for _ in range(lines))
    footer, notices = text(1, 9), text(2, 40)
    twice = [f"{text(6, 15)}\n{footer}" for _ in range(50)]
    rows = [(i, twice[i % 50], "a") for i in range(100)]
    rows += [(200 + i, f"{notices}\n{text(8, 12)}", "b") for i in range(60)]
    # Near copies of one document: each has a line of its own, the others are no boilerplate.
    common = text(12, 12)
    rows += [(300 + i, f"{common}\n{text(1, 12)}", "c") for i in range(40)]
    kept = {r.doc_id: r.text for r in quality.clean_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(kept) == 200
    assert not any(footer in kept[i] for i in range(100))
    assert not any(line in kept[200 + i] for i in range(60) for line in notices.split("\n"))
    assert all(common in kept[300 + i] for i in range(40))


def test_language_model_matches_plain_counts_and_beats_them(docs, texts, spark):
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    found = by_id(language_model.score(docs, ~held_out, F.col("doc_id") % 5 == 0))
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t or ""), None] for i, t in enumerate(texts)}
    rows = [*tokens, 0, None]
    trained = [i for i in rows if crc32(("" if i is None else str(i)).encode()) % 7 != 2]
    counts = Counter(w for i in trained for w in tokens[3 if i is None else i])
    total = counts.total()
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert found[i][:3] == (len(own), sum(counts[w] > 0 for w in own), total)
        assert found[i][3] == pytest.approx(base) and found[i][4] < 0


@pytest.mark.parametrize("pairs", [1_000_000, 12])
def test_probabilities_of_all_texts_add_up_to_one(spark, monkeypatch, pairs):
    monkeypatch.setattr(language_model, "PAIRS", pairs)
    rng = random.Random(5)
    learned = [(i, " ".join(rng.choices("ab", (5, 1), k=rng.choice((0, 0, 0, 1, 1, 2))))) for i in range(200)]
    every = [" ".join(x) for size in range(8) for x in itertools.product(("a", "b", "unknown"), repeat=size)]
    docs = spark.createDataFrame(learned + [(1000 + i, text) for i, text in enumerate(every)], "doc_id long, text string")
    found = language_model.score(docs, F.col("doc_id") < 1000, F.col("doc_id") % 4 == 0).where("doc_id >= 1000")
    total = found.agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0]
    assert 0.99 < total < 1 + 1e-9


@pytest.mark.parametrize("share", [1_000_000, 20])
def test_every_neighbouring_pair_counts(spark, monkeypatch, share):
    """Words that always come in the same pairs, each pair far too rare to be broadcast."""
    monkeypatch.setattr(language_model, "PAIRS", share)
    monkeypatch.setattr(language_model, "WORDS", share)
    rng = random.Random(8)
    text = lambda: " ".join(f"left{k} right{k}" for k in rng.choices(range(300), k=40))
    usual = [text() for _ in range(300)]
    swapped = [" ".join(w for pair in zip(t.split()[1::2], t.split()[::2]) for w in pair) for t in usual[:20]]
    rows = [*enumerate(usual), *((1000 + i, t) for i, t in enumerate(swapped))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(language_model.score(docs, F.col("doc_id").between(20, 999), F.col("doc_id") % 5 == 0))
    # Both have the same words; each word on the right follows from the one on its left.
    assert all(found[i][3] == pytest.approx(found[1000 + i][3]) for i in range(20))
    assert all(found[i][4] > found[1000 + i][4] + 40 for i in range(20))


def test_language_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = language.document_languages(spark, folder).where("held_out")
    rows = found.join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) > 0.97 * len(rows)


def test_language_of_odd_texts(docs, spark):
    model = language.train(["ab cd", "xy zz"], ["p", "q"], steps=3)
    found = by_id(language.identify(docs, model))
    assert len(found) == docs.select("doc_id").distinct().count()
    assert found[42] == found[43] == found[44] == ("und", 0.0) and found[45][0] in "pq"
    assert language.Classifier(model).classify(pa.array(["“12” …", "漢"]))[0][0] == "und"


def test_gradients_match_differences():
    model = language.train(["abc defg"], ["p"], steps=1)
    model = language.Model(["p", "q"], [w.astype(np.float64) for w in model.weights[:4]]
                           + [np.random.default_rng(1).normal(size=(2 * language.HIDDEN, 2)), np.zeros(2)])
    data, label = np.array([[97, 98, 99], [98, 98, 97]]), np.array([0, 1])
    loss = lambda: -model.label(data)[[0, 1], :, label].mean()
    for weights, slopes in zip(model.weights, model.gradients(data, label), strict=True):
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        weights[at] += 1e-5
        above = loss()
        weights[at] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(slopes[at], rel=1e-3)
        weights[at] += 1e-5


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_matcher_finds_what_edit_distance_finds():
    rng, terms = random.Random(1), ["bad", "stupid", "worthless"]
    matcher = toxicity.Matcher(terms, ["vex"])
    for word in [*terms, *("".join(rng.choices(t, k=len(t) + rng.randint(-1, 1))) for t in terms * 300), "vexing", "vey"]:
        near = [d for t in terms if (d := edit_distance(t, word)) <= toxicity.allowed_edits(len(t))]
        assert matcher.edits(word) == (0 if word.startswith("vex") else min(near, default=-1)), word


def test_quoted_insults_count_less_and_misspelled_ones_count():
    model = toxicity.Model(["idiot"], [], frozenset(), (-3.0, 4.0, 1.0))
    direct, misspelled, quoted, clean, empty, null = toxicity.Scorer(model).score(pa.array(
        ["you idiot go away", "you idiiot go away", 'the word "idiot" is old', "you are kind", "", None]))
    assert direct > misspelled > clean and direct > quoted > clean == empty == null


def test_texts_that_share_one_word_are_no_copies():
    rng = random.Random(9)
    common = min(("shared" + x for x in words(rng, 5_000)), key=lambda x: crc32(x.encode()))
    clean = [" ".join([common, *words(rng, 40)]) for _ in range(40)]
    toxic = [" ".join([common, "vexatious", *words(rng, 40)]) for _ in range(20)]
    copies = [" ".join(["repeated", *words(rng, 40)])] * 20
    terms, stems, _ = toxicity.learn_terms([*clean, *toxic, *copies], [False] * 40 + [True] * 40)
    found = toxicity.Matcher(terms, stems)
    assert found.edits("vexatious") == 0 and found.edits("repeated") == -1


def test_toxicity_without_labels_finds_nothing_toxic(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == docs.count()


def test_archives_resolve_revisits(spark, tmp_path):
    html = ["<p>a\r\n\r\nWARC/1.1\r\n</p>", None, "", "ü" * 50, "<p>a\r\n\r\nWARC/1.1\r\n</p>", "ü" * 50]
    pages = spark.createDataFrame([*((i, "http://x/\r\n", h) for i, h in enumerate(html)), (None, None, "")],
                                  "page_id long, url string, html string")
    from datetime import datetime, timezone
    warc.write_archives(warc.resolve_revisits(pages), str(tmp_path / "w"), datetime.now(timezone.utc))
    found = by_id(warc.read_archives(spark, str(tmp_path / "w")))
    for i, h in enumerate(html):
        data = (h or "").encode()
        first = [(x or "") for x in html].index(h or "")
        _, size, digest, kind, refers, payload = found[i]
        assert (size, digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (kind, refers, payload) == (("response", None, h or "") if first == i else ("revisit", first, None))
    assert found[None][2:] == (found[1][2], "revisit", 1, None)
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 7


def test_bit_parallel_distance_matches_plain_search():
    rng = random.Random(2)
    for _ in range(200):
        pattern, text = "".join(rng.choices("abc", k=6)), "".join(rng.choices("abc", k=15))
        masks = {c: sum(1 << i for i, x in enumerate(pattern) if x == c) for c in pattern}
        best = min(edit_distance(pattern, text[a:b]) for a in range(16) for b in range(a, 16))
        assert decontamination.best_distance(pattern, text, masks) == best


def test_benchmark_items_are_found_through_edits(spark):
    rng = random.Random(4)
    items = [" ".join(words(rng, 20)) for _ in range(5)]
    other = " ".join(words(rng, 50))
    edited = items[1].replace(items[1][30], "", 1).replace(" ", ", ", 3).upper()
    rows = [(1, f"{other} {items[0]} {other}"), (2, f"{other}.\n{edited}! {other}"), (3, other), (4, None), (5, ""), (6, items[2][:60])]
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short")], "item_id int, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_benchmark_items(docs, bench).collect()}
    assert found == {(1, 0): 0, (2, 1): 1}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()} == {3, 4, 5, 6}
    assert decontamination.find_benchmark_items(docs, bench.limit(0)).count() == 0
    one_word = bench.union(spark.createDataFrame([(10, other.split()[0])], bench.schema))
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, one_word).collect()} == {3, 4, 5, 6}


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = [(1, "Who wrote Faust?"), (2, "水在什么温度下会沸腾?"), (3, "Python是什么"), (4, "?!"),
             (5, "春天来了花园里的树木都长出了新的叶子,孩子们在草地上高兴地跑来跑去")]
    rows = [(1, "Asked: who wrote Faust, and when?"), (2, "老师问水在什么温度下会沸腾然后等着"), (3, "请问Python是什么意思"),
            (4, "who wrote Fausts"), (5, "今天春天来了花园里的树木都长出了新的叶片孩子们在草地上高兴地跑来跑去吧"), (6, "水在什么温度会沸腾")]
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                                 spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id): r.edits for r in found} == {(1, 1): 0, (2, 2): 0, (3, 3): 0, (5, 5): 1}


def classes_of_all_pairs(texts: dict[int, str]) -> dict[int, int]:
    grams = {i: Counter(zip(*(t.split()[k:] for k in range(5)), strict=False)) for i, t in texts.items()}
    root = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if (grams[i] & grams[j]).total() >= 0.8 * (grams[i] | grams[j]).total():
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return root


@pytest.mark.parametrize("changes", [(0, 1, 2, 3), (0, 1, 2, 3, 12)])
def test_classes_of_near_copies_match_all_pairs(spark, changes):
    rng = random.Random(6)
    texts = {}
    for group in range(12):
        base = words(rng, 150)
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice(changes)):
                copy[rng.randrange(150)] = "changed"
            texts[len(texts)] = " ".join(copy)
    root = classes_of_all_pairs(texts)
    docs = spark.createDataFrame([*texts.items(), (900, None), (901, None), (902, ""), (903, ""), (None, None)],
                                 "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert {i: found[i] for i in texts} == root
    assert (found[900], found[901], found[902], found[903], found[None]) == (900, 901, 902, 902, None)
    kept = [r.doc_id for r in near_duplicates.drop_near_duplicates(docs.union(docs.limit(3))).collect()]
    assert sorted(x for x in kept if x is not None) == sorted({*root.values(), 900, 901, 902})


def test_texts_similar_to_few_of_their_bucket_join_their_class(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2_000)
    rng = random.Random(1)
    base, texts = words(rng, 150), {}
    for i in range(60):
        copy = list(base)
        for _ in range(rng.choice((1, 4, 5, 6))):
            copy[rng.randrange(150)] = "changed"
        texts[i] = " ".join(copy)
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == classes_of_all_pairs(texts)


def test_bpe_equals_the_library(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(bpe.vocabulary_path())
    found = by_id(bpe.decode(bpe.encode(docs)))
    assert bpe.encode(docs, decoded=True).count() == docs.count()
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (ids, library.decode(ids, skip_special_tokens=False)) and found[i][1] == (text or "")


def test_very_long_words_equal_the_library():
    from tokenizers import Tokenizer

    with open(bpe.vocabulary_path(), "rb") as file:
        own = bpe.ByteBpe(file.read())
    library, rng = Tokenizer.from_file(bpe.vocabulary_path()), random.Random(3)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=300_000)), "short words", "a" * 50_001,
             " \u00e9t\u00e9" + "".join(rng.choices("\u00e9\u00e8ab", k=5_000)), ""]
    ids, counts = own.encode(texts)
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert counts.tolist() == [len(x) for x in expected] and ids.tolist() == sum(expected, [])


def test_licences_with_their_differences(spark):
    rows = [(1, "Some words. Released under the MIT License.\nMore."), (2, "Released under the ISC License."),
            (3, "This work is licensed under the GNU General Public License, version 2."), (4, None), (5, ""),
            (6, "This project is now licensed under the terms of the MIT license."), (7, "We permit dogs. No license to kill.")]
    found = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.license for i, r in found.items()} == {1: "MIT", 2: "ISC", 3: "GPL-2.0", 6: "MIT"}
    assert rows[0][1][found[1].start:found[1].end] == "Released under the MIT License." and found[1].differences == []
    assert found[6].differences == [" > now"]


@pytest.mark.parametrize("before, mark, after", [("", "", ""), ("Copyright Some Body\n", " * ", "\n *\n * Other words"),
                                                 ("", "# ", "\n# 1. More words follow here")])
def test_licences_wrapped_over_lines(before, mark, after):
    scanner = licenses.Scanner(licenses.TEMPLATES)
    for name, key in [("BSD", "binary"), ("ISC", "fee"), ("MIT", "sublicense")]:
        notice = next(t.text for t in licenses.TEMPLATES if t.license == name and key in t.keys).split(": The above")[0]
        for width in (40, 70):
            wrapped = f"\n{mark}".join(textwrap.wrap(notice, width))
            text = f"{before}{mark}{wrapped}{after}"
            found = scanner.scan(text)
            assert [(x[2], x[4]) for x in found] == [(name, [])]
            assert text[found[0][0]:found[0][1]] == wrapped


@pytest.mark.parametrize("license, notice", [
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
     "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
     "option) any later version."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU "
     "General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your "
     "option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
     "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
     "your option) any later version."),
    ("MIT", "SPDX-License-Identifier: MIT"), ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.")])
def test_standard_notices(license, notice):
    scanner = licenses.Scanner(licenses.TEMPLATES)
    for mark in ("", "// ", "# "):
        text = mark + notice.replace("\n", f"\n{mark}") + f"\n\n{mark}Something else."
        assert [x[2] for x in scanner.scan(text)] == [license]


@pytest.mark.parametrize("text", [
    "You need a driving license to rent a car in version 3 of the game.", "The city permits parking in the public domain.",
    "The General Public License is discussed in chapter 2.", "An SPDX-License-Identifier line names the license of a file.",
    "Her work on attribution is licensed to a publisher.", "Fishing is permitted with a license from the office."])
def test_sentences_about_licences_are_no_notices(text):
    assert licenses.Scanner(licenses.TEMPLATES).scan(text) == []


def test_a_notice_without_a_full_stop_ends_with_its_line():
    found = licenses.Scanner(licenses.TEMPLATES).scan("Some title\nReleased under the MIT License\nEnjoy")
    assert [x[:3] for x in found] == [(11, 41, "MIT")]


def test_token_archive_reads_back_what_the_library_gives(docs, texts, spark, tmp_path):
    from tokenizers import Tokenizer

    token_archive.write_archive(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), str(tmp_path / "ids"))
    found, start = by_id(token_archive.read_documents(spark, str(tmp_path / "ids"))), 0
    library = Tokenizer.from_file(bpe.vocabulary_path())
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_archive.END_ID]
        assert found[i] == (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_encoder_keeps_frequent_stretches_when_it_has_met_too_many(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_archive, "KNOWN_STRETCHES", 60)
    rng, library = random.Random(4), Tokenizer.from_file(bpe.vocabulary_path())
    with open(bpe.vocabulary_path(), "rb") as file:
        encoder = token_archive.Encoder(file.read())
    for number in range(8):
        column = [f"“{w}”, {w}'s ({w}) often!\n\n{w}?!\u3000\u3000{w}. <|endoftext|>{w}\t" for w in words(rng, 12)]
        column = [*column, "often", "'s", "\u3000\u3000x", ""] if number < 7 else ["something new"]
        ids, counts = encoder.encode(pa.array(column))
        expected = [[*library.encode(text, add_special_tokens=False).ids, token_archive.END_ID] for text in column]
        assert ids.tolist() == list(itertools.chain.from_iterable(expected)) and counts.tolist() == list(map(len, expected))
    assert b" often" in encoder.known and len(encoder.known) < 60


def test_words_that_a_running_hash_takes_for_equal_keep_their_own_ids():
    from tokenizers import Tokenizer

    # Thue-Morse words and their opposites have equal polynomial hashes modulo 2^64 for every base.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    with open(bpe.vocabulary_path(), "rb") as file:
        ids, counts = token_archive.Encoder(file.read()).encode(pa.array([f"x {one} y", f"x {other} y"]))
    library = Tokenizer.from_file(bpe.vocabulary_path())
    expected = [[*library.encode(f"x {word} y", add_special_tokens=False).ids, token_archive.END_ID] for word in (one, other)]
    assert ids.tolist() == expected[0] + expected[1] and counts.tolist() == [len(x) for x in expected]


def test_grammar_leaves_no_frequent_pair():
    rng = np.random.default_rng(2)
    phrases = [rng.integers(0, 500, rng.integers(2, 30)) for _ in range(200)]
    ids = np.concatenate([phrases[i] for i in np.minimum(rng.zipf(1.3, 9000) - 1, 199)])
    rules, lengths, body = token_archive.compress(ids)
    assert (token_archive.expand(body, rules, lengths) == ids).all()
    pairs = Counter(zip(body[:-1].tolist(), body[1:].tolist(), strict=True))
    # Equal neighbours overlap, so only every other one can be replaced.
    assert max(n for (a, b), n in pairs.items() if a != b) < token_archive.MIN_USES


def test_grammar_expands_any_range():
    ids = np.random.default_rng(1).integers(0, 9, 5000)
    rules, lengths, body = token_archive.compress(ids)
    assert len(rules) and len(body) < len(ids)
    assert (token_archive.expand(body, rules) == ids).all() and (token_archive.expand(body, rules, lengths) == ids).all()
    for start, stop in [(0, 1), (17, 400), (4999, 5000)]:
        assert (token_archive.read_range(body, rules, lengths, start, stop) == ids[start:stop]).all()


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert quality.clean_documents(none).count() == 0
    assert bpe.encode(none).count() == 0 and licenses.find_licenses(none).count() == 0
    assert language_model.score(none, F.lit(True), F.lit(False)).count() == 0
    assert language.learn(none) is None and language.identify(docs, None).where("lang_pred != 'und'").count() == 0
