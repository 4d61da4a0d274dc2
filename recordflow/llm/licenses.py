"""Licence notices in documents, found by conditional compression.

Sentences that speak of rights are compressed with each template as a raw zstandard
dictionary. The template that saves most is the likely source; a comparison word by
word then confirms it and tells how the wording differs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.llm import tables

MIN_SAVING = 0.3
MAX_DIFFERENT = 0.2


class Template(NamedTuple):
    """A notice, its licence, and the words without which it would be another licence's."""

    license: str
    keys: frozenset[str]
    text: str


# Identifiers that files state in a line of their own.
SPDX = ("MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Zlib", "Unlicense", "MPL-2.0", "EPL-2.0", "BSL-1.0",
        "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later",
        "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0")

# The notice that the GNU licences ask for in every file, and the names that go into it.
GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
              "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
              "later version.")
GNU = [("GPL-2.0-or-later", "general 2", "General Public License", "2"),
       ("GPL-3.0-or-later", "general 3", "General Public License", "3"),
       ("LGPL-2.1-or-later", "lesser 2.1", "Lesser General Public License", "2.1"),
       ("LGPL-3.0-or-later", "lesser 3", "Lesser General Public License", "3"),
       ("AGPL-3.0-or-later", "affero 3", "Affero General Public License", "3")]

CREATIVE_COMMONS = [("CC-BY-4.0", "Attribution"), ("CC-BY-SA-4.0", "Attribution-ShareAlike"),
                    ("CC-BY-NC-4.0", "Attribution-NonCommercial"), ("CC-BY-ND-4.0", "Attribution-NoDerivatives"),
                    ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike"),
                    ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives")]

# Usual notices of widespread licences, and the terms of the short ones.
TEMPLATES = [Template(name, frozenset(keys.split()), text) for name, keys, text in [
    ("MIT", "mit", "Released under the MIT License."),
    ("MIT", "mit", "This project is licensed under the terms of the MIT license."),
    ("MIT", "sublicense", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     "and associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
     "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
     "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
     "conditions: The above copyright notice and this permission notice shall be included in all copies or substantial "
     "portions of the Software."),
    ("Apache-2.0", "apache 2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "apache 2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
     "file except in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "gnu general 3", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "gnu general 2", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "gnu lesser 3", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "gnu affero 3", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "mozilla 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "bsd", "Released under the BSD License."),
    ("ISC", "isc", "Released under the ISC License."),
    ("ISC", "fee", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
     "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "redistribution binary", "Redistribution and use in source and binary forms, with or without modification, "
     "are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "by 4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "by-sa 4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "by-nc 4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "by-nd 4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "cc0", "Released into the public domain under CC0 1.0."),
    ("Unlicense", "unencumbered", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "as-is damages", "This software is provided 'as-is', without any express or implied warranty. In no event will "
     "the authors be held liable for any damages arising from the use of this software."),
    ("Zlib", "freely", "Permission is granted to anyone to use this software for any purpose, including commercial "
     "applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("BSL-1.0", "boost", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "eclipse 2.0", "This program and the accompanying materials are made available under the terms of the Eclipse "
     "Public License 2.0."),
    ("all-rights-reserved", "rights reserved", "All rights reserved."),
    *((name, f"spdx-license-identifier {name.lower()}", f"SPDX-License-Identifier: {name}") for name in SPDX),
    *((name, f"gnu later {keys}", GNU_NOTICE.format(name=full, version=version)) for name, keys, full, version in GNU),
    *((name, f"{full.lower()} 4.0", f"This work is licensed under a Creative Commons {full} 4.0 International License.")
      for name, full in CREATIVE_COMMONS),
]]

# What every notice above has at least one of.
SIGNS = ("licen", "permi", "public domain", "rights reserved")

_SENTENCE = regex.compile(r"\S(?:[^\n.!?]|[.!?](?!\s|$))*[.!?]?")
_WORD = regex.compile(r"[\w.-]*\w")
# Marks that make a line a comment, and line breaks inside a paragraph.
_COMMENT = regex.compile(r"^[ \t]*+(?:#++|//++|/?\*++/?|;++|--++|%++|>++)(?=\s|$)", regex.MULTILINE)
_WRAP = regex.compile(r"\n(?![ \t\r]*+(?:\n|$))")


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def unwrap(text: str) -> str:
    """``text`` with each paragraph on one line and without comment marks; every letter keeps its place."""
    return _WRAP.sub(" ", _COMMENT.sub(lambda mark: " " * len(mark[0]), text))


def agreement(text: str, differences: list[str]) -> int:
    """Words that agree with a template, less those that differ."""
    sides = [[len(words(x)) for x in difference.split(">")] for difference in differences]
    return len(words(text)) - sum(found + max(expected, found) for expected, found in sides)


class Scanner:
    def __init__(self, templates: list[Template]):
        self.templates = [(t, words(t.text)) for t in templates]
        self.most_words = max((len(x) for _, x in self.templates), default=0) / (1 - MAX_DIFFERENT)
        # The frame's fixed bytes say nothing about the text.
        options = {"write_checksum": 0, "write_content_size": 0, "write_dict_id": 0}
        settings = zstandard.ZstdCompressionParameters.from_level(
            19, format=zstandard.FORMAT_ZSTD1_MAGICLESS, **options)
        self.alone = zstandard.ZstdCompressor(compression_params=settings)
        self.given = [zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
            t.text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for t in templates]
        self.match = lru_cache(maxsize=100_000)(self._match)

    def savings(self, text: str) -> list[float]:
        """Part of the compressed size that each template saves."""
        data = text.encode()
        size = len(self.alone.compress(data))
        return [1 - len(x.compress(data)) / size for x in self.given]

    def _match(self, text: str) -> tuple[str, float, list[str]] | None:
        """Licence, saving and word differences of the template behind ``text``."""
        savings, found = self.savings(text), words(text)
        ranked = sorted(range(len(savings)), key=lambda k: (-savings[k], k))
        best, present = None, set(found)
        for k in ranked:
            template, expected = self.templates[k]
            too_long = (1 - MAX_DIFFERENT) * len(found) > len(expected)
            if savings[k] < MIN_SAVING or too_long or not template.keys & present:
                continue
            codes = SequenceMatcher(None, expected, found, autojunk=False).get_opcodes()
            same = [i for i, code in enumerate(codes) if code[0] == "equal"]
            if not same:
                continue
            # A notice may be a part of the template: what comes before or after is no difference.
            inner = [c for i, c in enumerate(codes) if c[0] != "equal" and (c[0] != "delete" or same[0] < i < same[-1])]
            changed = sum(max(b - a, d - c) for _, a, b, c, d in inner)
            lost = {w for _, a, b, _, _ in inner for w in expected[a:b]} & template.keys
            if changed <= MAX_DIFFERENT * len(found) and not lost and (best is None or changed < best[0]):
                best = changed, k, [f"{' '.join(expected[a:b])} > {' '.join(found[c:d])}" for _, a, b, c, d in inner]
        return best and (self.templates[best[1]][0].license, savings[best[1]], best[2])

    def scan(self, text: str) -> list[tuple[int, int, str, float, list[str]]]:
        """Start, end, licence, saving and differences of every notice."""
        small = text.lower()
        if not any(sign in small for sign in SIGNS):
            return []
        found, joined = [], unwrap(text)
        for sentence in _SENTENCE.finditer(joined):
            part = " ".join(sentence[0].lower().split())
            if any(sign in part for sign in SIGNS):
                found += self._notices(text, joined, *sentence.span())
        return found

    def _notices(self, text: str, joined: str, start: int, end: int) -> list[tuple[int, int, str, float, list[str]]]:
        """Notices in a sentence. Lines before and after one may lack a full stop, so each run of
        lines is tried, and those that agree best with a template are taken."""
        breaks = [start, *(k + 1 for k in range(start, end) if text[k] == "\n"), end]
        tried = []
        for i, first in enumerate(breaks[:-1]):
            for last in breaks[i + 1:]:
                run = joined[first:last]
                part = " ".join(run.split())
                if len(words(part)) > self.most_words:
                    break
                if any(sign in part.lower() for sign in SIGNS) and (match := self.match(part)):
                    at = first + len(run) - len(run.lstrip())
                    tried.append((agreement(part, match[2]), at, first + len(run.rstrip()), match))
        taken = []
        for _, at, to, match in sorted(tried, key=lambda x: (-x[0], -x[3][1], x[1])):
            if all(to <= a or b <= at for a, b, *_ in taken):
                taken.append((at, to, *match))
        return sorted(taken, key=lambda x: x[0])


def find_licenses(docs: DataFrame, templates: list[Template] = TEMPLATES, id_column: str = "doc_id") -> DataFrame:
    """One row per licence notice in the whole ``text`` of each document: ``license``,
    ``start`` and ``end`` in letters, ``saving`` (part of its compressed size that the
    template explains) and ``differences`` ("template words > words found").

    Null and empty texts have none; repeated rows repeat theirs. Other columns are not
    read. ``templates`` travel with the code and should be no more than some hundred."""
    docs = docs.select(F.col(id_column).alias("id"), "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates)
        for batch in batches:
            found = [(row, *hit) for row, text in enumerate(batch.column("text"))
                     for hit in scanner.scan(text.as_py() or "")]
            column = lambda k, kind: pa.array([hit[k] for hit in found], kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(column(0, pa.int64())), column(3, pa.string()), column(1, pa.int32()),
                 column(2, pa.int32()), column(4, pa.float64()), column(5, pa.list_(pa.string()))],
                ["id", "license", "start", "end", "saving", "differences"])

    kind = dict(docs.dtypes)["id"]
    return docs.mapInArrow(run, f"id {kind}, license string, start int, end int, saving double, "
                                "differences array<string>").withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(tables.read(spark, folder, "documents"))
