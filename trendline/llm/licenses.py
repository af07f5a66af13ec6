"""Find the licence of every file in a tree.

Every passage of a file is compared with the notices, headings and opening sentences of
common licences by the cosine of sparse TF-IDF vectors; word weights come from how many
files hold a word. An SPDX tag names its licence outright. A file without a licence of its
own takes that of the nearest directory above it that has a licence file, found by joining
files and licence files on directory paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.llm.common import cut

#: Each line is a notice that stands for its licence. A match must hold the numbers and the
#: words in capitals, which tell licences apart.
TEMPLATES = {
    "MIT": """Released under the MIT License.
        MIT LICENSE
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files""",
    "Apache-2.0": """Licensed under the APACHE License, Version 2.0.
        APACHE License Version 2.0""",
    "GPL-2.0": """GNU General Public License, version 2
        under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License""",
    "GPL-3.0": """This work is licensed under the GNU General Public License, version 3.
        GNU General Public License, version 3
        under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License""",
    "LGPL-2.1": """GNU LESSER General Public License, version 2.1
        under the terms of the GNU LESSER General Public License as published by the Free Software Foundation; either version 2.1 of the License""",
    "LGPL-3.0": """GNU LESSER General Public License, version 3
        under the terms of the GNU LESSER General Public License as published by the Free Software Foundation, either version 3 of the License""",
    "AGPL-3.0": """GNU AFFERO General Public License, version 3
        under the terms of the GNU AFFERO General Public License as published by the Free Software Foundation, either version 3 of the License""",
    "BSD-2-Clause": """BSD 2-Clause License
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met""",
    "BSD-3-Clause": """BSD 3-Clause License
        Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software""",
    "MPL-2.0": """MOZILLA Public License Version 2.0
        This Source Code Form is subject to the terms of the MOZILLA Public License, v. 2.0.""",
    "ISC": """ISC LICENSE
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC-BY-4.0": """Licensed under CC BY 4.0.
        CREATIVE COMMONS Attribution 4.0 International""",
    "CC-BY-SA-4.0": """Licensed under CC BY-SA 4.0.
        CREATIVE COMMONS Attribution-SHAREALIKE 4.0 International""",
    "CC-BY-NC-4.0": """Licensed under CC BY-NC 4.0.
        CREATIVE COMMONS Attribution-NONCOMMERCIAL 4.0 International""",
}
#: Licences whose text holds that of another one.
EXTENDS = {"BSD-3-Clause": "BSD-2-Clause"}
#: Least cosine of a match, and the names of files that speak for their directory.
LEAST, LICENSE_FILE = 0.6, r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[\w.+-]+)*)", re.IGNORECASE)


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _count_files(vocabulary: frozenset):
    def count(batches):
        held, files = Counter(), 0
        for batch in batches:
            for text in batch.column("text"):
                held.update(vocabulary.intersection(words_of(text.as_py() or "")))
                files += 1
        yield pa.RecordBatch.from_arrays([pa.array(["", *held]), pa.array([files, *held.values()], pa.int64())], ["word", "n"])
    return count


def _vector(words: list[str], weights: dict, other: float) -> dict:
    """Unit vector of a window; words outside the templates weigh as much as one that no file holds."""
    raw = {w: n * weights.get(w, other) for w, n in Counter(words).items()}
    norm = math.sqrt(sum(x * x for x in raw.values())) or 1.0
    return {w: x / norm for w, x in raw.items()}


def _telling(vector: dict, least: float) -> set:
    """Words of which a window must hold one: the others together can't reach a cosine of ``least``."""
    rest, telling = 0.0, set()
    for word in sorted(vector, key=vector.get):
        rest += vector[word] ** 2
        if rest >= least * least:
            telling.add(word)
    return telling


@dataclass
class Notice:
    """A template line as a vector, with the words that a match needs."""
    name: str
    size: int
    vector: dict
    telling: set
    needed: set
    gains: np.ndarray


def notices_of(templates: dict, weights: dict, other: float, least: float) -> list[Notice]:
    known = []
    for name, text in templates.items():
        for line in filter(words_of, text.splitlines()):
            words = words_of(line)
            vector = _vector(words, weights, other)
            needed = {w for w in words if re.search(rf"\b{re.escape(w.upper())}\b", line)}
            gains = np.array([vector.get(w, 0.0) * x for w, x in weights.items()] + [0.0])
            known.append(Notice(name, len(words), vector, _telling(vector, least), needed, gains))
    return known


def _sums(values: np.ndarray, size: int) -> np.ndarray:
    """Sum of every ``size`` consecutive values."""
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[size:] - total[:-size]


def _match(templates: dict, weights: dict, other: float, least: float):
    known = notices_of(templates, weights, other, least)
    code = {w: i for i, w in enumerate(weights)}
    squares = np.array([*weights.values(), other]) ** 2

    def best_match(text: str) -> tuple:
        words = words_of(text)
        held = set(words)
        if "spdx" in held and (tag := _SPDX.search(text)):
            return 1.0, tag[1]
        codes, best = None, {}
        for notice in known:
            if notice.telling.isdisjoint(held) or not notice.needed <= held:
                continue
            if codes is None:
                codes = np.fromiter((code.get(w, len(code)) for w in words), np.int64, len(words))
            size = min(notice.size, len(words))
            # A window's norm is at least this root, which it exceeds where words repeat.
            bound = _sums(notice.gains[codes], size) / np.sqrt(_sums(squares[codes], size))
            for at in np.flatnonzero(bound >= least - 1e-6).tolist():
                score = best.get(notice.name, 0.0)
                if bound[at] > score and notice.needed.issubset(words[at:at + size]):
                    part = _vector(words[at:at + size], weights, other)
                    best[notice.name] = max(score, sum(x * notice.vector.get(w, 0.0) for w, x in part.items()))
        found = {name: round(score, 9) for name, score in best.items() if score >= least}
        for name, base in EXTENDS.items():
            if name in found:
                found.pop(base, None)
        return max(((score, name) for name, score in found.items()), key=lambda b: b[0], default=(0.0, None))

    def match(batches):
        for batch in batches:
            found = [best_match(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("path"), pa.array([name for _, name in found], pa.string()), pa.array([score for score, _ in found], pa.float64())], ["doc_id", "path", "license", "score"])
    return match


def folder_of(path: Column) -> Column:
    """The path without its last part; empty at the top."""
    return F.regexp_replace(path, r"(^|/)[^/]*$", "")


def scan_licenses(files: DataFrame, templates: dict = TEMPLATES, least: float = LEAST) -> DataFrame:
    """(doc_id, path, license, score, inherited_from), one row per file (doc_id, path, text).

    ``score`` is the cosine of the best match in the file, at least ``least``, or 0 without
    one; a tie goes to the licence listed first in ``templates``. An SPDX tag counts as 1 and
    gives its whole expression. ``inherited_from`` is the directory whose licence file decided,
    null for a file's own licence. A null or empty text has no licence of its own; a null path
    has none to give or inherit. Repeated rows are judged alike, each for itself; an empty
    table gives no rows. Of several licence files in a directory the best match counts, then
    the last name.
    """
    vocabulary = frozenset(w for t in templates.values() for w in words_of(t))
    files = files.select("doc_id", "path", "text")
    held = dict(tuple(r) for r in files.select("text").mapInArrow(_count_files(vocabulary), "word string, n long").groupBy("word").agg(F.sum("n")).collect())
    total = held.get("") or 0
    other = math.log(total + 1) + 1
    weights = {w: math.log((total + 1) / (held.get(w, 0) + 1)) + 1 for w in vocabulary}
    own = cut(files.mapInArrow(_match(templates, weights, other, least), "doc_id long, path string, license string, score double"))
    given = cut(own.filter(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE)).groupBy(folder_of(F.col("path")).alias("above"))
                .agg(F.max_by("license", F.struct("score", "license")).alias("given")))
    folders = own.filter("license is null and path is not null").select(folder_of(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))).alias("above")).distinct()
    nearest = cut(above.join(given, "above").groupBy("folder").agg(F.max_by("given", F.length("above")).alias("given"), F.max_by("above", F.length("above")).alias("above")))
    found = own.withColumn("folder", F.when(F.col("license").isNull(), folder_of(F.col("path")))).join(nearest, "folder", "left")
    return found.select("doc_id", "path", F.coalesce("license", "given").alias("license"), "score", F.col("above").alias("inherited_from"))
