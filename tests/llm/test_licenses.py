"""Licence notices as they stand in real files, and matches against every window's cosine."""

import math
import random
import re
from collections import Counter

import pytest

from trendline.llm import licenses

FOUND = {
    "MIT License\n\nCopyright (c) 2020 A. Nobody\n": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software": "MIT",
    "                                 Apache License\n                           Version 2.0, January 2004\n": "Apache-2.0",
    "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file": "Apache-2.0",
    "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": "GPL-3.0",
    "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n": "GPL-2.0",
    " * it under the terms of the GNU Lesser General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n": "LGPL-3.0",
    "// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x;": "MIT OR Apache-2.0",
    "# spdx-license-identifier: Zlib": "Zlib",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n": "BSD-2-Clause",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
    "3. Neither the name of Example Corp. nor the names of its contributors may be\nused to endorse or promote products derived from this software": "BSD-3-Clause",
    "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": "MPL-2.0",
    "a driving license, the general public and version 3 of the plan": None,
    "License\nLicense": None,
    "mit der Bahn, mit dem Rad": None,
    "": None,
}


def scanned(spark, texts):
    rows = [(i, f"d{i}/x.txt", t) for i, t in enumerate(texts)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    return {r.doc_id: (r.license, r.score) for r in got}


def test_real_notices(spark):
    texts = [*FOUND, *(f"plain prose about the {i} sights of a town" for i in range(40)), "word " * 300_000 + "MIT License"]
    got = scanned(spark, texts)
    assert {t: got[i][0] for i, t in enumerate(FOUND)} == FOUND
    assert {got[i][0] for i in range(len(FOUND), len(texts) - 1)} == {None}
    assert got[len(texts) - 1][0] == "MIT"


def test_like_every_window(spark):
    rng = random.Random(3)
    notices = [(name, licenses.words_of(line), {w.lower() for w in re.findall(r"\d+(?:\.\d+)?|\b[A-Z]{2,}\b", line)})
               for name, text in licenses.TEMPLATES.items() for line in text.splitlines()]
    vocabulary = {w for _, words, _ in notices for w in words}
    pool = sorted(vocabulary) + ["town", "river"]
    texts = []
    for _ in range(150):
        words = [w if rng.random() < 0.8 else rng.choice(pool) for w in rng.choice(notices)[1]]
        texts.append(" ".join(rng.choices(pool, k=rng.randint(0, 6)) + words + rng.choices(pool, k=rng.randint(0, 6))))
    held = Counter(w for t in texts for w in set(t.split()))
    weight = lambda w: math.log((len(texts) + 1) / (held[w] + 1 if w in vocabulary else 1)) + 1

    def cosine(a, b):
        a, b = ({w: n * weight(w) for w, n in Counter(x).items()} for x in (a, b))
        return sum(x * b.get(w, 0) for w, x in a.items()) / math.hypot(*a.values()) / math.hypot(*b.values())

    got = scanned(spark, texts)
    for i, text in enumerate(texts):
        words, best = text.split(), {}
        for name, notice, needed in notices:
            for at in range(max(1, len(words) - len(notice) + 1)):
                part = words[at:at + len(notice)]
                if needed <= set(part) and (score := cosine(part, notice)) >= licenses.LEAST:
                    best[name] = max(best.get(name, 0), score)
        if "BSD-3-Clause" in best:
            best.pop("BSD-2-Clause", None)
        assert got[i][1] == pytest.approx(max(best.values(), default=0))
        assert got[i][0] is None if not best else best[got[i][0]] == pytest.approx(max(best.values()))
