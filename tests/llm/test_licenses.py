"""Licence scans against regular expressions over words, and expressions with known values."""

import random
import re

import pytest

from tessera.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def brute(text):
    words = WORD.findall(lowered(text or ""))
    places = []
    for phrase, label in licenses.NOTICES.items():
        own = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_places_equal_brute_force(spark):
    rng = random.Random(1)
    parts = ["Under the MIT", "License", "mit license", "Apache", "License, Version 2.0", "CC", "by-nc", "CC BY-NC 4.0", "é", "x\x7fy",
             "under the", "MÍT", " ", " ", "2", "\n\n", "ſ", "K"]
    texts = ["".join(rng.choice(parts) + rng.choice(" -\t_/") for _ in range(rng.randrange(40))) for _ in range(300)]
    texts += [None, "", " ", "cc by nc cc by nc", "under the mit license " * 20_000]
    rows = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, labels string, n_words long")
    found = {r.doc_id: r for r in licenses.find_licences(rows).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate([*texts, texts[0]]):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


@pytest.mark.parametrize(
    ("text", "labels", "score"),
    [
        ("SPDX-License-Identifier: MIT", "mit", 0.1),
        ("// spdx-license-identifier: (GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause */", "bsd-3-clause,gpl-2", 0.35),
        ("SPDX-License-Identifier: AGPL-3.0+ or MIT and Apache-2.0\nAND all that", "agpl-3,apache-2,mit", 0.2),
        ("SPDX-License-Identifier: ((CC-BY-NC-4.0) or", "cc-by-nc", 0.9),
        ("SPDX-License-Identifier: GPL-3.0 and", "gpl-3", 0.7),
        ("SPDX-License-Identifier: MIT with", "mit", 0.1),
        ("SPDX-License-Identifier: something else", "", 0.0),
        ("SPDX-License-Identifier:", "", 0.0),
        ("SPDX-License-Identifier: LicenseRef-Own AND MIT", "licenseref-own,mit", 1.0),
        ("licensed under the GNU General Public License, version 3.", "gpl-3", 0.7),
        ("Released under the MIT License. All rights reserved", "all-rights-reserved,mit", 1.0),
        ("no licence here", "", 0.0),
    ],
)
def test_expressions(text, labels, score):
    found = licenses.scan(text.encode())
    assert (",".join(sorted(found.labels)), round(found.restricts, 6)) == (labels, score)


def test_an_empty_table_gives_an_empty_one(spark):
    assert licenses.find_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []
