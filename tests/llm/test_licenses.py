import re

from tests.llm.documents import TEXTS, frame
from tripflow.llm import licenses, queries
from tripflow.llm.license_rules import NOTICES, PHRASES, TRIGGERS, signatures

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
STATEMENTS = [
    (1, "Licensed under CC BY-NC 4.0. Released UNDER the MIT\nLicense; under the mit license."),
    (2, "SPDX-License-Identifier: GPL-3.0-or-later"),
    (3, "Licensed under the Apache License, Version 2.0."),
    (4, "submit license under the mit licenses, cc by nc2"),
    (5, "apache license version 2apache license version 2 under the mit license" * 2),
    (6, "under the mıt license, Under The MIT License"),
    (7, "cc by nc " * 3000),
]


def plain(text):
    """Places of the phrases, by comparing every run of words."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    found = [(i, label) for label, phrase in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_match_a_plain_search(spark, work):
    rows = STATEMENTS + TEXTS
    frame(spark, rows).write.parquet(f"{work}/documents.parquet")
    got = queries.license_statements(spark, work).collect()
    expected = [(i, *plain(t)) for i, t in rows]
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(expected, key=str)
    for r in got:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_statements_are_labelled_and_inner_mentions_dropped(spark):
    rows = {r.id: r.detections for r in licenses.scan_licenses(frame(spark, STATEMENTS)).collect()}
    assert [(d.label, d.first, d.last) for d in rows[2]] == [("gpl-3", 0, 7)]
    assert [(d.label, d.first, d.phrase) for d in rows[3]] == [("apache-2", 0, False), ("apache-2", 3, True)]


def test_every_signature_is_reachable():
    rules = signatures()
    assert len(rules) > 300
    for rule in rules:
        re.compile(rule["pattern"])
    for phrase in PHRASES.values():
        assert any(t in f" {phrase} " for t in TRIGGERS)


def test_every_form_and_notice_is_found_by_itself(spark):
    """Each statement is the whole text, so nothing else in it can start the search."""
    statements = [
        ("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
        ("mpl-2", "Released under the terms of the MPL 2.0"),
        ("mpl-2", "Subject to the terms of the MPL 2.0"),
        ("gpl-3", "This project is governed by the GPL v3"),
        ("gpl-3", "It is under the GPL v3"),
        ("zlib", "Licence: zlib"),
        ("zlib", "A zlib style license"),
    ]
    for label, _, _, sentence in NOTICES:
        plain_sentence = sentence.replace("(?! provided)", "").replace("[a-z ]{0,40}", "").replace("(?:prior )?(?:written )?", "")
        statements.append((label, re.sub(r"\(\?:([^|)]*)[^)]*\)", r"\1", plain_sentence)))
    found = {r.id: {d.label for d in r.detections} for r in licenses.scan_licenses(frame(spark, [(i, t) for i, (_, t) in enumerate(statements)])).collect()}
    assert [s for i, s in enumerate(statements) if s[0] not in found[i]] == []


def test_no_documents(spark):
    assert licenses.scan_licenses(frame(spark, [])).count() == 0
