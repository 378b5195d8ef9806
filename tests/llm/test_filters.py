"""Rules, licences, URLs, language, quality and mixing on small made-up rows."""

import random
import re

import pytest

from quotelake.llm import language_id, license_scan, quality_classifier, quality_rules, source_mixing, url_filter
from quotelake.llm.license_templates import TEMPLATES
from quotelake.llm.text_columns import first_of_each

# Made-up texts: odd spaces, repeats, symbols, duplicate lines, NULL, empty and very long.
ROWS = [
    (1, None, "a"),
    (None, "", None),
    (2, "a b c d e f a b c d e x y z " * 3, "a"),
    (2, "a b c d e f a b c d e x y z " * 3, "a"),
    (3, "line one\nline one\n\n \nother # $ line\nline one", "b"),
    (4, "one two three four five six seven eight nine ten", "b"),
    (5, "long text " * 20_000, "c"),
    (6, "same same same same same same same\x0bsame é漢", "c"),
]


def repeated_words(words):
    starts = {}
    for i in range(len(words) - 4):
        starts.setdefault(tuple(words[i : i + 5]), []).append(i)
    return len({i + k for found in starts.values() if len(found) > 1 for i in found for k in range(5)})


def test_rule_ledger(spark, documents):
    expected = []
    for doc_id, text, _ in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected.append((doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated_words(words)))
    ledger = quality_rules.rule_ledger(documents(ROWS))
    got = ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    removed = {r["rule"]: (r["failed"], r["failed_only"]) for r in quality_rules.ablation(ledger, "v2").collect()}
    few = [r for r in ledger.collect() if r["n_words"] < 10]
    assert removed["few_words"][0] == len(few)


def test_license_notices(spark, documents):
    name, notice = TEMPLATES[0]
    rng = random.Random(1)
    filler = " ".join(rng.choice(["red", "green", "blue", "grey"]) for _ in range(3000))
    rows = [(1, f"{filler} {notice} {filler}", "a"), (2, filler, "a"), (3, None, None), (4, notice.upper(), "b"), (5, "", "b")]
    found = {r["doc_id"]: r["licenses"] for r in license_scan.scan_licenses(documents(rows)).collect()}
    assert name in found[1] and name in found[4]
    assert found[2] == found[3] == found[5] == []


def test_short_license_notices(documents):
    texts = ["One line.\nAll rights reserved.\nAnother.", "ALL RIGHTS  RESERVED", "All rights are reserved.", "Overall rights reserved", "all rights"]
    found = license_scan.scan_licenses(documents([(i, text, "a") for i, text in enumerate(texts)])).collect()
    assert {r["doc_id"] for r in found if r["licenses"] == ["LicenseRef-All-Rights-Reserved"]} == {0, 1}
    assert all(r["licenses"] == [] for r in found if r["doc_id"] > 1)
    alone = license_scan.scan_licenses(documents([(1, "In the public domain!", "a")]), [("X", "Public domain")])
    assert alone.first()["licenses"] == ["X"]


# Usual notices, shortened for the test.
GNU = (
    "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
    "Foundation; either version {} of the License, or (at your option) any later version."
)
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice. "
    "2. Redistributions in binary form must reproduce the above copyright notice in the documentation and/or other "
    "materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
)
ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
ADVERTISING = (
    "3. All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software. 4. "
)
ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies. "
    'THE SOFTWARE IS PROVIDED "AS IS"'
)
NOTICES = [
    ("This program is free software; " + GNU.format("General Public License", 2), ["GPL-2.0"]),
    ("This program is free software: " + GNU.format("General Public License", 3), ["GPL-3.0"]),
    ("This library is free software; " + GNU.format("Lesser General Public License", "2.1"), ["LGPL-2.1"]),
    ("This program is free software: " + GNU.format("Affero General Public License", 3), ["AGPL-3.0"]),
    (GNU.format("General Public License", 2) + "\n" + GNU.format("Lesser General Public License", 3), ["GPL-2.0", "LGPL-3.0"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("SPDX-License-Identifier: LGPL-2.0-or-later", ["LGPL-2.0"]),
    ("released under GPLv3", ["GPL-3.0"]),
    (BSD.format(""), ["BSD-2-Clause"]),
    (BSD.format("3. " + ENDORSEMENT), ["BSD-3-Clause"]),
    (BSD.format("* " + ENDORSEMENT), ["BSD-3-Clause"]),
    (BSD.format(ADVERTISING + ENDORSEMENT), ["BSD-4-Clause"]),
    (BSD.format("") + "\n" + BSD.format("3. " + ENDORSEMENT), ["BSD-2-Clause", "BSD-3-Clause"]),
    (ISC, ["ISC"]),
    ("Licensed under the MIT License", ["MIT"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("See https://creativecommons.org/licenses/by-nc-sa/3.0/", ["CC-BY-NC-SA-3.0"]),
    ("Dedicated to the public domain under CC0 1.0 Universal", ["CC0-1.0"]),
    ("license = MIT", ["MIT"]),
    ("This project is MIT licensed.", ["MIT"]),
    ("MIT License\n\nCopyright (c) 2020", ["MIT"]),
    ("Mozilla Public License Version 2.0", ["MPL-2.0"]),
    ("Released under the GNU Lesser GPL v3", ["LGPL-3.0"]),
    ("Some text first. GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", ["LGPL-3.0"]),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991", ["GPL-2.0"]),
    ("a work licensed under version 3 of the GNU Affero General Public License into a single combined work", []),
    ("Use of this source code is governed by a BSD-style license.", ["LicenseRef-BSD"]),
    ("Photo: CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
    ("He worked at MIT under a general license to roam.", []),
    ("Written under the guidance of Harvard and MIT staff.", []),
]


def test_licenses_are_told_apart(documents):
    found = license_scan.scan_licenses(documents([(i, text, "a") for i, (text, _) in enumerate(NOTICES)])).collect()
    assert {NOTICES[r["doc_id"]][0]: r["licenses"] for r in found} == dict(NOTICES)


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/x?y", "http://example.net/de/", "https://x.org/fr/#a", "no url", None, "http://notexample.com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(pages).collect()}
    assert found[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found[1] == ("example.net", "/de/", "net/", "block")
    assert found[2] == ("x.org", "/fr/", "org/fr/", "allow")
    assert found[3][:3] == found[4][:3] == ("", "", None)
    assert found[5][2] is None


def test_urls_without_a_rule_are_judged_by_their_look(spark):
    """All decided .com URLs are blocked and all decided .org URLs allowed, which says nothing of the others."""
    rng = random.Random(4)

    def word():
        return "".join(rng.choice("aeionrst") for _ in range(rng.randint(4, 9)))

    def tracker(suffix):
        return f"http://{word()}.example.{suffix}/{rng.randrange(10**14, 10**15)}?a={rng.randrange(10**6)}&b=1&c=2"

    decided = [f"http://{word()}.example.{place}/{word()}" for place in ["net/en", "com/de", "org/fr"] for _ in range(150)]
    decided += [tracker("net") for _ in range(150)]
    plain = [f"http://{word()}.example.com/en/{word()}" for _ in range(100)]
    odd = [tracker(suffix) for suffix in ["com", "org"] for _ in range(50)]
    pages = spark.createDataFrame([(url,) for url in decided + plain + odd], "url string")
    found = {r["url"]: r["verdict"] for r in url_filter.judge(pages).collect()}
    assert {found[url] for url in plain} == {"allow"}
    assert {found[url] for url in odd} == {"block"}


def test_trees_learn_from_every_decided_url(spark, monkeypatch):
    seen = []

    class Counting(url_filter.GBTClassifier):
        def fit(self, examples):
            seen.append(examples.count())
            return super().fit(examples)

    monkeypatch.setattr(url_filter, "GBTClassifier", Counting)
    pages = spark.range(30_000).selectExpr("concat('http://example.net/', if(id % 2 = 0, 'en/', 'de/'), id) AS url")
    assert url_filter.judge(pages).count() == 30_000
    assert seen == [pages.filter("pmod(xxhash64(url), 4) != 0").count()]
    assert seen[0] > 20_000


def test_shares_of_host_suffixes(spark):
    urls = ["http://a.example.com/", "http://b.example.com/x", "http://example.com/", "none", None]
    pages = url_filter.with_rule(url_filter.with_parts(spark.createDataFrame([(u,) for u in urls], "url string")))
    shares = {r["url"]: r["suffix_share"] for r in url_filter.with_features(pages).collect()}
    assert shares == dict(zip(urls, [0.4, 0.4, 0.2, 0.4, 0.4]))


def test_judged_pages_keep_their_columns(spark):
    urls = [f"http://example.net/{lang}/{i}" for lang in ("en", "de") for i in range(40)] + ["http://x.com/"]
    rows = [(url, "mine", 1.5, "old") for url in urls + urls[:1]]
    pages = spark.createDataFrame(rows, "url string, features string, length double, verdict string")
    judged = url_filter.judge(pages)
    assert judged.columns == ["url", "features", "length", *url_filter.RESULTS]
    found = judged.collect()
    assert sorted(r["url"] for r in found) == sorted(r[0] for r in rows)
    assert {(r["features"], r["length"]) for r in found} == {("mine", 1.5)}
    assert {r["verdict"] for r in found} == {"allow", "block"}
    assert url_filter.judge(pages.limit(0)).collect() == []


@pytest.fixture
def labelled(spark):
    """Made-up documents in two languages of distinct letters."""
    rng = random.Random(2)
    rows = []
    for i in range(300):
        lang, letters = [("xa", "aeioklmn"), ("xb", "uyrstvwz")][i % 2]
        words = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(60)]
        rows.append((i, " ".join(words), lang, 7.0))
    return spark.createDataFrame([*rows, (None, None, "xa", 0.0), (900, "123 !", None, 0.0)], "doc_id long, text string, lang string, score double")


def test_languages_and_clashing_columns(labelled):
    found = language_id.predict(labelled, language_id.fit(labelled)).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found if r["doc_id"] is not None and r["doc_id"] < 900)
    assert {r["lang_pred"] for r in found if r["doc_id"] in (None, 900)} == {"und"}
    kept = language_id.in_known_language(labelled)
    assert kept.columns == labelled.columns
    assert kept.count() >= 295 and {r["score"] for r in kept.select("score").distinct().collect()} == {7.0}


def test_quality_without_labels(spark, documents):
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_classifier.fit(documents(ROWS), nothing)
    assert {r["score"] for r in quality_classifier.score(documents(ROWS), model).collect()} == {0.5}


def test_mix_reaches_its_targets(spark, documents):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randint(0, 400)), rng.choice(["a", "b", "b", "b", "b", None])) for i in range(600)]
    mixed = source_mixing.mixed_words(documents([*rows, rows[0], rows[0]])).collect()
    assert len(mixed) == 602 and all(0 <= r["taken"] <= 3 * r["size"] for r in mixed)
    for source in ("a", "b", None):
        own = [r for r in mixed if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) < 0.03 * own[0]["target"] + 512
    again = source_mixing.mixed_words(documents([*rows, rows[0], rows[0]]).repartition(5)).collect()
    assert sorted(map(tuple, mixed), key=repr) == sorted(map(tuple, again), key=repr)


def test_mixed_documents_hold_the_words_taken(spark, documents):
    rows = [(i, "\n".join(f"d{i}w{k}" for k in range(150 + i)), "ab"[i % 2]) for i in range(40)]
    docs = documents([*rows, rows[0], (99, None, None)])
    taken = sum(r["taken"] for r in source_mixing.mixed_words(docs).collect())
    mixed = source_mixing.mixed_documents(docs).collect()
    assert sum(len(r["text"].split()) for r in mixed) == taken
    texts = dict((i, t) for i, t, _ in rows)
    assert all(set(r["text"].split()) <= set(texts[r["doc_id"]].split()) for r in mixed)


def test_empty_tables(spark, documents):
    nothing = documents(ROWS).limit(0)
    for function in (quality_rules.rule_ledger, license_scan.scan_licenses, source_mixing.mixed_words, source_mixing.mixed_documents):
        assert function(nothing).count() == 0


def test_first_rows_of_each_group(spark):
    rows = [(i % 3 // 2, i * 7919 % 1000) for i in range(1000)] + [(None, 5), (None, 5)]
    found = first_of_each(spark.createDataFrame(rows, "kind int, x int"), "kind", ["x"], 10).collect()
    for kind in (0, 1, None):
        smallest = sorted(x for k, x in rows if k == kind)[:10]
        assert sorted((r["place"], r["x"]) for r in found if r["kind"] == kind) == list(enumerate(smallest, 1))
