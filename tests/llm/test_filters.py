"""Licences, URLs, text rules, document quality and benchmark leaks on small invented tables."""

import os
import random

import brute
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, licenses, quality_model, text_rules, url_rules
from ledgerline.llm.known_licenses import DIGESTS, KNOWN, TEXTS
from ledgerline.llm.queries import URL_POLICY


def test_licenses_are_found_whatever_their_layout(spark):
    rows = spark.createDataFrame([
        (1, "Copyright (c) 2020 A. Nobody\n\n" + TEXTS["MIT"].upper().replace(".", "")),
        (2, "x\n\n# " + TEXTS["ISC"].replace("\n", "\n# ") + "\n\nint a;"),
        (3, "text\nReleased under the MIT Licence\nall rights reserved"),
        (4, None), (5, ""), (6, "Copyright 2020 A. Nobody"), (7, "released under the mitt license")], "doc_id long, text string")
    found = licenses.find_licenses(rows.withColumn("part", F.lit(1)), KNOWN)
    assert {(r.doc_id, r.scope, r.license_id) for r in found.collect()} == {
        (1, "document", "MIT"), (2, "paragraph", "ISC"), (3, "line", "notice:MIT"), (3, "line", "notice:reserved")}
    assert licenses.find_licenses(rows.limit(0), KNOWN).count() == 0


def test_ordinary_license_files_are_found_whole(spark):
    # Copyright holders are made up.
    holder = "Copyright (c) 2020, A. Nobody\n"
    mit, bsd, zlib = TEXTS["MIT"], TEXTS["BSD-2-Clause"], TEXTS["Zlib"]
    files = [
        ("MIT", "MIT License\n\n" + holder + mit), ("MIT", "The MIT License (MIT)\n=====\n" + holder + "\n" + mit),
        ("MIT", ("\ufeffMIT License\n\n" + holder + mit).replace("\n", "\r\n")), ("MIT", holder + "All rights reserved.\n\nMIT License\n" + mit),
        ("BSD-2-Clause", "BSD 2-Clause License\n\n" + holder + "All rights reserved.\n" + bsd),
        ("BSD-2-Clause", holder + bsd.replace("\n1. ", "\n  * ").replace("\n2. ", "\n  * ")), ("BSD-2-Clause", holder + bsd.replace("\n1. ", "\n (a) ")),
        ("Zlib", "zlib License\n" + holder + zlib), (None, "MIT License\n" + mit[:-60]), (None, "MIT License\n"), (None, "word " * 100_000 + "license"),
    ]
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(files)] + [(0, files[0][1])], "doc_id long, text string")
    found = licenses.find_licenses(rows, KNOWN, DIGESTS).where("scope = 'document'").collect()
    assert {r.doc_id: r.license_id for r in found} == {i: known for i, (known, _) in enumerate(files) if known}
    assert {r.doc_id: r.n for r in found}[0] == 2  # repeated rows are taken together


def test_known_licenses_have_digests_of_their_own(spark):
    assert licenses.known_digests(spark, KNOWN, DIGESTS).count() == len(KNOWN) + len(DIGESTS)


def test_digests_are_those_of_the_official_texts(spark):
    folder = "/usr/share/common-licenses"  # Debian and its relatives have the texts here
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0"}
    texts = []
    for name, known in names.items():
        if os.path.exists(f"{folder}/{name}"):
            with open(f"{folder}/{name}", encoding="utf-8") as file:
                texts.append((known, file.read()))
    if not texts:
        pytest.skip("no licence texts on this machine")
    rows = spark.createDataFrame(texts, "doc_id string, text string")
    found = licenses.find_licenses(rows, KNOWN, DIGESTS).where("scope = 'document'").collect()
    assert {(r.doc_id, r.license_id) for r in found} == {(known, known) for known, _ in texts}


URLS = {
    "http://a.org/x": ("a.org", "/x", "org/", "allow"), "http://EXAMPLE.org/es/1?q=/": ("example.org", "/es/1", "example.org/es/", "block"),
    "http://www.example.org/en/17#a": ("www.example.org", "/en/17", "example.org/en/1", "block"), "http://a.org?x": ("a.org", "", None, "allow"),
    "http://notexample.com/fr/": ("notexample.com", "/fr/", "com/fr/", "allow"), "a.com/de/": ("", "", None, "allow"), "": ("", "", None, "allow"),
    None: ("", "", None, "allow"), "http://bad.net/ads/1": ("bad.net", "/ads/1", None, "block"), "http://bad.net/news/1": ("bad.net", "/news/1", None, "allow"),
}


def test_urls_follow_the_longest_rule_or_mined_tokens(spark):
    # Invented training pages: on bad.net only the section "ads" is bad.
    train = [(i, f"http://bad.net/{'ads' if i % 2 else 'news'}/{i}") for i in range(100)]
    pages = spark.createDataFrame(train + [(1000 + i, u) for i, u in enumerate(URLS)], "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(100)] + [(1, None), (None, True)], "page_id long, bad boolean")
    found = url_rules.judge_urls(pages.withColumn("host", F.lit(1)), labels, URL_POLICY).where("page_id >= 1000")
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {1000 + i: x for i, x in enumerate(URLS.values())}
    assert url_rules.judge_urls(pages.limit(0), labels.limit(0), URL_POLICY).count() == 0
    assert url_rules.judge_urls(pages, labels.limit(0), URL_POLICY).where("verdict = 'block' and rule is null").count() == 0


def test_text_statistics(spark):
    draw = random.Random(4)
    texts = [None, "", " ", "a b c d e a b c d e", "a " * 5, "a " * 6, "a " * 3000, "x\xa0y z", "#1 *\n\n#1 *\n |\n|"]
    texts += [" ".join(draw.choice("abc") + draw.choice("\n ") for _ in range(draw.randint(1, 40))) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)] * 2, "doc_id long, text string, source string, n_words int")
    found = text_rules.judge_texts(rows).collect()
    assert len(found) == 2 * len(texts)
    assert all(tuple(r)[1:7] == brute.statistics(texts[r.doc_id]) for r in found)
    assert text_rules.judge_texts(rows.limit(0)).count() == 0


def test_documents_of_shared_lines_alone_are_dropped(spark):
    draw = random.Random(6)

    def own():
        return " ".join(f"w{draw.randint(0, 9999)}" for _ in range(30))

    menu = "home news sport weather about us contact help and more of 2020"
    rows = [(i, f"{menu}\n{own()}" if i else menu.replace("2020", "2021"), "site") for i in range(60)]
    found = text_rules.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in found.where("not kept").collect()} == {0}


@pytest.fixture(scope="module")
def judged(spark):
    """Invented documents with invented insults in some and shouting in others; every other one is labelled."""
    draw = random.Random(5)
    rows, truth = [], {}
    for i in range(1200):
        words = [draw.choice("bcdfgh") + draw.choice("aeiou") + draw.choice("lmnrst") for _ in range(draw.randint(20, 80))]
        toxic, low = i % 10 == 0, i % 7 == 0
        if toxic:
            words[3] = words[9] = draw.choice(["zorgface", "blatherskite"])
        rows.append((i, " ".join(words).upper() if low else " ".join(words), f"s{i % 5}", None if i % 3 else "en", 1))
        truth[i] = (low, toxic)
    rows += [(5000, None, None, None, 1), (5001, "", "s1", "en", 1), (None, "bal cem", "s1", "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, prior int")
    labels = spark.createDataFrame([(i, *t) for i, t in truth.items() if i % 2 == 0 or i % 5 == 1] + [(9999, True, None)],
                                   "doc_id long, low_quality boolean, toxic boolean")
    return docs, labels, truth


def test_quality_model_on_held_out_documents(judged):
    docs, labels, truth = judged
    found = {r.doc_id: r.kept for r in quality_model.judge(docs, labels).collect()}
    known = {r.doc_id for r in labels.collect()}
    held_out = [i for i in truth if i not in known]
    assert len(found) == docs.count()
    assert sum(found[i] == (not any(truth[i])) for i in held_out) >= 0.97 * len(held_out)


def test_quality_model_without_labels_or_documents(judged):
    docs, labels, _ = judged
    assert quality_model.judge(docs, labels.limit(0)).where("kept").count() == docs.count()
    assert quality_model.judge(docs.limit(0), labels).count() == 0


def test_bad_sites_count_against_their_documents(spark):
    # Invented documents; the insult is invented too.
    draw = random.Random(6)

    def text():
        return [draw.choice("bcdfgh") + draw.choice("aeiou") + draw.choice("lmnrst") for _ in range(30)]

    share = {"good": 0.05, "even": 0.5, "worst": 0.95}
    rows = []
    for i in range(900):
        site = list(share)[i % 3]
        toxic = draw.random() < share[site]
        rows.append((i, " ".join(text() + ["zorgface"] * toxic), site, "en", toxic))
    same = " ".join(text())
    rows += [(1000 + i, same, site, "en", None) for i, site in enumerate(share)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, toxic boolean")
    labels = docs.where("toxic is not null").select("doc_id", F.lit(False).alias("low_quality"), "toxic")
    found = {r.doc_id: r.toxic / (1 - r.toxic) for r in quality_model.judge(docs, labels).where("doc_id >= 1000").collect()}
    assert found[1002] > 5 * found[1001] > 25 * found[1000]


def test_leaks_are_found_exact_and_reworded(spark):
    draw = random.Random(7)
    vocabulary = ["".join(draw.choice("bcdfghklmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4)))
                  for _ in range(3000)]

    def text(n):
        return [draw.choice(vocabulary) for _ in range(n)]

    items = {i: text(draw.randint(15, 60)) for i in range(40)}
    rows = []
    for i, item in items.items():
        reworded = [draw.choice(vocabulary) if draw.random() < 0.15 else w for w in item if draw.random() > 0.05]
        rows += [(i, " ".join(text(80) + item + text(90))), (100 + i, " ".join(text(50) + reworded + text(50))), (200 + i, " ".join(text(200)))]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (None, "a")], "doc_id long, text string").withColumn("at", F.lit("x"))
    benchmark = spark.createDataFrame([(i, " ".join(w).capitalize() + ".") for i, w in items.items()] + [(99, None), (98, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert {(i, i) for i in items} <= found
    assert len({(100 + i, i) for i in items} & found) >= 36
    assert all(doc % 100 == item and doc < 200 for doc, item in found)
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_of_a_large_benchmark_are_found(spark):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choice("bcdfghklmnprst") + draw.choice("aeiou") for _ in range(4)) for _ in range(20_000)]
    items = {i: draw.choices(vocabulary, k=draw.randint(20, 50)) for i in range(2000)}
    rows = [(i, " ".join([*draw.choices(vocabulary, k=40), *item, *draw.choices(vocabulary, k=40)])) for i, item in items.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert len({(i, i) for i in items} & found) >= 1980


def test_leaks_of_any_length_are_found(spark):
    draw = random.Random(9)
    vocabulary = ["".join(draw.choice("bcdfghklmnprst") + draw.choice("aeiou") for _ in range(4)) for _ in range(20_000)]
    sizes = [5, 6, 7, 8, 10, 11, 12, 14, 33, 63, 64, 65, 150, 200, 300, 500, 1000]
    items = {i: draw.choices(vocabulary, k=sizes[i % len(sizes)]) for i in range(6 * len(sizes))}
    rows = [(i, " ".join([*draw.choices(vocabulary, k=draw.randint(0, 90)), *item, *draw.choices(vocabulary, k=draw.randint(0, 90))]))
            for i, item in items.items()]
    rows += [rows[0], (1000, " ".join([*draw.choices(vocabulary, k=100_000), *items[13]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()]
    wanted = {(i, i) for i in items} | {(1000, 13)}
    assert len(wanted & set(found)) >= 0.98 * len(wanted)
    assert len(found) == len(set(found)) and set(found) <= wanted
