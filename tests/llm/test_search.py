"""Phrases, conversations and vectors against plain versions, with odd rows."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

import brute
from ledgerline.llm import collocations, conversation_repair, vector_search


def phrases(spark, rows, wanted):
    docs = spark.createDataFrame([(i, *row, 7) for i, row in enumerate(rows)], "doc_id long, lang string, text string, n long")
    return sorted(tuple(r) for r in collocations.collocations(docs, wanted).collect())


def test_phrases_equal_those_of_a_full_count(spark):
    rng = random.Random(3)
    words = ["of", "the", "New", "york", "city", "é", "x-y", "und", "b", "c"]
    rows = [("en", "New York City hall. " * 40), (None, "New York\tCity hall"), ("en", None), ("en", ""), ("fr", " . ; \n")]
    for lang in ("en", "fr", None):
        weights = [rng.random() ** 3 for _ in words]
        rows += [(lang, "".join(w + rng.choice("    \t.\n") for w in rng.choices(words, weights, k=rng.choice([0, 3, 40, 400]))))
                 for _ in range(60)]
    rows += rows[-3:]
    for wanted in (5, 2000):  # the first needs several cuts
        want = brute.collocations(rows, 30, wanted)
        assert phrases(spark, rows, wanted) == want and want
    assert phrases(spark, [], 5) == []


TEXTS = ["Yes.", "No!", "Why?", "Well", " \n", "", "Yes. "]  # made-up turns


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    chats = {i: [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(TEXTS) if rng.random() < 0.5 else f"{k} ok.")
                 for k in range(rng.choice([1, 2, 5, 7]))] for i in range(150)}
    rows = [(i, k, role or None, text or None, "x") for i, chat in chats.items() for k, (role, text) in enumerate(chat)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "x")], "conv_id long, turn long, role string, text string, cost string")
    reports = {r["conv_id"]: r for r in conversation_repair.repair_reports(turns).collect()}
    assert reports.keys() == chats.keys()
    repaired = {}
    for r in conversation_repair.repaired_turns(turns).orderBy("conv_id", "place").collect():
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for i, chat in chats.items():
        cost, audit, lines = brute.repair(chat)
        assert (reports[i]["cost"], reports[i]["audit"], repaired.get(i, [])) == (cost, audit, lines)
        assert reports[i]["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_long_conversations_are_repaired_in_pieces(spark):
    n = 3000
    rows = [(1, 2 * k, "user" if k % 2 == 0 or k % 500 == 3 else "assistant", f"{k} " + "long " * (5000 * (k == 9)) + ".") for k in range(n)]
    report = conversation_repair.repair_reports(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string")).first()
    assert (report["gaps"], report["illegal"], report["cost"], len(report["audit"])) == (n - 1, 12, 6, n)
    assert report["audit"].count("R") == 6


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, score string")


def test_nearest_vectors_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.float32(rng.standard_normal(24))]) for i in range(700)]
    common = rows[40][1]
    rows += [(i, common) for i in range(700, 800)]  # one vector in many rows
    odd = [(800, None), (820, [0.0] * 24), (840, [float("nan")] + [1.0] * 23), (860, [None] + [9.0] * 23), (880, [9.0] * 5),
           (900, [float("inf")] * 24), (None, common)]
    got = {}
    for r in vector_search.nearest(vectors(spark, [*rows, *odd, rows[0]]), F.col("vec_id") % 20 == 0, 20).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(got) == list(range(0, 800, 20))
    ids, table = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits = 0
    for query, near in got.items():
        assert sorted(near) == list(range(1, 21))
        scores = (table * table[query]).sum(1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        hits += len({ids[i] for i in order} & {i for i, _ in near.values()})
        assert all(abs(scores[i] - s) < 1e-9 for i, s in near.values())
        if query == 40:
            assert [near[k][0] for k in range(1, 21)] == list(range(700, 720))
    assert hits >= 0.95 * 20 * len(got)


def test_few_vectors_give_all_there_are(spark):
    few = vectors(spark, [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])])
    assert sorted(tuple(r) for r in vector_search.nearest(few, F.col("vec_id") == 0).collect()) == [(0, 1, 1, 1.0), (0, 2, 2, -1.0)]
    assert vector_search.nearest(few.limit(0), F.col("vec_id") == 0).count() == 0
    assert vector_search.nearest(few, F.col("vec_id") > 9).count() == 0
