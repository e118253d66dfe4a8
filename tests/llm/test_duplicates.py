"""Near duplicates, repeated passages and repeated lines against plain versions."""

import random

import brute
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import line_dedup, near_duplicates, passage_dedup

#: Invented texts at the edges: nothing, blanks, one word, case, ties.
ODD = {1000: None, 1001: "", 1002: " \n\t", 1003: "one", 1004: "ONE", 1005: "one one", 1006: "é É", 1007: "a b\n" * 3000}


def near_copies(n: int) -> dict[int, str]:
    """Invented near copies of one text, each with some words replaced."""
    draw = random.Random(3)
    base = [draw.choice("abcdefghij") + draw.choice("klmnop") for _ in range(120)]
    out = {}
    for i in range(n):
        words = list(base)
        for _ in range(draw.randint(0, 12)):
            words[draw.randrange(len(words))] = draw.choice("xyz") + str(draw.randint(0, 99))
        out[i] = " ".join(words)
    return out


def frame(spark, texts):
    """Rows with columns that share names with those the operators use inside."""
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return rows.withColumns({"at": F.lit("x"), "pivot": F.lit(1), "runs": F.lit(2), "lines": F.lit(3)})


def test_near_duplicates_find_every_link(spark):
    texts = near_copies(250) | ODD
    found = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute.near_duplicates(texts)


def test_near_duplicates_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one two"), (None, "three four"), (2, None)],
                                 "doc_id long, text string")
    found = near_duplicates.near_duplicates(rows)
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found.collect()) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (2, 2, True)]
    assert near_duplicates.near_duplicates(rows.limit(0)).count() == 0


@pytest.mark.parametrize("length", [4, 50])
def test_passages_of_earlier_documents_are_cut(spark, length):
    draw = random.Random(1)
    base = [draw.choice("abcd") for _ in range(300)]
    texts = {}
    for i in range(150):
        a = draw.randint(0, 250)
        texts[i] = " ".join(base[a:a + draw.randint(0, 60)] + [draw.choice("abcd") for _ in range(5)] + base[a + 20:a + 40])
    texts |= ODD
    found = passage_dedup.cut_repeated_passages(frame(spark, texts), length).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == brute.cut_passages(texts, length)


def test_passages_of_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d e"), (1, "a b c d e"), (1, "x a b c d"), (1, "a b c d e"), (2, "a b c d e")],
                                 "doc_id long, text string")
    found = passage_dedup.cut_repeated_passages(rows, 4)
    assert sorted((r.doc_id or 0, r.n_removed) for r in found.collect()) == [(0, 0), (1, 0), (1, 0), (1, 0), (2, 5)]
    assert passage_dedup.cut_repeated_passages(rows.limit(0), 4).count() == 0


def test_runs_of_lines_are_cut_once_met(spark):
    draw = random.Random(2)
    texts = {i: "\n".join(draw.choice(["a", "b ", "c c", "", " ", "d"]) for _ in range(draw.randint(0, 15))) for i in range(120)}
    texts |= ODD
    rows = frame(spark, texts)
    found = line_dedup.cut_repeated_lines(rows, count="n_cut")
    assert found.columns == [*rows.columns, "n_cut"]
    assert {r.doc_id: (r.text, r.n_cut) for r in found.collect()} == brute.cut_lines(texts)


def test_one_or_two_lines_with_enough_words_are_cut(spark):
    long, half, other = "a b c d e f g h", "one two three four", "five six seven eight"
    texts = {1: f"{long}\n{half}\n{other}", 2: long, 3: f"x\n {long}\ny", 4: f"x\n{half}\n\n{other}\nz", 5: f"{half}\nx\n{other}",
             6: "p\nq\nr", 7: "p\nq", 8: "s\np\nq\nr", 9: f"new {long}\nnew {long}"}
    found = {r.doc_id: r.text for r in line_dedup.cut_repeated_lines(frame(spark, texts)).collect()}
    assert found == texts | {2: "", 3: "x\ny", 4: "x\n\nz", 8: "s", 9: f"new {long}"}


def test_lines_of_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a\nb\nc"), (1, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\nb\nc\nd")], "doc_id long, text string")
    found = line_dedup.cut_repeated_lines(rows)
    assert sorted((r.doc_id or 0, r.text) for r in found.collect()) == [(0, "a\nb\nc"), (1, "a\nb\nc"), (1, "a\nb\nc"), (2, "d")]
    assert line_dedup.cut_repeated_lines(rows.limit(0)).count() == 0
