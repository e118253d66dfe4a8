"""Joins by a bitmap of keys equal plain joins, and leave rows without a partner where they are."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.keys import having, lacking, with_hits
from ledgerline.operators.resolve import resolve, resolve_apart
from ledgerline.plans import transactions_table as txn

NOON = dt.datetime(2025, 3, 1, 12)
VERSIONS = "id string, amt int, t_date timestamp, bu_id string, pi_id string, src int, seq bigint, arrival timestamp"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def versions(spark, ids, src=0, amt=1):
    rows = [(i, amt, NOON + dt.timedelta(days=40 * (k % 5)), f"b{k % 3}", f"p{k}", src, k, NOON) for k, i in enumerate(ids)]
    return spark.createDataFrame(rows, VERSIONS)


def test_joins_equal_plain_joins(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 50 != 7, F.col("id").cast("string")).alias("a"), (F.col("id") % 9).alias("b"))
    few = rows.where("b = 3 and a % 97 = 5").select("a", "b")
    keys = few.unionByName(few).unionByName(spark.createDataFrame([("absent", 1), (None, 2)], "a string, b bigint"))
    for key in (keys, keys.where("false")):
        for mine, how in ((having, "left_semi"), (lacking, "left_anti")):
            got, want = mine(rows, key, ["a", "b"]), rows.join(key, ["a", "b"], how)
            assert got.columns == rows.columns and got.count() == want.count()
            assert got.exceptAll(want.select("a", "b")).isEmpty()
    assert with_hits(rows, keys, ["a", "b"]).where("hit").count() < 20_000 / 16


def test_only_repeated_ids_are_brought_together(spark):
    some = versions(spark, ["x", "y", "x", "z", "x", "y"] + [f"n{i}" for i in range(500)])
    assert sorted(resolve_apart(some).collect()) == sorted(resolve(some).collect())
    assert "bitmap" in plan(resolve_apart(some))


def test_stored_rows_of_other_ids_are_not_shuffled(spark, scratch):
    path = f"{scratch}/transactions"
    txn.load(spark, versions(spark, [f"n{i}" for i in range(200)]), path)
    came = versions(spark, ["n3", "new"], src=1, amt=9)
    changed = txn.changes(spark, path, came)
    assert "bitmap" in plan(changed)
    assert {r["id"]: r["before"] and r["before"]["amt"] for r in changed.collect()} == {"n3": 1, "new": None}
    txn.append_log(came, path, "feed", 0)
    current = txn.read_current(spark, path)
    assert "bitmap" in plan(current)
    assert {r["id"]: r["amt"] for r in current.collect()} == {f"n{i}": 1 for i in range(200)} | {"n3": 9, "new": 9}
