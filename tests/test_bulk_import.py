"""A text file read in many splits, and its lines applied to the table."""

import datetime as dt
import os
import random

from fixtures import UTC, history
from ledgerline.operators.resolve import history_versions
from ledgerline.plans import jobs
from ledgerline.plans import transactions_table as txn
from ledgerline.sources.bulk_text import numbered_lines


def test_line_numbers_do_not_depend_on_the_splits(spark, scratch):
    rng = random.Random(1)
    lines = ["".join(rng.choices("ab\r é|", k=rng.choice([0, 0, 3, 80, 900]))) for _ in range(2000)]  # made-up text
    os.makedirs(scratch)
    with open(f"{scratch}/file.txt", "w", newline="", encoding="utf-8") as fh:
        fh.write("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("700b", "20k", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "0")
            got = numbered_lines(spark, f"{scratch}/file.txt")
            assert [tuple(r) for r in got.orderBy("line_no").collect()] == list(enumerate(lines, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_last_line_of_an_id_wins_and_bad_lines_are_named(spark, scratch):
    table = f"{scratch}/tx"
    txn.load(spark, history_versions(history(spark)), table)
    with open(f"{scratch}/file.txt", "w") as fh:  # made-up lines
        fh.write("t09|5|2021-12-02|B1|P2\n\nt40|1|2021-09-02|B1|P2\nt09|6|2021-09-02|B1|P2\nt40|x|2021-09-02|B1|P2\n")
    arrival = dt.datetime(2021, 10, 9, tzinfo=UTC)
    for _ in range(2):
        numbers = {r["id"]: r["line_no"] for r in jobs.import_file(spark, f"{scratch}/import", table, f"{scratch}/file.txt", arrival).collect()}
        assert numbers == {"t09": 4, "t40": 3}
        amounts = {r["id"]: r["amt"] for r in txn.read_current(spark, table).collect()}
        assert (len(amounts), amounts["t09"], amounts["t40"]) == (17, 6, 1)
    assert sorted(r["line_no"] for r in spark.read.parquet(f"{scratch}/import/rejects").collect()) == [2, 5]
