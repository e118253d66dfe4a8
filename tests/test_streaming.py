"""Streaming ingest over small landing and bus folders built by the tests."""

import datetime as dt

from fixtures import UTC, file_lines, history
from ledgerline.operators.resolve import history_versions
from ledgerline.plans import transactions_table as txn

M = dt.date(2021, 9, 1)
# Made-up feed lines: a redelivery, a correction, a late row, a new row and two bad lines.
FILE_BATCHES = [
    ["t09|21|2021-09-02 10:00:00|B1|P2", "bad line"],
    ["t17|15|2021-02-01 00:00:00|B1|P5", ""],
    ["t09|21|2021-09-02 10:00:00|B1|P8", "t18|15|2021-09-20 00:00:00|B2|P5"],
]


def land(spark, folder):
    for n, lines in enumerate(FILE_BATCHES):
        landed = dt.datetime(2021, 10, 2 + n, tzinfo=UTC)
        file_lines(spark, lines, f"f{n}", landed).coalesce(1).write.mode("append").parquet(folder)
    return folder


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def expected_after_files(spark, scratch):
    path = f"{scratch}/expected"
    txn.load(spark, history_versions(history(spark)), path)
    from ledgerline.sources import feeds
    from ledgerline.operators.resolve import feed_versions

    for n, lines in enumerate(FILE_BATCHES):
        decoded = feeds.decode_file_lines(file_lines(spark, lines, f"f{n}", dt.datetime(2021, 10, 2 + n, tzinfo=UTC)))
        txn.fold(spark, path, feed_versions(feeds.valid_updates(decoded)))
    return rows(txn.read_current(spark, path))


class Crash:
    def __init__(self, at):
        self.at = at

    def __call__(self, decoded, batch_id):
        if batch_id == self.at:
            raise RuntimeError("simulated failure after the batch was written")


def test_seed_file_with_chosen_delimiter(spark, scratch):
    import os

    from ledgerline.sources.tables import read_seed_file

    os.makedirs(f"{scratch}/seed")
    with open(f"{scratch}/seed/part.txt", "w") as fh:
        fh.write("B1;P2\nB1;P2\nB3; P7\n")
    rows = sorted(tuple(r) for r in read_seed_file(spark, f"{scratch}/seed", sep=";").distinct().collect())
    assert rows == [("B1", "P2"), ("B3", " P7")]
