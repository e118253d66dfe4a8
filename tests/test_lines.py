"""Decoding of feed lines; the lines are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import UTC, file_lines, messages
from ledgerline.sources import feeds

CASES = [
    ("b1|abc|2021-09-01 00:00:00|B1|P1", False),
    ("b2|5|not-a-date|B1|P1", False),
    ("b3|5|2021-09-01 00:00:00|B1", False),
    ("b4|5|2021-09-01 00:00:00|B1|P1|extra", False),
    ("|5|2021-09-01 00:00:00|B1|P1", False),
    ("b6|5|2021-09-01|B1|P1", True),
    ("b7|-5|2021-09-01T08:00:00|B1|P1", True),
    ("b8|3000000000|2021-09-01 00:00:00|B1|P1", False),
    ("b9|+7|2021-09-01 00:00:00|B1|P1", True),
    ("c1|265.50|2021-09-01 00:00:00|B1|P1", False),
    ("c2|1394x|2021-09-01 00:00:00|B1|P1", False),
    ("c3|5|2026/01/15T??|B1|P1", False),
    ("c4|5|2021-02-29 00:00:00|B1|P1", False),
    ("c5|5|2021-09-01 24:00:00|B1|P1", False),
    ("c6|5|2021-09-01 00:00:00|B1|", False),
    ("c7|5|2021-09-01 00:00:00||P1", False),
    ("", False),
    (" c8 |5|2021-09-01 00:00:00| B1 |P1 ", True),
    ("c9|2147483647|2024-02-29 23:59:59|B1|P1", True),
    ("d1|-2147483649|2021-09-01 00:00:00|B1|P1", False),
    ("d2| 5|2021-09-01 00:00:00|B1|P1", False),
    ("d3|5|2021-9-01 00:00:00|B1|P1", False),
    ("d4|5\n|2021-09-01 00:00:00|B1|P1", False),
    ("d5|5|2021-09-01\n|B1|P1", False),
]


def test_file_line_validity(spark):
    lines = [c[0] for c in CASES]
    decoded = feeds.decode_file_lines(file_lines(spark, lines)).orderBy("line_no").collect()
    for row, (line, valid) in zip(decoded, CASES):
        assert row["valid"] is valid, line
        if valid:
            assert row["reason"] is None
            assert row["id"] == line.split("|")[0]
            assert row["bu_id"] == line.split("|")[3]
            assert row["pi_id"] == line.split("|")[4]
            assert row["amt"] == int(line.split("|")[1])
        else:
            assert row["reason"]
            assert row["id"] is None and row["amt"] is None and row["t_date"] is None


def test_dates_are_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines = ["a|1|2021-09-01|B|P", "b|1|2021-09-01T08:00:00|B|P", "c|1|2021-12-31 23:59:59|B|P"]
        rows = feeds.decode_file_lines(file_lines(spark, lines)).select(
            "id", F.unix_micros("t_date").alias("us")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r["id"]: r["us"] for r in rows}
    expect = {
        "a": dt.datetime(2021, 9, 1, tzinfo=UTC),
        "b": dt.datetime(2021, 9, 1, 8, tzinfo=UTC),
        "c": dt.datetime(2021, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    for k, v in expect.items():
        assert got[k] == int(v.timestamp()) * 1_000_000


def test_messages_null_and_invalid_utf8(spark):
    values = ["m1|5|2021-09-01 00:00:00|B1|P1", None, b"m3|5|2021-09-01 00:00:00|B1|P\xff", "m4|x|2021|B|P"]
    msgs = messages(spark, values)
    out = {r["kafka_offset"]: r for r in feeds.decode_messages(msgs).collect()}
    assert out[0]["valid"] and out[0]["id"] == "m1"
    assert not out[1]["valid"] and not out[2]["valid"] and not out[3]["valid"]
    rejects = feeds.reject_bad_lines(file_lines(spark, []), msgs).collect()
    assert sorted(r["kafka_offset"] for r in rejects) == [1, 2, 3]
    assert all(r["source"] == "message" and r["file_name"] is None for r in rejects)


def test_message_read_twice_counts_once(spark):
    msgs = messages(spark, ["m1|5|2021-09-01 00:00:00|B1|P1", "bad"])
    twice = msgs.unionByName(msgs)
    assert feeds.decode_messages(twice).count() == 2
    assert feeds.reject_bad_lines(file_lines(spark, []), twice).count() == 1
    summary = {r["source"]: r for r in feeds.rejects_summary(file_lines(spark, ["x"]), twice).collect()}
    assert summary["message"]["n_records"] == 2
    assert summary["message"]["n_valid"] == 1 and summary["message"]["n_invalid"] == 1
    assert summary["file"]["n_invalid"] == 1 and summary["file"]["n_ids"] == 0


@pytest.mark.parametrize("line", ["a|1|2021-09-01 00:00:00|B|P", "a|1|2021-09-01|B|P"])
def test_single_expression_decoder_agrees(spark, line):
    from ledgerline.functions.lines import decode_line

    df = file_lines(spark, [line])
    one = df.select(decode_line(F.col("line")).alias("d")).select("d.*").collect()[0]
    staged = feeds.decode_file_lines(df).collect()[0]
    for f in ["id", "amt", "t_date", "bu_id", "pi_id", "valid"]:
        assert one[f] == staged[f]


def test_reject_reasons_keep_their_wording(spark):
    found = feeds.rejects_by_reason(file_lines(spark, ["a|b", "a|b|c"]), messages(spark, [b"\xff"]))
    assert {(r["reason"], r["n_records"]) for r in found.collect()} == {("expected 5 fields, found N", 2), ("invalid UTF-8", 1)}
