"""Small hand-built inputs; every identifier and amount here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc

# Boundary cases around the month 2021-09 (ids, amounts, instants, business, instrument).
BOUNDARY_LINES = [
    "t01|10|2020-08-31 23:59:59|B1|P1",
    "t02|20|2020-09-01 00:00:00|B1|P2",
    "t03|30|2021-08-31 23:59:59|B1|P3",
    "t04|40|2021-03-10 12:00:00|B1|P4",
    "t05|50|2021-03-11 12:00:00|B1|P4",
    "t06|60|2021-05-05 09:00:00|B1|P6",
    "t07|70|2021-06-05 09:00:00|B1|P6",
    "t08|11|2021-09-01 00:00:00|B1|P1",
    "t09|21|2021-09-02 10:00:00|B1|P2",
    "t10|31|2021-09-02 11:00:00|B1|P3",
    "t11|41|2021-09-15 10:00:00|B1|P4",
    "t12|51|2021-09-15 11:00:00|B1|P5",
    "t13|52|2021-09-30 23:59:59|B1|P5",
    "t14|80|2021-09-15 12:00:00|B2|P4",
    "t15|90|2020-12-31 23:59:59|B3|P7",
    "t16|91|2021-01-01 00:00:00|B3|P7",
]

# Expected series: (bu_id, month, all_count, recur_count, rcr, rcr with min_prior=2).
BOUNDARY_SERIES = [
    ("B1", dt.date(2020, 8, 1), 1, 0, 0.0, 0.0),
    ("B1", dt.date(2020, 9, 1), 1, 0, 0.0, 0.0),
    ("B1", dt.date(2021, 3, 1), 1, 0, 0.0, 0.0),
    ("B1", dt.date(2021, 5, 1), 1, 0, 0.0, 0.0),
    ("B1", dt.date(2021, 6, 1), 1, 1, 1.0, 0.0),
    ("B1", dt.date(2021, 8, 1), 1, 0, 0.0, 0.0),
    ("B1", dt.date(2021, 9, 1), 5, 3, 0.6, 0.2),
    ("B2", dt.date(2021, 9, 1), 1, 0, 0.0, 0.0),
    ("B3", dt.date(2020, 12, 1), 1, 0, 0.0, 0.0),
    ("B3", dt.date(2021, 1, 1), 1, 1, 1.0, 0.0),
]

SEED_LINES = ["B1|P2", "B1|P3", "B1|P4", "B1|P4", "B1|P6", "B3|P7"]


def parse(line: str):
    i, a, t, b, p = line.split("|")
    return i, int(a), dt.datetime.fromisoformat(t).replace(tzinfo=UTC), b, p


def history(spark: SparkSession, lines=BOUNDARY_LINES, batch_id: int = 1) -> DataFrame:
    """A payments log holding ``lines`` as one ingest batch."""
    rows = [
        (i, a, t, b, p, batch_id, dt.datetime(2021, 10, 1, tzinfo=UTC))
        for i, a, t, b, p in map(parse, lines)
    ]
    return spark.createDataFrame(
        rows,
        "id string, amt int, t_date timestamp, bu_id string, pi_id string, batch_id bigint, received_at timestamp",
    )


def file_lines(spark: SparkSession, lines, file_name="f1", landed=None) -> DataFrame:
    landed = landed or dt.datetime(2021, 10, 2, tzinfo=UTC)
    return spark.createDataFrame(
        [(file_name, n + 1, line, landed) for n, line in enumerate(lines)],
        "file_name string, line_no int, line string, landed_at timestamp",
    )


def messages(spark: SparkSession, values, topic="t", partition=0, start=0, ts=None) -> DataFrame:
    ts = ts or dt.datetime(2021, 10, 2, tzinfo=UTC)
    rows = [
        (topic, partition, start + n, ts, None, v if v is None or isinstance(v, bytes) else v.encode("utf-8"))
        for n, v in enumerate(values)
    ]
    return spark.createDataFrame(
        rows,
        "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, key binary, value binary",
    )
