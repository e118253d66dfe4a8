"""The recurrent customer ratio on hand-built boundary cases around 2021-09."""

import datetime as dt

from pyspark.sql import functions as F

from fixtures import BOUNDARY_SERIES, SEED_LINES, history
from ledgerline.operators import customers, filters, published, ratios
from ledgerline.operators.resolve import current_transactions, history_versions, resolve, versions_like

M = dt.date(2021, 9, 1)


def series_rows(df):
    return sorted((r["bu_id"], r["month"], r["all_count"], r["recur_count"], round(r["rcr"], 9)) for r in df.collect())


def test_ratio_series_matches_expected(spark):
    tx = current_transactions(history(spark))
    expected = sorted((b, m, a, r, x) for b, m, a, r, x, _ in BOUNDARY_SERIES)
    assert series_rows(ratios.ratio_series(tx)) == expected


def test_strict_series(spark):
    tx = current_transactions(history(spark))
    got = {(r["bu_id"], r["month"]): round(r["rcr"], 9) for r in ratios.ratio_series(tx, min_prior=2).collect()}
    assert got == {(b, m): s for b, m, _, _, _, s in BOUNDARY_SERIES}


def test_month_ratios_equal_series(spark):
    tx = current_transactions(history(spark))
    for month in {m for _, m, *_ in BOUNDARY_SERIES}:
        one = series_rows(ratios.month_ratios(tx, month))
        full = series_rows(ratios.ratio_series(tx).where(F.col("month") == F.lit(month)))
        assert one == full


def test_recurrent_members(spark):
    tx = current_transactions(history(spark))
    rec = {(r["bu_id"], r["pi_id"]) for r in customers.recurrent_customers(tx, M).collect()}
    assert rec == {("B1", "P2"), ("B1", "P3"), ("B1", "P4")}
    strict = {(r["bu_id"], r["pi_id"]) for r in customers.recurrent_customers(tx, M, min_prior=2).collect()}
    assert strict == {("B1", "P4")}


def test_inactive_business_gets_zero_but_no_history_row(spark):
    tx = current_transactions(history(spark))
    got = {r["bu_id"]: r["rcr"] for r in ratios.recurrent_ratio(tx, M).collect()}
    assert got == {"B1": 0.6, "B2": 0.0, "B3": 0.0}
    assert ratios.ratio_series(tx).where((F.col("bu_id") == "B3") & (F.col("month") == F.lit(M))).count() == 0


def test_lookup(spark):
    tx = current_transactions(history(spark))
    ids = sorted(r["id"] for r in filters.lookup_transactions(tx, "B1", "P4").collect())
    assert ids == ["t04", "t05", "t11"]
    assert filters.lookup_transactions(tx, "b1", "P4").count() == 0
    assert filters.lookup_transactions(tx, "B1 ", "P4").count() == 0


def test_filters_half_open(spark):
    tx = current_transactions(history(spark))
    def ids(df):
        return sorted(r["id"] for r in df.collect())

    assert ids(filters.in_month(tx, M)) == ["t08", "t09", "t10", "t11", "t12", "t13", "t14"]
    assert ids(filters.in_lookback(tx, M)) == ["t02", "t03", "t04", "t05", "t06", "t07", "t15", "t16"]
    assert ids(filters.in_previous_month(tx, dt.date(2021, 1, 1))) == ["t15"]
    assert ids(filters.on_day(tx, dt.date(2021, 9, 15))) == ["t11", "t12", "t14"]


def test_seed_drift_and_sets(spark):
    tx = current_transactions(history(spark))
    seed = spark.createDataFrame([tuple(s.split("|")) for s in SEED_LINES], "bu_id string, pi_id string")
    from ledgerline.operators.audit import seed_drift

    table_pairs = customers.pairs(filters.in_lookback(tx, M))
    assert seed_drift(seed, table_pairs).count() == 0
    partial = seed.where(F.col("pi_id") != "P7").unionByName(spark.createDataFrame([("B9", "P9")], seed.schema))
    drift = {(r["bu_id"], r["pi_id"], r["in_seed"], r["in_table"]) for r in seed_drift(partial, table_pairs).collect()}
    assert drift == {("B3", "P7", False, True), ("B9", "P9", True, False)}
    sets = {r["bu_id"]: r["pi_ids"] for r in customers.customer_sets(filters.in_month(tx, M)).collect()}
    assert sets == {"B1": ["P1", "P2", "P3", "P4", "P5"], "B2": ["P4"]}


def test_daily_progress_ends_with_its_last_day(spark):
    tx = current_transactions(history(spark))
    found = ratios.daily_progress(tx, "2021-09-01", dt.date(2021, 9, 3)).where("bu_id = 'B1'").orderBy("day").collect()
    assert [(r["day"].day, r["all_count"], r["recur_count"]) for r in found] == [(1, 1, 0), (2, 3, 2), (3, 3, 2)]


def test_an_older_version_that_fits_is_not_found(spark):
    # The id's first version is of the pair asked for; its correction names another instrument.
    lines = ["x1|5|2021-09-01 00:00:00|B1|P1", "x2|5|2021-09-02 00:00:00|B1|P1"]
    versions = history_versions(history(spark, lines).unionByName(
        history(spark, ["x1|5|2021-09-01 00:00:00|B1|P2"], batch_id=2)))

    def pair(tx):
        return filters.lookup_transactions(tx, "B1", "P1")

    assert [r["id"] for r in pair(resolve(versions_like(versions, pair(versions)))).collect()] == ["x2"]


def test_late_rows_change_no_published_ratio(spark):
    lines = [("t1", "2021-03-05", "P1", "2021-03-06"), ("t2", "2021-05-05", "P1", "2021-05-06"), ("t3", "2021-05-07", "P2", "2021-05-08")]
    # t1 moves to another customer after May has closed, and a purchase of April arrives in June.
    late = [("t1", "2021-03-05", "P3", "2021-06-02"), ("t4", "2021-04-05", "P2", "2021-06-03"), ("t5", "2021-06-05", "P1", "2021-06-06")]

    def published_rows(rows):
        utc = [dt.datetime.fromisoformat(f"{x}T00:00:00+00:00") for r in rows for x in (r[1], r[3])]
        log = [(r[0], 1, utc[2 * i], "B1", r[2], i, utc[2 * i + 1]) for i, r in enumerate(rows)]
        log = spark.createDataFrame(log, "id string, amt int, t_date timestamp, bu_id string, pi_id string, batch_id bigint, received_at timestamp")
        return {(r[1].month, r[2], r[3]) for r in published.published_series(history_versions(log)).collect()}

    before = published_rows(lines)
    assert before == {(3, 1, 0), (5, 2, 1)}
    assert published_rows(lines + late) == before | {(6, 1, 1)}
    assert published_rows(lines + late + late) == before | {(6, 1, 1)}
