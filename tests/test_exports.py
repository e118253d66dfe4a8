"""Reports without a fixed SQL statement, checked against exact computations."""

import struct
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

import compare
from ledgerline.functions.formats import display_ratio
from ledgerline.operators import ratios
from ledgerline.queries import batch
from ledgerline.queries import reference_sql as R


def nearest_float32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def test_ratio_history_export_forms(spark, sf_mid):
    series = {(r["bu_id"], r["month"]): r for r in batch.ratio_series(spark, sf_mid).collect()}
    out = batch.ratio_history_export(spark, sf_mid).collect()
    assert len(out) == len(series)
    for r in out:
        s = series[(r["bu_id"], r["month"])]
        assert r["label"] == f"{s['month'].year}-{s['month'].month}"
        exact = (Decimal(s["recur_count"]) / Decimal(s["all_count"])).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        assert r["display"] == f"{exact:.4f}"
        assert nearest_float32(float(r["stored"])) == nearest_float32(s["rcr"])


def test_display_rounds_half_up_exactly(spark):
    cases = [(1, 8, "0.1250"), (1, 3, "0.3333"), (2, 3, "0.6667"), (1, 20000, "0.0001"), (1, 20001, "0.0000"),
             (3, 5, "0.6000"), (5, 5, "1.0000"), (0, 7, "0.0000"), (12345, 100000, "0.1235")]
    df = spark.createDataFrame([(r, a) for r, a, _ in cases], "r bigint, a bigint")
    got = [row[0] for row in df.select(display_ratio("r", "a")).collect()]
    assert got == [c[2] for c in cases]


def test_ratio_map_holds_each_series_point(spark, sf_mid):
    series = batch.ratio_series(spark, sf_mid).collect()
    maps = {r["bu_id"]: r["history"] for r in batch.ratio_map(spark, sf_mid).collect()}
    assert sum(len(m) for m in maps.values()) == len(series)
    for s in series:
        assert maps[s["bu_id"]][f"{s['month'].year}-{s['month'].month}"] == s["rcr"]


def test_approx_counts_within_bounds(spark, sf_mid):
    exact = {(r["bu_id"], r["month"]): r["all_count"] for r in batch.ratio_series(spark, sf_mid).collect()}
    approx = {(r["bu_id"], r["month"]): r["approx_all_count"] for r in batch.approx_active_counts(spark, sf_mid).collect()}
    assert approx.keys() == exact.keys()
    within = 0
    for k, n in exact.items():
        err = abs(approx[k] - n)
        assert err <= max(2, 0.15 * n)
        within += err <= max(1, 0.05 * n)
    assert within >= 0.99 * len(exact)


def test_approx_ratio_series_tracks_exact(spark, sf_mid):
    exact = {(r["bu_id"], r["month"]): r for r in batch.ratio_series(spark, sf_mid).collect()}
    approx = batch.approx_ratio_series(spark, sf_mid).collect()
    assert {(r["bu_id"], r["month"]) for r in approx} == exact.keys()
    for r in approx:
        assert 0.0 <= r["approx_rcr"] <= 1.0
        assert r["approx_recur_count"] <= r["approx_all_count"]
    close = sum(abs(r["approx_rcr"] - exact[(r["bu_id"], r["month"])]["rcr"]) <= 0.1 for r in approx)
    assert close >= 0.95 * len(approx)


def test_reject_keys_match_sql(spark, sf_mid):
    df = batch.reject_bad_lines(spark, sf_mid)
    keys = df.select("source", "file_name", "line_no", "topic", "kafka_partition", "kafka_offset")
    assert compare.diff(keys, compare.duck(sf_mid), R.REJECTED_LINES_KEYS_SQL) == ""
    assert df.where(F.col("reason").isNull()).count() == 0


def test_month_ratios_equal_series_rows(spark, sf_mid):
    tx = batch.ct(spark, sf_mid).cache()
    import datetime as dt

    for m in [dt.date(2024, 1, 1), dt.date(2025, 12, 1)]:
        a = sorted(map(tuple, ratios.month_ratios(tx, m).collect()))
        b = sorted(map(tuple, ratios.ratio_series(tx).where(F.col("month") == F.lit(m)).collect()))
        assert a == b
    tx.unpersist()


def test_daily_progress_matches_month_ratios_cut_at_each_day(spark, sf_mid):
    import datetime as dt

    from ledgerline.functions.calendar import ts_lit

    tx = batch.mt(spark, sf_mid).cache()
    month = dt.date(2026, 1, 1)
    prog = {(r["bu_id"], r["day"]): (r["all_count"], r["recur_count"])
            for r in ratios.daily_progress(tx, month, dt.date(2026, 1, 20)).collect()}
    assert max(day for _, day in prog) == dt.date(2026, 1, 20)
    for day in [dt.date(2026, 1, 1), dt.date(2026, 1, 10), dt.date(2026, 1, 16), dt.date(2026, 1, 20)]:
        cut = tx.where(F.col("t_date") < ts_lit(day + dt.timedelta(days=1)))
        want = {r["bu_id"]: (r["all_count"], r["recur_count"]) for r in ratios.month_ratios(cut, month).collect()}
        got = {b: v for (b, d), v in prog.items() if d == day}
        assert got == want, day
    tx.unpersist()


def test_rejects_by_reason_adds_up(spark, sf_mid):
    total = batch.reject_bad_lines(spark, sf_mid).count()
    assert batch.rejects_by_reason(spark, sf_mid).agg(F.sum("n_records")).first()[0] == total


def test_stored_sketches_answer_like_transactions(spark, sf_mid, scratch):
    tx = batch.ct(spark, sf_mid)
    ratios.customer_sketches(tx).write.parquet(f"{scratch}/sketches")
    stored = spark.read.parquet(f"{scratch}/sketches")
    a = sorted(map(tuple, ratios.approx_ratio_from_sketches(stored).collect()))
    b = sorted(map(tuple, ratios.approx_ratio_series(tx).collect()))
    assert a == b
