"""Stored tables and jobs: repeatable, month-scoped, and equal to one-pass results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import UTC, SEED_LINES, file_lines, history
from ledgerline.operators import customers, ratios
from ledgerline.operators.resolve import current_transactions, feed_versions, history_versions, merged_transactions
from ledgerline.plans import customer_sets as sets
from ledgerline.plans import jobs
from ledgerline.plans import ratio_history
from ledgerline.plans import transactions_table as txn
from ledgerline.sources import feeds

M = dt.date(2021, 9, 1)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def stored(spark, scratch, lines=None):
    path = f"{scratch}/tx"
    txn.load(spark, history_versions(history(spark) if lines is None else history(spark, lines)), path)
    return path


def updates_of(spark, lines, landed=None):
    return feed_versions(feeds.valid_updates(feeds.decode_file_lines(file_lines(spark, lines, landed=landed))))


def test_load_is_repeatable_and_partitioned(spark, scratch):
    path = stored(spark, scratch)
    first = rows(txn.read_current(spark, path))
    path = stored(spark, scratch)
    assert rows(txn.read_current(spark, path)) == first
    assert len(first) == 16
    months = {r["month"] for r in txn.read_stored(spark, path).select("month").distinct().collect()}
    assert dt.date(2021, 9, 1) in months and len(months) == 9


@pytest.mark.parametrize(
    "line, n_rows, ratio",
    [
        ("t09|21|2021-09-02 10:00:00|B1|P2", 16, (5, 3)),
        ("t09|21|2021-09-02 10:00:00|B1|P8", 16, (5, 2)),
        ("t03|30|2021-09-01 00:00:00|B1|P3", 16, (5, 2)),
        ("t17|15|2021-02-01 00:00:00|B1|P5", 17, (5, 4)),
        ("t18|15|2021-10-01 00:00:00|B1|P5", 17, (5, 3)),
    ],
)
def test_second_batch_cases(spark, scratch, line, n_rows, ratio):
    path = stored(spark, scratch)
    txn.fold(spark, path, updates_of(spark, [line]))
    tx = txn.read_current(spark, path)
    assert tx.count() == n_rows
    r = ratios.month_ratios(tx, M).where(F.col("bu_id") == "B1").first()
    assert (r["all_count"], r["recur_count"]) == ratio


def test_fold_rewrites_only_changed_months_and_is_idempotent(spark, scratch):
    path = stored(spark, scratch)
    redelivery = updates_of(spark, ["t09|21|2021-09-02 10:00:00|B1|P2"])
    assert txn.fold(spark, path, redelivery).count() == 0
    move = updates_of(spark, ["t03|30|2021-09-01 00:00:00|B1|P3"])
    got = {r["month"]: r["n_rows"] for r in txn.fold(spark, path, move).collect()}
    assert got == {dt.date(2021, 8, 1): 0, dt.date(2021, 9, 1): 8}
    before = rows(txn.read_current(spark, path))
    assert txn.fold(spark, path, move).count() == 0
    assert rows(txn.read_current(spark, path)) == before


def test_latest_arrival_wins_among_feed_lines(spark, scratch):
    path = stored(spark, scratch)
    early = updates_of(spark, ["t01|99|2020-08-31 23:59:59|B1|P9"], dt.datetime(2021, 10, 5, tzinfo=UTC))
    late = updates_of(spark, ["t01|77|2020-08-31 23:59:59|B1|P1"], dt.datetime(2021, 10, 6, tzinfo=UTC))
    txn.fold(spark, path, late)
    txn.fold(spark, path, early)
    r = txn.read_current(spark, path).where(F.col("id") == "t01").first()
    assert (r["amt"], r["pi_id"]) == (77, "P1")


def test_log_merge_on_read_and_compaction(spark, scratch):
    path = stored(spark, scratch)
    txn.append_log(updates_of(spark, ["t17|15|2021-02-01 00:00:00|B1|P5"]), path, "r", 0)
    txn.append_log(updates_of(spark, ["t09|21|2021-09-02 10:00:00|B1|P8"]), path, "r", 1)
    merged = rows(txn.read_current(spark, path))
    assert len(merged) == 17
    affected = {r["month"] for r in txn.compact(spark, path).collect()}
    assert affected == {dt.date(2021, 2, 1), dt.date(2021, 9, 1)}
    assert rows(txn.read_current(spark, path)) == merged
    assert txn.compact(spark, path).count() == 0
    assert rows(txn.read_stored(spark, path).drop("src", "seq", "arrival").select(
        "id", "amt", "t_date", "bu_id", "pi_id", "month")) == merged


def test_sets_replace_add_and_bootstrap(spark, scratch):
    tx = current_transactions(history(spark))
    seed = spark.createDataFrame([tuple(s.split("|")) for s in SEED_LINES], "bu_id string, pi_id string")
    root = f"{scratch}/sets"
    out = jobs.bootstrap(spark, root, seed, tx, M)
    got = {(r["set_name"], r["bu_id"], r["pi_id"]) for r in out.collect()}
    assert {(b, p) for s, b, p in got if s == "recurrent"} == {("B1", "P2"), ("B1", "P3"), ("B1", "P4")}
    assert len([1 for s, *_ in got if s == "lookback"]) == 5
    again = {(r["set_name"], r["bu_id"], r["pi_id"]) for r in jobs.bootstrap(spark, root, seed, tx, M).collect()}
    assert again == got
    with pytest.raises(ValueError):
        jobs.bootstrap(spark, root, seed, tx, M, min_prior=2)
    new = spark.createDataFrame([("B1", "P1"), ("B9", "P9"), ("B9", "P9")], "bu_id string, pi_id string")
    assert sets.add_members(spark, root, "active", M, new, return_new=True).count() == 1
    assert sets.add_members(spark, root, "active", M, new, return_new=True).count() == 0
    sets.replace_members(spark, root, "active", M, new.limit(1))
    assert sets.read_set(spark, root, "active", M).count() == 1
    assert sets.read_set(spark, root, "lookback", M).count() == 5


def test_daily_updates_equal_monthly_rebuild(spark, scratch):
    tx = current_transactions(history(spark)).cache()
    root = f"{scratch}/sets"
    out = jobs.daily_replay(spark, root, tx, M)
    got = {(r["set_name"], r["bu_id"], r["pi_id"]) for r in out.collect()}
    active = {("active", r["bu_id"], r["pi_id"]) for r in customers.active_customers(tx, M).collect()}
    recurrent = {("recurrent", r["bu_id"], r["pi_id"]) for r in customers.recurrent_customers(tx, M).collect()}
    assert got == active | recurrent
    tx.unpersist()


def test_close_month_and_rollover_are_repeatable(spark, scratch):
    tx = current_transactions(history(spark))
    as_of = dt.datetime(2021, 10, 3, tzinfo=UTC)
    hist, root = f"{scratch}/ratios", f"{scratch}/sets"
    first = rows(jobs.monthly_rollover(spark, root, hist, tx, as_of))
    closed = rows(ratio_history.read_history(spark, hist))
    assert closed == [("B1", M, 5, 3, 0.6), ("B2", M, 1, 0, 0.0)]
    assert rows(jobs.monthly_rollover(spark, root, hist, tx, as_of)) == first
    assert rows(ratio_history.read_history(spark, hist)) == closed


def test_rollover_replay_equals_series(spark, scratch):
    tx = current_transactions(history(spark)).cache()
    out = jobs.rollover_replay(spark, f"{scratch}/sets", f"{scratch}/ratios", tx,
                               dt.date(2020, 8, 1), dt.date(2021, 10, 1))
    assert rows(out) == rows(ratios.ratio_series(tx))
    tx.unpersist()


def test_rollover_replay_brings_customers_together_once(spark, scratch, monkeypatch):
    tx = current_transactions(history(spark)).cache()
    grouped = []
    replace = sets.replace_members

    def replace_and_note(session, root, name, month, members, unique=False):
        grouped.append("Exchange" in members._jdf.queryExecution().executedPlan().toString())
        replace(session, root, name, month, members, unique)

    monkeypatch.setattr(sets, "replace_members", replace_and_note)
    jobs.rollover_replay(spark, f"{scratch}/sets", f"{scratch}/ratios", tx, dt.date(2021, 8, 1), dt.date(2021, 10, 1))
    assert grouped == [False] * 9
    for month in (dt.date(2021, 8, 1), M, dt.date(2021, 10, 1)):
        for name, expected in (("active", customers.active_customers(tx, month)),
                               ("lookback", customers.lookback_customers(tx, month)),
                               ("recurrent", customers.recurrent_customers(tx, month))):
            assert rows(sets.read_set(spark, f"{scratch}/sets", name, month)) == rows(expected)
    tx.unpersist()


def test_purchase_months_over_many_years(spark):
    """Months of one customer that lie further apart than one column of bits holds."""
    at = [dt.datetime(y, m, 1, tzinfo=UTC) for y, m in ((1969, 12), (1970, 1), (2020, 1), (2030, 6))]
    tx = spark.createDataFrame([("B1", "c1", t) for t in at], "bu_id string, pi_id string, t_date timestamp")
    bought = customers.purchase_months(tx, dt.date(1969, 11, 1), dt.date(2030, 6, 1))
    asked = [(dt.date(1969, 11, 1), dt.date(1969, 11, 1)), (dt.date(1969, 12, 1), dt.date(1969, 12, 1)),
             (dt.date(1970, 2, 1), dt.date(2019, 12, 1)), (dt.date(2019, 2, 1), dt.date(2020, 1, 1)),
             (dt.date(2030, 6, 1), dt.date(2030, 6, 1))]
    assert rows(bought.select(*[customers.bought_in(a, b).alias(f"c{i}") for i, (a, b) in enumerate(asked)])) == [
        (False, True, False, True, True)]


def test_backfill_replaces_history(spark, scratch):
    tx = current_transactions(history(spark))
    hist = f"{scratch}/ratios"
    jobs.backfill(spark, hist, tx, dt.date(2021, 9, 1))
    out = jobs.backfill(spark, hist, tx, dt.date(2021, 9, 1))
    assert out.count() == 8
    assert out.where(F.col("month") >= F.lit(M)).count() == 0


def test_history_write_months_empties_only_stored_months(spark, scratch):
    import os

    root = f"{scratch}/ratios"
    a, b, c = dt.date(2021, 1, 1), dt.date(2021, 2, 1), dt.date(2021, 3, 1)
    schema = "bu_id string, month date, all_count bigint, recur_count bigint, rcr double"
    first = spark.createDataFrame([("B1", a, 2, 1, 0.5), ("B1", b, 1, 0, 0.0), ("B2", b, 1, 1, 1.0)], schema)
    ratio_history.replace_history(root, first)
    update = spark.createDataFrame([("B1", a, 3, 3, 1.0)], schema)
    ratio_history.write_months(spark, root, [a, b, c], update)
    assert rows(ratio_history.read_history(spark, root)) == [("B1", a, 3, 3, 1.0)]
    assert not os.path.exists(f"{root}/month={c.isoformat()}")
def test_pending_summary_counts_log_until_compacted(spark, scratch):
    path = stored(spark, scratch)
    assert txn.pending_summary(spark, path).count() == 0
    late = dt.datetime(2021, 10, 9, tzinfo=UTC)
    txn.append_log(updates_of(spark, ["t17|15|2021-02-01 00:00:00|B1|P5", "t17|16|2021-02-01 00:00:00|B1|P5"],
                              late), path, "r", 0)
    txn.append_log(updates_of(spark, ["t09|21|2021-09-02 10:00:00|B1|P8"]), path, "r", 1)
    got = {r["month"]: (r["n_pending"], r["n_ids"]) for r in txn.pending_summary(spark, path).collect()}
    assert got == {dt.date(2021, 2, 1): (1, 1), dt.date(2021, 9, 1): (1, 1)}
    txn.compact(spark, path)
    assert txn.pending_summary(spark, path).count() == 0


def day(n):
    return dt.datetime(2021, 10, n, tzinfo=UTC)


def deliveries(spark, *lines_by_day):
    """Feed rows of several days, for comparison with tables that took them in one by one."""
    parts = [feeds.valid_updates(feeds.decode_file_lines(file_lines(spark, [line], f"f{n}", day(n)))) for n, line in lines_by_day]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def merged(spark, *lines_by_day):
    return rows(merged_transactions(history(spark), deliveries(spark, *lines_by_day)))


def test_reload_keeps_waiting_and_compacted_feed_rows(spark, scratch):
    path = stored(spark, scratch)
    fed = [(5, "t09|99|2021-08-02 10:00:00|B1|P9"), (6, "t30|1|2021-09-05 10:00:00|B2|P1"), (7, "t31|2|2021-12-05 10:00:00|B2|P1")]
    txn.append_log(updates_of(spark, [fed[0][1]], day(5)).unionByName(updates_of(spark, [fed[1][1]], day(6))), path, "run", 0)
    txn.compact(spark, path)
    txn.append_log(updates_of(spark, [fed[2][1]], day(7)), path, "run", 1)
    for _ in range(2):
        txn.load(spark, history_versions(history(spark)), path)
        assert rows(txn.read_current(spark, path)) == merged(spark, *fed)
    txn.compact(spark, path)
    assert rows(txn.read_stored(spark, path).select(*txn.TRANSACTION_COLUMNS)) == merged(spark, *fed)


def test_unchanged_redelivery_beats_an_older_line_that_comes_later(spark, scratch):
    path = stored(spark, scratch)
    line, older = "t09|99|2021-09-02 10:00:00|B1|P2", "t09|50|2021-09-02 10:00:00|B1|P2"
    fed = [(5, line), (9, line), (7, older)]
    sizes = []
    for n, (landed, text) in enumerate(fed):
        txn.append_log(updates_of(spark, [text], day(landed)), path, "run", n)
        sizes.append(txn.compact(spark, path).count())
        assert txn.pending_summary(spark, path).isEmpty()
    assert sizes == [1, 0, 0]
    assert rows(txn.read_current(spark, path)) == merged(spark, *fed)
    held = txn.read_log(spark, path, pending_only=False).select("batch").distinct().collect()
    assert [r["batch"] for r in held] == [2]  # folders folded earlier are empty
    txn.load(spark, history_versions(history(spark)), path)
    assert rows(txn.read_current(spark, path)) == merged(spark, *fed)


@pytest.mark.parametrize("stop", ["write_months", "empty_month"])
def test_fold_stopped_between_months_loses_and_doubles_nothing(spark, scratch, monkeypatch, stop):
    path = stored(spark, scratch)
    # t15 is the only row of its month, which is left empty.
    fed = [(5, "t15|99|2021-09-02 10:00:00|B1|P2"), (6, "t15|98|2021-08-03 10:00:00|B1|P2")]

    def fail(*args, **kwargs):
        raise OSError("made up for the test: the job dies here")

    with monkeypatch.context() as broken:
        broken.setattr(txn, stop, fail)
        with pytest.raises(OSError):
            txn.fold(spark, path, updates_of(spark, [fed[0][1]], day(5)))
    assert rows(txn.read_current(spark, path)) == merged(spark, fed[0])
    txn.fold(spark, path, updates_of(spark, [fed[1][1]], day(6)))
    assert rows(txn.read_current(spark, path)) == merged(spark, *fed)
    assert txn.read_stored(spark, path).groupBy("id").count().where("count > 1").isEmpty()


def test_fold_moves_only_the_changed_rows(spark, scratch, monkeypatch):
    path = stored(spark, scratch)
    frame, moved = type(spark.range(0)), []
    plain = frame.repartitionByRange

    def counted(df, *keys):
        moved.append(df.count())
        return plain(df, *keys)

    line = "t09|99|2021-08-02 10:00:00|B1|P9"
    with monkeypatch.context() as watched:
        watched.setattr(frame, "repartitionByRange", counted)
        txn.fold(spark, path, updates_of(spark, [line], day(5)))
    assert moved == [1]
    assert rows(txn.read_current(spark, path)) == merged(spark, (5, line))
