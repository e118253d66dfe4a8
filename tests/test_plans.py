"""Physical plans: filters reach the scan, months are pruned, no Python runs per row."""

import datetime as dt
import re

from ledgerline.operators import filters, ratios
from ledgerline.plans import transactions_table as txn
from ledgerline.queries import batch


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_report_plans(spark, sf_small):
    for df in [batch.ratio_series(spark, sf_small), batch.live_ratio(spark, sf_small),
               batch.reject_bad_lines(spark, sf_small), batch.merged_transactions_query(spark, sf_small)]:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_range_filters_pushed_and_months_pruned(spark, sf_small, scratch):
    path = f"{scratch}/tx"
    from ledgerline.operators.resolve import history_versions
    from ledgerline.sources import tables

    txn.load(spark, history_versions(tables.read_payments(spark, sf_small)), path)
    df = filters.in_month(txn.read_stored(spark, path), dt.date(2025, 12, 1))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in p
    assert "PushedFilters: [IsNotNull(t_date), GreaterThanOrEqual(t_date" in p
    assert df.count() == batch.in_month(spark, sf_small).count()
    scan = ratios.month_ratios(txn.read_stored(spark, path), dt.date(2025, 12, 1))
    assert "PartitionFilters: [isnotnull(month" in plan(scan)


def test_pair_lookup_pushes_equality_into_stored_scan(spark, sf_small, scratch):
    from ledgerline.operators.resolve import history_versions
    from ledgerline.sources import tables

    path = f"{scratch}/tx"
    txn.load(spark, history_versions(tables.read_payments(spark, sf_small)), path)
    first = txn.read_current(spark, path).select("bu_id", "pi_id").first()
    df = filters.lookup_transactions(txn.read_current(spark, path), first["bu_id"], first["pi_id"])
    p = plan(df)
    assert "EqualTo(bu_id," in p and "EqualTo(pi_id," in p
    assert df.count() >= 1


def test_series_of_one_business_is_counted_for_it_alone(spark, sf_small):
    p = plan(batch.business_series(spark, sf_small))
    assert p.index("LeftSemi") > p.rindex("partial_count(1)", 0, p.index("LeftSemi"))
