"""Customers of periods of several months."""

import datetime as dt
import re

from ledgerline.operators import customers


def test_periods_add_no_rows_for_a_customer(spark):
    months = [dt.date(2020 + k // 12, k % 12 + 1, 1) for k in range(72)]
    met = [("b", f"p{i}", months[(i * 7 + j * 5) % 72]) for i in range(20) for j in range(1 + i % 4)]
    periods = [(m, n) for m, n in zip(months, months[2:])] + [(months[0], months[11])] * 2
    got = customers.by_period(spark.createDataFrame(met, "bu_id string, pi_id string, month date"), periods)
    want = {}
    for first, last in periods:
        before = dt.date(first.year - 1, first.month, 1)
        active = {p for _, p, m in met if first <= m <= last}
        if active:
            want[first, last] = (len(active), len(active & {p for _, p, m in met if before <= m < first}))
    assert {(r["first_month"], r["last_month"]): (r["all_count"], r["recur_count"]) for r in got.collect()} == want
    assert re.search(r"Exchange hashpartitioning\(bu_id#\d+, pi_id#\d+, \d+\)", got._jdf.queryExecution().executedPlan().toString())
