"""Properties of resolution and the ratio on generated histories, checked by brute force."""

import datetime as dt
import random
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixtures import UTC
from ledgerline.operators import customers, ratios
from ledgerline.operators.resolve import current_transactions

SCHEMA = "id string, amt int, t_date timestamp, bu_id string, pi_id string, batch_id bigint, received_at timestamp"

row = st.tuples(
    st.sampled_from(["i1", "i2", "i3", "i4", "i5", "i6", "i7", "i8"]),
    st.integers(-5, 5),
    st.integers(0, 30 * 24),
    st.sampled_from(["b1", "b2", "B1", "b1 "]),
    st.sampled_from(["p1", "p2", "p3"]),
    st.integers(1, 3),
)


def to_rows(draw_rows):
    start = dt.datetime(2020, 1, 1, tzinfo=UTC)
    return [
        (i, a, start + dt.timedelta(days=h // 24 * 7, hours=h % 24), b, p, batch, start + dt.timedelta(days=batch))
        for i, a, h, b, p, batch in draw_rows
    ]


def brute_current(rows):
    best = {}
    for r in rows:
        i, a, t, b, p, batch, rec = r
        key = (batch, rec, t, a, b, p)
        if i not in best or key > best[i][0]:
            best[i] = (key, r)
    return {i: v[1] for i, v in best.items()}


def month_of(t):
    return dt.date(t.year, t.month, 1)


def idx(m):
    return m.year * 12 + m.month - 1


def brute_series(current, min_prior):
    per = defaultdict(lambda: defaultdict(int))
    for _, a, t, b, p, *_ in current.values():
        per[(b, p)][idx(month_of(t))] += 1
    out = defaultdict(lambda: [0, 0])
    for (b, p), months in per.items():
        for m in months:
            prior = sum(n for k, n in months.items() if m - 12 <= k < m)
            out[(b, m)][0] += 1
            out[(b, m)][1] += prior >= min_prior
    return {(b, dt.date(m // 12, m % 12 + 1, 1)): tuple(v) for (b, m), v in out.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=30), st.integers(1, 2))
def test_series_equals_brute_force(spark, rows, min_prior):
    data = to_rows(rows)
    random.Random(len(data)).shuffle(data)
    ct = current_transactions(spark.createDataFrame(data, SCHEMA))
    got = {(r["bu_id"], r["month"]): (r["all_count"], r["recur_count"]) for r in
           ratios.ratio_series(ct, min_prior).collect()}
    assert got == brute_series(brute_current(data), min_prior)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=30))
def test_resolution_ignores_order_and_repeats(spark, rows):
    data = to_rows(rows)
    shuffled = list(reversed(data)) + data[: len(data) // 2]
    a = current_transactions(spark.createDataFrame(data, SCHEMA)).collect()
    b = current_transactions(spark.createDataFrame(shuffled, SCHEMA)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    expect = brute_current(data)
    assert {r["id"]: (r["amt"], r["bu_id"], r["pi_id"]) for r in a} == {
        i: (v[1], v[3], v[4]) for i, v in expect.items()
    }


def test_laws_on_sample_data(spark, sf_mid):
    from ledgerline.queries import batch

    ct = batch.ct(spark, sf_mid).cache()
    s1 = ratios.ratio_series(ct)
    s2 = ratios.ratio_series(ct, min_prior=2)
    bad = s1.where((F.col("recur_count") > F.col("all_count")) | (F.col("rcr") < 0) | (F.col("rcr") > 1))
    assert bad.count() == 0
    joined = s1.alias("a").join(s2.alias("b"), ["bu_id", "month"])
    assert joined.count() == s1.count() == s2.count()
    assert joined.where(F.col("b.recur_count") > F.col("a.recur_count")).count() == 0
    assert s1.agg(F.sum("all_count")).first()[0] == ct.select("bu_id", "pi_id", "month").distinct().count()
    m = dt.date(2025, 12, 1)
    active = customers.active_customers(ct, m)
    assert customers.recurrent_customers(ct, m).join(active, ["month", "bu_id", "pi_id"], "left_anti").count() == 0
    ct.unpersist()
