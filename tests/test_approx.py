"""Bounded-error queries checked against exact answers computed with pandas."""

from __future__ import annotations

import math

import numpy as np
import pytest

from deedstream import jobs


def _exact_sales(spark, folder):
    return jobs.sales_rows(spark, folder).toPandas()


@pytest.fixture(scope="module")
def sales_pd(spark, small_dir):
    s = _exact_sales(spark, small_dir)
    s["month"] = s["sale_date"].dt.to_period("M").dt.to_timestamp()
    return s


def _rank_ok(values, got, lo_q, hi_q):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    lo = v[math.floor(lo_q * (n - 1))]
    hi = v[min(n - 1, math.ceil(hi_q * (n - 1)))]
    return lo <= got <= hi


def test_approx_median_price_zip_monthly(spark, small_dir, sales_pd):
    got = jobs.approx_median_price_zip_monthly(spark, small_dir).toPandas()
    exact = jobs.metrics_zip_monthly(spark, small_dir).toPandas()
    assert len(got) == len(exact)
    groups = sales_pd.dropna(subset=["zip_code"]).groupby(["zip_code", "month"])["sale_price"]
    vals = {k: g.values for k, g in groups}
    for r in got.itertuples():
        v = vals[(r.zip_code, r.month)]
        assert r.sales_count == len(v)
        assert _rank_ok(v, r.median_price, 0.49, 0.51)


def test_approx_price_deciles_borough(spark, small_dir, sales_pd):
    got = jobs.approx_price_deciles_borough(spark, small_dir).toPandas()
    vals = {k: g.values for k, g in sales_pd.dropna(subset=["borough"]).groupby("borough")["sale_price"]}
    assert set(got.borough) == set(vals)
    for r in got.itertuples():
        q = r.decile / 10
        assert r.sales_count == len(vals[r.borough])
        assert _rank_ok(vals[r.borough], r.price, q - 0.01, q + 0.01)
    for _, g in got.sort_values("decile").groupby("borough"):
        assert list(g.price) == sorted(g.price)


def test_approx_distinct_properties(spark, small_dir, sales_pd):
    got = jobs.approx_distinct_properties_zip(spark, small_dir).toPandas()
    full = sales_pd.dropna(subset=["zip_code", "borough", "block", "lot"])
    exact = full.groupby("zip_code").apply(
        lambda g: len(set(zip(g.borough, g.block, g.lot))), include_groups=False)
    assert len(got) == len(exact)
    for r in got.itertuples():
        e = exact[r.zip_code]
        assert abs(r.approx_properties - e) <= max(0.05 * e, 2)


def test_approx_top_zips(spark, small_dir, sales_pd):
    got = dict(jobs.approx_top_zips(spark, small_dir).toPandas().values)
    n = len(sales_pd)
    counts = sales_pd.dropna(subset=["zip_code"]).groupby("zip_code").size()
    for z, c in counts.items():
        if c >= 0.02 * n:
            assert z in got
        if c < 0.01 * n:
            assert z not in got
    for z, c in got.items():
        assert abs(c - counts[z]) <= 0.005 * n
