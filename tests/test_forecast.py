"""The revenue forecast recovers planted structure and agrees with NumPy least squares."""

import datetime as dt
import math

import numpy as np
import pytest

from adlens.operators import forecast as fc


def _series(spark, days=56, noise=0.0, start=dt.date(2026, 1, 5), missing=(), channel=None):
    rng = np.random.default_rng(7)
    weekday_level = {1: 50.0, 2: 10.0, 3: 12.0, 4: 14.0, 5: 16.0, 6: 18.0, 7: 60.0}
    rows = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        if i in missing:
            continue
        dow = (d.isoweekday() % 7) + 1  # Spark dayofweek: Sunday = 1
        y = 100.0 + 2.5 * i + weekday_level[dow] + noise * rng.standard_normal()
        rows.append((channel, d, float(y)))
    return spark.createDataFrame(rows, "channel string, date date, revenue_usd double")


def test_noiseless_trend_and_weekday_pattern_are_recovered(spark):
    series = _series(spark)
    out = fc.forecast(series, "date", "revenue_usd", "2026-03-09").orderBy("date").collect()
    assert [r.date for r in out][0] == dt.date(2026, 3, 2)
    assert len(out) == 8
    weekday_level = {1: 50.0, 2: 10.0, 3: 12.0, 4: 14.0, 5: 16.0, 6: 18.0, 7: 60.0}
    for r in out:
        i = (r.date - dt.date(2026, 1, 5)).days
        dow = (r.date.isoweekday() % 7) + 1
        assert r.revenue_usd_forecast == pytest.approx(100 + 2.5 * i + weekday_level[dow], abs=1e-6)
        assert r.revenue_usd_lower == pytest.approx(r.revenue_usd_forecast, abs=1e-4)


def test_matches_numpy_least_squares_with_gaps(spark):
    series = _series(spark, days=70, noise=5.0, missing={3, 10, 11, 40})
    pdf = sorted((r.date, r.revenue_usd) for r in series.collect())
    t0 = pdf[0][0]
    t = np.array([(d - t0).days for d, _ in pdf], dtype=float)
    y = np.array([v for _, v in pdf])
    w = np.array([(d.isoweekday() % 7) for d, _ in pdf])
    X = np.column_stack([t] + [(w == k).astype(float) for k in range(7)])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    dof = len(y) - 8
    s2 = resid @ resid / dof
    xtx_inv = np.linalg.inv(X.T @ X)
    out = fc.forecast(series, "date", "revenue_usd", "2026-03-20").orderBy("date").collect()
    for r in out:
        tt = (r.date - t0).days
        x = np.zeros(8)
        x[0] = tt
        x[1 + (r.date.isoweekday() % 7)] = 1.0
        yhat = x @ beta
        se = math.sqrt(s2 * (1 + x @ xtx_inv @ x))
        assert r.revenue_usd_forecast == pytest.approx(yhat, rel=1e-9, abs=1e-6)
        half = (r.revenue_usd_upper - r.revenue_usd_lower) / 2
        assert half / se == pytest.approx(1.664, abs=0.01)  # t quantile, 62 degrees of freedom
        assert r.revenue_usd_lower <= r.revenue_usd_forecast <= r.revenue_usd_upper


def test_short_series_and_empty_horizon(spark):
    rows = [(None, dt.date(2026, 1, 1), 10.0), (None, dt.date(2026, 1, 2), None),
            (None, None, 5.0), (None, dt.date(2026, 1, 3), 14.0)]
    series = spark.createDataFrame(rows, "channel string, date date, revenue_usd double")
    out = fc.forecast(series, "date", "revenue_usd", "2026-01-05").orderBy("date").collect()
    assert [r.date for r in out] == [dt.date(2026, 1, 4), dt.date(2026, 1, 5)]
    assert all(r.revenue_usd_forecast == pytest.approx(12.0) for r in out)
    assert all((r.revenue_usd_lower, r.revenue_usd_upper) == (-math.inf, math.inf) for r in out)
    assert fc.forecast(series, "date", "revenue_usd", "2026-01-03").count() == 0
    three = series.union(spark.createDataFrame([(None, dt.date(2026, 1, 4), 13.0)], series.schema))
    for r in fc.forecast(three, "date", "revenue_usd", "2026-01-10").collect():
        assert r.revenue_usd_lower <= r.revenue_usd_forecast <= r.revenue_usd_upper
        assert all(math.isfinite(v) for v in (r.revenue_usd_lower, r.revenue_usd_upper))


def test_each_channel_is_its_own_series(spark):
    a = _series(spark, channel="search")
    b = _series(spark, days=30, channel=None)
    out = fc.forecast(a.union(b), "date", "revenue_usd", "2026-03-09", keys=["channel"]).collect()
    by_channel = {}
    for r in out:
        by_channel.setdefault(r.channel, []).append(r.date)
    assert min(by_channel["search"]) == dt.date(2026, 3, 2)
    assert min(by_channel[None]) == dt.date(2026, 2, 4)
    assert len(by_channel[None]) == (dt.date(2026, 3, 9) - dt.date(2026, 2, 4)).days + 1


def test_backtest_scores_held_out_days_per_series(spark):
    a = _series(spark, days=70, noise=3.0, channel="search")
    b = _series(spark, days=40, noise=3.0, channel=None)
    out = fc.backtest(a.union(b), ["channel"], holdout_days=14).collect()
    by_channel = {}
    for r in out:
        by_channel.setdefault(r.channel, []).append(r)
    assert {k: len(v) for k, v in by_channel.items()} == {"search": 14, None: 14}
    for rows in by_channel.values():
        assert all(r.revenue_usd_forecast is not None for r in rows)
        assert rows[0].mae == pytest.approx(sum(r.abs_error for r in rows) / 14)
        assert 0.0 <= rows[0].coverage <= 1.0
    total = fc.forecast_backtest(a.select("date", "revenue_usd")).collect()
    assert len(total) == 14 and total[0].date == dt.date(2026, 1, 5) + dt.timedelta(days=56)
