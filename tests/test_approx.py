"""Approximate reach and quantile reports stay within their stated error bounds."""

import math

import pytest

from adlens import queries
from adlens.operators import audience
from adlens.operators.clean import SILVER_CTES_SQL
from tests.conftest import data_dir
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_campaign_reach_within_bound(spark, scale):
    folder = data_dir(scale)
    got = {(r.date, r.campaign_id): (r.impressions, r.reach)
           for r in queries.approx_daily_campaign_reach(spark, folder).collect()}
    _, exact = duckdb_rows(f"""WITH {SILVER_CTES_SQL}
        SELECT event_date, campaign_id, COUNT(*), COUNT(DISTINCT user_id) FROM impressions_silver
        WHERE event_date IS NOT NULL AND campaign_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2""", folder)
    assert len(got) == len(exact)
    for d, c, n, reach in exact:
        imps, approx = got[(d, c)]
        assert imps == n
        assert abs(approx - reach) <= max(2, 0.05 * reach)


def test_reach_of_small_groups_is_exact(spark):
    seen = spark.range(400 * 60).selectExpr("DATE'2026-01-01' AS event_date", "CAST(id % 400 AS int) AS campaign_id", "CAST(id AS int) AS user_id")
    found = audience.approx_daily_campaign_reach(seen.unionAll(seen)).collect()
    assert len(found) == 400 and {(r.impressions, r.reach) for r in found} == {(120, 60)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_channel_weekly_reach_within_bound(spark, scale):
    folder = data_dir(scale)
    got = {(r.week, r.channel): r.reach
           for r in queries.approx_channel_weekly_reach(spark, folder).collect()}
    _, exact = duckdb_rows(f"""WITH {SILVER_CTES_SQL},
        ev AS (SELECT user_id, campaign_id, event_date FROM impressions_silver
               UNION ALL SELECT user_id, campaign_id, event_date FROM clicks_silver),
        ch AS (SELECT DISTINCT campaign_id, channel FROM campaigns_silver WHERE channel IS NOT NULL)
        SELECT CAST(date_trunc('week', event_date) AS DATE), ch.channel, COUNT(DISTINCT ev.user_id)
        FROM ev LEFT JOIN ch ON ev.campaign_id = ch.campaign_id
        WHERE ev.user_id IS NOT NULL AND ev.event_date IS NOT NULL GROUP BY 1, 2""", folder)
    assert len(got) == len(exact)
    for w, ch, reach in exact:
        assert abs(got[(w, ch)] - reach) <= max(2, 0.05 * reach)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_value_quantiles_rank_bound(spark, scale):
    folder = data_dir(scale)
    got = {r.date: r for r in queries.approx_order_value_quantiles(spark, folder).collect()}
    _, rows = duckdb_rows(f"""WITH {SILVER_CTES_SQL}
        SELECT order_date, list(revenue_usd ORDER BY revenue_usd) FROM orders_silver
        WHERE order_date IS NOT NULL GROUP BY 1""", folder)
    assert len(got) == len(rows)
    for d, values in rows:
        r = got[d]
        n = len(values)
        assert r.orders == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (d, q, v)
            tol = max(1, 0.01 * n)
            assert min(abs(k - target) for k in ranks) <= tol
