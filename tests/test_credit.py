"""Attribution, traffic, alerts, reach, spend effects and audiences on rows worked out by hand.

All rows are made up for the tests.
"""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens import queries
from adlens.operators import (alerts, attribution, audience, customer_value, mix_model, retargeting, traffic)
from tests.conftest import data_dir
from tests.oracle import assert_same

CLICKS = "user_id int, campaign_id int, event_ts timestamp, event_date date"
ORDERS = "user_id int, order_date date, revenue_usd double"


def day(n):
    return dt.date(2026, 1, 1) + dt.timedelta(days=n - 1)


def clicks(spark, *rows):
    """(user, campaign, day, hour) as cleaned clicks."""
    return spark.createDataFrame([(u, c, dt.datetime.combine(day(d), dt.time(h)) if d else None, day(d) if d else None) for u, c, d, h in rows], CLICKS)


def orders(spark, *rows):
    return spark.createDataFrame([(u, day(d) if d else None, r) for u, d, r in rows], ORDERS)


def campaigns(spark, *rows):
    return spark.createDataFrame(rows, "campaign_id int, channel string")


def test_multi_touch_credit(spark):
    seen = clicks(spark, (1, 10, 1, 9), (1, 11, 3, 9), (1, 11, 3, 9), (1, 10, 8, 23), (1, 12, 9, 1), (2, 11, 5, 8), (2, 10, 5, 8), (3, None, 5, 8), (None, 10, 5, 8))
    sold = orders(spark, (1, 8, 30.0), (1, 8, 30.0), (2, 5, 8.0), (3, 5, 4.0), (None, 5, 2.0), (1, 12, 6.0), (4, None, 1.0), (5, 9, 0.0))
    found = {(r.date, r.campaign_id): tuple(r)[2:] for r in attribution.multi_touch_attribution(seen, sold).collect()}
    assert found == {
        (day(8), 10): (60.0, 60.0, 40.0), (day(8), 11): (0.0, 0.0, 20.0),  # two equal orders, three different touches
        (day(5), 10): (8.0, 8.0, 4.0), (day(5), 11): (0.0, 0.0, 4.0),  # a tie goes to the smaller campaign
        (day(5), None): (6.0, 6.0, 6.0), (None, None): (1.0, 1.0, 1.0), (day(9), None): (0.0, 0.0, 0.0),
        (day(12), 10): (6.0, 0.0, 3.0), (day(12), 12): (0.0, 6.0, 3.0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_multi_touch_credit_adds_up(spark, scale):
    folder = data_dir(scale)
    assert_same(queries.multi_touch_attribution(spark, folder), attribution.MULTI_TOUCH_ATTRIBUTION_SQL, folder)
    sold = queries.clean_orders(spark, folder).groupBy(F.col("order_date").alias("date")).agg(F.sum("revenue_usd").alias("r"))
    credit = queries.multi_touch_attribution(spark, folder).groupBy("date").agg(*[F.sum(f"{c}_usd").alias(c) for c in ("first_click", "last_click", "linear")])
    rows = sold.alias("s").join(credit.alias("c"), F.expr("s.date <=> c.date"), "full").select("r", "first_click", "last_click", "linear").collect()
    assert rows and all(x == pytest.approx(r.r) for r in rows for x in r[1:])


def test_removal_effects(spark):
    """Paths: a to order (twice), a b to order, b to none. Without b two of four paths still reach an order."""
    seen = clicks(spark, (1, 1, 2, 9), (2, 1, 2, 9), (3, 1, 2, 9), (3, 2, 2, 10), (4, 2, 5, 9))
    sold = orders(spark, (1, 2, 10.0), (2, 3, 20.0), (3, 2, 30.0), (3, 2, 40.0), (9, 2, 99.0), (4, 4, 7.0))
    found = {r.channel: tuple(r)[1:] for r in attribution.data_driven_attribution(campaigns(spark, (1, "a"), (1, "b"), (2, None)), seen, sold).collect()}
    # start to a 3/4, start to b 1/4; a to order 2/3, a to b 1/3; b to order 1/2
    chance = 3 / 4 * (2 / 3 + 1 / 3 * 1 / 2) + 1 / 4 * 1 / 2
    effects = {"a": 1 - (1 / 4 * 1 / 2) / chance, None: 1 - (3 / 4 * 2 / 3) / chance}
    total = sum(effects.values())
    assert found == {c: pytest.approx((e, e / total, e / total * 100.0)) for c, e in effects.items()}
    none = attribution.data_driven_attribution(campaigns(spark, (1, "a")), seen, sold.limit(0)).collect()
    assert [tuple(r) for r in none] == [("a", None, None, None), (None, None, None, None)]
    assert attribution.data_driven_attribution(campaigns(spark), seen.limit(0), sold).count() == 0


def test_invalid_traffic(spark):
    """User 1 sees 6 ads and never clicks; user 2's second row is a retry; user 3 clicks often enough."""
    event = "user_id bigint, campaign_id bigint, device string, country string, placement string, event_ts string"
    seen = spark.createDataFrame([(1, 7, "m", None, "feed", "2026-01-01T10:00:00")] * 6 + [(2, 7, None, "US", "feed", "2026-01-01T10:00:00")] * 2 + [(3, 8, "m", "US", "feed", f"2026-01-01T1{i}:00:00") for i in range(6)] + [(None, None, "m", "US", "feed", "N/A")], event)
    clicked = spark.createDataFrame([(3, 8, "m", "US", "feed", "2026-01-01T10:00:00")] * 3, event)
    checked = traffic.checked_events(seen, clicked, min_impressions=6, max_ctr=0.2)
    found = {(r.date, r.campaign_id): tuple(r)[2:] for r in traffic.traffic_report(checked).collect()}
    assert found == {(day(1), 7): (1, 1, 6, 0, 0, 0), (day(1), 8): (6, 0, 0, 1, 2, 0), (None, None): (1, 0, 0, 0, 0, 0)}
    rejected = {(r.user_id, r.is_click): (r.reason, r.copies) for r in traffic.rejected_events(checked).collect()}
    assert rejected == {(1, False): ("automated", 6), (2, False): ("repeated", 1), (3, True): ("repeated", 2)}


def test_marking_stored_users_shuffles_events_once(spark, tmp_path):
    folder, stored = data_dir("sf0.01"), str(tmp_path / "users")
    events = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("impressions", "ad_clicks")]
    traffic.automated_users(*events).write.parquet(stored)
    marked = traffic.marked_events(*events, spark.read.parquet(stored))
    assert marked._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert marked.exceptAll(traffic.checked_events(*events)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_traffic_alerts_and_reach_match_reference_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(queries.invalid_traffic_filter(spark, folder), traffic.INVALID_TRAFFIC_SQL, folder)
    assert_same(queries.kpi_anomaly_alerts(spark, folder), alerts.KPI_ANOMALY_ALERTS_SQL, folder)
    reach = queries.cross_channel_reach(spark, folder)
    assert_same(reach.withColumn("channels", F.array_join("channels", "|")), audience.CROSS_CHANNEL_REACH_SQL, folder)
    store = queries.batch.dataset_store(spark, folder)
    rows = store.read("valid_impressions").count() + store.read("valid_clicks").count() + store.read("rejected_traffic").agg(F.sum("copies")).first()[0]
    assert rows == queries.clean_impressions(spark, folder).count() + queries.clean_clicks(spark, folder).count()


def test_alerts_see_silence_and_jumps(spark):
    """Channel a spends 5.1 a day and falls silent on day 16; b varies and jumps on day 17."""
    rows = [(day(d), "a", 5.1, 0, 0, None) for d in range(1, 16)] + [(day(d), None, 10.0 + d % 2, 0, 0, None) for d in range(1, 17)] + [(day(17), None, 30.0, 0, 0, None)]
    table = spark.createDataFrame(rows, "date date, channel string, spend_usd double, impressions bigint, clicks bigint, revenue_usd double")
    found = {(r.date, r.channel, r.metric): (r.value, r.expected, r.z) for r in alerts.kpi_anomaly_alerts(table).collect()}
    spread = np.std([10.0, 11.0] * 7, ddof=1)
    assert found.pop((day(17), None, "spend_usd")) == pytest.approx((30.0, 10.5, 19.5 / spread))
    assert found.pop((day(16), "a", "spend_usd")) == (0.0, 5.1, None)  # no spread to measure by
    rest = [5.1] * 13 + [0.0]
    assert found == {(day(17), "a", "spend_usd"): pytest.approx((0.0, np.mean(rest), -np.mean(rest) / np.std(rest, ddof=1)))}


def test_channel_sets(spark):
    seen = clicks(spark, (1, 10, 1, 9), (1, 11, 1, 9), (2, 10, None, 0), (3, 12, 1, 9), (3, None, 1, 9), (4, 99, 1, 9), (None, 10, 1, 9))
    named = campaigns(spark, (10, "b"), (10, "B"), (11, "a"), (11, "b"), (12, None))
    found = {tuple(r.channels): tuple(r)[1:] for r in audience.cross_channel_reach(named, seen, seen.limit(0), orders(spark, (1, 1, 5.0), (1, 1, 5.0), (4, None, 0.0), (8, 1, 9.0))).collect()}
    assert found == {("B", "a", "b"): (1, 1, 10.0), ("B", "b"): (1, 0, 0.0), (): (2, 1, 0.0)}


def test_mix_model_finds_planted_effects(spark):
    """Revenue is built from carried-over spend (3 and 0.5 per unit), a weekend level and a trend."""
    rng = np.random.default_rng(1)
    spent = rng.uniform(10, 100, (60, 2))
    stock = mix_model.carried_over(spent, 0.5)
    assert stock[1, 0] == pytest.approx(spent[1, 0] + 0.5 * spent[0, 0])
    earned = stock @ [3.0, 0.5] + 40 * (np.arange(60) % 7 > 4) + 2.0 * np.arange(60) + 100
    paid = spark.createDataFrame([(day(d + 1), c + 1, float(spent[d, c])) for d in range(60) for c in range(2)], "date date, campaign_id int, spend_usd double")
    sold = orders(spark, *[(1, d + 1, float(earned[d])) for d in range(60)])
    found = {r.channel: r for r in mix_model.marketing_mix_model(campaigns(spark, (1, "a")), paid, sold).collect()}
    for channel, c, effect in (("a", 0, 3.0), (None, 1, 0.5)):
        assert found[channel].spend_usd == pytest.approx(spent[:, c].sum())
        assert found[channel].contribution_usd == pytest.approx(effect * stock[:, c].sum())
    # The same spend twice can't be told apart; any best fit explains the same revenue.
    twice = paid.where("campaign_id = 1").unionByName(paid.where("campaign_id = 1").withColumn("campaign_id", F.lit(2)))
    assert mix_model.marketing_mix_model(campaigns(spark, (1, "a"), (2, "b")), twice, sold).count() == 2
    assert mix_model.marketing_mix_model(campaigns(spark), paid.limit(0), sold).count() == 0


def test_customer_weeks(spark):
    people = spark.createDataFrame([(1, day(1), "b"), (1, day(1), "a"), (1, day(9), "a"), (2, day(5), None), (None, day(1), "a"), (3, None, "a")], "user_id int, signup_date date, first_touch_channel string")
    sold = orders(spark, (1, 1, 1.0), (1, 7, 2.0), (1, 8, 4.0), (1, 37, 8.0), (1, 38, 16.0), (2, 5, 32.0), (9, 37, 1.0))
    seen = clicks(spark, (1, 10, 7, 9), (1, 10, 8, 9))
    found = {r.user_id: r for r in customer_value.customer_weeks(people, sold, seen, seen.limit(0)).collect()}
    assert set(found) == {1, 2}
    assert (found[1].channel, found[1].first_week_usd, found[1].later_usd, found[1].early_impressions) == ("a", 3.0, 12.0, 1.0)
    assert (found[2].channel, found[2].first_week_usd, found[2].later_usd) == (None, 32.0, None)
    # Nothing to learn from gives predictions of 0.
    assert {r.predicted_usd for r in customer_value.customer_value_forecast(people, sold.limit(0), seen, seen).collect()} == {0.0}


def test_customer_value_ranks_held_out_users(spark):
    rows = queries.customer_value_forecast(spark, data_dir("sf0.1")).where(customer_value.held_out()).toPandas()
    assert rows.predicted_usd.ge(0).all() and np.isfinite(rows.predicted_usd).all()
    known = rows[rows.later_usd.notna()].sort_values("predicted_usd", ascending=False)
    assert len(known) > 1000
    assert known.later_usd.head(len(known) // 5).sum() >= 0.5 * known.later_usd.sum()


def test_customer_value_reads_events_twice(spark):
    """Once to fit the model, however many passes that takes, and once to predict."""
    read, folder = spark.sparkContext.accumulator(0), data_dir("sf0.01")

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    people, sold, seen, clicked = (getattr(queries, f"clean_{name}")(spark, folder) for name in ("customers", "orders", "impressions", "clicks"))
    forecast = customer_value.customer_value_forecast(people, sold, seen, clicked.mapInArrow(counted, clicked.schema))
    assert forecast.agg(F.max("predicted_usd")).first()[0] > 0
    assert read.value == 2 * clicked.count()


def test_retargeting_audience(spark):
    """As of day 20: user 1 waits, 2 ordered since, 3 clicked too long ago, 4 ordered before the click."""
    seen = clicks(spark, (1, 11, 10, 9), (1, 12, 18, 9), (1, 10, 18, 9), (1, 5, 21, 9), (2, 10, 15, 9), (3, 10, 6, 9), (4, None, 19, 9), (None, 10, 19, 9))
    shown = clicks(spark, (1, 10, 18, 8), (1, 10, 18, 8))
    found = retargeting.recent_clickers(shown, seen, orders(spark, (2, 15, 1.0), (4, 18, 1.0), (1, 21, 1.0)), as_of=day(20), days=14)
    assert sorted(tuple(r) for r in found.collect()) == [(1, day(18), 10, 2, 2), (4, day(19), None, None, None)]


def test_retargeting_scores(spark):
    folder = data_dir("sf0.01")
    rows = queries.retargeting_audience(spark, folder).toPandas()
    assert len(rows) and rows.user_id.is_unique and rows.probability.between(0, 1).all()
    assert rows.groupby([rows.last_click_date, rows.impressions.fillna(-1), rows.clicks.fillna(-1)]).probability.nunique().max() == 1
