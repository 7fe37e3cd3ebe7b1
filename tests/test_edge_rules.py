"""Attribution and NULL rules on a handful of hand-made rows with hand-derived answers.

D1 is Sunday 2024-01-07 and D2 is Monday 2024-01-08. The rows are made up for the test.
"""

import datetime as dt

import pytest

from adlens.operators import clean, performance, propensity, reports

D1, D2 = "2024-01-07", "2024-01-08"


@pytest.fixture(scope="module")
def raw(spark):
    campaigns = spark.createDataFrame(
        [(1, "A", "search", D1, D2, 10.0, "traffic"), (2, "B", "search", D1, D2, 10.0, "traffic"),
         (3, "C", "email", D1, D2, 10.0, "traffic")],
        "campaign_id bigint, campaign_name string, channel string, start_date string, end_date string, "
        "budget_usd double, objective string")
    spend = spark.createDataFrame(
        [(1, D1, 60.0), (1, D1, 40.0), (2, D1, 50.0), (3, D1, 20.0), (1, D2, 30.0), (2, D2, None),
         (3, D2, -5.0), (3, D2, float("nan"))],
        "campaign_id bigint, date string, spend_usd double")
    ev = "user_id bigint, campaign_id bigint, device string, country string, placement string, event_ts string"
    imps = spark.createDataFrame(
        [(10, 1, "m", "US", "feed", f"{D1}T09:00:00"), (10, 1, "m", "US", "feed", f"{D1} 09:05:00"),
         (11, 1, "m", "US", "feed", f"{D1}T10:00:00.5"), (11, 1, "m", "US", "feed", f"{D1}T23:59:59"),
         (10, 2, "m", "US", "feed", f"{D1}T11:00:00"), (12, 3, "m", "US", "feed", f"{D1}T12:00:00")], ev)
    clicks = spark.createDataFrame(
        [(10, 1, "m", "US", "feed", f"{D1}T09:00:00"), (10, 1, "m", "US", "feed", f"{D1}T09:05:00"),
         (11, 1, "m", "US", "feed", f"{D1}T23:59:59"), (10, 2, "m", "US", "feed", f"{D1}T11:00:00"),
         (13, 9, "m", "US", "feed", f"{D2}T08:00:00"), (14, 1, "m", "US", "feed", "N/A")], ev)
    customers = spark.createDataFrame(
        [(10, D1, "search"), (11, D1, "search"), (12, D1, "email"), (13, D2, "search")],
        "user_id bigint, signup_date string, first_touch_channel string")
    orders = spark.createDataFrame(
        [(10, D1, "m", 80.0), (10, D1, "m", 20.0), (11, D2, "m", 70.0), (12, D1, "m", -10.0),
         (13, D2, "m", 40.0)],
        "user_id bigint, order_date string, device string, revenue_usd double")
    return {
        "campaigns": clean.clean_campaigns(campaigns), "spend": clean.clean_daily_spend(spend),
        "impressions": clean.clean_impressions(imps), "clicks": clean.clean_clicks(clicks),
        "customers": clean.clean_customers(customers), "orders": clean.clean_orders(orders),
    }


def _d(s):
    return dt.date.fromisoformat(s) if s else None


def test_cohort_ltv(spark, raw):
    got = {(r.signup_week.date(), r.channel): r for r in
           spark.sql(reports.COHORT_LTV_VIEW, customers=raw["customers"], orders=raw["orders"]).collect()}
    assert (got[(_d("2024-01-08"), "search")].signups, got[(_d("2024-01-08"), "search")].revenue_usd) == (1, 40.0)
    email = got[(_d("2024-01-01"), "email")]
    assert (email.signups, email.buyers, email.revenue_usd, email.ltv_per_buyer) == (1, 0, None, 0.0)
    search = got[(_d("2024-01-01"), "search")]
    assert (search.signups, search.buyers, search.revenue_usd, search.ltv_per_buyer) == (2, 2, 170.0, 85.0)


def test_training_set_fan_out(raw):
    rows = propensity.propensity_training_set(raw["impressions"], raw["clicks"], raw["orders"]).collect()
    counts = {}
    for r in rows:
        key = (r.user_id, r.date, r.converted, r.impressions, r.clicks)
        counts[key] = counts.get(key, 0) + 1
    assert counts[(10, _d(D1), 1, 3, 3)] == 6
    assert counts[(11, _d(D1), 0, 2, 1)] == 1
    assert counts[(13, _d(D2), 1, None, None)] == 1
    assert counts[(14, None, 0, None, None)] == 1
    assert sum(counts.values()) == 9


def test_fan_out_chunks_keep_every_copy(spark, monkeypatch):
    monkeypatch.setattr(propensity, "FAN_OUT_CHUNK", 4)
    counts = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 5, 2), (2, dt.date(2024, 1, 1), 3, None), (None, None, 1, None)],
        "user_id int, date date, n_clicks bigint, n_orders bigint")
    rows = propensity.fan_out(counts).collect()
    per_user = {}
    for r in rows:
        per_user[(r.user_id, r.converted)] = per_user.get((r.user_id, r.converted), 0) + 1
    assert per_user == {(1, 1): 10, (2, 0): 3, (None, 0): 1}


def test_dates_with_a_line_break_are_unreadable(spark):
    from adlens.functions.parsing import parse_date, parse_event_ts
    rows = spark.createDataFrame([("2026-01-05\n", "2026-01-05T10:00:00\n"), ("2026-01-05", "2026-01-05T10:00:00")], "d string, t string")
    assert [r.d is None and r.t is None for r in rows.select(parse_date("d").alias("d"), parse_event_ts("t").alias("t")).collect()] == [True, False]


def test_reports_follow_changed_inputs(spark, tmp_path):
    """A replaced input file changes a stored report's rows (the edit is made up for the test)."""
    import shutil
    from pathlib import Path

    import pyarrow as pa
    import pyarrow.parquet as pq

    from adlens import queries
    from tests.conftest import data_dir
    folder = tmp_path / "in"
    folder.mkdir()
    for file in Path(data_dir("sf0.001")).glob("*.parquet"):
        shutil.copyfile(file, folder / file.name)  # without the permissions, which may forbid changes
    before = queries.campaign_performance(spark, str(folder)).count()
    campaigns = pq.read_table(folder / "campaigns.parquet")
    names = pa.array(["renamed"] * campaigns.num_rows)
    pq.write_table(campaigns.set_column(campaigns.schema.get_field_index("campaign_name"), "campaign_name", names), folder / "campaigns.parquet")
    after = queries.campaign_performance(spark, str(folder))
    assert after.count() == before and {r.campaign_name for r in after.collect()} == {"renamed"}


def test_customers_without_an_id_add_no_rows_to_cost_reports(spark):
    campaigns = spark.createDataFrame([(1, "search"), (1, None)], "campaign_id int, channel string")
    spend = spark.createDataFrame([(dt.date(2026, 1, 6), 1, 30.0)], "date date, campaign_id int, spend_usd double").limit(0)
    customers = spark.createDataFrame([(None, dt.date(2026, 1, 6), "social"), (7, dt.date(2026, 1, 7), "search")], "user_id int, signup_date date, first_touch_channel string")
    orders = spark.createDataFrame([(7, dt.date(2026, 1, 8), 12.0)], "user_id int, order_date date, revenue_usd double")
    monday = dt.date(2026, 1, 5)
    assert [tuple(r) for r in performance.channel_weekly_cac(campaigns, spend, customers).collect()] == [(monday, "search", 0.0, 1, 0.0)]
    assert [tuple(r)[:5] for r in performance.channel_ltv_to_cac(campaigns, spend, customers, orders).collect()] == [(monday, "search", 1, 0.0, 12.0)]
