"""Random small inputs with NULLs, repeats, bad text and negative money: the stacked
single-aggregation KPI plan agrees with the classic full-outer-join SQL formulation."""

import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adlens.operators import performance, propensity
from adlens.plans.layers import Layers
from tests.oracle import assert_same

DATES = st.sampled_from(["2026-01-05", "2026-01-06", "2026-01-07", None, "", "N/A", "2026-02-30"])
TIMES = st.sampled_from(["2026-01-05T09:00:00", "2026-01-05 23:59:59.5", "2026-01-06T00:00:00",
                         "2026-01-07T12:30:00", None, "N/A", "0000-00-00T00:00:00"])
CAMPAIGNS = st.sampled_from([1, 2, 3, 9, None])
USERS = st.sampled_from([10, 11, 12, None])
MONEY = st.sampled_from([0.0, 5.5, 10.0, 100.25, -3.0, math.nan, None])
CHANNELS = st.sampled_from(["search", " Search", "email", None])

campaign_rows = st.lists(st.tuples(CAMPAIGNS, CHANNELS, MONEY), min_size=1, max_size=5)
spend_rows = st.lists(st.tuples(CAMPAIGNS, DATES, MONEY), max_size=12)
event_rows = st.lists(st.tuples(USERS, CAMPAIGNS, TIMES), max_size=25)
order_rows = st.lists(st.tuples(USERS, DATES, MONEY), max_size=10)
customer_rows = st.lists(st.tuples(USERS, DATES, CHANNELS), max_size=8)


def _write(folder, campaigns, spend, imps, clicks, orders, customers):
    def save(name, cols, rows, types):
        table = pa.table({c: pa.array([r[i] for r in rows], type=t)
                          for i, (c, t) in enumerate(zip(cols, types))})
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    i64, s, f64 = pa.int64(), pa.string(), pa.float64()
    save("campaigns", ["campaign_id", "campaign_name", "channel", "start_date", "end_date",
                       "budget_usd", "objective"],
         [(c, "name", ch, "2026-01-01", "2026-01-31", b, "traffic") for c, ch, b in campaigns],
         [i64, s, s, s, s, f64, s])
    save("daily_spend", ["campaign_id", "date", "spend_usd"], spend, [i64, s, f64])
    ev_cols = ["user_id", "campaign_id", "device", "country", "placement", "event_ts"]
    ev_types = [i64, i64, s, s, s, s]
    save("impressions", ev_cols, [(u, c, "mobile", "US", "feed", t) for u, c, t in imps], ev_types)
    save("ad_clicks", ev_cols, [(u, c, "mobile", "US", "feed", t) for u, c, t in clicks], ev_types)
    save("purchases", ["user_id", "order_date", "device", "revenue_usd"],
         [(u, d, "mobile", r) for u, d, r in orders], [i64, s, s, f64])
    save("customers", ["user_id", "signup_date", "first_touch_channel"], customers, [i64, s, s])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(campaign_rows, spend_rows, event_rows, event_rows, order_rows, customer_rows)
def test_cohort_and_attribution_reports_agree_with_sql(spark, campaigns, spend, imps, clicks,
                                                       orders, customers):
    from adlens.operators import reports
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, campaigns, spend, imps, clicks, orders, customers)
    layers = Layers(spark, folder)
    assert_same(spark.sql(reports.COHORT_LTV_VIEW, customers=layers.customers, orders=layers.orders), reports.COHORT_LTV_SQL, folder)
    assert_same(performance.cohort_weekly_revenue(layers.customers, layers.orders),
                performance.COHORT_WEEKLY_REVENUE_SQL, folder)
    assert_same(performance.signup_to_first_order_lag(layers.customers, layers.orders),
                performance.SIGNUP_TO_FIRST_ORDER_LAG_SQL, folder)
    assert_same(performance.channel_weekly_cac(layers.campaigns, layers.spend, layers.customers),
                performance.CHANNEL_WEEKLY_CAC_SQL, folder)
    assert_same(performance.attribution_reconciliation(layers.orders, layers.clicks, layers.daily_totals),
                performance.ATTRIBUTION_RECONCILIATION_SQL, folder)
    assert_same(performance.unattributed_orders(layers.orders, layers.clicks),
                performance.UNATTRIBUTED_ORDERS_SQL, folder)
    assert_same(performance.multi_campaign_credit(layers.clicks, layers.orders),
                performance.MULTI_CAMPAIGN_CREDIT_SQL, folder)
    assert_same(propensity.conversion_labels(layers.clicks, layers.orders),
                propensity.CONVERSION_LABELS_SQL, folder)
