"""Audits, audience, performance and propensity inputs agree with their reference SQL."""

import pytest

from adlens import queries
from adlens.operators import audience, audits, explore, performance, propensity
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    ("raw_quality_profile", audits.RAW_QUALITY_PROFILE_SQL, True),
    ("duplicate_row_audit", audits.DUPLICATE_ROW_AUDIT_SQL, True),
    ("referential_integrity_audit", audits.REFERENTIAL_INTEGRITY_AUDIT_SQL, True),
    ("conversion_labels", propensity.CONVERSION_LABELS_SQL, False),
    ("engagement_features", propensity.ENGAGEMENT_FEATURES_SQL, False),
    ("propensity_training_set", propensity.PROPENSITY_TRAINING_SET_SQL, False),
    ("campaign_reach_frequency", audience.CAMPAIGN_REACH_FREQUENCY_SQL, False),
    ("frequency_distribution", audience.FREQUENCY_DISTRIBUTION_SQL, False),
    ("frequency_conversion_curve", audience.FREQUENCY_CONVERSION_CURVE_SQL, False),
    ("hourly_traffic_profile", audience.HOURLY_TRAFFIC_PROFILE_SQL, True),
    ("device_country_kpis", audience.DEVICE_COUNTRY_KPIS_SQL, False),
    ("placement_device_kpis", audience.PLACEMENT_DEVICE_KPIS_SQL, False),
    ("frequent_campaigns", audience.FREQUENT_CAMPAIGNS_SQL, False),
    ("campaign_lifetime_totals", performance.CAMPAIGN_LIFETIME_TOTALS_SQL, False),
    ("top_campaigns_by_roas", performance.TOP_CAMPAIGNS_BY_ROAS_SQL, False),
    ("attribution_reconciliation", performance.ATTRIBUTION_RECONCILIATION_SQL, False),
    ("unattributed_orders", performance.UNATTRIBUTED_ORDERS_SQL, False),
    ("multi_campaign_credit", performance.MULTI_CAMPAIGN_CREDIT_SQL, False),
    ("attribution_window_comparison", performance.ATTRIBUTION_WINDOW_COMPARISON_SQL, True),
    ("campaign_budget_pacing", performance.CAMPAIGN_BUDGET_PACING_SQL, False),
    ("spend_outside_flight", performance.SPEND_OUTSIDE_FLIGHT_SQL, False),
    ("campaign_budget_overrun", performance.CAMPAIGN_BUDGET_OVERRUN_SQL, False),
    ("weekly_channel_trend", explore.WEEKLY_CHANNEL_TREND_SQL, False),
    ("kpi_rollup", performance.KPI_ROLLUP_SQL, False),
    ("signup_to_first_order_lag", performance.SIGNUP_TO_FIRST_ORDER_LAG_SQL, False),
    ("cohort_weekly_revenue", performance.COHORT_WEEKLY_REVENUE_SQL, False),
    ("channel_weekly_cac", performance.CHANNEL_WEEKLY_CAC_SQL, False),
    ("channel_ltv_to_cac", performance.CHANNEL_LTV_TO_CAC_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql, ordered):
    folder = data_dir(scale)
    df = getattr(queries, name)(spark, folder)
    assert_same(df, sql, folder, ordered=ordered)
