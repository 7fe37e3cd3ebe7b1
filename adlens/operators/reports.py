"""Reporting views: channel cost KPIs, campaign performance and cohort LTV.

Each view is SQL text with its tables as ``{placeholders}``. ``adlens.plans.batch.publish_reporting_views``
fills in the names of stored tables, so that the views follow later refreshes; ``spark.sql(text, name=rows)``
runs the same text over DataFrames.
"""

from adlens.operators.clean import SILVER_CTES_SQL
from adlens.operators.metrics import GOLD_CTES_SQL

CHANNEL_COST_KPIS_VIEW = """
SELECT date, channel, spend_usd, impressions, clicks, ctr, revenue_usd, roas,
       CASE WHEN clicks > 0 THEN spend_usd / clicks END AS cpc_estimate,
       CASE WHEN revenue_usd > 0 THEN spend_usd / revenue_usd END AS cost_to_revenue_ratio
FROM {channel_daily}
"""

# Unknown and NULL campaigns drop out; a campaign listed n times labels each of its rows n times.
CAMPAIGN_PERFORMANCE_VIEW = """
SELECT k.date, k.campaign_id, c.campaign_name, c.channel, k.spend_usd, k.impressions, k.clicks, k.ctr, k.revenue_usd, k.roas
FROM {campaign_daily} AS k
JOIN {campaigns} AS c ON k.campaign_id = c.campaign_id
"""

# Every order of a customer counts, whatever its date; a customer listed twice counts its orders twice.
# Orders are summed per user before customers are joined, and users are grouped before
# they are counted: no row fans out and nothing is counted distinct.
COHORT_LTV_VIEW = """
WITH buyers AS (SELECT user_id, SUM(revenue_usd) AS paid, 1 AS bought FROM {orders} GROUP BY user_id),
members AS (
  SELECT CAST(date_trunc('week', signup_date) AS TIMESTAMP) AS signup_week,
         first_touch_channel AS channel, user_id, SUM(paid) AS paid, MAX(bought) AS bought
  FROM {customers} LEFT JOIN buyers USING (user_id)
  GROUP BY 1, 2, 3)
SELECT signup_week, channel, COUNT(user_id) AS signups, COUNT(bought) AS buyers,
       SUM(paid) AS revenue_usd, COALESCE(SUM(paid) / NULLIF(COUNT(bought), 0), 0) AS ltv_per_buyer
FROM members
GROUP BY signup_week, channel
ORDER BY signup_week DESC NULLS LAST, channel ASC NULLS LAST
"""

# Reference SQL (DuckDB) over the raw tables.

CHANNEL_COST_KPIS_SQL = f"WITH {GOLD_CTES_SQL}" + CHANNEL_COST_KPIS_VIEW.format(channel_daily="channel_daily")

COHORT_LTV_SQL = f"WITH {SILVER_CTES_SQL}," + COHORT_LTV_VIEW.format(
    orders="orders_silver", customers="customers_silver").replace("WITH buyers", "buyers", 1)
