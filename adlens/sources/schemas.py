"""Declared schemas of the six raw advertising inputs.

Raw exports keep dates and event times as text exactly as delivered; cleaning
parses them. Reading with a declared schema avoids an inference pass over the
data and keeps the column types stable from run to run.
"""

from pyspark.sql import types as T

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("budget_usd", T.DoubleType()),
    T.StructField("objective", T.StringType()),
])

DAILY_SPEND = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("spend_usd", T.DoubleType()),
])

CUSTOMERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("first_touch_channel", T.StringType()),
])

PURCHASES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("revenue_usd", T.DoubleType()),
])

EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("device", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("placement", T.StringType()),
    T.StructField("event_ts", T.StringType()),
])

# Raw input name -> declared schema, in load order.
RAW_SCHEMAS = {
    "campaigns": CAMPAIGNS,
    "daily_spend": DAILY_SPEND,
    "customers": CUSTOMERS,
    "purchases": PURCHASES,
    "impressions": EVENTS,
    "ad_clicks": EVENTS,
}

RAW_TABLES = tuple(RAW_SCHEMAS)
