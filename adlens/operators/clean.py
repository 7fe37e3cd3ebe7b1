"""Silver layer: typed, row-preserving cleaning of the raw inputs.

Cleaning never trims, case-folds, deduplicates or fills: it casts ids to
integers, parses dates and event times strictly (unreadable text becomes NULL
and the row stays), and, for money, keeps only numbers at or above zero, so
refunds and credits vanish rather than net out. Each function is a narrow
projection plus at most one filter, so it pipelines inside the scan stage and
its money filter is pushed into the Parquet reader.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.parsing import is_valid_money, parse_date, parse_event_ts


def clean_campaigns(raw: DataFrame) -> DataFrame:
    """Campaign master data, one row per raw row (edited copies of an id stay)."""
    return raw.select(
        F.col("campaign_id").cast("int").alias("campaign_id"),
        "campaign_name",
        "channel",
        parse_date("start_date").alias("start_date"),
        parse_date("end_date").alias("end_date"),
        F.col("budget_usd").cast("double").alias("budget_usd"),
        "objective",
    )


def clean_daily_spend(raw: DataFrame) -> DataFrame:
    """Spend rows with a number >= 0; repeats and restatements stay separate rows."""
    return raw.where(is_valid_money("spend_usd")).select(
        F.col("campaign_id").cast("int").alias("campaign_id"),
        parse_date("date").alias("date"),
        F.col("spend_usd").cast("double").alias("spend_usd"),
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Impressions or clicks: integer ids, UTC event time and its calendar date."""
    ts = parse_event_ts("event_ts")
    return raw.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("campaign_id").cast("int").alias("campaign_id"),
        "device",
        "country",
        "placement",
        ts.alias("event_ts"),
        ts.cast("date").alias("event_date"),
    )


clean_impressions = clean_events
clean_clicks = clean_events


def clean_customers(raw: DataFrame) -> DataFrame:
    """Sign-ups, one row per raw row; an id that signs up twice keeps both rows."""
    return raw.select(
        F.col("user_id").cast("int").alias("user_id"),
        parse_date("signup_date").alias("signup_date"),
        "first_touch_channel",
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Orders with revenue >= 0, without device; repeats stay (orders carry no id)."""
    return raw.where(is_valid_money("revenue_usd")).select(
        F.col("user_id").cast("int").alias("user_id"),
        parse_date("order_date").alias("order_date"),
        F.col("revenue_usd").cast("double").alias("revenue_usd"),
    )


# Reference SQL (DuckDB) for each cleaned table, over the raw tables by name.
# The KPI oracles reuse them as common table expressions. NaN is recognised
# through its text form: DuckDB can fold isnan() to false from Parquet column
# statistics that do not record NaN.

SQL_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"
SQL_TS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
    "THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END"
)

CLEAN_CAMPAIGNS_SQL = f"""
SELECT CAST(campaign_id AS INTEGER) AS campaign_id, campaign_name, channel,
       {SQL_DATE.format(c='start_date')} AS start_date,
       {SQL_DATE.format(c='end_date')} AS end_date,
       CAST(budget_usd AS DOUBLE) AS budget_usd, objective
FROM campaigns
"""

CLEAN_DAILY_SPEND_SQL = f"""
SELECT CAST(campaign_id AS INTEGER) AS campaign_id,
       {SQL_DATE.format(c='date')} AS date,
       CAST(spend_usd AS DOUBLE) AS spend_usd
FROM daily_spend
WHERE spend_usd >= 0 AND NOT lower(CAST(spend_usd AS VARCHAR)) LIKE '%nan%'
"""

_CLEAN_EVENTS_SQL = f"""
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(campaign_id AS INTEGER) AS campaign_id,
       device, country, placement,
       {SQL_TS.format(c='event_ts')} AS event_ts,
       CAST({SQL_TS.format(c='event_ts')} AS DATE) AS event_date
FROM __EVENTS__
"""

CLEAN_IMPRESSIONS_SQL = _CLEAN_EVENTS_SQL.replace("__EVENTS__", "impressions")
CLEAN_CLICKS_SQL = _CLEAN_EVENTS_SQL.replace("__EVENTS__", "ad_clicks")

CLEAN_CUSTOMERS_SQL = f"""
SELECT CAST(user_id AS INTEGER) AS user_id,
       {SQL_DATE.format(c='signup_date')} AS signup_date,
       first_touch_channel
FROM customers
"""

CLEAN_ORDERS_SQL = f"""
SELECT CAST(user_id AS INTEGER) AS user_id,
       {SQL_DATE.format(c='order_date')} AS order_date,
       CAST(revenue_usd AS DOUBLE) AS revenue_usd
FROM purchases
WHERE revenue_usd >= 0 AND NOT lower(CAST(revenue_usd AS VARCHAR)) LIKE '%nan%'
"""

# CTE prefix giving every cleaned table its silver name.
SILVER_CTES_SQL = f"""
campaigns_silver AS ({CLEAN_CAMPAIGNS_SQL}),
daily_spend_silver AS ({CLEAN_DAILY_SPEND_SQL}),
impressions_silver AS ({CLEAN_IMPRESSIONS_SQL}),
clicks_silver AS ({CLEAN_CLICKS_SQL}),
customers_silver AS ({CLEAN_CUSTOMERS_SQL}),
orders_silver AS ({CLEAN_ORDERS_SQL})
"""
