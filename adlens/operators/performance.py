"""Campaign performance, attribution checks, budgets and cohort analyses.

These reports build on the same cleaned inputs as the gold tables. Where a
report needs order revenue next to clicks, orders are first summed per
(user, day) and clicks reduced to distinct (user, day) or (user, day,
campaign) keys, so joins run between aggregates whose size is bounded by
distinct keys, not by raw event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.kpi import ratio_or_null, ratio_or_zero, week_monday
from adlens.operators.clean import SILVER_CTES_SQL
from adlens.operators.metrics import (GOLD_CTES_SQL, matched_clickers, reduce_activity,
                                      stacked_activity, daily_user_revenue)


def _known(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def campaign_lifetime_totals(campaigns: DataFrame, spend: DataFrame, impressions: DataFrame,
                             clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Per campaign over all dated activity: days, totals, attributed revenue and ROAS.

    Master rows never multiply a campaign: its channel is the smallest
    non-NULL channel text among them.
    """
    matched = _known(matched_clickers(clicks, orders), "campaign_id").select(
        "date", "campaign_id",
        F.lit(None).cast("double").alias("spend_usd"), F.lit(None).cast("bigint").alias("impressions"),
        F.lit(None).cast("bigint").alias("clicks"), F.lit(1).cast("bigint").alias("buyers"),
        "revenue_usd", F.lit(3).alias("_src"))
    daily = _known(reduce_activity(stacked_activity(spend, impressions, clicks) + [matched]),
                   "date", "campaign_id")
    # A (date, campaign) present only through attribution has no activity row;
    # that cannot happen because every attributed key is also a click key.
    g = (daily.groupBy("campaign_id")
         .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
              F.count(F.lit(1)).alias("days"),
              F.coalesce(F.sum("spend_usd"), F.lit(0.0)).alias("spend_usd"),
              F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
              F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
              F.coalesce(F.sum("revenue_usd"), F.lit(0.0)).alias("revenue_usd")))
    channel = campaigns.groupBy("campaign_id").agg(F.min("channel").alias("channel"))
    return (g.join(channel, "campaign_id", "left")
            .select("campaign_id", "channel", "first_date", "last_date", "days", "spend_usd",
                    "impressions", "clicks", "revenue_usd",
                    ratio_or_null("revenue_usd", "spend_usd").alias("roas")))


def top_campaigns_by_roas(lifetime: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` campaigns with the highest lifetime ROAS per channel (ties: lower id first).

    ``row_number() <= k`` lets Spark keep only the top rows per channel in
    each task before the shuffle (window group limit).
    """
    w = Window.partitionBy("channel").orderBy(F.col("roas").desc(), F.col("campaign_id").asc())
    return (lifetime.where(F.col("spend_usd") > 0)
            .select("channel", F.row_number().over(w).alias("rank"), "campaign_id",
                    "spend_usd", "revenue_usd", "roas")
            .where(F.col("rank") <= k))


def attribution_reconciliation(orders: DataFrame, clicks: DataFrame, totals: DataFrame) -> DataFrame:
    """Per day: order revenue, revenue explained by a same-day click, and extra credit.

    ``extra_credit`` is attributed revenue minus matched order revenue: the
    amount credited to more than one campaign (or to repeated campaign rows).
    """
    order_day = daily_user_revenue(_known(orders, "order_date"))
    clicked = (_known(clicks, "user_id", "event_date", "campaign_id")
               .select(F.col("event_date").alias("date"), "user_id").distinct()
               .withColumn("clicked", F.lit(True)))
    per_user = order_day.join(clicked, ["date", "user_id"], "left")
    dbl = F.lit(None).cast("double")
    parts = (per_user.select("date", F.col("revenue_usd").alias("order_revenue"),
                             F.when(F.col("clicked"), F.col("revenue_usd")).alias("matched_revenue"),
                             dbl.alias("attributed_revenue"))
             .unionByName(_known(totals, "date").select(
                 "date", dbl.alias("order_revenue"), dbl.alias("matched_revenue"),
                 F.col("revenue_usd").alias("attributed_revenue"))))
    g = (parts.groupBy("date")
         .agg(F.coalesce(F.sum("order_revenue"), F.lit(0.0)).alias("order_revenue"),
              F.coalesce(F.sum("matched_revenue"), F.lit(0.0)).alias("matched_revenue"),
              F.coalesce(F.sum("attributed_revenue"), F.lit(0.0)).alias("attributed_revenue")))
    return g.select("date", "order_revenue", "matched_revenue",
                    (F.col("order_revenue") - F.col("matched_revenue")).alias("unmatched_revenue"),
                    "attributed_revenue",
                    (F.col("attributed_revenue") - F.col("matched_revenue")).alias("extra_credit"))


def unattributed_orders(orders: DataFrame, clicks: DataFrame) -> DataFrame:
    """Cleaned order rows that no same-day click by the buyer explains (repeats kept).

    An anti join against distinct (user, day) click keys; orders with a NULL
    user or date never match and are always listed.
    """
    keys = (_known(clicks, "user_id", "event_date")
            .select("user_id", F.col("event_date").alias("order_date")).distinct())
    return orders.join(keys, ["user_id", "order_date"], "left_anti").select(
        "user_id", "order_date", "revenue_usd")


def multi_campaign_credit(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Buyer-days whose orders are credited in full to two or more clicked campaigns."""
    spread = (_known(clicks, "user_id", "event_date", "campaign_id")
              .groupBy(F.col("event_date").alias("date"), "user_id")
              .agg(F.count_distinct("campaign_id").alias("campaigns")))
    revenue = daily_user_revenue(_known(orders, "user_id", "order_date")).withColumnRenamed(
        "revenue_usd", "order_revenue")
    credited = F.col("order_revenue") * F.col("campaigns")
    return (spread.where(F.col("campaigns") >= 2).join(revenue, ["date", "user_id"], "inner")
            .select("date", "user_id", "campaigns", "order_revenue",
                    credited.alias("credited_revenue"),
                    (credited - F.col("order_revenue")).alias("excess_revenue")))


ATTRIBUTION_WINDOWS = (0, 1, 3, 7)


def attribution_window_comparison(clicks: DataFrame, orders: DataFrame,
                                  windows: tuple[int, ...] = ATTRIBUTION_WINDOWS) -> DataFrame:
    """Order revenue explained and credited when clicks up to N days before the order count.

    For each window N (0 is same-day credit), a buyer-day is matched when the
    buyer clicked a known campaign on the order day or up to N days before;
    ``credited_revenue`` gives the day's whole revenue to every such campaign,
    as the same-day attribution does. Each buyer-day is expanded to its
    ``max(N) + 1`` candidate click days and equi-joined with distinct
    (user, day, campaign) click keys, so no user's clicks are paired with all
    of their orders.
    """
    longest = max(windows)
    order_days = (orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
                  .groupBy("user_id", F.col("order_date").alias("date"))
                  .agg(F.sum("revenue_usd").alias("revenue_usd")))
    candidates = order_days.select(
        "user_id", "date", "revenue_usd",
        F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("lag_days")).withColumn(
        "click_date", F.date_sub("date", F.col("lag_days")))
    clicked = (_known(clicks, "user_id", "event_date", "campaign_id")
               .select("user_id", F.col("event_date").alias("click_date"), "campaign_id").distinct())
    nearest = (candidates.join(clicked, ["user_id", "click_date"], "inner")
               .groupBy("user_id", "date", "campaign_id")
               .agg(F.min("lag_days").alias("lag_days"), F.first("revenue_usd").alias("revenue_usd")))
    per_window = (nearest.select("*", F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_days"))
                  .where(F.col("lag_days") <= F.col("window_days"))
                  .groupBy("window_days", "user_id", "date")
                  .agg(F.count(F.lit(1)).alias("campaigns"), F.first("revenue_usd").alias("revenue_usd")))
    g = (per_window.groupBy("window_days")
         .agg(F.count(F.lit(1)).alias("buyer_days"),
              F.sum("revenue_usd").alias("matched_revenue"),
              F.sum(F.col("revenue_usd") * F.col("campaigns")).alias("credited_revenue")))
    all_windows = order_days.sparkSession.createDataFrame([(w,) for w in windows], "window_days int")
    return (all_windows.join(g, "window_days", "left")
            .select(F.col("window_days").cast("int").alias("window_days"),
                    F.coalesce("buyer_days", F.lit(0)).cast("bigint").alias("buyer_days"),
                    F.coalesce("matched_revenue", F.lit(0.0)).alias("matched_revenue"),
                    F.coalesce("credited_revenue", F.lit(0.0)).alias("credited_revenue"))
            .orderBy("window_days"))


def campaign_budget_pacing(campaigns: DataFrame, spend: DataFrame) -> DataFrame:
    """Cumulative daily spend of each campaign against its largest non-NULL budget."""
    daily = (_known(spend, "date", "campaign_id").groupBy("campaign_id", "date")
             .agg(F.sum("spend_usd").alias("spend_usd")))
    budget = (_known(campaigns, "campaign_id", "budget_usd").groupBy("campaign_id")
              .agg(F.max("budget_usd").alias("budget_usd")))
    w = (Window.partitionBy("campaign_id").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (daily.join(budget, "campaign_id", "inner")
            .select("campaign_id", "date", "spend_usd",
                    F.sum("spend_usd").over(w).alias("cumulative_spend"), "budget_usd")
            .withColumn("budget_used", ratio_or_null("cumulative_spend", "budget_usd")))


def campaign_budget_overrun(pacing: DataFrame) -> DataFrame:
    """Campaigns whose cumulative spend passed their budget: when, for how many days, by how much.

    Built on the pacing rows (one per campaign and spend day); the grouping
    is per campaign over at most one row per day.
    """
    over = pacing.where(F.col("cumulative_spend") > F.col("budget_usd"))
    g = (over.groupBy("campaign_id")
         .agg(F.min("date").alias("first_over_date"), F.count(F.lit(1)).alias("days_over"),
              F.max("cumulative_spend").alias("spend_to_date"), F.max("budget_usd").alias("budget_usd")))
    return g.select("campaign_id", "budget_usd", "first_over_date", "days_over", "spend_to_date",
                    (F.col("spend_to_date") - F.col("budget_usd")).alias("overrun_usd"))


def spend_outside_flight(campaigns: DataFrame, spend: DataFrame) -> DataFrame:
    """Spend billed before a campaign's earliest start or after its latest end date."""
    flight = (campaigns.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
              .agg(F.min("start_date").alias("start"), F.max("end_date").alias("end")))
    s = _known(spend, "date", "campaign_id").join(flight, "campaign_id", "inner")
    before = F.col("start").isNotNull() & (F.col("date") < F.col("start"))
    after = F.col("end").isNotNull() & (F.col("date") > F.col("end"))
    # Days first, then campaigns: three distinct-date counts without a multi-distinct expansion.
    per_day = (s.where(before | after).groupBy("campaign_id", "date")
               .agg(F.sum("spend_usd").alias("spend_usd"),
                    F.max(before.cast("int")).alias("before"), F.max(after.cast("int")).alias("after")))
    return (per_day.groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("days"), F.sum("spend_usd").alias("spend_usd"),
                 F.sum("before").cast("bigint").alias("before_start"),
                 F.sum("after").cast("bigint").alias("after_end")))


def kpi_rollup(campaign_daily: DataFrame) -> DataFrame:
    """Campaign-day KPIs with subtotals per (date, channel), per date and overall (one pass)."""
    g = (campaign_daily.rollup("date", "channel", "campaign_id")
         .agg(F.sum("spend_usd").alias("spend_usd"),
              F.sum("impressions").alias("impressions"),
              F.sum("clicks").alias("clicks"),
              F.sum("revenue_usd").alias("revenue_usd"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "campaign").when(F.col("_gid") == 1, "channel")
             .when(F.col("_gid") == 3, "date").otherwise("all"))
    return g.select(level.alias("level"), "date", "channel", "campaign_id", "spend_usd",
                    "impressions", "clicks", "revenue_usd",
                    ratio_or_zero("clicks", "impressions").alias("ctr"),
                    F.coalesce(ratio_or_zero("revenue_usd", "spend_usd"), F.lit(0.0)).alias("roas"))


# Cohorts -------------------------------------------------------------------

def first_signups(customers: DataFrame) -> DataFrame:
    """(user_id, signup_date, channel) of each user's earliest sign-up (ties: smallest channel, NULL last)."""
    return (_known(customers, "user_id", "signup_date").groupBy("user_id")
            .agg(F.min(F.struct("signup_date",
                                F.col("first_touch_channel").isNull().alias("_null_channel"),
                                "first_touch_channel")).alias("s"))
            .select("user_id", F.col("s.signup_date").alias("signup_date"),
                    F.col("s.first_touch_channel").alias("channel")))


def signup_to_first_order_lag(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Buyers per first-touch channel and days from first sign-up to first order; negative lags are kept."""
    first_order = (_known(orders, "user_id", "order_date").groupBy("user_id")
                   .agg(F.min("order_date").alias("first_order")))
    return (first_signups(customers).join(first_order, "user_id", "inner")
            .groupBy("channel", F.datediff("first_order", "signup_date").cast("int").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("buyers")))


def cohort_weekly_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Buyers and revenue by sign-up week and whole weeks elapsed since sign-up."""
    order_days = daily_user_revenue(_known(orders, "user_id", "order_date")).withColumnRenamed(
        "date", "order_date")
    members = _known(customers, "user_id", "signup_date").select("user_id", "signup_date")
    pairs = members.join(order_days, "user_id", "inner").select(
        week_monday("signup_date").alias("signup_week"),
        F.floor(F.datediff("order_date", "signup_date") / 7).cast("int").alias("weeks_since"),
        "user_id", "revenue_usd")
    per_user = pairs.groupBy("signup_week", "weeks_since", "user_id").agg(
        F.sum("revenue_usd").alias("revenue_usd"))
    return per_user.groupBy("signup_week", "weeks_since").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("revenue_usd").alias("revenue_usd"))


def channel_weekly_cac(campaigns: DataFrame, spend: DataFrame, customers: DataFrame) -> DataFrame:
    """Weekly spend per channel divided by that week's sign-ups with the channel as first touch.

    Spend rows count for every distinct channel value of their campaign's
    master rows; spend of unknown campaigns is left out. Spend is summed per
    (week, campaign) before it meets the campaign map.
    """
    weekly_spend = (_known(spend, "date").groupBy(week_monday("date").alias("week"), "campaign_id")
                    .agg(F.sum("spend_usd").alias("spend_usd")))
    channels = campaigns.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id", "channel").distinct()
    spend_part = (weekly_spend.join(channels, "campaign_id", "inner")
                  .select("week", "channel", "spend_usd", F.lit(None).cast("int").alias("user_id")))
    signup_part = (_known(customers, "signup_date", "user_id")
                   .select(week_monday("signup_date").alias("week"),
                           F.col("first_touch_channel").alias("channel"),
                           F.lit(None).cast("double").alias("spend_usd"), "user_id"))
    g = (spend_part.unionByName(signup_part).groupBy("week", "channel")
         .agg(F.coalesce(F.sum("spend_usd"), F.lit(0.0)).alias("spend_usd"),
              F.count_distinct("user_id").alias("signups")))
    return g.select("week", "channel", "spend_usd", "signups",
                    ratio_or_null("spend_usd", "signups").alias("cac"))


def channel_ltv_to_cac(campaigns: DataFrame, spend: DataFrame, customers: DataFrame,
                       orders: DataFrame) -> DataFrame:
    """Per sign-up week and channel: acquisition cost next to the revenue the cohort brought.

    Sign-ups are the distinct customers whose sign-up falls in the week with
    that first-touch channel; their revenue counts every order of theirs,
    whatever its date (a customer listed twice counts twice), as in the
    cohort LTV view. Spend is the week's spend of the channel's campaigns, as
    in the weekly CAC report. ``ltv_to_cac`` = revenue / spend.
    """
    per_user = (orders.where(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.sum("revenue_usd").alias("user_revenue")))
    members = (_known(customers, "signup_date", "user_id")
               .select(week_monday("signup_date").alias("week"),
                       F.col("first_touch_channel").alias("channel"), "user_id"))
    cohort = (members.join(per_user, "user_id", "left")
              .groupBy("week", "channel", "user_id")
              .agg(F.sum("user_revenue").alias("revenue_usd"))
              .select("week", "channel", "user_id", "revenue_usd",
                      F.lit(None).cast("double").alias("spend_usd")))
    weekly_spend = (_known(spend, "date").groupBy(week_monday("date").alias("week"), "campaign_id")
                    .agg(F.sum("spend_usd").alias("spend_usd")))
    channels = campaigns.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id", "channel").distinct()
    spent = (weekly_spend.join(channels, "campaign_id", "inner")
             .select("week", "channel", F.lit(None).cast("int").alias("user_id"),
                     F.lit(None).cast("double").alias("revenue_usd"), "spend_usd"))
    g = (cohort.unionByName(spent).groupBy("week", "channel")
         .agg(F.count("user_id").alias("signups"),
              F.coalesce(F.sum("revenue_usd"), F.lit(0.0)).alias("revenue_usd"),
              F.coalesce(F.sum("spend_usd"), F.lit(0.0)).alias("spend_usd")))
    return g.select("week", "channel", "signups", "spend_usd", "revenue_usd",
                    ratio_or_null("spend_usd", "signups").alias("cac"),
                    ratio_or_null("revenue_usd", "signups").alias("revenue_per_signup"),
                    ratio_or_null("revenue_usd", "spend_usd").alias("ltv_to_cac"))


# Reference SQL (DuckDB) over the raw tables.

CAMPAIGN_LIFETIME_TOTALS_SQL = f"""WITH {GOLD_CTES_SQL},
act AS (SELECT * FROM activity WHERE date IS NOT NULL AND campaign_id IS NOT NULL),
attr AS (SELECT campaign_id, SUM(revenue_usd) AS revenue_usd FROM attribution
         WHERE date IS NOT NULL AND campaign_id IS NOT NULL GROUP BY 1),
ch AS (SELECT campaign_id, MIN(channel) AS channel FROM campaigns_silver GROUP BY 1),
g AS (SELECT campaign_id, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(DISTINCT date) AS days,
             COALESCE(SUM(spend_usd), 0) AS spend_usd,
             CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS impressions,
             CAST(COALESCE(SUM(clicks), 0) AS BIGINT) AS clicks
      FROM act GROUP BY 1)
SELECT g.campaign_id, ch.channel, first_date, last_date, days, spend_usd, impressions, clicks,
       COALESCE(attr.revenue_usd, 0) AS revenue_usd,
       CASE WHEN spend_usd > 0 THEN COALESCE(attr.revenue_usd, 0) / spend_usd END AS roas
FROM g LEFT JOIN attr ON g.campaign_id = attr.campaign_id
       LEFT JOIN ch ON g.campaign_id = ch.campaign_id"""

TOP_CAMPAIGNS_BY_ROAS_SQL = f"""WITH lifetime AS ({CAMPAIGN_LIFETIME_TOTALS_SQL}),
ranked AS (SELECT channel, CAST(ROW_NUMBER() OVER (PARTITION BY channel ORDER BY roas DESC, campaign_id ASC) AS INTEGER) AS rank,
                  campaign_id, spend_usd, revenue_usd, roas
           FROM lifetime WHERE spend_usd > 0)
SELECT * FROM ranked WHERE rank <= 5"""

ATTRIBUTION_RECONCILIATION_SQL = f"""WITH {GOLD_CTES_SQL},
o AS (SELECT order_date AS date, SUM(revenue_usd) AS order_revenue FROM orders_silver
      WHERE order_date IS NOT NULL GROUP BY 1),
m AS (SELECT o.order_date AS date, SUM(o.revenue_usd) AS matched_revenue FROM orders_silver o
      WHERE o.order_date IS NOT NULL AND o.user_id IS NOT NULL AND EXISTS (
        SELECT 1 FROM clicks_silver c WHERE c.user_id = o.user_id AND c.event_date = o.order_date
          AND c.campaign_id IS NOT NULL) GROUP BY 1),
d AS (SELECT date FROM o UNION SELECT date FROM daily_totals WHERE date IS NOT NULL)
SELECT d.date, COALESCE(o.order_revenue, 0) AS order_revenue, COALESCE(m.matched_revenue, 0) AS matched_revenue,
       COALESCE(o.order_revenue, 0) - COALESCE(m.matched_revenue, 0) AS unmatched_revenue,
       COALESCE(t.revenue_usd, 0) AS attributed_revenue,
       COALESCE(t.revenue_usd, 0) - COALESCE(m.matched_revenue, 0) AS extra_credit
FROM d LEFT JOIN o ON d.date = o.date LEFT JOIN m ON d.date = m.date
       LEFT JOIN daily_totals t ON d.date = t.date"""

UNATTRIBUTED_ORDERS_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT o.user_id, o.order_date, o.revenue_usd FROM orders_silver o
WHERE NOT EXISTS (SELECT 1 FROM clicks_silver c WHERE c.user_id = o.user_id AND c.event_date = o.order_date)"""

MULTI_CAMPAIGN_CREDIT_SQL = f"""WITH {SILVER_CTES_SQL},
s AS (SELECT event_date AS date, user_id, COUNT(DISTINCT campaign_id) AS campaigns FROM clicks_silver
      WHERE event_date IS NOT NULL AND user_id IS NOT NULL AND campaign_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT order_date AS date, user_id, SUM(revenue_usd) AS order_revenue FROM orders_silver
      WHERE order_date IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2)
SELECT s.date, s.user_id, s.campaigns, r.order_revenue, r.order_revenue * s.campaigns AS credited_revenue,
       r.order_revenue * s.campaigns - r.order_revenue AS excess_revenue
FROM s JOIN r ON s.date = r.date AND s.user_id = r.user_id WHERE s.campaigns >= 2"""

CAMPAIGN_BUDGET_PACING_SQL = f"""WITH {SILVER_CTES_SQL},
d AS (SELECT campaign_id, date, SUM(spend_usd) AS spend_usd FROM daily_spend_silver
      WHERE date IS NOT NULL AND campaign_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT campaign_id, MAX(budget_usd) AS budget_usd FROM campaigns_silver
      WHERE campaign_id IS NOT NULL AND budget_usd IS NOT NULL GROUP BY 1)
SELECT d.campaign_id, d.date, d.spend_usd,
       SUM(d.spend_usd) OVER (PARTITION BY d.campaign_id ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_spend,
       b.budget_usd,
       CASE WHEN b.budget_usd > 0 THEN SUM(d.spend_usd) OVER (PARTITION BY d.campaign_id ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / b.budget_usd END AS budget_used
FROM d JOIN b ON d.campaign_id = b.campaign_id"""

CAMPAIGN_BUDGET_OVERRUN_SQL = f"""WITH p AS ({CAMPAIGN_BUDGET_PACING_SQL})
SELECT campaign_id, MAX(budget_usd) AS budget_usd, MIN(date) AS first_over_date, COUNT(*) AS days_over,
       MAX(cumulative_spend) AS spend_to_date, MAX(cumulative_spend) - MAX(budget_usd) AS overrun_usd
FROM p WHERE cumulative_spend > budget_usd GROUP BY campaign_id"""

SPEND_OUTSIDE_FLIGHT_SQL = f"""WITH {SILVER_CTES_SQL},
f AS (SELECT campaign_id, MIN(start_date) AS s, MAX(end_date) AS e FROM campaigns_silver
      WHERE campaign_id IS NOT NULL GROUP BY 1),
x AS (SELECT d.campaign_id, d.date, d.spend_usd,
             (f.s IS NOT NULL AND d.date < f.s) AS before, (f.e IS NOT NULL AND d.date > f.e) AS after
      FROM daily_spend_silver d JOIN f ON d.campaign_id = f.campaign_id
      WHERE d.date IS NOT NULL)
SELECT campaign_id, COUNT(DISTINCT date) AS days, SUM(spend_usd) AS spend_usd,
       COUNT(DISTINCT date) FILTER (WHERE before) AS before_start,
       COUNT(DISTINCT date) FILTER (WHERE after) AS after_end
FROM x WHERE before OR after GROUP BY 1"""

KPI_ROLLUP_SQL = f"""WITH {GOLD_CTES_SQL},
g AS (SELECT date, channel, campaign_id, SUM(spend_usd) AS spend_usd,
             CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
             SUM(revenue_usd) AS revenue_usd, GROUPING(date, channel, campaign_id) AS gid
      FROM campaign_daily GROUP BY ROLLUP (date, channel, campaign_id))
SELECT CASE gid WHEN 0 THEN 'campaign' WHEN 1 THEN 'channel' WHEN 3 THEN 'date' ELSE 'all' END AS level,
       date, channel, campaign_id, spend_usd, impressions, clicks, revenue_usd,
       CASE WHEN impressions > 0 THEN clicks * 1.0 / impressions ELSE 0 END AS ctr,
       CASE WHEN spend_usd > 0 AND revenue_usd IS NOT NULL THEN revenue_usd / spend_usd ELSE 0 END AS roas
FROM g"""

SIGNUP_TO_FIRST_ORDER_LAG_SQL = f"""WITH {SILVER_CTES_SQL},
s AS (SELECT user_id, signup_date, first_touch_channel AS channel,
             ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY signup_date, first_touch_channel ASC NULLS LAST) AS rn
      FROM customers_silver WHERE user_id IS NOT NULL AND signup_date IS NOT NULL),
o AS (SELECT user_id, MIN(order_date) AS first_order FROM orders_silver
      WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)
SELECT s.channel, CAST(o.first_order - s.signup_date AS INTEGER) AS lag_days, COUNT(*) AS buyers
FROM s JOIN o ON s.user_id = o.user_id WHERE s.rn = 1 GROUP BY 1, 2"""

COHORT_WEEKLY_REVENUE_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT CAST(date_trunc('week', c.signup_date) AS DATE) AS signup_week,
       CAST(floor((o.order_date - c.signup_date) / 7.0) AS INTEGER) AS weeks_since,
       COUNT(DISTINCT c.user_id) AS buyers, SUM(o.revenue_usd) AS revenue_usd
FROM customers_silver c JOIN orders_silver o ON c.user_id = o.user_id
WHERE c.signup_date IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2"""

CHANNEL_WEEKLY_CAC_SQL = f"""WITH {SILVER_CTES_SQL},
ch AS (SELECT DISTINCT campaign_id, channel FROM campaigns_silver WHERE campaign_id IS NOT NULL),
sp AS (SELECT CAST(date_trunc('week', s.date) AS DATE) AS week, ch.channel, SUM(s.spend_usd) AS spend_usd
       FROM daily_spend_silver s JOIN ch ON s.campaign_id = ch.campaign_id
       WHERE s.date IS NOT NULL GROUP BY 1, 2),
su AS (SELECT CAST(date_trunc('week', signup_date) AS DATE) AS week, first_touch_channel AS channel,
              COUNT(DISTINCT user_id) AS signups
       FROM customers_silver WHERE signup_date IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT week, channel FROM sp UNION SELECT week, channel FROM su)
SELECT k.week, k.channel, COALESCE(sp.spend_usd, 0) AS spend_usd, COALESCE(su.signups, 0) AS signups,
       CASE WHEN COALESCE(su.signups, 0) > 0 THEN COALESCE(sp.spend_usd, 0) / su.signups END AS cac
FROM k LEFT JOIN sp ON k.week = sp.week AND k.channel IS NOT DISTINCT FROM sp.channel
       LEFT JOIN su ON k.week = su.week AND k.channel IS NOT DISTINCT FROM su.channel"""

ATTRIBUTION_WINDOW_COMPARISON_SQL = f"""WITH {SILVER_CTES_SQL},
od AS (SELECT user_id, order_date AS date, SUM(revenue_usd) AS revenue_usd FROM orders_silver
       WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
ck AS (SELECT DISTINCT user_id, event_date AS click_date, campaign_id FROM clicks_silver
       WHERE user_id IS NOT NULL AND event_date IS NOT NULL AND campaign_id IS NOT NULL),
w AS (SELECT * FROM (VALUES (0), (1), (3), (7)) t(window_days)),
pairs AS (SELECT w.window_days, od.user_id, od.date, od.revenue_usd, COUNT(DISTINCT ck.campaign_id) AS campaigns
          FROM w JOIN od ON TRUE JOIN ck ON ck.user_id = od.user_id
           AND ck.click_date BETWEEN od.date - w.window_days AND od.date
          GROUP BY 1, 2, 3, 4)
SELECT w.window_days, COALESCE(COUNT(p.user_id), 0) AS buyer_days,
       COALESCE(SUM(p.revenue_usd), 0) AS matched_revenue,
       COALESCE(SUM(p.revenue_usd * p.campaigns), 0) AS credited_revenue
FROM w LEFT JOIN pairs p ON w.window_days = p.window_days
GROUP BY w.window_days ORDER BY w.window_days"""

CHANNEL_LTV_TO_CAC_SQL = f"""WITH {SILVER_CTES_SQL},
ch AS (SELECT DISTINCT campaign_id, channel FROM campaigns_silver WHERE campaign_id IS NOT NULL),
sp AS (SELECT CAST(date_trunc('week', s.date) AS DATE) AS week, ch.channel, SUM(s.spend_usd) AS spend_usd
       FROM daily_spend_silver s JOIN ch ON s.campaign_id = ch.campaign_id
       WHERE s.date IS NOT NULL GROUP BY 1, 2),
co AS (SELECT CAST(date_trunc('week', c.signup_date) AS DATE) AS week, c.first_touch_channel AS channel,
              COUNT(DISTINCT c.user_id) AS signups, SUM(o.revenue_usd) AS revenue_usd
       FROM customers_silver c LEFT JOIN orders_silver o ON o.user_id = c.user_id
       WHERE c.signup_date IS NOT NULL AND c.user_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT week, channel FROM sp UNION SELECT week, channel FROM co)
SELECT k.week, k.channel, COALESCE(co.signups, 0) AS signups, COALESCE(sp.spend_usd, 0) AS spend_usd,
       COALESCE(co.revenue_usd, 0) AS revenue_usd,
       CASE WHEN COALESCE(co.signups, 0) > 0 THEN COALESCE(sp.spend_usd, 0) / co.signups END AS cac,
       CASE WHEN COALESCE(co.signups, 0) > 0 THEN COALESCE(co.revenue_usd, 0) / co.signups END AS revenue_per_signup,
       CASE WHEN COALESCE(sp.spend_usd, 0) > 0 THEN COALESCE(co.revenue_usd, 0) / sp.spend_usd END AS ltv_to_cac
FROM k LEFT JOIN sp ON k.week = sp.week AND k.channel IS NOT DISTINCT FROM sp.channel
       LEFT JOIN co ON k.week = co.week AND k.channel IS NOT DISTINCT FROM co.channel"""
