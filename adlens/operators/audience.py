"""Audience reports: reach, frequency, traffic shape and device/placement KPIs.

Impressions are the largest input and one campaign (or one automated user)
can hold a large share of them. Every report here therefore starts with an
aggregation whose partial, map-side step collapses a hot key to one row per
task before anything is shuffled; no report joins event rows.

Approximate reach uses mergeable HyperLogLog sketches, so weekly channel
reach is built from per-(week, campaign) sketches joined to the small
campaign-to-channel map, never from a join of events with campaigns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.kpi import ratio_or_null, week_monday
from adlens.operators.clean import SILVER_CTES_SQL

# log2 of the HyperLogLog sketch size used for mergeable reach (about 0.8% error).
REACH_SKETCH_LG_K = 14
# Rank accuracy of approximate percentiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def _events(impressions: DataFrame, clicks: DataFrame, *cols: str) -> DataFrame:
    """Impressions and clicks stacked as (cols..., is_impression, is_click)."""
    return (impressions.select(*cols, F.lit(1).alias("is_impression"), F.lit(0).alias("is_click"))
            .unionByName(clicks.select(*cols, F.lit(0).alias("is_impression"), F.lit(1).alias("is_click"))))


def campaign_reach_frequency(impressions: DataFrame) -> DataFrame:
    """Exact impressions, reach (distinct users) and average frequency per campaign."""
    pairs = (impressions.where(F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
             .groupBy("campaign_id", "user_id").agg(F.count(F.lit(1)).alias("views")))
    g = pairs.groupBy("campaign_id").agg(F.sum("views").alias("impressions"),
                                         F.count(F.lit(1)).alias("reach"))
    return g.select("campaign_id", "impressions", "reach",
                    (F.col("impressions") / F.col("reach")).alias("avg_frequency"))


def frequency_distribution(impressions: DataFrame) -> DataFrame:
    """Per campaign and exact view count k: how many users saw it k times (no capping)."""
    pairs = (impressions.where(F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
             .groupBy("campaign_id", "user_id").agg(F.count(F.lit(1)).alias("views")))
    return pairs.groupBy("campaign_id", "views").agg(F.count(F.lit(1)).alias("users"))


def hourly_traffic_profile(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions, clicks and CTR per UTC hour of day; NULL times form a NULL hour."""
    ev = _events(impressions.withColumn("hour", F.hour("event_ts")),
                 clicks.withColumn("hour", F.hour("event_ts")), "hour")
    g = ev.groupBy("hour").agg(F.sum("is_impression").cast("bigint").alias("impressions"),
                               F.sum("is_click").cast("bigint").alias("clicks"))
    return (g.select(F.col("hour").cast("int").alias("hour"), "impressions", "clicks",
                     ratio_or_null("clicks", "impressions").alias("ctr"))
            .orderBy(F.col("hour").asc_nulls_last()))


def device_country_kpis(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions, clicks and CTR per (device, country), per device, per country and overall.

    ``cube`` computes all four grouping sets in one aggregation; ``level``
    tells subtotal rows apart from NULL device or country values.
    """
    ev = _events(impressions, clicks, "device", "country")
    g = (ev.cube("device", "country")
         .agg(F.sum("is_impression").cast("bigint").alias("impressions"),
              F.sum("is_click").cast("bigint").alias("clicks"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "device_country").when(F.col("_gid") == 1, "device")
             .when(F.col("_gid") == 2, "country").otherwise("all"))
    return g.select(level.alias("level"), "device", "country", "impressions", "clicks",
                    ratio_or_null("clicks", "impressions").alias("ctr"))


def placement_device_kpis(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions, clicks, distinct clickers and CTR per (placement, device)."""
    ev = (impressions.select("placement", "device", F.lit(None).cast("int").alias("clicker"),
                             F.lit(1).alias("is_impression"), F.lit(0).alias("is_click"))
          .unionByName(clicks.select("placement", "device", F.col("user_id").alias("clicker"),
                                     F.lit(0).alias("is_impression"), F.lit(1).alias("is_click"))))
    g = (ev.groupBy("placement", "device")
         .agg(F.sum("is_impression").cast("bigint").alias("impressions"),
              F.sum("is_click").cast("bigint").alias("clicks"),
              F.count_distinct("clicker").alias("clickers")))
    return g.select("placement", "device", "impressions", "clicks", "clickers",
                    ratio_or_null("clicks", "impressions").alias("ctr"))


def frequency_conversion_curve(impressions: DataFrame, orders: DataFrame) -> DataFrame:
    """Same-day conversion of user-days by how many impressions the user saw that day.

    One row per impression count k that occurs (no bucketing or cap):
    user-days with k impressions, those with a same-day order, and the
    conversion rate. Impressions and orders are both reduced to one row per
    (user, day) before they meet.
    """
    seen = (impressions.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
            .groupBy("user_id", F.col("event_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("impressions")))
    bought = (orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
              .select("user_id", F.col("order_date").alias("date")).distinct()
              .withColumn("bought", F.lit(True)))
    g = (seen.join(bought, ["user_id", "date"], "left").groupBy("impressions")
         .agg(F.count(F.lit(1)).alias("user_days"),
              F.count("bought").alias("converted_user_days")))
    return g.select("impressions", "user_days", "converted_user_days",
                    (F.col("converted_user_days") / F.col("user_days")).alias("conversion_rate"))


def approx_daily_campaign_reach(impressions: DataFrame, lg_k: int = REACH_SKETCH_LG_K) -> DataFrame:
    """Exact impressions and approximate distinct users per (date, campaign).

    There can be millions of these groups, most of them small. A sketch grows with the users it has
    seen, and a task with many groups sorts its rows and holds one sketch at a time.
    """
    known = impressions.where(F.col("event_date").isNotNull() & F.col("campaign_id").isNotNull()
                              & F.col("user_id").isNotNull())
    return known.groupBy(F.col("event_date").alias("date"), "campaign_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("reach"))


def approx_channel_weekly_reach(campaigns: DataFrame, impressions: DataFrame, clicks: DataFrame,
                                lg_k: int = REACH_SKETCH_LG_K) -> DataFrame:
    """Approximate distinct users per (week, channel) over impressions and clicks.

    An event counts for every distinct channel text among its campaign's
    master rows (NULL for campaigns without one). Users are sketched per
    (week, campaign) first; the sketches, not the events, meet the campaign
    map and are merged per channel.
    """
    ev = (impressions.select("user_id", "campaign_id", "event_date")
          .unionByName(clicks.select("user_id", "campaign_id", "event_date"))
          .where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull()))
    sketches = (ev.groupBy(week_monday("event_date").alias("week"), "campaign_id")
                .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch")))
    channels = campaigns.where(F.col("channel").isNotNull()).select("campaign_id", "channel").distinct()
    return (sketches.join(channels, "campaign_id", "left")
            .groupBy("week", "channel")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("reach")))


def approx_order_value_quantiles(orders: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact order counts and approximate p50, p90 and p99 order value per day."""
    q = F.percentile_approx("revenue_usd", [0.5, 0.9, 0.99], accuracy)
    g = (orders.where(F.col("order_date").isNotNull())
         .groupBy(F.col("order_date").alias("date"))
         .agg(F.count(F.lit(1)).alias("orders"), q.alias("q")))
    return g.select("date", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def frequent_campaigns(impressions: DataFrame, share: float = 0.01) -> DataFrame:
    """Campaigns holding more than ``share`` of all impressions with a known campaign.

    Counting per campaign is cheap at any scale because the partial aggregate
    leaves one row per campaign and task, so the reported counts are exact
    (well within any approximation allowance). The total N is one scalar
    taken from the same per-campaign counts and applied as a literal filter.
    """
    counts = (impressions.where(F.col("campaign_id").isNotNull())
              .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("impressions")))
    n = counts.agg(F.sum("impressions")).first()[0] or 0
    return counts.where(F.col("impressions") > F.lit(share * n)).select("campaign_id", "impressions")


def cross_channel_reach(campaigns: DataFrame, impressions: DataFrame, clicks: DataFrame,
                        orders: DataFrame) -> DataFrame:
    """Users, buyers and their revenue per exact set of channels that reached them.

    A user's set holds every channel text of the campaigns they saw or clicked; it is empty when
    none of these has one. Events are reduced to one row per user and campaign before channels are
    looked up, and the sets hold channels, not events.
    """
    met = (_events(impressions, clicks, "user_id", "campaign_id").where("user_id IS NOT NULL")
           .select("user_id", "campaign_id").distinct())
    channels = campaigns.where("channel IS NOT NULL").select("campaign_id", "channel").distinct()
    reached = (met.join(channels, "campaign_id", "left").groupBy("user_id")
               .agg(F.array_sort(F.collect_set("channel")).alias("channels")))
    bought = orders.groupBy("user_id").agg(F.sum("revenue_usd").alias("revenue_usd"))
    return (reached.join(bought, "user_id", "left").groupBy("channels")
            .agg(F.count(F.lit(1)).alias("users"), F.count("revenue_usd").alias("buyers"),
                 F.coalesce(F.sum("revenue_usd"), F.lit(0.0)).alias("revenue_usd")))


# Reference SQL (DuckDB) over the raw tables.

CROSS_CHANNEL_REACH_SQL = f"""WITH {SILVER_CTES_SQL},
people AS (SELECT DISTINCT user_id, campaign_id FROM
           (SELECT user_id, campaign_id FROM impressions_silver UNION ALL SELECT user_id, campaign_id FROM clicks_silver)
           WHERE user_id IS NOT NULL),
sets AS (SELECT user_id, IFNULL(list_sort(list(DISTINCT channel) FILTER (channel IS NOT NULL)), []) AS channels
         FROM people LEFT JOIN campaigns_silver USING (campaign_id) GROUP BY 1)
SELECT array_to_string(channels, '|') AS channels, COUNT(DISTINCT user_id) AS users,
       COUNT(DISTINCT CASE WHEN revenue_usd IS NOT NULL THEN user_id END) AS buyers, IFNULL(SUM(revenue_usd), 0) AS revenue_usd
FROM sets LEFT JOIN orders_silver USING (user_id) GROUP BY 1"""

CAMPAIGN_REACH_FREQUENCY_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT campaign_id, COUNT(*) AS impressions, COUNT(DISTINCT user_id) AS reach,
       COUNT(*) * 1.0 / COUNT(DISTINCT user_id) AS avg_frequency
FROM impressions_silver WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY campaign_id"""

FREQUENCY_DISTRIBUTION_SQL = f"""WITH {SILVER_CTES_SQL},
pairs AS (SELECT campaign_id, user_id, COUNT(*) AS views FROM impressions_silver
          WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2)
SELECT campaign_id, views, COUNT(*) AS users FROM pairs GROUP BY 1, 2"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""WITH {SILVER_CTES_SQL},
i AS (SELECT CAST(hour(event_ts) AS INTEGER) AS hour, COUNT(*) AS impressions FROM impressions_silver GROUP BY 1),
c AS (SELECT CAST(hour(event_ts) AS INTEGER) AS hour, COUNT(*) AS clicks FROM clicks_silver GROUP BY 1),
h AS (SELECT hour FROM i UNION SELECT hour FROM c)
SELECT h.hour, COALESCE(i.impressions, 0) AS impressions, COALESCE(c.clicks, 0) AS clicks,
       CASE WHEN COALESCE(i.impressions, 0) > 0 THEN COALESCE(c.clicks, 0) * 1.0 / i.impressions END AS ctr
FROM h LEFT JOIN i ON h.hour IS NOT DISTINCT FROM i.hour
       LEFT JOIN c ON h.hour IS NOT DISTINCT FROM c.hour
ORDER BY h.hour NULLS LAST"""

DEVICE_COUNTRY_KPIS_SQL = f"""WITH {SILVER_CTES_SQL},
ev AS (SELECT device, country, 1 AS imp, 0 AS clk FROM impressions_silver
       UNION ALL SELECT device, country, 0, 1 FROM clicks_silver),
g AS (SELECT device, country, SUM(imp) AS impressions, SUM(clk) AS clicks,
             GROUPING(device, country) AS gid
      FROM ev GROUP BY GROUPING SETS ((device, country), (device), (country), ()))
SELECT CASE gid WHEN 0 THEN 'device_country' WHEN 1 THEN 'device' WHEN 2 THEN 'country' ELSE 'all' END AS level,
       device, country, CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks,
       CASE WHEN impressions > 0 THEN clicks * 1.0 / impressions END AS ctr
FROM g"""

PLACEMENT_DEVICE_KPIS_SQL = f"""WITH {SILVER_CTES_SQL},
ev AS (SELECT placement, device, CAST(NULL AS INTEGER) AS clicker, 1 AS imp, 0 AS clk FROM impressions_silver
       UNION ALL SELECT placement, device, user_id, 0, 1 FROM clicks_silver)
SELECT placement, device, CAST(SUM(imp) AS BIGINT) AS impressions, CAST(SUM(clk) AS BIGINT) AS clicks,
       COUNT(DISTINCT clicker) AS clickers,
       CASE WHEN SUM(imp) > 0 THEN SUM(clk) * 1.0 / SUM(imp) END AS ctr
FROM ev GROUP BY placement, device"""

FREQUENT_CAMPAIGNS_SQL = f"""WITH {SILVER_CTES_SQL},
c AS (SELECT campaign_id, COUNT(*) AS impressions FROM impressions_silver
      WHERE campaign_id IS NOT NULL GROUP BY 1)
SELECT campaign_id, impressions FROM c
WHERE impressions > 0.01 * (SELECT SUM(impressions) FROM c)"""

FREQUENCY_CONVERSION_CURVE_SQL = f"""WITH {SILVER_CTES_SQL},
s AS (SELECT user_id, event_date AS date, COUNT(*) AS impressions FROM impressions_silver
      WHERE user_id IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2),
b AS (SELECT DISTINCT user_id, order_date AS date FROM orders_silver
      WHERE user_id IS NOT NULL AND order_date IS NOT NULL)
SELECT s.impressions, COUNT(*) AS user_days, COUNT(b.user_id) AS converted_user_days,
       COUNT(b.user_id) * 1.0 / COUNT(*) AS conversion_rate
FROM s LEFT JOIN b ON s.user_id = b.user_id AND s.date = b.date
GROUP BY s.impressions"""
