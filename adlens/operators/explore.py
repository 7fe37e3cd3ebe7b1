"""Exploration reports over the channel-day KPI table.

All inputs here are already aggregated to one row per (date, channel) or per
date, so their size grows with the calendar, not with the event volume.
The two unpartitioned windows (the moving average over daily totals) rely on
that: one row per day fits a single task for any realistic span.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.kpi import ratio_or_zero
from adlens.operators.metrics import GOLD_CTES_SQL


def channel_daily_sorted(channel_daily: DataFrame) -> DataFrame:
    """Every channel-day row, newest date first, then highest spend, then channel."""
    return channel_daily.orderBy(F.col("date").desc_nulls_last(),
                                 F.col("spend_usd").desc_nulls_last(),
                                 F.col("channel").asc_nulls_last())


def completeness_profile(channel_daily: DataFrame) -> DataFrame:
    """One row: total rows and non-NULL dates, revenue and spend."""
    return channel_daily.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("date").alias("non_null_dates"),
        F.count("revenue_usd").alias("non_null_revenue"),
        F.count("spend_usd").alias("non_null_spend"))


def channel_summary(channel_daily: DataFrame) -> DataFrame:
    """Per channel: days, totals and unweighted means of daily CTR and ROAS.

    Days with NULL ROAS (no attributed revenue) are skipped by the mean but
    counted in ``days``, which biases ``avg_roas`` upward; that matches the
    long-standing dashboard definition.
    """
    return (channel_daily.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("spend_usd").alias("spend_usd"),
                 F.sum("revenue_usd").alias("revenue_usd"),
                 F.avg("ctr").alias("avg_ctr"),
                 F.avg("roas").alias("avg_roas"))
            .orderBy(F.col("revenue_usd").desc_nulls_last(), F.col("channel").asc_nulls_last()))


def daily_totals(channel_daily: DataFrame) -> DataFrame:
    """Totals over all channels per date with CTR from the sums.

    Revenue carries the attribution's full credit to every clicked campaign,
    so it need not equal order revenue.
    """
    g = (channel_daily.groupBy("date")
         .agg(F.sum("spend_usd").alias("spend_usd"),
              F.sum("impressions").alias("impressions"),
              F.sum("clicks").alias("clicks"),
              F.sum("revenue_usd").alias("revenue_usd")))
    return g.select("date", "spend_usd", "impressions", "clicks",
                    ratio_or_zero("clicks", "impressions").alias("ctr"), "revenue_usd")


def revenue_moving_average(totals: DataFrame, rows: int = 7) -> DataFrame:
    """Trailing mean of revenue over the current and ``rows - 1`` preceding rows.

    The frame counts rows, not calendar days: missing dates stretch it and the
    first frames are short. NULL revenue is skipped by the mean.
    """
    w = Window.orderBy(F.col("date").asc_nulls_first()).rowsBetween(-(rows - 1), 0)
    return (totals.select("date", "revenue_usd",
                          F.avg("revenue_usd").over(w).alias(f"revenue_usd_ma{rows}"))
            .orderBy(F.col("date").asc_nulls_first()))


def channel_revenue_moving_average(channel_daily: DataFrame, rows: int = 7) -> DataFrame:
    """Trailing ``rows``-row mean of revenue within each channel's dated series."""
    w = (Window.partitionBy("channel").orderBy("date").rowsBetween(-(rows - 1), 0))
    return (channel_daily.where(F.col("date").isNotNull())
            .select("channel", "date", "revenue_usd",
                    F.avg("revenue_usd").over(w).alias(f"revenue_usd_ma{rows}")))


def weekly_channel_trend(channel_daily: DataFrame) -> DataFrame:
    """Weekly spend, revenue and ROAS per channel with the change against the previous week.

    Weeks start on Monday. The previous week is the calendar week before (a
    channel without rows that week has no change figures). The window runs
    per channel over one row per week.
    """
    weekly = (channel_daily.where(F.col("date").isNotNull())
              .groupBy(F.date_trunc("week", "date").cast("date").alias("week"), "channel")
              .agg(F.sum("spend_usd").alias("spend_usd"), F.sum("revenue_usd").alias("revenue_usd")))
    w = Window.partitionBy("channel").orderBy("week")
    prev_week = F.lag("week").over(w)
    is_prev = F.coalesce(F.datediff("week", prev_week) == 7, F.lit(False))
    prev_spend = F.when(is_prev, F.lag("spend_usd").over(w))
    prev_revenue = F.when(is_prev, F.lag("revenue_usd").over(w))
    return weekly.select(
        "week", "channel", "spend_usd", "revenue_usd",
        F.when(F.col("spend_usd") > 0, F.col("revenue_usd") / F.col("spend_usd")).alias("roas"),
        F.when(prev_spend > 0, (F.col("spend_usd") - prev_spend) / prev_spend).alias("spend_change"),
        F.when(prev_revenue > 0, (F.col("revenue_usd") - prev_revenue) / prev_revenue)
        .alias("revenue_change"))


def weekday_seasonality(totals: DataFrame) -> DataFrame:
    """Mean daily revenue, spend and clicks per weekday, Sunday = 1 first."""
    return (totals.groupBy(F.dayofweek("date").alias("dow"),
                           F.date_format("date", "E").alias("weekday"))
            .agg(F.avg("revenue_usd").alias("avg_revenue"),
                 F.avg("spend_usd").alias("avg_spend"),
                 F.avg("clicks").alias("avg_clicks"))
            .orderBy(F.col("dow").asc_nulls_first()))


def spend_revenue_correlation(totals: DataFrame, x: str = "spend_usd",
                              y: str = "revenue_usd") -> DataFrame:
    """Sample Pearson correlation over days with both values; NULL when undefined.

    Fewer than two days, or a constant column, give NULL instead of an error
    or NaN. The value is clamped to [-1, 1] against rounding.
    """
    both = totals.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = both.agg(F.count(F.lit(1)).alias("n"),
                     F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
                     F.regr_syy(F.col(y), F.col(x)).alias("syy"),
                     F.regr_sxy(F.col(y), F.col(x)).alias("sxy"))
    r = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    return stats.select(
        F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        .cast("double").alias(f"corr_{x.removesuffix('_usd')}_{y.removesuffix('_usd')}"))


def _recent_totals(channel_daily: DataFrame, as_of, days: int) -> DataFrame:
    ref = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return (channel_daily.where(F.col("date") >= F.date_sub(ref, days))
            .groupBy("channel")
            .agg(F.sum("revenue_usd").alias("revenue_usd"),
                 F.sum("spend_usd").alias("spend_usd"),
                 F.sum("clicks").alias("clicks")))


def recent_channel_totals(channel_daily: DataFrame, as_of: _dt.date | str | None = None,
                          days: int = 7) -> DataFrame:
    """Per channel totals from ``days`` days before ``as_of`` (default today) onward.

    There is no upper bound: dates after ``as_of`` count too.
    """
    return (_recent_totals(channel_daily, as_of, days)
            .orderBy(F.col("revenue_usd").desc_nulls_last(), F.col("channel").asc_nulls_last()))


def recent_channel_share(channel_daily: DataFrame, as_of: _dt.date | str | None = None,
                         days: int = 7) -> DataFrame:
    """Each channel's share of revenue, spend and clicks from ``days`` days before ``as_of`` on.

    Shares divide the channel's total by the all-channel total of the same
    window (NULL when that total is zero or NULL). The window over channel
    totals holds one row per channel.
    """
    totals = _recent_totals(channel_daily, as_of, days)
    everything = Window.partitionBy()
    out = totals.select(
        "channel", "revenue_usd", "spend_usd", "clicks",
        *[F.when(F.sum(c).over(everything) > 0, F.col(c) / F.sum(c).over(everything))
          .cast("double").alias(f"{c.removesuffix('_usd')}_share")
          for c in ("revenue_usd", "spend_usd", "clicks")])
    return out.orderBy(F.col("revenue_usd").desc_nulls_last(), F.col("channel").asc_nulls_last())


# Reference SQL (DuckDB) over the raw tables.

CHANNEL_DAILY_SORTED_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT * FROM channel_daily ORDER BY date DESC NULLS LAST, spend_usd DESC NULLS LAST, channel ASC NULLS LAST"""

COMPLETENESS_PROFILE_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT COUNT(*) AS total_rows, COUNT(date) AS non_null_dates,
       COUNT(revenue_usd) AS non_null_revenue, COUNT(spend_usd) AS non_null_spend
FROM channel_daily"""

CHANNEL_SUMMARY_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT channel, COUNT(*) AS days, SUM(spend_usd) AS spend_usd, SUM(revenue_usd) AS revenue_usd,
       AVG(ctr) AS avg_ctr, AVG(roas) AS avg_roas
FROM channel_daily GROUP BY channel
ORDER BY revenue_usd DESC NULLS LAST, channel ASC NULLS LAST"""

DAILY_TOTALS_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM daily_totals"

REVENUE_MOVING_AVERAGE_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT date, revenue_usd,
       AVG(revenue_usd) OVER (ORDER BY date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_usd_ma7
FROM daily_totals ORDER BY date ASC NULLS FIRST"""

CHANNEL_REVENUE_MOVING_AVERAGE_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT channel, date, revenue_usd,
       AVG(revenue_usd) OVER (PARTITION BY channel ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_usd_ma7
FROM channel_daily WHERE date IS NOT NULL"""

WEEKDAY_SEASONALITY_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT CAST(dayofweek(date) + 1 AS INTEGER) AS dow, strftime(date, '%a') AS weekday,
       AVG(revenue_usd) AS avg_revenue, AVG(spend_usd) AS avg_spend, AVG(clicks) AS avg_clicks
FROM daily_totals GROUP BY 1, 2 ORDER BY 1 ASC NULLS FIRST"""

SPEND_REVENUE_CORRELATION_SQL = f"""WITH {GOLD_CTES_SQL},
both_known AS (SELECT spend_usd, revenue_usd FROM daily_totals
               WHERE spend_usd IS NOT NULL AND revenue_usd IS NOT NULL),
s AS (SELECT COUNT(*) AS n, regr_sxx(revenue_usd, spend_usd) AS sxx,
             regr_syy(revenue_usd, spend_usd) AS syy, regr_sxy(revenue_usd, spend_usd) AS sxy
      FROM both_known)
SELECT CASE WHEN n >= 2 AND sxx > 0 AND syy > 0
            THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS corr_spend_revenue
FROM s"""

RECENT_CHANNEL_TOTALS_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT channel, SUM(revenue_usd) AS revenue_usd, SUM(spend_usd) AS spend_usd,
       CAST(SUM(clicks) AS BIGINT) AS clicks
FROM channel_daily WHERE date >= CURRENT_DATE - 7
GROUP BY channel ORDER BY revenue_usd DESC NULLS LAST, channel ASC NULLS LAST"""

RECENT_CHANNEL_SHARE_SQL = f"""WITH t AS ({RECENT_CHANNEL_TOTALS_SQL})
SELECT channel, revenue_usd, spend_usd, clicks,
       CASE WHEN SUM(revenue_usd) OVER () > 0 THEN revenue_usd / SUM(revenue_usd) OVER () END AS revenue_share,
       CASE WHEN SUM(spend_usd) OVER () > 0 THEN spend_usd / SUM(spend_usd) OVER () END AS spend_share,
       CASE WHEN SUM(clicks) OVER () > 0 THEN clicks * 1.0 / SUM(clicks) OVER () END AS clicks_share
FROM t ORDER BY revenue_usd DESC NULLS LAST, channel ASC NULLS LAST"""

WEEKLY_CHANNEL_TREND_SQL = f"""WITH {GOLD_CTES_SQL},
wk AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week, channel,
              SUM(spend_usd) AS spend_usd, SUM(revenue_usd) AS revenue_usd
       FROM channel_daily WHERE date IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, LAG(week) OVER (PARTITION BY channel ORDER BY week) AS pw,
             LAG(spend_usd) OVER (PARTITION BY channel ORDER BY week) AS ps,
             LAG(revenue_usd) OVER (PARTITION BY channel ORDER BY week) AS pr
      FROM wk)
SELECT week, channel, spend_usd, revenue_usd,
       CASE WHEN spend_usd > 0 THEN revenue_usd / spend_usd END AS roas,
       CASE WHEN week - pw = 7 AND ps > 0 THEN (spend_usd - ps) / ps END AS spend_change,
       CASE WHEN week - pw = 7 AND pr > 0 THEN (revenue_usd - pr) / pr END AS revenue_change
FROM l"""
