"""Alerts on channel-days that break away from the two weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.metrics import GOLD_CTES_SQL

METRICS = ("spend_usd", "impressions", "clicks", "revenue_usd")


def daily_series(channel_daily: DataFrame) -> DataFrame:
    """(channel, date, metric, value) for every calendar date from a channel's first to the latest of all.

    Days without a row count as 0, so a channel that falls silent stays in view.
    """
    rows = channel_daily.where("date IS NOT NULL").select("channel", "date", *METRICS)
    latest = rows.agg(F.max("date").alias("latest"))
    calendar = (rows.groupBy("channel").agg(F.min("date").alias("first"))
                .select("channel", F.explode(F.sequence("first", latest.scalar())).alias("date")))
    # Stacking the calendar under the rows spares a join on channels that may be NULL.
    filled = (rows.unionByName(calendar, allowMissingColumns=True).groupBy("channel", "date")
              .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("double").alias(m) for m in METRICS]))
    return filled.unpivot(["channel", "date"], list(METRICS), "metric", "value")


def kpi_anomaly_alerts(channel_daily: DataFrame, days: int = 14, spreads: float = 3.0) -> DataFrame:
    """Values more than ``spreads`` sample standard deviations from the mean of the ``days`` dates before.

    ``z`` is NULL after a constant stretch, where any change is an alert. Dates with fewer dates
    before them give none.
    """
    before = Window.partitionBy("channel", "metric").orderBy("date").rowsBetween(-days, -1)
    constant = F.min("value").over(before) == F.max("value").over(before)
    rated = daily_series(channel_daily).select(
        "date", "channel", "metric", "value", F.count("value").over(before).alias("n"),
        # Rounding in the mean of equal values must not look like a spread.
        F.when(constant, F.min("value").over(before)).otherwise(F.avg("value").over(before)).alias("expected"),
        F.when(constant, F.lit(0.0)).otherwise(F.stddev_samp("value").over(before)).alias("spread"))
    distance = F.col("value") - F.col("expected")
    return (rated.where((F.col("n") == days) & (F.abs(distance) > spreads * F.col("spread")))
            .select("date", "channel", "metric", "value", "expected",
                    F.when(F.col("spread") > 0, distance / F.col("spread")).alias("z")))


# Reference SQL (DuckDB): every alert looks its fourteen dates up again.
KPI_ANOMALY_ALERTS_SQL = f"""WITH {GOLD_CTES_SQL},
k AS (SELECT * FROM channel_daily WHERE date IS NOT NULL),
days AS (SELECT channel, CAST(unnest(generate_series(MIN(date), (SELECT MAX(date) FROM k), INTERVAL 1 DAY)) AS DATE) AS date
         FROM k GROUP BY channel),
wide AS (SELECT d.date, d.channel, IFNULL(spend_usd, 0) AS spend_usd, CAST(IFNULL(impressions, 0) AS DOUBLE) AS impressions,
                CAST(IFNULL(clicks, 0) AS DOUBLE) AS clicks, IFNULL(revenue_usd, 0) AS revenue_usd
         FROM days d LEFT JOIN k ON k.date = d.date AND k.channel IS NOT DISTINCT FROM d.channel),
long AS (UNPIVOT wide ON spend_usd, impressions, clicks, revenue_usd INTO NAME metric VALUE value),
rated AS (SELECT a.date, a.channel, a.metric, a.value, COUNT(*) AS n, AVG(b.value) AS expected, STDDEV_SAMP(b.value) AS s
          FROM long a JOIN long b ON a.metric = b.metric AND a.channel IS NOT DISTINCT FROM b.channel
               AND b.date BETWEEN a.date - 14 AND a.date - 1
          GROUP BY ALL)
SELECT date, channel, metric, value, expected, CASE WHEN s > 0 THEN (value - expected) / s END AS z
FROM rated WHERE n = 14 AND ABS(value - expected) > 3 * s"""
