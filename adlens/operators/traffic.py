"""Invalid traffic: collector retries and automated users among impressions and clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.parsing import parse_event_ts
from adlens.operators.clean import SILVER_CTES_SQL
from adlens.sources.schemas import EVENTS

VALID, REPEATED, AUTOMATED = "valid", "repeated", "automated"


def automated_users(impressions: DataFrame, clicks: DataFrame, min_impressions: int = 500,
                    max_ctr: float = 0.01) -> DataFrame:
    """Users with at least ``min_impressions`` impression rows and fewer clicks than ``max_ctr`` times as many."""
    seen = impressions.select("user_id", F.lit(1).alias("i"), F.lit(0).alias("c")).unionByName(
        clicks.select("user_id", F.lit(0).alias("i"), F.lit(1).alias("c")))
    return (seen.where("user_id IS NOT NULL").groupBy("user_id")
            .agg(F.sum("i").alias("i"), F.sum("c").alias("c"))
            .where((F.col("i") >= min_impressions) & (F.col("c") < max_ctr * F.col("i"))).select("user_id"))


def checked_events(impressions: DataFrame, clicks: DataFrame, min_impressions: int = 500,
                   max_ctr: float = 0.01) -> DataFrame:
    """:func:`marked_events` with the users that :func:`automated_users` finds."""
    return marked_events(impressions, clicks, automated_users(impressions, clicks, min_impressions, max_ctr))


def marked_events(impressions: DataFrame, clicks: DataFrame, automated: DataFrame) -> DataFrame:
    """Distinct raw rows of both inputs with ``copies`` and whether their user is among the ``automated``.

    ``is_click`` names the input. Equal rows meet in an aggregation that combines them before the
    shuffle, so neither a resent file nor an automated user makes one task heavy. When ``automated``
    is a stored table, Spark knows that it is small and marks the rows without a second shuffle.
    """
    columns = [f.name for f in EVENTS.fields]
    both = impressions.select(F.lit(False).alias("is_click"), *columns).unionByName(
        clicks.select(F.lit(True).alias("is_click"), *columns))
    flagged = automated.withColumn("automated", F.lit(True))
    rows = both.groupBy("is_click", *columns).agg(F.count(F.lit(1)).alias("copies"))
    return (rows.join(flagged, "user_id", "left")
            .select("is_click", *columns, "copies", F.coalesce("automated", F.lit(False)).alias("automated")))


def rejected_events(checked: DataFrame) -> DataFrame:
    """The raw rows that don't count, with their ``reason`` and how many ``copies`` were rejected."""
    rejected = F.when(F.col("automated"), F.col("copies")).otherwise(F.col("copies") - 1)
    return (checked.withColumn("copies", rejected).where("copies > 0")
            .withColumn("reason", F.when(F.col("automated"), AUTOMATED).otherwise(REPEATED)).drop("automated"))


def traffic_report(checked: DataFrame) -> DataFrame:
    """Valid, repeated and automated impressions and clicks per event date and campaign."""
    counts = {VALID: F.when(~F.col("automated"), 1), REPEATED: F.when(~F.col("automated"), F.col("copies") - 1),
              AUTOMATED: F.when(F.col("automated"), F.col("copies"))}

    def total(kind: str, of_clicks: bool):
        name = ("" if kind == VALID else f"{kind}_") + ("clicks" if of_clicks else "impressions")
        return F.coalesce(F.sum(F.when(F.col("is_click") == of_clicks, counts[kind])), F.lit(0)).cast("bigint").alias(name)

    return checked.groupBy(parse_event_ts("event_ts").cast("date").alias("date"),
                           F.col("campaign_id").cast("int").alias("campaign_id")).agg(
        *[total(kind, of_clicks) for of_clicks in (False, True) for kind in (VALID, REPEATED, AUTOMATED)])


# Reference SQL (DuckDB): rows are numbered among their copies instead of grouped.
INVALID_TRAFFIC_SQL = f"""WITH {SILVER_CTES_SQL},
per_user AS (SELECT user_id, (SELECT COUNT(*) FROM ad_clicks c WHERE c.user_id = i.user_id) AS c, COUNT(*) AS i
             FROM impressions i WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) >= 500),
bots AS (SELECT user_id FROM per_user WHERE c < 0.01 * i),
events AS (SELECT 0 AS k, * FROM impressions UNION ALL SELECT 1, * FROM ad_clicks),
marked AS (
  SELECT k, campaign_id, event_ts,
         CASE WHEN user_id IN (SELECT user_id FROM bots) THEN 'a'
              WHEN row_number() OVER (PARTITION BY k, user_id, campaign_id, device, country, placement, event_ts) > 1
              THEN 'r' ELSE 'v' END AS s
  FROM events)
SELECT TRY_CAST(CASE WHEN regexp_full_match(event_ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
                     THEN replace(event_ts, 'T', ' ') END AS TIMESTAMP)::DATE AS date,
       CAST(campaign_id AS INTEGER) AS campaign_id,
       COUNT(*) FILTER (k = 0 AND s = 'v') AS impressions, COUNT(*) FILTER (k = 0 AND s = 'r') AS repeated_impressions,
       COUNT(*) FILTER (k = 0 AND s = 'a') AS automated_impressions, COUNT(*) FILTER (k = 1 AND s = 'v') AS clicks,
       COUNT(*) FILTER (k = 1 AND s = 'r') AS repeated_clicks, COUNT(*) FILTER (k = 1 AND s = 'a') AS automated_clicks
FROM marked GROUP BY ALL"""
