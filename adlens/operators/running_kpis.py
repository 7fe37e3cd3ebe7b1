"""Campaign-day KPIs from sums that can be kept and added to as rows arrive.

Spend and impressions are summed per date and campaign, clicks per clicker as well, and orders
per date and buyer. These sums are all that the KPIs of a date need, because attribution pairs
clicks and orders of the same day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators import metrics

KEYS = ["date", "campaign_id", "user_id", "kind"]


def keyed_rows(name: str, cleaned: DataFrame) -> DataFrame:
    """(date, campaign_id, user_id, kind, amount) for the cleaned rows of the raw input ``name``."""
    kind, date, campaign, user, amount = {
        "daily_spend": ("spend", "date", "campaign_id", None, "spend_usd"),
        "impressions": ("impression", "event_date", "campaign_id", None, None),
        "ad_clicks": ("click", "event_date", "campaign_id", "user_id", None),
        "purchases": ("order", "order_date", None, "user_id", "revenue_usd"),
    }[name]
    columns = {"date": (date, "date"), "campaign_id": (campaign, "int"), "user_id": (user, "int"), "amount": (amount, "double")}
    found = {c: (F.col(source) if source else F.lit(None)).cast(kind_of).alias(c) for c, (source, kind_of) in columns.items()}
    return cleaned.select(found["date"], found["campaign_id"], found["user_id"], F.lit(kind).alias("kind"), found["amount"])


def key_sums(rows: DataFrame) -> DataFrame:
    """Rows and amounts per key."""
    return rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"))


def campaign_daily_from_sums(sums: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign-day KPIs, with the NULL rules of :func:`adlens.operators.metrics.campaign_daily_kpis`."""
    kind = F.col("kind")
    activity_rows = sums.where(kind.isin("spend", "impression", "click")).select(
        "date", "campaign_id",
        F.when(kind == "spend", F.col("amount")).alias("spend_usd"),
        F.when(kind == "impression", F.col("rows")).alias("impressions"),
        F.when(kind == "click", F.col("rows")).alias("clicks"),
        F.lit(None).cast("bigint").alias("buyers"), F.lit(None).cast("double").alias("revenue_usd"),
        F.when(kind == "spend", 0).when(kind == "impression", 1).otherwise(2).alias("_src"))
    clickers = (sums.where((kind == "click") & F.col("date").isNotNull()
                           & F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
                .select("date", "campaign_id", "user_id").distinct())
    revenue = (sums.where((kind == "order") & F.col("date").isNotNull() & F.col("user_id").isNotNull())
               .groupBy("date", "user_id").agg(F.sum("amount").alias("revenue_usd")))
    matched = clickers.join(revenue, ["user_id", "date"], "inner").select(
        "date", "campaign_id", F.lit(None).cast("double").alias("spend_usd"),
        F.lit(None).cast("bigint").alias("impressions"), F.lit(None).cast("bigint").alias("clicks"),
        F.lit(1).cast("bigint").alias("buyers"), "revenue_usd", F.lit(3).alias("_src"))
    return metrics.kpis_from_activity(metrics.reduce_activity([activity_rows, matched]), campaigns)
