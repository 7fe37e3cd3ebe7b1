"""Retargeting audience: users who clicked lately and have not ordered since."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.models import with_predictors
from adlens.operators.propensity import engagement_features


def recent_clickers(impressions: DataFrame, clicks: DataFrame, orders: DataFrame,
                    as_of: dt.date | str | None = None, days: int = 14) -> DataFrame:
    """(user_id, last_click_date, campaign_id, impressions, clicks) of the audience as of a date.

    The date defaults to the latest click's. Only events of the last ``days`` days are read, which
    reaches the scan as a filter; clicks and orders are reduced to one row per user before they meet.
    """
    day = F.to_date(F.lit(str(as_of))) if as_of else clicks.agg(F.max("event_date")).scalar()
    recent = (F.col("event_date") > F.date_sub(day, days)) & (F.col("event_date") <= day)
    # The smaller campaign wins a tie and a NULL one loses it.
    newest = F.max(F.struct("event_ts", F.col("campaign_id").isNotNull().alias("known"), (-F.col("campaign_id")).alias("minus_id")))
    last = clicks.where(recent & F.col("user_id").isNotNull()).groupBy("user_id").agg(newest.alias("c")).select(
        "user_id", F.to_date("c.event_ts").alias("date"), (-F.col("c.minus_id")).alias("campaign_id"))
    bought = orders.where(F.col("order_date") <= day).groupBy("user_id").agg(F.max("order_date").alias("last_order"))
    waiting = last.join(bought, "user_id", "left").where("last_order IS NULL OR last_order < date")
    features = engagement_features(impressions.where(recent), clicks.where(recent))
    return waiting.join(features, ["user_id", "date"], "left").select(
        "user_id", F.col("date").alias("last_click_date"), "campaign_id", "impressions", "clicks")


def retargeting_audience(audience: DataFrame, model: PipelineModel) -> DataFrame:
    """The audience with the conversion probability that ``model`` gives each user on the last click's day."""
    rows = audience.select(F.struct(*audience.columns).alias("member"), "user_id", F.col("last_click_date").alias("date"),
                           F.lit(0).alias("converted"), "impressions", "clicks")
    return model.transform(with_predictors(rows, "member")).select(
        "member.*", vector_to_array("probability")[1].alias("probability"))
