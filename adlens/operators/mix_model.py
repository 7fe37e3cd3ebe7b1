"""Marketing mix model: what each channel's spend adds to daily order revenue."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.attribution import campaign_channel

WEEKDAYS = 7


def carried_over(spend: np.ndarray, decay: float) -> np.ndarray:
    """Each date's spend plus ``decay`` times the stock of the date before, along the first axis."""
    stock = np.zeros_like(spend)
    before = np.zeros(spend.shape[1])
    for day, today in enumerate(spend):
        before = stock[day] = today + decay * before
    return stock


def marketing_mix_model(campaigns: DataFrame, spend: DataFrame, orders: DataFrame, decay: float = 0.5) -> DataFrame:
    """Spend, contribution and revenue per unit of spend of each channel, by least squares.

    Daily revenue is explained by every channel's carried-over spend, a level per weekday and the
    day's number. Dependent predictors are allowed: of all best fits the one with the smallest
    coefficients is taken. Spark sums spend per channel and day; the fit sees one row per calendar
    day, however many orders there are.
    """
    spark = spend.sparkSession
    paid = (spend.where("date IS NOT NULL").groupBy("date", "campaign_id").agg(F.sum("spend_usd").alias("spend_usd"))
            .join(campaign_channel(campaigns), "campaign_id", "left")
            .groupBy("date", "channel").agg(F.sum("spend_usd").alias("amount")))
    earned = orders.where("order_date IS NOT NULL").groupBy(F.col("order_date").alias("date")).agg(
        F.sum("revenue_usd").alias("amount"))
    rows = paid.withColumn("is_spend", F.lit(True)).unionByName(
        earned.withColumn("is_spend", F.lit(False)), allowMissingColumns=True).collect()
    channels = sorted({r.channel for r in rows if r.is_spend}, key=lambda c: (c is None, c or ""))
    result = "channel string, spend_usd double, contribution_usd double, revenue_per_usd double"
    if not channels:
        return spark.createDataFrame([], result)
    first = min(r.date for r in rows)
    length = (max(r.date for r in rows) - first).days + 1
    amounts, revenue = np.zeros((length, len(channels))), np.zeros(length)
    for r in rows:
        day = (r.date - first).days
        if r.is_spend:
            amounts[day, channels.index(r.channel)] = r.amount
        else:
            revenue[day] = r.amount
    stock, day = carried_over(amounts, decay), np.arange(length)
    levels = (day[:, None] % WEEKDAYS == np.arange(WEEKDAYS)).astype(float)
    predictors = np.hstack([stock, levels, day[:, None]])
    # Columns of similar size keep the solver from taking a small predictor for a dependent one.
    size = np.maximum(np.linalg.norm(predictors, axis=0), 1e-300)
    coefficients = np.linalg.lstsq(predictors / size, revenue, rcond=None)[0] / size
    contribution = coefficients[:len(channels)] * stock.sum(0)
    total = amounts.sum(0)
    return spark.createDataFrame(
        [(c, float(s), float(x), float(x / s) if s else None)
         for c, s, x in zip(channels, total, contribution)], result)
