"""Attribution that adds up: every order's revenue is shared out once.

Same-day attribution credits a buyer's whole revenue to each campaign clicked
that day, so campaign totals exceed what was earned. The two models here split
revenue instead: :func:`multi_touch_attribution` by fixed rules over an order's
recent clicks, :func:`data_driven_attribution` by what each channel adds to the
chance of an order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.clean import SILVER_CTES_SQL
from adlens.operators.metrics import daily_user_revenue


def touches(clicks: DataFrame) -> DataFrame:
    """Distinct (user_id, campaign_id, event_ts) of clicks that have all three, with their date."""
    known = clicks.where("user_id IS NOT NULL AND campaign_id IS NOT NULL AND event_ts IS NOT NULL")
    return known.select("user_id", "campaign_id", "event_ts", "event_date").distinct()


def multi_touch_attribution(clicks: DataFrame, orders: DataFrame, lookback_days: int = 7) -> DataFrame:
    """First-click, last-click and linear credit per order date and campaign.

    An order's touches are its user's distinct clicks from ``lookback_days`` days
    before the order date through that date, whatever their time on it. Orders
    without touches, user or date keep their revenue in the row without a campaign,
    so each date's columns all sum to its order revenue.

    A user's orders of one day share their touches and are summed first. Each such
    user-day looks up the days of its window by equality, so no join pairs all
    clicks of a user with all of its orders.
    """
    days = daily_user_revenue(orders).select(
        "user_id", "date", "revenue_usd",
        F.explode_outer(F.sequence(F.date_sub("date", lookback_days), "date")).alias("touch_date"))
    per_day = (touches(clicks).groupBy("user_id", F.col("event_date").alias("touch_date"), "campaign_id")
               .agg(F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("earliest"),
                    F.max("event_ts").alias("latest")))
    order_day = Window.partitionBy("user_id", "date")
    # The smaller campaign wins a tie, so its id counts negatively where the largest pair is taken.
    first, last = F.struct("earliest", "campaign_id"), F.struct("latest", -F.col("campaign_id"))
    known = F.col("campaign_id").isNotNull()
    shared = (days.join(per_day, ["user_id", "touch_date"], "left")
              .withColumn("touches", F.sum("n").over(order_day))
              .withColumn("is_first", known & (first == F.min(F.when(known, first)).over(order_day)))
              .withColumn("is_last", known & (last == F.max(F.when(known, last)).over(order_day))))
    untouched = F.col("touches").isNull()
    credited = shared.where(known | (untouched & F.col("touch_date").eqNullSafe(F.col("date"))))
    revenue, nothing = F.col("revenue_usd"), F.lit(0.0)
    return credited.groupBy("date", "campaign_id").agg(
        F.sum(F.when(untouched | F.col("is_first"), revenue).otherwise(nothing)).alias("first_click_usd"),
        F.sum(F.when(untouched | F.col("is_last"), revenue).otherwise(nothing)).alias("last_click_usd"),
        F.sum(F.when(untouched, revenue).otherwise(revenue * F.col("n") / F.col("touches"))).alias("linear_usd"))


def campaign_channel(campaigns: DataFrame) -> DataFrame:
    """One channel per campaign id: the smallest text that its rows carry."""
    return (campaigns.where("campaign_id IS NOT NULL AND channel IS NOT NULL")
            .groupBy("campaign_id").agg(F.min("channel").alias("channel")))


def click_paths(campaigns: DataFrame, clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Each touch with its channel and the date of the user's next order (``order_date``, NULL if none).

    Touches of a user that lead to the same date form a path. Clicks and order days of a user
    pass one running minimum in order of time, latest first.
    """
    order_days = (orders.where("user_id IS NOT NULL AND order_date IS NOT NULL")
                  .select("user_id", F.col("order_date").alias("event_date")).distinct()
                  .withColumn("order_date", F.col("event_date")))
    both = touches(clicks).unionByName(order_days, allowMissingColumns=True)
    later = (Window.partitionBy("user_id").orderBy(F.col("event_date").desc())
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn("order_date", F.min("order_date").over(later)).where("event_ts IS NOT NULL")
            .join(campaign_channel(campaigns), "campaign_id", "left")
            .select("user_id", "order_date", "event_ts", "campaign_id", "channel"))


def path_moves(paths: DataFrame) -> DataFrame:
    """How often each state follows another: (from_kind, from_channel, to_kind, to_channel, n).

    Kinds are ``start``, ``click``, ``order`` and ``none``; only clicks have a channel, which may be NULL.
    """
    path = Window.partitionBy("user_id", "order_date").orderBy("event_ts", "campaign_id")
    click = F.struct(F.lit("click").alias("kind"), "channel")

    def state(kind):
        return F.struct(F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("channel"))

    end = F.when(F.col("order_date").isNull(), state("none")).otherwise(state("order"))
    steps = paths.select(F.lag(click).over(path).alias("before"), click.alias("here"),
                         F.coalesce(F.lead(click).over(path), end).alias("after"))
    into = F.when(F.col("before").isNull(), F.array(F.struct(state("start").alias("a"), F.col("here").alias("b"))))
    moves = F.concat(F.coalesce(into, F.array()), F.array(F.struct(F.col("here").alias("a"), F.col("after").alias("b"))))
    return (steps.select(F.explode(moves).alias("m"))
            .groupBy(F.col("m.a.kind").alias("from_kind"), F.col("m.a.channel").alias("from_channel"),
                     F.col("m.b.kind").alias("to_kind"), F.col("m.b.channel").alias("to_channel"))
            .agg(F.count(F.lit(1)).alias("n")))


def order_chance(moves: np.ndarray, to_order: np.ndarray, removed: int | None = None) -> float:
    """Chance to get from the first state to an order; moves into ``removed`` end without one.

    ``moves[i, j]`` is the chance to go from state i to state j, ``to_order[i]`` that of an order next.
    """
    moves = moves.copy()
    if removed is not None:
        moves[:, removed] = 0.0
    return float(np.linalg.solve(np.eye(len(moves)) - moves, to_order)[0])


def data_driven_attribution(campaigns: DataFrame, clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per channel by its removal effect in a Markov chain of the users' click paths.

    The chain is counted by Spark; only the table of moves between channels, whose size depends
    on the number of channels alone, is solved on the driver.
    """
    spark = clicks.sparkSession
    paths = click_paths(campaigns, clicks, orders)
    counted = path_moves(paths).collect()
    channels = sorted({r.to_channel for r in counted if r.to_kind == "click"}, key=lambda c: (c is None, c or ""))
    place = {("click", c): i + 1 for i, c in enumerate(channels)} | {("start", None): 0}
    moves, to_order = np.zeros((len(place), len(place))), np.zeros(len(place))
    totals = np.zeros(len(place))
    for r in counted:
        here = place[r.from_kind, r.from_channel]
        totals[here] += r.n
        if r.to_kind == "click":
            moves[here, place["click", r.to_channel]] += r.n
        elif r.to_kind == "order":
            to_order[here] += r.n
    totals = np.maximum(totals, 1.0)
    moves, to_order = moves / totals[:, None], to_order / totals
    chance = order_chance(moves, to_order) if channels else 0.0
    effects = [1 - order_chance(moves, to_order, i + 1) / chance if chance > 0 else None for i in range(len(channels))]
    reached = paths.where("order_date IS NOT NULL").select("user_id", F.col("order_date").alias("date")).distinct()
    revenue = (daily_user_revenue(orders).join(reached, ["user_id", "date"], "left_semi")
               .agg(F.sum("revenue_usd")).first()[0] if chance > 0 else None)
    rows = [(c, e, *((e / sum(effects), e / sum(effects) * revenue) if e is not None else (None, None)))
            for c, e in zip(channels, effects)]
    return spark.createDataFrame(rows, "channel string, removal_effect double, share double, revenue_usd double")


# Reference SQL (DuckDB): every order row meets its touches one by one.
MULTI_TOUCH_ATTRIBUTION_SQL = f"""WITH {SILVER_CTES_SQL},
sold AS (SELECT row_number() OVER () AS order_no, * FROM orders_silver),
seen AS (SELECT DISTINCT user_id, campaign_id, event_ts, event_date FROM clicks_silver
         WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL AND event_ts IS NOT NULL),
pairs AS (
  SELECT order_no, order_date, revenue_usd, campaign_id,
         row_number() OVER (PARTITION BY order_no ORDER BY event_ts, campaign_id) AS from_start,
         row_number() OVER (PARTITION BY order_no ORDER BY event_ts DESC, campaign_id) AS from_end,
         COUNT(*) OVER (PARTITION BY order_no) AS n
  FROM sold LEFT JOIN seen ON sold.user_id = seen.user_id AND event_date BETWEEN order_date - 7 AND order_date)
SELECT order_date AS date, campaign_id,
       SUM(CASE WHEN from_start = 1 THEN revenue_usd ELSE 0 END) AS first_click_usd,
       SUM(CASE WHEN from_end = 1 THEN revenue_usd ELSE 0 END) AS last_click_usd,
       SUM(revenue_usd / n) AS linear_usd
FROM pairs GROUP BY ALL"""
