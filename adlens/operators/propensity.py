"""Conversion propensity: labels, engagement features and the training set.

A click is labelled 1 when its user ordered on the click's day. The label
keeps the historical fan-out: one row per (click, matching order) pair, so
three clicks and two orders of a user-day give six positive rows.

Plan shape: clicks, orders and impressions are each reduced to counts per
(user, day) first. The three aggregates share the same hash partitioning,
so they join without further shuffles, and the fan-out rows are generated
from the counts at the end. A user-day with thousands of clicks is a single
aggregated row until that last step, so no join ever sees a hot key's raw
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.clean import SILVER_CTES_SQL


def _per_user_day(events: DataFrame, date_col: str, name: str) -> DataFrame:
    return events.groupBy("user_id", F.col(date_col).alias("date")).agg(
        F.count(F.lit(1)).alias(name))


def _known_user_day(df: DataFrame) -> DataFrame:
    return df.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())


def _label_counts(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Per click (user, day): click rows and same-day order rows (NULL when none)."""
    n_clicks = _per_user_day(clicks, "event_date", "n_clicks")
    n_orders = _known_user_day(_per_user_day(orders, "order_date", "n_orders"))
    return n_clicks.join(n_orders, ["user_id", "date"], "left")


# Largest number of identical label rows one task generates for one user-day.
FAN_OUT_CHUNK = 100_000


def fan_out(counts: DataFrame, *extra: str) -> DataFrame:
    """One row per (click, matching order) pair, or per click when nothing matched.

    A user-day's copies are first split into chunks of at most
    ``FAN_OUT_CHUNK`` rows; only the small chunk descriptors are shuffled, so
    a hot user-day (say an automated user with many clicks and orders)
    generates its rows across many tasks instead of one.
    """
    matched = F.col("n_orders").isNotNull()
    copies = F.when(matched, F.col("n_clicks") * F.col("n_orders")).otherwise(F.col("n_clicks"))
    chunk = F.lit(FAN_OUT_CHUNK)
    chunks = counts.select(
        "user_id", "date",
        F.when(matched, F.lit(1)).otherwise(F.lit(0)).alias("converted"),
        *extra,
        copies.alias("_copies"),
        F.explode(F.sequence(F.lit(0), F.floor((copies - 1) / chunk))).alias("_chunk"))
    rows_in_chunk = F.least(chunk, F.col("_copies") - F.col("_chunk") * chunk)
    return (chunks.repartition("user_id", "date", "_chunk")
            .select("user_id", "date", "converted", *extra,
                    F.explode(F.sequence(F.lit(1), rows_in_chunk.cast("int"))).alias("_copy"))
            .drop("_copy"))


def conversion_labels(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """(user_id, date, converted) per click and matching same-day order."""
    return fan_out(_label_counts(clicks, orders))


def engagement_features(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impression and click counts per user-day that has an impression.

    ``clicks`` is NULL when the user-day has no click; groups with a NULL
    user or date never match clicks.
    """
    n_impressions = _per_user_day(impressions, "event_date", "impressions")
    n_clicks = _known_user_day(_per_user_day(clicks, "event_date", "clicks"))
    return n_impressions.join(n_clicks, ["user_id", "date"], "left")


def propensity_training_set(impressions: DataFrame, clicks: DataFrame,
                            orders: DataFrame) -> DataFrame:
    """Conversion labels with the user-day's impression and click counts attached.

    Features describe the whole day of the label, so a model fitted on them
    measures same-day association rather than predicting ahead.
    """
    features = _known_user_day(engagement_features(impressions, clicks))
    counts = _label_counts(clicks, orders).join(features, ["user_id", "date"], "left")
    return fan_out(counts, "impressions", "clicks")


# Reference SQL (DuckDB) over the raw tables; it joins rows directly.

CONVERSION_LABELS_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT c.user_id, c.event_date AS date,
       CASE WHEN o.order_date IS NOT NULL THEN 1 ELSE 0 END AS converted
FROM clicks_silver c LEFT JOIN orders_silver o
  ON c.user_id = o.user_id AND c.event_date = o.order_date"""

ENGAGEMENT_FEATURES_SQL = f"""WITH {SILVER_CTES_SQL},
i AS (SELECT user_id, event_date AS date, COUNT(*) AS impressions FROM impressions_silver GROUP BY 1, 2),
c AS (SELECT user_id, event_date AS date, COUNT(*) AS clicks FROM clicks_silver GROUP BY 1, 2)
SELECT i.user_id, i.date, i.impressions, c.clicks
FROM i LEFT JOIN c ON i.user_id = c.user_id AND i.date = c.date"""

PROPENSITY_TRAINING_SET_SQL = f"""WITH {SILVER_CTES_SQL},
l AS (SELECT c.user_id, c.event_date AS date,
             CASE WHEN o.order_date IS NOT NULL THEN 1 ELSE 0 END AS converted
      FROM clicks_silver c LEFT JOIN orders_silver o
        ON c.user_id = o.user_id AND c.event_date = o.order_date),
i AS (SELECT user_id, event_date AS date, COUNT(*) AS impressions FROM impressions_silver GROUP BY 1, 2),
c AS (SELECT user_id, event_date AS date, COUNT(*) AS clicks FROM clicks_silver GROUP BY 1, 2),
f AS (SELECT i.user_id, i.date, i.impressions, c.clicks
      FROM i LEFT JOIN c ON i.user_id = c.user_id AND i.date = c.date)
SELECT l.user_id, l.date, l.converted, f.impressions, f.clicks
FROM l LEFT JOIN f ON l.user_id = f.user_id AND l.date = f.date"""
