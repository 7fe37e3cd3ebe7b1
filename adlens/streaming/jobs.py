"""Structured Streaming versions of the cleaning, KPI, attribution and label jobs.

Raw inputs are read as file streams (new Parquet files appearing in the
delivery folder are new rows). Every job keeps its progress in a checkpoint
folder, so a stopped job resumes where it left off without losing or
doubling rows.

Two sink patterns are used:

* Row-preserving jobs (cleaning) append to a Parquet file sink, which is
  exactly-once through its metadata log.
* Aggregating jobs sum up only the new rows of each micro-batch per key and
  store these sums as a partition named by the batch id; reading adds them up.
  No watermark decides what still counts, so a row counts however late it
  arrives, and no state store grows with the history. A replayed micro-batch
  replaces its own partition. Derived result tables (for example channel-day KPIs)
  are partitioned by date and rewritten for the dates that a micro-batch touched.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adlens.operators import clean, metrics, propensity, running_kpis
from adlens.operators.clean import CLEAN_CLICKS_SQL, CLEAN_IMPRESSIONS_SQL, SILVER_CTES_SQL
from adlens.operators.metrics import (CHANNEL_DAILY_KPIS_SQL, DAILY_CAMPAIGN_SPEND_SQL,
                                      GOLD_CTES_SQL)
from adlens.operators.propensity import CONVERSION_LABELS_SQL, ENGAGEMENT_FEATURES_SQL
from adlens.sources.raw import raw_path, read_raw
from adlens.sources.schemas import RAW_SCHEMAS
from adlens.sources.tables import TableStore, folder_tag, in_values, overwrite_partitions, read_partitions, storage_root


class StreamContext:
    """Where one delivery folder's streams read from and keep their state and tables."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None,
                 max_files_per_trigger: int | None = None):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        tag = folder_tag(spark, source_dir)
        self.root = (root or f"{storage_root(spark)}/adlens/{tag}/streams").rstrip("/")
        self.store = TableStore(spark, f"{self.root}/tables")
        self.max_files_per_trigger = max_files_per_trigger

    def raw(self, name: str) -> DataFrame:
        """Raw input ``name`` as a stream of newly arriving ``<name>*.parquet`` files."""
        reader = self.spark.readStream.schema(RAW_SCHEMAS[name])
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(raw_path(self.source_dir, name))

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/checkpoints/{job}"

    def sink_path(self, job: str) -> str:
        return f"{self.root}/sinks/{job}"

    def sums_path(self, job: str) -> str:
        return f"{self.root}/sums/{job}"


def _run(writer) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    query: StreamingQuery = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _added_up(sums: DataFrame, keys: list[str]) -> DataFrame:
    """The sums of all micro-batches together (NULL keys group as values)."""
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in {*keys, "batch"}])


def _aggregate_stream(ctx: StreamContext, job: str, rows: DataFrame, summed: Callable[[DataFrame], DataFrame],
                      keys: list[str], after: Callable[[DataFrame, list], None] | None = None) -> DataFrame:
    """Store the sums that each micro-batch of ``rows`` adds; return those of all batches per key.

    ``summed`` groups rows by ``keys``. With ``after`` the sums are also partitioned by date, and it
    gets all stored sums and the dates of the new ones (a short list: days with new rows).
    """
    path, by = ctx.sums_path(job), ["date", "batch"] if after else ["batch"]
    schema = summed(ctx.spark.createDataFrame([], rows.schema)).withColumn("batch", F.lit(0).cast("bigint")).schema

    def stored() -> DataFrame:
        return read_partitions(ctx.spark, path, schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(summed(batch).withColumn("batch", F.lit(batch_id).cast("bigint")), path, *by)
        if after is not None:
            dates = [r["date"] for r in stored().where(F.col("batch") == batch_id).select("date").distinct().collect()]
            if dates:
                after(stored(), dates)

    _run(rows.writeStream.option("checkpointLocation", ctx.checkpoint(job)).foreachBatch(apply))
    return _added_up(stored(), keys)


# Row-preserving cleaning ----------------------------------------------------------

def stream_clean_events(ctx: StreamContext, raw_name: str, job: str) -> DataFrame:
    """Append cleaned event rows to a file sink; return the cleaned table."""
    cleaned = clean.clean_events(ctx.raw(raw_name))
    _run(cleaned.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", ctx.checkpoint(job))
         .option("path", ctx.sink_path(job)))
    return ctx.spark.read.parquet(ctx.sink_path(job))


# Event counts ---------------------------------------------------------------------

def _dated_events(ctx: StreamContext, *columns: str) -> DataFrame:
    """Impressions and clicks with a known time, told apart by two 0/1 columns."""
    def tagged(name: str, imp: int) -> DataFrame:
        events = clean.clean_events(ctx.raw(name)).where(F.col("event_ts").isNotNull())
        return events.select(F.col("event_date").alias("date"), *columns,
                             F.lit(imp).alias("is_impression"), F.lit(1 - imp).alias("is_click"))
    return tagged("impressions", 1).unionByName(tagged("ad_clicks", 0))


def _event_sums(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda events: events.groupBy(*keys).agg(
        F.sum("is_impression").cast("bigint").alias("impressions"),
        F.sum("is_click").cast("bigint").alias("clicks"))


def stream_daily_campaign_counts(ctx: StreamContext) -> DataFrame:
    """Running impression and click counts per (event date, campaign) from both streams."""
    keys = ["date", "campaign_id"]
    return _aggregate_stream(ctx, "daily_campaign_counts", _dated_events(ctx, "campaign_id"),
                             _event_sums(*keys), keys)


def stream_user_daily_engagement(ctx: StreamContext) -> DataFrame:
    """Per (user, day) impression and click counts; days without an impression are left out."""
    keys = ["user_id", "date"]
    events = _dated_events(ctx, "user_id").where(F.col("user_id").isNotNull())
    state = _aggregate_stream(ctx, "user_daily_engagement", events, _event_sums(*keys), keys)
    return state.where(F.col("impressions") > 0).select(
        "user_id", "date", "impressions",
        F.when(F.col("clicks") > 0, F.col("clicks")).alias("clicks"))


def stream_hourly_campaign_clicks(ctx: StreamContext) -> DataFrame:
    """Clicks and exact distinct clickers per campaign and UTC clock hour.

    State is kept per (campaign, hour, user), which makes the distinct count
    exact; the per-hour result is a small aggregate of that table.
    """
    clicks = clean.clean_events(ctx.raw("ad_clicks")).where(F.col("event_ts").isNotNull())
    keys = ["campaign_id", "window_start", "window_end", "user_id"]

    def per_user(batch: DataFrame) -> DataFrame:
        return (batch.groupBy("campaign_id", F.window("event_ts", "1 hour").alias("w"), "user_id")
                .agg(F.count(F.lit(1)).alias("clicks"))
                .select("campaign_id", F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "user_id", "clicks"))
    state = _aggregate_stream(ctx, "hourly_campaign_clicks", clicks, per_user, keys)
    return (state.groupBy("campaign_id", "window_start", "window_end")
            .agg(F.sum("clicks").alias("clicks"), F.count("user_id").alias("clickers")))


# Orders and spend ---------------------------------------------------------------------

def stream_daily_order_revenue(ctx: StreamContext) -> DataFrame:
    """Per order date: order rows, distinct buyers and revenue from the order stream."""
    orders = clean.clean_orders(ctx.raw("purchases")).where(F.col("order_date").isNotNull())
    orders = orders.withColumnRenamed("order_date", "date")

    def per_user(batch: DataFrame) -> DataFrame:
        return batch.groupBy("date", "user_id").agg(F.count(F.lit(1)).alias("orders"),
                                                    F.sum("revenue_usd").alias("revenue_usd"))
    state = _aggregate_stream(ctx, "daily_order_revenue", orders, per_user, ["date", "user_id"])
    return (state.groupBy("date")
            .agg(F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"),
                 F.sum("revenue_usd").alias("revenue_usd")))


def stream_daily_spend_upsert(ctx: StreamContext) -> DataFrame:
    """Per (date, campaign) spend totals, upserted as spend rows and restatements arrive."""
    spend = clean.clean_daily_spend(ctx.raw("daily_spend"))
    keys = ["date", "campaign_id"]
    return _aggregate_stream(ctx, "daily_spend_upsert", spend,
                             lambda rows: rows.groupBy(*keys).agg(F.sum("spend_usd").alias("spend_usd")), keys)


# Click-order pairing ------------------------------------------------------------------

def _click_order_rows(ctx: StreamContext) -> DataFrame:
    """Clicks and orders in one stream, in the shape that their sums need."""
    clicks, orders = clean.clean_events(ctx.raw("ad_clicks")), clean.clean_orders(ctx.raw("purchases"))
    return running_kpis.keyed_rows("ad_clicks", clicks).unionByName(running_kpis.keyed_rows("purchases", orders))


def stream_same_day_attribution(ctx: StreamContext) -> DataFrame:
    """Same-day attribution kept current as clicks and orders stream in (dated groups only)."""
    path = ctx.sink_path("same_day_attribution")
    result = T.StructType.fromDDL("date date, campaign_id int, orders bigint, revenue_usd double")

    def rebuild(sums: DataFrame, dates: list) -> None:
        # Attribution of a date depends only on that date's clicks and orders.
        known = sums.where(in_values(F.col("date"), [d for d in dates if d is not None]))
        clickers = known.where("kind = 'click'").select("date", "campaign_id", "user_id").distinct()
        revenue = (known.where("kind = 'order' AND user_id IS NOT NULL").groupBy("date", "user_id")
                   .agg(F.sum("amount").alias("revenue_usd")))
        credited = (clickers.join(revenue, ["user_id", "date"], "left").groupBy("date", "campaign_id")
                    .agg(F.count("revenue_usd").alias("orders"), F.sum("revenue_usd").alias("revenue_usd")))
        overwrite_partitions(credited, path, "date")

    _aggregate_stream(ctx, "same_day_attribution", _click_order_rows(ctx), running_kpis.key_sums, running_kpis.KEYS, rebuild)
    return read_partitions(ctx.spark, path, result)


def stream_conversion_labels(ctx: StreamContext) -> DataFrame:
    """Labelled clicks with the batch fan-out, recomputed from per-(user, day) counts.

    A click first seen without an order is relabelled when the order arrives,
    because labels are rebuilt from the counts rather than emitted once.
    """
    keys = ["date", "user_id", "kind"]
    state = _aggregate_stream(ctx, "conversion_labels", _click_order_rows(ctx),
                              lambda rows: rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")), keys)
    n_clicks = state.where("kind = 'click'").select("user_id", "date", F.col("rows").alias("n_clicks"))
    n_orders = (state.where("kind = 'order' AND user_id IS NOT NULL AND date IS NOT NULL")
                .select("user_id", "date", F.col("rows").alias("n_orders")))
    return propensity.fan_out(n_clicks.join(n_orders, ["user_id", "date"], "left"))


def stream_channel_daily_kpis(ctx: StreamContext, campaigns: DataFrame) -> DataFrame:
    """Channel-day KPIs kept current while spend, impressions, clicks and orders stream in.

    Each micro-batch rewrites the dates it touched in the channel-day table, with the rules of the
    batch job; ``campaigns`` is the master table as it is when rows are recomputed. Master rows apply
    to every date, so an edit of them recomputes all dates once, from the sums.
    """
    cleaners = {"daily_spend": clean.clean_daily_spend, "impressions": clean.clean_events,
                "ad_clicks": clean.clean_events, "purchases": clean.clean_orders}
    rows = reduce(DataFrame.unionByName, [running_kpis.keyed_rows(n, c(ctx.raw(n))) for n, c in cleaners.items()])
    path = ctx.sink_path("channel_daily_kpis")

    def rebuild(sums: DataFrame, dates: list) -> None:
        daily = running_kpis.campaign_daily_from_sums(sums.where(in_values(F.col("date"), dates)), campaigns)
        overwrite_partitions(metrics.channel_daily_kpis(daily), path, "date")

    sums = _aggregate_stream(ctx, "channel_daily_kpis", rows, running_kpis.key_sums, running_kpis.KEYS, rebuild)
    schema = metrics.channel_daily_kpis(running_kpis.campaign_daily_from_sums(sums, campaigns)).schema
    row_hash = F.xxhash64(*campaigns.columns)
    fingerprint = campaigns.agg(F.count(F.lit(1)).alias("rows"),
                                F.bit_xor(row_hash).alias("hash_xor"),
                                F.sum(F.pmod(row_hash, F.lit(2147483647))).alias("hash_sum"))
    seen = ctx.store.read("campaigns_fingerprint").first() if ctx.store.exists("campaigns_fingerprint") else None
    current = fingerprint.first()
    if seen != current:
        if seen is not None:
            rebuild(sums, [r["date"] for r in sums.select("date").distinct().collect()])
        ctx.store.write(ctx.spark.createDataFrame([current], fingerprint.schema), "campaigns_fingerprint")
    return read_partitions(ctx.spark, path, schema)


def master_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned campaigns master table (a static table joined to the streams)."""
    return clean.clean_campaigns(read_raw(spark, source_dir, "campaigns"))


# Reference SQL (DuckDB) for the final state of each stream over the whole input.

STREAM_CLEAN_IMPRESSIONS_SQL = CLEAN_IMPRESSIONS_SQL
STREAM_CLEAN_CLICKS_SQL = CLEAN_CLICKS_SQL

STREAM_DAILY_CAMPAIGN_COUNTS_SQL = f"""WITH {SILVER_CTES_SQL},
i AS (SELECT event_date AS date, campaign_id, COUNT(*) AS n FROM impressions_silver
      WHERE event_date IS NOT NULL GROUP BY 1, 2),
c AS (SELECT event_date AS date, campaign_id, COUNT(*) AS n FROM clicks_silver
      WHERE event_date IS NOT NULL GROUP BY 1, 2),
k AS (SELECT date, campaign_id FROM i UNION SELECT date, campaign_id FROM c)
SELECT k.date, k.campaign_id, COALESCE(i.n, 0) AS impressions, COALESCE(c.n, 0) AS clicks
FROM k LEFT JOIN i ON k.date = i.date AND k.campaign_id IS NOT DISTINCT FROM i.campaign_id
       LEFT JOIN c ON k.date = c.date AND k.campaign_id IS NOT DISTINCT FROM c.campaign_id"""

STREAM_HOURLY_CAMPAIGN_CLICKS_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT campaign_id, date_trunc('hour', event_ts) AS window_start,
       date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS clicks, COUNT(DISTINCT user_id) AS clickers
FROM clicks_silver WHERE event_ts IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_DAILY_ORDER_REVENUE_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT order_date AS date, COUNT(*) AS orders, COUNT(DISTINCT user_id) AS buyers,
       SUM(revenue_usd) AS revenue_usd
FROM orders_silver WHERE order_date IS NOT NULL GROUP BY 1"""

STREAM_SAME_DAY_ATTRIBUTION_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM attribution WHERE date IS NOT NULL"

STREAM_CHANNEL_DAILY_KPIS_SQL = CHANNEL_DAILY_KPIS_SQL

STREAM_DAILY_SPEND_UPSERT_SQL = DAILY_CAMPAIGN_SPEND_SQL

STREAM_USER_DAILY_ENGAGEMENT_SQL = (f"SELECT * FROM ({ENGAGEMENT_FEATURES_SQL}) "
                                    "WHERE user_id IS NOT NULL AND date IS NOT NULL")

STREAM_CONVERSION_LABELS_SQL = CONVERSION_LABELS_SQL
