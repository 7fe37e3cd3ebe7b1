"""A warehouse that stays current while raw rows keep arriving.

The six raw inputs are read as file streams. Each micro-batch is cleaned and stored as a partition
named by its batch id, beside the sums that the KPIs need of it; a replayed batch replaces its own
partitions, so a restart after a stop neither loses nor doubles rows. When the streams have caught
up, the KPI tables are rewritten for the dates on which sums or campaigns are new. A log remembers
up to which batch of each input that was done.

All results have fixed SQL names in one schema: the cleaned tables, the campaign-day and channel-day
KPI tables and the reporting views. The names are views over the stored partitions, so queries see
new rows without anything being republished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adlens.operators import metrics
from adlens.operators.running_kpis import campaign_daily_from_sums, key_sums, keyed_rows
from adlens.plans.batch import (CAMPAIGN_DAILY_GOLD, CHANNEL_DAILY_GOLD, REPORTING_VIEWS, SILVER_TABLES,
                                create_reporting_views, run_concurrently)
from adlens.session import use_utc
from adlens.sources.raw import raw_path
from adlens.sources.schemas import RAW_SCHEMAS
from adlens.sources.tables import (folder_tag, in_values, overwrite_batch, overwrite_partitions, read_partitions,
                                   storage_root)

#: Raw input -> cleaned table.
CLEANED = {raw: silver for silver, (raw, *_) in SILVER_TABLES.items()}
#: Raw inputs whose rows fall on dates.
DATED = ("daily_spend", "impressions", "ad_clicks", "purchases")
LOG = (
    "batch_id bigint, dates_recomputed int, first_date date, last_date date, undated_recomputed boolean, "
    "campaigns_changed int, new_spend_rows bigint, new_impression_rows bigint, new_click_rows bigint, "
    "new_order_rows bigint, new_campaign_rows bigint, last_batches map<string,bigint>")


class LiveWarehouse:
    """Cleaned tables, KPI tables and views of one delivery folder, kept current as files arrive."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None,
                 max_files_per_trigger: int | None = None):
        use_utc(spark)
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.root = (root or f"{storage_root(spark)}/adlens/{folder_tag(spark, source_dir)}/live").rstrip("/")
        self.schema = f"adlens_live_{folder_tag(spark, source_dir)}"
        self.max_files_per_trigger = max_files_per_trigger

    def _stored(self, name: str, schema: T.StructType) -> DataFrame:
        return read_partitions(self.spark, f"{self.root}/{name}", schema)

    def _cleaned(self, raw: str) -> DataFrame:
        """Cleaned rows of a raw input with their ``batch``."""
        _, cleaner, *_ = SILVER_TABLES[CLEANED[raw]]
        columns = cleaner(self.spark.createDataFrame([], RAW_SCHEMAS[raw])).schema
        return self._stored(CLEANED[raw], T.StructType([*columns.fields, T.StructField("batch", T.LongType())]))

    def _sums(self) -> DataFrame:
        """Sums of all dated inputs per key, ``source`` and ``batch``."""
        columns = key_sums(keyed_rows("daily_spend", self._cleaned("daily_spend").limit(0))).schema
        return self._stored("sums", T.StructType(
            [*columns.fields, T.StructField("source", T.StringType()), T.StructField("batch", T.LongType())]))

    # Arriving rows ---------------------------------------------------------------------

    def _follow(self, raw: str) -> StreamingQuery:
        """Start the stream of one raw input; it ends when all files present have been read."""
        _, cleaner, *_ = SILVER_TABLES[CLEANED[raw]]
        reader = self.spark.readStream.schema(RAW_SCHEMAS[raw])
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)

        def store(rows: DataFrame, batch_id: int) -> None:
            overwrite_batch(rows, f"{self.root}/{CLEANED[raw]}", batch_id)
            if raw in DATED:
                new = key_sums(keyed_rows(raw, self._cleaned(raw).where(F.col("batch") == batch_id)))
                overwrite_partitions(new.withColumns({"source": F.lit(raw), "batch": F.lit(batch_id).cast("bigint")}),
                                     f"{self.root}/sums", "date", "source", "batch")

        return (cleaner(reader.parquet(raw_path(self.source_dir, raw))).writeStream.foreachBatch(store)
                .option("checkpointLocation", f"{self.root}/checkpoints/{raw}")
                .trigger(availableNow=True).start())

    def run(self) -> DataFrame:
        """Take in every raw file not yet read and bring all tables up to date; return the channel-day table."""
        for stream in [self._follow(raw) for raw in RAW_SCHEMAS]:
            stream.awaitTermination()
        self._refresh_kpis()
        self._publish()
        return self.spark.table(f"{self.schema}.{CHANNEL_DAILY_GOLD}")

    # KPI tables ------------------------------------------------------------------------

    def _refresh_kpis(self) -> None:
        done = self.refresh_log().orderBy(F.desc("batch_id")).first()
        before = dict(done.last_batches) if done else {}

        def new(raw: str) -> tuple[int, int | None]:
            rows = self._cleaned(raw).where(F.col("batch") > before.get(raw, -1))
            return rows.agg(F.count(F.lit(1)), F.max("batch")).first()

        arrived = dict(zip(RAW_SCHEMAS, run_concurrently([lambda raw=raw: new(raw) for raw in RAW_SCHEMAS])))
        if done and not any(last is not None for _, last in arrived.values()):
            return
        sums, campaigns = self._sums(), self._cleaned("campaigns")
        fresh = F.lit(False)
        for raw in DATED:
            fresh = fresh | ((F.col("source") == raw) & (F.col("batch") > before.get(raw, -1)))
        edited = campaigns.where(F.col("batch") > before.get("campaigns", -1)).select("campaign_id").distinct()
        relabelled = sums.select("date", "campaign_id").distinct().join(edited, "campaign_id", "left_semi")
        touched = sums.where(fresh).select("date").unionByName(relabelled.select("date")).distinct()
        dates = [r["date"] for r in touched.collect()]  # calendar days
        if dates:
            daily = campaign_daily_from_sums(sums.where(in_values(F.col("date"), dates)), campaigns)
            overwrite_partitions(daily, f"{self.root}/{CAMPAIGN_DAILY_GOLD}", "date")
            again = self._stored(CAMPAIGN_DAILY_GOLD, daily.schema).where(in_values(F.col("date"), dates))
            overwrite_partitions(metrics.channel_daily_kpis(again), f"{self.root}/{CHANNEL_DAILY_GOLD}", "date")
        known = sorted(d for d in dates if d is not None)
        counts = [arrived[raw][0] for raw in (*DATED, "campaigns")]
        last = before | {raw: batch for raw, (_, batch) in arrived.items() if batch is not None}
        row = (done.batch_id + 1 if done else 0, len(dates), known[0] if known else None, known[-1] if known else None,
               None in dates, edited.count(), *counts, last)
        overwrite_partitions(self.spark.createDataFrame([row], LOG), f"{self.root}/refresh_log", "batch_id")

    def refresh_log(self) -> DataFrame:
        """One row per refresh that found new rows: what arrived and which dates it recomputed."""
        return self._stored("refresh_log", T.StructType.fromDDL(LOG)).orderBy("batch_id")

    # SQL names -------------------------------------------------------------------------

    def _publish(self) -> None:
        """Make sure that every table and view has its name in the schema."""
        spark, schema = self.spark, self.schema
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        campaigns = self._cleaned("campaigns")
        daily = campaign_daily_from_sums(self._sums(), campaigns)
        tables = {CLEANED[raw]: self._cleaned(raw).drop("batch").schema for raw in RAW_SCHEMAS}
        tables |= {CAMPAIGN_DAILY_GOLD: daily.schema, CHANNEL_DAILY_GOLD: metrics.channel_daily_kpis(daily).schema}
        for name, columns in tables.items():
            listed = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in columns)
            stored = f"parquet.`{self.root}/{name}`"
            if self._stored(name, columns).isEmpty():  # no file tells the columns yet
                nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in columns)
                stored = f"(SELECT {nulls}) WHERE false"
            spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT {listed} FROM {stored}")
        create_reporting_views(spark, schema)

    def contents(self) -> DataFrame:
        """Row count, spend and revenue of every table and view, read by name."""
        def summary(name: str) -> DataFrame:
            rows = self.spark.table(f"{self.schema}.{name}")
            totals = [(F.sum(c) if c in rows.columns else F.lit(None)).cast("double").alias(c) for c in ("spend_usd", "revenue_usd")]
            return rows.agg(F.count(F.lit(1)).alias("rows"), *totals).select(F.lit(name).alias("table_name"), "*")

        names = [*CLEANED.values(), CAMPAIGN_DAILY_GOLD, CHANNEL_DAILY_GOLD, *REPORTING_VIEWS]
        result = summary(names[0])
        for name in names[1:]:
            result = result.unionByName(summary(name))
        return result
