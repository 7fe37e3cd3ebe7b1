"""Batch jobs: raw load, silver and gold refresh, reporting views, CSV exchange.

All jobs write through :class:`adlens.sources.tables.TableStore` to one schema
per delivery folder, whose table and view names stay the same when the folder's
files change. A job stopped at any step leaves each table with its last complete
contents and a rerun produces the same tables as one clean run: nothing is
appended, so nothing can be doubled.

Small per-table reports (row counts and the like) are built from a handful
of scalar results; the data itself never passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.parsing import date_is_bad, event_ts_is_bad, is_valid_money
from adlens.operators import clean, metrics, reports, traffic
from adlens.plans.layers import Layers
from adlens.session import use_utc
from adlens.sources.csv import read_csv, replace_csv
from adlens.sources.raw import read_raw
from adlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from adlens.sources.tables import TableStore, folder_tag, storage_root

T_ = TypeVar("T_")

CAMPAIGN_DAILY_GOLD = "daily_channel_metrics_gold"
CHANNEL_DAILY_GOLD = "channel_daily_gold"

# Silver table -> (raw input, cleaning function, rows kept, rows whose date text did not parse).
# Predicates are built lazily because Column objects need an active session.
SILVER_TABLES = {
    "campaigns_silver": ("campaigns", clean.clean_campaigns, None,
                         lambda: date_is_bad("start_date") | date_is_bad("end_date")),
    "daily_spend_silver": ("daily_spend", clean.clean_daily_spend,
                           lambda: is_valid_money("spend_usd"), lambda: date_is_bad("date")),
    "impressions_silver": ("impressions", clean.clean_impressions, None,
                           lambda: event_ts_is_bad("event_ts")),
    "clicks_silver": ("ad_clicks", clean.clean_clicks, None, lambda: event_ts_is_bad("event_ts")),
    "customers_silver": ("customers", clean.clean_customers, None,
                         lambda: date_is_bad("signup_date")),
    "orders_silver": ("purchases", clean.clean_orders, lambda: is_valid_money("revenue_usd"),
                      lambda: date_is_bad("order_date")),
}

# Reporting view -> its SQL, with the tables that it reads as placeholders.
REPORTING_VIEWS = {
    "vw_channel_kpis": reports.CHANNEL_COST_KPIS_VIEW,
    "vw_campaign_performance": reports.CAMPAIGN_PERFORMANCE_VIEW,
    "vw_ltv_by_cohort": reports.COHORT_LTV_VIEW,
}
VIEW_TABLES = {"campaigns": "campaigns_silver", "customers": "customers_silver", "orders": "orders_silver",
               "campaign_daily": CAMPAIGN_DAILY_GOLD, "channel_daily": CHANNEL_DAILY_GOLD}


def create_reporting_views(spark: SparkSession, schema: str) -> None:
    """Create or replace the reporting views over the tables of a catalog schema."""
    tables = {name: f"{schema}.{stored}" for name, stored in VIEW_TABLES.items()}
    for view, body in REPORTING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{view} AS {body.format(**tables)}")


def dataset_store(spark: SparkSession, source_dir: str) -> TableStore:
    """The table store and catalog schema for the tables derived from one delivery folder."""
    use_utc(spark)
    tag = folder_tag(spark, source_dir)
    return TableStore(spark, f"{storage_root(spark)}/adlens/{tag}", schema=f"adlens_{tag}",
                      inputs=folder_tag(spark, source_dir, with_contents=True))


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def run_concurrently(tasks: list[Callable[[], T_]]) -> list[T_]:
    """Run independent Spark jobs from several threads; results in task order.

    Jobs over different tables do not depend on each other. Submitting them
    together lets the scheduler fill the cluster with the tasks of all of
    them instead of running one small job after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(len(tasks), 6))) as pool:
        return list(pool.map(lambda task: task(), tasks))


class StoredSilver:
    """Cleaned tables read from a store, in the shape the gold operators expect."""

    def __init__(self, store: TableStore):
        self.campaigns = store.read("campaigns_silver")
        self.spend = store.read("daily_spend_silver")
        self.impressions = store.read("impressions_silver")
        self.clicks = store.read("clicks_silver")
        self.customers = store.read("customers_silver")
        self.orders = store.read("orders_silver")


def raw_ingest(store: TableStore, spark: SparkSession, source_dir: str,
               fmt: str = "parquet") -> DataFrame:
    """Store the six raw inputs (Parquet or CSV exports) unchanged, with their declared schemas."""
    def ingest(name: str) -> tuple[str, int]:
        return name, store.write(read_raw(spark, source_dir, name, fmt), name).count()

    rows = run_concurrently([lambda n=name: ingest(n) for name in RAW_TABLES])
    return _report(spark, rows, "table_name string, rows bigint")


def silver_refresh(store: TableStore) -> DataFrame:
    """Store the six cleaned tables from the stored raw tables and report on each.

    ``dropped_rows`` are raw rows the money rule removed; ``unparsed_rows``
    are stored rows whose date or event-time text was present but unreadable.
    """
    spark = store.spark

    def refresh(silver_name: str) -> tuple[str, int, int, int]:
        raw_name, cleaner, keep, unparsed = SILVER_TABLES[silver_name]
        raw = store.read(raw_name)
        store.write(cleaner(raw), silver_name)
        kept = F.lit(True) if keep is None else keep()
        # One pass over the raw table gives all three counts.
        stats = raw.agg(F.count(F.lit(1)).alias("raw"),
                        F.count(F.when(kept, True)).alias("kept"),
                        F.count(F.when(kept & unparsed(), True)).alias("unparsed")).first()
        return silver_name, stats["kept"], stats["raw"] - stats["kept"], stats["unparsed"]

    rows = run_concurrently([lambda n=name: refresh(n) for name in SILVER_TABLES])
    return _report(spark, rows,
                   "table_name string, rows bigint, dropped_rows bigint, unparsed_rows bigint")


def gold_refresh(store: TableStore, silver) -> DataFrame:
    """Store the campaign-day table, then the channel-day table computed from it."""
    campaign_daily = store.write(
        metrics.campaign_daily_kpis(silver.campaigns, silver.spend, silver.impressions,
                                    silver.clicks, silver.orders),
        CAMPAIGN_DAILY_GOLD)
    return store.write(metrics.channel_daily_kpis(campaign_daily), CHANNEL_DAILY_GOLD)


def publish_reporting_views(store: TableStore) -> DataFrame:
    """(Re)publish the three reporting views over the stored tables of the store's schema."""
    spark = store.spark
    create_reporting_views(spark, store.schema)
    rows = run_concurrently([lambda v=view: (v, spark.table(store.qualified(v)).count())
                             for view in REPORTING_VIEWS])
    return _report(spark, rows, "view_name string, rows bigint")


def ensure_reporting_tables(store: TableStore, spark: SparkSession, source_dir: str) -> None:
    """Make sure the tables behind the reporting views hold what the folder's files now give."""
    layers = Layers(spark, source_dir)
    for name, rows in {"campaigns_silver": layers.campaigns, "customers_silver": layers.customers,
                       "orders_silver": layers.orders}.items():
        if not store.is_current(name):
            store.write(rows, name)
    current_channel_daily(store, layers)


def current_campaign_daily(store: TableStore, layers) -> DataFrame:
    """The stored campaign-day table, rebuilt first if the folder's files changed."""
    if not store.is_current(CAMPAIGN_DAILY_GOLD):
        gold_refresh(store, layers)
    return store.read(CAMPAIGN_DAILY_GOLD)


def current_channel_daily(store: TableStore, layers) -> DataFrame:
    """The stored channel-day table, rebuilt first if the folder's files changed."""
    if not (store.is_current(CAMPAIGN_DAILY_GOLD) and store.is_current(CHANNEL_DAILY_GOLD)):
        gold_refresh(store, layers)
    return store.read(CHANNEL_DAILY_GOLD)


def published_view(spark: SparkSession, source_dir: str, view: str) -> DataFrame:
    """A reporting view over the stored tables of ``source_dir``, published if needed."""
    store = dataset_store(spark, source_dir)
    ensure_reporting_tables(store, spark, source_dir)
    qualified = store.qualified(view)
    if not spark.catalog.tableExists(qualified):
        publish_reporting_views(store)
    return spark.table(qualified)


def full_refresh(spark: SparkSession, source_dir: str, store: TableStore, fmt: str = "parquet") -> DataFrame:
    """Raw load, cleaning, gold tables and reporting views; returns the stored channel-day table."""
    raw_ingest(store, spark, source_dir, fmt)
    silver_refresh(store)
    gold_refresh(store, StoredSilver(store))
    publish_reporting_views(store)
    return store.read(CHANNEL_DAILY_GOLD)


def traffic_refresh(store: TableStore, checked: DataFrame) -> DataFrame:
    """Store valid events and, with their reason, rejected ones; return the report over both.

    ``checked`` is stored first, so the three tables and the report come from one pass over the events.
    """
    checked = store.write(checked, "traffic_checked")
    valid = checked.where("NOT automated").drop("copies", "automated")
    run_concurrently([
        lambda: store.write(clean.clean_impressions(valid.where("NOT is_click")), "valid_impressions"),
        lambda: store.write(clean.clean_clicks(valid.where("is_click")), "valid_clicks"),
        lambda: store.write(traffic.rejected_events(checked), "rejected_traffic")])
    return traffic.traffic_report(checked)


# CSV exchange ----------------------------------------------------------------

CHANNEL_DAILY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("spend_usd", T.DoubleType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("ctr", T.DoubleType()),
    T.StructField("revenue_usd", T.DoubleType()),
    T.StructField("cvr_estimate", T.DoubleType()),
    T.StructField("roas", T.DoubleType()),
])


def gold_csv_export(store: TableStore, channel_daily: DataFrame) -> DataFrame:
    """Write the channel-day KPI rows as a CSV folder with a header; return them read back."""
    path = store.table_dir(f"{CHANNEL_DAILY_GOLD}_csv")
    replace_csv(channel_daily, path)
    return read_csv(store.spark, path, CHANNEL_DAILY_SCHEMA)


def _empty_as_null(df: DataFrame) -> DataFrame:
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c != "", c)
        cols.append(c.alias(field.name))
    return df.select(cols)


# Groups of rows, by a hash, whose contents are compared as a whole first.
ROW_GROUPS = 4096


def _row_group(df: DataFrame) -> Column:
    return F.pmod(F.xxhash64(*df.columns), F.lit(ROW_GROUPS))


def _group_sums(df: DataFrame) -> dict[int, tuple]:
    """Group number -> row count and sums of two 64-bit hashes of its rows, each summed in halves.

    A hash passes over NULLs, so each column's NULL flag is hashed as well.
    """
    parts = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    halves = [F.sum(half) for seed in (1, 2) for h in [F.xxhash64(F.lit(seed), *parts)]
              for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    return {row[0]: tuple(row)[1:] for row in df.groupBy(_row_group(df)).agg(F.count(F.lit(1)), *halves).collect()}


def compare_rows(a: DataFrame, b: DataFrame) -> tuple[int, int, int]:
    """Rows of ``a``, rows of ``b``, and the size of their multiset difference in both directions.

    Only groups of rows whose counts or hash sums differ have their rows shuffled and compared, so
    tables that agree are read once each and never moved.
    """
    left, right = run_concurrently([lambda: _group_sums(a), lambda: _group_sums(b)])
    differing = [group for group in left.keys() | right.keys() if left.get(group) != right.get(group)]
    mismatched = 0
    if differing:
        both = a.where(_row_group(a).isin(differing)).withColumn("_n", F.lit(1)).unionAll(
            b.where(_row_group(b).isin(differing)).withColumn("_n", F.lit(-1)))
        mismatched = both.groupBy(*a.columns).agg(F.abs(F.sum("_n")).alias("_n")).agg(F.sum("_n")).first()[0]
    return sum(x[0] for x in left.values()), sum(x[0] for x in right.values()), mismatched


def raw_csv_roundtrip(store: TableStore, spark: SparkSession, source_dir: str) -> DataFrame:
    """Export each raw input as CSV, read it back with its declared schema, count differences.

    ``mismatched_rows`` is the size of the multiset difference in both
    directions, with empty text counted as NULL.
    """
    def roundtrip(name: str) -> tuple[str, int, int, int]:
        original = read_raw(spark, source_dir, name)
        path = store.table_dir(f"{name}_csv")
        replace_csv(original, path)
        back = read_csv(spark, path, RAW_SCHEMAS[name])
        return name, *compare_rows(_empty_as_null(original), _empty_as_null(back))

    rows = run_concurrently([lambda n=name: roundtrip(n) for name in RAW_TABLES])
    return _report(spark, rows,
                   "table_name string, rows_written bigint, rows_read bigint, mismatched_rows bigint")
