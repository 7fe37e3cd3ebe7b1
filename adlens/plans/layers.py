"""Lazily composed raw, silver and gold DataFrames for one delivery folder.

Nothing here runs a job: each attribute is a DataFrame whose plan Catalyst
optimises as a whole when a report or a write finally acts on it. Reports
that need several layers therefore share one plan instead of materialising
intermediate tables, and the stored-table jobs in ``adlens.plans.batch``
write the same DataFrames.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import clean, explore, metrics
from adlens.session import use_utc
from adlens.sources.raw import RawInputs


class Layers:
    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        use_utc(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.raw = RawInputs(spark, source_dir, fmt)

    # silver
    @cached_property
    def campaigns(self) -> DataFrame:
        return clean.clean_campaigns(self.raw.campaigns)

    @cached_property
    def spend(self) -> DataFrame:
        return clean.clean_daily_spend(self.raw.daily_spend)

    @cached_property
    def impressions(self) -> DataFrame:
        return clean.clean_impressions(self.raw.impressions)

    @cached_property
    def clicks(self) -> DataFrame:
        return clean.clean_clicks(self.raw.ad_clicks)

    @cached_property
    def customers(self) -> DataFrame:
        return clean.clean_customers(self.raw.customers)

    @cached_property
    def orders(self) -> DataFrame:
        return clean.clean_orders(self.raw.purchases)

    # gold
    @cached_property
    def campaign_daily(self) -> DataFrame:
        return metrics.campaign_daily_kpis(self.campaigns, self.spend, self.impressions,
                                           self.clicks, self.orders)

    @cached_property
    def channel_daily(self) -> DataFrame:
        return metrics.channel_daily_kpis(self.campaign_daily)

    @cached_property
    def daily_totals(self) -> DataFrame:
        return explore.daily_totals(self.channel_daily)

    @cached_property
    def activity(self) -> DataFrame:
        return metrics.campaign_activity(self.spend, self.impressions, self.clicks)

    @cached_property
    def attribution(self) -> DataFrame:
        return metrics.same_day_attribution(self.clicks, self.orders)
