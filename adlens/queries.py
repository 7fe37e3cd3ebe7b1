"""Named reports and jobs over one delivery folder of raw advertising inputs.

Each function takes a SparkSession and the folder holding the six raw inputs
(``campaigns``, ``daily_spend``, ``customers``, ``purchases``,
``impressions``, ``ad_clicks`` as ``<name>.parquet``) and returns a
DataFrame. Reports are lazy plans; those over the KPI tables read the stored
ones, which are rebuilt first if the folder's files changed. Jobs that must
store tables write them under the session's shared storage folder (see
``adlens.sources.tables.storage_root``) and return what they stored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import (alerts, attribution, audience, audits, customer_value, explore, forecast,
                              mix_model, models, performance, propensity, retargeting, traffic)
from adlens.plans import batch, training
from adlens.plans.incremental import LiveWarehouse
from adlens.plans.layers import Layers
from adlens.session import use_utc
from adlens.streaming import jobs as streams
from adlens.sources.raw import read_raw
from adlens.sources.schemas import RAW_TABLES


# Silver -------------------------------------------------------------------

def clean_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).campaigns


def clean_daily_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).spend


def clean_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).impressions


def clean_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).clicks


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).customers


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).orders


# Gold building blocks ------------------------------------------------------


def same_day_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).attribution


def campaign_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).activity


def campaign_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign-day KPIs, stored as the campaign-day gold table and read back."""
    layers = Layers(spark, source_dir)
    return batch.dataset_store(spark, source_dir).write(layers.campaign_daily,
                                                        batch.CAMPAIGN_DAILY_GOLD)


def channel_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel-day KPIs from the stored campaign-day table, stored and read back."""
    return gold_refresh(spark, source_dir)


def _stored_channel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.current_channel_daily(batch.dataset_store(spark, source_dir), Layers(spark, source_dir))


def _stored_campaign_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.current_campaign_daily(batch.dataset_store(spark, source_dir), Layers(spark, source_dir))


# Exploration ---------------------------------------------------------------

def channel_daily_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.channel_daily_sorted(_stored_channel_daily(spark, source_dir))


def completeness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.completeness_profile(_stored_channel_daily(spark, source_dir))


def channel_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.channel_summary(_stored_channel_daily(spark, source_dir))


def daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.daily_totals(_stored_channel_daily(spark, source_dir))


def revenue_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.revenue_moving_average(daily_totals(spark, source_dir))


def channel_revenue_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.channel_revenue_moving_average(_stored_channel_daily(spark, source_dir))


def weekly_channel_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.weekly_channel_trend(_stored_channel_daily(spark, source_dir))


def weekday_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.weekday_seasonality(daily_totals(spark, source_dir))


def spend_revenue_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.spend_revenue_correlation(daily_totals(spark, source_dir))


def recent_channel_totals(spark: SparkSession, source_dir: str,
                          as_of: _dt.date | str | None = None) -> DataFrame:
    return explore.recent_channel_totals(_stored_channel_daily(spark, source_dir), as_of=as_of)


def recent_channel_share(spark: SparkSession, source_dir: str,
                         as_of: _dt.date | str | None = None) -> DataFrame:
    return explore.recent_channel_share(_stored_channel_daily(spark, source_dir), as_of=as_of)


# Reporting views -----------------------------------------------------------

def channel_cost_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel cost KPIs, published as the view ``vw_channel_kpis`` over stored tables."""
    return batch.published_view(spark, source_dir, "vw_channel_kpis")


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign performance, published as the view ``vw_campaign_performance``."""
    return batch.published_view(spark, source_dir, "vw_campaign_performance")


def cohort_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort LTV, published as the view ``vw_ltv_by_cohort``, newest week first."""
    return batch.published_view(spark, source_dir, "vw_ltv_by_cohort")


# Stored-table jobs -----------------------------------------------------------

def raw_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.raw_ingest(batch.dataset_store(spark, source_dir), spark, source_dir)


def silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    store = batch.dataset_store(spark, source_dir)
    batch.raw_ingest(store, spark, source_dir)
    return batch.silver_refresh(store)


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    store = batch.dataset_store(spark, source_dir)
    return batch.gold_refresh(store, Layers(spark, source_dir))


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.full_refresh(spark, source_dir, batch.dataset_store(spark, source_dir))


def publish_reporting_views(spark: SparkSession, source_dir: str) -> DataFrame:
    store = batch.dataset_store(spark, source_dir)
    batch.ensure_reporting_tables(store, spark, source_dir)
    return batch.publish_reporting_views(store)


def gold_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the incrementally maintained gold tables up to date with the folder's files."""
    return LiveWarehouse(spark, source_dir).run()


def gold_incremental_refresh_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brings the incremental gold tables up to date, then lists what each refresh redid."""
    job = LiveWarehouse(spark, source_dir)
    job.run()
    return job.refresh_log().drop("last_batches")


def live_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Takes in new files, then lists every live table and view with its rows, spend and revenue."""
    job = LiveWarehouse(spark, source_dir)
    job.run()
    return job.contents()


def csv_delivery_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full refresh of a delivery whose six inputs are CSV files or folders with header lines."""
    return batch.full_refresh(spark, source_dir, batch.dataset_store(spark, source_dir), fmt="csv")


def gold_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    store = batch.dataset_store(spark, source_dir)
    return batch.gold_csv_export(store, _stored_channel_daily(spark, source_dir))


def raw_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.raw_csv_roundtrip(batch.dataset_store(spark, source_dir), spark, source_dir)


# Raw-data audits --------------------------------------------------------------

def _raw_tables(spark: SparkSession, source_dir: str) -> dict:
    use_utc(spark)
    return {name: read_raw(spark, source_dir, name) for name in RAW_TABLES}


def raw_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.raw_quality_profile(_raw_tables(spark, source_dir))


def duplicate_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_row_audit(_raw_tables(spark, source_dir))


def referential_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.referential_integrity_audit(_raw_tables(spark, source_dir))


# Propensity inputs ------------------------------------------------------------

def conversion_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return propensity.conversion_labels(layers.clicks, layers.orders)


def engagement_features(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return propensity.engagement_features(layers.impressions, layers.clicks)


def propensity_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return propensity.propensity_training_set(layers.impressions, layers.clicks, layers.orders)


# Audience -----------------------------------------------------------------------

def campaign_reach_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return audience.campaign_reach_frequency(Layers(spark, source_dir).impressions)


def frequency_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return audience.frequency_distribution(Layers(spark, source_dir).impressions)


def hourly_traffic_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return audience.hourly_traffic_profile(layers.impressions, layers.clicks)


def device_country_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return audience.device_country_kpis(layers.impressions, layers.clicks)


def placement_device_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return audience.placement_device_kpis(layers.impressions, layers.clicks)


def frequency_conversion_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return audience.frequency_conversion_curve(layers.impressions, layers.orders)


def approx_daily_campaign_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return audience.approx_daily_campaign_reach(Layers(spark, source_dir).impressions)


def approx_channel_weekly_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return audience.approx_channel_weekly_reach(layers.campaigns, layers.impressions, layers.clicks)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return audience.approx_order_value_quantiles(Layers(spark, source_dir).orders)


def frequent_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    return audience.frequent_campaigns(Layers(spark, source_dir).impressions)


# Performance, attribution checks, budgets, cohorts ----------------------------------

def campaign_lifetime_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return performance.campaign_lifetime_totals(layers.campaigns, layers.spend, layers.impressions,
                                                layers.clicks, layers.orders)


def top_campaigns_by_roas(spark: SparkSession, source_dir: str) -> DataFrame:
    return performance.top_campaigns_by_roas(campaign_lifetime_totals(spark, source_dir))


def attribution_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return performance.attribution_reconciliation(layers.orders, layers.clicks, daily_totals(spark, source_dir))


def unattributed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return performance.unattributed_orders(layers.orders, layers.clicks)


def multi_campaign_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return performance.multi_campaign_credit(layers.clicks, layers.orders)


def attribution_window_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return performance.attribution_window_comparison(layers.clicks, layers.orders)


def campaign_budget_pacing(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return performance.campaign_budget_pacing(layers.campaigns, layers.spend)


def campaign_budget_overrun(spark: SparkSession, source_dir: str) -> DataFrame:
    return performance.campaign_budget_overrun(campaign_budget_pacing(spark, source_dir))


def spend_outside_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return performance.spend_outside_flight(layers.campaigns, layers.spend)


def kpi_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return performance.kpi_rollup(_stored_campaign_daily(spark, source_dir))


def channel_ltv_to_cac(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return performance.channel_ltv_to_cac(layers.campaigns, layers.spend, layers.customers,
                                          layers.orders)


def signup_to_first_order_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return performance.signup_to_first_order_lag(layers.customers, layers.orders)


def cohort_weekly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return performance.cohort_weekly_revenue(layers.customers, layers.orders)


def channel_weekly_cac(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return performance.channel_weekly_cac(layers.campaigns, layers.spend, layers.customers)


# Attribution that adds up, spend effects and customer value ---------------------------

def multi_touch_attribution(spark: SparkSession, source_dir: str, lookback_days: int = 7) -> DataFrame:
    layers = Layers(spark, source_dir)
    return attribution.multi_touch_attribution(layers.clicks, layers.orders, lookback_days)


def data_driven_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return attribution.data_driven_attribution(layers.campaigns, layers.clicks, layers.orders)


def marketing_mix_model(spark: SparkSession, source_dir: str, decay: float = 0.5) -> DataFrame:
    layers = Layers(spark, source_dir)
    return mix_model.marketing_mix_model(layers.campaigns, layers.spend, layers.orders, decay)


def customer_value_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return customer_value.customer_value_forecast(layers.customers, layers.orders, layers.impressions, layers.clicks)


def kpi_anomaly_alerts(spark: SparkSession, source_dir: str, days: int = 14, spreads: float = 3.0) -> DataFrame:
    return alerts.kpi_anomaly_alerts(_stored_channel_daily(spark, source_dir), days, spreads)


def cross_channel_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return audience.cross_channel_reach(layers.campaigns, layers.impressions, layers.clicks, layers.orders)


def invalid_traffic_filter(spark: SparkSession, source_dir: str, min_impressions: int = 500,
                           max_ctr: float = 0.01) -> DataFrame:
    """Stores valid and rejected ad events and reports their numbers per date and campaign."""
    raw, store = _raw_tables(spark, source_dir), batch.dataset_store(spark, source_dir)
    events = raw["impressions"], raw["ad_clicks"]
    automated = store.write(traffic.automated_users(*events, min_impressions, max_ctr), "automated_users")
    return batch.traffic_refresh(store, traffic.marked_events(*events, automated))


# Forecasts ------------------------------------------------------------------------

def revenue_forecast(spark: SparkSession, source_dir: str,
                     as_of: _dt.date | str | None = None) -> DataFrame:
    return forecast.revenue_forecast(daily_totals(spark, source_dir), as_of=as_of)


def channel_revenue_forecast(spark: SparkSession, source_dir: str,
                             as_of: _dt.date | str | None = None) -> DataFrame:
    return forecast.channel_revenue_forecast(_stored_channel_daily(spark, source_dir), as_of=as_of)


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_backtest(daily_totals(spark, source_dir))


def channel_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.channel_forecast_backtest(_stored_channel_daily(spark, source_dir))


# Propensity models ------------------------------------------------------------------

def propensity_model_search(spark: SparkSession, source_dir: str,
                            timeout_minutes: float = 10.0) -> DataFrame:
    """Trials of the time-boxed search; the best model is saved under the dataset's store."""
    store = batch.dataset_store(spark, source_dir)
    return training.run_model_search(store, Layers(spark, source_dir), timeout_minutes).trials


def propensity_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores every training row with the saved best model, reloaded from its path."""
    store = batch.dataset_store(spark, source_dir)
    layers = Layers(spark, source_dir)
    model = training.ensure_model(store, layers)
    return models.score(model, training.training_set(store, layers))


def retargeting_audience(spark: SparkSession, source_dir: str, as_of: _dt.date | str | None = None,
                         days: int = 14) -> DataFrame:
    """Users to address again, with the saved model's conversion probability."""
    layers = Layers(spark, source_dir)
    model = training.ensure_model(batch.dataset_store(spark, source_dir), layers)
    audience_rows = retargeting.recent_clickers(layers.impressions, layers.clicks, layers.orders, as_of, days)
    return retargeting.retargeting_audience(audience_rows, model)


def propensity_logistic_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.logistic_coefficients(propensity_training_set(spark, source_dir))


def propensity_training_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = batch.dataset_store(spark, source_dir)
    return training.propensity_training_job(store, Layers(spark, source_dir))


# Streaming jobs (run until the available input is processed; restartable) ----------

def stream_clean_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_clean_events(streams.StreamContext(spark, source_dir), "impressions",
                                       "clean_impressions")


def stream_clean_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_clean_events(streams.StreamContext(spark, source_dir), "ad_clicks",
                                       "clean_clicks")


def stream_daily_campaign_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_daily_campaign_counts(streams.StreamContext(spark, source_dir))


def stream_hourly_campaign_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_hourly_campaign_clicks(streams.StreamContext(spark, source_dir))


def stream_same_day_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_same_day_attribution(streams.StreamContext(spark, source_dir))


def stream_channel_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = streams.StreamContext(spark, source_dir)
    return streams.stream_channel_daily_kpis(ctx, streams.master_campaigns(spark, source_dir))


def stream_daily_spend_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_daily_spend_upsert(streams.StreamContext(spark, source_dir))


def stream_user_daily_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_user_daily_engagement(streams.StreamContext(spark, source_dir))


def stream_daily_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_daily_order_revenue(streams.StreamContext(spark, source_dir))


def stream_conversion_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_conversion_labels(streams.StreamContext(spark, source_dir))
