"""adlens: marketing analytics on Apache Spark.

Loads raw advertising exports (campaigns, daily spend, impressions, ad clicks,
customers, purchases), cleans them into typed silver tables, credits order
revenue to same-day ad clicks, builds campaign-day and channel-day KPI gold
tables, and offers reports, audits, forecasts, a conversion propensity model
and streaming variants of the main jobs.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one logical plan per report and can prune columns, push filters into the
Parquet scan and combine aggregates before shuffling.
"""

__version__ = "0.1.0"
