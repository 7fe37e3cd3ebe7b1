"""Streaming jobs end with the batch results, across micro-batches, restarts and late rows."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from adlens import queries
from adlens.streaming import jobs as streams
from tests.conftest import data_dir
from tests.oracle import assert_same

STREAM_CASES = [
    ("stream_clean_impressions", streams.STREAM_CLEAN_IMPRESSIONS_SQL),
    ("stream_clean_clicks", streams.STREAM_CLEAN_CLICKS_SQL),
    ("stream_daily_campaign_counts", streams.STREAM_DAILY_CAMPAIGN_COUNTS_SQL),
    ("stream_hourly_campaign_clicks", streams.STREAM_HOURLY_CAMPAIGN_CLICKS_SQL),
    ("stream_same_day_attribution", streams.STREAM_SAME_DAY_ATTRIBUTION_SQL),
    ("stream_channel_daily_kpis", streams.STREAM_CHANNEL_DAILY_KPIS_SQL),
    ("stream_daily_spend_upsert", streams.STREAM_DAILY_SPEND_UPSERT_SQL),
    ("stream_user_daily_engagement", streams.STREAM_USER_DAILY_ENGAGEMENT_SQL),
    ("stream_daily_order_revenue", streams.STREAM_DAILY_ORDER_REVENUE_SQL),
    ("stream_conversion_labels", streams.STREAM_CONVERSION_LABELS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_final_state_matches_batch(spark, scale, name, sql):
    folder = data_dir(scale)
    first = getattr(queries, name)(spark, folder)
    assert_same(first, sql, folder)
    # A second run resumes from the checkpoint: nothing is read twice.
    assert_same(getattr(queries, name)(spark, folder), sql, folder)


def _deliver(src: str, dst: str, part: int, parts: int) -> None:
    """Copy the part-th slice, in arrival (file) order, of each input into the delivery folder."""
    for name in ("campaigns", "daily_spend", "customers", "purchases", "impressions", "ad_clicks"):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        if name == "campaigns":
            if part == 0:
                pq.write_table(table, os.path.join(dst, f"{name}.parquet"))
            continue
        n = table.num_rows
        lo, hi = n * part // parts, n * (part + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(dst, f"{name}_{part:03d}.parquet"))


STREAM_CONTEXT_CASES = [
    ("daily_campaign_counts", streams.STREAM_DAILY_CAMPAIGN_COUNTS_SQL,
     lambda ctx: streams.stream_daily_campaign_counts(ctx)),
    ("hourly_campaign_clicks", streams.STREAM_HOURLY_CAMPAIGN_CLICKS_SQL,
     lambda ctx: streams.stream_hourly_campaign_clicks(ctx)),
    ("same_day_attribution", streams.STREAM_SAME_DAY_ATTRIBUTION_SQL,
     lambda ctx: streams.stream_same_day_attribution(ctx)),
    ("conversion_labels", streams.STREAM_CONVERSION_LABELS_SQL,
     lambda ctx: streams.stream_conversion_labels(ctx)),
    ("channel_daily_kpis", streams.STREAM_CHANNEL_DAILY_KPIS_SQL,
     lambda ctx: streams.stream_channel_daily_kpis(
         ctx, streams.master_campaigns(ctx.spark, ctx.source_dir))),
    ("user_daily_engagement", streams.STREAM_USER_DAILY_ENGAGEMENT_SQL,
     lambda ctx: streams.stream_user_daily_engagement(ctx)),
    ("daily_order_revenue", streams.STREAM_DAILY_ORDER_REVENUE_SQL,
     lambda ctx: streams.stream_daily_order_revenue(ctx)),
    ("clean_impressions", streams.STREAM_CLEAN_IMPRESSIONS_SQL,
     lambda ctx: streams.stream_clean_events(ctx, "impressions", "clean_impressions")),
]


@pytest.mark.parametrize("job,sql,run", STREAM_CONTEXT_CASES, ids=[c[0] for c in STREAM_CONTEXT_CASES])
def test_rows_arriving_in_parts_with_restarts(spark, job, sql, run):
    """Rows (with NULLs, repeats and events up to 72 hours late) arrive in three deliveries;
    the job restarts after each and ends equal to the batch answer over everything delivered."""
    src = data_dir("sf0.01")
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in range(3):
        _deliver(src, dst, part, 3)
        ctx = streams.StreamContext(spark, dst, root=state, max_files_per_trigger=1)
        out = run(ctx)
    assert_same(out, sql, dst)


def test_replayed_batches_replace_their_partition(spark, tmp_path):
    """A batch that is written again counts once; other partitions, NULL ones too, keep their rows."""
    from adlens.sources.tables import in_values, overwrite_partitions, read_partitions
    path, schema = str(tmp_path / "sums"), "v bigint, d string, batch bigint"
    empty = spark.createDataFrame([], schema)
    assert read_partitions(spark, path, empty.schema).count() == 0
    for batch, rows in ((0, [(1, "a"), (2, None)]), (1, [(3, "a")]), (1, [(3, "a")]), (0, [(1, "a"), (2, None)])):
        overwrite_partitions(spark.createDataFrame([(*r, batch) for r in rows], schema), path, "d", "batch")
    stored = read_partitions(spark, path, empty.schema)
    assert sorted(r.v for r in stored.collect()) == [1, 2, 3]
    assert [r.v for r in stored.where(in_values(stored.d, [None])).collect()] == [2]
    assert stored.where(in_values(stored.d, [])).count() == 0 and stored.where(in_values(stored.d, ["a", None])).count() == 3


def test_a_batch_is_stored_without_a_shuffle(spark, tmp_path):
    from adlens.sources.tables import overwrite_batch, read_partitions
    path, sc = str(tmp_path / "rows"), spark.sparkContext
    sc.setJobGroup("store batches", "")
    for batch, count in ((0, 5), (1, 7), (1, 7)):  # the second batch comes again
        overwrite_batch(spark.range(0, count, 1, 3), path, batch)
    jobs = [sc.statusTracker().getJobInfo(i) for i in sc.statusTracker().getJobIdsForGroup("store batches")]
    sc.setJobGroup("tests", "")
    assert len(jobs) == 3 and all(len(job.stageIds) == 1 for job in jobs)
    stored = read_partitions(spark, path, spark.range(1).selectExpr("id", "id AS batch").schema)
    assert {r.batch: r["count"] for r in stored.groupBy("batch").count().collect()} == {0: 5, 1: 7}


def test_rows_count_however_late(spark, tmp_path):
    """A click ten days and an order thirty days behind the rest still count after a restart (made-up rows)."""
    folder, state = tmp_path / "in", str(tmp_path / "state")
    folder.mkdir()
    event = {"user_id": 1, "campaign_id": 7, "device": "mobile", "country": "US", "placement": "feed"}

    def deliver(name, rows, number):
        schema = streams.RAW_SCHEMAS[name]
        spark.createDataFrame(rows, schema).toPandas().to_parquet(folder / f"{name}_{number}.parquet", coerce_timestamps="us")

    def results():
        ctx = streams.StreamContext(spark, str(folder), root=state)
        counts = {(str(r.date), r.impressions, r.clicks) for r in streams.stream_daily_campaign_counts(ctx).collect()}
        return counts, {(str(r.date), r.orders, r.revenue_usd) for r in streams.stream_daily_order_revenue(ctx).collect()}

    order = {"user_id": 1, "device": "mobile", "revenue_usd": 5.0}
    deliver("impressions", [event | {"event_ts": "2026-01-20T10:00:00"}], 1)
    deliver("ad_clicks", [event | {"event_ts": "2026-01-20T10:00:00"}], 1)
    deliver("purchases", [order | {"order_date": "2026-02-10"}], 1)
    assert results() == ({("2026-01-20", 1, 1)}, {("2026-02-10", 1, 5.0)})
    deliver("ad_clicks", [event | {"event_ts": "2026-01-10T10:00:00"}], 2)
    deliver("purchases", [order | {"order_date": "2026-01-11"}], 2)
    assert results() == ({("2026-01-20", 1, 1), ("2026-01-10", 0, 1)}, {("2026-02-10", 1, 5.0), ("2026-01-11", 1, 5.0)})


def test_channel_kpis_follow_campaign_edits_on_every_date(spark):
    """A campaigns file replaced between runs re-labels dates that got no new rows."""
    src = data_dir("sf0.01")
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _deliver(src, dst, 0, 1)
    ctx = streams.StreamContext(spark, dst, root=state)
    streams.stream_channel_daily_kpis(ctx, streams.master_campaigns(spark, dst))
    # Made-up edit for the test: every campaign moves to one channel.
    table = pq.read_table(os.path.join(src, "campaigns.parquet"))
    import pyarrow as pa
    table = table.set_column(table.schema.get_field_index("channel"), "channel",
                             pa.array(["email"] * table.num_rows))
    edited = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(table, os.path.join(edited, "campaigns.parquet"))
    campaigns = streams.master_campaigns(spark, edited)
    out = streams.stream_channel_daily_kpis(streams.StreamContext(spark, dst, root=state), campaigns)
    assert {r.channel for r in out.select("channel").distinct().collect()} <= {"email", None}
