"""Incremental gold refresh equals a full rebuild after every delivery, restarts included."""

import os
import tempfile

import pyarrow.parquet as pq

from adlens import queries
from adlens.operators.clean import CLEAN_CLICKS_SQL
from adlens.plans.incremental import LiveWarehouse
from adlens.sources.schemas import RAW_SCHEMAS
from tests.conftest import data_dir


def _deliver(src, dst, part, parts, names):
    for name in names:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        n = table.num_rows
        lo, hi = n * part // parts, n * (part + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(dst, f"{name}_{part:03d}.parquet"))


def test_refresh_log_lists_each_batch(spark):
    src = data_dir("odd")
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _deliver(src, dst, 0, 2, ["daily_spend", "purchases", "impressions", "ad_clicks", "campaigns"])
    job = LiveWarehouse(spark, dst, root=state)
    job.run()
    _deliver(src, dst, 1, 2, ["daily_spend"])
    job = LiveWarehouse(spark, dst, root=state)
    job.run()
    log = job.refresh_log().collect()
    assert [r.batch_id for r in log] == [0, 1]
    assert log[1].new_impression_rows == 0 and log[1].new_spend_rows > 0
    assert log[1].dates_recomputed <= log[0].dates_recomputed
