"""CSV deliveries, tables under fixed names, and the warehouse that follows arriving files."""

import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adlens import queries
from adlens.plans import batch
from adlens.plans.incremental import LiveWarehouse
from adlens.sources.csv import read_csv
from adlens.sources.schemas import CAMPAIGNS, RAW_SCHEMAS
from tests.conftest import data_dir


def test_columns_are_found_by_header(spark, tmp_path):
    """Two made-up files of one delivery order their columns differently; one is compressed."""
    folder = tmp_path / "campaigns"
    folder.mkdir()
    (folder / "1 a.csv").write_text('channel,campaign_name,campaign_id,start_date,end_date,budget_usd,objective\nemail," say ""hi"",\nthen go ",1,2026-01-01,,5.5,\n')
    with gzip.open(folder / "2.csv.gz", "wt") as file:
        file.write("extra,campaign_id,campaign_name,channel,start_date,end_date,budget_usd,objective\nx,2,Ünï, Search,,,,traffic\n")
    (folder / "3.csv").write_text("")
    rows = read_csv(spark, str(folder), CAMPAIGNS)
    assert rows.schema == CAMPAIGNS
    assert sorted(tuple(r) for r in rows.collect()) == [
        (1, ' say "hi",\nthen go ', "email", "2026-01-01", None, 5.5, None), (2, "Ünï", " Search", None, None, None, "traffic")]
    (folder / "4.csv").write_text("campaign_id,campaign_name\n3,no channel\n")
    with pytest.raises(ValueError, match="channel"):
        read_csv(spark, str(folder), CAMPAIGNS)


def deliver(source, folder, part, parts):
    for name in RAW_SCHEMAS:
        rows = pq.read_table(f"{source}/{name}.parquet")
        start, stop = rows.num_rows * part // parts, rows.num_rows * (part + 1) // parts
        pq.write_table(rows.slice(start, stop - start), folder / f"{name}_{part}.parquet")


def test_live_tables_equal_a_full_refresh(spark, tmp_path):
    """Three deliveries in reverse order of arrival, with a job that starts anew for each."""
    source, folder = data_dir("odd"), tmp_path / "in"
    folder.mkdir()
    for part in (2, 0, 1):
        deliver(source, folder, part, 3)
        job = LiveWarehouse(spark, str(folder), root=str(tmp_path / "state"), max_files_per_trigger=1)
        job.run()
        assert job.contents().where("rows = 0").count() == 0
    queries.full_refresh(spark, source)
    store = batch.dataset_store(spark, source)
    names = [r.table_name for r in job.contents().collect()]
    assert len(names) == 11
    for name in names:
        live, stored = spark.table(f"{job.schema}.{name}"), spark.table(store.qualified(name))
        assert live.columns == stored.columns
        rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in stored.dtypes]
        a, b = live.select(rounded), stored.select(rounded)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_live_tables_without_files_are_empty(spark, tmp_path):
    rows = LiveWarehouse(spark, str(tmp_path / "in"), root=str(tmp_path / "state"))
    (tmp_path / "in").mkdir()
    rows.run()
    assert {r.rows for r in rows.contents().collect()} == {0}
