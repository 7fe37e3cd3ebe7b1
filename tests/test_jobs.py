"""Stored-table jobs: raw load, silver and gold refresh, views, CSV exchange, reruns."""

import datetime as dt

import duckdb
import pytest

from adlens import queries
from adlens.plans import batch
from adlens.sources.tables import TableStore
from tests.conftest import data_dir
from tests.oracle import assert_same, duckdb_rows

RAW = ("campaigns", "daily_spend", "customers", "purchases", "impressions", "ad_clicks")


def _raw_count(folder, name):
    return duckdb.sql(f"SELECT COUNT(*) FROM '{folder}/{name}.parquet'").fetchall()[0][0]


def test_raw_ingest_stores_every_row(spark):
    folder = data_dir("odd")
    rows = {r.table_name: r.rows for r in queries.raw_ingest(spark, folder).collect()}
    assert rows == {n: _raw_count(folder, n) for n in RAW}
    store = batch.dataset_store(spark, folder)
    stored = store.read("campaigns")
    assert stored.exceptAll(spark.read.parquet(f"{folder}/campaigns.parquet")).count() == 0


def test_silver_refresh_reports_kept_dropped_and_unparsed(spark):
    folder = data_dir("odd")
    report = {r.table_name: r for r in queries.silver_refresh(spark, folder).collect()}
    _, neg = duckdb_rows("SELECT COUNT(*) FROM purchases WHERE NOT (revenue_usd >= 0 AND NOT isnan(revenue_usd)) OR revenue_usd IS NULL", folder)
    assert report["orders_silver"].dropped_rows == neg[0][0]
    assert report["impressions_silver"].dropped_rows == 0
    assert report["impressions_silver"].rows == _raw_count(folder, "impressions")
    _, bad = duckdb_rows("""SELECT COUNT(*) FROM impressions WHERE event_ts IS NOT NULL AND NOT
        regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')""", folder)
    assert report["impressions_silver"].unparsed_rows >= bad[0][0] > 0


def test_stopped_write_leaves_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    good = spark.createDataFrame([(1, "a")], "id int, v string")
    store.write(good, "t")
    # A write that fails midway leaves a version folder without the commit marker.
    with pytest.raises(Exception):
        store.write(spark.range(3).selectExpr("id", "raise_error('stop') AS v"), "t")
    assert store.read("t").collect() == good.collect()


def test_csv_keeps_awkward_text(spark, tmp_path):
    from adlens.sources.csv import read_csv, write_csv
    # Made-up names with quotes, commas, line breaks, blanks and non-ASCII letters.
    rows = [(1, ' Search ', 'say "hi", then\nleave'), (2, '', None), (3, 'Café Ünïcode', 'x' * 400)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), df.schema)
    got = sorted(back.collect())
    assert got[0].a == ' Search ' and got[0].b == 'say "hi", then\nleave'
    assert got[1].a in ('', None) and got[1].b is None
    assert got[2].a == 'Café Ünïcode' and len(got[2].b) == 400


def test_raw_csv_roundtrip_loses_nothing(spark):
    folder = data_dir("odd")
    for r in queries.raw_csv_roundtrip(spark, folder).collect():
        assert r.rows_read == r.rows_written == _raw_count(folder, r.table_name)
        assert r.mismatched_rows == 0, r


def test_row_comparison_finds_every_difference(spark):
    from adlens.plans.batch import compare_rows
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def table(*rows):
        return spark.createDataFrame(rows, "a string, b string, c double").mapInArrow(counted, "a string, b string, c double")

    rows = [(str(i), None, i / 7) for i in range(50)] + [("x", None, 1.0)] * 3
    assert compare_rows(table(*rows), table(*rows[::-1])) == (53, 53, 0) and read.value == 106  # each side is read once
    assert compare_rows(table(*rows), table(*rows[:-1])) == (53, 52, 1)  # one copy is missing
    assert compare_rows(table(*rows), table(*rows[:-1], (None, "x", 1.0))) == (53, 53, 2)  # a value moved to the next column
    assert compare_rows(table(*rows), table(*rows[:-2], ("x ", None, 1.0), ("x", None, None))) == (53, 53, 4)
    assert compare_rows(table(*rows), table(*rows).limit(0)) == (53, 0, 53)


def test_recent_channel_share_sums_to_one(spark):
    from adlens.operators import explore
    folder = data_dir("sf0.01")
    rows = queries.recent_channel_share(spark, folder, as_of="2026-02-20").collect()
    assert sum(r.spend_share for r in rows) == pytest.approx(1.0)
    assert sum(r.clicks_share for r in rows) == pytest.approx(1.0)
    sql = explore.RECENT_CHANNEL_SHARE_SQL.replace("CURRENT_DATE - 7", "DATE '2026-02-13'")
    assert_same(queries.recent_channel_share(spark, folder, as_of="2026-02-20"), sql, folder, ordered=True)


def test_csv_exports_load_like_parquet(spark, tmp_path):
    from adlens.sources.csv import write_csv
    from adlens.sources.raw import infer_csv, read_raw
    folder = data_dir("odd")
    for name in RAW:
        write_csv(read_raw(spark, folder, name), str(tmp_path / f"{name}.csv"))
    for name in RAW:
        a = read_raw(spark, folder, name)
        b = read_raw(spark, str(tmp_path), name, fmt="csv")
        assert a.schema == b.schema
        assert b.count() == a.count()
    # Same KPIs from the CSV export as from Parquet.
    from adlens.plans.layers import Layers
    x = Layers(spark, folder).channel_daily
    y = Layers(spark, str(tmp_path), fmt="csv").channel_daily
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
    inferred = infer_csv(spark, str(tmp_path / "daily_spend.csv"))
    assert dict(inferred.dtypes)["spend_usd"] == "double"


def test_command_line_runner_writes_a_report(spark, tmp_path):
    from adlens.__main__ import available, main
    assert "campaign_daily_kpis" in available() and "stream_channel_daily_kpis" in available()
    out = str(tmp_path / "totals")
    main(["daily_totals", data_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == queries.daily_totals(spark, data_dir("sf0.001")).count()
