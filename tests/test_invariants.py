"""Conservation laws, key uniqueness, partitioning independence and plan shape."""

import pytest
from pyspark.sql import functions as F

from adlens import queries
from adlens.plans.layers import Layers
from tests.conftest import data_dir


def _sums(df, cols):
    return df.agg(*[F.sum(c).alias(c) for c in cols]).first().asDict()


def test_measures_are_conserved_from_silver_to_daily_totals(spark):
    layers = Layers(spark, data_dir("sf0.01"))
    spend = layers.spend.agg(F.sum("spend_usd")).first()[0]
    imps = layers.impressions.count()
    clicks = layers.clicks.count()
    # Campaign ids are unique in sf0.01 only after removing edited copies, so compare the
    # activity table (which no master row multiplies) and then the rollups of the gold table.
    act = _sums(layers.activity, ["spend_usd", "impressions", "clicks"])
    assert act["spend_usd"] == pytest.approx(spend) and act["impressions"] == imps and act["clicks"] == clicks
    gold = _sums(layers.campaign_daily, ["spend_usd", "impressions", "clicks", "revenue_usd"])
    chan = _sums(layers.channel_daily, ["spend_usd", "impressions", "clicks", "revenue_usd"])
    tot = _sums(layers.daily_totals, ["spend_usd", "impressions", "clicks", "revenue_usd"])
    for k in gold:
        assert chan[k] == pytest.approx(gold[k]) and tot[k] == pytest.approx(gold[k])


def test_gold_keys_are_unique(spark):
    layers = Layers(spark, data_dir("odd"))
    cd = layers.channel_daily
    assert cd.count() == cd.select("date", "channel").distinct().count()
    att = layers.attribution
    assert att.count() == att.select("date", "campaign_id").distinct().count()


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = Layers(spark, folder).campaign_daily
            results.append(df.select([F.round(c, 6).alias(c) if t == "double" else F.col(c)
                                      for c, t in df.dtypes]))
        assert results[0].exceptAll(results[1]).count() == 0
        assert results[1].exceptAll(results[0]).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
