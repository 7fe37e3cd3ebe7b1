"""Silver and gold reports agree with their reference SQL on the test tables."""

from collections import Counter, defaultdict

import pytest

from adlens import queries
from adlens.operators import  reports
from tests.conftest import data_dir


def rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_campaign_performance_labels_every_kpi_row(spark, scale):
    """The stored view equals the campaign-day table matched with the campaigns in plain Python."""
    folder = data_dir(scale)
    names = defaultdict(list)
    for c in queries.clean_campaigns(spark, folder).collect():
        names[c.campaign_id].append((c.campaign_name, c.channel))
    want = [(k.date, k.campaign_id, *label, k.spend_usd, k.impressions, k.clicks, k.ctr, k.revenue_usd, k.roas)
            for k in queries.campaign_daily_kpis(spark, folder).collect() if k.campaign_id is not None for label in names[k.campaign_id]]
    got = [tuple(r) for r in queries.campaign_performance(spark, folder).collect()]
    assert Counter(map(rounded, got)) == Counter(map(rounded, want)) and got
