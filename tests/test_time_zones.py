"""Jobs over zone-free timestamps give the same rows whatever the session time zone."""

from __future__ import annotations

import pytest

from tests.conftest import bag
from wirefeed.plans import articles, landing, orders, warehouse
from wirefeed.streaming import articles as article_streams

JOBS = [
    landing.publish_to_landing_lag,
    landing.approx_lag_quantiles,
    orders.late_change_report,
    orders.change_volume_per_hour,
    orders.orders_as_of,
    orders.order_history_versions,
    orders.incremental_extract_orders,
    warehouse.upsert_warehouse_articles,
    articles.articles_per_country_day,
    article_streams.stream_country_hourly_counts,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_a_daylight_saving_zone(spark, data_dir, job):
    folder = f"{data_dir}/sf0.1"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = bag(job(spark, folder).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = bag(job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert local == utc
