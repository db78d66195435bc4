"""Jobs submitted by name."""

import uuid

import pytest

from clickscope.plans import jobs, streams
from clickscope.session import work_root
from clickscope.sources.tables import AD_BLACKLIST, AD_BLACKLIST_SCHEMA, AD_LOG, AD_LOG_SCHEMA


def test_failed_submissions_do_not_stop_others(spark, data_root):
    wanted = (("no_such_job", 1), ("hot_products_job", None), ("hot_products_job", -1), ("hot_products_job", 3))
    found = [tuple(r) for r in jobs.submit_jobs(spark, f"{data_root}/odd", submissions=wanted).collect()]
    assert [r[:4] for r in found] == [(i, *w, i == 4) for i, w in enumerate(wanted, 1)]
    assert found[3][4] == "hot_goods_info" and found[3][5] > 0
    assert all(r[4:] == (None, None) for r in found[:3])


def test_compaction_keeps_every_click(spark, data_root):
    found = {r.table_name: r for r in streams.compact_ad_tables(spark, f"{data_root}/odd").collect()}
    assert len(found) == 5 and all(r.files_after <= r.files_before for r in found.values())
    assert found["ad_stat"].click_count == found["ad_click_trend"].click_count > 0
    assert found["ad_blacklist"].click_count is None


@pytest.mark.parametrize("query", [
    streams.stream_user_ad_counts, streams.stream_province_top_ads, streams.stream_sliding_ad_clicks,
    streams.stream_blacklist, streams.ad_click_stream_job,
])
def test_streams_over_an_empty_log(spark, query):
    root = f"{work_root(spark).rstrip('/')}/test-empty-{uuid.uuid4().hex[:8]}"
    for name, schema in ((AD_LOG, AD_LOG_SCHEMA), (AD_BLACKLIST, AD_BLACKLIST_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    assert query(spark, root).count() == 0
