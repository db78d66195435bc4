"""Every query with an exactly defined result equals its reference SQL."""

import pytest

from clickscope.plans import (
    daily,
    sessions,
    streams,
    tasks,
    text,
)
from tests.oracle import assert_matches_sql

JOBS = [
    (tasks.hot_products_job, tasks.HOT_PRODUCTS_JOB_SQL),
    (tasks.session_analysis_job, tasks.SESSION_ANALYSIS_JOB_SQL),
    (tasks.page_conversion_job, tasks.PAGE_CONVERSION_JOB_SQL),
    (tasks.ingest_user_visit_action, tasks.INGEST_USER_VISIT_ACTION_SQL),
    (daily.incremental_daily_load, daily.INCREMENTAL_DAILY_LOAD_SQL),
]

STREAMS = [
    (streams.stream_user_ad_counts, streams.STREAM_USER_AD_COUNTS_SQL),
    (streams.stream_geo_ad_counts, streams.STREAM_GEO_AD_COUNTS_SQL),
    (streams.stream_province_top_ads, streams.STREAM_PROVINCE_TOP_ADS_SQL),
    (streams.stream_ad_click_trend, streams.STREAM_AD_CLICK_TREND_SQL),
    (streams.stream_sliding_ad_clicks, streams.STREAM_SLIDING_AD_CLICKS_SQL),
    (streams.ad_click_stream_job, streams.AD_CLICK_STREAM_JOB_SQL),
    (streams.stream_blacklist, streams.STREAM_BLACKLIST_LISTED_SQL),
    (streams.stream_clean_clicks, streams.STREAM_CLEAN_CLICKS_LIVE_SQL),
]


def _id(case):
    return case[0].__name__


@pytest.mark.parametrize("case", JOBS, ids=_id)
def test_job_matches_sql(spark, data_root, case):
    query, sql = case
    tables_dir = f"{data_root}/odd"
    assert_matches_sql(query(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("case", STREAMS, ids=_id)
def test_stream_final_state_matches_sql(spark, data_root, case):
    query, sql = case
    tables_dir = f"{data_root}/sf0.01"
    assert_matches_sql(query(spark, tables_dir), sql, tables_dir)
