"""Physical plans: native expressions, pruned scans, early top-k, pushed filters."""

import contextlib
import io

import pytest

from clickscope.operators import ads, categories
from clickscope.plans import ads as ad_plans
from clickscope.plans import categories as cat_plans
from clickscope.plans import pages, profiles, sampling, sessions
from clickscope.plans import tasks, text
from clickscope.sources.tables import Tables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BATCH_QUERIES = [
    sessions.session_aggr_stat,
    sessions.daily_session_report,
    sessions.approx_session_duration_quantiles,
    cat_plans.area_top_categories,
    cat_plans.top_category_sessions,
    pages.session_page_funnel,
    pages.page_transition_counts,
    sampling.sample_sessions_by_hour,
    sampling.session_random_extract,
    ad_plans.blacklist_impact,
    ad_plans.province_top_ads,
    text.word_count_by_file,
    profiles.hourly_traffic_profile,
    profiles.search_keyword_ranking,
    profiles.approx_distinct_users_per_page,
    tasks.cohort_hot_products,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, data_root, query):
    plan = plan_of(query(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_category_scan_reads_only_id_columns(spark, data_root):
    counts = categories.category_action_counts(Tables(spark, f"{data_root}/sf0.001").actions())
    plan = plan_of(counts)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        assert "session_id" not in line and "action_time" not in line


def test_only_keys_past_the_limit_are_ordered(spark, data_root):
    log = Tables(spark, f"{data_root}/sf0.001").ad_log()
    plan = plan_of(ads.listing_batches(ads.with_batch(ads.parse_ad_clicks(log))))
    # Operators stand above their inputs: clicks meet the few keys before any window.
    assert plan.index("Window") < plan.index("LeftSemi")


def test_a_message_is_split_once_per_scan(spark, data_root):
    log = Tables(spark, f"{data_root}/sf0.001").ad_log()
    keys = ["date", "user_id", "ad_id"]
    counts = ads.user_ad_counts(ads.parse_ad_clicks(log))
    plan = plan_of(counts.join(counts.select(*keys).hint("merge"), keys, "left_semi"))
    assert plan.count("split(") == plan.count("Scan parquet") // 2 == 2  # a scan is named in the tree and below it


def test_cohort_predicates_reach_the_user_scan(spark, data_root):
    plan = plan_of(tasks.filter_user_cohort(spark, f"{data_root}/sf0.001", 1))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("age" in line for line in pushed)
