"""Physical plans: no Python evaluation, no Cartesian products, filters at the scan."""

import pytest

from shopflow.plans import activity, alerts, logs, orders, sales, search

BATCH_QUERIES = {
    **{n: getattr(activity, n) for n in ["first_visits_batch", "dau_by_day", "dau_by_hour", "new_devices_by_day", "match_device_startups", "log_decode_rejects", "dau_hour_compare", "active_devices_by_hour", "device_retention"]},
    **{n: getattr(orders, n) for n in ["change_capture_route", "order_rejects", "order_amount_by_day", "order_amount_by_hour", "province_sales_map", "revenue_hour_compare", "dashboard_daily_totals", "latest_users", "order_line_rejects"]},
    **{n: getattr(logs, n) for n in ["agent_log_tagging", "agent_log_clean_route", "log_reject_summary", "log_collector_intake", "framed_upload_actions"]},
    **{n: getattr(sales, n) for n in ["reconcile_orders_lines", "late_line_recovery", "sale_detail_batch"]},
    **{n: getattr(alerts, n) for n in ["coupon_alert_windows", "vetoed_coupon_windows", "coupon_alert_backfill"]},
    **{n: getattr(search, n) for n in ["sales_search_page", "sales_search_count", "sales_gender_share", "sales_age_band_share", "daily_sales_export"]},
}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_plan_is_jvm_only(spark, sf001, name):
    plan = _plan(BATCH_QUERIES[name](spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_day_filters_reach_the_scan(spark, sf001):
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt," in _plan(search.sales_search_page(spark, sf001))
    assert "GreaterThanOrEqual(ts," in _plan(activity.dau_hour_compare(spark, sf001))
    assert "In(evid, [clickItem,coupon])" in _plan(alerts.coupon_alert_windows(spark, sf001))
