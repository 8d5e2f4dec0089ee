"""Jobs with a SQL statement of their result, checked against DuckDB on the
smallest tables and on the copy with nulls, repeats and dirty values."""

from __future__ import annotations

import pytest

from tideline.plans import clicks, marketing, purchases, reconcile, sensors, traffic
from tests.oracle import assert_same, duck

CASES = [
    (sensors.sensor_feed_parse, sensors.SENSOR_FEED_PARSE_SQL),
    (sensors.sensor_record_text, sensors.SENSOR_RECORD_TEXT_SQL),
    (sensors.even_level_filter, sensors.EVEN_LEVEL_FILTER_SQL),
    (sensors.sensor_warn_routing, sensors.SENSOR_WARN_ROUTING_SQL),
    (sensors.rolling_vc_sum, sensors.ROLLING_VC_SUM_SQL),
    (sensors.rolling_vc_max, sensors.ROLLING_VC_MAX_SQL),
    (sensors.rolling_vc_min, sensors.ROLLING_VC_MIN_SQL),
    (sensors.rolling_field_max, sensors.ROLLING_FIELD_MAX_SQL),
    (sensors.rolling_reduce, sensors.ROLLING_REDUCE_SQL),
    (sensors.sensor_totals, sensors.SENSOR_TOTALS_SQL),
    (marketing.marketing_channel_behavior_counts, marketing.MARKETING_CHANNEL_BEHAVIOR_COUNTS_SQL),
    (marketing.marketing_behavior_counts, marketing.MARKETING_BEHAVIOR_COUNTS_SQL),
    (marketing.marketing_channel_hourly, marketing.MARKETING_CHANNEL_HOURLY_SQL),
    (clicks.ad_clicks_by_city, clicks.AD_CLICKS_BY_CITY_SQL),
    (clicks.ad_clicks_by_province, clicks.AD_CLICKS_BY_PROVINCE_SQL),
    (clicks.ad_clicks_windowed_late, clicks.AD_CLICKS_WINDOWED_LATE_SQL),
    (reconcile.user_activity_union, reconcile.USER_ACTIVITY_UNION_SQL),
    (reconcile.order_receipt_match, reconcile.ORDER_RECEIPT_MATCH_SQL),
    (reconcile.payment_timeline, reconcile.PAYMENT_TIMELINE_SQL),
    (traffic.page_view_total, traffic.PAGE_VIEW_TOTAL_SQL),
    (traffic.page_view_running, traffic.PAGE_VIEW_RUNNING_SQL),
    (traffic.unique_visitor_total, traffic.UNIQUE_VISITOR_TOTAL_SQL),
    (traffic.unique_visitor_running, traffic.UNIQUE_VISITOR_RUNNING_SQL),
    (traffic.category_page_views, traffic.CATEGORY_PAGE_VIEWS_SQL),
    (traffic.page_views_hourly, traffic.PAGE_VIEWS_HOURLY_SQL),
    (traffic.unique_visitors_hourly, traffic.UNIQUE_VISITORS_HOURLY_SQL),
    (traffic.hot_items_hourly, traffic.HOT_ITEMS_HOURLY_SQL),
    (reconcile.order_pay_timeout, reconcile.ORDER_PAY_TIMEOUT_SQL),
    (reconcile.order_ledger, reconcile.ORDER_LEDGER_SQL),
    (traffic.shop_visits, traffic.SHOP_VISITS_SQL),
    (clicks.ad_click_blacklist, clicks.AD_CLICK_BLACKLIST_SQL),
    (purchases.ad_purchase_attribution, purchases.AD_PURCHASE_ATTRIBUTION_SQL),
    (purchases.channel_install_purchases, purchases.CHANNEL_INSTALL_PURCHASES_SQL),
    (purchases.item_recommendations, purchases.ITEM_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_root, folder, job, sql):
    data_dir = f"{tables_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_estimates_within_ten_percent(spark, tables_root, folder):
    from pyspark.sql import functions as F
    data_dir = f"{tables_root}/{folder}"
    cases = [(traffic.unique_visitors_hourly_approx, traffic.unique_visitors_hourly, "hour_start"),
             (clicks.ad_unique_clickers_approx, None, "ad_id")]
    for approx, exact, key in cases:
        est = approx(spark, data_dir).withColumnRenamed("users", "est")
        if exact is None:
            truth = spark.read.parquet(f"{data_dir}/ad_click_log.parquet").groupBy("ad_id").agg(
                F.count_distinct("user_id").alias("users"))
        else:
            truth = exact(spark, data_dir)
        joined = est.join(truth, est[key].eqNullSafe(truth[key]), "full")
        assert joined.count() == truth.count() == est.count()
        worst = joined.select(F.max(F.abs(F.col("est") - F.col("users")) / F.col("users"))).first()[0]
        assert worst <= 0.1
