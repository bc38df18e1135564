"""Physical plans: pushdown and pruning at the scans, shuffles kept to what the job needs."""

from __future__ import annotations

from aqicast.plans import observations, predictions, readings


def physical_plan(df, capsys) -> str:
    """The physical plan tree as ``explain`` prints it: root first, so later lines run earlier."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_daily_aqi_reads_four_columns_and_shuffles_twice(spark, sf001, capsys):
    plan = physical_plan(readings.site_daily_aqi(spark, sf001), capsys)
    assert "ReadSchema: struct<reading_id:bigint,site_id:bigint,ts:timestamp,pm25:double>" in plan
    assert "PushedFilters: [IsNotNull(pm25)" in plan
    # one shuffle to drop repeated deliveries, one for the site-day aggregate
    assert plan.count("Exchange hashpartitioning") == 2
    assert "BroadcastHashJoin" in plan
    assert "partial_first" in plan and "partial_sum" in plan


def test_latest_pairs_are_cut_before_the_shuffle(spark, sf001, capsys):
    plan = physical_plan(predictions.performance_report(spark, sf001), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_county_series_aggregates_partially(spark, sf001, capsys):
    plan = physical_plan(observations.county_daily_mean_aqi(spark, sf001), capsys)
    assert "partial_sum" in plan
    assert "ReadSchema: struct<obs_date:string,county:string,daily_aqi:double>" in plan


def test_label_audit_counts_before_joining_the_registry(spark, sf001, capsys):
    plan = physical_plan(readings.county_label_mismatches(spark, sf001), capsys)
    assert "ReadSchema: struct<site_id:bigint,county:string>" in plan
    assert plan.index("partial_count") > plan.index("BroadcastHashJoin")
