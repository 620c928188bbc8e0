from __future__ import annotations

from meterlens.plans import queries


def test_a_monthly_total_parses_no_other_measures(spark, small_dir):
    plan = queries.year_month_usage(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "kitchen_wh" in plan
    assert not [name for name in ("voltage_v", "intensity_a", "active_power_kw", "timestampadd") if name in plan]
