"""Physical plans: pruning, pushdown, broadcast lookups, no Python evaluation."""

from __future__ import annotations

from starmart.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_scan_prunes_and_pushes_filters(spark, sf_small):
    df = jobs.fact(spark, sf_small).select("year", "month", "port_code")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(i94addr), IsNotNull(gender)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "i94port" in read_schema and "admnum" not in read_schema and "fltno" not in read_schema


def test_lookup_joins_are_broadcast(spark, sf_small):
    for job in (jobs.monthly_arrivals_by_country, jobs.decode_star, jobs.join_country_names):
        plan = plan_text(job(spark, sf_small))
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan, job.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_python_evaluation_in_reports(spark, sf_small):
    names = [
        "monthly_arrivals_by_country", "top_ports_by_month", "daily_port_dashboard", "port_month_over_month_change",
        "merge_arrival_corrections", "monthly_new_vs_returning_travellers", "extract_code_labels",
        "unmatched_code_counts", "validate_arrival_records", "decode_star", "load_city_demographics_typed",
    ]
    for name in names:
        plan = plan_text(getattr(jobs, name)(spark, sf_small))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name


def test_aggregations_combine_map_side(spark, sf_small):
    plan = plan_text(jobs.top_ports_by_month(spark, sf_small))
    assert "partial_count" in plan


def test_moving_average_has_no_global_window(spark, sf_small):
    plan = plan_text(jobs.daily_arrivals_moving_average(spark, sf_small))
    assert "SinglePartition" not in plan
