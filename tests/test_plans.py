"""Plan shape: filters reach the scan, top-k stays a top-k, no row-at-a-time Python."""

from __future__ import annotations

from tagbrew.plans import dashboard_jobs, profile_jobs, search_jobs
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_window_is_pushed_into_the_scan(spark):
    plan = _plan(dashboard_jobs.weekly_registrations(spark, tables_dir("sf0.01")))
    assert "PushedFilters" in plan and "create_time" in plan.split("PushedFilters")[1][:300]


def test_top_terms_is_a_top_k(spark):
    plan = _plan(search_jobs.search_log_top_terms(spark, tables_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_profile_scan_reads_only_needed_columns(spark):
    plan = _plan(dashboard_jobs.members_by_sex(spark, tables_dir("sf0.01")))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema.startswith("struct<sex:int>")


def test_profile_reads_only_the_order_columns_it_uses(spark):
    plan = _plan(profile_jobs.member_profile(spark, tables_dir("sf0.01")))
    order_schemas = [line.split("ReadSchema: ")[1] for line in plan.split("\n")
                     if "ReadSchema: " in line and "order_id" in line and "member_id" in line]
    assert order_schemas
    for schema in order_schemas:
        assert "origin_price" not in schema and "order_status" not in schema
