"""Results do not depend on the session time zone: all shop times are wall-clock times."""

from __future__ import annotations

import pytest

from tagbrew.plans import calendar_jobs, dashboard_jobs, insight_jobs, profile_jobs
from tests.conftest import rows_of, tables_dir

JOBS = [
    dashboard_jobs.weekly_registrations, dashboard_jobs.week_on_week_orders, dashboard_jobs.growth_series,
    dashboard_jobs.coupon_expiry, calendar_jobs.orders_relative_period, calendar_jobs.orders_calendar_week,
    insight_jobs.delivery_delay_daily, profile_jobs.member_delivery_overtime, insight_jobs.coupon_grant_to_order,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_another_session_zone(spark, job):
    folder = tables_dir("sf0.01")
    utc = rows_of(job(spark, folder))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = rows_of(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
