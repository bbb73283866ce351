"""Visits, recommendations and tags over time against plain Python and day-by-day rebuilds."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tagbrew.functions.timeutil import ts_lit
from tagbrew.operators.profile import member_profile
from tagbrew.operators.recommendations import PRODUCTS, commodity_recommendations
from tagbrew.operators.tag_history import daily_profiles, tag_history
from tagbrew.operators.visits import STAGES, app_visits
from tagbrew.plans import dashboard_jobs, insight_jobs
from tagbrew.sources.tables import MONEY, SHOP_SCHEMAS, ShopTables
from tests.conftest import shop_frame, tables_dir, ts

HALF_HOUR = dt.timedelta(minutes=30)


def plain_visits(events, orders):
    by_member = defaultdict(list)
    for event_id, member, stage, time in set(events):
        if member is not None:
            by_member[member].append((time, event_id, stage))
    rows = []
    for member, found in by_member.items():
        visits = []
        for time, event_id, stage in sorted(found, key=lambda e: (e[0], e[1])):
            if not visits or time - visits[-1][-1][0] > HALF_HOUR:
                visits.append([])
            visits[-1].append((time, event_id, stage))
        for visit in visits:
            start, end = visit[0][0], visit[-1][0]
            reached = [s for s in STAGES if any(e[2] == s for e in visit)]
            if any(m == member and status == 2 and start <= t <= end + HALF_HOUR for m, status, t in orders):
                reached.append("order")
            rows.append((member, start, end, len({e[1] for e in visit}), reached[-1] if reached else None))
    return sorted(rows, key=repr)


def test_visits_end_after_half_an_hour_without_events(spark):
    events = [
        (1, 7, "present", ts("2019-10-01T09:59:59")), (2, 7, "click", ts("2019-10-01T10:29:59")),
        (2, 7, "click", ts("2019-10-01T10:29:59")), (3, 7, "share", ts("2019-10-01T11:00:00")),  # a second too late
        (4, 7, None, ts("2019-10-02T00:00:00")), (5, 8, "add_cart", ts("2019-10-01T10:00:00")),
        (6, 8, "Click", ts("2019-10-01T10:10:00")), (7, None, "click", ts("2019-10-01T10:10:00")),
        (8, 9, "present", ts("2019-10-01T10:00:00")), (9, 9, "click", ts("2019-10-01T12:00:00")),
    ]
    orders = [
        (1, 7, 2, ts("2019-10-01T10:59:59")), (2, 7, 1, ts("2019-10-01T11:05:00")), (3, 8, 2, ts("2019-10-01T09:59:59")),
        (4, 8, 2, ts("2019-10-01T10:40:01")), (5, 9, 2, ts("2019-10-01T10:30:00")), (6, 9, 2, ts("2019-10-01T11:59:00")),
    ]
    found = app_visits(
        shop_frame(spark, "behavior", events), shop_frame(spark, "shop_order", [(o, m, s, None, None, t) for o, m, s, t in orders])
    ).collect()
    assert sorted(map(tuple, found), key=repr) == plain_visits(events, [o[1:] for o in orders])
    assert [r.reached for r in sorted(found) if r.member_id == 7] == ["order", None, None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_visits_of_the_shop_equal_plain_ones(spark, folder):
    t = ShopTables(spark, tables_dir(folder))
    found = insight_jobs.app_visits(spark, tables_dir(folder))
    orders = [tuple(r) for r in t.order.where("order_status = 2").select("member_id", "order_status", "create_time").collect()]
    per_member = defaultdict(list)
    for order in orders:
        per_member[order[0]].append(order)
    events = defaultdict(list)
    for row in t.behavior.collect():
        events[row.member_id].append(tuple(row))
    expected = [v for m, found_ in events.items() for v in plain_visits(found_, per_member[m])]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_visits_with_missing_fields_and_disagreeing_copies(spark):
    events = [  # made up for the test: copies of event 1 disagree, others lack fields or have unknown stages
        (1, 7, None, ts("2019-10-01T10:00:00")), (1, 7, "click", ts("2019-10-01T10:00:00")), (1, 7, "present", ts("2019-10-01T10:01:00")),
        (None, 7, "add_cart", ts("2019-10-01T10:05:00")), (None, 7, None, ts("2019-10-01T10:06:00")),
        (2, 8, "order", ts("2019-10-01T10:00:00")), (None, 9, None, ts("2019-10-01T10:00:00")), (3, 9, "click", None),
        (4, 10, "click", ts("2019-10-01T10:10:00")), (5, 10, None, ts("2019-10-01T11:10:00")),
    ]
    orders = [  # of the three orders within half an hour, only the one in between belongs to no visit
        (1, 10, 2, ts("2019-10-01T10:40:00")), (2, 10, 2, ts("2019-10-01T10:50:00")), (3, 10, 2, ts("2019-10-01T11:10:00")),
        (4, 8, 2, None), (5, None, 2, ts("2019-10-01T10:00:00")), (6, 11, 2, ts("2019-10-01T10:00:00")),
    ]
    found = app_visits(
        shop_frame(spark, "behavior", events).repartition(3),
        shop_frame(spark, "shop_order", [(o, m, s, None, None, t) for o, m, s, t in orders]),
    )
    at = lambda time: ts(f"2019-10-01T{time}")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        (7, at("10:00:00"), at("10:06:00"), 1, "add_cart"), (8, at("10:00:00"), at("10:00:00"), 1, None),
        (9, at("10:00:00"), at("10:00:00"), 0, None), (10, at("10:10:00"), at("10:10:00"), 1, "order"),
        (10, at("11:10:00"), at("11:10:00"), 1, "order"),
    ]


def test_visits_read_events_once_and_move_them_twice(spark):
    plan = insight_jobs.app_visits(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("behavior.parquet") == 1 and plan.count("shop_order.parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 3  # by stretch of events, of orders, and both by member


def test_recommendations_equal_brute_force(spark):
    for folder in ("sf0.001", "odd"):
        t = ShopTables(spark, tables_dir(folder))
        baskets = defaultdict(set)
        for order, good in t.order_item.where("order_id IS NOT NULL AND commodity_id IS NOT NULL").collect():
            baskets[order].add(good)
        together = Counter(p for b in baskets.values() for p in itertools.permutations(b, 2))
        goods = defaultdict(set)
        for row in t.order.where("member_id IS NOT NULL").collect():
            goods[row.member_id] |= baskets.get(row.order_id, set())
        expected = []
        for member, bought in goods.items():
            scores = sorted((-sum(together[b, c] for b in bought), c) for c in PRODUCTS if c not in bought)
            expected += [(member, k, c, -s) for k, (s, c) in enumerate([x for x in scores if x[0] < 0][:3], 1)]
        found = commodity_recommendations(t.order, t.order_item)
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def profile_of_day(t: ShopTables, day: dt.date):
    """Members and their tags with only the facts known at the end of ``day``."""
    end = ts_lit(day + dt.timedelta(days=1))
    known = lambda c: F.when(F.col(c) < end, F.col(c)).alias(c)
    filed = t["feedback_time"].where(F.col("create_time") < end).select(F.col("feedback_id").alias("id"))
    return member_profile(
        t.member.where(F.col("create_time").isNull() | (F.col("create_time") < end)), t.order.where(F.col("create_time") < end),
        t.order_item, t.coupon, t.coupon_grant.where(F.col("create_time") < end),
        t.delivery.select("order_id", "member_id", known("pick_time"), known("arrive_time")), t.feedback.join(filed, "id", "left_semi"),
    )


def test_profiles_by_day_with_missing_fields_and_repeated_rows(spark):
    at = lambda day: ts(f"2019-11-{day:02}T12:00:00")
    tables = {  # made up for the test, with repeated orders and lines, and runs that lack a time or end on another day
        "shop_member": [(1, None, 1, 1, None, None, None), (2, None, 2, 1, None, None, at(3))],
        "shop_order": [
            (10, 1, 2, 5, 5, at(2)), (10, 1, 2, 5, 5, at(2)), (11, 1, 2, 7, 7, at(2)), (None, 1, 2, 1, 1, at(3)), (12, 1, 2, None, None, None),
            (13, 2, 2, 9, None, at(4)), (14, None, 2, 9, 9, at(1)), (15, 1, 2, 9, 9, at(5)),
        ],
        "order_commodity": [(10, 4), (10, 4), (10, 5), (10, None), (11, 4), (None, 6), (12, 7), (14, 8), (99, 9)],
        "coupon": [], "coupon_member": [], "feedback": [], "feedback_time": [],
        "delivery": [(10, 1, at(1), at(2)), (11, 1, at(3), None), (None, 1, None, None), (13, 2, at(4), at(4)), (13, 2, None, at(5))],
    }
    frames = [
        shop_frame(spark, name, [tuple(Decimal(v) if v is not None and f.dataType == MONEY else v for v, f in zip(row, SHOP_SCHEMAS[name])) for row in rows])
        for name, rows in tables.items() if name not in ("delivery", "feedback", "feedback_time")
    ] + [shop_frame(spark, name, tables[name]) for name in ("delivery", "feedback", "feedback_time")]
    days = daily_profiles(*frames, dt.date(2019, 11, 1), dt.date(2019, 11, 4))
    found = {
        (r.member_id, r.day.day): (r.order_count, r.order_money, r.order_time and r.order_time.day, set(r.fav_goods), r.over_time)
        for r in days.collect()
    }
    day = 24 * 60 * 60
    assert found == {
        (1, 1): (None, None, None, set(), None), (1, 2): (2, 17, 2, {4, 5}, day), (1, 3): (2, 18, 3, {4, 5}, -day),
        (1, 4): (2, 18, 3, {4, 5}, -day), (2, 3): (None, None, None, set(), None), (2, 4): (1, None, 4, set(), 0),
    }


def test_history_length_is_checked(spark):
    with pytest.raises(ValueError):
        tag_history(spark.range(1), "2019-01-01", "2019-12-31")


def test_engagement_shares_sum_to_a_hundred(spark):
    folder = tables_dir("sf0.001")
    rows = {r.engagement: r for r in dashboard_jobs.engagement_shares(spark, folder).collect()}
    heat = dashboard_jobs.member_heat(spark, folder).first().asDict()
    assert {k: r.members for k, r in rows.items()} == heat
    assert sum(r.percent for r in rows.values()) == pytest.approx(100)
