"""Dashboard metrics on hand-worked tables: window edges, zero days, the growth line, the funnel."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tagbrew.operators import dashboard as D
from tests.conftest import shop_frame, ts

AS_OF = dt.date(2024, 1, 30)


def _members(spark, times, start_id=1):
    return shop_frame(spark, "shop_member", [
        (start_id + i, "555", 1, 1, "o", 1, ts(t) if t else None) for i, t in enumerate(times)
    ])


def test_weekly_window_is_half_open(spark):
    m = _members(spark, ["2024-01-15T23:59:59", "2024-01-16", "2024-01-22T23:59:59", "2024-01-23", None])
    rows = {r.day: r.reg_count for r in D.weekly_registrations(m, AS_OF).collect()}
    assert rows == {dt.date(2024, 1, 16): 1, dt.date(2024, 1, 22): 1}


def test_reminders_and_expiry_count_grants(spark):
    g = shop_frame(spark, "coupon_member", [
        (1, 5, 1, ts("2024-01-23T08:00:00")), (1, 5, 1, ts("2024-01-23T09:00:00")),
        (1, 7, None, ts("2024-01-31")), (1, None, 1, ts("2024-01-24")), (2, 1, 2, ts("2024-01-29")),
    ])
    rem = {r.day: r.coupon_count for r in D.coupon_reminders(g, AS_OF).collect()}
    assert rem == {dt.date(2024, 1, 23): 2, dt.date(2024, 1, 31): 1}
    exp = {r.days_left: r.coupon_count for r in D.coupon_expiry(g, AS_OF).collect()}
    assert exp == {1: 2}
    free = {r.days_left: r.free_count for r in D.coupon_expiry(g, AS_OF, free=True).collect()}
    assert free == {7: 1}


def test_growth_series_keeps_both_sided_days_and_opening(spark):
    orders = shop_frame(spark, "shop_order", [
        (1, 1, 2, Decimal("100.00"), Decimal("1.00"), ts("2024-01-10")),
        (2, 1, 2, Decimal("10.00"), Decimal("1.00"), ts("2024-01-22")),
        (3, 1, 2, Decimal("20.00"), Decimal("1.00"), ts("2024-01-23")),
        (4, 1, 2, Decimal("30.00"), Decimal("1.00"), ts("2024-01-24")),
    ])
    members = _members(spark, ["2024-01-05", "2024-01-22", "2024-01-24"])
    shop = {r.day.day: r.gmv for r in D.growth_series(members, orders, AS_OF).collect()}
    assert shop == {22: Decimal("110.00"), 24: Decimal("140.00")}
    exact = {r.day.day: r for r in D.growth_series_exact(members, orders, AS_OF).collect()}
    assert sorted(exact) == list(range(22, 31))
    assert [exact[d].gmv for d in (22, 23, 24)] == [Decimal("110.00"), Decimal("130.00"), Decimal("160.00")]
    assert [exact[d].member_count for d in (22, 23, 24, 30)] == [2, 2, 3, 3]
    assert [exact[d].order_count for d in (22, 23, 24)] == [2, 3, 4]


def test_funnel_and_heat_meanings_of_order(spark):
    orders = shop_frame(spark, "shop_order", [
        (1, 1, 2, Decimal("1.00"), Decimal("1.00"), ts("2024-01-02")),
        (2, 1, 2, Decimal("1.00"), Decimal("1.00"), ts("2024-01-03")),
        (3, 2, 2, Decimal("1.00"), Decimal("1.00"), ts("2024-01-03")),
        (4, 3, 1, Decimal("1.00"), Decimal("1.00"), ts("2024-01-03")),
        (5, 3, 1, Decimal("1.00"), Decimal("1.00"), ts("2024-01-04")),
        (6, None, 2, Decimal("1.00"), Decimal("1.00"), ts("2024-01-04")),
    ])
    grants = shop_frame(spark, "coupon_member", [(1, 4, 1, ts("2024-01-02")), (2, 4, 1, ts("2024-01-02"))])
    events = shop_frame(spark, "behavior", [
        (1, 1, "present", ts("2024-01-01")), (1, 1, "present", ts("2024-01-01")),
        (2, None, "click", ts("2024-01-01")), (3, 9, "Click", ts("2024-01-01")),
    ])
    funnel = {r.stage: r.members for r in D.conversion_funnel(events, orders, grants).collect()}
    assert funnel == {"present": 1, "click": 0, "add_cart": 0, "order": 2, "order_again": 1, "charge_coupon": 1}
    members = _members(spark, ["2024-01-01"] * 3)
    heat = D.member_heat(members, orders, grants).first()
    assert (heat.order_once, heat.order_again) == (1, 2)
    rates = {r.stage: r.percent for r in D.funnel_rates(events, orders, grants).collect()}
    assert rates["present"] == 100.0 and rates["order"] == 200.0


def test_funnel_rates_null_when_first_stage_empty(spark):
    empty_events = shop_frame(spark, "behavior", [])
    orders = shop_frame(spark, "shop_order", [(1, 1, 2, Decimal("1.00"), Decimal("1.00"), ts("2024-01-02"))])
    grants = shop_frame(spark, "coupon_member", [])
    rows = D.funnel_rates(empty_events, orders, grants).collect()
    assert len(rows) == 6 and all(r.percent is None for r in rows)


def test_week_on_week_zero_fills_seven_days(spark):
    m = _members(spark, ["2024-01-29", "2024-01-22T10:00:00", "2024-01-23", "2024-01-30", "2024-01-15"])
    rows = {r.days_ago: (r.current_count, r.previous_count) for r in D.week_on_week(m, "create_time", AS_OF).collect()}
    assert rows == {1: (1, 1), 2: (0, 0), 3: (0, 0), 4: (0, 0), 5: (0, 0), 6: (0, 0), 7: (1, 0)}


def test_subscription_counts_treat_both_missing_forms_alike(spark):
    m = shop_frame(spark, "shop_member", [
        (1, "1", 1, 1, "x", 1, None), (2, "1", 1, 1, "null", 1, None), (3, "1", 1, 1, None, 1, None),
    ])
    r = D.subscription_counts(m).first()
    assert (r.sub_count, r.unsub_count) == (1, 2)
    shares = {(r.dimension, r.value): r.percent for r in D.share_of_total(m).collect()}
    assert abs(shares[("subscription", "not_follows")] - 200 / 3) < 1e-9
    assert shares[("sex", "1")] == 100.0


def test_overview_of_hand_counted_members(spark):
    members = shop_frame(spark, "shop_member", [
        (1, "555", 1, 1, "open", 1, None), (2, "null", 1, 2, "null", 1, None), (3, None, None, 2, None, 1, None),
        (4, "556", 2, None, "open", 1, None), (5, " null", 2, 2, "open", -1, None),
    ])
    price = Decimal("1.00")
    orders = shop_frame(spark, "shop_order", [(i, m, 2, price, price, None) for i, m in enumerate([1, 1, 2, None, 9])])
    grants = shop_frame(spark, "coupon_member", [(1, 5, 1, None), (1, 6, 1, None), (4, 5, 2, None)])
    row = D.member_overview(members, orders, grants).first().asDict(recursive=True)
    assert row == {
        "by_sex": [{"sex": None, "member_count": 1}, {"sex": 1, "member_count": 2}, {"sex": 2, "member_count": 2}],
        "by_channel": [{"channel": None, "member_count": 1}, {"channel": 1, "member_count": 1}, {"channel": 2, "member_count": 3}],
        "sub_count": 3, "unsub_count": 2, "reg": 2, "complete": 3, "order_once": 2, "order_again": 1, "coupon": 2,
    }
    empty = D.member_overview(members.limit(0), orders.limit(0), grants.limit(0)).first()
    assert (empty.by_sex, empty.by_channel, empty.sub_count, empty.reg, empty.coupon) == ([], [], 0, 0, 0)
