"""Profile features on small hand-worked tables, including NULLs and repeated rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from tagbrew.operators import profile as P
from tests.conftest import shop_frame, ts

D = Decimal


def _tables(spark, member=(), order=(), item=(), coupon=(), grant=(), delivery=(), feedback=()):
    return dict(
        member=shop_frame(spark, "shop_member", list(member)),
        purchase=shop_frame(spark, "shop_order", list(order)),
        order_item=shop_frame(spark, "order_commodity", list(item)),
        coupon=shop_frame(spark, "coupon", list(coupon)),
        coupon_grant=shop_frame(spark, "coupon_member", list(grant)),
        delivery=shop_frame(spark, "delivery", list(delivery)),
        feedback=shop_frame(spark, "feedback", list(feedback)),
    )


def _member(i, phone="555", sex=1, channel=1, open_id="o1", address=1, created="2024-01-01"):
    return (i, phone, sex, channel, open_id, address, ts(created) if created else None)


def test_order_features_do_not_multiply_spend_by_lines(spark):
    orders = [
        (1, 7, 2, D("20.00"), D("20.00"), ts("2024-01-03")),
        (2, 7, 2, D("20.00"), D("20.00"), ts("2024-01-05")),
        (3, 8, 1, D("9.00"), None, ts("2024-01-06")),
    ]
    items = [(1, 1), (1, 4), (2, 4), (2, 4), (9, 5), (2, None)]
    out = {r.member_id: r for r in P.order_features(
        shop_frame(spark, "shop_order", orders), shop_frame(spark, "order_commodity", items)).collect()}
    assert out[7].order_count == 2
    assert out[7].order_money == D("40.00")
    assert out[7].fav_goods == [1, 4]
    assert out[7].order_time == dt.date(2024, 1, 5)
    assert out[8].fav_goods == []
    assert out[8].order_money is None


def test_repeated_order_row_counts_spend_twice_but_one_order(spark):
    row = (1, 7, 2, D("10.00"), D("10.00"), ts("2024-01-03"))
    out = P.order_features(shop_frame(spark, "shop_order", [row, row]),
                           shop_frame(spark, "order_commodity", [])).collect()
    assert out[0].order_count == 1 and out[0].order_money == D("20.00")


def test_profile_nulls_and_empty_goods(spark):
    t = _tables(
        spark,
        member=[_member(1), _member(2, phone="null", open_id=None), _member(3, phone=" null")],
        order=[(10, 1, 2, D("5.00"), D("5.00"), ts("2024-01-02")),
               (11, 99, 2, D("5.00"), D("5.00"), ts("2024-01-02"))],
    )
    rows = {r.member_id: r for r in P.member_profile(**t).collect()}
    assert len(rows) == 3
    assert rows[1].fav_goods == [] and rows[1].order_count == 1
    assert rows[2].fav_goods is None and rows[2].order_count is None
    assert rows[2].phone is None and rows[2].sub_open_id is None
    assert rows[3].phone == " null"
    assert rows[2].coupon_times is None and rows[2].charge_money is None


def test_charge_money_half_of_known_bought_coupons(spark):
    t = _tables(
        spark,
        member=[_member(1), _member(2)],
        coupon=[(1, D("28.00")), (6, D("25.00"))],
        grant=[(1, 6, 1, ts("2024-01-02")), (1, 26, 1, ts("2024-01-03")), (1, 6, 2, ts("2024-01-04")),
               (2, 26, 1, ts("2024-01-02")), (2, None, 1, ts("2024-01-02"))],
    )
    alone = {r.member_id: r.charge_money for r in P.charge_money(t["coupon_grant"], t["coupon"]).collect()}
    assert alone == {1: D("12.50"), 2: None}
    rows = {r.member_id: r.charge_money for r in P.member_profile(**t).collect()}
    assert rows == {1: D("12.50"), 2: None}


def test_latest_feedback_and_free_coupon_and_fan_out(spark):
    t = _tables(
        spark,
        member=[_member(1)],
        grant=[(1, 1, 2, ts("2024-01-10")), (1, 1, 1, ts("2024-01-20"))],
        feedback=[(1, 1, 4), (2, 1, 1), (3, 1, 2)],
    )
    rows = P.member_profile(**t).collect()
    assert len(rows) == 1
    assert rows[0].free_coupon_time == dt.date(2024, 1, 20) and rows[0].feedback == 2
    fan = P.member_profile(**t, fan_out=True).collect()
    assert len(fan) == 6
    assert sorted((r.free_coupon_time.day, r.feedback) for r in fan) == sorted(
        (d, f) for d in (10, 20) for f in (4, 1, 2))


def test_latest_feedback_keeps_null_type_of_highest_id(spark):
    fb = shop_frame(spark, "feedback", [(1, 5, 3), (2, 5, None), (3, None, 1)])
    assert [(r.member_id, r.feedback) for r in P.latest_feedback(fb).collect()] == [(5, None)]


def test_delivery_latest_and_longest(spark):
    runs = [
        (1, 1, ts("2024-01-05T10:00:00"), ts("2024-01-05T11:00:00")),
        (2, 1, ts("2024-01-05T12:00:00"), ts("2024-01-05T12:10:00.900000")),
    ]
    d = shop_frame(spark, "delivery", runs)
    assert P.delivery_time(d, "latest").first().over_time == 600
    assert P.delivery_time(d, "longest").first().longest == 3600
    d2 = shop_frame(spark, "delivery", runs + [(3, 1, ts("2024-01-05T13:00:00"), None)])
    assert P.delivery_time(d2, "latest").first().over_time == -3000
    assert P.delivery_time(d2, "longest").first().longest == 3600


def test_coupon_times_sorted_with_repeats(spark):
    g = shop_frame(spark, "coupon_member", [
        (1, 5, 1, ts("2024-01-09")), (1, 6, 2, ts("2024-01-03")), (1, 5, 1, ts("2024-01-09")),
        (1, 1, 2, ts("2024-01-01")), (1, None, 2, ts("2024-01-02")),
    ])
    row = P.coupon_times(g).first()
    assert row.coupon_times == [dt.date(2024, 1, 3), dt.date(2024, 1, 9), dt.date(2024, 1, 9)]


def test_member_attributes_null_marker_only_exact(spark):
    m = shop_frame(spark, "shop_member", [_member(1, phone="null", open_id="null"),
                                          _member(2, phone="NULL", open_id=" null", created=None)])
    rows = {r.member_id: r for r in P.member_attributes(m).collect()}
    assert rows[1].phone is None and rows[1].sub_open_id is None
    assert rows[2].phone == "NULL" and rows[2].sub_open_id == " null" and rows[2].reg_time is None


def test_fan_out_repeats_equal_grants_and_reports(spark):
    """One member holds nearly all facts; every pairing is still a row of its own."""
    t = _tables(
        spark,
        member=[_member(1), _member(2), _member(3)],
        grant=[(1, 1, 2, ts("2024-01-10T08:00:00"))] * 20 + [(1, 1, 2, ts("2024-01-11"))] + [(2, 1, 2, None)],
        feedback=[(i, 1, 4) for i in range(30)] + [(40, 1, None), (41, 3, 2), (42, 3, 2)],
    )
    found = Counter((r.member_id, r.free_coupon_time, r.feedback) for r in P.member_profile(**t, fan_out=True).collect())
    tenth, eleventh = dt.date(2024, 1, 10), dt.date(2024, 1, 11)
    assert found == {
        (1, tenth, 4): 600, (1, tenth, None): 20, (1, eleventh, 4): 30, (1, eleventh, None): 1,
        (2, None, None): 1, (3, None, 2): 2,
    }
