"""Reports on small tables whose answers were worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tagbrew.operators import dashboard as D
from tagbrew.operators import insights as I
from tagbrew.operators import search_stats as S
from tagbrew.operators.profile import PROFILE_SCHEMA
from tagbrew.sources.documents import json_records, read_documents
from tests.conftest import rows_of, shop_frame, ts

AS_OF = dt.date(2024, 1, 30)
COMPLETED, OPEN = 2, 1
BOUGHT, ISSUED = 1, 2


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def orders(spark, rows):
    """Orders from (order, member, status, price, time); both prices are equal."""
    return shop_frame(spark, "shop_order", [
        (o, m, status, price and Decimal(price), price and Decimal(price), t and ts(t)) for o, m, status, price, t in rows
    ])


@pytest.fixture(scope="module")
def members(spark):
    return shop_frame(spark, "shop_member", [
        (3, "555", 1, 4, "o", 1, ts("2024-01-21T23:59:59")), (5, "556", 2, 4, "o", 1, ts("2024-01-22")),
        (9, "557", 1, None, "o", 1, ts("2024-01-22T12:00:00")), (7, "558", None, 1, "o", 1, ts("2024-01-22T13:00:00")),
        (8, "559", 6, 4, "o", 1, ts("2024-02-02")), (10, "560", 1, 1, "o", 1, None),
    ])


def test_members_by_sex_and_channel(members):
    assert {r.sex: r.member_count for r in D.members_by_sex(members).collect()} == {1: 3, 2: 1, None: 1, 6: 1}
    assert {r.channel: r.member_count for r in D.members_by_channel(members).collect()} == {4: 3, 1: 2, None: 1}


def test_shares_of_no_members_list_both_subscriptions(members):
    assert rows_of(D.share_of_total(members.limit(0))) == [
        ("subscription", "follows", 0, None), ("subscription", "not_follows", 0, None)
    ]


def test_daily_members_give_the_highest_id_not_a_total(members):
    assert rows_of(D.daily_members(members, AS_OF)) == [(day("2024-01-22"), 3, 9), (day("2024-02-02"), 1, 8)]


def test_daily_gmv_sums_list_prices_of_any_status(spark):
    got = D.daily_gmv(orders(spark, [
        (1, 1, COMPLETED, "99.00", "2024-01-21T23:59:59"), (20, 1, COMPLETED, "10.50", "2024-01-22"),
        (12, 2, OPEN, "4.50", "2024-01-22T09:00:00"), (13, None, OPEN, None, "2024-01-23"),
    ]), AS_OF)
    assert {r.day.day: (r.order_count, r.gmv) for r in got.collect()} == {22: (20, Decimal("15.00")), 23: (13, None)}


def test_free_reminders_count_issued_first_order_coupons_only(spark):
    grants = shop_frame(spark, "coupon_member", [
        (1, 1, ISSUED, ts("2024-01-23")), (2, 1, ISSUED, ts("2024-01-23T10:00:00")), (2, 1, BOUGHT, ts("2024-01-23")),
        (3, 2, ISSUED, ts("2024-01-23")), (4, 1, ISSUED, ts("2024-01-22T23:59:59")), (5, 1, ISSUED, ts("2024-03-01")),
        (6, 1, None, ts("2024-01-24")), (7, None, ISSUED, ts("2024-01-24")),
    ])
    assert rows_of(D.free_coupon_reminders(grants, AS_OF)) == [(day("2024-01-23"), 2), (day("2024-03-01"), 1)]


def test_funnel_members_narrow_from_stage_to_stage(spark):
    bought = orders(spark, [
        (1, 1, COMPLETED, "1", "2024-01-01"), (2, 2, COMPLETED, "1", "2024-01-01"), (2, 2, COMPLETED, "1", "2024-01-01"),
        (3, 3, COMPLETED, "1", "2024-01-01"), (4, 3, COMPLETED, "1", "2024-01-02"), (5, 4, OPEN, "1", "2024-01-02"),
        (6, None, COMPLETED, "1", "2024-01-02"),
    ])
    grants = shop_frame(spark, "coupon_member", [(1, 5, BOUGHT, None), (2, 5, ISSUED, None), (3, 5, BOUGHT, None), (4, 5, BOUGHT, None)])
    assert rows_of(D.funnel_members(bought, grants)) == [
        ("charge_coupon", 3), ("order", 1), ("order", 2), ("order", 3), ("order_again", 2), ("order_again", 3),
    ]


def test_rfm_scores_share_ties_and_skip_strangers(spark, members):
    """Four buyers, so a value above L others scores 1 + floor(5 L / 4)."""
    got = I.rfm_scores(members, orders(spark, [
        (1, 3, COMPLETED, "10", "2024-01-29"), (2, 5, COMPLETED, "10", "2024-01-20"), (3, 5, COMPLETED, "20", "2024-01-28"),
        (3, 5, COMPLETED, "20", "2024-01-28"), (4, 9, COMPLETED, None, "2024-01-10"), (5, 7, COMPLETED, "50", "2024-01-28"),
        (6, 99, COMPLETED, "500", "2024-01-29"), (7, 8, OPEN, "500", "2024-01-29"), (8, 8, COMPLETED, "500", "2024-01-30"),
    ]), AS_OF)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        3: (1, 1, Decimal("10.00"), 4, 1, 2), 5: (2, 2, Decimal("30.00"), 2, 4, 3),
        9: (20, 1, Decimal("0.00"), 1, 1, 1), 7: (2, 1, Decimal("50.00"), 2, 1, 4),
    }


def test_channel_spend_counts_members_without_orders(spark):
    profiles = spark.createDataFrame([
        (1, 2, Decimal("30.00")), (1, 1, None), (1, None, None), (2, None, None), (None, 3, Decimal("9.00")),
    ], "channel INT, order_count BIGINT, order_money DECIMAL(28,2)")
    assert {r.channel: tuple(r)[1:] for r in I.channel_spend_summary(profiles).collect()} == {
        1: (3, 2, 3, Decimal("30.00"), 15.0), 2: (1, 0, None, Decimal("0.00"), None), None: (1, 1, 3, Decimal("9.00"), 9.0),
    }


def test_category_buyers_ignore_repeated_order_rows(spark):
    bought = orders(spark, [(1, 1, OPEN, "1", None), (1, 1, OPEN, "1", None), (2, 1, OPEN, "1", None), (3, None, OPEN, "1", None)])
    lines = shop_frame(spark, "order_commodity", [(1, 1), (1, 4), (1, 5), (2, 4), (3, 2), (3, 77), (8, 1), (2, None)])
    assert rows_of(I.category_buyers(bought, lines)) == [("coffee", 4, 3, 1), ("juice", 1, 1, 1), ("unknown", 1, 1, 0)]


def test_cohort_retention_fills_months_without_orders(spark):
    joined = shop_frame(spark, "shop_member", [
        (1, "5", 1, 1, "o", 1, ts("2024-01-31T23:00:00")), (2, "5", 1, 1, "o", 1, ts("2024-01-01")), (3, "5", 1, 1, "o", 1, ts("2024-02-10")),
        (4, "5", 1, 1, "o", 1, ts("2023-12-31")),
    ])
    bought = orders(spark, [
        (1, 1, OPEN, "1", "2024-01-31T23:30:00"), (2, 1, OPEN, "1", "2024-03-01"), (3, 2, OPEN, "1", "2024-03-05"),
        (4, 2, OPEN, "1", "2024-03-06"), (5, 3, OPEN, "1", "2024-01-05"), (6, 4, OPEN, "1", "2024-02-01"),
    ])
    got = I.registration_cohort_retention(joined, bought, "2024-01-01", "2024-03-31")
    assert rows_of(got) == [
        ("2024-01", 0, 2, 1, 0.5), ("2024-01", 1, 2, 0, 0.0), ("2024-01", 2, 2, 2, 1.0),
        ("2024-02", 0, 1, 0, 0.0), ("2024-02", 1, 1, 0, 0.0),
    ]


def test_delivery_delays_reach_each_threshold_inclusively(spark):
    runs = shop_frame(spark, "delivery", [
        (1, 1, ts("2024-01-01T10:00:00"), ts("2024-01-01T10:15:00")), (2, 1, ts("2024-01-01T10:00:00"), ts("2024-01-01T10:14:59")),
        (3, 1, ts("2024-01-01T23:50:00"), ts("2024-01-02T00:50:00")), (4, 1, ts("2024-01-01T12:00:00"), None),
        (5, 1, None, ts("2024-01-01T12:00:00")),
    ])
    assert rows_of(I.delivery_delay_daily(runs)) == [(day("2024-01-01"), 4, 1, 2, 1, 1, 1)]


def test_coupon_converts_from_its_grant_until_eight_days_later(spark):
    grants = shop_frame(spark, "coupon_member", [
        (1, 5, ISSUED, ts("2024-01-01T12:00:00")), (2, 5, ISSUED, ts("2024-01-01T12:00:00")), (2, 5, ISSUED, ts("2024-01-01T12:00:00")),
        (3, 5, ISSUED, ts("2024-01-01T12:00:00")), (4, 5, ISSUED, ts("2024-01-01T12:00:00")), (1, 6, ISSUED, ts("2024-02-01")),
    ])
    bought = orders(spark, [
        (1, 1, COMPLETED, "1", "2024-01-01T12:00:00"), (2, 2, COMPLETED, "1", "2024-01-09T12:00:00"),
        (3, 3, COMPLETED, "1", "2024-01-01T11:59:59"), (4, 3, OPEN, "1", "2024-01-02"), (5, 4, COMPLETED, "1", "2024-01-09T11:59:59"),
    ])
    assert rows_of(I.coupon_grant_to_order(grants, bought)) == [(5, 5, 4, 2, 0.5), (6, 1, 1, 0, 0.0)]


def test_daily_active_members_are_new_once(spark):
    events = shop_frame(spark, "behavior", [
        (1, 1, "click", ts("2024-01-01T08:00:00")), (2, 1, "present", ts("2024-01-01T09:00:00")), (3, 1, "click", ts("2024-01-02")),
        (4, 2, "add_cart", ts("2024-01-02")), (5, None, "click", ts("2024-01-03")),
    ])
    got = {r.day.day: (r.active_members, r.first_time_members) for r in I.daily_active_members(events).collect() if r.active_members}
    assert got == {1: (1, 1), 2: (2, 1)}


def test_hits_by_rank(spark):
    lines = spark.createDataFrame(
        [(f"00:00:01\tu\t[tea]\t{x}\turl",) for x in ("1 1", "01 1", "1 2", "2 1", "- 1", "3")], "value STRING"
    )
    assert rows_of(S.hits_by_rank(lines)) == [(1, 3, 2, round(2 / 3, 9)), (2, 1, 0, 0.0), (3, 1, 0, 0.0)]


def test_documents_bind_only_fitting_types(spark):
    sources = ['{"name": "Ida", "age": 40}', '{"name": 7, "age": "041"}', '{"age": 4.5}', "[1]", '{"name": ']
    docs = spark.createDataFrame([(str(i), s) for i, s in enumerate(sources)], "doc_id STRING, source STRING")
    got = {r.doc_id: (r.name, r.age, r.valid) for r in read_documents(docs).collect()}
    assert got == {"0": ("Ida", 40, True), "1": (None, 41, True), "2": (None, None, True), "3": (None, None, True), "4": (None, None, False)}


def test_profile_as_json_text(spark):
    row = (7, "555", None, 4, None, None, day("2024-01-02"), 2, None, Decimal("12.50"), [4, 1], None, [day("2024-01-03")], None, 60, None)
    text = json_records(spark.createDataFrame([row], PROFILE_SCHEMA)).first().json
    assert text == (
        '{"member_id":7,"phone":"555","channel":4,"reg_time":"2024-01-02","order_count":2,"order_money":12.50,'
        '"fav_goods":[4,1],"coupon_times":["2024-01-03"],"over_time":60}'
    )


def test_one_members_orders_are_split_in_the_quantile_join(spark):
    """A member with nine tenths of all orders does not end up in one task of the join."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        ids = spark.range(40_000)
        joined = ids.selectExpr("id", "cast(id % 2 as int) member_channel").where("id < 4000")
        bought = ids.selectExpr("id order_id", "if(id % 10 = 0, id div 10, 1) member_id", "cast(id % 100 as decimal(18,2)) pay_price")
        got = I.order_value_quantiles(joined, bought)
        rows = {(r.channel, r.quantile): float(r.pay_price) for r in got.collect()}
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan
    assert abs(rows[(1, 0.5)] - 50) <= 2 and len(rows) == 6
