"""Campaigns, open coupons, complaints, linked accounts, lookalikes and next terms on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter
from decimal import Decimal

import pytest

from tagbrew.functions.graph import components
from tagbrew.operators.accounts import linked_accounts
from tagbrew.operators.complaints import complaints_by_product, feedback_orders
from tagbrew.operators.coupons import campaign_uplift, open_coupons_daily
from tagbrew.operators.search_stats import next_terms
from tagbrew.plans import dashboard_jobs, search_jobs
from tagbrew.session import shared_dir
from tests.conftest import rows_of, shop_frame, tables_dir, ts


def members(spark, rows):
    """Members from (id, phone, open id, sign-up)."""
    return shop_frame(spark, "shop_member", [(i, phone, None, None, open_id, None, joined) for i, phone, open_id, joined in rows])


def orders(spark, rows):
    """Orders from (order id, member, status, time)."""
    return shop_frame(spark, "shop_order", [(o, m, status, Decimal(1), None, time) for o, m, status, time in rows])


def test_uplift_compares_members_of_the_day_over_seven_full_days(spark):
    member = members(spark, [(i, None, None, ts("2019-06-01")) for i in range(1, 5)] + [(5, None, None, None), (6, None, None, ts("2019-07-01"))])
    grants = shop_frame(spark, "coupon_member", [
        (1, 2, 2, ts("2019-07-01T10:00:00")), (1, 2, 2, ts("2019-07-01T11:00:00")), (2, 2, 2, ts("2019-07-01T00:00:00")),
        (6, 2, 2, ts("2019-07-01T12:00:00")),  # joined that day, so not compared
        (3, 2, 1, ts("2019-07-01T12:00:00")), (3, 1, 2, ts("2019-07-01T12:00:00")),  # bought, or the free one
        (99, 3, 2, ts("2019-07-02T12:00:00")),  # no such member, but a campaign
    ])
    purchase = orders(spark, [
        (1, 1, 2, ts("2019-07-08T23:59:59")), (2, 2, 2, ts("2019-07-01T23:59:59")), (3, 2, 2, ts("2019-07-09T00:00:00")),
        (4, 3, 2, ts("2019-07-02T00:00:00")), (4, 3, 2, ts("2019-07-02T00:00:00")), (5, 4, 1, ts("2019-07-03T00:00:00")),
        (6, 6, 2, ts("2019-07-03T00:00:00")),
    ])
    found = {r.coupon_id: tuple(r)[1:] for r in campaign_uplift(member, purchase, grants).collect()}
    assert found[2] == (dt.date(2019, 7, 1), 2, 1, 3, 1, pytest.approx(1 / 2 - 1 / 3))
    assert found[3] == (dt.date(2019, 7, 2), 0, 0, 6, 3, None)  # members 1, 2 and 6; member 3 ordered on the day itself
    assert len(found) == 2
    assert campaign_uplift(member.limit(0), purchase, grants.limit(0)).isEmpty()


def test_open_coupons_add_up_from_day_to_day(spark):
    coupon = shop_frame(spark, "coupon", [(2, Decimal("10.00"))])
    grants = shop_frame(spark, "coupon_member", [
        (1, 2, 2, ts("2019-11-01T10:00:00")), (1, 2, 1, ts("2019-11-01T10:00:00")),  # one grant
        (2, 2, 2, ts("2019-11-01T10:00:00")), (3, None, 2, ts("2019-11-03T10:00:00")), (3, 27, 2, ts("2019-11-03T10:00:00")),
    ])
    uses = shop_frame(spark, "order_coupon", [(1, 1, 2, ts("2019-11-01T10:00:00")), (2, 1, 2, ts("2019-11-01T10:00:00"))])
    purchase = orders(spark, [(1, 1, 2, ts("2019-11-05T10:00:00")), (2, 1, 2, ts("2019-11-04T10:00:00"))])
    rows = open_coupons_daily(coupon, grants, uses, purchase, dt.date(2019, 11, 14)).orderBy("day").collect()
    assert [r.day.day for r in rows] == list(range(1, 14))
    by_day = {r.day.day: tuple(r)[1:] for r in rows}
    assert by_day[1] == (2, 0, 0, 2, Decimal(20)) and by_day[3] == (2, 0, 0, 4, Decimal(20))
    assert by_day[4] == (0, 1, 0, 3, Decimal(10)) and by_day[9] == (0, 0, 1, 2, Decimal(0)) and by_day[11] == (0, 0, 2, 0, Decimal(0))
    before = 0
    for r in rows:
        assert r.open_coupons == before + r.granted - r.redeemed - r.expired
        before = r.open_coupons
    assert open_coupons_daily(coupon, grants, uses, purchase, dt.date(2019, 11, 1)).isEmpty()
    assert open_coupons_daily(coupon, grants.limit(0), uses, purchase, dt.date(2019, 11, 14)).isEmpty()


def test_feedback_is_about_the_latest_completed_order(spark):
    purchase = orders(spark, [
        (1, 7, 2, ts("2019-09-01T10:00:00")), (2, 7, 2, ts("2019-09-05T10:00:00")), (3, 7, 2, ts("2019-09-05T10:00:00")),
        (4, 7, 1, ts("2019-09-05T11:00:00")), (3, 7, 2, ts("2019-09-05T10:00:00")), (5, 8, 2, ts("2019-09-05T10:00:00")),
    ])
    feedback = shop_frame(spark, "feedback", [(1, 7, 1), (2, 7, 2), (3, 7, 3), (4, 7, None), (5, None, 4), (6, 8, 4), (7, 7, 4)])
    times = shop_frame(spark, "feedback_time", [
        (1, ts("2019-09-05T10:00:00")), (2, ts("2019-09-05T09:59:59")), (3, ts("2019-08-31")), (4, ts("2019-10-20")),
        (5, ts("2019-10-20")), (6, None),
    ])
    assert rows_of(feedback_orders(purchase, feedback, times)) == sorted([(1, 3), (2, 1), (None, 3)], key=repr)
    lines = shop_frame(spark, "order_commodity", [(1, 4), (1, 4), (3, 4), (3, 5), (4, 4), (5, 4), (5, None), (9, 4)])
    assert rows_of(complaints_by_product(purchase, lines, feedback, times)) == [
        (4, 3, 1, 1, 0, 0, 2, round(2 / 3, 9)), (5, 1, 1, 0, 0, 0, 1, 1.0),
    ]


def test_accounts_are_linked_through_phones_and_open_ids(spark):
    shared_dir(spark)
    # made-up phone numbers
    member = members(spark, [
        (1, "+86-130 0000 0001", None, None), (2, " 13000000001", "A", None), (3, None, "A", None), (4, "null", "a", None),
        (5, "null", "null", None), (6, "-", " ", None), (7, "", "", None), (8, " +8613000000002", "null", None), (9, "13000000002", None, None),
    ])
    found = {r.member_id: (r.person_id, r.accounts) for r in linked_accounts(member).collect()}
    assert found == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1), 7: (7, 1), 8: (8, 2), 9: (8, 2)}
    assert linked_accounts(member.limit(0)).isEmpty()


def test_long_chains_are_one_component(spark):
    shared_dir(spark)
    nodes = list(range(300))
    random.Random(3).shuffle(nodes)
    links = [(a, b) for part in (nodes[:200], nodes[200:]) for a, b in zip(part, part[1:])] + [(5, 5)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {n: min(part) for part in (nodes[:200], nodes[200:]) for n in part}


def test_next_terms_count_users_once(spark):
    def line(time, user, term):
        return (f"{time}\t{user}\t[{term}]\t1 1\tu",)

    lines = shop_frame(spark, "search_log", [
        line("10:00:00", "u", "a"), line("10:00:00", "u", "b"), line("10:30:00", "u", "b"), line("10:30:00", "u", "b"),
        line("11:00:01", "u", "c"), line("23:00:00", "u", "a"), line("23:10:00", "u", "b"), line("09:00:00", "v", "a"),
        line("09:00:01", "v", "c"), line("24:00:00", "w", "a"), line("9:00:00", "w", "b"), ("10:00:00\tw",), ("",),
    ])
    assert rows_of(next_terms(lines)) == [("[a]", 1, "[b]", 1), ("[a]", 2, "[c]", 1)]
    assert rows_of(next_terms(lines, top=1)) == [("[a]", 1, "[b]", 1)]


def test_next_terms_of_odd_lines_equal_plain_ones(spark):
    # made up for the test: empty users and terms, repeated lines, several terms at one second, a user with one search
    searches = [
        (36000, "", ""), (36000, "", "a"), (36001, "", "a"), (36001, "", "b"), (36001, "", "b"), (37801, "", ""), (39602, "", "c"),
        (0, "u", "a"), (5, "u", "b"), (5, "u", "c"), (9, "u", "a"), (14, "u", "b"), (86399, "u", "a"), (50, "v", "a"), (7, "U", "a"), (8, "U", " b"),
    ]
    lines = shop_frame(spark, "search_log", [
        (f"{t // 3600:02}:{t // 60 % 60:02}:{t % 60:02}\t{user}\t{term}",) for t, user, term in searches
    ]).repartition(3)
    pairs = set()
    for time, user, term in searches:
        after = min((t for t, u, _ in searches if u == user and t > time), default=None)
        if after is not None and after - time <= 1800:
            pairs |= {(user, term, b) for t, u, b in searches if (t, u) == (after, user) and b != term}
    users = Counter((a, b) for _, a, b in pairs)
    expected = []
    for term in {a for a, _ in users}:
        best = sorted((-n, b) for (a, b), n in users.items() if a == term)[:3]
        expected += [(term, k, b, -n) for k, (n, b) in enumerate(best, 1)]
    assert rows_of(next_terms(lines)) == sorted(expected, key=repr)


def test_next_terms_move_a_line_once_before_it_is_part_of_a_search(spark):
    plan = search_jobs.search_next_terms(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(user_id#\d+, second#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(user_id#\d+, second#\d+, term", plan)


def test_refreshing_the_dashboard_twice_leaves_the_same_points(spark):
    first = rows_of(dashboard_jobs.dashboard_refresh(spark, tables_dir("sf0.001")))
    again = rows_of(dashboard_jobs.dashboard_refresh(spark, tables_dir("sf0.001")))
    assert first == again and len({row[:3] for row in first}) == len(first)
    assert len({row[0] for row in first}) == 10
