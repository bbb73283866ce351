"""Calendar helpers and the exact rank helper, against brute force."""

from __future__ import annotations

import datetime as dt
import random

from tagbrew.functions import calendar as C
from tagbrew.functions.timeutil import add_months
from tagbrew.operators.insights import rows_below


def test_month_steps_clamp_to_month_end():
    assert add_months(dt.datetime(2024, 3, 31), -1) == dt.datetime(2024, 2, 29)
    assert add_months(dt.datetime(2019, 11, 30), -1) == dt.datetime(2019, 10, 30)
    assert add_months(dt.datetime(2023, 12, 31, 5), 2) == dt.datetime(2024, 2, 29, 5)


def test_relative_period_is_half_open(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 2, 29)), (2, dt.datetime(2024, 3, 30, 23, 59)), (3, dt.datetime(2024, 3, 31)),
         (4, dt.datetime(2024, 2, 28, 23, 59, 59)), (5, None)],
        "id INT, t TIMESTAMP_NTZ",
    )
    got = sorted(r.id for r in C.relative_period(df, "t", "2024-03-31", -1, 0, unit="month").collect())
    assert got == [1, 2]
    got = sorted(r.id for r in C.relative_period(df, "t", "2024-03-31", -2, None, unit="day").collect())
    assert got == [2, 3]


def test_calendar_week_monday_to_sunday(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2019, 11, 18)), (2, dt.datetime(2019, 11, 24, 23, 59)), (3, dt.datetime(2019, 11, 25)),
         (4, dt.datetime(2019, 11, 17, 23, 59))],
        "id INT, t TIMESTAMP_NTZ",
    )
    rows = C.calendar_week(df, "t", "2019-11-30", offset=-1).collect()
    assert sorted(r.id for r in rows) == [1, 2]
    assert {(r.week_start, r.week_end) for r in rows} == {(dt.date(2019, 11, 18), dt.date(2019, 11, 24))}


def test_expand_months_both_ends_and_reversed(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2023, 11, 30), dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 1), dt.date(2023, 11, 30)),
         (3, dt.date(2024, 2, 10), dt.date(2024, 2, 11))],
        "id INT, a DATE, b DATE",
    )
    got = sorted((r.id, r.month) for r in C.expand_months(df, "a", "b").collect())
    assert got == [(1, "2023-11"), (1, "2023-12"), (1, "2024-01"), (3, "2024-02")]


def test_calendar_columns_and_parsing(spark):
    df = spark.createDataFrame([(" 2019-11-05 10:00:00 ",), ("  ",), ("not a time",), (None,)], "t STRING")
    parsed = C.parse_times(df, "t")
    cols = C.with_calendar(parsed, "t").collect()
    assert cols[0].day == dt.date(2019, 11, 5) and cols[0].days_in_month == 30
    assert cols[0].month_start == dt.date(2019, 11, 1) and cols[0].day_text == "2019-11-05"
    assert all(r.t is None and r.day is None for r in cols[1:])


def test_rows_below_matches_brute_force_with_one_or_many_ranges(spark):
    rnd = random.Random(5)
    vals = [(i, rnd.choice([1, 1, 1, 2, 3]) if i % 3 else rnd.randint(0, 200),
             None if i % 31 == 0 else round(rnd.random(), 3)) for i in range(800)]
    df = spark.createDataFrame(vals, "id LONG, a LONG, b DOUBLE")
    for ranges in (1, 2, 40):
        got = {r.id: (r.la, r.lb) for r in rows_below(df, [("a", "la"), ("b", "lb")], ranges).collect()}
        for i, a, b in vals:
            la = sum(1 for _, x, _ in vals if x < a)
            lb = None if b is None else sum(1 for _, _, y in vals if y is not None and y < b)
            assert got[i] == (la, lb)


def test_pair_counts_match_brute_force_across_blocks(spark):
    import itertools
    from collections import Counter

    from tagbrew.operators import insights

    rnd = random.Random(9)
    lines = [(o, rnd.randint(1, 60)) for o in range(300) for _ in range(rnd.randint(0, 6))]
    lines += [(7, 5), (7, 5), (8, None), (None, 3)]
    counts = Counter()
    baskets = {}
    for o, c in lines:
        if o is not None and c is not None:
            baskets.setdefault(o, set()).add(c)
    for items in baskets.values():
        counts.update(itertools.combinations(sorted(items), 2))
    df = spark.createDataFrame(lines, "order_id BIGINT, commodity_id BIGINT")
    for block in (1024, 8):
        got = {(r.commodity_a, r.commodity_b): (r.orders, r.support)
               for r in insights.commodity_pair_support(df, block_items=block).collect()}
        assert {k: v[0] for k, v in got.items()} == dict(counts)
        assert all(abs(v[1] - v[0] / len(baskets)) < 1e-12 for v in got.values())
