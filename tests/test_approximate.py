"""Approximate jobs stay within their stated error bounds against brute-force answers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tagbrew.functions.timeutil import seconds_between
from tagbrew.operators.search_stats import term_counts
from tagbrew.plans import insight_jobs, search_jobs
from tagbrew.sources.tables import ShopTables
from tests.conftest import tables_dir

FOLDERS = ("sf0.01", "odd")


def _rank_ok(values: list, v, q: float, slack: float) -> bool:
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and min(abs(r - q * n) for r in ranks) <= slack


def test_delivery_time_quantiles_within_rank_error(spark):
    for folder in FOLDERS:
        t = ShopTables(spark, tables_dir(folder))
        durations = [r.s for r in t.delivery.where(F.col("pick_time").isNotNull() & F.col("arrive_time").isNotNull())
                     .select(seconds_between("pick_time", "arrive_time").alias("s")).collect()]
        rows = insight_jobs.delivery_time_quantiles(spark, tables_dir(folder)).collect()
        assert sorted(r.quantile for r in rows) == [0.5, 0.9, 0.99]
        for r in rows:
            assert _rank_ok(durations, r.seconds, r.quantile, 0.01 * len(durations))


def test_order_value_quantiles_within_rank_error(spark):
    for folder in FOLDERS:
        t = ShopTables(spark, tables_dir(folder))
        orders = (t.order.where(F.col("pay_price").isNotNull()).dropDuplicates(["order_id"])
                  .join(t.member.select(F.col("id").alias("member_id"), F.col("member_channel").alias("channel")), "member_id"))
        by_channel = {}
        for r in orders.select("channel", "pay_price").collect():
            by_channel.setdefault(r.channel, []).append(r.pay_price)
        rows = insight_jobs.order_value_quantiles(spark, tables_dir(folder)).collect()
        assert len(rows) == 3 * len(by_channel)
        for r in rows:
            vals = by_channel[r.channel]
            assert _rank_ok(vals, r.pay_price, r.quantile, 0.01 * len(vals) + 1)


def test_stage_reach_within_five_percent(spark):
    for folder in FOLDERS:
        t = ShopTables(spark, tables_dir(folder))
        exact = {
            (r.day, r.stage): r.n
            for r in t.behavior.where(F.col("stage").isin("present", "click", "add_cart"))
            .groupBy(F.to_date("ts").alias("day"), "stage").agg(F.count_distinct("member_id").alias("n")).collect()
        }
        got = {(r.day, r.stage): r.members_estimate for r in insight_jobs.approx_stage_reach_daily(spark, tables_dir(folder)).collect()}
        assert set(got) == set(exact)
        for key, e in exact.items():
            assert abs(got[key] - e) <= 0.05 * e + 1


def test_heavy_terms_meet_the_thresholds(spark):
    for folder in FOLDERS:
        lines = ShopTables(spark, tables_dir(folder)).search_log
        counts = Counter({r.term: r.searches for r in term_counts(lines).collect()})
        n = sum(counts.values())
        got = {r.term: r.searches_estimate for r in search_jobs.approx_top_terms(spark, tables_dir(folder)).collect()}
        assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
        assert all(counts[t] >= 0.009 * n and abs(e - counts[t]) <= 0.001 * n for t, e in got.items())
