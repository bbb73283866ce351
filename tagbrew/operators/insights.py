"""Further analyses of the shop tables: spend by channel, categories, baskets, cohorts,
delivery delays, data quality, coupon conversion, RFM scores and distributions.

Fact tables are aggregated to one row per key *before* any join, so a member, order
or coupon that holds a large share of the rows is reduced inside each task by partial
aggregation and never lands as a hot key in a join. Dimension-sized results
(channels, categories, days) are the only inputs to global windows.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagbrew.functions.calendar import expand_months
from tagbrew.functions.timeutil import date_lit, seconds_between, to_date, to_datetime, ts_lit
from tagbrew.operators.dashboard import COMPLETED_STATUS, COUPON_LIFE_DAYS, UPPER_STAGES
from tagbrew.operators.profile import member_attributes

#: Product categories as closed commodity id ranges.
CATEGORY_RANGES = (("coffee", 1, 4), ("juice", 5, 9), ("snacks", 10, 14), ("merchandise", 15, 19))
#: Slow-delivery thresholds in seconds.
SLOW_SECONDS = (900, 1800, 2700, 3600)


def category_of(commodity: str = "commodity_id"):
    """Category name of a commodity id; other non-NULL ids are ``unknown``."""
    expr = None
    for name, lo, hi in CATEGORY_RANGES:
        cond = F.col(commodity).between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.when(F.col(commodity).isNotNull(), "unknown")


def channel_spend_summary(profiles: DataFrame) -> DataFrame:
    """Per sign-up channel: members, buyers, orders and spend from the profiles."""
    return profiles.groupBy("channel").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("order_count").alias("buyers"),
        F.sum("order_count").cast("long").alias("orders"),
        F.sum(F.coalesce(F.col("order_money"), F.lit(0))).cast(T.DecimalType(38, 2)).alias("spend"),
    ).select(
        "channel", "members", "buyers", "orders", "spend",
        F.try_divide(F.col("spend").cast("double"), F.col("buyers").cast("double")).alias("spend_per_buyer"),
    )


def category_buyers(purchase: DataFrame, order_item: DataFrame) -> DataFrame:
    """Per category: item lines, distinct orders and distinct buyers.

    Lines are first counted per (order, category); that small table is joined to the
    distinct orders, so a repeated order row never multiplies lines and an order with
    very many lines is a single row in the join.
    """
    lines = (
        order_item.where(F.col("commodity_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("order_id", category_of().alias("category"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    orders = purchase.where(F.col("order_id").isNotNull()).select("order_id", "member_id").distinct()
    joined = lines.join(orders, "order_id")
    # Rows sharing an order id are copies, so an order has one member and each joined
    # row is one (order, category): counting rows counts orders, and only buyers need
    # a distinct count (one distinct aggregate, so no row is copied per aggregate).
    return joined.groupBy("category").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("member_id").alias("buyers"),
    )


_PAIR_SCHEMA = T.StructType([
    T.StructField("commodity_a", T.LongType()),
    T.StructField("commodity_b", T.LongType()),
    T.StructField("orders", T.LongType()),
])

#: Largest number of distinct commodities in one block of baskets (the block's
#: co-occurrence matrix is this size squared).
_BLOCK_ITEMS = 1024


def _block_pairs(baskets: list[np.ndarray]) -> pd.DataFrame:
    """Pair counts of a block of baskets as the upper triangle of Xᵀ·X.

    The product runs in float64 so it uses BLAS; counts stay far below 2**53, so they
    are exact.
    """
    items, codes = np.unique(np.concatenate(baskets), return_inverse=True)
    incidence = np.zeros((len(baskets), len(items)), dtype=np.float64)
    rows = np.repeat(np.arange(len(baskets)), [len(b) for b in baskets])
    incidence[rows, codes] = 1.0
    co = incidence.T @ incidence
    a, b = np.nonzero(np.triu(co, k=1))
    return pd.DataFrame({"commodity_a": items[a], "commodity_b": items[b], "orders": np.rint(co[a, b]).astype(np.int64)})


def _blocks(baskets: list[np.ndarray], block_items: int = _BLOCK_ITEMS):
    """Split baskets into consecutive blocks with at most ``block_items`` distinct items."""
    if not baskets:
        return
    if len(np.unique(np.concatenate(baskets))) <= block_items:
        yield baskets
        return
    block: list[np.ndarray] = []
    seen: set = set()
    for basket in baskets:
        new = seen.union(basket.tolist())
        if block and len(new) > block_items:
            yield block
            block, new = [], set(basket.tolist())
        block.append(basket)
        seen = new
    if block:
        yield block


def _pair_counts(batches, block_items: int = _BLOCK_ITEMS):
    for pdf in batches:
        baskets = [np.asarray(b, dtype=np.int64) for b in pdf["items"] if b is not None and len(b) > 1]
        parts = [_block_pairs(block) for block in _blocks(baskets, block_items)]
        parts = [p for p in parts if len(p)]
        if parts:
            yield pd.concat(parts).groupby(["commodity_a", "commodity_b"], as_index=False)["orders"].sum()


def commodity_pair_support(order_item: DataFrame, block_items: int = _BLOCK_ITEMS) -> DataFrame:
    """How many orders hold each pair of commodities, and that as a share of all baskets.

    A basket is the set of distinct commodities of an order (one shuffle by order id,
    with duplicates removed inside each task first, so an order's basket is at most the
    catalogue in size). Each task then counts the pairs of its baskets with one matrix
    product per block of baskets and emits only distinct pairs with their counts; a
    second aggregation adds up the tasks' counts. ``block_items`` bounds the distinct
    commodities of one block (its matrix is that size squared).
    """
    baskets = (
        order_item.where(F.col("order_id").isNotNull() & F.col("commodity_id").isNotNull())
        .groupBy("order_id")
        .agg(F.collect_set("commodity_id").alias("items"))
    )
    n_baskets = baskets.agg(F.count(F.lit(1))).scalar()
    pairs = (
        baskets.select("items")
        .mapInPandas(partial(_pair_counts, block_items=block_items), _PAIR_SCHEMA)
        .groupBy("commodity_a", "commodity_b")
        .agg(F.sum("orders").cast("long").alias("orders"))
    )
    return pairs.select(
        "commodity_a", "commodity_b", "orders",
        (F.col("orders").cast("double") / n_baskets.cast("double")).alias("support"),
    )


def registration_cohort_retention(
    member: DataFrame, purchase: DataFrame, since="2019-06-01", through="2019-11-30"
) -> DataFrame:
    """Share of each monthly sign-up cohort ordering in each later month, zero-filled.

    Orders are reduced to distinct (member, month) before they meet the members; the
    cohort-by-month grid is generated per cohort row (one row per cohort and month).
    """
    first = to_date(since)
    last = to_date(through)
    last_month = date_lit(dt.date(last.year, last.month, 1))
    members = member.where(
        (F.col("create_time") >= ts_lit(first)) & (F.col("create_time") < ts_lit(last + dt.timedelta(days=1)))
    ).select(F.col("id").alias("member_id"), F.trunc(F.to_date("create_time"), "month").alias("cohort_month"))
    active_months = (
        purchase.where(F.col("member_id").isNotNull() & F.col("create_time").isNotNull())
        .select("member_id", F.trunc(F.to_date("create_time"), "month").alias("month"))
        .distinct()
    )
    offset = F.months_between("month", "cohort_month").cast("int")
    active = (
        members.join(active_months, "member_id")
        .where((F.col("month") >= F.col("cohort_month")) & (F.col("month") <= last_month))
        .groupBy("cohort_month", offset.alias("months_after"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    cohorts = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = cohorts.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(last_month, "cohort_month").cast("int"))).alias("months_after"),
    )
    return grid.join(active, ["cohort_month", "months_after"], "left").select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
        F.col("months_after").cast("int"),
        "cohort_size",
        F.coalesce(F.col("active"), F.lit(0)).cast("long").alias("active"),
        (F.coalesce(F.col("active"), F.lit(0)) / F.col("cohort_size")).cast("double").alias("rate"),
    )


def delivery_delay_daily(delivery: DataFrame, thresholds=SLOW_SECONDS) -> DataFrame:
    """Per pick-up day: runs, runs not yet arrived, and runs at least each threshold long."""
    runs = delivery.where(F.col("pick_time").isNotNull()).select(
        F.to_date("pick_time").alias("day"),
        F.col("arrive_time").isNull().alias("open"),
        seconds_between("pick_time", "arrive_time").alias("seconds"),
    )
    return runs.groupBy("day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("open").cast("long").alias("open"),
        *[F.count_if(F.col("seconds") >= s).cast("long").alias(f"over_{s}") for s in thresholds],
    )


def _key_check(facts: DataFrame, key: str, known: DataFrame, table: str) -> DataFrame:
    """rows, NULL keys and unknown keys of ``facts[key]`` against the key set ``known``.

    Facts are counted per key first; only distinct keys meet the reference keys.
    """
    per_key = facts.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    ref = known.select(F.col(known.columns[0]).alias("k")).distinct().withColumn("found", F.lit(True))
    checked = per_key.join(ref, "k", "left")
    return checked.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("k").isNull(), F.col("n"))).alias("null_keys"),
        F.sum(F.when(F.col("k").isNotNull() & F.col("found").isNull(), F.col("n"))).alias("unknown_keys"),
    ).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "null_keys", "unknown_keys")],
    )


def orphan_facts(
    member: DataFrame,
    purchase: DataFrame,
    order_item: DataFrame,
    coupon_grant: DataFrame,
    delivery: DataFrame,
    feedback: DataFrame,
    behavior: DataFrame,
) -> DataFrame:
    """Fact rows whose member or order key is NULL or points to nothing.

    The five member-keyed tables are checked together: their keys are labelled with
    the table, counted per (table, member) inside each task, and meet the member ids in
    a single join. One global aggregate then yields a row for every table, even an
    empty one. Member ids are unique in the member table; order ids repeat with
    re-imported rows, so the order check de-duplicates them.
    """
    member_keyed = (
        ("shop_order", purchase), ("coupon_member", coupon_grant), ("delivery", delivery),
        ("feedback", feedback), ("behavior", behavior),
    )
    keys = None
    for name, df in member_keyed:
        part = df.select(F.lit(name).alias("table_name"), F.col("member_id").alias("k"))
        keys = part if keys is None else keys.unionByName(part)
    per_key = keys.groupBy("table_name", "k").agg(F.count(F.lit(1)).alias("n"))
    known = member.select(F.col("id").alias("k"), F.lit(True).alias("found"))
    checked = per_key.join(known, "k", "left")
    totals = checked.agg(*[
        agg
        for name, _ in member_keyed
        for agg in (
            F.sum(F.when(F.col("table_name") == name, F.col("n"))).alias(f"{name}__rows"),
            F.sum(F.when((F.col("table_name") == name) & F.col("k").isNull(), F.col("n"))).alias(f"{name}__null"),
            F.sum(F.when((F.col("table_name") == name) & F.col("k").isNotNull() & F.col("found").isNull(), F.col("n")))
            .alias(f"{name}__unknown"),
        )
    ])
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("table_name"), F.lit("member_id").alias("column_name"),
            F.coalesce(F.col(f"{name}__rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.col(f"{name}__null"), F.lit(0)).cast("long").alias("null_keys"),
            F.coalesce(F.col(f"{name}__unknown"), F.lit(0)).cast("long").alias("unknown_keys"),
        )
        for name, _ in member_keyed
    ])
    member_checks = totals.select(F.inline(rows))
    order_check = _key_check(order_item, "order_id", purchase.select("order_id"), "order_commodity")
    return member_checks.unionByName(order_check)


def coupon_grant_to_order(coupon_grant: DataFrame, purchase: DataFrame) -> DataFrame:
    """Per coupon type: grants, granted members, and members with a completed order
    within the coupon's life (grant time g <= order time < g + 8 days).

    Completed orders are first reduced to each member's earliest and latest order time
    per day. A grant's life touches at most nine days, so each grant is checked against
    at most nine (member, day) rows by an equi-join; a member with very many orders is
    a handful of rows per day, never a fan-out of grant-order pairs.
    """
    life = COUPON_LIFE_DAYS
    grants = coupon_grant.where(F.col("coupon_id").isNotNull() & F.col("member_id").isNotNull()).select(
        "member_id", "coupon_id", F.col("create_time").alias("g")
    )
    days = (
        purchase.where(
            (F.col("order_status") == F.lit(COMPLETED_STATUS))
            & F.col("member_id").isNotNull()
            & F.col("create_time").isNotNull()
        )
        .groupBy("member_id", F.to_date("create_time").alias("day"))
        .agg(F.min("create_time").alias("first_t"), F.max("create_time").alias("last_t"))
    )
    distinct_grants = grants.where(F.col("g").isNotNull()).distinct()
    candidates = distinct_grants.select(
        "member_id", "coupon_id", "g",
        F.explode(F.sequence(F.to_date("g"), F.date_add(F.to_date("g"), life))).alias("day"),
    )
    end = F.col("g") + F.expr(f"INTERVAL {life} DAYS")
    # On a day, some order lies in [g, end) exactly when the day's latest order is at
    # or after g and its earliest is before end (the day is inside one grant's life or
    # on its first or last day, where one bound is the day's own edge).
    hit_day = (F.col("last_t") >= F.col("g")) & (F.col("first_t") < end)
    converted = (
        candidates.join(days, ["member_id", "day"])
        .where(hit_day)
        .select("coupon_id", "member_id")
        .distinct()
        .groupBy("coupon_id")
        .agg(F.count(F.lit(1)).alias("converted"))
    )
    granted = grants.groupBy("coupon_id").agg(
        F.count(F.lit(1)).alias("grants"),
        F.count_distinct("member_id").alias("granted_members"),
    )
    return granted.join(converted, "coupon_id", "left").select(
        "coupon_id", "grants", "granted_members",
        F.coalesce(F.col("converted"), F.lit(0)).cast("long").alias("converted"),
        (F.coalesce(F.col("converted"), F.lit(0)) / F.col("granted_members")).cast("double").alias("rate"),
    )


#: Value ranges that :func:`rows_below` sums side by side.
RANGES = 64


def rows_below(df: DataFrame, specs, ranges: int = RANGES) -> DataFrame:
    """For each (value_col, out_col) of ``specs``, add ``out_col``: how many rows of ``df``
    have a strictly smaller ``value_col`` (NULL values are not counted).

    Exact and distributed. Approximate quantiles cut each column into ranges. The distinct
    values of a range, with their row counts, are summed in value order in a window partition
    of their own, and each range is offset by the sizes of the ranges before it (one row each).
    """
    specs = list(specs)
    numeric = df.select(*[F.col(c).cast("double").alias(f"_v{i}") for i, (c, _) in enumerate(specs)])
    cut_at = [j / ranges for j in range(1, ranges)]
    found = numeric.approxQuantile(numeric.columns, cut_at, 0.2 / ranges) if cut_at else [[] for _ in specs]
    before = (Window.unboundedPreceding, -1)
    out = df
    for (value_col, out_col), quantiles in zip(specs, found):
        cuts = F.array(*[F.lit(c) for c in sorted(set(quantiles))]).cast("array<double>")
        value = F.col(value_col).cast("double")
        counts = (
            df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_range", F.size(F.filter(cuts, lambda c: c <= value)))
        )
        offsets = counts.groupBy("_range").agg(F.sum("_n").alias("_t")).select(
            "_range", F.coalesce(F.sum("_t").over(Window.orderBy("_range").rowsBetween(*before)), F.lit(0)).alias("_offset")
        )
        within = F.sum("_n").over(Window.partitionBy("_range").orderBy(value_col).rowsBetween(*before))
        below = (
            counts.withColumn("_within", F.coalesce(within, F.lit(0))).join(F.broadcast(offsets), "_range")
            .select(value_col, (F.col("_offset") + F.col("_within")).cast("long").alias(out_col))
        )
        out = out.join(below, value_col, "left")
    return out


def rfm_table(member: DataFrame, purchase: DataFrame, as_of) -> DataFrame:
    """Buyers' recency (days since last completed order), frequency and monetary value.

    Buyers are members with a completed order created before ``as_of``. Repeated
    order rows count once; a NULL price counts as 0.
    """
    orders = (
        purchase.where(
            (F.col("order_status") == F.lit(COMPLETED_STATUS))
            & (F.col("create_time") < ts_lit(to_datetime(to_date(as_of))))
            & F.col("member_id").isNotNull()
        )
        .groupBy("member_id", "order_id")
        .agg(F.max("create_time").alias("t"), F.max("pay_price").alias("pay"))
    )
    buyers = orders.groupBy("member_id").agg(
        F.date_diff(date_lit(as_of), F.to_date(F.max("t"))).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.coalesce(F.col("pay"), F.lit(0))).cast(T.DecimalType(28, 2)).alias("monetary"),
    )
    return buyers.join(member.select(F.col("id").alias("member_id")), "member_id", "left_semi")


def rfm_scores(member: DataFrame, purchase: DataFrame, as_of, bands: int = 5) -> DataFrame:
    """RFM values with 1..``bands`` scores relative to all buyers.

    A score is 1 + floor(bands * L / n), L the buyers with a strictly smaller value
    (strictly larger recency); ties share a score.
    """
    rfm = rfm_table(member, purchase, as_of).withColumn("_neg_recency", -F.col("recency_days")).checkpoint(eager=True)
    n = rfm.agg(F.count(F.lit(1))).scalar()
    scored = rows_below(rfm, [("_neg_recency", "_r_below"), ("frequency", "_f_below"), ("monetary", "_m_below")])

    def score(below: str):
        return (F.lit(1) + F.floor(F.lit(bands) * F.col(below) / n)).cast("int")

    return scored.select(
        "member_id", "recency_days", "frequency", "monetary",
        score("_r_below").alias("r_score"), score("_f_below").alias("f_score"), score("_m_below").alias("m_score"),
    )


def delivery_time_quantiles(delivery: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of run duration in whole seconds (mergeable sketches per task)."""
    seconds = delivery.where(F.col("pick_time").isNotNull() & F.col("arrive_time").isNotNull()).select(
        seconds_between("pick_time", "arrive_time").alias("s")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = seconds.agg(F.percentile_approx("s", qs, accuracy).alias("v"))
    return values.select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("seconds")))).select(
        F.col("quantile").cast("double"), F.col("seconds").cast("long")
    )


def order_value_quantiles(member: DataFrame, purchase: DataFrame, quantiles=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of amount paid per distinct order, per sign-up channel."""
    orders = (
        purchase.where(F.col("pay_price").isNotNull() & F.col("member_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max("member_id").alias("member_id"), F.max("pay_price").alias("pay_price"))
    )
    channels = member.select(F.col("id").alias("member_id"), F.col("member_channel").alias("channel"))
    joined = orders.join(channels, "member_id")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_channel = joined.groupBy("channel").agg(F.percentile_approx("pay_price", qs, accuracy).alias("v"))
    return per_channel.select("channel", F.inline(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("pay_price")))).select(
        "channel", F.col("quantile").cast("double"), F.col("pay_price").cast(T.DecimalType(18, 2))
    )


def approx_stage_reach_daily(behavior: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct members per (day, upper-funnel stage), HyperLogLog++ sketches."""
    return (
        behavior.where(F.col("stage").isin(list(UPPER_STAGES)))
        .groupBy(F.to_date("ts").alias("day"), "stage")
        .agg(F.approx_count_distinct("member_id", rsd).cast("long").alias("members_estimate"))
    )


def member_active_months(member: DataFrame, purchase: DataFrame) -> DataFrame:
    """Every month from a member's sign-up month to the month of its last order."""
    last_order = (
        purchase.where(F.col("member_id").isNotNull() & F.col("create_time").isNotNull())
        .groupBy("member_id")
        .agg(F.max("create_time").alias("last_order"))
    )
    members = member.where(F.col("create_time").isNotNull()).select(
        F.col("id").alias("member_id"), F.col("create_time").alias("signed_up")
    )
    spans = members.join(last_order, "member_id").select(
        "member_id", F.to_date("signed_up").alias("signed_up"), F.to_date("last_order").alias("last_order")
    )
    return expand_months(spans, "signed_up", "last_order")


def daily_active_members(behavior: DataFrame) -> DataFrame:
    """Per day: members with any tracked event, and members whose first event ever is that day.

    Both counts come from per-member reductions that partial aggregation keeps small
    for a member with very many events: distinct (day, member) pairs, and each member's
    earliest event time.
    """
    events = behavior.where(F.col("member_id").isNotNull() & F.col("ts").isNotNull())
    active = (
        events.select(F.to_date("ts").alias("day"), "member_id").distinct()
        .groupBy("day").agg(F.count(F.lit(1)).alias("active_members"))
    )
    first = (
        events.groupBy("member_id").agg(F.to_date(F.min("ts")).alias("day"))
        .groupBy("day").agg(F.count(F.lit(1)).alias("first_time_members"))
    )
    return active.join(first, "day", "left").select(
        "day", "active_members",
        F.coalesce(F.col("first_time_members"), F.lit(0)).cast("long").alias("first_time_members"),
    )


def delivery_sla(delivery: DataFrame, slow_seconds: int = 1800) -> DataFrame:
    """Per member: courier runs with both times, those of at least ``slow_seconds``, their share."""
    known = F.col("pick_time").isNotNull() & F.col("arrive_time").isNotNull()
    slow = known & (seconds_between("pick_time", "arrive_time") >= slow_seconds)
    counted = delivery.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.count_if(known).alias("runs"), F.count_if(slow).alias("slow_runs")
    )
    share = F.when(F.col("runs") > 0, F.col("slow_runs") / F.col("runs"))
    return counted.withColumn("slow_share", share.cast("double"))


def redemptions(grants: DataFrame, uses: DataFrame, purchase: DataFrame, before=None) -> DataFrame:
    """Every coupon grant with ``redeemed_at``: when the first completed order used it in its life, or NULL.

    A grant is a distinct member, coupon and time. Uses are tied to their orders first, so each
    grant meets one row at most. With ``before``, only orders created earlier redeem.
    """
    completed = purchase.where(F.col("order_status") == COMPLETED_STATUS)
    if before is not None:
        completed = completed.where(F.col("create_time") < ts_lit(before))
    valid = (
        uses.where(F.col("coupon_id").isNotNull() & F.col("grant_time").isNotNull()).distinct()
        .join(completed.select("order_id", F.col("create_time").alias("t")).distinct(), "order_id")
        .where((F.col("t") >= F.col("grant_time")) & (F.col("t") < F.col("grant_time") + F.expr(f"INTERVAL '{COUPON_LIFE_DAYS}' DAY")))
        .groupBy("member_id", "coupon_id", "grant_time").agg(F.min("t").alias("redeemed_at"))
    )
    given = grants.select("member_id", "coupon_id", F.col("create_time").alias("grant_time")).distinct()
    return given.join(valid, ["member_id", "coupon_id", "grant_time"], "left")


def coupon_redemption(grants: DataFrame, uses: DataFrame, purchase: DataFrame, before=None) -> DataFrame:
    """Every coupon grant and whether a completed order used it within the coupon's life (see :func:`redemptions`)."""
    return redemptions(grants, uses, purchase, before).select(
        "member_id", "coupon_id", "grant_time", F.col("redeemed_at").isNotNull().alias("redeemed")
    )


def unused_coupons(member: DataFrame, grants: DataFrame, uses: DataFrame, purchase: DataFrame, as_of) -> DataFrame:
    """Members with a coupon that expires the day after ``as_of`` and that no order redeemed:
    ``member_id``, ``phone`` and the ``coupon_ids`` in rising order."""
    today = to_datetime(as_of)
    granted = today - dt.timedelta(days=COUPON_LIFE_DAYS - 1)
    expiring = grants.where(
        (F.col("create_time") >= ts_lit(granted)) & (F.col("create_time") < ts_lit(granted + dt.timedelta(days=1)))
        & F.col("coupon_id").isNotNull()
    )
    unused = coupon_redemption(expiring, uses, purchase, before=today).where(~F.col("redeemed"))
    listed = unused.groupBy("member_id").agg(F.sort_array(F.collect_set("coupon_id")).alias("coupon_ids"))
    return member_attributes(member).select("member_id", "phone").join(listed, "member_id")
