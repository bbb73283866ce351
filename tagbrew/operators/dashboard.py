"""Dashboard metrics: demographics, engagement, week-on-week volume, coupon reminders
and expiry, the growth line and the conversion funnel.

Time windows are filters on the raw timestamp columns against literals, so they reach
the Parquet scan as pushed filters before any day is derived. Every metric is an
aggregation with map-side partial aggregation; the few steps that need an ordered pass
(running totals, shares of a first stage) run only after aggregation, over one row per
day or per stage. Fixed-size outputs (the funnel, week-on-week, subscription counts)
come from a single global aggregate that always yields exactly one row, unpivoted into
the wanted rows, so zero rows appear without joining against a made-up spine.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagbrew.functions.timeutil import date_lit, to_date, to_datetime, ts_lit
from tagbrew.operators.profile import BOUGHT_CHANNEL, FREE_COUPON_ID, ISSUED_CHANNEL
from tagbrew.sources.tables import missing_text

#: Coupons live this many days.
COUPON_LIFE_DAYS = 8
#: Order status that counts as a completed order in the funnel.
COMPLETED_STATUS = 2
#: Tracked app stages of the upper funnel, in funnel order.
UPPER_STAGES = ("present", "click", "add_cart")
#: Stages of the funnel, in order.
FUNNEL_STAGES = UPPER_STAGES + ("order", "order_again", "charge_coupon")


def _unpivot_row(df: DataFrame, items: list[tuple[dict, dict]]) -> DataFrame:
    """Turn the single row of ``df`` into one row per item.

    Each item is (literal fields, column fields): names mapped to Python literals and
    to expressions over the row.
    """
    structs = []
    for literals, columns in items:
        fields = [F.lit(v).alias(k) for k, v in literals.items()]
        fields += [c.alias(k) for k, c in columns.items()]
        structs.append(F.struct(*fields))
    return df.select(F.inline(F.array(*structs)))


# --- demographics and engagement ----------------------------------------------------


def members_by_sex(member: DataFrame) -> DataFrame:
    """Members per sex code; NULL is its own group and undocumented codes are kept."""
    return member.groupBy("sex").agg(F.count(F.lit(1)).alias("member_count"))


def members_by_channel(member: DataFrame) -> DataFrame:
    """Members per sign-up channel; NULL is its own group."""
    return member.groupBy(F.col("member_channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("member_count")
    )


def subscription_counts(member: DataFrame) -> DataFrame:
    """Members following the official account (an open id) and members not following.

    Both the SQL NULL and the import's ``null`` text mean "no open id".
    """
    missing = missing_text("mp_open_id")
    return member.agg(
        F.count_if(~missing).cast("long").alias("sub_count"),
        F.count_if(missing).cast("long").alias("unsub_count"),
    )


def _order_rows_per_member(purchase: DataFrame) -> DataFrame:
    return (
        purchase.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _order_and_coupon_counts(purchase: DataFrame, coupon_grant: DataFrame):
    """Scalar subqueries: a struct (order_once, order_again) and the coupon-holder count."""
    orders = _order_rows_per_member(purchase).agg(
        F.struct(
            F.count_if(F.col("rows") == 1).cast("long").alias("order_once"),
            F.count_if(F.col("rows") >= 2).cast("long").alias("order_again"),
        ).alias("o")
    ).scalar()
    coupon = (
        coupon_grant.where(F.col("member_id").isNotNull())
        .agg(F.count_distinct("member_id").cast("long"))
        .scalar()
    )
    return orders, coupon


def _phone_counts():
    phone_missing = missing_text("phone")
    return [
        F.count_if(phone_missing).cast("long").alias("reg"),
        F.count_if(~phone_missing).cast("long").alias("complete"),
    ]


def _unpack_orders(*before: str):
    return [
        *before,
        F.col("_o").getField("order_once").alias("order_once"),
        F.col("_o").getField("order_again").alias("order_again"),
        "coupon",
    ]


def member_heat(member: DataFrame, purchase: DataFrame, coupon_grant: DataFrame) -> DataFrame:
    """Engagement counts: reg, complete, order_once, order_again, coupon.

    The parts are independent one-row aggregates; each enters as one scalar subquery
    (selected once, then unpacked), so no table is joined to another.
    """
    orders, coupon = _order_and_coupon_counts(purchase, coupon_grant)
    return (
        member.agg(*_phone_counts())
        .select("reg", "complete", orders.alias("_o"), coupon.alias("coupon"))
        .select(*_unpack_orders("reg", "complete"))
    )


def engagement_shares(member: DataFrame, purchase: DataFrame, coupon_grant: DataFrame) -> DataFrame:
    """Each engagement count of :func:`member_heat` as a share of their sum, for the pie chart.

    The groups overlap, so the sum is not the number of members. ``percent`` is NULL if it is 0.
    """
    names = ("reg", "order_once", "coupon", "order_again", "complete")
    total = sum((F.col(n) for n in names[1:]), F.col(names[0])).cast("double")
    return _unpivot_row(member_heat(member, purchase, coupon_grant), [
        ({"engagement": n}, {"members": F.col(n), "percent": F.try_divide(F.col(n) * F.lit(100.0), total)}) for n in names
    ])


def member_overview(member: DataFrame, purchase: DataFrame, coupon_grant: DataFrame) -> DataFrame:
    """The member dashboard as one record: by sex, by channel, subscription and heat.

    The members are scanned once and counted per combination of sex, channel, missing
    open id and missing phone; all member counts are sums over that small table. Per-member
    order counts and coupon holders are one scalar subquery each.
    """
    orders, coupon = _order_and_coupon_counts(purchase, coupon_grant)
    combinations = member.groupBy(
        "sex", F.col("member_channel").alias("channel"),
        missing_text("mp_open_id").alias("no_open_id"), missing_text("phone").alias("no_phone"),
    ).agg(F.count(F.lit(1)).alias("n"))

    def members(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    by_sex_and_channel = combinations.groupingSets([["sex"], ["channel"], []], "sex", "channel").agg(
        F.grouping("sex").alias("_any_sex"), F.grouping("channel").alias("_any_channel"),
        F.sum("n").alias("member_count"),
        members(~F.col("no_open_id")).alias("sub_count"), members(F.col("no_open_id")).alias("unsub_count"),
        members(F.col("no_phone")).alias("reg"), members(~F.col("no_phone")).alias("complete"),
    )

    def listed(column: str, others: str) -> Column:
        counted = F.when((F.col(f"_any_{others}") == 1) & (F.col(f"_any_{column}") == 0), F.struct(column, "member_count"))
        return F.sort_array(F.collect_list(counted)).alias(f"by_{column}")

    whole = (F.col("_any_sex") == 1) & (F.col("_any_channel") == 1)
    totals = by_sex_and_channel.agg(
        listed("sex", "channel"), listed("channel", "sex"),
        *(F.coalesce(F.max(F.when(whole, F.col(c))), F.lit(0).cast("long")).alias(c)
          for c in ("sub_count", "unsub_count", "reg", "complete")),
    )
    return totals.select(
        "by_sex", "by_channel", "sub_count", "unsub_count",
        "reg", "complete", orders.alias("_o"), coupon.alias("coupon"),
    ).select(*_unpack_orders("by_sex", "by_channel", "sub_count", "unsub_count", "reg", "complete"))


def share_of_total(member: DataFrame) -> DataFrame:
    """Each category's share of all members, by sex, channel and subscription.

    ``percent`` is 100 * count / members, within each dimension. The members are scanned once
    and counted per combination; both subscription rows are there even without members.
    """
    combinations = member.groupBy(
        "sex", "member_channel", missing_text("mp_open_id").alias("no_open_id")
    ).agg(F.count(F.lit(1)).alias("n"))
    follows = F.when(F.col("no_open_id"), "not_follows").otherwise("follows")
    values = {"sex": F.col("sex").cast("string"), "channel": F.col("member_channel").cast("string"), "subscription": follows}
    counted = _unpivot_row(combinations, [
        ({"dimension": name}, {"value": value, "count": F.col("n")}) for name, value in values.items()
    ])
    always = member.sparkSession.createDataFrame(
        [("subscription", "follows", 0), ("subscription", "not_follows", 0)], "dimension string, value string, count long"
    )
    rows = counted.unionAll(always).groupBy("dimension", "value").agg(F.sum("count").alias("count"))
    # Only a handful of aggregated rows per dimension reach this window.
    total = F.sum("count").over(Window.partitionBy("dimension"))
    return rows.select(
        "dimension", "value", "count",
        F.try_divide(F.col("count") * F.lit(100.0), total.cast("double")).alias("percent"),
    )


# --- windows relative to today ------------------------------------------------------


def _day_counts(df: DataFrame, time_col: str, start: dt.datetime, end: dt.datetime | None, name: str) -> DataFrame:
    cond = F.col(time_col) >= ts_lit(start)
    if end is not None:
        cond = cond & (F.col(time_col) < ts_lit(end))
    return (
        df.where(cond)
        .groupBy(F.to_date(time_col).alias("day"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def weekly_registrations(member: DataFrame, as_of, weeks_ago: int = 1) -> DataFrame:
    """Sign-ups per day in [as_of - 7(weeks_ago+1), as_of - 7 weeks_ago); empty days absent."""
    today = to_datetime(to_date(as_of))
    end = today - dt.timedelta(days=7 * weeks_ago)
    return _day_counts(member, "create_time", end - dt.timedelta(days=7), end, "reg_count")


def weekly_orders(purchase: DataFrame, as_of, weeks_ago: int = 1) -> DataFrame:
    """Order rows of any status per day in the same window as :func:`weekly_registrations`."""
    today = to_datetime(to_date(as_of))
    end = today - dt.timedelta(days=7 * weeks_ago)
    return _day_counts(purchase, "create_time", end - dt.timedelta(days=7), end, "order_count")


def week_on_week(df: DataFrame, time_col: str, as_of) -> DataFrame:
    """For n = 1..7: rows on the day as_of - n and on the day as_of - n - 7, zero-filled.

    The 14 days are read with one pushed-down range filter and counted in one global
    aggregate of 14 conditional counts.
    """
    today = to_date(as_of)
    start = to_datetime(today - dt.timedelta(days=14))
    end = to_datetime(today)
    days_ago = F.date_diff(date_lit(today), F.to_date(time_col))
    window = df.where((F.col(time_col) >= ts_lit(start)) & (F.col(time_col) < ts_lit(end)))
    counts = window.select(days_ago.alias("d")).agg(*[
        F.count_if(F.col("d") == k).cast("long").alias(f"d{k}") for k in range(1, 15)
    ])
    return _unpivot_row(counts, [
        ({"days_ago": n}, {"current_count": F.col(f"d{n}"), "previous_count": F.col(f"d{n + 7}")})
        for n in range(1, 8)
    ]).select(F.col("days_ago").cast("int"), "current_count", "previous_count")


def free_coupon_reminders(coupon_grant: DataFrame, as_of, days: int = 7) -> DataFrame:
    """First-order-free coupons issued by the shop per day since as_of - days (no upper bound)."""
    start = to_datetime(to_date(as_of)) - dt.timedelta(days=days)
    grants = coupon_grant.where(
        (F.col("coupon_id") == F.lit(FREE_COUPON_ID)) & (F.col("coupon_channel") == F.lit(ISSUED_CHANNEL))
    )
    return _day_counts(grants, "create_time", start, None, "free_count")


def coupon_reminders(coupon_grant: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Ordinary coupons granted per day since as_of - days, any channel (no upper bound)."""
    start = to_datetime(to_date(as_of)) - dt.timedelta(days=days)
    grants = coupon_grant.where(
        F.col("coupon_id").isNotNull() & (F.col("coupon_id") != F.lit(FREE_COUPON_ID))
    )
    return _day_counts(grants, "create_time", start, None, "coupon_count")


def _days_left(as_of) -> Column:
    return F.date_diff(F.date_add(F.to_date("create_time"), COUPON_LIFE_DAYS), date_lit(as_of))


def coupon_expiry(coupon_grant: DataFrame, as_of, free: bool = False) -> DataFrame:
    """Grants by days left until expiry (grant day + 8 days - as_of).

    Ordinary coupons (any channel) for 1, 3, 5 and 7 days left, or with ``free=True``
    first-order-free coupons issued by the shop for 1..7 days left. Values without
    grants are absent.
    """
    if free:
        grants = coupon_grant.where(
            (F.col("coupon_id") == F.lit(FREE_COUPON_ID))
            & (F.col("coupon_channel") == F.lit(ISSUED_CHANNEL))
        )
        wanted, name = list(range(1, 8)), "free_count"
    else:
        grants = coupon_grant.where(
            F.col("coupon_id").isNotNull() & (F.col("coupon_id") != F.lit(FREE_COUPON_ID))
        )
        wanted, name = [1, 3, 5, 7], "coupon_count"
    # days_left in [1, 7] means the grant day lies in [as_of - 7, as_of - 1]; filtering
    # the timestamp first lets the scan skip everything else.
    today = to_date(as_of)
    lo = to_datetime(today - dt.timedelta(days=COUPON_LIFE_DAYS - 1))
    hi = to_datetime(today)
    return (
        grants.where((F.col("create_time") >= ts_lit(lo)) & (F.col("create_time") < ts_lit(hi)))
        .select(_days_left(as_of).alias("days_left"))
        .where(F.col("days_left").isin(wanted))
        .groupBy(F.col("days_left").cast("int").alias("days_left"))
        .agg(F.count(F.lit(1)).alias(name))
    )


# --- growth -------------------------------------------------------------------------


def daily_members(member: DataFrame, as_of, days: int = 8) -> DataFrame:
    """Per day since as_of - days: sign-ups and the highest member id (the shop's stand-in total)."""
    start = to_datetime(to_date(as_of)) - dt.timedelta(days=days)
    return (
        member.where(F.col("create_time") >= ts_lit(start))
        .groupBy(F.to_date("create_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("reg_count"), F.max("id").alias("member_count"))
    )


def daily_gmv(purchase: DataFrame, as_of, days: int = 8) -> DataFrame:
    """Per day since as_of - days: highest order id and GMV (sum of list prices)."""
    start = to_datetime(to_date(as_of)) - dt.timedelta(days=days)
    return (
        purchase.where(F.col("create_time") >= ts_lit(start))
        .groupBy(F.to_date("create_time").alias("day"))
        .agg(
            F.max("order_id").alias("order_count"),
            F.sum("origin_price").cast(T.DecimalType(28, 2)).alias("gmv"),
        )
    )


def growth_series(member: DataFrame, purchase: DataFrame, as_of, days: int = 8) -> DataFrame:
    """The growth line as the shop draws it.

    Days with both sign-ups and orders since as_of - days; GMV is the opening balance
    (all GMV before the window, 0 if none) plus the running sum of the kept days' GMV.
    The running sum is a window over one row per day.
    """
    start = to_datetime(to_date(as_of)) - dt.timedelta(days=days)
    regs = daily_members(member, as_of, days)
    gmv = daily_gmv(purchase, as_of, days).withColumnRenamed("gmv", "day_gmv")
    opening = (
        purchase.where(F.col("create_time") < ts_lit(start))
        .agg(F.coalesce(F.sum("origin_price"), F.lit(0)).cast(T.DecimalType(38, 2)))
        .scalar()
    )
    running = F.sum("day_gmv").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return regs.join(gmv, "day", "inner").select(
        "day", "reg_count", "member_count", "order_count",
        (opening + running).cast(T.DecimalType(38, 2)).alias("gmv"),
    )


def growth_series_exact(member: DataFrame, purchase: DataFrame, as_of, days: int = 8) -> DataFrame:
    """Daily growth with true running totals, every day from as_of - days present.

    Days run to the later of as_of and the last day with any sign-up or order. Totals
    before the window come from one aggregate each; the days themselves are one row
    each, so the running sums are windows over a short series.
    """
    today = to_date(as_of)
    start_day = today - dt.timedelta(days=days)
    start = to_datetime(start_day)
    members = member.where(F.col("create_time").isNotNull())
    orders = purchase.where(F.col("create_time").isNotNull())

    reg_days = members.where(F.col("create_time") >= ts_lit(start)).groupBy(
        F.to_date("create_time").alias("day")
    ).agg(F.count(F.lit(1)).alias("reg_count"))
    # Rows sharing an order id are copies with one time, so an order's first day is
    # its only day and per-day distinct counts add up to distinct counts to date.
    order_days = orders.where(F.col("create_time") >= ts_lit(start)).groupBy(
        F.to_date("create_time").alias("day")
    ).agg(
        F.count_distinct("order_id").alias("new_orders"),
        F.sum("origin_price").alias("day_gmv"),
    )
    before = F.col("create_time") < ts_lit(start)
    m = members.agg(F.struct(
        F.count_if(before).cast("long").alias("n"),
        F.max("create_time").alias("last"),
    )).scalar()
    o = orders.agg(F.struct(
        F.count_distinct(F.when(before, F.col("order_id"))).cast("long").alias("n"),
        F.coalesce(F.sum(F.when(before, F.col("origin_price"))), F.lit(0)).cast(T.DecimalType(38, 2)).alias("gmv"),
        F.max("create_time").alias("last"),
    )).scalar()
    # The two one-row totals are computed once, then carried on every day of the spine.
    last_day = F.to_date(F.greatest(F.col("_m.last"), F.col("_o.last")))
    spine = (
        members.sparkSession.range(1)
        .select(m.alias("_m"), o.alias("_o"))
        .select(
            F.explode(F.sequence(
                date_lit(start_day),
                F.greatest(date_lit(today), F.coalesce(last_day, date_lit(today))),
            )).alias("day"),
            F.col("_m.n").alias("members_before"),
            F.col("_o.n").alias("orders_before"),
            F.col("_o.gmv").alias("gmv_before"),
        )
    )
    members_before, orders_before, gmv_before = (
        F.col("members_before"), F.col("orders_before"), F.col("gmv_before"),
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = spine.join(reg_days, "day", "left").join(order_days, "day", "left")
    return series.select(
        "day",
        F.coalesce(F.col("reg_count"), F.lit(0)).cast("long").alias("reg_count"),
        (members_before + F.sum(F.coalesce(F.col("reg_count"), F.lit(0))).over(w)).cast("long").alias("member_count"),
        (orders_before + F.sum(F.coalesce(F.col("new_orders"), F.lit(0))).over(w)).cast("long").alias("order_count"),
        (gmv_before + F.sum(F.coalesce(F.col("day_gmv"), F.lit(0))).over(w)).cast(T.DecimalType(38, 2)).alias("gmv"),
    )


# --- funnel -------------------------------------------------------------------------


def lower_funnel(purchase: DataFrame, coupon_grant: DataFrame) -> DataFrame:
    """One row per member with a completed order: ``rows`` (completed order rows,
    repeats counting) and ``bought_coupon`` (has a coupon it bought).

    Both inputs are reduced per member before they meet, so the join is one row per
    member on each side and both sides hash-partition on ``member_id``.
    """
    completed = (
        purchase.where((F.col("order_status") == F.lit(COMPLETED_STATUS)) & F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    buyers_of_coupons = (
        coupon_grant.where((F.col("coupon_channel") == F.lit(BOUGHT_CHANNEL)) & F.col("member_id").isNotNull())
        .select("member_id")
        .distinct()
        .withColumn("bought_coupon", F.lit(True))
    )
    return completed.join(buyers_of_coupons, "member_id", "left").select(
        "member_id", "rows", F.coalesce(F.col("bought_coupon"), F.lit(False)).alias("bought_coupon")
    )


def funnel_members(purchase: DataFrame, coupon_grant: DataFrame) -> DataFrame:
    """(stage, member_id) for the lower funnel: order, order_again, charge_coupon.

    order: a completed order; order_again: more than one completed order row;
    charge_coupon: order_again members who also bought a coupon.
    """
    again = F.col("rows") > 1
    stages = F.array_compact(F.array(
        F.lit("order"),
        F.when(again, F.lit("order_again")),
        F.when(again & F.col("bought_coupon"), F.lit("charge_coupon")),
    ))
    return lower_funnel(purchase, coupon_grant).select(F.explode(stages).alias("stage"), "member_id")


def stage_members(behavior: DataFrame, stages=UPPER_STAGES) -> DataFrame:
    """Distinct (stage, member_id) of tracked events in ``stages``; NULL members drop out."""
    return (
        behavior.where(F.col("stage").isin(list(stages)) & F.col("member_id").isNotNull())
        .select("stage", "member_id")
        .distinct()
    )


def _funnel_counts(behavior: DataFrame, purchase: DataFrame, coupon_grant: DataFrame) -> DataFrame:
    """One row with the member count of every funnel stage, from two one-row aggregates."""
    upper = stage_members(behavior).agg(*[
        F.count_if(F.col("stage") == s).cast("long").alias(s) for s in UPPER_STAGES
    ])
    again = F.col("rows") > 1
    lower = lower_funnel(purchase, coupon_grant).agg(F.struct(
        F.count(F.lit(1)).alias("order"),
        F.count_if(again).cast("long").alias("order_again"),
        F.count_if(again & F.col("bought_coupon")).cast("long").alias("charge_coupon"),
    )).scalar()
    # The struct is selected once and unpacked in a second projection, so its subquery
    # runs once rather than once per field.
    return upper.select(*UPPER_STAGES, lower.alias("_lower")).select(
        *UPPER_STAGES, *[F.col("_lower").getField(s).alias(s) for s in FUNNEL_STAGES[3:]]
    )


def conversion_funnel(behavior: DataFrame, purchase: DataFrame, coupon_grant: DataFrame) -> DataFrame:
    """Six rows (step, stage, members): distinct members per funnel stage.

    The stages are independent sets, so counts need not decrease.
    """
    counts = _funnel_counts(behavior, purchase, coupon_grant)
    return _unpivot_row(counts, [
        ({"step": i + 1, "stage": s}, {"members": F.col(s)}) for i, s in enumerate(FUNNEL_STAGES)
    ]).select(F.col("step").cast("int"), "stage", "members")


def funnel_rates(behavior: DataFrame, purchase: DataFrame, coupon_grant: DataFrame) -> DataFrame:
    """The funnel with ``percent`` = 100 * members / members of step 1 (NULL if that is 0)."""
    counts = _funnel_counts(behavior, purchase, coupon_grant)
    first = F.col(FUNNEL_STAGES[0])
    return _unpivot_row(counts, [
        (
            {"step": i + 1, "stage": s},
            {"members": F.col(s), "percent": F.try_divide(F.col(s) * F.lit(100.0), first.cast("double"))},
        )
        for i, s in enumerate(FUNNEL_STAGES)
    ]).select(F.col("step").cast("int"), "stage", "members", "percent")


# --- all charts ---------------------------------------------------------------------


def _points(rows: DataFrame, chart: Column | str, category: str, **series: str) -> DataFrame:
    """One point per row and series; ``series`` maps each name to the column with its values."""
    values = F.array(*(F.struct(F.lit(name).alias("series"), F.col(c).cast("double").alias("value")) for name, c in series.items()))
    chart = F.lit(chart) if isinstance(chart, str) else chart
    return rows.select(chart.alias("chart"), F.col(category).cast("string").alias("category"), F.inline(values)).select(
        "chart", "series", "category", "value"
    )


def chart_points(member: DataFrame, purchase: DataFrame, coupon_grant: DataFrame, behavior: DataFrame, as_of) -> DataFrame:
    """Every point of the dashboard's charts: ``chart`` (its id on the page), ``series``, ``category``, ``value``."""
    pies = F.create_map(*map(F.lit, ("sex", "user-gender", "channel", "user-channel", "subscription", "user-reg-channel")))
    week = {"current_count": "current_count", "previous_count": "previous_count"}
    growth = {c: c for c in ("reg_count", "member_count", "order_count", "gmv")}
    charts = [
        _points(growth_series(member, purchase, as_of), "stats", "day", **growth),
        _points(share_of_total(member), pies[F.col("dimension")], "value", count="count"),
        _points(engagement_shares(member, purchase, coupon_grant), "user-hot", "engagement", members="members"),
        _points(week_on_week(member, "create_time", as_of), "user-reg-count", "days_ago", **week),
        _points(week_on_week(purchase, "create_time", as_of), "user-order-count", "days_ago", **week),
        _points(coupon_expiry(coupon_grant, as_of, free=True), "new-user-coupon", "days_left", free_count="free_count"),
        _points(coupon_expiry(coupon_grant, as_of), "user-coupon-invalid", "days_left", coupon_count="coupon_count"),
        _points(funnel_rates(behavior, purchase, coupon_grant), "funnel", "stage", percent="percent"),
    ]
    return reduce(DataFrame.unionAll, charts)
