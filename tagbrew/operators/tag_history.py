"""Tags over time: on which days each member met each preset tag.

A member's profile changes only on days with facts about it. The facts are reduced to one row per
member and day (everything before the first day counts as that day), running totals over
these rows give the profile of each day, and the 77 tags are tested on it. A member's days
become one bit each, so the answer for a tag is a single number from which the runs of days
are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagbrew.functions.tags import meets_sql
from tagbrew.functions.timeutil import date_lit, epoch_seconds, to_date
from tagbrew.operators.audience import preset_tags
from tagbrew.operators.profile import (
    BOUGHT_CHANNEL,
    FREE_COUPON_ID,
    PROFILE_COLUMNS,
    member_attributes,
)

#: What a fact adds to a profile: counts and amounts are summed, goods and coupon days are
#: gathered, of all others the latest counts.
_SUMS = ("order_count", "order_money", "charge_money")
_LISTS = ("fav_goods", "coupon_times")
_TYPES = {
    "order_count": "bigint", "order_money": "decimal(28,2)", "charge_money": "decimal(28,2)", "order_time": "date",
    "free_coupon_time": "date", "pick": "timestamp_ntz", "arrive": "timestamp_ntz",
    "report": "struct<id:bigint,type:int>", "fav_goods": "bigint", "coupon_times": "date",
}


def _on_days(facts: DataFrame, time: str, first: dt.date, last: dt.date, **values: Column) -> DataFrame:
    """The facts up to ``last`` with the day from which they count, and what they add to the profile."""
    day = F.to_date(time)
    columns = [values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in _TYPES.items()]
    return facts.where(F.col("member_id").isNotNull() & (day <= date_lit(last))).select(
        "member_id", F.greatest(day, date_lit(first)).alias("day"), *columns
    )


def daily_profiles(
    member: DataFrame, purchase: DataFrame, order_item: DataFrame, coupon: DataFrame, coupon_grant: DataFrame,
    delivery: DataFrame, feedback: DataFrame, feedback_time: DataFrame, first: dt.date, last: dt.date,
) -> DataFrame:
    """The profile of every member on every day from ``first`` to ``last``: profile columns and ``day``.

    A day's profile holds the facts dated that day or earlier; a courier's pick-up and arrival count
    from their own days, and feedback from the day it was filed. Sex, channel, address and
    open id are those of the table. A member has no profile before the day it signed up.
    """
    ordinary = F.col("coupon_id") != FREE_COUPON_ID
    grants = coupon_grant.join(coupon.select(F.col("id").alias("coupon_id"), "coupon_price"), "coupon_id", "left")
    half = F.col("coupon_price") * F.lit(0.5).cast("decimal(2,1)")
    reports = feedback.join(feedback_time.withColumnRenamed("feedback_id", "id"), "id")
    # An order with its goods is one row for each of them; the first row also stands for the order itself.
    baskets = order_item.where("commodity_id IS NOT NULL").groupBy("order_id").agg(F.collect_set("commodity_id").alias("goods"))
    orders = (
        purchase.where("member_id IS NOT NULL").join(baskets, "order_id", "left").groupBy("member_id", "order_id")
        .agg(F.max("create_time").alias("create_time"), F.sum("pay_price").alias("paid"), F.first("goods").alias("goods"))
        .select("member_id", "order_id", "create_time", "paid", F.posexplode_outer("goods").alias("line", "commodity_id"))
    )
    first_line = F.coalesce("line", F.lit(0)) == 0
    # A courier run has one row for each day on which something happened.
    picked, arrived = F.to_date("pick_time"), F.to_date("arrive_time")
    runs = delivery.withColumn("date", F.explode(F.array_distinct(F.array(picked, arrived))))
    facts = [
        (orders, "create_time", {
            "order_count": F.when(first_line & F.col("order_id").isNotNull(), 1),
            "order_money": F.when(first_line, F.col("paid")),
            "order_time": F.to_date("create_time"), "fav_goods": F.col("commodity_id"),
        }),
        (grants, "create_time", {
            "free_coupon_time": F.when(F.col("coupon_id") == FREE_COUPON_ID, F.to_date("create_time")),
            "coupon_times": F.when(ordinary, F.to_date("create_time")),
            "charge_money": F.when(F.col("coupon_channel") == BOUGHT_CHANNEL, half),
        }),
        (runs, "date", {
            "pick": F.when(picked == F.col("date"), F.col("pick_time")),
            "arrive": F.when(arrived == F.col("date"), F.col("arrive_time")),
        }),
        (reports, "create_time", {"report": F.struct("id", F.col("feedback_type").alias("type"))}),
        # every member has a state from the first day on
        (member.select(F.col("id").alias("member_id"), date_lit(first).alias("since")), "since", {}),
    ]
    rows = None
    for table, time, values in facts:
        part = _on_days(table, time, first, last, **values)
        rows = part if rows is None else rows.unionAll(part)

    def merged(name: str) -> Column:
        if name in _LISTS:  # no longer than the catalogue or the calendar
            return F.collect_set(name)
        return F.sum(name) if name in _SUMS else F.max(name)

    days = rows.groupBy("member_id", "day").agg(*(merged(name).alias(name) for name in _TYPES))
    so_far = Window.partitionBy("member_id").orderBy("day")
    state = days.select(
        "member_id", "day", F.lead("day").over(so_far).alias("next"),
        *((F.flatten(F.collect_list(n).over(so_far)) if n in _LISTS else merged(n).over(so_far)).alias(n) for n in _TYPES),
    )
    until = F.coalesce(F.date_sub("next", 1), date_lit(last))
    joined = state.join(member_attributes(member), "member_id").withColumn("day", F.explode(F.sequence("day", until)))
    made = {
        "over_time": epoch_seconds("arrive") - epoch_seconds("pick"), "feedback": F.col("report.type"),
    }
    return joined.where("reg_time IS NULL OR reg_time <= day").select(
        "day", *(made.get(name, F.col(name)).alias(name) for name in PROFILE_COLUMNS)
    )


def tag_history(profiles: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Unbroken runs of days on which a member meets a preset tag, from :func:`daily_profiles`.

    One row per run: member_id, tag_group, tag, from_day, to_day. At most 63 days.
    """
    first, last = to_date(first), to_date(last)
    n = (last - first).days + 1
    if not 0 < n < 64:
        raise ValueError("a history covers 1 to 63 days")
    # Tags are relative to today. Instead of 77 tests for each day, the dates of a profile are
    # moved as far as its day lies before the last one.
    behind = F.datediff(date_lit(last), F.col("day"))
    moved = profiles.withColumns({
        **{c: F.date_add(c, behind) for c in ("reg_time", "order_time", "free_coupon_time")},
        "coupon_times": F.transform("coupon_times", lambda d: F.date_add(d, behind)),
        "bit": F.expr(f"shiftleft(1L, {n - 1} - datediff(DATE '{last}', day))"),
    })
    tags = preset_tags(last)
    met = moved.groupBy("member_id").agg(*(
        F.expr(f"bit_or(CASE WHEN {meets_sql(tag, moved.schema)} THEN bit ELSE 0L END)").alias(f"t{i}")
        for i, (_, _, tag) in enumerate(tags)
    ))
    rows = met.select("member_id", F.inline(F.filter(F.array(*(
        F.struct(F.lit(group).alias("tag_group"), F.lit(name).alias("tag"), F.col(f"t{i}").alias("days"))
        for i, (group, name, _) in enumerate(tags)
    )), lambda t: t.days != 0)))

    def ends(other: str) -> Column:  # days of the run whose neighbour on one side is not in it
        return F.expr(f"filter(sequence(0, {n - 1}), d -> getbit(days & ~({other}), d) = 1)")

    runs = F.arrays_zip(ends("shiftleft(days, 1)").alias("start"), ends("shiftright(days, 1)").alias("stop"))
    return rows.select("member_id", "tag_group", "tag", F.explode(runs).alias("run")).select(
        "member_id", "tag_group", "tag",
        F.date_add(date_lit(first), F.col("run")["start"]).alias("from_day"), F.date_add(date_lit(first), F.col("run")["stop"]).alias("to_day"),
    )
