"""Coupons over time: what campaigns changed, and what the shop still owes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagbrew.functions.timeutil import date_lit, to_date
from tagbrew.operators.dashboard import COMPLETED_STATUS, COUPON_LIFE_DAYS
from tagbrew.operators.insights import redemptions
from tagbrew.operators.profile import FREE_COUPON_ID, ISSUED_CHANNEL

#: Full days after a campaign on which all of its coupons are valid.
CAMPAIGN_DAYS = COUPON_LIFE_DAYS - 1
#: What can happen to a coupon on a day.
KINDS = ("granted", "redeemed", "expired")


def campaign_uplift(member: DataFrame, purchase: DataFrame, grants: DataFrame) -> DataFrame:
    """Per coupon campaign, how many members it reached and left out, and how many of each bought.

    A campaign is one ordinary coupon issued by the shop on one day. It is compared over the
    members signed up before that day (or at an unknown time); a buyer completed an order on one
    of the :data:`CAMPAIGN_DAYS` days after it. ``uplift`` is the buyers' share of the reached
    less that of the others, NULL if either group is empty.

    Members left out are never listed: they are all members of the day less those reached.
    """
    members = member.select(F.col("id").alias("member_id"), F.to_date("create_time").alias("joined"))
    took_part = F.col("joined").isNull() | (F.col("joined") < F.col("day"))
    order_days = purchase.where((F.col("order_status") == COMPLETED_STATUS) & F.col("member_id").isNotNull()).select(
        "member_id", F.to_date("create_time").alias("bought")
    ).distinct()
    campaign_days = F.sequence(F.date_sub("bought", CAMPAIGN_DAYS), F.date_sub("bought", 1))
    buyers = order_days.select("member_id", F.explode(campaign_days).alias("day")).distinct()

    reached = grants.where(
        (F.col("coupon_id") != FREE_COUPON_ID) & (F.col("coupon_channel") == ISSUED_CHANNEL)
    ).select("coupon_id", F.to_date("create_time").alias("day"), "member_id").distinct()
    campaigns = (
        reached.join(members.withColumn("known", F.lit(True)), "member_id", "left")
        .join(buyers.withColumn("bought", F.lit(True)), ["member_id", "day"], "left")
        .groupBy("coupon_id", "day")
        .agg(F.count_if(F.col("known") & took_part).alias("reached"),
             F.count_if(F.col("known") & took_part & F.col("bought")).alias("reached_buyers"))
    )
    all_buyers = buyers.join(members, "member_id").where(took_part).groupBy("day").agg(F.count(F.lit(1)).alias("all_buyers"))
    # one row per day on which members joined or a campaign ran; those without a time come first
    joined = members.groupBy(F.col("joined").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = joined.unionAll(campaigns.select("day", F.lit(0).cast("long"))).groupBy("day").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    members_before = days.select("day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("members"))
    others, other_buyers = F.col("members") - F.col("reached"), F.coalesce("all_buyers", F.lit(0)) - F.col("reached_buyers")
    return (
        campaigns.join(members_before, "day").join(all_buyers, "day", "left")
        .select("coupon_id", "day", "reached", "reached_buyers", others.alias("others"), other_buyers.alias("other_buyers"))
        .withColumn("uplift", F.try_divide("reached_buyers", "reached") - F.try_divide("other_buyers", "others"))
    )


def open_coupons_daily(coupon: DataFrame, grants: DataFrame, uses: DataFrame, purchase: DataFrame, as_of) -> DataFrame:
    """Coupons granted, redeemed and expired on each day before ``as_of``, and those open at its end.

    A grant is open from its day until an order redeems it or, failing that, until
    :data:`~tagbrew.operators.dashboard.COUPON_LIFE_DAYS` days later. ``open_value`` is the face
    value of the open ones; unknown coupons have none. Grants are summed per day first, so the running
    totals see one row per day.
    """
    granted = F.to_date("grant_time")
    redeemed = F.to_date("redeemed_at")
    ends = F.coalesce(redeemed, F.date_add(granted, COUPON_LIFE_DAYS))

    def change(day, *counts):
        return F.struct(day.alias("day"), *(c.cast("long").alias(n) for n, c in zip(KINDS, counts)))

    none = F.lit(0)
    changes = redemptions(grants, uses, purchase).select("coupon_id", F.inline(F.array(
        change(granted, F.lit(1), none, none), change(ends, none, redeemed.isNotNull(), redeemed.isNull()),
    ))).groupBy("day", "coupon_id").agg(*(F.sum(c).alias(c) for c in KINDS))
    more = F.col("granted") - F.col("redeemed") - F.col("expired")
    prices = coupon.select(F.col("id").alias("coupon_id"), "coupon_price")
    daily = changes.join(prices, "coupon_id", "left").groupBy("day").agg(
        *(F.sum(c).alias(c) for c in KINDS),
        F.sum(more).alias("more"), F.sum(more * F.coalesce("coupon_price", F.lit(0))).cast("decimal(28,2)").alias("value"),
    )
    last = date_lit(to_date(as_of) - dt.timedelta(days=1))
    days = grants.agg(F.to_date(F.min("create_time")).alias("first")).where(F.col("first") <= last).select(
        F.explode(F.sequence("first", last)).alias("day")
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.join(daily, "day", "left").na.fill(0)
    return filled.select(
        "day", *KINDS,
        F.sum("more").over(so_far).alias("open_coupons"), F.sum("value").over(so_far).cast("decimal(28,2)").alias("open_value"),
    )
