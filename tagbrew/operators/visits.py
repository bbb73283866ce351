"""Visits: each member's app events cut where the member paused, and how far each visit got.

Events are first reduced to one row per member and stretch of clock time as long as the
allowed pause. Events within a stretch are never further apart than that, so they belong to one
visit, and a member has a bounded number of stretches a day however many events it sends.
Everything after this step works on those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagbrew.functions.timeutil import epoch_seconds
from tagbrew.operators.dashboard import COMPLETED_STATUS

#: Longest pause within a visit, and time in which an order still belongs to the visit before it.
PAUSE_MINUTES = 30
#: Stages of a visit, the furthest last; an order comes after them.
STAGES = ("present", "click", "add_cart")


def _stretch(time: Column, minutes: int) -> Column:
    return F.floor(epoch_seconds(time) / (60 * minutes))


def app_visits(behavior: DataFrame, purchase: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per visit: member_id, started_at, ended_at, events and the furthest stage reached.

    Events of a member at most ``pause_minutes`` apart belong to one visit; repeated deliveries
    of an event count once. A visit reached ``order`` if the member placed a completed order
    from its start until ``pause_minutes`` after its end. ``reached`` is NULL for a visit with
    none of the stages. Events without member or time are left out.
    """
    stage = F.array_position(F.array(*map(F.lit, STAGES)), F.col("stage"))
    # Copies of an event lie in the same stretch. They are found by sorting it, so that every event is
    # moved only once before its stretch becomes one row.
    before = F.lag("event_id").over(Window.partitionBy("member_id", "stretch").orderBy("event_id"))
    stretches = (
        behavior.where(F.col("member_id").isNotNull() & F.col("ts").isNotNull())
        .select("member_id", "event_id", "ts", stage.alias("stage"), _stretch(F.col("ts"), pause_minutes).alias("stretch"))
        .withColumn("new", ~F.col("event_id").eqNullSafe(before))
        .groupBy("member_id", "stretch")
        .agg(
            F.min("ts").alias("first"), F.max("ts").alias("last"), F.count_if("new").alias("events"),
            F.max("stage").alias("stage"),
        )
        .drop("stretch")
    )
    # The time in which an order counts is at least one stretch long, so it never begins and ends within
    # one: in each stretch that it touches, the first or the last order tells whether one lies inside.
    orders = (
        purchase.where((F.col("order_status") == COMPLETED_STATUS) & F.col("member_id").isNotNull())
        .groupBy("member_id", _stretch(F.col("create_time"), pause_minutes).alias("stretch"))
        .agg(F.array_distinct(F.array(F.min("create_time"), F.max("create_time"))).alias("times"))
        .select("member_id", F.explode("times").alias("first"), F.lit(len(STAGES) + 1).cast("bigint").alias("stage"))
    )
    # An order belongs to the visit of the latest event before it, if that is near enough. It neither
    # starts nor extends a visit: only events have a last time.
    in_order = Window.partitionBy("member_id").orderBy("first", F.col("last").asc_nulls_last())
    latest = F.last("last", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.expr(f"INTERVAL {int(pause_minutes)} MINUTES")
    return (
        stretches.unionByName(orders, allowMissingColumns=True)
        .withColumn("continues", F.coalesce(F.col("first") <= latest + pause, F.lit(False)))
        .where(F.col("continues") | F.col("last").isNotNull())
        .withColumn("visit", F.count_if(~F.col("continues")).over(in_order))
        .groupBy("member_id", "visit")
        .agg(
            F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("events").alias("events"),
            F.get(F.array(*map(F.lit, (*STAGES, "order"))), F.max("stage").cast("int") - 1).alias("reached"),
        )
        .drop("visit")
    )
