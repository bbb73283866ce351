"""Feedback traced to the order it is about, and from there to products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagbrew.operators.dashboard import COMPLETED_STATUS

#: Feedback types by the name of their column.
FEEDBACK_TYPES = {"damaged": 1, "missing_item": 2, "wrong_item": 3, "complaint": 4}


def feedback_orders(purchase: DataFrame, feedback: DataFrame, feedback_time: DataFrame) -> DataFrame:
    """``feedback_type`` and ``order_id``: the latest order that the member had completed by then.

    Of orders placed at one moment, the highest id counts. Feedback without member, time or such an
    order is left out. The order is looked up among those of the same day, then in one row for
    each earlier day of the member, so a member with very many orders is spread over its days.
    """
    order = F.struct("time", "order_id")
    orders = purchase.where((F.col("order_status") == COMPLETED_STATUS) & F.col("member_id").isNotNull()).select(
        "member_id", F.col("create_time").alias("time"), "order_id"
    ).select("member_id", "time", order.alias("order"), F.lit(False).alias("asks"), F.lit(None).cast("int").alias("feedback_type"))
    filed = feedback.join(feedback_time.select(F.col("feedback_id").alias("id"), F.col("create_time").alias("time")), "id").where(
        F.col("member_id").isNotNull() & F.col("time").isNotNull()
    ).select("member_id", "time", F.lit(None).cast(orders.schema["order"].dataType).alias("order"), F.lit(True).alias("asks"), "feedback_type")
    both = orders.unionAll(filed).withColumn("day", F.to_date("time"))
    # ordered by time alone, so orders of the same moment are within the frame
    so_far = Window.partitionBy("member_id", "day").orderBy("time")
    same_day = both.withColumn("found", F.max("order").over(so_far)).where("asks")
    earlier = Window.partitionBy("member_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = both.groupBy("member_id", "day").agg(F.max("order").alias("last")).select(
        "member_id", "day", F.max("last").over(earlier).alias("before")
    )
    return same_day.join(by_day, ["member_id", "day"]).select(
        "feedback_type", F.coalesce("found", "before")["order_id"].alias("order_id")
    ).where(F.col("order_id").isNotNull())


def complaints_by_product(purchase: DataFrame, order_item: DataFrame, feedback: DataFrame, feedback_time: DataFrame) -> DataFrame:
    """Per product, its completed orders and how many of them each type of feedback is about.

    An order counts once in each column, however many lines or reports it has. ``any_feedback``
    includes unknown types; ``rate`` is its share of the orders.
    """
    kinds = list(FEEDBACK_TYPES)
    reported = feedback_orders(purchase, feedback, feedback_time).groupBy("order_id").agg(
        *(F.coalesce(F.bool_or(F.col("feedback_type") == code), F.lit(False)).alias(kind) for kind, code in FEEDBACK_TYPES.items()),
        F.lit(True).alias("any_feedback"),
    )
    completed = purchase.where(F.col("order_status") == COMPLETED_STATUS).select("order_id").distinct()
    lines = order_item.where(F.col("commodity_id").isNotNull()).distinct()
    return (
        lines.join(completed.join(reported, "order_id", "left"), "order_id").groupBy("commodity_id")
        .agg(F.count(F.lit(1)).alias("orders"), *(F.count_if(c).alias(c) for c in (*kinds, "any_feedback")))
        .withColumn("rate", F.col("any_feedback") / F.col("orders"))
    )
