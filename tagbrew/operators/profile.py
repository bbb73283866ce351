"""The member profile: seven shop tables reduced to one wide row per member.

Every feature is aggregated per ``member_id`` *before* it is joined, so no join
multiplies another table's rows (spend is never counted once per item line), and the
joins see at most one row per member on each side. All feature aggregates shuffle on
``member_id``; the final left joins therefore line up on the same hash partitioning
instead of re-shuffling the wide rows. Aggregations are algebraic (count, sum, max) or
de-duplicate before collecting, so Spark's map-side partial aggregation absorbs members
that own a large share of the rows.

A member without rows in a feature's input gets NULL there, not zero or an empty list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagbrew.functions.timeutil import epoch_seconds
from tagbrew.sources.tables import NULL_TEXT, normalize_nulls

#: Code of the first-order-free coupon.
FREE_COUPON_ID = 1
#: Channel code of coupons the member bought (as opposed to ones the shop issued).
BOUGHT_CHANNEL = 1
#: Channel code of coupons issued by the shop.
ISSUED_CHANNEL = 2

#: Profile columns in stored order.
PROFILE_COLUMNS = (
    "member_id", "phone", "sex", "channel", "sub_open_id", "address", "reg_time",
    "order_count", "order_time", "order_money", "fav_goods", "free_coupon_time",
    "coupon_times", "charge_money", "over_time", "feedback",
)

#: Types of the profile columns.
PROFILE_SCHEMA = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("phone", T.StringType()),
    T.StructField("sex", T.IntegerType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("sub_open_id", T.StringType()),
    T.StructField("address", T.LongType()),
    T.StructField("reg_time", T.DateType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("order_time", T.DateType()),
    T.StructField("order_money", T.DecimalType(28, 2)),
    T.StructField("fav_goods", T.ArrayType(T.LongType())),
    T.StructField("free_coupon_time", T.DateType()),
    T.StructField("coupon_times", T.ArrayType(T.DateType())),
    T.StructField("charge_money", T.DecimalType(28, 2)),
    T.StructField("over_time", T.LongType()),
    T.StructField("feedback", T.IntegerType()),
])


def _with_member(df: DataFrame) -> DataFrame:
    return df.where(F.col("member_id").isNotNull())


def member_attributes(member: DataFrame, sentinel: str = NULL_TEXT) -> DataFrame:
    """Base attributes: renamed columns, the missing marker as NULL, sign-up cut to the day."""
    return normalize_nulls(member, ["phone", "mp_open_id"], sentinel).select(
        F.col("id").alias("member_id"),
        "phone",
        F.col("sex"),
        F.col("member_channel").alias("channel"),
        F.col("mp_open_id").alias("sub_open_id"),
        F.col("address_default_id").alias("address"),
        F.to_date("create_time").alias("reg_time"),
    )


def order_features(purchase: DataFrame, order_item: DataFrame) -> DataFrame:
    """Per member with orders: last order day, distinct orders, total paid, goods bought.

    Orders are first reduced to one row per (member, order), which both halves reuse:
    the totals add those rows up per member, and the goods list joins them to each
    order's set of commodities, so item lines never multiply spend. Each order's lines
    are reduced to a set inside every task before the shuffle, so an order with very
    many lines is one short row. Goods are ``[]`` when none of the member's orders has
    a line.
    """
    per_order = (
        _with_member(purchase)
        .groupBy("member_id", "order_id")
        .agg(F.max("create_time").alias("last_time"), F.sum("pay_price").alias("paid"))
    )
    totals = per_order.groupBy("member_id").agg(
        F.to_date(F.max("last_time")).alias("order_time"),
        F.count("order_id").alias("order_count"),
        F.sum("paid").cast(T.DecimalType(28, 2)).alias("order_money"),
    )
    baskets = (
        order_item.where(F.col("commodity_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.collect_set("commodity_id").alias("items"))
    )
    goods = (
        per_order.select("member_id", "order_id")
        .join(baskets, "order_id")
        .select("member_id", F.explode("items").alias("commodity_id"))
        .groupBy("member_id")
        .agg(F.sort_array(F.collect_set("commodity_id")).alias("goods"))
    )
    empty = F.array().cast(T.ArrayType(T.LongType()))
    return totals.join(goods, "member_id", "left").select(
        "member_id", "order_time", "order_count", "order_money",
        F.coalesce(F.col("goods"), empty).alias("fav_goods"),
    )


def free_coupon_time(coupon_grant: DataFrame, free_coupon_id: int = FREE_COUPON_ID) -> DataFrame:
    """Day each member last received the first-order-free coupon, on any channel."""
    return (
        _with_member(coupon_grant)
        .where(F.col("coupon_id") == F.lit(free_coupon_id))
        .groupBy("member_id")
        .agg(F.to_date(F.max("create_time")).alias("free_coupon_time"))
    )


def free_coupon_grants(coupon_grant: DataFrame, free_coupon_id: int = FREE_COUPON_ID) -> DataFrame:
    """Every first-order-free grant as (member_id, free_coupon_time), repeats kept."""
    return (
        _with_member(coupon_grant)
        .where(F.col("coupon_id") == F.lit(free_coupon_id))
        .select("member_id", F.to_date("create_time").alias("free_coupon_time"))
    )


def coupon_times(coupon_grant: DataFrame, free_coupon_id: int = FREE_COUPON_ID) -> DataFrame:
    """Days of every ordinary coupon grant per member, ascending, one element per grant.

    The list is the requested output, so it is as long as the member's grants.
    """
    return (
        _with_member(coupon_grant)
        .where(F.col("coupon_id").isNotNull() & (F.col("coupon_id") != F.lit(free_coupon_id)))
        .groupBy("member_id")
        .agg(F.sort_array(F.collect_list(F.to_date("create_time"))).alias("coupon_times"))
    )


def charge_money(
    coupon_grant: DataFrame, coupon: DataFrame, bought_channel: int = BOUGHT_CHANNEL
) -> DataFrame:
    """Top-up value per member: half the face value of each coupon it bought.

    Grants of unknown coupons add nothing; a member none of whose bought grants names a
    known coupon gets NULL. ``coupon`` is a dimension table; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    prices = coupon.select(F.col("id").alias("coupon_id"), "coupon_price")
    return (
        _with_member(coupon_grant)
        .where(F.col("coupon_channel") == F.lit(bought_channel))
        .select("member_id", "coupon_id")
        .join(prices, "coupon_id", "left")
        .groupBy("member_id")
        .agg(F.sum(F.col("coupon_price") * F.lit(0.5).cast("decimal(2,1)"))
             .cast(T.DecimalType(28, 2)).alias("charge_money"))
    )


def coupon_features(
    coupon_grant: DataFrame,
    coupon: DataFrame,
    free_coupon_id: int = FREE_COUPON_ID,
    bought_channel: int = BOUGHT_CHANNEL,
) -> DataFrame:
    """free_coupon_time, coupon_times and charge_money from one pass over the grants.

    Same values as :func:`free_coupon_time`, :func:`coupon_times` and
    :func:`charge_money`, but one scan and one shuffle of the grant table instead of
    three. Each column is NULL for a member with no grant of its kind.
    """
    prices = coupon.select(F.col("id").alias("coupon_id"), "coupon_price")
    free = F.col("coupon_id") == F.lit(free_coupon_id)
    ordinary = F.col("coupon_id").isNotNull() & (F.col("coupon_id") != F.lit(free_coupon_id))
    bought = F.col("coupon_channel") == F.lit(bought_channel)
    half = F.col("coupon_price") * F.lit(0.5).cast("decimal(2,1)")
    return (
        _with_member(coupon_grant)
        .select("member_id", "coupon_id", "coupon_channel", "create_time")
        .join(prices, "coupon_id", "left")
        .groupBy("member_id")
        .agg(
            F.to_date(F.max(F.when(free, F.col("create_time")))).alias("free_coupon_time"),
            F.when(
                F.count_if(ordinary) > 0,
                F.sort_array(F.collect_list(F.when(ordinary, F.to_date("create_time")))),
            ).alias("coupon_times"),
            F.sum(F.when(bought, half)).cast(T.DecimalType(28, 2)).alias("charge_money"),
        )
    )


def delivery_time(delivery: DataFrame, mode: str = "latest") -> DataFrame:
    """Delivery time per member in seconds.

    ``mode="latest"`` is the shop's measure: latest arrival minus latest pick-up, two
    independent maxima, so an unfinished last run makes it negative. ``mode="longest"``
    is the longest single run, from rows where both times are present.
    """
    d = _with_member(delivery)
    if mode == "latest":
        return d.groupBy("member_id").agg(
            (epoch_seconds(F.max("arrive_time")) - epoch_seconds(F.max("pick_time"))).alias("over_time")
        )
    if mode == "longest":
        return d.groupBy("member_id").agg(
            F.max(epoch_seconds("arrive_time") - epoch_seconds("pick_time")).alias("longest")
        )
    raise ValueError(f"mode must be 'latest' or 'longest', not {mode!r}")


def latest_feedback(feedback: DataFrame) -> DataFrame:
    """Type of each member's highest-id feedback (NULL if that row's type is NULL)."""
    return (
        _with_member(feedback)
        .groupBy("member_id")
        .agg(F.max_by("feedback_type", "id").alias("feedback"))
    )


def member_profile(
    member: DataFrame,
    purchase: DataFrame,
    order_item: DataFrame,
    coupon: DataFrame,
    coupon_grant: DataFrame,
    delivery: DataFrame,
    feedback: DataFrame,
    fan_out: bool = False,
) -> DataFrame:
    """One profile row per member row, in :data:`PROFILE_COLUMNS` order.

    Facts of members unknown to ``member`` drop out in the left joins. With
    ``fan_out=True`` the result is the shop's original query: every first-order-free
    grant is paired with every feedback row of the member, so a member has
    max(1, grants) x max(1, feedbacks) rows.
    """
    profile = (
        member_attributes(member)
        .join(order_features(purchase, order_item), "member_id", "left")
        .join(coupon_features(coupon_grant, coupon), "member_id", "left")
        .join(delivery_time(delivery), "member_id", "left")
    )
    if fan_out:
        # equal grants and equal reports are counted before the joins and repeated after them,
        # so a member with many of them is no heavy join key
        grants = free_coupon_grants(coupon_grant).groupBy("member_id", "free_coupon_time").agg(
            F.count(F.lit(1)).alias("grants")
        )
        reports = _with_member(feedback).groupBy("member_id", F.col("feedback_type").alias("feedback")).agg(
            F.count(F.lit(1)).alias("reports")
        )
        profile = (
            profile.drop("free_coupon_time")
            .join(grants, "member_id", "left")
            .join(reports, "member_id", "left")
        )
        for times in ("grants", "reports"):
            profile = profile.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce(times, F.lit(1)))))
    else:
        profile = profile.join(latest_feedback(feedback), "member_id", "left")
    return profile.select(*PROFILE_COLUMNS)


def profile_from_tables(tables, fan_out: bool = False) -> DataFrame:
    """:func:`member_profile` over a :class:`~tagbrew.sources.tables.ShopTables`."""
    return member_profile(
        tables.member, tables.order, tables.order_item, tables.coupon,
        tables.coupon_grant, tables.delivery, tables.feedback, fan_out=fan_out,
    )
