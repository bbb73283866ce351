"""Member profile jobs: the feature parts, the full profile, publishing and merging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagbrew.functions.timeutil import ts_lit
from tagbrew.operators import profile as P
from tagbrew.session import job_dir
from tagbrew.sources import store
from tagbrew.sources.tables import ShopTables

#: Schema of the publish report.
REPORT_SCHEMA = T.StructType([
    T.StructField("total", T.LongType(), False),
    T.StructField("written", T.LongType(), False),
    T.StructField("failed", T.LongType(), False),
])

#: Orders, grants and deliveries before this time form the earlier profile that
#: :func:`profile_incremental_upsert` merges into.
UPSERT_CUT = dt.datetime(2019, 11, 23)


def member_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member base attributes: renamed columns, the missing marker as NULL, sign-up day."""
    return P.member_attributes(ShopTables(spark, tables_dir).member)


def member_order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ordering member: last order day, orders, total paid and distinct goods."""
    t = ShopTables(spark, tables_dir)
    return P.order_features(t.order, t.order_item).select(
        "member_id", "order_time", "order_count", "order_money", "fav_goods"
    )


def member_free_coupon_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member, the day it last received the first-order-free coupon."""
    return P.free_coupon_time(ShopTables(spark, tables_dir).coupon_grant)


def member_coupon_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member, the days of every ordinary coupon it received."""
    return P.coupon_times(ShopTables(spark, tables_dir).coupon_grant)


def member_charge_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member, half the face value of the coupons it bought."""
    t = ShopTables(spark, tables_dir)
    return P.charge_money(t.coupon_grant, t.coupon)


def member_delivery_overtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member, seconds from its latest pick-up to its latest arrival."""
    return P.delivery_time(ShopTables(spark, tables_dir).delivery, mode="latest")


def member_delivery_longest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member, its longest single delivery in seconds."""
    return P.delivery_time(ShopTables(spark, tables_dir).delivery, mode="longest")


def member_latest_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member, the type of its highest-id feedback."""
    return P.latest_feedback(ShopTables(spark, tables_dir).feedback)


def member_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide profile row per member."""
    return P.profile_from_tables(ShopTables(spark, tables_dir))


def member_profile_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile as the shop's original query returns it: free-coupon grants times feedback rows per member."""
    return P.profile_from_tables(ShopTables(spark, tables_dir), fan_out=True)


def profile_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile as the JSON document the search store receives (NULL fields omitted)."""
    profiles = P.profile_from_tables(ShopTables(spark, tables_dir))
    return profiles.select("member_id", F.to_json(F.struct(*P.PROFILE_COLUMNS)).alias("json"))


def profile_table_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the profile table built from ``tables_dir`` is published."""
    return job_dir(spark, "member_profile", tables_dir)


def write_profiles(spark: SparkSession, profiles: DataFrame, target: str, mode: str = "overwrite") -> DataFrame:
    """Store profiles in ``target``: a new version replacing the old one, or appended.

    Returns one row: total profiles given, written, and failed (left out for a NULL
    member id). In overwrite mode readers see the previous version until the new one
    is committed.
    """
    report = store.publish(profiles, target, key="member_id", mode=mode)
    return spark.createDataFrame(
        [(report["total"], report["written"], report["failed"])], REPORT_SCHEMA
    )


def refresh_profiles(spark: SparkSession, tables: ShopTables, target: str) -> DataFrame:
    """Rebuild every profile and publish it as a new version of ``target``; return the counts."""
    return write_profiles(spark, P.profile_from_tables(tables), target)


def profile_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish the profile table; report profiles built, written and left out."""
    return refresh_profiles(spark, ShopTables(spark, tables_dir), profile_table_path(spark, tables_dir))


class CutTables(ShopTables):
    """The shop tables as they stood before ``cut``: timed facts after it are left out."""

    def __init__(self, spark: SparkSession, tables_dir: str, cut: dt.datetime):
        super().__init__(spark, tables_dir)
        self.cut = cut

    @property
    def order(self) -> DataFrame:
        return super().order.where(F.col("create_time") < ts_lit(self.cut))

    @property
    def coupon_grant(self) -> DataFrame:
        return super().coupon_grant.where(F.col("create_time") < ts_lit(self.cut))

    @property
    def delivery(self) -> DataFrame:
        return super().delivery.where(F.col("pick_time") < ts_lit(self.cut))


def profile_changes(prior: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Classify every member of either table: insert, delete, update or same.

    A full outer join on member_id (both sides hash-partitioned on it); values compare
    NULL-safe, arrays element by element.
    """
    cols = [c for c in P.PROFILE_COLUMNS if c != "member_id"]
    old = prior.select(F.col("member_id"), F.struct(*cols).alias("o"), F.lit(True).alias("in_old"))
    new = rebuilt.select(F.col("member_id"), F.struct(*cols).alias("n"), F.lit(True).alias("in_new"))
    joined = old.join(new, "member_id", "full_outer")
    change = (
        F.when(F.col("in_old").isNull(), "insert")
        .when(F.col("in_new").isNull(), "delete")
        .when(~F.col("o").eqNullSafe(F.col("n")), "update")
        .otherwise("same")
    )
    return joined.select("member_id", change.alias("change"), "n")


def merge_profiles(spark: SparkSession, tables: ShopTables, target: str) -> DataFrame:
    """Merge a fresh build into the published profile table; return (member_id, change).

    The change list is checkpointed first, so what is returned describes the table as it was
    before this run. Only inserted, updated and deleted members are written.
    """
    prior = store.read_published(spark, target, key="member_id")
    changes = profile_changes(prior, P.profile_from_tables(tables)).checkpoint(eager=True)
    changed = changes.where("change != 'same'").select(
        "member_id", *[F.col("n")[c].alias(c) for c in P.PROFILE_COLUMNS if c != "member_id"],
        (F.col("change") == "delete").alias(store.DELETED),
    )
    store.merge_by_key(spark, changed, target, key="member_id")
    return changes.select("member_id", "change")


def upsert_table_path(spark: SparkSession, tables_dir: str) -> str:
    """Where :func:`profile_incremental_upsert` keeps its table."""
    return job_dir(spark, "profile_upsert", tables_dir)


def profile_incremental_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the profile as of :data:`UPSERT_CUT`, then merge the full build into it.

    A run after a stop starts from a new version of the earlier profile in the same table, and
    so ends at the same rows.
    """
    target = upsert_table_path(spark, tables_dir)
    refresh_profiles(spark, CutTables(spark, tables_dir, UPSERT_CUT), target)
    return merge_profiles(spark, ShopTables(spark, tables_dir), target)
