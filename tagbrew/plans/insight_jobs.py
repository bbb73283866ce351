"""Analysis jobs beyond the dashboard: spend, categories, baskets, cohorts, delivery,
data quality, coupon conversion, RFM and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagbrew.operators import insights as I
from tagbrew.operators import complaints, coupons, recommendations, visits
from tagbrew.operators.profile import profile_from_tables
from tagbrew.plans import AS_OF
from tagbrew.session import shared_dir
from tagbrew.sources.tables import ShopTables


def channel_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, buyers, orders and spend per sign-up channel, from the profiles."""
    return I.channel_spend_summary(profile_from_tables(ShopTables(spark, tables_dir)))


def category_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, orders and buyers per product category; repeated order rows never multiply lines."""
    t = ShopTables(spark, tables_dir)
    return I.category_buyers(t.order, t.order_item)


def commodity_pair_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders hold each pair of commodities, and that share of all baskets."""
    return I.commodity_pair_support(ShopTables(spark, tables_dir).order_item)


def registration_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each monthly sign-up cohort since June 2019, the share ordering in each later month."""
    t = ShopTables(spark, tables_dir)
    return I.registration_cohort_retention(t.member, t.order, since="2019-06-01", through=AS_OF)


def delivery_delay_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pick-up day: runs, runs not yet arrived, and runs slower than 15, 30, 45 and 60 minutes."""
    return I.delivery_delay_daily(ShopTables(spark, tables_dir).delivery)


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose member or order key is missing or unknown, per table and key column."""
    t = ShopTables(spark, tables_dir)
    return I.orphan_facts(t.member, t.order, t.order_item, t.coupon_grant, t.delivery, t.feedback, t.behavior)


def coupon_grant_to_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coupon type: grants, granted members, and members with a completed order in the coupon's life."""
    t = ShopTables(spark, tables_dir)
    return I.coupon_grant_to_order(t.coupon_grant, t.order)


def member_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of each buyer with 1-5 scores relative to all buyers."""
    shared_dir(spark)
    t = ShopTables(spark, tables_dir)
    return I.rfm_scores(t.member, t.order, AS_OF)


def delivery_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery duration in seconds."""
    return I.delivery_time_quantiles(ShopTables(spark, tables_dir).delivery)


def order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of amount paid per order, per sign-up channel."""
    t = ShopTables(spark, tables_dir)
    return I.order_value_quantiles(t.member, t.order)


def approx_stage_reach_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct members per day and upper-funnel stage."""
    return I.approx_stage_reach_daily(ShopTables(spark, tables_dir).behavior)


def member_active_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month from each member's sign-up to its last order."""
    t = ShopTables(spark, tables_dir)
    return I.member_active_months(t.member, t.order)


def daily_active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members active each day, and how many of them were active for the first time."""
    return I.daily_active_members(ShopTables(spark, tables_dir).behavior)


def delivery_sla_by_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each member's courier runs that took half an hour or more."""
    return I.delivery_sla(ShopTables(spark, tables_dir).delivery)


def coupon_redemption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every granted coupon, whether a completed order used it before it expired."""
    t = ShopTables(spark, tables_dir)
    return I.coupon_redemption(t.coupon_grant, t["order_coupon"], t.order)


def unused_coupon_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members to remind today of coupons that expire tomorrow and are still unused."""
    t = ShopTables(spark, tables_dir)
    return I.unused_coupons(t.member, t.coupon_grant, t["order_coupon"], t.order, AS_OF)


def app_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member's visits to the app and how far each got, up to a completed order."""
    t = ShopTables(spark, tables_dir)
    return visits.app_visits(t.behavior, t.order)


def commodity_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three products for each buyer that it never bought, by how often they share an order with its goods."""
    t = ShopTables(spark, tables_dir)
    return recommendations.commodity_recommendations(t.order, t.order_item)


def campaign_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the members that each coupon campaign reached went on to buy more often than the others."""
    t = ShopTables(spark, tables_dir)
    return coupons.campaign_uplift(t.member, t.order, t.coupon_grant)


def open_coupons_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and face value of the coupons that members could still use at the end of each day."""
    t = ShopTables(spark, tables_dir)
    return coupons.open_coupons_daily(t.coupon, t.coupon_grant, t["order_coupon"], t.order, AS_OF)


def complaints_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of each product, and how many of them were damaged, incomplete, wrong or complained about."""
    t = ShopTables(spark, tables_dir)
    return complaints.complaints_by_product(t.order, t.order_item, t.feedback, t["feedback_time"])
