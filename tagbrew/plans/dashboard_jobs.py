"""Dashboard jobs over the shop tables, for the reporting day :data:`~tagbrew.plans.AS_OF`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagbrew.operators import dashboard as D
from tagbrew.plans import AS_OF
from tagbrew.session import job_dir
from tagbrew.sources.store import publish, read_published
from tagbrew.sources.tables import ShopTables


def members_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per sex code (NULL and undocumented codes are their own rows)."""
    return D.members_by_sex(ShopTables(spark, tables_dir).member)


def members_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per sign-up channel (NULL is its own row)."""
    return D.members_by_channel(ShopTables(spark, tables_dir).member)


def subscription_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members following the official account and members not following it."""
    return D.subscription_counts(ShopTables(spark, tables_dir).member)


def member_heat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement counts: without and with a phone, one order or several, any coupon."""
    t = ShopTables(spark, tables_dir)
    return D.member_heat(t.member, t.order, t.coupon_grant)


def engagement_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each engagement group's share of the dashboard's engagement pie."""
    t = ShopTables(spark, tables_dir)
    return D.engagement_shares(t.member, t.order, t.coupon_grant)


def member_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member dashboard as one record: by sex, by channel, subscription and heat."""
    t = ShopTables(spark, tables_dir)
    return D.member_overview(t.member, t.order, t.coupon_grant)


def demographic_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sex, channel and subscription category's share of all members, for the pie charts."""
    return D.share_of_total(ShopTables(spark, tables_dir).member)


def weekly_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-ups per day in the week that ended seven days before the reporting day."""
    return D.weekly_registrations(ShopTables(spark, tables_dir).member, AS_OF)


def weekly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of any status per day in the week that ended seven days before the reporting day."""
    return D.weekly_orders(ShopTables(spark, tables_dir).order, AS_OF)


def week_on_week_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-ups on each of the last seven days beside the same weekday a week earlier."""
    return D.week_on_week(ShopTables(spark, tables_dir).member, "create_time", AS_OF)


def week_on_week_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders on each of the last seven days beside the same weekday a week earlier."""
    return D.week_on_week(ShopTables(spark, tables_dir).order, "create_time", AS_OF)


def free_coupon_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-order-free coupons issued by the shop per day in the last seven days and after."""
    return D.free_coupon_reminders(ShopTables(spark, tables_dir).coupon_grant, AS_OF)


def coupon_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinary coupons granted per day in the last seven days and after, any channel."""
    return D.coupon_reminders(ShopTables(spark, tables_dir).coupon_grant, AS_OF)


def coupon_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinary coupon grants by days left until they expire (1, 3, 5 and 7)."""
    return D.coupon_expiry(ShopTables(spark, tables_dir).coupon_grant, AS_OF)


def free_coupon_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-order-free coupons issued by the shop by days left until they expire (1 to 7)."""
    return D.coupon_expiry(ShopTables(spark, tables_dir).coupon_grant, AS_OF, free=True)


def daily_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-ups per day since eight days before the reporting day, with the highest member id."""
    return D.daily_members(ShopTables(spark, tables_dir).member, AS_OF)


def daily_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day since eight days before the reporting day: highest order id and GMV."""
    return D.daily_gmv(ShopTables(spark, tables_dir).order, AS_OF)


def growth_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The growth line as the shop draws it: days with sign-ups and orders, GMV from an opening balance."""
    t = ShopTables(spark, tables_dir)
    return D.growth_series(t.member, t.order, AS_OF)


def growth_series_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The growth line with true running totals of members, orders and GMV, every day present."""
    t = ShopTables(spark, tables_dir)
    return D.growth_series_exact(t.member, t.order, AS_OF)


def funnel_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The members behind the lower funnel stages: buyers, repeat buyers, repeat buyers who bought a coupon."""
    t = ShopTables(spark, tables_dir)
    return D.funnel_members(t.order, t.coupon_grant)


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the six funnel stages, from product views to repeat buyers who bought a coupon."""
    t = ShopTables(spark, tables_dir)
    return D.conversion_funnel(t.behavior, t.order, t.coupon_grant)


def funnel_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each funnel stage as a percentage of the first."""
    t = ShopTables(spark, tables_dir)
    return D.funnel_rates(t.behavior, t.order, t.coupon_grant)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the points of all ten dashboard charts and publish them as one table."""
    t = ShopTables(spark, tables_dir)
    target = job_dir(spark, "dashboard", tables_dir)
    publish(D.chart_points(t.member, t.order, t.coupon_grant, t.behavior, AS_OF), target, key="chart")
    return read_published(spark, target)
