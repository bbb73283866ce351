"""Model jobs: value segments and repeat-purchase propensity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tagbrew.operators import models as M
from tagbrew.plans import AS_OF
from tagbrew.session import shared_dir
from tagbrew.sources.tables import ShopTables

#: History before this time predicts completed orders from it to the reporting day.
PROPENSITY_CUT = dt.datetime(2019, 11, 1)


def member_value_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers in five k-means value clusters by standardised recency, frequency and spend."""
    shared_dir(spark)
    t = ShopTables(spark, tables_dir)
    return M.value_clusters(t.member, t.order, AS_OF, k=5)


def repeat_purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's probability of a completed order in November 2019, from its history before."""
    shared_dir(spark)
    return M.repeat_purchase_propensity(ShopTables(spark, tables_dir), PROPENSITY_CUT, AS_OF)
