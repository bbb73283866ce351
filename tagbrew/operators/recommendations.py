"""Product recommendations from the baskets of all orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagbrew.operators.audience import CATEGORIES
from tagbrew.operators.insights import commodity_pair_support
from tagbrew.operators.profile import order_features

#: The products of the tag picker.
PRODUCTS = tuple(i for _, ids in CATEGORIES for i in ids)


def commodity_recommendations(
    purchase: DataFrame, order_item: DataFrame, products: Sequence[int] = PRODUCTS, top: int = 3
) -> DataFrame:
    """Per buyer, up to ``top`` of ``products`` that it never bought, the most promising first.

    A product scores, for each good that the buyer ever bought, the number of orders that hold
    both. Equal scores go by product id; products without any such order are left out. The
    table of pairs becomes one row per good with a count per product, so a buyer's scores are sums
    over the rows of its goods: no buyer is paired with products row by row.
    """
    pairs = commodity_pair_support(order_item)
    both_ways = pairs.select(F.col("commodity_a").alias("good"), F.col("commodity_b").alias("other"), "orders").unionAll(
        pairs.select("commodity_b", "commodity_a", "orders")
    )
    together = both_ways.groupBy("good").agg(*(F.sum(F.when(F.col("other") == p, F.col("orders"))).alias(f"p{p}") for p in products))
    buyers = order_features(purchase, order_item).select("member_id", F.explode("fav_goods").alias("good"))
    scores = buyers.join(together, "good", "left").groupBy("member_id").agg(
        F.collect_set("good").alias("goods"), *(F.sum(f"p{p}").alias(f"p{p}") for p in products)
    )
    # sorted by falling score, then rising id
    candidates = F.array(*(
        F.when((F.col(f"p{p}") > 0) & ~F.array_contains("goods", F.lit(p).cast("long")),
               F.struct((-F.col(f"p{p}")).alias("below"), F.lit(p).cast("long").alias("commodity_id")))
        for p in products
    ))
    best = F.slice(F.sort_array(F.array_compact(candidates)), 1, top)
    return scores.select("member_id", F.posexplode(best).alias("at", "c")).select(
        "member_id", (F.col("at") + 1).alias("position"), "c.commodity_id", (-F.col("c.below")).alias("score")
    )
