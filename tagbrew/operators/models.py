"""Models over member history: k-means value segments and repeat-purchase propensity.

Both use Spark ML estimators on features aggregated per member with the same
pre-aggregate-then-join pattern as the profile. Only fixed-size results reach the
driver (feature means and deviations, k centroids).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagbrew.functions.timeutil import to_datetime, ts_lit
from tagbrew.operators.dashboard import COMPLETED_STATUS, UPPER_STAGES
from tagbrew.operators.insights import rfm_table

RFM_FEATURES = ("recency_days", "frequency", "monetary")


def standardize(df: DataFrame, cols, suffix: str = "_z") -> DataFrame:
    """Adds (x - mean) / population standard deviation per column (0 when that is 0)."""
    stats = df.agg(*[
        expr for c in cols for expr in (F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                                        F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}"))
    ]).first()
    out = df
    for c in cols:
        mean = stats[f"m_{c}"] or 0.0
        sd = stats[f"s_{c}"] or 0.0
        z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0)
        out = out.withColumn(f"{c}{suffix}", z)
    return out


def _distances(cols, centers) -> list[Column]:
    return [
        F.sqrt(sum((F.col(c) - F.lit(float(center[i]))) ** 2 for i, c in enumerate(cols)))
        for center in centers
    ]


def assign_nearest(points: DataFrame, cols, centers) -> DataFrame:
    """Adds ``cluster`` (index of the nearest centre, lowest index on ties) and ``distance``."""
    nearest = F.array_min(F.array(*[
        F.struct(d.alias("d"), F.lit(j).alias("j")) for j, d in enumerate(_distances(cols, centers))
    ]))
    return points.withColumn("_n", nearest).select(
        *points.columns, F.col("_n.j").cast("int").alias("cluster"), F.col("_n.d").alias("distance")
    )


def kmeans_fixed_point(points: DataFrame, cols, k: int, seed: int = 7):
    """k-means on ``cols``: Spark ML's k-means|| and Lloyd iterations, then Lloyd rounds
    over the whole table until no point changes its cluster.

    Returns (assigned points, centroids). Centroids without members move to different points
    far from their own centroids, so every cluster keeps a member; with fewer than ``k``
    distinct points there are as many clusters as points.
    """
    k = min(k, points.select(*cols).distinct().limit(k).count())
    if k == 0:
        return assign_nearest(points, cols, [[0.0] * len(cols)]), []
    vectors = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=30, tol=1e-6, featuresCol="_features").fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    centers += [[float("inf")] * len(cols)] * (k - len(centers))  # found equal by the model: without members
    while True:
        assigned = assign_nearest(points, cols, centers)
        means = {
            r["cluster"]: [r[f"_m{i}"] for i in range(len(cols))]
            for r in assigned.groupBy("cluster").agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)]).collect()
        }
        empty = [j for j in range(k) if j not in means]
        far = assigned.groupBy(*cols).agg(F.max("distance").alias("distance")).orderBy(
            F.col("distance").desc(), *cols
        ).limit(len(empty)).collect() if empty else []
        moved = [means.get(j) for j in range(k)]
        for j, row in zip(empty, far):
            moved[j] = [row[c] for c in cols]
        changed = assign_nearest(assigned.withColumnsRenamed({"cluster": "_old", "distance": "_d"}), cols, moved)
        centers = moved
        if not empty and changed.where("cluster != _old").isEmpty():
            return changed.drop("_old", "_d"), centers


def value_clusters(member: DataFrame, purchase: DataFrame, as_of, k: int = 5, seed: int = 7) -> DataFrame:
    """Buying members in ``k`` value clusters by standardised recency, frequency and spend."""
    rfm = rfm_table(member, purchase, as_of).checkpoint(eager=True)
    z = standardize(rfm, RFM_FEATURES)
    cols = [f"{c}_z" for c in RFM_FEATURES]
    points = z.select("member_id", *cols).checkpoint(eager=True)
    assigned, _ = kmeans_fixed_point(points, cols, k, seed=seed)
    return assigned.select("member_id", "cluster", "distance")


# --- repeat-purchase propensity -----------------------------------------------------


def _counts(df: DataFrame, key: str, **aggs: Column) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("member_id")).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )


def history_features(tables, cut, window_days: int = 30) -> DataFrame:
    """Per member signed up before ``cut``: features from rows timed before ``cut`` only.

    Feedback carries no time, so it is left out rather than risk using reports filed
    after the cut.
    """
    cut_ts = ts_lit(to_datetime(cut))
    recent = ts_lit(to_datetime(cut) - dt.timedelta(days=window_days))
    members = tables.member.where(F.col("create_time") < cut_ts).select(
        F.col("id").alias("member_id"),
        (F.unix_timestamp(cut_ts) - F.unix_timestamp("create_time")).cast("double").alias("tenure_s"),
        F.coalesce(F.col("sex"), F.lit(-1)).cast("double").alias("sex"),
        F.coalesce(F.col("member_channel"), F.lit(0)).cast("double").alias("channel"),
        (F.col("address_default_id") == -1).cast("double").alias("incomplete"),
    )
    # Orders are reduced to one row per (member, order) first, so the per-member counts
    # are plain sums rather than several distinct counts (which would copy every row
    # once per distinct aggregate).
    per_order = (
        tables.order.where((F.col("create_time") < cut_ts) & F.col("member_id").isNotNull())
        .groupBy("member_id", "order_id")
        .agg(
            F.max((F.col("order_status") == COMPLETED_STATUS).cast("int")).alias("done"),
            F.max((F.col("create_time") >= recent).cast("int")).alias("recent"),
            F.sum(F.coalesce(F.col("pay_price"), F.lit(0))).alias("paid"),
            F.max("create_time").alias("last_time"),
        )
    )
    order_f = _counts(
        per_order, "member_id",
        orders=F.count(F.lit(1)),
        completed=F.sum("done"),
        recent_orders=F.sum("recent"),
        paid=F.sum("paid").cast("double"),
        since_last_s=(F.unix_timestamp(cut_ts) - F.unix_timestamp(F.max("last_time"))).cast("double"),
    )
    grants = tables.coupon_grant.where(F.col("create_time") < cut_ts)
    coupon_f = _counts(
        grants, "member_id",
        coupons=F.count(F.lit(1)),
        bought_coupons=F.count_if(F.col("coupon_channel") == 1),
        recent_coupons=F.count_if(F.col("create_time") >= recent),
    )
    deliveries = tables.delivery.where(F.col("pick_time") < cut_ts)
    delivery_f = _counts(deliveries, "member_id", deliveries=F.count(F.lit(1)))
    events = tables.behavior.where(F.col("ts") < cut_ts)
    stages = UPPER_STAGES + ("share", "search")
    event_f = _counts(
        events, "member_id",
        **{f"ev_{s}": F.count_if(F.col("stage") == s) for s in stages},
        recent_events=F.count_if(F.col("ts") >= recent),
    )
    out = members
    for part in (order_f, coupon_f, delivery_f, event_f):
        out = out.join(part, "member_id", "left")
    return out.na.fill(0.0).na.fill(0)


def repeat_purchase_labels(purchase: DataFrame, cut, as_of) -> DataFrame:
    """member_id of members with a completed order in [cut, as_of)."""
    return (
        purchase.where(
            (F.col("order_status") == COMPLETED_STATUS)
            & (F.col("create_time") >= ts_lit(to_datetime(cut)))
            & (F.col("create_time") < ts_lit(to_datetime(as_of)))
            & F.col("member_id").isNotNull()
        )
        .select("member_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )


def repeat_purchase_propensity(tables, cut, as_of, seed: int = 11) -> DataFrame:
    """Probability of a completed order in [cut, as_of) per member signed up before ``cut``.

    Gradient-boosted trees trained on members with odd ids; every member is scored.
    (Boosted-tree models keep no training summary, so scoring never has to ship a
    session-bound summary to the executors.)
    """
    feats = history_features(tables, cut)
    labels = repeat_purchase_labels(tables.order, cut, as_of)
    data = feats.join(labels, "member_id", "left").na.fill({"label": 0.0}).checkpoint(eager=True)
    inputs = [c for c in data.columns if c not in ("member_id", "label")]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=10, maxDepth=4, stepSize=0.2, seed=seed),
    ]).fit(data.where(F.col("member_id") % 2 == 1))  # odd ids train; even ids stay held out
    scored = model.transform(data)
    return scored.select("member_id", vector_to_array("probability")[1].alias("probability"))
