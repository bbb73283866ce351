"""Models: the k-means result is a fixed point; propensity beats chance on held-out members."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tagbrew.operators.models import kmeans_fixed_point, repeat_purchase_labels, standardize
from tagbrew.operators.insights import rfm_table
from tagbrew.plans import AS_OF, model_jobs
from tagbrew.sources.tables import ShopTables
from tests.conftest import tables_dir


def test_value_clusters_are_a_kmeans_fixed_point(spark):
    folder = tables_dir("sf0.01")
    t = ShopTables(spark, folder)
    clusters = model_jobs.member_value_clusters(spark, folder)
    z = standardize(rfm_table(t.member, t.order, AS_OF), ("recency_days", "frequency", "monetary"))
    cols = ["recency_days_z", "frequency_z", "monetary_z"]
    rows = z.join(clusters, "member_id").select("member_id", "cluster", "distance", *cols).collect()
    assert len(rows) == z.count() and len({r.member_id for r in rows}) == len(rows)
    assert {r.cluster for r in rows} == set(range(5))
    centroids = {}
    for k in range(5):
        pts = [[r[c] for c in cols] for r in rows if r.cluster == k]
        centroids[k] = [sum(p[i] for p in pts) / len(pts) for i in range(3)]
    for r in rows:
        d = {k: math.dist([r[c] for c in cols], c0) for k, c0 in centroids.items()}
        assert abs(d[r.cluster] - r.distance) < 1e-6
        assert d[r.cluster] <= min(d.values()) + 1e-6


def test_propensity_ranks_held_out_members(spark):
    folder = tables_dir("sf0.01")
    scores = model_jobs.repeat_purchase_propensity(spark, folder)
    labels = repeat_purchase_labels(ShopTables(spark, folder).order, model_jobs.PROPENSITY_CUT, AS_OF)
    rows = scores.collect()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert len({r.member_id for r in rows}) == len(rows)
    members = ShopTables(spark, folder).member.where(F.col("create_time") < F.lit(model_jobs.PROPENSITY_CUT))
    assert len(rows) == members.count()
    held_out = scores.join(labels, "member_id", "left").na.fill({"label": 0.0}).where(F.col("member_id") % 2 == 0)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(held_out)
    assert auc >= 0.70


def test_clusters_of_few_and_equal_points(spark):
    """Three distinct points give three clusters; far outliers and many copies leave none empty."""
    points = spark.createDataFrame([(i, float(i % 3), 0.0) for i in range(30)], "member_id INT, x DOUBLE, y DOUBLE")
    assigned, centers = kmeans_fixed_point(points, ("x", "y"), 5)
    assert len(centers) == 3 and {r.distance for r in assigned.collect()} == {0.0}
    rows = [(i, 0.0, 0.0) for i in range(50)] + [(100 + i, float(10 ** i), 1.0) for i in range(5)]
    assigned, centers = kmeans_fixed_point(spark.createDataFrame(rows, "member_id INT, x DOUBLE, y DOUBLE"), ("x", "y"), 5)
    assert {r.cluster for r in assigned.collect()} == set(range(5))
    assert kmeans_fixed_point(points.limit(0), ("x", "y"), 5)[0].count() == 0
