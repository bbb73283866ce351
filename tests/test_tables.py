"""Reading tables with a declared schema."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagbrew.sources.tables import SchemaMismatch, shop_table
from tests.conftest import shop_frame


def test_renamed_or_retyped_columns_fail(spark, tmp_path):
    feedback = shop_frame(spark, "feedback", [(1, 5, 3)])
    stored = {
        "right": feedback.withColumn("more", F.lit(1)),
        "renamed": feedback.withColumnRenamed("feedback_type", "kind"),
        "retyped": feedback.withColumn("feedback_type", F.col("feedback_type").cast("string")),
    }
    for name, df in stored.items():
        df.write.parquet(f"{tmp_path}/{name}/feedback.parquet")
    assert [tuple(r) for r in shop_table(spark, f"{tmp_path}/right", "feedback").collect()] == [(1, 5, 3)]
    for name in ("renamed", "retyped"):
        with pytest.raises(SchemaMismatch, match="feedback_type"):
            shop_table(spark, f"{tmp_path}/{name}", "feedback")
