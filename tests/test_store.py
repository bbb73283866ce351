"""Publishing, merging and the document collection: round trips, reruns and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tagbrew.operators.profile import profile_from_tables
from tagbrew.plans import profile_jobs
from tagbrew.sources import store
from tagbrew.sources.documents import store_documents
from tagbrew.sources.tables import ShopTables
from tests.conftest import rows_of, tables_dir


def _people(spark, rows):
    return spark.createDataFrame(rows, "id BIGINT, name STRING")


def test_publish_replaces_as_one_unit_and_skips_uncommitted(spark, tmp_path):
    target = str(tmp_path / "t")
    first = store.publish(_people(spark, [(1, "a"), (2, "b"), (None, "x")]), target, key="id")
    assert (first["total"], first["written"], first["failed"]) == (3, 2, 1)
    store.publish(_people(spark, [(1, "a"), (2, "b")]), target, key="id")
    assert sorted(r.id for r in store.read_published(spark, target).collect()) == [1, 2]
    # A folder left by a run that stopped before committing is never read.
    os.makedirs(os.path.join(target, "table=9999999999999999999", "version=1"))
    assert sorted(r.id for r in store.read_published(spark, target).collect()) == [1, 2]
    assert len(store.current_versions(spark, target)) == 1


def test_merge_writes_only_the_changes(spark, tmp_path):
    target = str(tmp_path / "t")
    store.publish(_people(spark, [(i, f"n{i}") for i in range(100)]), target, key="id")
    full = store.current_versions(spark, target)[0]
    before = sorted(os.listdir(full))
    changes = spark.createDataFrame([(5, "new5", False), (500, "n500", False), (7, None, True)],
                                    "id BIGINT, name STRING, _delete BOOLEAN")
    merge = store.merge_by_key(spark, changes, target, key="id")
    expected = {i: f"n{i}" for i in range(100) if i != 7} | {5: "new5", 500: "n500"}
    assert {r.id: r.name for r in store.read_published(spark, target, key="id").collect()} == expected
    assert sorted(os.listdir(full)) == before and spark.read.parquet(merge).count() == 3
    # a merge that stopped before its marker was written changes nothing; a further run completes it
    os.remove(os.path.join(merge, "_SUCCESS"))
    assert store.read_published(spark, target, key="id").count() == 100
    store.merge_by_key(spark, changes, target, key="id")
    assert {r.id: r.name for r in store.read_published(spark, target, key="id").collect()} == expected


def test_every_key_can_be_removed_and_the_newest_row_counts(spark, tmp_path):
    target = str(tmp_path / "t")
    store.publish(_people(spark, [(1, "a"), (2, "b")]), target, key="id")
    gone = _people(spark, [(1, None), (2, None)]).withColumn("_delete", F.lit(True))
    store.merge_by_key(spark, gone, target, key="id")
    assert store.read_published(spark, target, key="id").count() == 0
    for i in range(9):
        store.upsert(spark, _people(spark, [(1, f"v{i}"), (i + 10, "x")]), target, key="id")
    rows = {r.id: r.name for r in store.read_published(spark, target, key="id").collect()}
    assert rows == {1: "v8"} | {i + 10: "x" for i in range(9)}


def test_empty_writes(spark, tmp_path):
    for k, rows in enumerate([[], [(None, "x")]]):
        report = store.publish(_people(spark, rows), str(tmp_path / f"e{k}"), key="id")
        assert (report["total"], report["written"], report["failed"]) == (len(rows), 0, len(rows))
        assert store.read_published(spark, str(tmp_path / f"e{k}")).count() == 0
    for name, source in (("valid", '{"name": "Ida"}'), ("invalid", '{"name": ')):
        docs = spark.createDataFrame([("a", source)], "doc_id STRING, source STRING")
        assert store_documents(spark, docs, str(tmp_path / name)).count() == (name == "valid")


def test_upsert_equals_full_rebuild_and_rerun_is_stable(spark):
    folder = tables_dir("odd")
    changes = profile_jobs.profile_incremental_upsert(spark, folder)
    counts = {r.change: r["count"] for r in changes.groupBy("change").count().collect()}
    assert counts.get("update", 0) > 0 and "delete" not in counts
    rebuilt = profile_from_tables(ShopTables(spark, folder))
    target = profile_jobs.upsert_table_path(spark, folder)
    merged = store.read_published(spark, target, key="member_id")
    assert rows_of(merged.select(*rebuilt.columns)) == rows_of(rebuilt)
    again = profile_jobs.merge_profiles(spark, ShopTables(spark, folder), target)
    assert {r.change for r in again.collect()} == {"same"}


def test_refresh_twice_leaves_one_table(spark):
    folder = tables_dir("odd")
    first = profile_jobs.profile_refresh(spark, folder).first()
    second = profile_jobs.profile_refresh(spark, folder).first()
    assert first == second and first.total == first.written + first.failed
    table = store.read_published(spark, profile_jobs.profile_table_path(spark, folder))
    assert table.count() == first.written
    assert table.select("member_id").distinct().count() == first.written


def test_documents_store_once_per_id_and_quarantine(spark, tmp_path):
    collection = str(tmp_path / "docs")
    # Made-up documents for the test, including a truncated one and a JSON array.
    docs = spark.createDataFrame([
        ("a", '{"name": "Ann", "age": 30}'), ("b", '{"name": "Bo", "age": "41", "city": "x"}'),
        ("c", '{"name": "Cy", "age": 2'), ("d", "[1, 2]"),
    ], "doc_id STRING, source STRING")
    first = {r.doc_id: (r.name, r.age) for r in store_documents(spark, docs, collection).collect()}
    assert first == {"a": ("Ann", 30), "b": ("Bo", 41)}
    store_documents(spark, docs, collection)
    stored = store.read_published(spark, collection, key="doc_id")
    assert stored.count() == 2 and stored.select("doc_id").distinct().count() == 2
    quarantine = store.read_published(spark, os.path.join(collection, "_quarantine"), key="doc_id")
    assert sorted(r.doc_id for r in quarantine.collect()) == ["c", "d"]
    changed = spark.createDataFrame([("a", '{"name": "Anna", "age": 31}')], "doc_id STRING, source STRING")
    store_documents(spark, changed, collection)
    got = {r.doc_id: (r.name, r.age) for r in store.read_published(spark, collection, key="doc_id").collect()}
    assert got == {"a": ("Anna", 31), "b": ("Bo", 41)}


def test_validation_splits_rows_and_enforces_schema(spark, tmp_path):
    import pytest

    from tagbrew.sources.tables import SchemaMismatch, conform, SHOP_SCHEMAS
    from tagbrew.sources.validate import split_table

    df = spark.createDataFrame([(1, 2), (None, 3), (4, None)], "order_id BIGINT, member_id BIGINT")
    read, bad = split_table(df, ("order_id", "member_id"), str(tmp_path / "v"))
    assert (read, bad) == (3, 2)
    written = spark.read.parquet(str(tmp_path / "v"))
    assert written.where(F.col("status") == "valid").count() == 1
    wrong = spark.createDataFrame([(1, 5)], "id BIGINT, phone INT")
    with pytest.raises(SchemaMismatch):
        conform(wrong, SHOP_SCHEMAS["shop_member"])


def test_read_table_by_catalog_name_checks_the_schema(spark):
    import pytest

    from tagbrew.sources.tables import SHOP_SCHEMAS, SchemaMismatch, read_table

    spark.createDataFrame([(1, 2, 4)], "id BIGINT, member_id BIGINT, feedback_type INT").createOrReplaceTempView("fb_view")
    df = read_table(spark, "fb_view", SHOP_SCHEMAS["feedback"])
    assert df.columns == ["id", "member_id", "feedback_type"] and df.count() == 1
    spark.createDataFrame([(1, 2)], "id BIGINT, member_id BIGINT").createOrReplaceTempView("fb_short")
    with pytest.raises(SchemaMismatch):
        read_table(spark, "fb_short", SHOP_SCHEMAS["feedback"])
