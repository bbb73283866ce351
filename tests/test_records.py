"""Documents and JSON records: append mode, generated ids, typed reads and round trips."""

from __future__ import annotations

from pyspark.sql import types as T

from tagbrew.operators.profile import PROFILE_SCHEMA, profile_from_tables
from tagbrew.plans import profile_jobs
from tagbrew.sources import store
from tagbrew.sources.documents import (
    json_records, query_documents, read_collection, read_documents, typed_records, write_documents,
)
from tagbrew.sources.tables import ShopTables
from tests.conftest import rows_of, tables_dir

USER = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.LongType())])


def test_profile_json_round_trips_exactly(spark):
    folder = tables_dir("odd")
    profiles = profile_from_tables(ShopTables(spark, folder))
    records = profile_jobs.profile_json_records(spark, folder)
    back = typed_records(records.select("json"), PROFILE_SCHEMA)
    assert rows_of(back) == rows_of(profiles)
    sample = records.where("json LIKE '%fav_goods%'").first().json
    assert " " not in sample.split('"phone"')[0]


def test_json_records_omit_nulls_and_keep_empty_arrays(spark):
    df = spark.createDataFrame([(1, None, [])], "a INT, b STRING, c ARRAY<INT>")
    assert json_records(df).first().json == '{"a":1,"c":[]}'


def test_append_mode_stores_rows_again(spark, tmp_path):
    target = str(tmp_path / "profiles")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "member_id BIGINT, phone STRING")
    profile_jobs.write_profiles(spark, rows, target)
    profile_jobs.write_profiles(spark, rows, target)
    assert store.read_published(spark, target).count() == 3
    report = profile_jobs.write_profiles(spark, rows, target, mode="append").first()
    assert (report.total, report.written, report.failed) == (3, 3, 0)
    assert store.read_published(spark, target).count() == 6


def test_generated_ids_append_and_bool_query(spark, tmp_path):
    collection = str(tmp_path / "users")
    # Made up for the test: one matches by name only, one by age only, one not at all.
    users = spark.createDataFrame([("Ines Falk", 52), ("Otto", 33), ("Mira Holm", 71)], "name STRING, age BIGINT")
    written = write_documents(spark, users, collection)
    assert written.select("doc_id").distinct().count() == 3
    typed = read_collection(spark, collection, USER)
    assert sorted((r.name, r.age) for r in typed.collect()) == [("Ines Falk", 52), ("Mira Holm", 71), ("Otto", 33)]
    hits = query_documents(store.read_published(spark, collection).select("doc_id", "source"), "falk", 30, 40)
    assert sorted(r.name for r in hits.collect()) == ["Ines Falk", "Otto"]
    write_documents(spark, users, collection)
    assert store.read_published(spark, collection).count() == 6


def test_keyed_documents_merge_by_id(spark, tmp_path):
    collection = str(tmp_path / "keyed")
    users = spark.createDataFrame([(1, "Ann", 30), (2, "Bo", 40)], "id BIGINT, name STRING, age BIGINT")
    write_documents(spark, users, collection, id_col="id")
    write_documents(spark, users.where("id = 1").selectExpr("id", "'Anna' AS name", "age"), collection, id_col="id")
    got = {r.doc_id: r.name for r in read_collection(spark, collection, USER).collect()}
    assert got == {"1": "Anna", "2": "Bo"}


def test_only_exactly_one_json_value_is_valid(spark):
    """Made-up sources: text after the object, two values, an empty one, and a repeated key."""
    sources = ['{"name":"x"} junk', '{"name":"x"},{"name":"y"}', "", '{"age": 1, "age": 2}', '{"age": "41\\n"}', '{"age": "41"}']
    docs = spark.createDataFrame(list(enumerate(sources)), "doc_id INT, source STRING")
    rows = sorted(read_documents(docs).collect(), key=lambda r: r.doc_id)
    assert [r.valid for r in rows] == [False, False, False, True, True, True]
    assert [r.age for r in rows] == [None, None, None, 2, None, 41]


def test_only_whole_json_values_are_valid(spark):
    # made-up sources, most of them deliberately broken
    sources = {
        '{"name":"x"}': True, ' {"name":"x"} ': True, '{"name":"x"}]': False, '{"name":"x"}] junk': False, '{"name":"x"},0]': False,
        '{"name":"x"} {"name":"y"}': False, '{"name":"x"},{"name":"y"}': False, '{"name":"x"': False, "": False, "  ": False,
        "[1, 2]": True, "7": True, "null": True, '"]"': True, '{"name":"x","name":"y"}': True, None: False,
    }
    docs = spark.createDataFrame([(str(i), s) for i, s in enumerate(sources)], "doc_id STRING, source STRING")
    assert {r.source: r.valid for r in read_documents(docs).collect()} == sources
    matched = query_documents(docs, "x", 0, 1).collect()
    assert {r.source for r in matched} == {'{"name":"x"}', ' {"name":"x"} '}
