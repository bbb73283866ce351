"""User documents: JSON sources keyed by a document id, stored as a collection.

Sources are parsed once with ``try_parse_json`` into a VARIANT, so a truncated or
otherwise invalid document yields NULL instead of failing the job. The parser stops after the
first value, so each source is parsed as the first of two items in brackets, the second being
a digest of the source, which the source cannot hold itself. Only if exactly these two come out is
the source one whole JSON value. Each field's JSON type can be checked (``schema_of_variant``) before it is bound to a typed column:
``name`` must be a JSON string; ``age`` a JSON integer or a string of decimal digits.

The collection is a published table (:mod:`tagbrew.sources.store`) read by document id, so storing
the same rows again leaves one document per id. Documents that are not JSON objects are set
aside in a quarantine table beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagbrew.functions.tags import text_tokens
from tagbrew.sources import store

#: Columns of a bound document.
DOCUMENT_COLUMNS = ("doc_id", "name", "age")


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def bind_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Parse sources: doc_id, source, name, age, valid (parses as JSON), is_object."""
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # valid JSON; the last one counts
    mark = F.sha2(F.col(source_col), 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(source_col), F.lit(',"'), mark, F.lit('"]')))
    single = F.try_variant_get(wrapped, "$[1]", "string") == mark
    parsed = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.when(single, F.try_variant_get(wrapped, "$[0]", "variant")).alias("_v"),
    )
    v = F.col("_v")
    is_object = v.isNotNull() & _json_type(v).startswith("OBJECT")
    name_v = _field(v, "name")
    age_v = _field(v, "age")
    age_type = _json_type(age_v)
    age_text = F.try_variant_get(age_v, "$", "string")
    age = (
        F.when(age_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(age_v, "$", "bigint"))
        .when((age_type == "STRING") & age_text.rlike(r"^[0-9]+\z"), age_text.try_cast("bigint"))
    )
    name = F.when(_json_type(name_v) == "STRING", F.try_variant_get(name_v, "$", "string"))
    return parsed.select(
        "doc_id", "source",
        F.when(is_object, name).alias("name"),
        F.when(is_object, age).alias("age"),
        v.isNotNull().alias("valid"),
        is_object.alias("is_object"),
    )


def read_documents(docs: DataFrame) -> DataFrame:
    """Every document bound to (doc_id, name, age, valid, source)."""
    return bind_documents(docs).select("doc_id", "name", "age", "valid", "source")


def name_matches(name: Column, query: str) -> Column:
    """Whether ``name`` shares at least one lower-cased token with ``query``."""
    return F.coalesce(F.arrays_overlap(text_tokens(name), text_tokens(F.lit(query))), F.lit(False))


def query_documents(docs: DataFrame, name_query: str, age_low: int, age_high: int) -> DataFrame:
    """Documents whose name matches ``name_query`` OR whose age lies in [age_low, age_high].

    The search store's bool query with two ``should`` clauses. Returns doc_id, source,
    name and age; NULL fields and invalid JSON never match.
    """
    bound = bind_documents(docs).where(F.col("is_object"))
    in_range = F.col("age").isNotNull() & F.col("age").between(age_low, age_high)
    return bound.where(name_matches(F.col("name"), name_query) | in_range).select(
        "doc_id", "source", "name", "age"
    )


def store_documents(spark: SparkSession, docs: DataFrame, collection: str) -> DataFrame:
    """Store JSON-object documents in ``collection`` keyed by doc_id; quarantine the rest.

    Creates the collection on first use, otherwise merges by doc_id. Documents that are not JSON objects go to
    ``<collection>/_quarantine`` with their doc_id and source. Returns the stored
    documents for the given ids as read back from the collection.
    """
    bound = bind_documents(docs).checkpoint(eager=True)
    good = bound.where(F.col("is_object")).select("doc_id", "source", "name", "age")
    bad = bound.where(~F.col("is_object")).select("doc_id", "source")
    store.upsert(spark, bad, f"{collection.rstrip('/')}/_quarantine", key="doc_id")
    store.upsert(spark, good, collection, key="doc_id")
    stored = store.read_published(spark, collection, key="doc_id")
    return stored.join(good.select("doc_id"), "doc_id", "left_semi").select("doc_id", "name", "age")


def json_records(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """Each row as one JSON object (NULL fields omitted): ``json``, plus ``id_col`` if given."""
    doc = F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("json")
    return df.select(F.col(id_col), doc) if id_col else df.select(doc)


def typed_records(json_df: DataFrame, schema: T.StructType, column: str = "json") -> DataFrame:
    """Bind JSON text to ``schema`` by field name; other columns are kept in front.

    Keys absent from a document, or of another type, give NULL fields; unknown keys are
    ignored.
    """
    others = [c for c in json_df.columns if c != column]
    parsed = F.from_json(F.col(column), schema, {"mode": "PERMISSIVE"}).alias("_r")
    return json_df.select(*others, parsed).select(*others, "_r.*")


def write_documents(
    spark: SparkSession,
    records: DataFrame,
    collection: str,
    id_col: str | None = None,
) -> DataFrame:
    """Store any records as JSON documents in ``collection``, creating it if absent.

    With ``id_col`` the documents are keyed by that column and merged by it; without,
    each record gets a generated id and is appended. Ids are drawn once and the
    documents checkpointed before the write, so a retried task cannot give a record a
    second id. Returns the stored ``doc_id`` and ``source`` of these records.
    """
    doc_id = F.col(id_col).cast("string") if id_col else F.expr("uuid()")
    docs = records.select(
        doc_id.alias("doc_id"), F.to_json(F.struct(*[F.col(c) for c in records.columns])).alias("source")
    ).checkpoint(eager=True)
    if id_col:
        store.upsert(spark, docs, collection, key="doc_id")
    else:
        store.publish(docs, collection, key="doc_id", mode="append")
    return docs


def read_collection(spark: SparkSession, collection: str, schema: T.StructType) -> DataFrame:
    """Every stored document of ``collection`` as ``doc_id`` plus the fields of ``schema``."""
    stored = store.read_published(spark, collection, key="doc_id").select("doc_id", "source")
    return typed_records(stored, schema, column="source")
