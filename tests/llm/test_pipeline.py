"""The whole preparation: every stage keeps the columns and its decisions take effect."""

import corpus_pipeline


def test_stages(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    extra = spark.createDataFrame(
        [(10**9, None, None, None, None), (10**9 + 1, "123 456", "en", "src0", 7)], docs.schema
    )
    docs = docs.unionAll(extra)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small))
        assert docs.columns == columns, name
        kept.append(docs.count())
    assert kept[0] == kept[1] > kept[2] > kept[3] == kept[4] > 0.3 * kept[0]
    assert docs.where("text LIKE '%@mail%.example.com%'").count() == 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert last.select("doc_id").distinct().count() == kept[4]


def test_empty_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, small))
    assert docs.count() == 0
