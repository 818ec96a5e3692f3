"""The corpus pipeline from raw documents to shards."""

import corpus_pipeline


def test_stages_keep_the_columns_and_shards_hold_the_mix(spark, tiny_dir):
    documents = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, tiny_dir)
    assert out.columns == [*documents.columns, "shard", "slot"]
    assert out.select(*documents.columns).distinct().join(documents, documents.columns, "left_anti").count() == 0
    assert 0 < out.count() == out.select("shard", "slot").distinct().count()
    assert out.groupBy("doc_id").count().where("count > 2").count() == 0


def test_odd_documents_pass_every_stage(spark, odd_documents, no_documents, tiny_dir):
    for docs in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, tiny_dir)
        docs.count()
