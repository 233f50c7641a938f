import corpus_pipeline


def test_stages_over_stored_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").checkpoint()
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_dir).checkpoint()
        assert out.columns == docs.columns and out.dtypes == docs.dtypes, name
        assert 0 < out.count() <= before
        docs, before = out, out.count()
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() == before
