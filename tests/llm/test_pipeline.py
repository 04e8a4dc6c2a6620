import corpus_pipeline


def test_stages_keep_the_columns_and_every_document_kept_is_packed(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = kept
        kept = stage(spark, kept, sf_dir).checkpoint()
        assert kept.schema == docs.schema
        assert kept.join(before, "doc_id", "left_anti").count() == 0 < kept.count() <= before.count()
    packed = corpus_pipeline.run(spark, sf_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.select("doc_id").collect()}
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rejected = docs.join(corpus_pipeline.good_quality(spark, docs, sf_dir), "doc_id", "left_anti").join(labels, "doc_id")
    assert rejected.where("quality = 1").count() <= 0.01 * labels.count()
