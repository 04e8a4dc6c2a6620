"""Models learn from no document of the held-out fold, and stages take odd documents."""

import zlib

import corpus_pipeline
from ratinglab.llm import jobs


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_held_out_documents_are_not_learnt_from(spark, sf_dir, monkeypatch):
    learnt = {}

    def watch(module, name, table):
        fit = getattr(module, name)

        def fitted(*tables, **options):
            learnt[name] = {r[0] for r in tables[table].select("doc_id").collect()}
            return fit(*tables, **options)
        monkeypatch.setattr(module, name, fitted)

    watch(jobs.quality, "fit_quality", 1)
    watch(jobs.language, "fit_language", 0)
    quality = jobs.document_quality(spark, sf_dir).select("doc_id", "held_out").collect()
    languages = jobs.document_languages(spark, sf_dir).select("doc_id", "held_out").collect()
    assert all(r.held_out == (fold(r.doc_id, 5) == 0) for r in quality)
    assert all(r.held_out == (fold(r.doc_id, 4) == 2) for r in languages)
    assert learnt["fit_quality"] and all(fold(i, 5) != 0 for i in learnt["fit_quality"])
    assert learnt["fit_language"] == {r.doc_id for r in languages if not r.held_out}


def test_stages_take_odd_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").limit(60).selectExpr("*", "1 as found", "2 as _found", "3 as score")
    odd = spark.createDataFrame([(9001, None), (9002, ""), (9003, "?! 12"), (9003, "?! 12")], "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True).checkpoint()
    for rows in (docs, docs.where("false")):
        kept = rows
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, sf_dir).checkpoint()
            assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.select("doc_id").collect()}.isdisjoint({9001, 9002, 9003})
        packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf_dir)
        assert packed.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()
