"""Every stage keeps the columns, its decisions take effect, and odd rows don't stop it."""

import corpus_pipeline


def test_stages_take_effect(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    extra = [(-1, None, None, None, None), (-2, "", "en", "src1", 0), (-3, "12 34 ..", None, "src1", 8), (-4, "The other of them. " * 30, None, None, 1)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns
        counts.append(kept.count())
        docs = kept
    assert counts == sorted(counts, reverse=True) and counts[1] <= counts[0] - 3 and counts[2] < counts[1] and counts[4] < counts[3] == counts[2]
    assert docs.where("text like '%@mail%.example.com%' or lang is null").count() == 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == counts[-1]


def test_run_and_empty_table(spark, data_root):
    folder = str(data_root / "sf0.001")
    assert corpus_pipeline.run(spark, folder).count() > 0
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0


def test_extra_columns_may_bear_any_name(spark, data_root):
    folder = str(data_root / "sf0.001")
    names = ("row", "lang_pred", "score", "clean_text", "entities", "words", "fingerprint", "component_id", "sampled", "topic", "word_doc", "remove")
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", *[f"'own' as {name}" for name in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert kept.select(*names).distinct().collect() == [("own",) * len(names)]
