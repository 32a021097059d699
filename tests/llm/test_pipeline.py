import os
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_over_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == kept["documents"].columns
        kept[name] = docs
    count = {name: df.select("doc_id").distinct().count() for name, df in kept.items()}
    assert count["documents"] > count["toxicity"] > count["near-duplicates"] == count["repeated passages"] > count["benchmark decontamination"]
    assert kept["toxicity"].join(spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 0"), "doc_id").count() > 0.98 * 341
    assert kept["repeated passages"].where("n_chars != length(text)").count() == 0
    assert kept["source mixing"].groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3


def test_odd_rows_pass_every_stage(spark, data_root):
    rows = [(1, None, None, None, None), (None, "a text without an id", "en", "s", 20), (2, "", "en", None, 0), (3, "x", None, "s", 1), (3, "x", None, "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), f"{data_root}/sf0.001").count() == 0
        docs = stage(spark, docs, f"{data_root}/sf0.001").checkpoint()
    assert {r.doc_id for r in docs.collect()} <= {None, 3}
