import numpy as np
import pyarrow as pa

from soundledger.llm.toxicity import BUCKETS, _word_sets, fitted, probabilities, toxicity_job, toxicity_model, with_toxicity


def test_labelled_documents(spark, data_root):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    rows = toxicity_job(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").count()
    found, clean = ([r.toxic for r in rows if labels.get(r.doc_id) == k] for k in (1, 0))
    assert np.mean(found) > 0.9 and np.mean(clean) < 0.005


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    chain = toxicity_model(docs, labels.where("doc_id % 4 > 0"), ("quality", "toxic"))
    rows = with_toxicity(docs.join(labels.where("doc_id % 4 = 0"), "doc_id"), chain, "p").select("toxic", "p.toxic").toDF("is", "p").collect()
    assert np.mean([r.p >= 0.5 for r in rows if r["is"]]) > 0.8
    assert np.mean([r.p >= 0.5 for r in rows if not r["is"]]) < 0.01


def test_later_categories_learn_from_earlier_ones():
    # Made-up insults. The second category is the first one's, except in texts with "joke".
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(50)]
    insults = [f"insult{i}" for i in range(40)]
    texts, rude, meant = [], [], []
    for _ in range(3000):
        own, bad, joke = list(rng.choice(words, 8)), rng.random() < 0.4, rng.random() < 0.3
        texts.append(" ".join(own + [rng.choice(insults)] * bad + ["joke"] * joke))
        rude.append(float(bad))
        meant.append(float(bad and not joke))
    (bucket, start), = _word_sets(pa.array(texts))
    chain = fitted(bucket, start, {"rude": np.array(rude), "meant": np.array(meant)})
    assert chain[1].earlier[0] > 0
    p = probabilities(chain, pa.array(["w1 Insult3!", "w1 insult3 joke", "w1 w2"]))
    assert p.shape == (3, 2)
    assert list(p[:, 0] > 0.5) == [True, True, False] and list(p[:, 1] > 0.5) == [True, False, False]


def test_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, "bad"), (2, None), (3, ""), (None, "bad"), (1, "bad"), (4, "x " * 50_000)], "doc_id long, text string")
    chain = toxicity_model(docs, labels, ("toxic",))
    assert chain[0].weights.shape == (BUCKETS,)
    out = with_toxicity(docs.withColumn("toxic", docs.doc_id), chain, "p")
    assert out.columns == ["doc_id", "text", "toxic", "p"] and out.where("p.toxic between 0 and 1").count() == 6
    none = toxicity_model(docs.limit(0), labels.limit(0), ("toxic",))
    assert with_toxicity(docs, none, "p").where("p.toxic = 0.5").count() == 6
    assert with_toxicity(docs.limit(0), none, "p").count() == 0
