"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another. Each has a logistic model over
the words of a text, which also sees the probabilities of all earlier
categories. In training these come from models that did not see the row, as they
will for new texts. An L1 penalty picks the words that tell; their weights are
then fitted once more without it, since it keeps them too small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundledger.llm.hashing import U64, blocks, words

BUCKETS = 1 << 18
#: Labelled texts that the chain is fitted on.
SAMPLE = 12_000
FOLDS, ROUNDS, RATE = 3, 80, 0.7
#: Divided by the square root of the number of rows, as chance finds are.
PENALTY = 0.065
THRESHOLD = 0.4
#: Letters, digits and all bytes of other scripts; the rest separates words.
_INSIDE = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


class Link(NamedTuple):
    category: str
    weights: np.ndarray  # of the word buckets
    earlier: np.ndarray  # of the earlier categories' log odds
    bias: float


def _word_sets(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per run of texts: the distinct word buckets of each, one text after the
    other, and where each text's begin."""
    for _, data, start in blocks(text):
        word, first = words(np.where(_INSIDE[data], data, np.uint8(0x20)), start)
        of = np.repeat(np.arange(len(start) - 1), np.diff(first))
        both = np.unique(of * BUCKETS + (word % U64(BUCKETS)).astype(np.int64))
        yield both % BUCKETS, np.searchsorted(both, np.arange(len(start)) * BUCKETS)


def _sums(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[start[1:]] - total[start[:-1]]


def _fit(bucket: np.ndarray, start: np.ndarray, earlier: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression on the words that an L1 penalty leaves."""
    chosen = _descend(bucket, start, earlier, label, PENALTY / max(len(label), 1) ** 0.5)[0] != 0
    kept = np.concatenate(([0], np.cumsum(chosen[bucket])))
    return _descend(bucket[chosen[bucket]], kept[start], earlier, label, 0)


def _descend(bucket: np.ndarray, start: np.ndarray, earlier: np.ndarray, label: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Adagrad steps, each followed by the penalty."""
    row = np.repeat(np.arange(len(label), dtype=np.int32), np.diff(start))
    used = np.flatnonzero(np.bincount(bucket, minlength=BUCKETS))
    place = np.zeros(BUCKETS, np.int32)
    place[used] = np.arange(len(used))
    column = place[bucket]
    weights, other = np.zeros(len(used)), np.zeros(earlier.shape[1])
    rate = min(max(label.mean(), 1e-3), 1 - 1e-3) if len(label) else 0.5
    bias = np.log(rate / (1 - rate))
    size, size_other, size_bias = np.full(len(used), 1e-8), np.full(len(other), 1e-8), 1e-8
    for _ in range(ROUNDS if len(label) else 0):
        odds = _sums(weights[column], start) + earlier @ other + bias
        wrong = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label) / len(label)
        slope = np.bincount(column, wrong[row], len(used))
        size += slope**2
        step = RATE / np.sqrt(size)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        slope = earlier.T @ wrong
        size_other += slope**2
        other -= 0.1 * slope / np.sqrt(size_other)
        size_bias += wrong.sum() ** 2
        bias -= 0.1 * wrong.sum() / np.sqrt(size_bias)
    full = np.zeros(BUCKETS, np.float32)
    full[used] = weights
    return full, other, float(bias)


def _odds(model: tuple[np.ndarray, np.ndarray, float], bucket: np.ndarray, start: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return np.clip(_sums(model[0][bucket], start) + earlier @ model[1] + model[2], -10, 10)


def _rows(bucket: np.ndarray, start: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.diff(start)
    return bucket[np.repeat(keep, size)], np.concatenate(([0], np.cumsum(size[keep])))


def fitted(bucket: np.ndarray, start: np.ndarray, labels: dict[str, np.ndarray]) -> list[Link]:
    """Fit one link for each category, in order."""
    chain = []
    rows = len(start) - 1
    fold = np.arange(rows) % FOLDS
    earlier = np.zeros((rows, 0))
    for k, (category, label) in enumerate(labels.items()):
        chain.append(Link(category, *_fit(bucket, start, earlier, label)))
        if k + 1 < len(labels):
            unseen = np.zeros(rows)
            for f in range(FOLDS):
                model = _fit(*_rows(bucket, start, fold != f), earlier[fold != f], label[fold != f])
                unseen[fold == f] = _odds(model, *_rows(bucket, start, fold == f), earlier[fold == f])
            earlier = np.column_stack((earlier, unseen))
    return chain


def probabilities(chain: list[Link], text: pa.Array) -> np.ndarray:
    """A row for each text, a column for each category."""
    out = [np.zeros((0, len(chain)))]
    for bucket, start in _word_sets(text):
        odds = np.zeros((len(start) - 1, 0))
        for link in chain:
            odds = np.column_stack((odds, _odds(link[1:], bucket, start, odds)))
        out.append(1 / (1 + np.exp(-odds)))
    return np.concatenate(out)


def toxicity_model(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], id_column: str = "doc_id",
                   text_column: str = "text", sample: int = SAMPLE) -> list[Link]:
    """Fit the chain on up to ``sample`` rows that have all ``categories``
    (columns of 0 and 1), drawn by a hash of their id. The texts stay on the
    executors; the caller gets their distinct word numbers."""
    known = labels.select(F.col(id_column).alias("id"), *[F.col(c).cast("double").alias(f"is {c}") for c in categories]).dropna()
    known = known.orderBy(F.xxhash64("id"), "id").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, (bucket, start) in zip(_firsts(batch.column(1)), _word_sets(batch.column(1))):
                lists = pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(bucket, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(lists)), lists], ["id", "words"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("text is not null")
    texts = texts.join(F.broadcast(known.select("id")), "id", "left_semi").mapInArrow(run, "id long, words array<int>")
    rows = texts.join(F.broadcast(known), "id").toPandas()
    rows = rows.assign(size=rows["words"].map(len)).sort_values(["id", "size"])
    start = np.concatenate(([0], np.cumsum(rows["size"]))).astype(np.int64)
    bucket = np.concatenate([np.zeros(0, np.int32), *rows.pop("words")])
    return fitted(bucket, start, {c: rows[f"is {c}"].to_numpy(float) for c in categories})


def _firsts(text: pa.Array) -> list[int]:
    return [first for first, *_ in blocks(text)]


def with_toxicity(docs: DataFrame, chain: list[Link], name: str, text_column: str = "text") -> DataFrame:
    """``docs`` with a struct ``name`` of the probability of each category. Null
    counts as an empty text, which has no words. Other columns are kept."""
    @F.pandas_udf(", ".join(f"`{link.category}` double" for link in chain))
    def score(text):
        import pandas as pd
        return pd.DataFrame(probabilities(chain, pa.array(text, pa.string())), columns=[link.category for link in chain])

    return docs.withColumn(name, score(F.col(text_column)))


def without_toxic(docs: DataFrame, labels: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The documents that are not toxic, with all their columns, learned from
    labels of ``quality`` and ``toxic``."""
    chain = toxicity_model(docs, labels, ("quality", "toxic"), text_column=text_column, **options)
    scored = with_toxicity(docs, chain, "probability of each", text_column)
    return scored.where(F.col("probability of each.toxic") < THRESHOLD).drop("probability of each")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each text of ``documents`` is toxic, learned from ``labels``.
    Whether a text is well written is predicted first."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    chain = toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"), ("quality", "toxic"))
    scores = with_toxicity(docs, chain, "probability")
    return scores.select("doc_id", F.col("probability.toxic").alias("score"), (F.col("probability.toxic") >= THRESHOLD).alias("toxic"))
