"""Text quality from raw bytes, by a small convolutional network.

Learned filters slide over the bytes of a text. The strongest response of each
filter in each chunk of ``CHUNK`` bytes is kept; chunks overlap and together
cover the whole text. A weighted sum of what was kept, averaged over the chunks,
gives one probability. Everything is numpy: the network is fitted on a bounded
sample of labelled texts and then applied to batches on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundledger.llm.hashing import blocks

WIDTH, EMBEDDING, FILTERS = 8, 6, 16
CHUNK, OVERLAP = 1024, 128
#: Labelled texts that the network is fitted on, and how often it sees them.
SAMPLE, EPOCHS = 4000, 10


class Network(NamedTuple):
    codes: np.ndarray  # of each byte: 256 x EMBEDDING
    filters: np.ndarray  # WIDTH * EMBEDDING x FILTERS
    bias: np.ndarray  # of the filters
    weights: np.ndarray  # of the filters' strongest responses
    level: np.ndarray  # the bias of the output


def _padded(text: pa.Array) -> pa.Array:
    """Every text with WIDTH zero bytes behind it, so that none is too short."""
    return pc.binary_join_element_wise(text.fill_null(""), pa.scalar("\0" * WIDTH, text.type), pa.scalar("", text.type))


def _responses(net: Network, data: np.ndarray) -> np.ndarray:
    """All filters at all positions."""
    n = len(data) - WIDTH + 1
    codes = net.codes[data]
    out = np.empty((n, len(net.bias)), np.float32)
    for shift in range(WIDTH):  # every WIDTH-th position is one product, without copying bytes
        rows = (len(data) - shift) // WIDTH
        out[shift::WIDTH] = codes[shift:shift + rows * WIDTH].reshape(rows, WIDTH * codes.shape[1]) @ net.filters
    return out


def _chunks(start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last position (exclusive) of all chunks, and the first chunk of each text."""
    positions = np.diff(start) - WIDTH + 1
    count = 1 + np.maximum(0, -(-(positions - CHUNK) // (CHUNK - OVERLAP)))
    first = np.concatenate(([0], np.cumsum(count)))
    nth = np.arange(first[-1]) - np.repeat(first[:-1], count)
    begin = np.repeat(start[:-1], count) + nth * (CHUNK - OVERLAP)
    return begin, np.minimum(begin + CHUNK, np.repeat(start[:-1] + positions, count)), first


def _pooled(responses: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    edges = np.minimum(np.stack((begin, end), 1).ravel(), len(responses) - 1)
    most = np.maximum.reduceat(responses, edges)[::2]
    last = end == len(responses)  # the final position is no edge of its own
    most[last] = np.maximum(most[last], responses[-1])
    return most


def _probability(net: Network, pooled: np.ndarray, first: np.ndarray) -> np.ndarray:
    held = np.maximum(pooled + net.bias, 0) @ net.weights
    return 1 / (1 + np.exp(-(np.add.reduceat(held, first[:-1]) / np.diff(first) + net.level[0])))


def scored(net: Network, text: pa.Array) -> np.ndarray:
    """The probability of label 1 for each text."""
    out = [np.zeros(0)]
    for _, data, start in blocks(_padded(text), 1 << 19):
        begin, end, first = _chunks(start)
        out.append(_probability(net, _pooled(_responses(net, data), begin, end), first))
    return np.concatenate(out)


def _gradient(net: Network, data: np.ndarray, start: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    responses = _responses(net, data)
    begin, end, first = _chunks(start)
    at = np.stack([i + responses[i:j].argmax(0) for i, j in zip(begin.tolist(), end.tolist())])
    pooled = np.take_along_axis(responses, at, 0) + net.bias
    wrong = (_probability(net, pooled - net.bias, first) - label) / len(label)
    per_chunk = np.repeat(wrong / np.diff(first), np.diff(first)).astype(np.float32)
    back = per_chunk[:, None] * net.weights * (pooled > 0)
    seen = data[at[:, :, None] + np.arange(WIDTH)]  # chunk, filter, place
    filters = np.einsum("cf,cfd->df", back, net.codes[seen].reshape(*at.shape, -1))
    kernel = net.filters.T.reshape(len(net.bias), WIDTH, -1)
    codes = np.zeros_like(net.codes)
    np.add.at(codes, seen, back[:, :, None, None] * kernel)
    return [codes, filters, back.sum(0), per_chunk @ np.maximum(pooled, 0), np.array([wrong.sum()], np.float32)]


def fitted(text: pa.Array, label: np.ndarray, epochs: int = EPOCHS, batch: int = 64, rate: float = 0.01) -> Network:
    """Fit the network by Adam. Without labels it answers one half."""
    rng = np.random.default_rng(11)
    shapes = [(256, EMBEDDING), (WIDTH * EMBEDDING, FILTERS), (FILTERS,), (FILTERS,), (1,)]
    scale = [0.5, 0.2, 0.0, 0.3 if len(label) else 0.0, 0.0]
    net = Network(*(rng.normal(0, s, shape).astype(np.float32) for s, shape in zip(scale, shapes)))
    text = _padded(text)
    mean, square = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]
    steps, step = epochs * -(-len(label) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for rows in np.split(order, range(batch, len(order), batch)) if len(order) else ():
            step += 1
            _, data, start = next(blocks(text.take(pa.array(rows)), 1 << 40))
            for p, g, m, v in zip(net, _gradient(net, data, start, label[rows]), mean, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", sample: int = SAMPLE) -> Network:
    """Fit the network on up to ``sample`` labelled rows, drawn by a hash of
    their id. Rows without an id, text or label are not learned from."""
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).where("id is not null and label is not null")
    known = known.orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(known), "id").toPandas().sort_values(["id", "text"])
    return fitted(pa.array(rows["text"], pa.string()), rows["label"].to_numpy(np.float32))


def with_quality(docs: DataFrame, net: Network, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) of every row, from its text alone. Null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scored(net, batch.column(1)), pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id long, score double")


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every text of ``documents``, learned from ``labels``. A
    fifth of the labels, by a hash of the id, is kept out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    scores = with_quality(docs, quality_model(docs, labels))
    return scores.select(F.col("id").alias("doc_id"), (F.crc32(F.col("id").cast("string")) % 5 == 0).alias("held_out"),
                         "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
