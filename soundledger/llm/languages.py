"""Language identification of texts that may mix languages.

Every language has a distribution of byte trigrams, counted over all labelled
texts. A text is a mixture: each of its words comes from one language.
Expectation-maximisation estimates the proportions for the one, two, ... most
likely languages together, and the set with the best likelihood is chosen, less
a penalty for each further language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundledger.llm.hashing import SPACE, blocks

BUCKETS = 1 << 16
ROUNDS = 8
UNKNOWN = "und"


def _trigrams(text: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per run of texts: the first one's index, the hashed trigrams of the
    lower-cased bytes, where each word's trigrams begin and end, with the space
    before and after it, and the first word of each text."""
    text = pc.utf8_lower(text.fill_null(""))
    spaced = pc.binary_join_element_wise(pa.scalar("", text.type), text, pa.scalar("", text.type), pa.scalar(" ", text.type))
    for first, data, start in blocks(spaced):
        gap = SPACE[data]
        code = np.where(gap, 0x20, data).astype(np.uint32)
        code = (code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA6B) + code[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(16)
        begins = np.flatnonzero(~gap[1:] & gap[:-1])
        ends = np.flatnonzero(gap[1:] & ~gap[:-1])
        yield first, code, begins, ends, np.searchsorted(begins, start)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) to (lang, bucket, times), once per task."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch.column(0).unique().to_pylist():
            own = batch.filter(pc.equal(batch.column(0), lang))
            counts = total.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for _, code, *_ in _trigrams(own.column(1)):
                counts += np.bincount(code, minlength=BUCKETS)
    for lang, counts in total.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], ["lang", "bucket", "times"])


def trigram_model(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages in order, and the log probability of every trigram in each.
    All labelled texts are counted; per language, at most ``BUCKETS`` sums reach
    the caller."""
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    sums = rows.mapInArrow(_count, "lang string, bucket long, times long").groupBy("lang", "bucket").agg(F.sum("times").alias("times")).toPandas()
    langs = sorted(sums["lang"].unique())
    counts = np.full((BUCKETS, len(langs)), 0.1)
    if langs:
        np.add.at(counts, (sums["bucket"].to_numpy(), np.searchsorted(langs, sums["lang"].to_numpy(str))), sums["times"].to_numpy())
    return langs, np.log(counts / counts.sum(0)).astype(np.float32)


def _mixtures(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the languages in each text, and whether each was chosen.
    words: log likelihood of every word in every language."""
    count = np.diff(first)
    texts, n = len(count), words.shape[1]
    live = np.flatnonzero(count)
    best = np.zeros((texts, n), np.float32)
    if not len(live):
        return best, best > 0
    at, size = first[:-1][live], count[live]
    peak = words.max(1, keepdims=True)
    likely = np.exp(words - peak)
    of = np.repeat(np.arange(len(live)), size)
    score = np.full(len(live), -np.inf)
    shares = np.full((len(live), n), 1 / n, np.float32)

    def fitted(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(ROUNDS):
            part = likely * shares[of]
            total = part.sum(1, keepdims=True) + np.float32(1e-30)
            shares = np.add.reduceat(part / total, at) / size[:, None]
        return shares, np.add.reduceat(np.log(total[:, 0]), at, dtype=np.float64)

    shares, _ = fitted(shares)
    place = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    for k in range(1, n + 1):
        inside = np.where(place < k, np.maximum(shares, np.float32(1e-3)), 0)
        trial, fit = fitted((inside / inside.sum(1, keepdims=True)).astype(np.float32))
        fit = fit - (k - 1) * (2 + np.log(size))
        better = fit > score
        score[better] = fit[better]
        best[live[better]] = trial[better]
    return best, best > 0


def with_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, languages, shares) of every row: the languages of its text, the
    largest share first. Texts that are null or have no letter have none, as has
    every text under a model without languages. Other columns are not looked at;
    repeated rows are answered alike."""
    langs, table = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = pc.match_substring_regex(batch.column(1).fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
            found: list[list[str]] = []
            parts: list[list[float]] = []
            for first, code, begins, ends, start in _trigrams(batch.column(1)) if langs else ():
                edges = np.minimum(np.stack((begins, ends), 1).ravel(), len(code) - 1) if len(begins) else begins
                words = np.add.reduceat(table[code], edges)[::2] if len(begins) else np.zeros((0, len(langs)), np.float32)
                shares, chosen = _mixtures(words, start)
                for i, (share, own) in enumerate(zip(shares, chosen), first):
                    order = [k for k in np.argsort(-share, kind="stable") if own[k]] if lettered[i] else []
                    found.append([langs[k] for k in order])
                    parts.append([min(1.0, float(share[k])) for k in order])
            if not langs:
                found = parts = [[] for _ in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string())), pa.array(parts, pa.list_(pa.float64()))], ["id", "languages", "shares"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id long, languages array<string>, shares array<double>")


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every text of ``documents``. A quarter of the
    documents, by a hash of their id, is kept out of the model."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = with_languages(docs, trigram_model(docs.where(~held_out)))
    return found.select(
        F.col("id").alias("doc_id"), (F.crc32(F.col("id").cast("string")) % 4 == 2).alias("held_out"),
        F.coalesce(F.get("languages", F.lit(0)), F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(F.get("shares", F.lit(0)), F.lit(0.0)).alias("score"), "languages", "shares")
