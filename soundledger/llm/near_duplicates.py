"""Near-duplicate documents by banded MinHash, odd sketches and an exact check.

A document is the set of its distinct word shingles. Two documents are linked
if their sets' Jaccard similarity reaches the threshold; connected documents
form one group, named by its smallest id.

1. Documents with equal sets collapse into one representative, so copies of a
   text, however many, take part once.
2. Each representative has 128 MinHash samples in 32 bands of four. Sets at
   similarity 0.75 share no band about once in 200,000 times.
3. Representatives that share a band are paired with each other in buckets of
   up to ``EACH``. Larger buckets mostly hold near copies of one text, which a few
   pivots connect.
4. An odd sketch, a bitmap of the parities of the samples, is kept for each
   representative. The number of ones in the XOR of two sketches estimates the
   similarity of the sets and drops pairs that are clearly below the threshold.
5. What remains is decided on the full sets, read again from the texts.
6. Members of large buckets that pivots left in different groups, such as texts
   written after one template, are paired by their rarest shingles: similar sets
   share one among so many of these that they cannot lack them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundledger.llm.hashing import U64, blocks, mix, shingles
from soundledger.llm.storage import small_side, stored
from soundledger.operators.graph import connected_components
from soundledger.sources.workspace import new_run_dir

BANDS, ROWS = 32, 4
SKETCH_BITS = 256
#: Buckets up to this size compare all their members with each other.
EACH = 32
#: Members of larger ones are compared with so many of them first.
PIVOTS = 4
#: How far below the threshold an estimated similarity may lie for a pair to be
#: checked exactly: four standard deviations of the estimate.
SLACK = 0.25
_PARTS = np.random.default_rng(7).integers(1, 2**63, BANDS * ROWS, dtype=U64) * U64(2) + U64(1)
_FACTS = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"


def _signatures(data: np.ndarray, start: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Per text: set size, a 128-bit digest of the set, band keys, odd sketch."""
    gram, first = shingles(data, start, size)
    count = np.diff(first)
    live = np.flatnonzero(count)
    samples = np.zeros((len(count), BANDS * ROWS), U64)
    digest = np.zeros((len(count), 2), U64)
    if len(live):
        at = first[:-1][live]
        for k, factor in enumerate(_PARTS):
            samples[live, k] = np.minimum.reduceat(gram * factor, at)
        digest[live, 0] = np.add.reduceat(gram, at)
        digest[live, 1] = np.add.reduceat(mix(gram), at)
    weights = U64(2) * np.arange(1, ROWS + 1, dtype=U64) + U64(1)
    bands = mix((mix(samples).reshape(len(count), BANDS, ROWS) * weights).sum(2) + np.arange(BANDS, dtype=U64))
    bit = (mix(samples + np.arange(BANDS * ROWS, dtype=U64)) % U64(SKETCH_BITS)).astype(np.int64)
    odd = np.zeros(len(count) * SKETCH_BITS, np.int64)
    np.add.at(odd, (bit + np.arange(len(count))[:, None] * SKETCH_BITS).ravel(), 1)
    sketch = np.packbits((odd % 2).astype(bool).reshape(len(count), SKETCH_BITS), axis=1).view(np.int64)
    return count, digest.view(np.int64), bands.view(np.int64), sketch


def _lists(rows: np.ndarray) -> pa.Array:
    n, width = rows.shape
    return pa.ListArray.from_arrays(np.arange(0, n * width + 1, width, dtype=np.int32), pa.array(rows.ravel()))


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, start in blocks(batch.column(1)):
                count, digest, bands, sketch = _signatures(data, start, size)
                ids = batch.column(0).slice(first, len(count))
                columns = [ids, pa.array(count), pa.array(digest[:, 0]), pa.array(digest[:, 1]), _lists(bands), _lists(sketch)]
                yield pa.RecordBatch.from_arrays(columns, _FACTS.replace(" array<long>", "").replace(" long", "").split(", "))

    return run


def _confirm(size: int, percent: int):
    """Keep (a, b) whose sets have percent * union <= 100 * intersection."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Texts are cut into blocks pair by pair: a's text, then b's.
            both = pa.chunked_array([batch.column(2), batch.column(3)]).combine_chunks()
            order = np.arange(2 * len(batch)).reshape(2, -1).T.ravel()
            held, similar = None, np.zeros(len(batch), bool)
            for first, data, start in blocks(both.take(pa.array(order))):
                gram, at = shingles(data, start, size)
                sets = [gram[i:j] for i, j in zip(at, at[1:])]
                for i, one in enumerate(sets, first):
                    if i % 2:
                        other = held if i == first else sets[i - first - 1]
                        shared = len(np.intersect1d(one, other, assume_unique=True))
                        similar[i // 2] = 100 * shared >= percent * (len(one) + len(other) - shared)
                held = sets[-1]
            keep = pa.array(similar)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])

    return run


def _spell(size: int):
    """(id, text) to a row for each shingle: (id, n, shingle)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, start in blocks(batch.column(1)):
                gram, at = shingles(data, start, size)
                count = np.diff(at)
                row = np.repeat(np.arange(len(count)), count)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + first)), pa.array(count[row]), pa.array(gram.view(np.int64))], ["id", "n", "shingle"])

    return run


def _within(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (id, other) of rows with the same key, and the rows of large buckets.
    Small buckets give every pair, large ones each member with the pivots. The
    pivots are the smallest ids after flipping different bits, hence spread over
    the bucket."""
    flips = (0, -1, 0x5555555555555555, 0x3333333333333333)[:PIVOTS]
    chosen = F.array(*[F.min(F.col("id").bitwiseXOR(F.lit(m))).bitwiseXOR(F.lit(m)) for m in flips])
    buckets = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members"), chosen.alias("pivots")).where("members > 1")
    held = keyed.join(buckets, "key")
    small = held.where(F.col("members") <= EACH).groupBy("key").agg(F.collect_list("id").alias("others"))
    large = held.where(F.col("members") > EACH)
    pairs = small.select(F.explode("others").alias("id"), "others").unionByName(large.select("id", F.col("pivots").alias("others")))
    return pairs.select("id", F.explode("others").alias("other")), large


def _apart(keyed: DataFrame) -> DataFrame:
    """Keys whose rows belong to more than one group, with the largest: (key, main)."""
    groups = keyed.groupBy("key", "group").agg(F.count(F.lit(1)).alias("members")).groupBy("key")
    return groups.agg(F.count(F.lit(1)).alias("groups"), F.max(F.struct("members", "group"))["group"].alias("main")).where("groups > 1").select("key", "main")


def _across(large: DataFrame, links: DataFrame, docs: DataFrame, folder: str, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of members of large buckets that no link connects yet, among
    them all that are similar.

    Shingles are put in one order, the rarest first. Of two similar sets the first
    shared shingle has all other shared ones behind it, so it stands near the
    beginning of both."""
    groups = connected_components(links, "a", "b").toDF("id", "group")
    large = large.join(groups, "id", "left").select("id", "key", F.coalesce("group", "id").alias("group"))
    large = stored(large, folder, "grouped")
    members = stored(large.join(_apart(large), "key").select("id", "group").distinct(), folder, "members")
    texts = docs.join(small_side(members), docs["doc_id"] == members["id"]).groupBy("id").agg(F.min("text").alias("text"))
    spelled = stored(texts.mapInArrow(_spell(size), "id long, n long, shingle long"), folder, "spelled")
    common = spelled.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")).where(F.col("uses") > EACH)
    spelled = spelled.join(small_side(stored(common, folder, "common")), "shingle", "left")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.coalesce("uses", F.lit(0)), "shingle"))
    first = spelled.withColumn("place", place).where(100 * (F.col("n") - F.col("place") + 1) >= percent * F.col("n"))
    first = stored(first.join(members, "id").select("id", "group", "n", "place", F.col("shingle").alias("key")), folder, "first")
    # One of two groups is not the largest.
    first = first.join(_apart(first), "key")
    one = first.where("group != main").select("key", *[F.col(c).alias(f"{c}_a") for c in ("id", "group", "n", "place")])
    behind = F.least(F.col("n_a") - F.col("place_a"), F.col("n") - F.col("place")) + 1
    able = (100 + percent) * behind >= percent * (F.col("n_a") + F.col("n"))
    return one.join(first, "key").where((F.col("group") != F.col("group_a")) & able).select(F.col("id_a").alias("id"), F.col("id").alias("other"))


def _ordered(pairs: DataFrame) -> DataFrame:
    pairs = pairs.where("id != other")
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame, reps: DataFrame, folder: str, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are links: by their sketches first, then in full."""
    side = reps.select("id", "n_shingles", "sketch")
    pairs = pairs.join(side.toDF("a", "n_a", "sketch_a"), "a").join(side.toDF("b", "n_b", "sketch_b"), "b")
    ones = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    apart = 2 * BANDS * ROWS * (1 - (percent / 100 - SLACK))
    most = SKETCH_BITS / 2 * (1 - exp(-2 * apart / SKETCH_BITS))
    close = (ones <= F.lit(most)) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    pairs = stored(pairs.where(close).select("a", "b"), folder, "pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), folder, "wanted")
    texts = docs.join(small_side(wanted), docs["doc_id"] == wanted["id"], "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    texts = stored(texts, folder, "texts")
    sides = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    links = sides.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(size, percent), "a long, b long")
    return stored(links, folder, "links")


def linked_pairs(docs: DataFrame, reps: DataFrame, folder: str, size: int, percent: int) -> DataFrame:
    """Links (a, b) between representatives of different shingle sets, enough to
    connect every group."""
    pairs, large = _within(reps.select("id", F.explode("bands").alias("key")))
    large = stored(large.select("id", "key"), folder, "large_buckets")
    links = _confirmed(_ordered(pairs), docs, reps, f"{folder}/first", size, percent)
    more = _across(large, links, docs, f"{folder}/across", size, percent)
    return links.unionByName(_confirmed(_ordered(more), docs, reps, f"{folder}/second", size, percent))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Group near-duplicate documents; one row per input row: (doc_id,
    n_shingles, component_id, kept).

    Words are runs of characters other than space and tab to carriage return,
    with A-Z lower-cased. A text of fewer than ``shingle_words`` words has all
    of them as its one shingle. A null text, or one without words, is empty
    and alone in its group. Rows without an id are linked with nothing: their
    component is null and they are kept. Rows that repeat an id share a group;
    of different texts under one id the smallest stands for the id.
    """
    spark: SparkSession = docs.sparkSession
    folder = new_run_dir(spark, "near_duplicates")
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    facts = stored(docs.mapInArrow(_describe(shingle_words), _FACTS), folder, "facts")
    live = facts.where("n_shingles > 0 and doc_id is not null")
    # Equal sets have equal facts, so any of them serves.
    reps = live.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    reps = stored(reps, folder, "representatives")
    links = linked_pairs(docs, reps, folder, shingle_words, percent)
    same = live.join(reps.select("set_a", "set_b", "n_shingles", "id"), ["set_a", "set_b", "n_shingles"])
    same = same.where("doc_id != id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    groups = connected_components(links.unionByName(same), "a", "b")
    return (
        facts.join(groups, facts["doc_id"] == groups["node"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """One document of each group, with all its columns: the one with the
    smallest id. Rows without an id stay, as do all rows of a chosen id."""
    others = near_duplicates(docs, id_column, **options).where(~F.col("kept")).select(F.col("doc_id").alias("copy of another"))
    return docs.join(others, docs[id_column] == others["copy of another"], "left_anti")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicates of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
