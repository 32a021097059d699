"""Mining hard negatives: rows of another label that score nearly as high with an
anchor as its best rows of the same label.

Angles to a few reference directions are stored with every vector. By the
triangle inequality on the sphere, the angles of two vectors to one reference
bound the angle between them, so all references together give an interval for
their cosine and, multiplied by the norms, for their score. Rows are kept in
blocks of vectors that point the same way, each block cut into short windows. An
anchor is sent only to blocks, and scored only against windows, whose interval
meets the scores it looks for; the bounds are widened by more than any rounding.
Vectors are integers, so scores are exact.

An anchor searches three times: its own block, for a score that its positives
reach at least; then all blocks that may hold a better positive; then those that
may hold a negative. Where vectors point in random directions the bounds leave
out little; the results are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundledger.llm.storage import small_side, stored
from soundledger.sources.workspace import new_run_dir

REFERENCES = 8
BLOCK_BITS, WINDOW = 13, 256
SCALE = 256
#: Larger components count as this, so that scores of 4,096 dimensions stay exact.
LARGEST = 2**22
LEAST, MOST = -(2**62), 2**62
SLACK = 1e-6
_ROWS = "id long, label long, vector array<int>, norm double, angles array<double>, nearest int"
_FOUND = "anchor long, wish long, id long, score long"


def _matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _described(references: np.ndarray):
    """(id, label, vector) to the same with norm, angle to each reference, and the
    nearest of these. A zero vector is at no angle to all."""
    units = references / np.sqrt((references**2).sum(1, keepdims=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch.column(2))
                norm = np.sqrt((vectors**2).sum(1))
                cosine = vectors @ units.T / np.where(norm > 0, norm, 1)[:, None]
                angles = np.where(norm[:, None] > 0, np.arccos(np.clip(cosine, -1, 1)), 0)
                lists = pa.ListArray.from_arrays(np.arange(0, angles.size + 1, angles.shape[1], dtype=np.int32), pa.array(angles.ravel()))
                nearest = pa.array(angles.argmin(1).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norm), lists, nearest], ["id", "label", "vector", "norm", "angles", "nearest"])

    return run


def score_bounds(norm: np.ndarray, angles: np.ndarray, norms: np.ndarray, near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score of vectors (norm, angles to the references)
    with any vector of a window, given by its (least, greatest) norm and its least
    and greatest angles. One row for each vector, one column for each window."""
    own = angles[:, None, :]
    least = np.maximum(np.maximum(near - own, own - far).max(2), 0)
    most = np.minimum(np.minimum(own + far, 2 * np.pi - own - near).min(2), np.pi)
    high, low = np.cos(np.maximum(least - SLACK, 0)), np.cos(np.minimum(most + SLACK, np.pi))
    size, spare = norm[:, None], 1 + 1e-9 * norm[:, None] * norms[:, 1]
    return (size * np.where(low > 0, norms[:, 0], norms[:, 1]) * low - spare,
            size * np.where(high > 0, norms[:, 1], norms[:, 0]) * high + spare)


class _Block:
    """The rows of one block, cut into windows."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks()
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors, self.norm = _matrix(rows["vector"].combine_chunks()), rows["norm"].to_numpy()
        angles, self.starts = _matrix(rows["angles"].combine_chunks()), np.arange(0, len(rows), WINDOW)
        self.near, self.far = np.minimum.reduceat(angles, self.starts), np.maximum.reduceat(angles, self.starts)
        self.norms = np.stack((np.minimum.reduceat(self.norm, self.starts), np.maximum.reduceat(self.norm, self.starts)), 1)

    def scores(self, vectors: np.ndarray, norm: np.ndarray, rows: slice) -> np.ndarray:
        """Inner products. Doubles are exact while no sum can pass 2**53."""
        if norm.max() * self.norm[rows].max() < 2**52:
            return (vectors @ self.vectors[rows].T).astype(np.int64)
        return vectors.astype(np.int64) @ self.vectors[rows].T.astype(np.int64)


def _find(block: _Block, anchors: pa.RecordBatch, k: int, same_label: bool) -> pa.RecordBatch:
    """For each wish of each anchor the k best rows of the block within its
    scores, and perhaps some more."""
    ids, labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
    vectors, norm, angles = _matrix(anchors.column("vector")), anchors.column("norm").to_numpy(), _matrix(anchors.column("angles"))
    wishes = anchors.column("wishes")
    of = np.repeat(np.arange(len(ids)), wishes.value_lengths().to_numpy())
    wish, low, high = (x.to_numpy() for x in wishes.flatten().flatten())
    best = np.tile(low[:, None] - 1, k)
    least, most = score_bounds(norm, angles, block.norms, block.near, block.far)
    found = []
    for nth in np.argsort(-most.mean(0)):
        # An equal score may still win by its id.
        open_ = np.flatnonzero((most[of, nth] >= np.maximum(low, best[:, 0])) & (least[of, nth] <= high))
        if len(open_):
            rows = slice(block.starts[nth], block.starts[nth] + WINDOW)
            asked, back = np.unique(of[open_], return_inverse=True)
            score = block.scores(vectors[asked], norm[asked], rows)
            fits = (block.labels[rows] == labels[asked][:, None]) == same_label
            score = np.where(fits & (block.ids[rows] != ids[asked][:, None]), score, LEAST - 1)[back]
            at, row = np.nonzero((score >= np.maximum(low, best[:, 0])[open_][:, None]) & (score <= high[open_][:, None]))
            found.append(np.stack((open_[at], block.ids[rows][row], score[at, row])))
            score[score > high[open_][:, None]] = LEAST - 1
            best[open_] = np.partition(np.concatenate((best[open_], score), 1), -k, 1)[:, -k:]
    which, row, score = np.concatenate([np.zeros((3, 0), np.int64), *found], 1)
    order = np.lexsort((row, -score, which))
    which, row, score = which[order], row[order], score[order]
    keep = np.arange(len(which)) - np.searchsorted(which, which) < k
    which, row, score = which[keep], row[keep], score[keep]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[of[which]], wish[which], row, score)], ["anchor", "wish", "id", "score"])


def _meet(k: int, same_label: bool):
    """Blocks one after the other, each block's rows before its anchors. One block
    and some of its anchors are in memory at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, block, number = [], None, None
        for batch in batches:
            kind = batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
            for first, last in zip(edges, edges[1:]):
                if first == last:
                    continue
                part = batch.slice(first, last - first)
                if kind[first] != number and kind[first] % 2 == 0:
                    rows, block = [], None
                number = kind[first]
                if number % 2 == 0:
                    rows.append(part)
                else:
                    block = block or _Block(pa.Table.from_batches(rows))
                    yield _find(block, part, k, same_label)

    return run


def _may_meet(references: int) -> Column:
    """Whether a block may hold a score that an anchor looks for: the bounds of
    ``score_bounds`` for the columns of both."""
    own = [F.col("angles")[i] for i in range(references)]
    near, far = ([F.col(side)[i] for i in range(references)] for side in ("near", "far"))
    least = F.greatest(F.lit(0.0), F.lit(0.0), *[F.greatest(n - a, a - f) for a, n, f in zip(own, near, far)])
    most = F.least(F.lit(np.pi), F.lit(np.pi), *[F.least(a + f, 2 * np.pi - a - n) for a, n, f in zip(own, near, far)])
    high, low = F.cos(F.greatest(least - SLACK, F.lit(0.0))), F.cos(F.least(most + SLACK, F.lit(np.pi)))
    spare = 1 + 1e-9 * F.col("norm") * F.col("longest")
    top = F.col("norm") * F.when(high > 0, F.col("longest")).otherwise(F.col("shortest")) * high + spare
    bottom = F.col("norm") * F.when(low > 0, F.col("shortest")).otherwise(F.col("longest")) * low - spare
    return F.exists("wishes", lambda wish: (wish["low"] <= top) & (wish["high"] >= bottom))


def _searched(blocks: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(anchor, wish, id, score, rank): the k best rows within each wish of the
    anchors, which name the block to search."""
    columns = ["block", "place", "id", "label", "vector", "norm", "angles"]
    rows = blocks.select(*columns, F.lit(False).alias("asks"), F.lit(None).cast("array<struct<wish: long, low: long, high: long>>").alias("wishes"))
    both = rows.unionByName(anchors.select(*columns, F.lit(True).alias("asks"), "wishes"))
    found = both.repartition("block").sortWithinPartitions("block", "asks", "place").mapInArrow(_meet(k, same_label), _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor", "wish").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _wish(wish: Column | int, low: Column | int, high: Column | int) -> Column:
    values = {"wish": wish, "low": low, "high": high}
    return F.struct(*[(v if isinstance(v, Column) else F.lit(v)).cast("long").alias(name) for name, v in values.items()])


def hard_negatives(vectors: DataFrame, is_anchor: Column, label: str = "label", id_column: str = "vec_id",
                   vector_column: str = "embedding", positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components count as ``floor(256 * x)``; scores are inner products with the
    anchor, ties go to the smaller id. Positives are the best ``positives`` other
    rows of the anchor's label. For each, the best ``negatives`` rows of another
    label are returned that score at most as high, and at least ``percent``
    percent of it; so a positive below zero has none.

    Rows without an id or label, and vectors that are null or hold a null or
    non-finite component, take no part. A zero vector does, with score 0. A
    shorter vector ends in zeros. Rows that repeat an id count once, as the
    smallest of them. Labels are whole numbers.
    """
    folder = new_run_dir(vectors.sparkSession, "hard_negatives")
    whole = F.transform(F.col(vector_column), lambda x: F.least(F.greatest(F.floor(x.cast("double") * SCALE), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.col(label).cast("long").alias("label"), whole.alias("vector"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*")
    rows = stored(rows, folder, "rows")
    length = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    pointing = rows.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("id"), "id").limit(REFERENCES)
    padded = F.concat("vector", F.array_repeat(F.lit(0), F.lit(length) - F.size("vector"))).alias("vector")
    references = [r.vector for r in pointing.select(padded).collect()] or [[1] * max(length, 1)]
    padded = padded if length else F.array(F.lit(0)).alias("vector")

    described = rows.select("id", "label", padded).mapInArrow(_described(np.array(references, float)), _ROWS)
    own = F.element_at("angles", F.col("nearest") + 1)
    described = stored(described.withColumn("own", own), folder, "described")
    along = described.repartitionByRange("nearest", "own", "id").sortWithinPartitions("nearest", "own", "id")
    blocks = along.withColumn("place", F.monotonically_increasing_id()).withColumn("block", F.shiftright("place", BLOCK_BITS))
    blocks = stored(blocks, folder, "blocks")
    sides = [F.array(*[side(F.col("angles")[i]) for i in range(len(references))]).alias(name) for side, name in ((F.min, "near"), (F.max, "far"))]
    balls = stored(blocks.groupBy("block").agg(F.min("norm").alias("shortest"), F.max("norm").alias("longest"), *sides), folder, "balls")
    balls = small_side(balls.withColumnRenamed("block", "held"))

    def wanted(asking: DataFrame) -> DataFrame:
        return asking.drop("block").join(balls, _may_meet(len(references))).withColumnRenamed("held", "block")

    anchors = stored(blocks.join(rows.where("is_anchor").select("id"), "id"), folder, "anchors")
    nearby = _searched(blocks, anchors.withColumn("wishes", F.array(_wish(0, LEAST, MOST))), positives, True)
    reached = nearby.where(F.col("rank") == positives).select(F.col("anchor").alias("id"), F.col("score").alias("reached"))
    asking = anchors.join(reached, "id", "left").withColumn("wishes", F.array(_wish(0, F.coalesce("reached", F.lit(LEAST)), MOST)))
    best = stored(_searched(blocks, wanted(asking), positives, True), folder, "positives")

    low = F.expr(f"({percent} * score + 99) div 100")
    wishes = best.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.collect_list(_wish(F.col("id"), low, F.col("score"))).alias("wishes"))
    found = _searched(blocks, wanted(anchors.join(wishes, "id")), negatives, False)
    scores = best.select("anchor", F.col("id").alias("wish"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor", "wish"]).select(
        F.col("anchor").alias("anchor_id"), F.col("wish").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
