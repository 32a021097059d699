"""Mixing the sources of a corpus to target weights by capped water-filling.

Sources share the size of the corpus by weight. None may be repeated more than
``max_epochs`` times: what a source cannot take is shared among the others by
weight, until none is above its limit. In the end all sources stand at one level
of size per unit of weight, except those that are full below it, so the level is
found from running sums over the sources in the order in which they fill up.

A source is then taken a whole number of times, and once more as far as a
seeded sample of its documents reaches. Only per-source sums meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundledger.llm.storage import small_side, stored
from soundledger.sources.workspace import new_run_dir

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
#: Parts into which a source's documents are dealt by hash; the sample ends
#: between two of them.
PARTS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size). Sources in code point order, null
    last, weigh ``weights`` in turn. If all sources together cannot fill the
    size, each gives all it may."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limits = sizes.select(
        "source", "source_size", (F.col("source_size") * F.lit(float(max_epochs))).alias("most"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1).alias("weight"))
    full_at = F.col("most") / F.col("weight")
    fuller = Window.orderBy(full_at, "source").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(fuller), F.lit(0.0))
    sharing = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    levels = limits.withColumn("level", left / sharing)
    level = F.max(F.when(F.col("level") <= full_at, F.col("level"))).over(everyone)
    return levels.select("source", "source_size", F.least("most", F.coalesce(level * F.col("weight"), "most")).alias("target"))


def with_repetitions(docs: DataFrame, name: str, id_column: str = "doc_id", text_column: str = "text",
                     source_column: str = "source", weights: tuple[float, ...] = WEIGHTS,
                     max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """``docs`` with a struct ``name`` of size in words, source_size, target and
    ``times``, how often the mix takes the document.

    A null text has size 0; null is a source of its own. The sample depends on
    the seed, id and text only, so reruns agree; rows that repeat both go
    together. Other columns are kept as they are.
    """
    part = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)), F.lit(PARTS))
    sized = docs.select(F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"), part.alias("part"))
    parts = stored(sized.groupBy("source", "part").agg(F.sum("size").alias("size")),
                   new_run_dir(docs.sparkSession, "source_mixing"), "parts")
    plan = targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = small_side(stored(plan.withColumn("epochs", epochs), new_run_dir(docs.sparkSession, "source_mixing"), "plan"))
    # A part belongs to the sample if more than half of it lies within.
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("part")) - F.col("size") / 2
    parts = parts.select(F.col("source").alias("of"), "part", "size", so_far.alias("so_far"))
    more = F.col("so_far") < (F.col("epochs") - F.floor("epochs")) * F.col("source_size")
    last = parts.join(plan, parts["of"].eqNullSafe(plan["source"])).groupBy("of", "source_size", "target", "epochs").agg(
        F.coalesce(F.max(F.when(more, F.col("part"))), F.lit(-1)).alias("last"))
    last = small_side(stored(last, new_run_dir(docs.sparkSession, "source_mixing"), "samples"))
    last = last.select(F.struct("*").alias("source plan"))
    planned = docs.join(last, F.col(source_column).eqNullSafe(F.col("source plan.of")))
    times = F.floor("source plan.epochs") + F.when(part <= F.col("source plan.last"), 1).otherwise(0)
    return planned.withColumn(name, F.struct(
        word_count(F.col(text_column)).alias("size"), F.col("source plan.source_size").alias("source_size"),
        F.col("source plan.target").alias("target"), times.alias("times"))).drop("source plan")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns
    of ``docs``."""
    planned = with_repetitions(docs, "mixing plan", **options)
    times = F.col("mixing plan.times").cast("int")
    return planned.withColumn("mixing plan", F.explode(F.array_repeat(F.lit(0), times))).drop("mixing plan")


def source_mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the mix of the ``documents`` table takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return with_repetitions(docs, "mixing").select(
        "doc_id", "mixing.size", "mixing.source_size", "mixing.target",
        (F.col("mixing.size") * F.col("mixing.times")).alias("taken"))
