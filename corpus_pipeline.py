"""From raw documents to a training mixture.

Each stage takes what the one before it kept, stored as a table, so that a lost
executor or a failed stage costs no more than that stage. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundledger.llm.decontamination import without_benchmark_items
from soundledger.llm.near_duplicates import without_near_duplicates
from soundledger.llm.repeated_passages import without_repeated_passages
from soundledger.llm.source_mixing import mixed
from soundledger.llm.storage import stored
from soundledger.llm.toxicity import without_toxic
from soundledger.sources.workspace import new_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are toxic go."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return without_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that occur more than once go; the documents stay, with what is
    left of their texts. A null text becomes empty."""
    cut = without_repeated_passages(docs, whole_characters=True)
    cut = cut.select("carried.*", F.col("kept").cast("string").alias("text"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold an item of ``benchmark`` go."""
    return without_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mixture takes it."""
    return mixed(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near-duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_items),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, in order, over the ``documents`` table."""
    tables = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), tables, name.replace(" ", "_"))
    return docs
