"""Where jobs keep checkpoints and the tables they write.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh private folder,
since there every task runs on the one machine that owns it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared working folder, making sure RDD checkpoints go there too."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if not root:
        existing = sc._jsc.sc().getCheckpointDir()
        if existing.isDefined():
            root = existing.get()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="soundledger-")
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one job's outputs."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    work_root(spark)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` stored as a table in the working folder and read back: computed
    once, safe from lost executors, and of known size to the planner."""
    folder = new_run_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
