"""Per-key event sequences without putting a hot key in one task.

A window partitioned by customer sends every invoice of the biggest buyer to
one task. ``sequence_neighbours`` instead windows over (key, day) buckets,
summarises each bucket (row count, last row) and links buckets with a second
window whose size per key is bounded by the number of calendar days. The
result equals ``row_number()`` and ``lag()`` over the key's whole sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sequence_neighbours(df: DataFrame, key: str, ts: str, tiebreak: str,
                        carry: Sequence[str] = (), prefix: str = "previous_") -> DataFrame:
    """Add ``order_number`` (1-based position of the row in its key's sequence
    ordered by ``ts`` then ``tiebreak``) and, for ``tiebreak``, ``ts`` and each
    ``carry`` column, the value of the row just before it (null for the first).

    ``tiebreak`` must be unique within a key.
    """
    cols = [tiebreak, ts, *carry]
    bucket = "_bucket"
    d = df.withColumn(bucket, F.to_date(F.col(ts)))
    w_local = Window.partitionBy(key, bucket).orderBy(F.col(ts), F.col(tiebreak))
    local = d.withColumn("_rn", F.row_number().over(w_local))
    for c in cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w_local))

    summary = local.groupBy(key, bucket).agg(
        F.max("_rn").alias("_n"), *[F.max_by(c, "_rn").alias(f"_last_{c}") for c in cols]
    )
    w_days = Window.partitionBy(key).orderBy(bucket)
    links = summary.select(
        key,
        bucket,
        F.coalesce(
            F.sum("_n").over(w_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        *[F.lag(f"_last_{c}").over(w_days).alias(f"_prev_{c}") for c in cols],
    )
    out = local.join(links, [key, bucket]).withColumn(
        "order_number", (F.col("_offset") + F.col("_rn")).cast("int")
    )
    for c in cols:
        out = out.withColumn(
            f"{prefix}{c}", F.when(F.col("_rn") == 1, F.col(f"_prev_{c}")).otherwise(F.col(f"_lag_{c}"))
        )
    drop = [bucket, "_rn", "_offset"] + [f"_lag_{c}" for c in cols] + [f"_prev_{c}" for c in cols]
    return out.drop(*drop)
