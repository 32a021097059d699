"""Co-purchase baskets: distinct items per order and the pairs inside them.

Pairs are formed with a self-join on the basket id over distinct
(basket, item) rows, so each basket's pairs are emitted once. Baskets are spread
over all shuffle partitions: narrow rows shuffle small but take much memory once
sorted and paired. When a minimum support is given, items below it are removed first: a pair can never
be more frequent than either of its items, so the result is unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundledger.operators.partitions import in_all_partitions

#: Labels whose pairs are counted to find how frequent the best pairs are.
PROBE = 50


def basket_items(df: DataFrame, basket: str, item: str, attrs: Sequence[str] = ()) -> DataFrame:
    """Distinct (basket, item, attrs...) rows with a non-null item, shuffled and sorted
    by basket, so that pairing or collecting them needs neither again."""
    rows = in_all_partitions(df.where(F.col(item).isNotNull()).select(basket, item, *attrs), basket)
    same = Window.partitionBy(basket, item).orderBy(basket)
    return rows.withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") <= 1).drop("_copy")


def frequent_items(items: DataFrame, basket: str, item: str, min_baskets: int) -> DataFrame:
    """Items contained in at least ``min_baskets`` baskets."""
    counts = items.groupBy(item).agg(F.count(F.lit(1)).alias("_baskets"))
    return counts.where(F.col("_baskets") >= min_baskets).select(item)


def item_pairs(items: DataFrame, basket: str, item: str, attrs: Sequence[str] = (),
               suffixes: tuple[str, str] = ("_a", "_b")) -> DataFrame:
    """Unordered pairs of different items in one basket, lower item first.

    Output: ``basket, <item>_a, <attr>_a..., <item>_b, <attr>_b...``.
    """
    sa, sb = suffixes
    a = items.select(F.col(basket), *[F.col(c).alias(c + sa) for c in (item, *attrs)])
    b = items.select(F.col(basket).alias("_basket_b"), *[F.col(c).alias(c + sb) for c in (item, *attrs)])
    cond = (F.col(basket) == F.col("_basket_b")) & (F.col(item + sa) < F.col(item + sb))
    return a.join(b, cond).drop("_basket_b")


def pair_counts(items: DataFrame, basket: str, item: str, min_baskets: int | None = None) -> DataFrame:
    """Number of baskets holding each pair of items (``<item>_a < <item>_b``),
    optionally only pairs in at least ``min_baskets`` baskets."""
    if min_baskets is not None and min_baskets > 1:
        items = items.join(frequent_items(items, basket, item, min_baskets), item, "left_semi")
    pairs = item_pairs(items, basket, item)
    counts = pairs.groupBy(item + "_a", item + "_b").agg(F.count(F.lit(1)).alias("baskets"))
    if min_baskets is not None:
        counts = counts.where(F.col("baskets") >= min_baskets)
    return counts


def label_pair_counts(items: DataFrame, basket: str, item: str, label: str) -> DataFrame:
    """Distinct baskets per pair of labels (``<label>_a``, ``<label>_b``), which
    follow the order of their items. Several items may share a label."""
    pairs = item_pairs(items, basket, item, [label])
    return pairs.groupBy(f"{label}_a", f"{label}_b").agg(F.count_distinct(basket).alias("baskets"))


def items_of_frequent_pairs(items: DataFrame, basket: str, item: str, label: str, k: int, probe: int = PROBE) -> DataFrame:
    """The items whose label may be in one of the k most frequent pairs.

    The pairs among the ``probe`` most frequent labels are counted first. The k-th
    of them is a lower bound for the k-th of all pairs, and no pair is in more
    baskets than either of its labels, so labels below the bound drop out. Ties
    with the bound stay.
    """
    # Items that share a label may share baskets, so this is at least their number.
    labels = items.groupBy(F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("_baskets"))
    known = labels.orderBy(F.desc("_baskets")).limit(probe)
    frequent = items.join(known, items[label].eqNullSafe(known["_label"]), "left_semi")
    counts = label_pair_counts(frequent, basket, item, label).orderBy(F.desc("baskets")).limit(k).collect()
    least = counts[-1]["baskets"] if len(counts) == k else 0
    able = labels.where(F.col("_baskets") >= least)
    return items.join(able, items[label].eqNullSafe(able["_label"]), "left_semi")
