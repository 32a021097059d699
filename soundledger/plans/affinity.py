"""Basket affinity: items bought together in one order, lift, frequent sets
and the artist co-purchase graph."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundledger.operators.baskets import basket_items, items_of_frequent_pairs, label_pair_counts, pair_counts
from soundledger.operators.graph import connected_components, weighted_pagerank
from soundledger.operators.ranking import top_k
from soundledger.plans.common import albums, artists, genres, invoices, store_job, tracks
from soundledger.sources.store import Store
from soundledger.sources.workspace import ensure_checkpoints, written


def _top_pairs(counted: DataFrame, label: str, out: tuple[str, str], k: int) -> DataFrame:
    a, b = out
    named = counted.select(F.col(f"{label}_a").alias(a), F.col(f"{label}_b").alias(b), F.col("baskets").alias("frequency"))
    return top_k(named, [F.col("frequency").desc(), F.col(a).asc_nulls_last(), F.col(b).asc_nulls_last()], k)


def _sold_tracks(store: Store, *columns: str) -> DataFrame:
    """(invoice_id, columns of the track) of current invoices, each track once."""
    sold = store.line_rows().select("invoice_id", "track_id").join(invoices(store), "invoice_id").distinct()
    return sold.join(tracks(store).select("track_id", *columns), "track_id")


def genre_pairs(store: Store, k: int = 10) -> DataFrame:
    """The k genre-name pairs in the most orders; the smaller name first."""
    items = basket_items(_sold_tracks(store, "genre_id").join(genres(store), "genre_id"), "invoice_id", "genre_name")
    return _top_pairs(pair_counts(items, "invoice_id", "genre_name"), "genre_name", ("genre_1", "genre_2"), k)


def _top_label_pairs(items: DataFrame, item: str, label: str, out: tuple[str, str], k: int) -> DataFrame:
    """The k label pairs in the most orders. Labels that cannot reach the k-th
    place are dropped before pairs are formed."""
    items = written(items, "top_pairs")
    able = items_of_frequent_pairs(items, "invoice_id", item, label, k)
    return _top_pairs(label_pair_counts(able, "invoice_id", item, label), label, out, k)


def artist_pairs(store: Store, k: int = 10) -> DataFrame:
    """The k artist-name pairs in the most orders. Pairs are formed from
    artist ids (lower id first) and then named, so a shared name can pair
    with itself or appear in both orders."""
    named = (
        _sold_tracks(store, "album_id")
        .join(albums(store).select("album_id", "artist_id"), "album_id")
        .join(artists(store), "artist_id")
    )
    items = basket_items(named, "invoice_id", "artist_id", ["artist_name"])
    return _top_label_pairs(items, "artist_id", "artist_name", ("artist_1", "artist_2"), k)


def album_pairs(store: Store, k: int = 10) -> DataFrame:
    """The k album-title pairs in the most orders, formed from album ids."""
    named = _sold_tracks(store, "album_id").join(albums(store).select("album_id", "album_title"), "album_id")
    items = basket_items(named, "invoice_id", "album_id", ["album_title"])
    return _top_label_pairs(items, "album_id", "album_title", ("album_1", "album_2"), k)


def track_pairs(store: Store, min_orders: int = 5) -> DataFrame:
    """Every track pair (lower id first) on at least ``min_orders`` distinct
    invoice ids of the order lines."""
    items = basket_items(store.invoice_line, "invoice_id", "track_id")
    return pair_counts(items, "invoice_id", "track_id", min_orders).select(
        "track_id_a", "track_id_b", F.col("baskets").alias("orders")
    ).withColumnsRenamed({"track_id_a": "track_a", "track_id_b": "track_b"})


def basket_size_distribution(store: Store) -> DataFrame:
    """How many current invoices hold each number of distinct tracks (0 for
    none), and their share of all current invoices."""
    sizes = (
        store.invoice_line.where(F.col("track_id").isNotNull())
        .groupBy("invoice_id").agg(F.count_distinct("track_id").alias("_n"))
    )
    per_invoice = store.current_invoices().select("invoice_id").join(sizes, "invoice_id", "left")
    counts = per_invoice.groupBy(F.coalesce("_n", F.lit(0)).cast("bigint").alias("basket_size")).agg(
        F.count(F.lit(1)).alias("invoices")
    )
    all_invoices = store.current_invoices().agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("invoices") / all_invoices.cast("double")).orderBy("basket_size")


def _genre_baskets(store: Store) -> DataFrame:
    named = store.invoice_line.select("invoice_id", "track_id").join(
        tracks(store).select("track_id", "genre_id"), "track_id"
    ).join(genres(store).select("genre_id"), "genre_id")
    return basket_items(named, "invoice_id", "genre_id")


def genre_pair_lift(store: Store) -> DataFrame:
    """For every ordered pair of genres sharing a basket: baskets with both,
    support, confidence (a then b) and lift."""
    items = _genre_baskets(store)
    n = items.agg(F.count_distinct("invoice_id")).scalar()
    per_genre = items.groupBy("genre_id").agg(F.count(F.lit(1)).alias("_with"))
    both = pair_counts(items, "invoice_id", "genre_id")
    ordered = both.select(F.col("genre_id_a").alias("genre_a"), F.col("genre_id_b").alias("genre_b"),
                          F.col("baskets").alias("both")).unionByName(
        both.select(F.col("genre_id_b").alias("genre_a"), F.col("genre_id_a").alias("genre_b"),
                    F.col("baskets").alias("both")))
    with_a = per_genre.select(F.col("genre_id").alias("genre_a"), F.col("_with").alias("_a"))
    with_b = per_genre.select(F.col("genre_id").alias("genre_b"), F.col("_with").alias("_b"))
    nd = n.cast("double")
    return (
        ordered.join(with_a, "genre_a").join(with_b, "genre_b")
        .select(
            "genre_a", "genre_b", "both",
            (F.col("both") / nd).alias("support"),
            (F.col("both") / F.col("_a").cast("double")).alias("confidence"),
            ((F.col("both") / F.col("_a").cast("double")) / (F.col("_b") / nd)).alias("lift"),
        )
    )


def frequent_genre_sets(store: Store, min_support: float = 0.01) -> DataFrame:
    """Every set of genre ids contained in at least ``min_support`` of the
    genre baskets, with its basket count and support."""
    baskets = _genre_baskets(store).groupBy("invoice_id").agg(F.collect_list("genre_id").alias("items"))
    sets = FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets).freqItemsets
    all_baskets = baskets.agg(F.count(F.lit(1))).scalar()
    return sets.select(F.sort_array("items").alias("genres"), F.size("items").alias("size"),
                       F.col("freq").alias("baskets"), (F.col("freq") / all_baskets).alias("support"))


def _artist_baskets(store: Store) -> DataFrame:
    named = store.invoice_line.select("invoice_id", "track_id").join(
        tracks(store).select("track_id", "album_id"), "track_id"
    ).join(albums(store).select("album_id", "artist_id"), "album_id")
    return basket_items(named, "invoice_id", "artist_id")


def artist_affinity_rank(store: Store, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of artists in the co-purchase graph, whose edge
    weights are the number of invoices holding both artists."""
    edges = pair_counts(_artist_baskets(store), "invoice_id", "artist_id").select(
        F.col("artist_id_a").alias("src"), F.col("artist_id_b").alias("dst"), F.col("baskets").alias("weight")
    )
    ranked = weighted_pagerank(edges, damping)
    return ranked.select(F.col("node").alias("artist_id"), F.col("degree").cast("bigint"), "score")


def artist_communities(store: Store, min_orders: int = 3) -> DataFrame:
    """Connected groups of artists linked by at least ``min_orders`` shared
    invoices; each group is named by its smallest artist id."""
    links = pair_counts(_artist_baskets(store), "invoice_id", "artist_id", min_orders).select(
        F.col("artist_id_a").alias("src"), F.col("artist_id_b").alias("dst")
    )
    comps = connected_components(links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("artist_id"), F.col("component").alias("community"), "size"
    )


genre_pairs_job = store_job(genre_pairs)
artist_pairs_job = store_job(artist_pairs)
album_pairs_job = store_job(album_pairs)
track_pairs_job = store_job(track_pairs)
basket_size_distribution_job = store_job(basket_size_distribution)
genre_pair_lift_job = store_job(genre_pair_lift)
frequent_genre_sets_job = store_job(frequent_genre_sets)
artist_affinity_rank_job = store_job(artist_affinity_rank)
artist_communities_job = store_job(artist_communities)
