"""Sales performance: rankings, shares and units by track, album, artist,
genre and media type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundledger.functions import MONEY, percent, ratio
from soundledger.operators.ranking import dense_rank_within, global_rank, small_rank, top_k, top_n_per_group
from soundledger.plans.common import (
    albums,
    artists,
    genres,
    invoice_lines,
    invoices,
    line_amount,
    lines,
    lines_by_invoice,
    store_job,
    tracks,
)
from soundledger.sources.store import Store


def _per_track(facts: DataFrame, *sums: F.Column, by: Sequence[str | F.Column] = ()) -> DataFrame:
    """Sums per track, and per ``by`` if given. Reports join these few rows to the
    catalogue instead of all order lines, so a best-seller's lines are combined before
    any shuffle."""
    return facts.groupBy("track_id", *by).agg(*sums)


def genre_sales_rank(store: Store, country: str = "USA") -> DataFrame:
    """Genres ranked by line revenue (price times quantity) billed in one
    country; ties share a rank and gaps follow. Genres without lines there
    are absent."""
    sold = (
        _per_track(invoice_lines(store, country), F.sum(line_amount()).alias("sales"))
        .join(tracks(store).select("track_id", "genre_id"), "track_id")
        .join(genres(store), "genre_id")
        .groupBy("genre_id", "genre_name")
        .agg(F.sum("sales").cast(MONEY).alias("total_sales"))
    )
    # At most one row per genre: a fixed, small list, so one window task is fine.
    return small_rank(sold, "total_sales", "genre_rank").orderBy("genre_rank", "genre_id")


def top_selling_tracks(store: Store, country: str = "USA") -> DataFrame:
    """(track, artist, genre) name groups ranked by the invoice totals of
    their lines billed in one country. An invoice's total counts once per
    line, as in the original analysis; ``genre_count`` counts the lines."""
    grouped = (
        _per_track(invoice_lines(store, country, ["total"]), F.sum("total").alias("sales"), F.count(F.lit(1)).alias("lines"))
        .join(tracks(store).select("track_id", "track_name", "album_id", "genre_id"), "track_id")
        .join(albums(store).select("album_id", "artist_id"), "album_id")
        .join(artists(store), "artist_id")
        .join(genres(store), "genre_id")
        .groupBy("track_name", "artist_name", "genre_name")
        .agg(F.sum("sales").cast(MONEY).alias("total_sales"), F.sum("lines").alias("genre_count"))
    )
    return global_rank(grouped, "total_sales", "sales_rank", tiebreak=["track_name", "artist_name", "genre_name"]).select(
        "track_name", "artist_name", "genre_name", "total_sales", "genre_count", "sales_rank"
    )


def _genre_artist_sales(store: Store, country: str) -> tuple[DataFrame, DataFrame]:
    """Invoice totals per track, and the same per (genre, artist) name."""
    per_track = _per_track(invoice_lines(store, country, ["total"]), F.sum("total").alias("sales"))
    grouped = (
        per_track.join(tracks(store).select("track_id", "album_id", "genre_id"), "track_id")
        .join(genres(store), "genre_id")
        .join(albums(store).select("album_id", "artist_id"), "album_id", "left")
        .join(artists(store), "artist_id", "left")
        .groupBy(F.col("genre_name").alias("genre"), F.col("artist_name").alias("artist"))
        .agg(F.sum("sales").cast(MONEY).alias("genre_sales"))
    )
    return per_track, grouped


def genre_artist_sales_share(store: Store, country: str = "USA", with_rank: bool = False) -> DataFrame:
    """Per (genre, artist) name: the invoice totals of their lines billed in
    one country (once per line) and their percentage of the same sum over all
    of that country's lines. Lines without a genre only enter the whole, so
    shares may total under 100. ``with_rank`` adds the artist's dense rank
    within the genre."""
    per_track, grouped = _genre_artist_sales(store, country)
    whole = per_track.agg(F.sum("sales").cast(MONEY)).scalar()
    out = grouped.withColumn("total_sales", whole).withColumn(
        "percent_sales", percent(F.col("genre_sales"), F.col("total_sales"))
    )
    cols = ["genre", "artist", "genre_sales", "total_sales", "percent_sales"]
    if with_rank:
        out = dense_rank_within(out, ["genre"], "genre_sales", "genre_rank")
        cols.append("genre_rank")
    return out.select(*cols).orderBy(F.col("genre_sales").desc_nulls_last(), "genre")


def artist_rank_within_genre(store: Store, country: str = "USA") -> DataFrame:
    """Artists ranked inside each genre by the invoice totals of their lines
    billed in one country; ties share a rank, no gaps."""
    _, grouped = _genre_artist_sales(store, country)
    ranked = dense_rank_within(grouped, ["genre"], "genre_sales", "genre_rank")
    return ranked.select("genre", "artist", "genre_sales", F.col("genre_rank").cast("int"))


def top_albums(store: Store, country: str = "USA", k: int = 3) -> DataFrame:
    """The k (album, genre) groups with the most line revenue billed in one
    country; ties go to the smaller album id, then genre name."""
    grouped = (
        _per_track(invoice_lines(store, country), F.sum(line_amount()).alias("sales"))
        .join(tracks(store).select("track_id", "album_id", "genre_id"), "track_id")
        .join(albums(store).select("album_id", "album_title"), "album_id")
        .join(genres(store), "genre_id")
        .groupBy("album_id", "album_title", "genre_name")
        .agg(F.sum("sales").cast(MONEY).alias("total_sales_usa"))
    )
    best = top_k(grouped, [F.col("total_sales_usa").desc_nulls_last(), F.col("album_id"),
                           F.col("genre_name")], k)
    return best.select("album_id", F.col("album_title").alias("album_name"), "genre_name", "total_sales_usa")


def _genre_units_by_home(store: Store) -> DataFrame:
    """Units per track and home country, with the track's genre. Customers meet
    their invoices, which are fewer than the lines."""
    homes = invoices(store, None, ["customer_id"]).join(store.patron.select("customer_id", "country"), "customer_id")
    sold = lines_by_invoice(store).join(homes, "invoice_id")
    return (
        _per_track(sold, F.sum("quantity").alias("quantity"), by=["country"])
        .join(tracks(store).select("track_id", "genre_id"), "track_id")
        .join(genres(store), "genre_id")
    )


def _units(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("genre_id", "genre_name", "country")
        .agg(F.sum("quantity").cast("bigint").alias("quantity_sold"))
        .orderBy(F.col("quantity_sold").desc_nulls_last(), "genre_id", "country")
    )


def genre_units_abroad(store: Store, country: str = "USA") -> DataFrame:
    """Units per genre and customer home country, for customers whose
    country differs exactly from ``country`` (null countries drop out)."""
    return _units(_genre_units_by_home(store).where(F.col("country") != F.lit(country)))


def genre_units_home(store: Store, country: str = "USA") -> DataFrame:
    """Units per genre sold to customers whose home country is exactly ``country``."""
    return _units(_genre_units_by_home(store).where(F.col("country") == F.lit(country)))


def track_revenue_rank(store: Store, country: str = "USA") -> DataFrame:
    """Tracks ranked by the revenue of their own lines billed in one country
    (price times quantity, never the invoice total)."""
    grouped = (
        _per_track(
            invoice_lines(store, country),
            F.sum(line_amount()).cast(MONEY).alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
        .join(tracks(store).select("track_id", "track_name"), "track_id")
    )
    return global_rank(grouped, "revenue", "revenue_rank", tiebreak=["track_id"]).select(
        "track_id", "track_name", "revenue", "units", "lines", "revenue_rank"
    )


def artist_sales_rank(store: Store) -> DataFrame:
    """Artists ranked by line revenue over every order line, with units."""
    grouped = (
        _per_track(lines(store), F.sum(line_amount()).alias("sales"), F.sum("quantity").alias("sold"))
        .join(tracks(store).select("track_id", "album_id"), "track_id")
        .join(albums(store).select("album_id", "artist_id"), "album_id")
        .join(artists(store), "artist_id")
        .groupBy("artist_id", "artist_name")
        .agg(F.sum("sales").cast(MONEY).alias("revenue"), F.sum("sold").cast("bigint").alias("units"))
    )
    return global_rank(grouped, "revenue", "sales_rank", tiebreak=["artist_id"]).select(
        "artist_id", "artist_name", "revenue", "units", "sales_rank"
    )


def top_tracks_per_genre(store: Store, n: int = 5) -> DataFrame:
    """The n tracks of each genre with the most units; ties to the smaller id."""
    per_track = (
        _per_track(lines(store), F.sum("quantity").cast("bigint").alias("units"))
        .join(tracks(store).select("track_id", "track_name", "genre_id"), "track_id")
        .join(genres(store), "genre_id")
    )
    best = top_n_per_group(per_track, ["genre_id"], [F.col("units").desc_nulls_last(), F.col("track_id")], n,
                           "position")
    return best.select("genre_id", "genre_name", "position", "track_id", "track_name", "units")


def unsold_tracks(store: Store) -> DataFrame:
    """Catalogue tracks that appear on no order line."""
    sold = store.invoice_line.select("track_id").where(F.col("track_id").isNotNull()).distinct()
    return store.track.join(sold, "track_id", "left_anti").select("track_id", "name", "album_id", "genre_id")


def media_type_sales(store: Store) -> DataFrame:
    """Units and line revenue per media type and invoice year."""
    media = store.media_type.select("media_type_id", "name")
    return (
        _per_track(invoice_lines(store, None, ["invoice_date"]), F.sum("quantity").alias("sold"), F.sum(line_amount()).alias("sales"),
                   by=[F.year("invoice_date").alias("year")])
        .join(tracks(store).select("track_id", "media_type_id"), "track_id")
        .join(media, "media_type_id")
        .groupBy("media_type_id", "year", "name")
        .agg(F.sum("sold").cast("bigint").alias("units"), F.sum("sales").cast(MONEY).alias("revenue"))
        .select("media_type_id", "year", "name", "units", "revenue")
    )


def top_artists_per_country(store: Store, n: int = 3) -> DataFrame:
    """The n artists with the most line revenue in each billing country."""
    per_artist = (
        _per_track(invoice_lines(store, None, ["billing_country"]), F.sum(line_amount()).alias("sales"), by=["billing_country"])
        .join(tracks(store).select("track_id", "album_id"), "track_id")
        .join(albums(store).select("album_id", "artist_id"), "album_id")
        .join(artists(store), "artist_id")
        .groupBy("billing_country", "artist_id", "artist_name")
        .agg(F.sum("sales").cast(MONEY).alias("revenue"))
    )
    best = top_n_per_group(per_artist, ["billing_country"],
                           [F.col("revenue").desc_nulls_last(), F.col("artist_id")], n, "position")
    return best.select("billing_country", "position", "artist_id", "artist_name", "revenue")


def country_genre_opportunity(store: Store) -> DataFrame:
    """Each billing country's revenue share per genre against the genre's
    share of all revenue; ``index`` above 1 means the country over-buys it."""
    per_pair = (
        _per_track(invoice_lines(store, None, ["billing_country"]), F.sum(line_amount()).alias("sales"), by=["billing_country"])
        .join(tracks(store).select("track_id", "genre_id"), "track_id")
        .join(genres(store), "genre_id")
        .groupBy("billing_country", "genre_id", "genre_name")
        .agg(F.sum("sales").cast(MONEY).alias("revenue"))
    )
    # Windows run over the aggregated (country, genre) rows only.
    country_total = F.sum("revenue").over(Window.partitionBy("billing_country"))
    genre_total = F.sum("revenue").over(Window.partitionBy("genre_id"))
    all_total = per_pair.agg(F.sum("revenue")).scalar()
    return (
        per_pair.withColumn("country_share", ratio(F.col("revenue"), country_total))
        .withColumn("global_share", ratio(genre_total, all_total))
        .withColumn("index", F.try_divide(F.col("country_share"), F.col("global_share")))
        .select("billing_country", "genre_id", "genre_name", "revenue", "country_share", "global_share", "index")
    )


def approx_top_tracks(store: Store, k: int = 100) -> DataFrame:
    """The k tracks on the most distinct order lines.

    Per-track counts are combined map-side, so the exact count costs one
    small shuffle of (track, partial count) rows; it is used as the estimate,
    which therefore carries no error.
    """
    counts = (
        lines(store).where(F.col("track_id").isNotNull())
        .groupBy("track_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    )
    return top_k(counts, [F.col("lines_estimate").desc(), F.col("track_id")], k)


def composer_sales_rank(store: Store) -> DataFrame:
    """Composers ranked by line revenue over the lines of current invoices,
    with the number of their distinct tracks sold and the units. Tracks are
    grouped by the composer text as recorded; tracks without a composer form
    no group. Composers grow with the catalogue, so the rank is distributed."""
    grouped = (
        _per_track(invoice_lines(store), F.sum("quantity").alias("sold"), F.sum(line_amount()).alias("sales"))
        .join(store.track.where(F.col("composer").isNotNull()).select("track_id", "composer"), "track_id")
        .groupBy("composer")
        .agg(
            F.count(F.lit(1)).alias("tracks_sold"),
            F.sum("sold").cast("bigint").alias("units"),
            F.sum("sales").cast(MONEY).alias("revenue"),
        )
    )
    return global_rank(grouped, "revenue", "sales_rank", tiebreak=["composer"]).select(
        "composer", "tracks_sold", "units", "revenue", "sales_rank"
    )


genre_sales_rank_job = store_job(genre_sales_rank)
top_selling_tracks_job = store_job(top_selling_tracks)
genre_artist_sales_share_job = store_job(genre_artist_sales_share)
artist_rank_within_genre_job = store_job(artist_rank_within_genre)
top_albums_job = store_job(top_albums)
genre_units_abroad_job = store_job(genre_units_abroad)
genre_units_home_job = store_job(genre_units_home)
track_revenue_rank_job = store_job(track_revenue_rank)
artist_sales_rank_job = store_job(artist_sales_rank)
top_tracks_per_genre_job = store_job(top_tracks_per_genre)
unsold_tracks_job = store_job(unsold_tracks)
media_type_sales_job = store_job(media_type_sales)
top_artists_per_country_job = store_job(top_artists_per_country)
country_genre_opportunity_job = store_job(country_genre_opportunity)
approx_top_tracks_job = store_job(approx_top_tracks)
composer_sales_rank_job = store_job(composer_sales_rank)
