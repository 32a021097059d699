"""Repairs of the stored tables: people and artists under several ids, and
misspelled or missing places. Each job writes the repaired tables and returns
what it changed; run on its own output, it changes nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundledger.sources.database import Database
from soundledger.sources.store import Store
from soundledger.sources.workspace import new_run_dir


def _trimmed(text: str) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


# duplicate ids --------------------------------------------------------------------------------

def _retired(rows: DataFrame, key: str, text: str) -> DataFrame:
    """(retired_id, kept_id) of rows whose text is equal without regard to case
    and surrounding white space. The smallest id is kept."""
    named = rows.select(F.col(key).alias("retired_id"), F.lower(_trimmed(text)).alias("name")).where("name != ''")
    kept = named.groupBy("name").agg(F.min("retired_id").alias("kept_id"))
    return named.join(kept, "name").where("retired_id != kept_id").select("retired_id", "kept_id").distinct()


def merge_duplicate_entities(spark: SparkSession, store: Store, target: str) -> DataFrame:
    """Merge patrons with one email and artists with one name, and write the four
    tables ``patron``, ``artist``, ``invoice`` and ``album`` with the kept ids.

    One row per retired id: entity, retired_id, kept_id and how many invoice or
    album rows held it. A null or blank text matches nothing."""
    tables = Database(spark, target)
    reports = []
    for entity, text, holder, key in (("patron", "email", "invoice", "customer_id"), ("artist", "name", "album", "artist_id")):
        entities, holding = store.table(entity), store.table(holder)
        retired = tables.replace(f"retired_{entity}", _retired(entities, key, text))
        tables.replace(entity, entities.join(retired, F.col(key) == F.col("retired_id"), "left_anti"))
        moved = holding.join(retired, F.col(key) == F.col("retired_id"), "left")
        tables.replace(holder, moved.withColumn(key, F.coalesce("kept_id", key)).select(holding.columns))
        uses = holding.groupBy(F.col(key).alias("retired_id")).agg(F.count(F.lit(1)).alias("uses"))
        reports.append(retired.join(uses, "retired_id", "left").select(
            F.lit(entity).alias("entity"), "retired_id", "kept_id", F.coalesce("uses", F.lit(0)).cast("bigint").alias("references_moved")))
    return reports[0].unionByName(reports[1])


def duplicate_entity_merge_job(spark: SparkSession, path: str) -> DataFrame:
    return merge_duplicate_entities(spark, Store.read(spark, path), new_run_dir(spark, "duplicate_entity_merge"))


# places ---------------------------------------------------------------------------------------

PLACES = {"patron": ("country", "state", "city"), "invoice": ("billing_country", "billing_state", "billing_city")}


def _repaired_places(store: Store) -> DataFrame:
    """Every stored (table_name, country, state, city) with its rows and its
    repaired country and state."""
    stored = [store.table(table).groupBy(*[F.col(c).alias(name) for c, name in zip(columns, ("country", "state", "city"))]).agg(
        F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(table)) for table, columns in PLACES.items()]
    places = stored[0].unionByName(stored[1]).withColumn("spelling", _trimmed("country")).withColumn("same", F.lower("spelling"))
    spellings = places.groupBy("same", "spelling").agg(F.sum("row_count").alias("uses"))
    chosen = spellings.groupBy("same").agg(F.min(F.struct(-F.col("uses"), "spelling"))["spelling"].alias("new_country"))
    places = places.join(chosen, "same", "left")
    states = places.where("state is not null and city is not null").groupBy(
        F.col("new_country").alias("of_country"), F.col("city").alias("of_city")
    ).agg(F.min("state").alias("only"), F.max("state").alias("last")).where("only = last")
    found = (F.col("new_country") == F.col("of_country")) & (F.col("city") == F.col("of_city"))
    return places.join(states, found, "left").select(
        "table_name", "country", "state", "city", "new_country", F.coalesce("state", "only").alias("new_state"), "row_count")


def repair_places(spark: SparkSession, store: Store, target: str) -> DataFrame:
    """Give every country one spelling and fill in missing states, and write the
    ``patron`` and ``invoice`` tables with them.

    Countries that differ only in case or surrounding white space take the
    spelling that most rows of both tables hold, ties to the smallest text. A
    missing state becomes the only state known for the same country and city.
    One row per table and stored place that changes, with its number of rows."""
    tables = Database(spark, target)
    places = _repaired_places(store)
    same = F.col("country").eqNullSafe(F.col("new_country")) & F.col("state").eqNullSafe(F.col("new_state"))
    changes = tables.replace("changed_places", places.where(~same))
    for table, (country, state, city) in PLACES.items():
        rows = store.table(table)
        new = changes.where(F.col("table_name") == table).select(
            F.col("country").alias("_country"), F.col("state").alias("_state"), F.col("city").alias("_city"), "new_country", "new_state")
        at = F.col(country).eqNullSafe(F.col("_country")) & F.col(state).eqNullSafe(F.col("_state")) & F.col(city).eqNullSafe(F.col("_city"))
        repaired = rows.join(new, at, "left").withColumn(country, F.coalesce("new_country", country)).withColumn(state, F.coalesce("new_state", state))
        tables.replace(table, repaired.select(rows.columns))
    return changes


def place_repair_job(spark: SparkSession, path: str) -> DataFrame:
    return repair_places(spark, Store.read(spark, path), new_run_dir(spark, "place_repair"))
