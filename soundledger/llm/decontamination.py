"""Search for benchmark items in a corpus.

An item is found where a window of as many words as it has is similar to it:
the weighted Jaccard similarity of their word shingles, each weighted by how
often it occurs, reaches the threshold.

1. A similar window may lack only a few of its item's shingles, so it holds one
   of any few more. Documents without one of their rarest word triples are left out.
2. The places of the shingles that a document shares with an item, in whatever
   order, tell which windows hold enough of them to be similar.
3. Windows and items of one length are compared by 64-bit SimHash. Fingerprints
   are cut into eight blocks; items are listed under every value that differs
   from theirs in up to two bits of a block. Fingerprints within ``RADIUS`` bits
   have at least one such block, so none of them is missed.
4. Candidates are decided on their full shingles.

All steps are DataFrame functions, so nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundledger.llm.storage import small_side, stored
from soundledger.sources.workspace import new_run_dir

SHINGLE, SIMILARITY = 5, 0.75
BLOCKS, BLOCK_BITS, FLIPS = 8, 8, 2
#: With more differing bits than this, every block may differ in more than FLIPS.
#: At the similarity 0.75 fingerprints differ in 11 bits on average.
RADIUS = BLOCKS * (FLIPS + 1) - 1
_SPACE = " \t\n\u000b\f\r"


def _words(text: str) -> Column:
    return F.split(F.btrim(F.lower(text), F.lit(_SPACE)), r"[\x20\x09-\x0D]+")


def _with_shingles(texts: DataFrame, size: int) -> DataFrame:
    """Replace ``text`` by ``n_words`` and the hashes of its shingles, in order.
    Texts of fewer than ``size`` words have none."""
    grams = texts.withColumn("word", F.transform(_words("text"), lambda w: F.xxhash64(w))).drop("text")
    grams = grams.withColumn("n_words", F.size("word")).withColumn("shingles", F.col("word"))
    for k in range(1, size):
        following = F.slice("word", k + 1, F.greatest(F.col("n_words") - k, F.lit(0)))
        grams = grams.withColumn("shingles", F.zip_with("shingles", following, lambda a, b: F.xxhash64(a, b)))
    whole = F.greatest(F.col("n_words") - (size - 1), F.lit(0))
    return grams.withColumn("shingles", F.slice("shingles", 1, whole)).drop("word")


def simhash(shingles: Column) -> Column:
    """64 bits, each the majority of that bit over all shingles."""
    def majority(bit: Column) -> Column:
        ones = F.filter(shingles, lambda s: F.call_function("shiftright", s, bit).bitwiseAND(F.lit(1)) == 1)
        return F.size(ones) * 2 > F.size(shingles)

    one = F.lit(1).cast("long")
    bits = F.sequence(F.lit(0), F.lit(63))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda done, bit: done.bitwiseOR(
        F.when(majority(bit), F.call_function("shiftleft", one, bit)).otherwise(F.lit(0).cast("long"))))


def _blocks(fingerprint: str) -> Column:
    """(place, value) of every block of a fingerprint."""
    return F.explode(F.array(*[F.struct(F.lit(k).alias("place"), F.shiftrightunsigned(fingerprint, BLOCK_BITS * k).bitwiseAND(
        F.lit(2**BLOCK_BITS - 1)).alias("value")) for k in range(BLOCKS)]))


def weighted_similarity(a: str, b: str) -> Column:
    """Shared occurrences of shingles over all occurrences in either."""
    def times(where: str, shingle: Column) -> Column:
        return F.size(F.filter(where, lambda s: s == shingle))

    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda total, s: total + F.least(times(a, s), times(b, s)))
    return shared / (F.size(a) + F.size(b) - shared)


def _triples(words: str) -> Column:
    """A hash for each word with the next two."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))
    return F.zip_with(pairs, F.slice(words, 3, F.size(words)), lambda a, b: F.xxhash64(a, b))


def _signs(items: DataFrame, size: int, threshold: float) -> DataFrame:
    """Triples of neighbouring words, at least one of which is in any window that
    is similar to an item: the rarest triple of so many of its shingles that a
    similar window, which may be a whole text shorter than the item, cannot lack
    them all. Long triples count as rarer."""
    words = items.select("item_id", _words("text").alias("words"))
    lengths = F.transform("words", lambda w: F.length(w))
    triples = words.select("item_id", (F.size("words") - size).alias("last"), lengths.alias("lengths"), F.posexplode(_triples("words")).alias("at", "triple"))
    triples = triples.where("at < size(lengths) - 2")
    length = F.get("lengths", F.col("at")) + F.get("lengths", F.col("at") + 1) + F.get("lengths", F.col("at") + 2)
    uses = F.count(F.lit(1)).over(Window.partitionBy("triple"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("at") - (size - 3)), F.least("at", "last"))
    triples = triples.where("last >= 0").select("item_id", F.struct(uses.alias("uses"), -length, "triple").alias("triple"), F.explode(starts).alias("start"))
    shingles = triples.groupBy("item_id", "start").agg(F.min("triple").alias("rarest"))
    own = Window.partitionBy("item_id")
    spared = F.floor(F.count(F.lit(1)).over(own) * (1 - threshold) + 1e-9)
    nth = F.row_number().over(own.orderBy("rarest", "start"))
    return shingles.withColumn("spared", spared).withColumn("nth", nth).where("nth <= spared + 1").select("rarest.triple").distinct()


def _starts(places: str, of: str, n_words: str, size: int, threshold: float) -> Column:
    """Where windows of ``n_words`` words start that hold enough of the places to
    be similar to an item, in a text of ``of`` words."""
    whole = F.col(n_words) - (size - 1)
    least = F.ceil((whole + F.least(whole, F.col(of) - (size - 1))) * (threshold / (1 + threshold)) - 1e-9).cast("int")
    final = F.greatest(F.lit(0), F.col(of) - F.col(n_words))

    def run(place: Column, k: Column) -> Column:
        # Windows whose first place is this one, if they reach the last one needed.
        before = F.when(k > 0, F.get(places, k - 1)).otherwise(F.lit(-1))
        low = F.greatest(F.lit(0), before + 1, F.get(places, k + least - 1) - whole + 1)
        high = F.least(place, final)
        return F.when((k + least <= F.size(places)) & (low <= high), F.sequence(low, high)).otherwise(F.array().cast("array<int>"))

    return F.flatten(F.transform(places, run))


def benchmark_matches(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text",
                      shingle_words: int = SHINGLE, threshold: float = SIMILARITY) -> DataFrame:
    """One row for each item found in a document: (doc_id, item_id, start,
    similarity), with the best window's first word counted from 0.

    Words are compared in lower case. Texts and items that are null or have
    fewer than ``shingle_words`` words, of which there must be three or more, match
    nothing. Rows without an id are not
    reported; rows that repeat an id count as one document, and the best window
    of any of them is given. A document shorter than an item is one window.
    """
    folder = new_run_dir(docs.sparkSession, "decontamination")
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    docs = docs.where("doc_id is not null and text is not null")
    items = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")).where("text is not null")
    signs = small_side(stored(_signs(items, shingle_words, threshold), folder, "signs"))
    triples = docs.select("doc_id", _words("text").alias("words")).select("doc_id", F.explode(_triples("words")).alias("triple"))
    found_in = small_side(stored(triples.join(signs, "triple", "left_semi").select("doc_id").distinct(), folder, "found_in"))
    grams = _with_shingles(docs.join(found_in, "doc_id", "left_semi"), shingle_words)
    grams = stored(grams, folder, "shingles")
    items = _with_shingles(items, shingle_words).where("size(shingles) > 0")
    items = stored(items.withColumn("item_print", simhash(F.col("shingles"))), folder, "items")

    held = items.select("item_id", "n_words", F.explode(F.array_distinct("shingles")).alias("shingle"))
    held = small_side(stored(held.distinct(), folder, "held"))
    shared = grams.select("doc_id", F.col("n_words").alias("of"), F.posexplode("shingles").alias("at", "shingle")).join(held, "shingle")
    shared = shared.groupBy("doc_id", "of", "item_id", "n_words").agg(F.array_sort(F.collect_set("at")).alias("places"))
    starts = F.explode(_starts("places", "of", "n_words", shingle_words, threshold)).alias("start")
    windows = stored(shared.select("doc_id", starts, "n_words").distinct(), folder, "windows")

    window = F.slice("shingles", F.col("start") + 1, F.col("n_words") - (shingle_words - 1))
    windows = grams.select("doc_id", "shingles").join(windows, "doc_id").select("doc_id", "start", "n_words", window.alias("window"))
    windows = stored(windows.withColumn("print", simhash(F.col("window"))), folder, "prints")

    near = [F.lit(m) for m in range(2**BLOCK_BITS) if m.bit_count() <= FLIPS]
    listed = items.select("item_id", "n_words", "item_print", _blocks("item_print").alias("block"))
    listed = listed.select("item_id", "n_words", "item_print", "block.place", F.explode(F.array(*near)).alias("flips"), "block.value")
    listed = listed.select("item_id", "n_words", "item_print", "place", F.col("value").bitwiseXOR(F.col("flips")).alias("value"))
    listed = small_side(stored(listed, folder, "index"))
    prints = windows.select("doc_id", "start", "n_words", "print", _blocks("print").alias("block"))
    prints = prints.select("doc_id", "start", "n_words", "print", "block.place", "block.value")
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    candidates = prints.join(listed, ["n_words", "place", "value"]).where(close).select("doc_id", "start", "n_words", "item_id").distinct()
    both = candidates.join(windows.select("doc_id", "start", "n_words", "window"), ["doc_id", "start", "n_words"])
    both = both.join(small_side(items.select("item_id", F.col("n_words"), "shingles")), ["item_id", "n_words"])
    similar = both.withColumn("similarity", weighted_similarity("window", "shingles")).where(F.col("similarity") >= threshold)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("place"))).alias("best")
    return similar.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.place")).alias("start"), "best.similarity")


def without_benchmark_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents in which no item is found, with all their columns. Rows
    without an id stay."""
    found = benchmark_matches(docs, items, id_column, **options).select(F.col("doc_id").alias("of item")).distinct()
    return docs.join(found, docs[id_column] == found["of item"], "left_anti")


def benchmark_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` found in the ``documents`` table."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
