"""Removal of passages that occur more than once anywhere in a corpus.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts
at another place, in the same text or another. In the suffix array of the
corpus such strings stand next to each other. One array over everything would
not fit a task, so strings that can match are first brought together:

1. Every string of ``LENGTH`` bytes is represented by the smallest hash of the
   ``GRAM``-byte strings in it. Neighbouring strings mostly share it, so a text
   becomes a list of runs, one for about 85 bytes. Equal strings have equal
   representatives, so runs whose representative occurs once are done.
2. Runs that agree in all their bytes are repeated as a whole. This settles
   the inside of copied passages without looking at single strings.
3. For the rest, the edges of copies, one run of each kind is cut out of its
   text and sent to the task of its representative, which sorts the suffixes of
   its pieces and reads the repeated strings off neighbours.
   A representative with very many kinds is dealt to several tasks, whose
   distinct strings are then counted together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soundledger.llm.hashing import Rolling, U64, blocks, mix, utf8
from soundledger.llm.storage import small_side, stored
from soundledger.llm.suffix_array import suffix_array
from soundledger.sources.workspace import new_run_dir

LENGTH, GRAM = 200, 32
SPAN = LENGTH - GRAM + 1
_SPAN = T.StructType([T.StructField("from", T.IntegerType()), T.StructField("to", T.IntegerType())])
#: Runs of one representative that one task compares.
KINDS_PER_TASK = 10_000
#: Pieces whose suffixes are sorted together, unless one representative has more.
PIECES = 400
#: Strings of one text whose runs are found at once.
STRINGS = 1 << 18


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` neighbouring values, by the first of them."""
    n = len(values) - width + 1
    table = np.concatenate((values, np.full(-len(values) % width, U64(2**64 - 1)))).reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _recurring(grams: np.ndarray, smallest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a representative comes again within reach of one string: the
    positions of both."""
    pad = np.zeros(SPAN - 1, U64)
    most = ~_sliding_minimum(~np.concatenate((pad, smallest, pad)), SPAN)
    at = np.flatnonzero(grams == most)
    again = np.flatnonzero((grams[at[1:]] == grams[at[:-1]]) & (np.diff(at) <= SPAN))
    return at[again], at[again + 1]


def _parts(texts: pa.Array, strings: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts, a long text in parts that share no start of a string:
    (index of the first text, place of the part in it, bytes, starts)."""
    for first, data, start in blocks(texts):
        if len(start) > 2 or len(data) < strings + LENGTH:
            yield first, 0, data, start
        else:
            for at in range(0, len(data) - LENGTH + 1, strings):
                part = data[at:at + strings + LENGTH - 1]
                yield first, at, part, np.array([0, len(part)])


def _runs(batches: Iterator[pa.RecordBatch], strings: int = STRINGS) -> Iterator[pa.RecordBatch]:
    """(key, text) to the text's runs: representative, hash of all bytes, key,
    first start, number of starts, and whether the representative may occur more
    than once in the run, as in periodic text. A run may end where a part of a
    long text does; its other half has the same representative, so they meet again."""
    for batch in batches:
        for first, before, data, start in _parts(batch.column(1), strings):
            if len(data) < LENGTH:
                continue
            rolling = Rolling(data)
            grams = rolling.windows(GRAM)
            smallest = _sliding_minimum(grams, SPAN)
            doc = np.repeat(np.arange(len(start) - 1), np.diff(start))[:len(smallest)]
            inside = np.arange(len(smallest)) + LENGTH <= start[1:][doc]
            new = np.ones(len(smallest), bool)
            new[1:] = (smallest[1:] != smallest[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])
            at = np.flatnonzero(new)
            size = np.diff(np.append(at, len(smallest)))
            at, size = at[inside[at]], size[inside[at]]
            whole = rolling.spans(at, at + size - 1 + LENGTH)
            one, other = _recurring(grams, smallest)
            recurs = np.searchsorted(other, at + size + SPAN - 1) > np.searchsorted(one, at)
            keys = batch.column(0).take(pa.array(doc[at] + first))
            columns = [pa.array(smallest[at].view(np.int64)), pa.array(whole.view(np.int64)), keys,
                       pa.array((at - start[doc[at]] + before).astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(recurs)]
            yield pa.RecordBatch.from_arrays(columns, ["least", "whole", "key", "at", "size", "recurs"])


def _grouped(batches: Iterator[pa.RecordBatch], rows: int = PIECES) -> Iterator[pa.Table]:
    """Rows sorted by their first column, in tables that split no value of it."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        value = held.column(0).to_numpy()
        ends = np.flatnonzero(value[1:] != value[:-1]) + 1
        first = 0
        while len(ends) and ends[-1] - first >= rows:
            last = int(ends[np.searchsorted(ends, first + rows)])
            yield held.slice(first, last - first)
            first = last
        held = held.slice(first)
    if held is not None and len(held):
        yield held


def _in_suffix_order(data: np.ndarray, start: np.ndarray, at: np.ndarray, rolling: Rolling) -> np.ndarray:
    """Order the strings of LENGTH bytes that start at ``at`` so that equal ones
    are neighbours.

    The text is sorted as a sequence of words, each with the space behind it and
    named by its rank: no such word begins another, so this is the order of the
    bytes. A string that starts inside a word is placed by the rest of that word
    and the rank of the suffix after it."""
    first = np.union1d(np.flatnonzero(data == 0x20) + 1, start[:-1])
    first = first[first < len(data)]
    last = np.append(first[1:], len(data))
    whole = data.tobytes()
    words = [whole[i:j] for i, j in zip(first.tolist(), last.tolist())]
    names = {word: k for k, word in enumerate(sorted(set(words)), 1)}
    # A zero stands between the pieces.
    piece = np.searchsorted(start, first, "right") - 1
    place = np.arange(len(first)) + piece - piece[0]
    text = np.zeros(place[-1] + 2, np.int64)
    text[place] = [names[word] for word in words]
    rank = np.empty(len(text), np.int64)
    rank[suffix_array(text)] = np.arange(len(text))
    word = np.searchsorted(first, at, "right") - 1
    end = np.minimum(last[word], at + LENGTH)
    after = np.where(last[word] < at + LENGTH, rank[place[word] + 1], -1)
    return np.lexsort((after, rolling.spans(at, end)))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of text to (key, from, to, string, copies): repeated spans, and
    for dealt-out representatives each distinct string with one place."""
    for table in _grouped(batches):
        _, tasks, copies, key, at, piece = (c.combine_chunks() for c in table.columns)
        data, start = utf8(piece)
        rolling = Rolling(data)
        row = np.repeat(np.arange(len(table)), np.diff(start))
        inside = np.flatnonzero(np.arange(len(data)) + LENGTH <= start[1:][row])
        row = row[inside]
        place = inside - start[row] + at.to_numpy()[row]
        order = _in_suffix_order(data, start, inside, rolling)
        strings = rolling.spans(inside, inside + LENGTH)
        new = np.concatenate(([True], strings[order][1:] != strings[order][:-1]))
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        one = order[new]
        count = np.bincount(which, copies.to_numpy()[row]).astype(np.int64)
        covered = count[which] > 1
        other = row[1:] != row[:-1]
        starts = np.flatnonzero(covered & np.concatenate(([True], ~covered[:-1] | other)))
        ends = np.flatnonzero(covered & np.concatenate((~covered[1:] | other, [True])))
        dealt = one[tasks.to_numpy()[row[one]] > 1]
        none = np.zeros(len(starts), np.int64)
        yield pa.RecordBatch.from_arrays([
            key.take(pa.array(np.concatenate((row[starts], row[dealt])))),
            pa.array(np.concatenate((place[starts], place[dealt])).astype(np.int32)),
            pa.array((np.concatenate((place[ends], place[dealt])) + LENGTH).astype(np.int32)),
            pa.array(np.concatenate((none, strings[dealt].view(np.int64)))),
            pa.array(np.concatenate((none, count[which[dealt]]))),
        ], ["key", "from", "to", "string", "copies"])


def repeated_spans(texts: DataFrame, folder: str, kinds_per_task: int = KINDS_PER_TASK) -> DataFrame:
    """Spans (key, from, to) of the bytes to remove from ``texts`` (key, text).
    Spans may overlap; a key's spans cover exactly its repeated bytes. Rows with
    the same key must have the same text."""
    runs = stored(texts.where(F.octet_length("text") >= LENGTH).mapInArrow(
        _runs, "least long, whole long, key long, at int, size int, recurs boolean"), folder, "all_runs")
    several = (F.col("n") > 1) | F.col("again")
    sizes = [F.count(F.lit(1)).alias("n"), F.max("recurs").alias("again")]
    shared = runs.groupBy("least").agg(*sizes).where(several).select("least")
    runs = stored(runs.join(shared, "least"), folder, "runs")
    kinds = runs.groupBy("least", "whole", "size").agg(
        F.count(F.lit(1)).alias("copies"), F.max("recurs").alias("recurs"), F.min(F.struct("key", "at")).alias("one"))
    kinds = stored(kinds, folder, "kinds")
    copied = kinds.where("copies > 1").select("least", "whole", "size")
    spans = runs.join(copied, ["least", "whole", "size"]).select(
        "key", F.col("at").alias("from"), (F.col("at") + F.col("size") + (LENGTH - 1)).alias("to"))

    tasks = F.ceil(F.col("n") / kinds_per_task)
    pieces = kinds.join(kinds.groupBy("least").agg(*sizes).where(several), "least").select(
        "least", tasks.alias("tasks"), "copies", F.col("one.key").alias("key"), F.col("one.at").alias("at"), "size",
        F.pmod(F.xxhash64("whole"), tasks).alias("part"))
    pieces = small_side(stored(pieces, folder, "pieces"))
    text = F.substring(F.col("text").cast("binary"), F.col("at") + 1, F.col("size") + (LENGTH - 1))
    pieces = texts.join(pieces, "key").select("least", "tasks", "copies", "key", "at", text.alias("piece"), "part")
    found = pieces.repartition("least", "part").sortWithinPartitions("least", "part").drop("part").mapInArrow(
        _compare, "key long, from int, to int, string long, copies long")
    found = stored(found, folder, "found")
    dealt = found.where("copies > 0")
    again = dealt.groupBy("string").agg(F.count(F.lit(1)).alias("places")).where("places > 1").select("string")
    return (
        spans.unionByName(found.where("copies = 0").select("key", "from", "to"))
        .unionByName(dealt.join(again, "string").where("copies = 1").select("key", "from", "to"))
    )


def _cut(whole_characters: bool):
    """(carried, text, spans) to the text without its spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text, merged = (text.as_py() or "").encode(), []
                for i, j in sorted((s["from"], s["to"]) for s in spans.as_py() or ()):
                    if merged and i <= merged[-1][1]:
                        merged[-1][1] = max(j, merged[-1][1])
                    else:
                        merged.append([i, j])
                if whole_characters:
                    for span in merged:
                        while span[0] < span[1] and text[span[0]] & 0xC0 == 0x80:
                            span[0] += 1
                        while span[0] < span[1] < len(text) and text[span[1]] & 0xC0 == 0x80:
                            span[1] -= 1
                edges = [0, *(x for span in merged for x in span), len(text)]
                kept.append(b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2])))
                removed.append([{"from": i, "to": j} for i, j in merged])
            spans = pa.array(removed, pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), spans], ["carried", "kept", "removed"])

    return run


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                              whole_characters: bool = False) -> DataFrame:
    """Texts without their repeated bytes, one row per input row: (carried, kept
    binary, removed array of [from, to) in bytes, in order and apart). The struct
    ``carried`` has all columns but the text.

    A null text is empty. Texts of fewer than ``LENGTH`` bytes stay whole. Rows
    that repeat a text lose it in every copy, also under one id or none.
    ``whole_characters`` keeps a character of which only a part is repeated,
    so that what is left is text again.
    """
    folder = new_run_dir(docs.sparkSession, "repeated_passages")
    carried = F.struct(F.col(id_column), *[F.col(c) for c in docs.columns if c not in (id_column, text_column)])
    rows = docs.select(F.xxhash64(id_column, text_column).alias("key"), F.col(text_column).alias("text"), carried.alias("carried"))
    spans = repeated_spans(rows.select("key", "text"), folder)
    spans = spans.groupBy("key").agg(F.collect_set(F.struct("from", "to")).alias("spans"))
    rows = rows.join(spans, "key", "left").select("carried", "text", "spans")
    kind = T.StructType([rows.schema["carried"], T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(_SPAN))])
    return rows.mapInArrow(_cut(whole_characters), kind)


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of the ``documents`` table: sizes and a digest."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    cut = without_repeated_passages(documents)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["to"] - s["from"])
    return cut.select(
        "carried.doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
