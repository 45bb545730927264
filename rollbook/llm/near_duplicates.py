"""Near-duplicate documents by weighted minwise hashing with darts.

A document is the set of its runs of five words.  Each run owns a region of the
plane: its weight wide, time high.  Darts, placed by hashing the run, fall into
the region one after the other; the same run gets the same darts in every
document.  Each dart names one coordinate of the signature, and the earliest
dart at a coordinate stays.  Two documents agree at a coordinate with a
probability equal to their weighted Jaccard similarity.  A long document needs
few darts from each run and a short one many from few runs, so every document
costs about the same number of darts besides one look at each run.

Coordinates are joined in bands: documents that agree in all rows of a band
meet in a bucket.  In each bucket, every document is compared with a leader by
the exact similarity of the texts, and the groups are the connected components
of the confirmed pairs.  The document that meets most others leads: the original
of many edited copies joins them all at once, although the copies differ more
from each other.  Where a bucket still holds several groups, its documents are
compared with those of other groups that share one of their rarest runs.  Two
documents without such a run in common cannot be similar enough, so no link is
lost, and a copy with many edits is not compared with every other copy.  Texts
that are equal are folded into one before any of this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from rollbook.llm.tables import documents, split_by_keys
from rollbook.operators.components import connected_components
from rollbook.session import limit_python_batches
from rollbook.sources.scratch import saved

WORDS = 5
SIMILARITY = 0.8
# 24 bands of 5 rows: two texts with similarity 0.8 share a bucket with probability 0.9999.
BANDS, ROWS = 24, 5
COORDINATES = BANDS * ROWS
# Darts thrown at each document, in expectation; leaves a coordinate empty in one document of twenty.
DARTS = COORDINATES * (np.log(COORDINATES) + 3)
# Characters of text looked at together.
CHARS_TOGETHER = 250_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_ELEMENT_BITS = np.uint64(44)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_runs(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``words`` words in each text, as (text number, 44-bit hash), sorted.

    Words are separated by white space and compared in lower case.  A shorter
    text is one run of all its words; a text without words has none.
    """
    plain = [" ".join(t.lower().split()).encode("utf-8", "replace") for t in texts]
    buffer = np.frombuffer(b" ".join(plain) + b" ", dtype=np.uint8)
    sums = np.zeros(len(buffer) + 1, dtype=np.uint64)
    np.cumsum(buffer * _powers(_BASE, len(buffer)), out=sums[1:], dtype=np.uint64)
    ends = np.flatnonzero(buffer == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    text_ends = np.cumsum([len(p) + 1 for p in plain]) - 1
    owner = np.searchsorted(text_ends, ends)
    real = ends > starts
    starts, ends, owner = starts[real], ends[real], owner[real]
    count = np.bincount(owner, minlength=len(texts))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    size = np.minimum(words, count)[owner]
    first = np.flatnonzero(place + size <= count[owner])
    last = first + size[first] - 1
    hashes = (sums[ends[last]] - sums[starts[first]]) * _powers(_BASE_INVERSE, len(buffer))[starts[first]]
    keys = (owner[first].astype(np.uint64) << _ELEMENT_BITS) | (_mixed(hashes) >> (np.uint64(64) - _ELEMENT_BITS))
    keys = np.unique(keys)
    return (keys >> _ELEMENT_BITS).astype(np.int64), keys & ((np.uint64(1) << _ELEMENT_BITS) - np.uint64(1))


def dart_signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Signatures (count x COORDINATES) of weighted sets given as (owner, element, weight) rows.

    The plane over an element is cut into strips of width 1, 1, 2, 4 and so on.
    In each strip darts fall at random times, as often as the strip is wide; a
    dart counts if it hits below the element's weight.
    """
    last = DARTS / np.maximum(np.bincount(owner, weights=weights, minlength=count), 1e-9)
    out = np.full(count * COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    low, width, strip = 0.0, 1.0, 0
    while len(owner):
        at, seed, weight = owner, _mixed(elements * np.uint64(64) + np.uint64(strip)), weights
        time = np.zeros(len(at))
        while len(at):
            seed = _mixed(seed + _BASE)
            time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / width
            near = time < last[at]
            at, seed, weight, time = at[near], seed[near], weight[near], time[near]
            dart = _mixed(seed)
            hit = low + width * ((dart & np.uint64(0xFFFF)).astype(np.float64) / 65536) < weight
            place = at * COORDINATES + ((dart >> np.uint64(16)) % np.uint64(COORDINATES)).astype(np.int64)
            order = (time / last[at] * 2.0**32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(out, place[hit], (order | (dart >> np.uint64(32)))[hit])
        low, width, strip = low + width, max(1.0, low + width), strip + 1
        more = weights > low
        owner, elements, weights = owner[more], elements[more], weights[more]
    return (out & np.uint64(0xFFFFFFFF)).reshape(count, COORDINATES)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    rows = signatures.reshape(len(signatures), BANDS, ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signatures), 1))
    for r in range(ROWS):
        keys = _mixed(keys * _BASE + rows[:, :, r])
    return keys.view(np.int64)


def _groups_by_length(texts: list[str]) -> Iterator[slice]:
    start = chars = 0
    for i, text in enumerate(texts):
        chars += len(text)
        if chars >= CHARS_TOGETHER:
            yield slice(start, i + 1)
            start, chars = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


@F.pandas_udf(ArrayType(LongType()))
def _bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Band keys of each text; null where the text has no words."""
    for column in batches:
        texts = column.fillna("").tolist()
        out: list = []
        for part in _groups_by_length(texts):
            count = part.stop - part.start
            owner, elements = word_runs(texts[part])
            keys = band_keys(dart_signatures(owner, elements, np.ones(len(owner)), count))
            some = np.bincount(owner, minlength=count) > 0
            out += [k if s else None for k, s in zip(keys, some)]
        yield pd.Series(out, dtype=object)


@F.pandas_udf(DoubleType())
def _similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Jaccard similarity of the word runs of two texts."""
    for one, other in batches:
        out = []
        for a, b in zip(one, other):
            owner, runs = word_runs([a, b])
            both = len(runs) - len(np.unique(runs))
            out.append(both / max(1, len(runs) - both))
        yield pd.Series(out, dtype=float)


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    return (pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")
            .where(_similarity("text_a", "text_b") >= SIMILARITY).select("a", "b"))


@F.pandas_udf(ArrayType(LongType()))
def _runs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Hashes of the distinct word runs of each text."""
    for column in batches:
        texts = column.tolist()
        out: list = []
        for part in _groups_by_length(texts):
            owner, runs = word_runs(texts[part])
            out += np.split(runs.view(np.int64), np.cumsum(np.bincount(owner, minlength=part.stop - part.start))[:-1])
        yield pd.Series(out, dtype=object)


def _least_shared(one: Column, other: Column) -> Column:
    """Runs that two documents with so many runs have in common if they are similar enough."""
    return (one + other) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6


def _pairs_with_rare_runs(waiting: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs (a, b) of different groups that can be similar.

    Each document's runs are put in one order for all, the rarest first.  The first run that two documents
    share must leave enough runs after it in both.  So only the first runs of a document are joined, and
    those are rare unless it is much like many others.  These are mostly in one group, which is not joined with itself.
    """
    runs = saved(texts.join(waiting.select(F.col("first").alias("doc")), "doc", "left_semi")
                 .select("doc", F.xxhash64("text").alias("copy"), _runs("text").alias("runs")), "word-runs").dropDuplicates(["doc", "copy"])
    sizes = runs.groupBy(F.col("doc").alias("first")).agg(F.min(F.size("runs")).alias("size"))
    shortest = waiting.join(sizes, "first").groupBy("bucket").agg(F.min("size").alias("least"))
    docs = waiting.join(shortest, "bucket").groupBy(F.col("first").alias("doc"), "group").agg(F.min("least").alias("least"))
    held = runs.join(docs, "doc").select("doc", "copy", "group", "least", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    shared = held.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ordered = (held.join(shared, "run").groupBy("doc", "copy", "group", "least", "size")
               .agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("runs")))
    spare = F.col("size") - F.ceil(_least_shared(F.col("size"), F.greatest("least", F.col("size") * SIMILARITY)))
    # Runs that no other document has come before all these.
    looked_at = F.greatest(F.lit(0), spare + 1 - F.col("size") + F.size("runs")).cast("int")
    first = saved(ordered.select("doc", "group", "size", F.size("runs").alias("count"), F.posexplode(F.slice("runs", F.lit(1), looked_at)))
                  .select("doc", "group", "size", (F.col("count") - F.col("pos")).alias("left"), "col.run"), "rare-runs")
    largest = (first.groupBy("run", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("run")
               .agg(F.max(F.struct("n", "group")).alias("l"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
               .select("run", F.col("l.group").alias("largest")))
    others = first.join(largest, "run").where("group <> largest").select("run", *[F.col(c).alias(f"other_{c}") for c in first.columns[:-1]])
    return (first.join(others, "run")
            .where((F.col("group") != F.col("other_group"))
                   & (F.least("left", "other_left") >= _least_shared(F.col("size"), F.col("other_size"))))
            .select(F.greatest("doc", "other_doc").alias("a"), F.least("doc", "other_doc").alias("b")).distinct())


def _joined_groups(waiting: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, root) for the documents that are similar to another one in a bucket, directly or through others.

    ``waiting`` has a row (bucket, first, met) for each document in each of its buckets.  A bucket
    whose documents are all in one group after they were compared with its leader is done.
    """
    order = F.struct("met", F.xxhash64("first").alias("o"), F.col("first").alias("leader"))
    leaders = waiting.groupBy("bucket").agg(F.max(order).alias("l")).select("bucket", "l.leader")
    pairs = (waiting.join(leaders, "bucket").where("first <> leader")
             .select(F.greatest("first", "leader").alias("a"), F.least("first", "leader").alias("b")).distinct())
    roots = connected_components(_similar(saved(pairs, "pairs"), texts))
    rest = (waiting.join(leaders.select("bucket", F.col("leader").alias("first")), ["bucket", "first"], "left_anti")
            .join(roots, F.col("first") == F.col("node"), "left").select("bucket", "first", F.coalesce("root", "first").alias("group")))
    mixed = rest.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    rest = saved(rest.join(mixed, "bucket", "left_semi"), "buckets")
    if rest.isEmpty():
        return roots
    links = _similar(saved(_pairs_with_rare_runs(rest, texts), "pairs"), texts)
    return connected_components(links.unionByName(roots.toDF("a", "b")))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, group_id) for every document; group_id is the smallest key of its group.

    Equal texts are always in one group.  A null text is like no other, and a
    text without words only like equal ones.  Rows that repeat a key stay, with
    the group of their key's smallest text.
    """
    limit_python_batches(docs.sparkSession)
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))
    looked = saved(texts.select("doc", F.unhex(F.md5("text")).alias("copy"), _bands("text").alias("bands")), "signatures")
    distinct = looked.groupBy("copy").agg(F.min("doc").alias("first"), F.first("bands").alias("bands"))
    placed = distinct.select("first", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    together = saved(placed.join(shared, "bucket"), "buckets")
    meeting = saved(together.groupBy("first").agg(F.sum("n").alias("met")), "meeting")
    possible, _ = split_by_keys(texts, "doc", meeting)
    needed = saved(possible.join(meeting, F.col("doc") == F.col("first"), "left_semi"), "texts")
    roots = _joined_groups(together.join(meeting, "first").select("bucket", "first", "met"), needed)
    copies = distinct.select("copy", "first").join(roots, F.col("first") == F.col("node"), "left")\
        .select("copy", F.coalesce("root", "first").alias("group_id"))
    found = looked.select("doc", "copy").join(copies, "copy").groupBy("doc").agg(F.min("group_id").alias("group_id"))
    return docs.select(F.col(key).alias("doc")).join(found, "doc", "left")\
        .select(F.col("doc").alias(key), F.coalesce("group_id", "doc").alias("group_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document: doc_id, group_id."""
    return near_duplicate_groups(documents(spark, base_dir).select("doc_id", "text"))
