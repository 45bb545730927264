"""Ranked lexical search of a set of items in all documents.

Every document is reduced to the terms that the items use.  With its terms in
order of frequency, documents that begin alike share a path in a tree (an
FP-tree).  The rarest term comes first: below a branch no document holds a rarer
one, which keeps most items out of it.  For each node the tree knows how often
any document below it uses a term at most, and how short the shortest is.  That
bounds the scores of all documents below.  The search goes down the tree depth
first, the most promising branch first, and an item leaves a branch that cannot
hold any of its best documents.

Each task searches trees of its own documents, a bounded number at a time, and
keeps the best of each item from one tree to the next.  Scores are whole
numbers, so every split of the documents gives the same result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.tables import documents
from rollbook.sources.scratch import saved

BEST = 10
# Length of the item texts whose terms are counted in one pass over the documents; a longer set takes several.
CHARS_TOGETHER = 4_000_000
# Items searched in one tree, and the length of their texts.  Both bound the matrix of weights.
ITEMS_TOGETHER = 500
TREE_CHARS = 200_000
# Entries of the matrix that holds a tree's documents, which bounds their number.
CELLS = 8_000_000
# Documents of a branch that are scored at once instead of being divided further.
LEAF = 64

# Digits, letters and everything beyond ASCII belong to terms; of the letters only A to Z change their case.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms(text: str | bytes) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    raw = text.encode() if isinstance(text, str) else text
    return raw.translate(_TERM_BYTES).split()


@dataclass
class Items:
    """Items that are searched together, with the weights of their terms, rarest term first."""

    ids: list[int]
    weights: np.ndarray   # terms x items: weight times the term's repeats in the item
    column: np.ndarray    # of each term number in ``weights``, -1 for terms of other items

    def factors(self, often: np.ndarray, short: np.ndarray) -> np.ndarray:
        """(1000000000 * tf) div (1000 * tf + 8 * m) for rows of term counts."""
        often = often.astype(np.int64)
        return (1_000_000_000 * often // (1000 * often + 8 * short[:, None])).astype(self.weights.dtype)

    def scores(self, often: np.ndarray, short: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Scores of the items ``own`` (rows x items)."""
        return self.factors(often, short) @ (self.weights if len(own) == len(self.ids) else self.weights[:, own])


class BestDocuments:
    """The best documents found so far for each item; equal scores go to the smaller document id."""

    def __init__(self, items: Items, count: int):
        self.count = count
        self.scores = np.zeros((len(items.ids), count), dtype=items.weights.dtype)
        self.docs = np.full((len(items.ids), count), np.iinfo(np.int64).max)
        self.least = np.ones(len(items.ids))  # the score that a document needs to enter

    def add(self, docs: np.ndarray, scores: np.ndarray, own: np.ndarray) -> None:
        """Take in documents with their scores (documents x items) for the items ``own``."""
        enters = scores >= self.least[own]
        for place in np.flatnonzero(enters.any(axis=0)):
            item, good = own[place], enters[:, place]
            values, names = np.append(self.scores[item], scores[good, place]), np.append(self.docs[item], docs[good])
            order = np.lexsort((names, -values))[:self.count]
            self.scores[item], self.docs[item] = values[order], names[order]
            self.least[item] = max(1, values[order[-1]])


def search_tree(items: Items, docs: np.ndarray, short: np.ndarray, starts: np.ndarray, columns: np.ndarray, often: np.ndarray,
                best: BestDocuments) -> int:
    """Find the items' best documents in one tree; returns how many documents were scored.

    Document i has the entries ``starts[i]:starts[i + 1]`` of ``columns``, rising, and of ``often``, its term counts.
    """
    # In the order of their terms, the documents below any node are neighbours.
    paths = [columns[a:b].astype(">i4").tobytes() for a, b in zip(starts, starts[1:])]
    order = np.array(sorted(range(len(paths)), key=paths.__getitem__), dtype=np.int64)
    lengths = np.diff(starts)[order]
    docs, short = docs[order], short[order]
    table = np.zeros((len(order), len(items.weights)), dtype=np.int32)
    path = np.full((len(order), int(lengths.max(initial=0)) + 1), -1, dtype=np.int32)
    at = np.repeat(starts[:-1][order] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    row = np.repeat(np.arange(len(order)), lengths)
    table[row, columns[at]] = often[at]
    path[row, at - np.repeat(starts[:-1][order], lengths)] = columns[at]
    scored = 0
    # Branches still to visit: first and last document, depth, and the items that may find something there with their bounds.
    everything = np.arange(len(items.ids))
    waiting = [(0, len(order), 0, everything, np.full(len(everything), np.inf))]
    while waiting:
        first, last, depth, own, bound = waiting.pop()
        own = own[bound >= best.least[own]]
        if not len(own):
            continue
        # Go down while all documents share the next term.
        while last - first > LEAF and path[first, depth] == path[last - 1, depth] != -1:
            depth += 1
        if last - first <= LEAF or path[last - 1, depth] == -1:
            best.add(docs[first:last], items.scores(table[first:last], short[first:last], own), own)
            scored += (last - first) * len(own)
            continue
        cuts = np.append(0, np.flatnonzero(np.diff(path[first:last, depth])) + 1)
        ends = np.append(cuts[1:], last - first)
        bounds = items.scores(np.maximum.reduceat(table[first:last], cuts), np.minimum.reduceat(short[first:last], cuts), own)
        for child in np.argsort((bounds - best.least[own]).max(axis=1)):
            waiting.append((first + cuts[child], first + ends[child], depth + 1, own, bounds[child]))
    return scored


def _restricted(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """id, length in terms, and number and count of each term that the items use, for documents with any term."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        for batch in batches:
            lengths, numbers, counts = [], [], []
            for raw in batch.column("text"):
                found = terms(raw.as_py())
                often = Counter(found)
                shared = vocabulary.keys() & often.keys()
                lengths.append(len(found))
                numbers.append([vocabulary[t] for t in shared])
                counts.append([often[t] for t in shared])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lengths, pa.int64()), pa.array(numbers, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int32()))], ["id", "length", "terms", "counts"])

    texts = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).cast("long").alias("id"), F.encode(text, "UTF-8").alias("text"))
    return texts.mapInArrow(counted, "id long, length long, terms array<int>, counts array<int>").where("length > 0")


def _items(texts: dict[int, Counter], vocabulary: dict[bytes, int], held: np.ndarray, count: int) -> Items:
    """The items with their weights.  ``held``: documents that hold each term, of ``count`` documents."""
    numbers = np.array(sorted({vocabulary[t] for own in texts.values() for t in own}), dtype=np.int64)
    numbers = numbers[np.argsort(held[numbers], kind="stable")]
    column = np.full(len(vocabulary), -1, dtype=np.int32)
    column[numbers] = np.arange(len(numbers))
    weights = np.zeros((len(numbers), len(texts)))
    for item, own in enumerate(texts.values()):
        for term, repeats in own.items():
            number = vocabulary[term]
            weights[column[number], item] = repeats * floor(1000 * log((2 * count + 2) / (2 * int(held[number]) + 1)))
    # A term adds less than a million times its weight.  Doubles multiply faster, and are exact up to 2**53.
    exact = weights.sum(axis=0).max(initial=0) * 1e6 < 2**53
    return Items(list(texts), weights if exact else weights.astype(np.int64), column)


def _together(texts: dict[int, Counter]) -> Iterator[dict[int, Counter]]:
    """The items in parts that one tree can serve."""
    part, chars = {}, 0
    for item, own in texts.items():
        length = sum(map(len, own))
        if part and (len(part) == ITEMS_TOGETHER or chars + length > TREE_CHARS):
            yield part
            part, chars = {}, 0
        part[item] = own
        chars += length
    yield part


def _searched(vectors: DataFrame, parts: list[Items], count: int, length: int, best_of_each: int) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(parts)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = shared.value
        found = [BestDocuments(items, best_of_each) for items in parts]
        for batch in batches:
            for items, best in zip(parts, found):
                together = max(LEAF, CELLS // max(1, len(items.weights)))
                for start in range(0, batch.num_rows, together):
                    part = batch.slice(start, together)
                    numbers = part.column("terms")
                    document = np.repeat(np.arange(part.num_rows), numbers.value_lengths().to_numpy())
                    columns, often = items.column[numbers.flatten().to_numpy()], part.column("counts").flatten().to_numpy()
                    # Each document's terms in the order of the tree, without those of other items.
                    order = np.lexsort((columns, document))
                    order = order[columns[order] >= 0]
                    starts = np.searchsorted(document[order], np.arange(part.num_rows + 1))
                    short = 25 + 75 * part.column("length").to_numpy() * count // length
                    search_tree(items, part.column("id").to_numpy(), short, starts, columns[order], often[order], best)
        for items, best in zip(parts, found):
            item, place = np.nonzero(best.scores)
            yield pa.RecordBatch.from_pydict({"item": np.array(items.ids, dtype=np.int64)[item], "doc": best.docs[item, place],
                                              "score": best.scores[item, place].astype(np.int64)})

    return vectors.mapInArrow(searched, "item long, doc long, score long")


def best_documents(items: DataFrame, docs: DataFrame, item_key: str = "item_id", doc_key: str = "doc_id", text: str = "text",
                   count: int = BEST) -> DataFrame:
    """The ``count`` documents with the highest scores for each item: item_id, rank, doc_id, score.

    A term counts more the fewer documents hold it, and with every further occurrence a little less; long documents need more
    occurrences.  Equal scores are ranked by document id; documents with score 0 are left out.

    A null text has no terms and is found by nothing.  An item stored several times, also with different texts, is searched
    once, with the terms of its different texts together.  A document stored several times counts and is ranked several times.
    Rows whose key is null take no part.  Empty tables give an empty result.
    """
    spark = docs.sparkSession
    texts = items.where(F.col(item_key).isNotNull() & F.col(text).isNotNull())\
        .select(F.col(item_key).cast("long").alias("item"), F.col(text).alias("text")).distinct()
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = chars // CHARS_TOGETHER + 1
    found = None
    for number in range(passes):
        own: dict[int, Counter] = {}
        for item, words in texts.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).toLocalIterator():
            own.setdefault(item, Counter()).update(terms(words))
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*own.values())))}
        vectors = saved(_restricted(docs, doc_key, text, vocabulary), "item-terms")
        number_of_docs, length = vectors.agg(F.count(F.lit(1)), F.sum("length")).first()
        held = np.zeros(len(vocabulary), dtype=np.int64)
        for term, holders in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            held[term] = holders
        parts = [_items(part, vocabulary, held, number_of_docs) for part in _together(own)]
        part = _searched(vectors, parts, number_of_docs, length, count)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)\
        .select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(spark.read.parquet(f"{base_dir}/benchmark.parquet"), documents(spark, base_dir))
