"""Removal of passages that repeat across documents, by sliding runs of sentences.

Every text is cut into sentences, and these into parts after words that stand
out by their hash among their neighbours.  So equal passages are cut at equal
words, wherever in a sentence they begin.  From each part, the shortest run of
consecutive parts with at least ``MIN_WORDS`` words is hashed, once going
forward and once going back, so that a repeated passage of twice that length is
always found.  The hashes of all documents are joined: the document with the
smallest key keeps a run, and the others lose every part that such a run covers.
Later copies within one document go as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from xxhash import xxh64_intdigest

from rollbook.llm.tables import documents, split_by_keys
from rollbook.session import limit_python_batches
from rollbook.sources.scratch import saved

MIN_WORDS = 25
# Of so many words in a row, the one with the smallest hash ends a part.  A start, a run and its end
# need at most MIN_WORDS + 3 * CUT_WORDS words, which is less than twice MIN_WORDS.
CUT_WORDS = 8

_SPACE = np.array([chr(c).isspace() for c in range(0x3002)])
_ENDS_SENTENCE = np.array([ord(c) for c in ".!?"], dtype=np.uint32)


def parts(text: str) -> tuple[list[int], list[int], list[int], list[int]]:
    """Starts and ends in characters, word counts and sentence numbers of the parts of a text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    space = np.concatenate([[True], _SPACE[np.minimum(codes, len(_SPACE) - 1)], [True]])
    borders = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = borders[::2], borders[1::2]
    if not len(starts):
        return [], [], [], []
    lines = np.cumsum(codes == 10)
    new_sentence = np.ones(len(starts), dtype=bool)
    new_sentence[1:] = np.isin(codes[ends[:-1] - 1], _ENDS_SENTENCE) | (lines[starts[1:]] > lines[starts[:-1]])
    new_part = new_sentence.copy()
    if len(starts) > CUT_WORDS:
        letters = codes.astype(np.uint64)
        hashes = np.add.reduceat(letters * letters * letters, borders)[::2] if ends[-1] < len(codes) else \
            np.add.reduceat(letters * letters * letters, borders[:-1])[::2]
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
        last = np.lib.stride_tricks.sliding_window_view(hashes, CUT_WORDS).argmin(axis=1) + np.arange(len(starts) - CUT_WORDS + 1)
        new_part[last[last + 1 < len(starts)] + 1] = True
    first = np.flatnonzero(new_part)
    after = np.append(first[1:], len(starts))
    return starts[first].tolist(), ends[after - 1].tolist(), (after - first).tolist(), np.cumsum(new_sentence)[first].tolist()


def part_runs(starts: list[int], ends: list[int], words: list[int]) -> Iterator[tuple[int, int]]:
    """(first, last) part of the shortest long-enough run from each part, forward and back."""
    count, last, total = len(starts), -1, 0
    shortest_end, previous = [], None
    for first in range(count):  # the end only moves forward
        while total < MIN_WORDS and last + 1 < count:
            last += 1
            total += words[last]
        if total < MIN_WORDS:
            break
        shortest_end.append(last)
        yield first, last
        total -= words[first]
    first = 0
    for last in range(shortest_end[0] if shortest_end else count, count):
        while first + 1 < len(shortest_end) and shortest_end[first + 1] <= last:
            first += 1
        if shortest_end[first] != last and (first, last) != previous:
            yield first, last
        previous = (first, last)


def run_hashes(text: str) -> tuple[list[int], list[int], list[int], list[tuple[int, int]]]:
    """Starts and sentence numbers of the parts, signed 64-bit run hashes, and the parts of each run."""
    starts, ends, words, sentences = parts(text)
    runs = list(part_runs(starts, ends, words))
    hashes = [xxh64_intdigest(text[starts[a]:ends[b]].encode("utf-8", "replace")) - (1 << 63) for a, b in runs]
    return starts, sentences, hashes, runs


@F.pandas_udf(ArrayType(LongType()))
def _runs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        # Arrays take a fraction of the memory of lists, and a batch may hold millions of runs.
        yield pd.Series([np.array(list(set(run_hashes(t)[2])) if t else [], dtype=np.int64) for t in texts], dtype=object)


def without_runs(text: str, gone: set[int]) -> tuple[str, int]:
    """The text without the parts that a run in ``gone``, or a run met earlier in the text, covers.

    Also returns the number of sentences that lost a part or all.
    """
    starts, sentences, hashes, runs = run_hashes(text)
    met: dict[int, int] = {}
    covered: set[int] = set()
    for value, (first, last) in sorted(zip(hashes, runs), key=lambda r: r[1]):
        if value in gone or met.setdefault(value, last) < first:
            covered.update(range(first, last + 1))
    if not covered:
        return text, 0
    borders = [*starts, len(text)]
    borders[0] = 0
    return "".join(text[borders[i]:borders[i + 1]] for i in range(len(starts)) if i not in covered).rstrip(), len({sentences[i] for i in covered})


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages taken out of ``text``, and ``removed_sentences``.

    All rows and other columns stay.  A null text stays null, and a document
    that repeated another in full has an empty text.  Rows with the same key
    count as one document.
    """
    limit_python_batches(docs.sparkSession)
    runs = saved(docs.where(F.col(text).isNotNull())
                 .select(F.col(key).alias("_doc"), F.explode(_runs(text)).alias("_run")), "runs")
    shared = (runs.groupBy("_run").agg(F.min("_doc").alias("first"), F.max("_doc").alias("last"))
              .where("first < last").select("_run", "first"))
    gone = saved(runs.join(shared, "_run").where("_doc > first").groupBy("_doc").agg(F.collect_set("_run").alias("_gone")), "gone")

    @F.pandas_udf("text string, removed int")
    def cleaned(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, lists in batches:
            rows = [(t, 0) if not t else without_runs(t, set() if g is None else set(g.tolist())) for t, g in zip(texts, lists)]
            yield pd.DataFrame(rows, columns=["text", "removed"])

    cleaned = cleaned.asNondeterministic()  # or a filter on the result would clean every text once more
    kept = [c for c in docs.columns if c.lower() != "removed_sentences"]
    # Most documents lose nothing and need not travel to the list of runs.
    changed, unchanged = split_by_keys(docs.select(*kept), key, gone)
    joined = changed.join(gone, F.col(key) == F.col("_doc"), "left").drop("_doc").unionByName(
        unchanged.withColumn("_gone", F.lit(None).cast("array<long>")))
    out = joined.select(*[F.col(f"`{c}`") for c in kept], cleaned(F.col(text), "_gone").alias("_cleaned"))
    return out.select(*[F.col("_cleaned.text").alias(c) if c == text else F.col(f"`{c}`") for c in kept],
                      F.col("_cleaned.removed").alias("removed_sentences"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds."""
    return remove_repeated_passages(documents(spark, base_dir).select("doc_id", "text"))
