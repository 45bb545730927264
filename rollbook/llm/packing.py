"""Packing of documents into training sequences without padding.

A document's token ids are cut into pieces whose lengths are powers of two: as
many of the full length as fit, then the binary decomposition of the rest,
longest first.  Each piece is a sequence of its own, so no sequence mixes two
documents and none needs padding.  Training batches take sequences of one
``bucket`` (the power of two) at a time, all equally long.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm.tables import documents
from rollbook.llm.tokenizer_files import read_json, tokenizer_path
from rollbook.session import limit_python_batches

VOCABULARY_FILE = "word_bpe_49k.json"
MAX_TOKENS = 2_048
END_OF_DOCUMENT = 1

# Chunks of text remembered by a worker, characters looked at together, and ids given back together.  All bound memory only.
CHUNKS_KEPT = 300_000
CHARS_TOGETHER = 1_000_000
IDS_TOGETHER = 500_000


def binary_lengths(tokens: int, longest: int = MAX_TOKENS) -> list[int]:
    """Lengths of a document's pieces: full sequences, then the powers of two that make up the rest."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


class ChunkEncoder:
    """Token ids of whole texts from a vocabulary that lower-cases and drops white space.

    White space always ends a token there, so ids are looked up chunk by chunk
    and only chunks not met before go through the tokenizer.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.ends_word[number] = token.endswith("</w>")
        self.known: dict[str, bytes] = {"": b""}
        self.words: dict[str, bytes] = {}

    def _learn(self, chunks: set[str]) -> None:
        new = {}
        for chunk in chunks:
            if chunk not in self.known:
                # A full stop or comma after a letter is a token of its own.
                cut = len(chunk) - (len(chunk) > 1 and chunk[-1] in ".," and chunk[-2].lower()[-1].isalpha())
                word = chunk[:cut]
                new[chunk] = (word.lower() if word.isascii() else word, chunk[cut:])
        if len(self.words) > CHUNKS_KEPT:
            self.words.clear()
        self.words[""] = b""
        open_words = [w for w in {w for pair in new.values() for w in pair} if w not in self.words]
        self._learn_letters([w for w in open_words if w.isalpha() and w.lower().isalpha()])
        open_words = [w for w in open_words if w not in self.words]
        found = self.tokenizer.encode_batch_fast(open_words, add_special_tokens=False)
        self.words.update(zip(open_words, (array("I", e.ids).tobytes() for e in found)))
        for chunk, (word, mark) in new.items():
            self.known[chunk] = self.words[word] + self.words[mark]

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters only as one text.  Each ends with a token that only ends words."""
        for start in range(0, len(words), 5_000):
            part = words[start:start + 5_000]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, dtype="<u4")
            borders = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(borders) == len(part):
                raw = ids.tobytes()
                self.words.update((w, raw[4 * a:4 * b]) for w, a, b in zip(part, [0, *borders], borders))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text, as bytes."""
        waiting: list[list] = []
        chars = 0
        for text in texts:
            parts: list = []
            start = 0
            while start < len(text) or not parts:
                cut = text.find(" ", start + CHARS_TOGETHER)
                segment = text[start:cut] if cut >= 0 else text[start:]
                start += len(segment) or 1
                parts.append(segment.replace("\n", " ").split(" "))
                chars += len(segment)
                if chars >= CHARS_TOGETHER:
                    done = self._encoded([*waiting, parts])
                    yield from done[:-1]
                    waiting, parts, chars = [], [done[-1]], 0
            waiting.append(parts)
        yield from self._encoded(waiting)

    def _encoded(self, texts: list[list]) -> list[bytes]:
        if len(self.known) > CHUNKS_KEPT:
            self.known = {"": b""}
        self._learn({c for parts in texts for p in parts if not isinstance(p, bytes) for c in p})
        known = self.known.__getitem__
        return [b"".join(p if isinstance(p, bytes) else b"".join(map(known, p)) for p in parts) for parts in texts]


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
    return ChunkEncoder(vocabulary)


def pack(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """One row for each piece of every document.

    Columns: the document's key, ``start`` (its ids before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``doc_tokens`` (with the closing id), ``sequence_id``, ``offset`` in the
    sequence (always 0), ``bucket`` and, on request, ``input_ids``.  A null or
    empty text is one piece with the closing id alone.  Repeated rows are packed
    once each, under sequence ids of their own.
    """
    limit_python_batches(docs.sparkSession)
    source = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    end = array("I", [END_OF_DOCUMENT]).tobytes()

    def placed(keys: pa.Array, documents: list[tuple[int, bytes]]) -> pa.RecordBatch:
        rows, lengths, starts, sums, totals = [], [], [], [], []
        for row, ids in documents:
            raw = memoryview(ids)
            start, total = 0, len(raw) // 4
            for length in binary_lengths(total):
                rows.append(row)
                lengths.append(length)
                starts.append(start)
                sums.append(zlib.crc32(raw[4 * start:4 * (start + length)]))
                totals.append(total)
                start += length
        columns = {"_key": keys.take(pa.array(rows)), "start": pa.array(starts, pa.int64()),
                   "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64()),
                   "doc_tokens": pa.array(totals, pa.int64())}
        if with_ids:
            borders = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            flat = np.frombuffer(b"".join(ids for _, ids in documents), dtype="<i4")
            columns["input_ids"] = pa.ListArray.from_arrays(pa.array(borders), pa.array(flat))
        return pa.RecordBatch.from_pydict(columns)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            waiting, size = [], 0
            for row, body in enumerate(encoder.encode(text.as_py() for text in batch.column(1))):
                waiting.append((row, body + end))
                size += len(body) // 4 + 1
                if size >= IDS_TOGETHER:
                    yield placed(batch.column(0), waiting)
                    waiting, size = [], 0
            if waiting:
                yield placed(batch.column(0), waiting)

    kind = source.schema["_key"].dataType.simpleString()
    schema = f"_key {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", input_ids array<int>" * with_ids
    out = source.mapInArrow(pieces, schema)
    return out.select(F.col("_key").alias(key), "start", "length", "ids_crc32", "doc_tokens",
                      F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
                      F.log2("length").cast("int").alias("bucket"), *(["input_ids"] if with_ids else []))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's tokens went, with checksums instead of the ids."""
    vocabulary = read_json(tokenizer_path(VOCABULARY_FILE, tokenizer_dir))
    return pack(documents(spark, base_dir), vocabulary, with_ids=False)
