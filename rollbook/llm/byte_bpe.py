"""Byte-level BPE encoding and decoding by replaying the merges over a vocabulary of words.

Texts are cut into words by the tokenizer's split pattern.  Each Python worker
collects the words it has not met before, lays all of them out as one long
chain of byte tokens, and keeps an inverted index from a mergeable pair's rank
to the chain positions where that pair stands.  Merges are applied in rank
order to every position in the index, and only the two neighbours of a merged
pair are looked at again.  The ids of a chunk, a word with the marks around it,
are remembered, so a chunk that occurs a million times is merged once.

The result equals that of the tiktoken library with the same ranks and pattern.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.tables import documents
from rollbook.llm.tokenizer_files import read_ranks, tokenizer_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Chunks remembered by a worker, and characters of text looked at together.  Both
# bound memory only; the ids are the same for any value.
CHUNKS_KEPT = 600_000
CHARS_TOGETHER = 1_000_000

# Between a letter and a space before a letter, the pattern always ends a word.
_SAFE_CUT = regex.compile(r"(?<=\p{L}) (?=\p{L})")
_LOOSE = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.words = regex.compile(pattern)
        self.size = max(ranks.values()) + 1
        self.bytes_of = [b""] * self.size
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        # Every way to make a token from two others; the pair's rank is the token's.
        self.pairs = {ranks[token[:i]] * self.size + ranks[token[i:]]: rank for token, rank in ranks.items()
                      for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        # Ranks of the pairs of single bytes; number 256 stands for the gap between words.
        self.first_ranks = np.full((257, 257), -1, dtype=np.int32)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.first_ranks[token[0], token[1]] = rank
        self.known: dict[str, bytes] = {}  # by chunk
        self.merged: dict[str, bytes] = {}  # by word

    def replay(self, words: list[bytes]) -> list[array]:
        """Token ids of each word, all words merged together in rank order."""
        size, pair_rank = self.size, self.pairs.get
        none = size * size  # makes no mergeable pair with any token
        ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64)
        raw = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", dtype=np.uint8).astype(np.int64)
        raw[0] = raw[ends] = 256  # between words
        ranks = self.first_ranks[raw[:-1], raw[1:]]
        open_pairs = np.flatnonzero(ranks >= 0)
        open_pairs = open_pairs[np.argsort(ranks[open_pairs], kind="stable")]
        first, where = np.unique(ranks[open_pairs], return_index=True)
        positions = {rank: at.tolist() for rank, at in zip(first.tolist(), np.split(open_pairs, where[1:]))}
        chain = np.append(self.byte_ids, none)[raw].tolist()
        starts = [1, *(ends[:-1] + 1).tolist()]
        after = list(range(1, len(chain) + 1))
        before = list(range(-1, len(chain) - 1))
        order = list(positions)
        heapify(order)
        while order:
            rank = heappop(order)
            found = sorted(positions.pop(rank, ()))
            for i, at in enumerate(found):
                right = after[at]
                if pair_rank(chain[at] * size + chain[right]) != rank:
                    continue  # an earlier merge took one of the two
                following, previous = after[right], before[at]
                chain[at], chain[right] = rank, none
                after[at] = following
                before[following] = at
                lower = False
                for start, new in ((previous, pair_rank(chain[previous] * size + rank)),
                                   (at, pair_rank(rank * size + chain[following]))):
                    if new is not None:
                        if new in positions:
                            positions[new].append(start)
                        else:
                            positions[new] = [start]
                            heappush(order, new)
                        lower |= new < rank
                if lower and i + 1 < len(found):  # the new pair goes first
                    positions[rank] = found[i + 1:] + positions.get(rank, [])
                    heappush(order, rank)
                    break
        out = []
        for at, word in zip(starts, words):
            ids, end = [], at + len(word)
            while at < end:
                ids.append(chain[at])
                at = after[at]
            out.append(array("I", ids))
        return out

    def learn(self, chunks: set[str]) -> None:
        """Remember the ids of chunks not met before, each taken with the space before it."""
        new = [c for c in chunks if c not in self.known]
        if not new:
            return
        split = [self.words.findall(" " + c) for c in new]
        ids = self.word_ids({w for words in split for w in words})
        for chunk, words in zip(new, split):
            self.known[chunk] = b"".join(map(ids.__getitem__, words))

    def word_ids(self, words: set[str]) -> dict[str, bytes]:
        """Ids of each word as 32-bit integers in bytes: whole tokens directly, the others by merging."""
        if len(self.merged) > CHUNKS_KEPT:
            self.merged.clear()
        new = [w for w in words if w not in self.merged]
        raw = [w.encode("utf-8") for w in new]
        rest = []
        for word, token in zip(new, raw):
            if token in self.ranks:
                self.merged[word] = array("I", [self.ranks[token]]).tobytes()
            else:
                rest.append((word, token))
        if rest:
            self.merged.update(zip((w for w, _ in rest), (ids.tobytes() for ids in self.replay([t for _, t in rest]))))
        return self.merged

    def encode(self, texts: Iterable[str]) -> Iterator[array]:
        """Token ids of each whole text, in order."""
        waiting: list[list] = []
        chars = 0
        for text in texts:
            parts: list = []
            for segment in segments(text):
                parts.append(chunks_of(segment))
                chars += len(segment)
                if chars >= CHARS_TOGETHER:
                    done = self._encoded([*waiting, parts])
                    yield from map(_as_ids, done[:-1])
                    waiting, parts, chars = [], [done[-1]], 0
            waiting.append(parts)
        yield from map(_as_ids, self._encoded(waiting))

    def _encoded(self, texts: list[list]) -> list[bytes]:
        """Ids of each text as bytes.  A part is a list of chunks, or bytes where it was encoded before."""
        if len(self.known) > CHUNKS_KEPT:
            self.known.clear()
        lists = [p for parts in texts for p in parts if not isinstance(p, bytes)]
        self.learn({c for p in lists for c in p[1:]})
        first = {p[0]: self.words.findall(p[0]) for p in lists}
        words = self.word_ids({w for ws in first.values() for w in ws})
        known = self.known.__getitem__
        return [b"".join(p if isinstance(p, bytes) else b"".join([*map(words.__getitem__, first[p[0]]), *map(known, p[1:])])
                         for p in parts) for parts in texts]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def _as_ids(raw: bytes) -> array:
    ids = array("I")
    ids.frombytes(raw)
    return ids


def chunks_of(text: str) -> list[str]:
    """The text cut at every single space between two other characters, where a word always ends."""
    return _SINGLE_SPACE.split(text) if _LOOSE.search(text) else text.split(" ")


def segments(text: str, chars: int = CHARS_TOGETHER) -> Iterator[str]:
    """The text in pieces of about ``chars`` characters, cut only where words end anyway."""
    start = 0
    while len(text) - start > chars:
        cut = _SAFE_CUT.search(text, start + chars)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def _coder(path_key: str, ranks: bytes) -> ByteBpe:
    return ByteBpe(pickle.loads(ranks))


def with_token_digests(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again, and add n_tokens, ids_sha256 and decoded_sha256.

    A null text counts as empty: no ids, and digests of nothing.
    """
    packed = pickle.dumps(ranks)
    key = hashlib.sha256(packed).hexdigest()
    added = ("n_tokens", "ids_sha256", "decoded_sha256")

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = _coder(key, packed)
        decimals = [str(i) for i in range(coder.size)]
        for texts in batches:
            rows = []
            for ids in coder.encode(t or "" for t in texts):
                joined = ",".join(map(decimals.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(joined.encode()).hexdigest(),
                             hashlib.sha256(coder.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=list(added))

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    return docs.select(*kept, digests(F.col(text)).alias("_tokens")).select(*kept, *[F.col(f"_tokens.{c}") for c in added])


def document_token_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    ranks = read_ranks(tokenizer_path(RANKS_FILE, tokenizer_dir))
    return with_token_digests(documents(spark, base_dir).select("doc_id", "text"), ranks)\
        .select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
