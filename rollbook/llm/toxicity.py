"""Toxicity of documents by a support vector machine with a subsequence string kernel.

Two words are alike by the letter triples they share, in order but not
necessarily side by side; each letter skipped weakens a triple.  So ``id-iot``
and ``idxiot`` stay close to ``idiot``.  The kernel is approximated by
the Nystroem method: words are described by their kernel values with a few
hundred landmark words, and a linear machine is trained on that description.
Landmarks, kernel and machine fold into one weight for each letter triple,
which is all that scoring needs.

A sentence is as toxic as its worst word.  Training only knows labels of whole
documents: every sentence of a clean document is clean, and of a toxic one at
least the sentence with the highest score is toxic.  Training alternates between
choosing these sentences and fitting the machine.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.tables import documents, fold, smallest_by_hash

# Bounds of the training sample: documents of each label, and characters of each.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARS = 10_000
LANDMARKS = 300
CLEAN_WORDS = 12_000
ROUNDS = 3
REGULARIZATION = 1.0
DECAY = 0.6
# Letters between the first and the last of a triple, both included.
WIDEST = 6
WORD_CHARS = 20
# Words remembered by a worker, and looked at together.  Both bound memory only.
WORDS_KEPT = 600_000
WORDS_TOGETHER = 200_000

# Accents are dropped, and digits and signs that stand for letters count as these.
_LETTERS = {"àáâãäåāăą@4": "a", "çćč": "c", "èéêëēęě3": "e", "ìíîïī1!": "i", "ñńň": "n",
            "òóôõöøō0": "o", "śšß5$": "s", "ùúûüūů": "u", "ýÿ": "y", "žźż": "z", "ţť7": "t", "ðď": "d", "łľ": "l", "řŕ": "r"}
_CODES = np.zeros(0x250, dtype=np.int32)
for _code in range(26):
    _CODES[97 + _code] = _code + 1
for _group, _letter in _LETTERS.items():
    for _sign in _group:
        _CODES[ord(_sign)] = ord(_letter) - 96

# Positions of a triple within WIDEST letters, counted from its first letter.
_STEPS = [(j, k) for k in range(2, WIDEST) for j in range(1, k)]
_SPACED = re.compile(r"(?<!\S)(?:[^\W\d_] ){3,}[^\W\d_](?!\S)")
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")


def words_of(text: str) -> list[str]:
    """Lower-case words; single letters in a row are read as one word."""
    text = text.lower()
    if _SPACED.search(text):
        text = _SPACED.sub(lambda m: m[0].replace(" ", ""), text)
    return text.split()


def letter_codes(words: list[str], width: int) -> np.ndarray:
    """A row of letter numbers for each word, 0 for any other sign and for the room behind the word."""
    flat = np.frombuffer("".join([w[:width].ljust(width + WIDEST) for w in words]).encode("utf-32-le", "replace"), dtype="<u4")
    return _CODES[np.minimum(flat, len(_CODES) - 1)].reshape(len(words), -1)


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter triples of each word and their values, scaled to length 1.  Triples with another sign have value 0."""
    codes = letter_codes(words, WORD_CHARS)
    keys, values = [], []
    first = codes[:, :WORD_CHARS]
    for j, k in _STEPS:
        second, third = codes[:, j:j + WORD_CHARS], codes[:, k:k + WORD_CHARS]
        keys.append(first * 729 + second * 27 + third)
        values.append(np.where((first > 0) & (second > 0) & (third > 0), np.float32(DECAY ** (k + 1)), np.float32(0)))
    keys, values = np.concatenate(keys, axis=1), np.concatenate(values, axis=1)
    return keys, values / np.maximum(np.sqrt((values**2).sum(axis=1, keepdims=True)), 1e-9)


class Model(NamedTuple):
    """A weight for each letter triple, the machine's offset, and the weights of a document's traits."""

    weights: np.ndarray
    offset: float
    scale: tuple[float, ...]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Above 0: toxic.  Words longer than WORD_CHARS are read in overlapping pieces."""
        # Beside its weight, each triple of letters has a 1, whose sums give the length of a word's description.
        codes = np.arange(27**3)
        letters = (codes >= 729) & (codes // 27 % 27 > 0) & (codes % 27 > 0)
        table = np.stack([np.where(letters, self.weights, 0), letters], axis=1).astype(np.float32)
        out = np.empty(len(words))
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        shortest = 0
        for width in (6, 9, 13, WORD_CHARS):
            rows = np.flatnonzero((sizes > shortest) & (sizes <= width))
            shortest = width
            for at in range(0, len(rows), 20_000):
                part = rows[at:at + 20_000]
                out[part] = self._short_scores([words[i] for i in part], width, table)
        out[sizes == 0] = self.offset
        for i in np.flatnonzero(sizes > WORD_CHARS):
            pieces = [words[i][at:at + WORD_CHARS] for at in range(0, len(words[i]), WORD_CHARS // 2)]
            out[i] = self.word_scores(pieces).max()
        return out

    def _short_scores(self, words: list[str], width: int, table: np.ndarray) -> np.ndarray:
        codes = letter_codes(words, width)
        pairs = [codes[:, :width] * 27 + codes[:, j:j + width] for j in range(1, WIDEST - 1)]
        total = np.zeros((len(words), 2), dtype=np.float32)
        for j, k in _STEPS:
            found = table[pairs[j - 1] * 27 + codes[:, k:k + width]].sum(axis=1)
            total += found * np.array([DECAY ** (k + 1), DECAY ** (2 * k + 2)], dtype=np.float32)
        return total[:, 0] / np.maximum(np.sqrt(total[:, 1]), 1e-9) + self.offset

    def document_score(self, scores: np.ndarray) -> float:
        """Probability that a document with these word scores is toxic."""
        value = float(np.dot(document_traits(scores), self.scale[:-1]) + self.scale[-1])
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def document_traits(scores: np.ndarray) -> np.ndarray:
    """What a document's score depends on: its worst word, how much toxicity there is, and its length."""
    return np.array([max(scores.max(initial=-1.0), -1.0), np.log1p(np.maximum(scores, 0).sum()), (scores > 0.6).any(), np.log1p(len(scores))])


def _machine(rows: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine with squared hinge loss, by Newton steps."""
    data = np.hstack([rows, np.ones((len(rows), 1))])
    ridge = np.diag([REGULARIZATION] * rows.shape[1] + [1e-3])
    beta = np.zeros(data.shape[1])
    inside = np.ones(len(rows), dtype=bool)
    for _ in range(30):
        active = data[inside] * costs[inside, None]
        beta = np.linalg.solve(ridge + active.T @ data[inside], active.T @ labels[inside])
        now = labels * (data @ beta) < 1
        if (now == inside).all():
            break
        inside = now
    return beta[:-1], beta[-1]


def _logistic(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the offset."""
    data = np.hstack([rows, np.ones((len(rows), 1))])
    beta = np.zeros(data.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(data @ beta, -30, 30)))
        beta = beta + np.linalg.solve((data * (p * (1 - p))[:, None]).T @ data + 0.01 * np.eye(len(beta)),
                                      data.T @ (labels - p) - 0.01 * beta)
    return beta


def train(texts: list[str], toxic: list[int]) -> Model:
    """Fit a model to whole texts with labels 0 and 1.  Without examples of both, every score is the share of label 1."""
    share = float(np.mean(toxic)) if toxic else 0.0
    if share in (0.0, 1.0):
        return Model(np.zeros(27**3, dtype=np.float32), -1.0, (0.0, 0.0, 0.0, 0.0, 30.0 if share else -30.0))
    bags = [[set(words_of(s)) for s in _SENTENCE.split(t) if s.strip()] for t in texts]
    seen = [Counter(w for bag, y in zip(bags, toxic) if y == label for w in set().union(*bag)) for label in (0, 1)]
    vocabulary = sorted(seen[0].keys() | seen[1].keys())
    number = {w: i for i, w in enumerate(vocabulary)}
    total = [toxic.count(0), toxic.count(1)]
    scores = np.array([np.log((seen[1][w] + 0.1) / (total[1] + 1)) - np.log((seen[0][w] + 0.5) / (total[0] + 1)) + 0.3 * np.log1p(seen[1][w])
                       for w in vocabulary])
    random = np.random.default_rng(3)
    telling = np.argsort(-scores, kind="stable")[:LANDMARKS // 2]
    landmarks = [vocabulary[i] for i in dict.fromkeys([*telling, *random.permutation(len(vocabulary))[:LANDMARKS // 2]])]
    keys, values = triples(landmarks)
    table = np.zeros((len(landmarks), 27**3), dtype=np.float32)
    np.add.at(table, (np.arange(len(landmarks))[:, None], keys), values)
    size, vectors = np.linalg.eigh((table @ table.T).astype(float))
    good = size > 1e-3
    features = (vectors[:, good] / np.sqrt(size[good])).T.astype(np.float32) @ table  # triple weights of each feature

    def described(words: list[str]) -> np.ndarray:
        keys, values = triples(words)
        return np.stack([(f[keys] * values).sum(axis=1) for f in features], axis=1).astype(float)

    lists = [[np.fromiter((number[w] for w in s), dtype=np.int64) for s in bag if s] for bag in bags]
    model = None
    for _ in range(ROUNDS):
        # The worst word of the worst sentence of each toxic document.
        witnesses = Counter(max((w for s in bag for w in s[[scores[s].argmax()]]), key=scores.__getitem__)
                            for bag, y in zip(lists, toxic) if y and bag)
        clean = np.array([i for i, w in enumerate(vocabulary) if seen[0][w] and i not in witnesses])
        hardest = clean[np.argsort(-scores[clean], kind="stable")[:CLEAN_WORDS // 4]]
        others = random.permutation(clean)[:CLEAN_WORDS - len(hardest)]
        negative = np.unique(np.concatenate([hardest, others]))
        chosen = [*witnesses, *negative]
        labels = np.r_[np.ones(len(witnesses)), -np.ones(len(negative))]
        costs = np.r_[np.array([*witnesses.values()], dtype=float), np.array([min(seen[0][vocabulary[i]], 50) for i in negative], dtype=float)]
        for side in (labels > 0, labels < 0):
            costs[side] *= 2_000 / costs[side].sum()
        beta, offset = _machine(described([vocabulary[i] for i in chosen]), labels, costs)
        model = Model((beta @ features).astype(np.float32), float(offset), ())
        scores = model.word_scores(vocabulary)
    words = [np.array([scores[number[w]] for w in words_of(t)]) for t in texts]
    rows = np.stack([document_traits(s) for s in words])
    return model._replace(scale=tuple(_logistic(rows, np.array(toxic, dtype=float)).tolist()))


class Scorer:
    """Scores texts with a model; remembers the scores of words."""

    def __init__(self, model: Model):
        self.model = model
        self.known: dict[str, float] = {}

    def scores(self, texts: Iterable[str | None]) -> Iterator[float]:
        waiting: list[list[str]] = []
        count = 0
        for text in texts:
            waiting.append(words_of(text or ""))
            count += len(waiting[-1])
            if count >= WORDS_TOGETHER:
                yield from self._scored(waiting)
                waiting, count = [], 0
        yield from self._scored(waiting)

    def _scored(self, lists: list[list[str]]) -> Iterator[float]:
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        new = list(set().union(*lists) - self.known.keys())
        self.known.update(zip(new, self.model.word_scores(new).tolist()))
        for words in lists:
            yield self.model.document_score(np.fromiter(map(self.known.__getitem__, words), dtype=float, count=len(words)))


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Train on a bounded sample of labelled documents, as many of either label as the bounds allow."""
    chosen = smallest_by_hash(labels.where(F.col(label).isin(0, 1)), label, key, SAMPLE_DOCUMENTS)
    rows = (docs.where(F.col(text).isNotNull()).select(key, F.substring(text, 1, SAMPLE_CHARS).alias("piece"))
            .join(F.broadcast(chosen), key).select(key, "piece", label).collect())
    rows.sort()
    return train([r[1] for r in rows], [int(r[2]) for r in rows])


def with_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``toxicity`` from 0 to 1 to every document, judged by its whole text.  An empty or null text has no toxic word."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for texts in batches:
            yield pd.Series(list(scorer.scores(texts)), dtype=float)

    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "toxicity"], score(F.col(text)).alias("toxicity"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; labels of one document in five, marked ``held_out``, are never learned from."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(fold("doc_id", 5) != 0)
    return with_toxicity(docs, learn(docs, labels)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
