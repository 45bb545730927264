"""Ranked search against scores computed for every item and document, on invented texts."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from rollbook.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(ASCII_LOWER))


def brute_force(items, docs, count=10):
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    counted = [(doc, own, sum(own.values())) for doc, own in counted if own]
    total, holders = sum(n for *_, n in counted), Counter(t for _, own, _ in counted for t in own)
    out = []
    for item, text in items:
        scores = []
        for doc, own, n in counted:
            m = 25 + 75 * n * len(counted) // total
            score = sum(floor(1000 * log((2 * len(counted) + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in terms(text) if own[t])
            scores.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:count])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé日XY9", k=rng.randint(1, 5))) for _ in range(400)]
    common = [rng.paretovariate(1) for _ in words]
    docs = [(i, " ,".join(rng.choices(words, common, k=rng.choice([1, 5, 40, 300])))) for i in range(600)]
    copies = [(1000 + i, docs[7][1]) for i in range(200)]
    odd = [(2000, None), (2001, ""), (2002, "-- !"), (2003, "a" * 5000), (2004, "ab " * 50_000)]
    items = [(i, " ".join(rng.choices(words, common, k=rng.choice([1, 8, 40])))) for i in range(60)]
    return [*items, (60, docs[7][1]), (61, None), (62, "?"), (63, "unseen"), (64, "ÀB Àb àb")], docs + copies + odd


@pytest.mark.parametrize("items_together, cells, leaf", [(500, 8_000_000, 64), (7, 20_000, 4)])
def test_ranked_search_equals_brute_force(spark, texts, monkeypatch, items_together, cells, leaf):
    for name, value in (("ITEMS_TOGETHER", items_together), ("CELLS", cells), ("LEAF", leaf)):
        monkeypatch.setattr(ranked_search, name, value)
    items, docs = texts
    found = ranked_search.best_documents(spark.createDataFrame(items, "item_id long, text string"),
                                         spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    assert sorted(map(tuple, found.collect())) == brute_force(items, docs)


def test_branches_without_good_documents_are_left_out(texts):
    """Most pairs of items and documents are never scored."""
    import numpy as np

    items, docs = [(i, Counter(ranked_search.terms(t or ""))) for i, t in texts[0]], [ranked_search.terms(t) for _, t in texts[1] if t]
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, own in items for t in own}))}
    held = np.array([sum(t in own for own in map(set, docs)) for t in vocabulary])
    known = ranked_search._items(dict(items), vocabulary, held, len(docs))
    rows = [sorted((int(known.column[vocabulary[t]]), n) for t, n in Counter(own).items() if t in vocabulary) for own in docs]
    starts = np.append(0, np.cumsum([len(r) for r in rows]))
    columns, often = np.array([c for r in rows for c in r]).T
    short = np.array([25 + 75 * len(own) * len(docs) // sum(map(len, docs)) for own in docs])
    scored = ranked_search.search_tree(known, np.arange(len(docs)), short, starts, columns, often, ranked_search.BestDocuments(known, 10))
    assert scored < 0.5 * len(items) * len(docs)


def test_odd_items_and_tables(spark):
    items = spark.createDataFrame([(1, "red fox", 1), (1, "red fox", 2), (2, "red", 3), (2, "fox", 3), (None, "fox", 4)], "item_id long, text string, rank int")
    docs = spark.createDataFrame([(5, "red fox", 9), (5, "red fox", 9), (6, "Red", 1), (7, "other words here", 1), (None, "fox", 1)], "doc_id long, text string, score int")
    found = ranked_search.best_documents(items, docs).collect()
    # Copies of an item count once, its different texts together; copies of a document are ranked one by one.
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in found) == [(i, *r) for i in (1, 2) for r in ((1, 5), (2, 5), (3, 6))]
    assert ranked_search.best_documents(items.limit(0), docs).collect() == []
    assert ranked_search.best_documents(items, docs.limit(0)).collect() == []
