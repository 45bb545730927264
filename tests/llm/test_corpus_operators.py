"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows that the tests make up."""

import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm import (approximate_search, byte_bpe, exact_search, language, licenses, near_duplicates, packing, pii,
                          repeated_passages, toxicity)
from rollbook.llm.tables import smallest_by_hash, split_by_keys
from rollbook.llm.tokenizer_files import read_json, read_ranks, tokenizer_path
from rollbook.llm.vector_blocks import usable_vectors
from rollbook.session import BATCH_LIMIT

# Invented texts, with signs and gaps that tokenizers treat in special ways.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "Don't  stop.\nNow 1234!", "é日本🙂 x", "word " * 4000, "aaaa" * 500, "a", "a"]


def sentences(seed, count, words=12):
    rng = random.Random(seed)
    return " ".join(" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words)).capitalize() + "." for _ in range(count))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(spark, odd):
    ranks = read_ranks(tokenizer_path(byte_bpe.RANKS_FILE))
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.with_token_digests(odd, ranks).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        ids = reference.encode_ordinary(r.text or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()


def test_packing_places_every_token_once_without_padding(spark, odd):
    vocabulary = read_json(tokenizer_path(packing.VOCABULARY_FILE))
    tokenizer = Tokenizer.from_str(vocabulary)
    pieces = packing.pack(odd, vocabulary).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length & (p.length - 1) == 0 and p.length <= packing.MAX_TOKENS and p.offset == 0 for p in pieces)
    for i, text in enumerate(ODD_TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [x for p in own for x in p.input_ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_near_duplicates_are_grouped_and_others_left_alone(spark):
    base = sentences(1, 30)
    near = base.replace(base.split()[40], "changed")
    rows = [(1, base), (2, near), (3, base), (4, sentences(2, 30)), (5, None), (6, ""), (7, ""), (8, None), (9, "two words")]
    groups = dict(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9}


def test_edited_copies_join_through_their_original(spark):
    # Made-up copies: each is similar to the original, and hardly any two of them to each other.
    words, rng = sentences(21, 25).split(), random.Random(22)
    rows = [(500, " ".join(words))]
    for i in range(1001):
        if i != 500:
            places = set(rng.sample(range(5, 290, 6), 5))
            rows.append((i, " ".join(f"edit{i}x{j}" if j in places else w for j, w in enumerate(words))))
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert groups.where("group_id = 0").count() == 1001


def test_copies_unlike_each_other_are_compared_with_few_others(spark):
    # Made-up copies of one text: most have too many edits to be similar to any other, and every tenth has a close copy of its own.
    words, rng = sentences(23, 25).split(), random.Random(24)
    texts = []
    for i in range(400):
        places = set(rng.sample(range(5, 290, 6), 14))
        texts.append([f"edit{i}x{j}" if j in places else w for j, w in enumerate(words[:rng.choice([280, 290, 300])])])
    texts += [[*t[:40], "closer", *t[41:]] for t in texts[::10]]
    texts = [" ".join(t) for t in texts]
    runs = [set(near_duplicates.word_runs([t])[1].tolist()) for t in texts]
    similar = {(a, b) for a in range(len(texts)) for b in range(a)
               if len(runs[a] & runs[b]) >= near_duplicates.SIMILARITY * len(runs[a] | runs[b])}
    assert len(similar) >= 40
    waiting = spark.createDataFrame([(bucket, i, i) for i in range(len(texts)) for bucket in (1, 2)], "bucket long, first long, group long")
    table = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    pairs = {tuple(r) for r in near_duplicates._pairs_with_rare_runs(waiting, table).collect()}
    assert similar <= pairs and len(pairs) < 2 * len(texts)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_dart_signatures_estimate_weighted_similarity():
    agree = []
    for shift in range(40):
        elements = np.tile(np.arange(60, dtype=np.uint64) + np.uint64(1000 * shift), 2)
        weights = np.r_[np.full(30, 3.0), np.ones(30), np.ones(30), np.full(30, 2.5)]
        a, b = near_duplicates.dart_signatures(np.repeat([0, 1], 60), elements, weights, 2)
        agree.append((a == b).mean())
    assert abs(np.mean(agree) - 60 / (90 + 75)) < 0.03


def test_repeated_passage_stays_in_the_first_document_only(spark):
    passage = sentences(3, 6)
    rows = [(1, f"{sentences(4, 3)}\n{passage}\n{sentences(5, 3)}", "x"), (2, f"{sentences(6, 3)}\n{passage}\n{sentences(7, 3)}", "y"),
            (3, sentences(8, 5), "z"), (4, None, "n"), (5, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string")
    out = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert out[1].text == rows[0][1] and out[3].text == rows[2][1]
    assert out[2].text == f"{sentences(6, 3)}\n{sentences(7, 3)}" and out[2].removed_sentences == 6
    assert out[4].text is None and out[5].text == "" and out[2]["first"] == "y"


def test_runs_of_a_batch_are_kept_as_numbers_not_objects():
    texts = [sentences(1, 40), None, "", "too short"]
    (found,) = repeated_passages._runs.func(iter([pd.Series(texts)]))
    assert [getattr(r, "dtype", None) for r in found] == [np.int64] * 4
    assert [set(r.tolist()) for r in found] == [set(repeated_passages.run_hashes(texts[0])[2]), set(), set(), set()]


def test_passages_without_sentence_ends_are_found_wherever_they_begin():
    for seed in range(200):
        passage = sentences(seed, 5, 10).replace(".", "").lower().replace(" ", "\t" if seed % 2 else " ")
        one, other = (f"{sentences(1000 + seed, 1, 3 + seed % 17)[:-1]} {passage} {sentences(2000 + seed, 2)}",
                      f"{sentences(3000 + seed, 1, 2 + seed % 23)[:-1]} {passage} {sentences(4000 + seed, 2)}")
        shared = set(repeated_passages.run_hashes(one)[2])
        text, removed = repeated_passages.without_runs(other, shared)
        assert removed and len(other.split()) - len(text.split()) >= repeated_passages.MIN_WORDS


def plain_spans(text):
    """The base rules applied one match at a time."""
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (d > "4") for i, d in enumerate(reversed(digits))) % 10 == 0

    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        found += [("card", m)] * (16 <= len(digits) <= 19 and luhn(digits))
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(kind, m.start(), m.end()) for kind, m in found]


def test_personal_data_equals_the_plain_rules(spark):
    # Made-up fragments that join into valid, broken and overlapping matches.
    parts = ["a", "b.c", "@", "..", ".", "22", "256", "0000255", " ", "-", "+", "(", ")", "4111111111111111", "x_y%", "🙂", "é",
             "1.2.3.4", "a@b.c", "a@b.c@d.e", "+1 (984) 555-3138", "\n"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, "1 " * 50_000), (-3, "x@" + "a." * 50_000)], "doc_id long, text string")
    for r in pii.with_personal_data(docs).where("doc_id >= 0").collect():
        assert [(s.kind, s.start, s.end) for s in r.pii if s.kind in pii.BASE_KINDS] == plain_spans(r.text)
    assert pii.with_personal_data(docs).where("doc_id < 0").count() == 3


def test_checksums_and_context_decide_about_other_kinds(spark):
    # Invented numbers; the first account number is a published example with a right checksum.
    docs = spark.createDataFrame([("GB82 WEST 1234 5698 7654 32",), ("GB83 WEST 1234 5698 7654 32",), ("ssn 123-45-6789",), ("part 123-45-6789",)], "text string")
    found = [[s.kind for s in r.pii] for r in pii.with_personal_data(docs).collect()]
    assert found == [["iban"], [], ["ssn"], []]
    text = pii.with_personal_data(docs).select(pii.masked(F.col("text"), F.col("pii"))).collect()[2][0]
    assert text == "ssn [SSN]"


def test_exact_search_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(400, 8)), 1)
    vectors[50:120] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8), (902, []), (3, vectors[3].tolist())]
    table = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = exact_search.exact_neighbours(table.where("id % 20 = 0"), table).orderBy("query_id", "rank").collect()
    whole = np.floor(64 * vectors)
    want = []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        scores[q] = -np.inf
        want += [(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(np.lexsort((np.arange(400), -scores))[:20])]
    assert [tuple(r) for r in got] == want


def test_approximate_search_recall(spark):
    vectors = np.random.default_rng(4).normal(size=(3000, 32))
    table = usable_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = {}
    for r in approximate_search.approximate_neighbours(table.where("id % 20 = 0"), table).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = []
    for q in range(0, 3000, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits.append(len(got[q] & set(np.argsort(-scores)[:20].tolist())) / 20)
    assert np.mean(hits) >= 0.9


def test_licenses_are_told_apart_by_their_numbers(spark):
    finder = licenses.LicenseFinder(licenses.NOTICES)
    ids = [[n.license_id for n in finder.find(t)] for t in [
        "Text. Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 1.1.",
        "This work is licensed under the GNU General Public License, version 2.", "My driving license is 3 years old.", ""]]
    assert ids == [["Apache-2.0"], [], ["GPL-2.0-only"], [], []]


def test_licenses_are_found_in_long_wrapped_and_shared_sentences():
    finder = licenses.LicenseFinder(licenses.NOTICES)
    around = sentences(31, 1, 90)[:-1]
    ids = [sorted(n.license_id for n in finder.find(t)) for t in [
        f"{around} licensed under the Apache License, Version 2.0.", "Licensed under the Apache\nLicense, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 or the MIT License.",
        "This work is licensed under the GNU Lesser General Public License, version 3."]]
    assert ids == [["Apache-2.0"], ["Apache-2.0"], ["Apache-2.0", "MIT"], ["LGPL-3.0-only"]]


def test_language_on_held_out_documents(spark, data_root):
    out = language.document_languages(spark, os.path.join(data_root, "sf0.01"))
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    right, total = out.where("held_out").join(docs, "doc_id").agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right / total > 0.97
    assert language.LanguageCompressors({"xx": ("a",), "yy": ("b",)}).predict("12 !") == ("und", 0.0, True)


def test_corpus_without_language_names_is_kept(spark):
    rows = [(1, sentences(1, 4), None, "web", 1), (2, "12 !", None, "web", 4), (3, None, None, "web", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_filtered_stages_look_at_every_text_once(spark):
    rows = [(1, sentences(1, 4), "xx", "web", 1), (2, sentences(2, 4), "yy", "web", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.cut_repeated_passages):
        plan = stage(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_long_texts_reach_python_a_few_megabytes_at_a_time(spark):
    docs = spark.range(0, 40, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 200_000).alias("text"))
    vocabulary = read_json(tokenizer_path(packing.VOCABULARY_FILE))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    for operator in (lambda: language.with_language(docs, {}), lambda: near_duplicates.near_duplicate_groups(docs.limit(2)),
                     lambda: repeated_passages.remove_repeated_passages(docs.limit(2)), lambda: packing.pack(docs, vocabulary)):
        spark.conf.unset(BATCH_LIMIT)
        operator()
        found = [r[0] for r in docs.mapInArrow(sizes, "bytes long").collect()]
        assert sum(found) > 40_000_000 and max(found) < 10_000_000
    spark.conf.set(BATCH_LIMIT, "30000000")  # a session's own limit stays
    packing.pack(docs, vocabulary)
    assert spark.conf.get(BATCH_LIMIT) == "30000000"
    spark.conf.unset(BATCH_LIMIT)


def test_toxicity_learns_words_and_tolerates_inserted_characters():
    # Harmless made-up stand-ins for insults.
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(300):
        bad = " ".join(rng.choices(["grumblefink", "zwotter"], k=3)) if i % 3 == 0 else ""
        texts.append(f"{sentences(100 + i, 5)} {bad} {sentences(900 + i, 2)}")
        labels.append(int(bool(bad)))
    scorer = toxicity.Scorer(toxicity.train(texts, labels))
    clean, plain, gapped, empty = scorer.scores([sentences(5000, 7), sentences(5001, 7) + " grumblefink zwotter zwotter",
                                                 sentences(5002, 7) + " gru-mblefink zwo.tter zwotter", None])
    assert clean < 0.5 < plain and gapped > 0.5 and empty < 0.5


def test_split_by_keys_loses_nothing(spark):
    rows, wanted = spark.range(5000).withColumnRenamed("id", "k"), spark.range(0, 5000, 7)
    maybe, rest = split_by_keys(rows, "k", wanted)
    assert maybe.count() + rest.count() == 5000
    assert rest.where("k % 7 = 0").count() == 0


def test_smallest_by_hash_takes_the_first_of_each_group(spark):
    rows = spark.range(20_000).selectExpr("id AS k", "CASE WHEN id % 500 = 0 THEN 'rare' WHEN id % 7 > 0 THEN 'common' END AS g")
    got = {(r.g, r.k) for r in smallest_by_hash(rows, "g", "k", 100).collect()}
    by_hash = rows.where("g IS NOT NULL").withColumn("h", F.xxhash64("k")).orderBy("h").collect()
    want = {(g, r.k) for g in ("rare", "common") for r in [r for r in by_hash if r.g == g][:100]}
    assert got == want
