"""Language identification by compression.

Each language is represented by raw-content zstandard dictionaries: text of
labelled documents in that language.  A document is compressed with every
language's dictionary; it shares the most substrings with its own language, so
the smallest result names it.  The document is cut into blocks, each compressed
on its own, because a long text would otherwise become its own dictionary and
hide the difference between languages.

A fast compression level settles most texts.  Where the two best languages lie
close together, the text is compressed again at a thorough level with shorter
dictionaries, and that result counts.  If the margin is still narrow, the
document is marked as rejected.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.tables import documents, fold, smallest_by_hash
from rollbook.session import limit_python_batches

UNDETERMINED = "und"
# Labelled documents read for each language.
SAMPLE_DOCUMENTS = 400
BLOCK_BYTES = 4_096
# A fast result stands if the second language needs at least this share more bytes.
CLEAR_MARGIN = 0.08
# A text of at least LEAST_LETTERS bytes whose final margin is below this share is rejected.
# Shorter texts cannot show a margin; they keep their guess with a low score.
MIN_MARGIN = 0.02
LEAST_LETTERS = 40

_NOT_LETTERS = re.compile(r"[\W\d_]+")


class Effort(NamedTuple):
    """A compression level with the size of its dictionary and of the pieces it is made of."""

    level: int
    piece_chars: int
    dictionary_bytes: int


FAST = Effort(3, 2_000, 112 * 1024)
THOROUGH = Effort(12, 500, 32 * 1024)


def plain_letters(text: str) -> bytes:
    """Lower-case words separated by single spaces; digits and punctuation tell nothing about the language."""
    return _NOT_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "replace")


def learn_samples(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> dict[str, tuple[str, ...]]:
    """Text pieces of every language named in ``labelled``, the language with most documents first.

    The sample is bounded: SAMPLE_DOCUMENTS documents a language and the first
    FAST.piece_chars characters of each.  Rows without text or language are ignored.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = usable.groupBy(lang).count().orderBy(F.desc("count"), lang).collect()
    chosen = smallest_by_hash(usable, lang, key, SAMPLE_DOCUMENTS).select(key).distinct()
    rows = (usable.join(F.broadcast(chosen), key, "left_semi")
            .select(lang, key, F.substring(text, 1, FAST.piece_chars).alias("piece")).collect())
    pieces: dict[str, list[str]] = defaultdict(list)
    for _, language, piece in sorted((r[1], r[0], r[2]) for r in rows):
        if any(map(str.isalpha, piece)):
            pieces[language].append(piece)
    return {r[0]: tuple(pieces[r[0]]) for r in counts if pieces[r[0]]}


def _compressor(pieces: tuple[str, ...], effort: Effort) -> zstandard.ZstdCompressor:
    content = b" ".join(dict.fromkeys(plain_letters(p[:effort.piece_chars]) for p in pieces))[:effort.dictionary_bytes]
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=effort.level)
    return zstandard.ZstdCompressor(level=effort.level, dict_data=dictionary, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


class LanguageCompressors:
    """The compressors of every language, made once in each Python worker."""

    def __init__(self, samples: dict[str, tuple[str, ...]]):
        self.languages = list(samples)
        self.fast = [_compressor(p, FAST) for p in samples.values()]
        self.thorough = [_compressor(p, THOROUGH) for p in samples.values()]

    def _ranked(self, blocks: list[bytes], compressors: list) -> list[tuple[int, int]]:
        """(compressed bytes, language number), smallest first; ties go to the language with more documents."""
        return sorted((sum(len(c.compress(b)) for b in blocks), i) for i, c in enumerate(compressors))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language of the whole text, a score from 0 to 1, and whether the margin is too narrow."""
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        if not self.languages:
            return UNDETERMINED, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        letters = plain_letters(text)
        blocks = [letters[i:i + BLOCK_BYTES] for i in range(0, len(letters), BLOCK_BYTES)]
        best, second = self._ranked(blocks, self.fast)[:2]
        if second[0] - best[0] < CLEAR_MARGIN * second[0]:
            best, second = self._ranked(blocks, self.thorough)[:2]
        margin = second[0] - best[0]
        narrow = len(letters) >= LEAST_LETTERS and margin < MIN_MARGIN * second[0]
        return self.languages[best[1]], 1.0 - 0.5 ** (1 + margin / 2), narrow


@lru_cache(maxsize=2)
def _compressors(samples: tuple[tuple[str, tuple[str, ...]], ...]) -> LanguageCompressors:
    return LanguageCompressors(dict(samples))


def with_language(docs: DataFrame, samples: dict[str, tuple[str, ...]], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to every document, judged by its whole text.

    A null text or one without letters gets ``und``, score 0 and is rejected.
    Without samples of any language, other texts get ``und`` too but are not rejected.
    Existing columns of these names are replaced; all others pass through and
    never reach the Python workers.
    """
    limit_python_batches(docs.sparkSession)
    model = tuple(samples.items())
    added = ("lang_pred", "lang_score", "lang_rejected")

    @F.pandas_udf("lang_pred string, lang_score double, lang_rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(model)
        for texts in batches:
            yield pd.DataFrame([compressors.predict(t) for t in texts], columns=list(added))

    predict = predict.asNondeterministic()  # or a filter on the result would judge every text once more
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    return (docs.select(*kept, predict(F.col(text)).alias("_language"))
            .select(*kept, *[F.col(f"_language.{c}") for c in added]))


def training_rows(docs: DataFrame) -> DataFrame:
    """Documents whose language label may be learned from: three of four folds."""
    return docs.where(fold("doc_id", 4) != 2)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score, rejected.

    ``held_out`` marks the quarter of documents whose labels the dictionaries never saw.
    """
    docs = documents(spark, base_dir)
    found = with_language(docs.select("doc_id", "text"), learn_samples(training_rows(docs)))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))
