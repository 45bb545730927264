"""License notices in texts, found by conditional compression.

A sentence that speaks of licensing is compressed twice: alone, and with a
license's notice as raw-content zstandard dictionary.  The more it shares with
the notice, the more the second size shrinks.  The bytes saved are set against
the notice's own compressed size, so other text in the sentence hides nothing.
Licenses that save enough are confirmed word by word: names and numbers of the
notice must stand together in the sentence, and few other words may differ.  A
sentence may run over several lines and name several licenses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.tables import documents

# The usual short notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0-only": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0.",
}
CUE = r"(?i)licen[cs]e"
MIN_REDUCTION = 0.2
# Share of plain words that may differ.
MAX_DIFFERENCE = 0.8
# Words looked at before and after the place where the notice would stand.
WORDS_AROUND = 2

_SENTENCE = re.compile(r"\S.*?(?:[.!?](?=\s|\Z)|(?=\n[ \t\r]*\n|\Z))", re.DOTALL)
_WORD = re.compile(r"\w+(?:[.-]\w+)*")


class Notice(NamedTuple):
    start: int
    end: int
    license_id: str
    reduction: float
    missing: list[str]
    added: list[str]


def differences(notice: str, found: list[str]) -> tuple[list[str], list[str], range] | None:
    """Words only in the notice, words only in the sentence, and the place of the notice among the sentence's words.

    None if the words of the sentence do not confirm the notice.
    """
    wanted = _WORD.findall(notice)
    matcher = SequenceMatcher(None, [w.lower() for w in wanted], [w.lower() for w in found], autojunk=False)
    longest = matcher.find_longest_match()
    if not longest.size:
        return None
    # Only the words around the best match count: another license in the sentence is none of this one.
    first = max(0, longest.b - longest.a - WORDS_AROUND)
    found = found[first:longest.b - longest.a + len(wanted) + WORDS_AROUND]
    matcher.set_seq2([w.lower() for w in found])
    missing, added, equal = [], [], []
    steps = matcher.get_opcodes()
    for number, (step, a, b, c, d) in enumerate(steps):
        if step == "equal":
            # A sentence that begins with other words than the notice still belongs to it from its start.
            equal += [0 if not equal and first + c <= a else first + c, first + d]
        else:
            missing += wanted[a:b]
            if 0 < number < len(steps) - 1:  # text before and after the notice is none of it
                added += found[c:d]
    # The first word and "license" begin with a capital by grammar, not as names.
    names = [w for w in missing if (w[0].isupper() or w[0].isdigit()) and w != wanted[0] and w not in ("License", "Version")]
    named = [w for w in added if w[0].isdigit() or w.isupper()]
    if names or named or len(missing) + len(added) > MAX_DIFFERENCE * len(wanted):
        return None
    return missing, added, range(equal[0], equal[-1])


class LicenseFinder:
    def __init__(self, notices: dict[str, str]):
        self.notices = notices
        self.plain = zstandard.ZstdCompressor(level=12, write_content_size=False)
        self.given = {name: zstandard.ZstdCompressor(level=12, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
            text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for name, text in notices.items()}
        self.sizes = {name: len(self.plain.compress(text.encode())) for name, text in notices.items()}
        self.cue = re.compile(CUE)

    def find(self, text: str) -> Iterator[Notice]:
        for match in _SENTENCE.finditer(text):
            sentence = match[0]
            if not self.cue.search(sentence):
                continue
            raw = " ".join(sentence.split()).encode("utf-8", "replace")
            alone = len(self.plain.compress(raw))
            words = list(_WORD.finditer(sentence))
            confirmed = []
            for name, compressor in self.given.items():
                reduction = (alone - len(compressor.compress(raw))) / self.sizes[name]
                if reduction >= MIN_REDUCTION and (same := differences(self.notices[name], [w[0] for w in words])):
                    missing, added, place = same
                    confirmed.append((len(missing) + len(added), -reduction, name, missing, added, place))
            taken: set[int] = set()
            for _, reduction, name, missing, added, place in sorted(confirmed, key=lambda c: c[:3]):
                if taken.isdisjoint(place):  # the closest notice has the words that several share
                    taken.update(place)
                    start = words[place.start].start()
                    end = len(sentence) if place.stop == len(words) else words[place.stop - 1].end()
                    yield Notice(match.start() + start, match.start() + end, name, -reduction, missing, added)


@lru_cache(maxsize=2)
def _finder(notices: tuple[tuple[str, str], ...]) -> LicenseFinder:
    return LicenseFinder(dict(notices))


def license_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each license notice in a text: key, start and end in characters, license_id, reduction, missing and added words.

    Texts that are null, empty or never speak of licenses have no rows.
    """
    given = tuple(notices.items())
    found = "array<struct<start:int,end:int,license_id:string,reduction:double,missing:array<string>,added:array<string>>>"

    @F.pandas_udf(found)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = _finder(given)
        for texts in batches:
            yield pd.Series([[n._asdict() for n in finder.find(t)] for t in texts], dtype=object)

    return (docs.where(F.col(text).rlike(CUE)).select(F.col(key), F.explode(search(F.col(text))).alias("notice"))
            .select(key, "notice.*"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_notices(documents(spark, base_dir))
