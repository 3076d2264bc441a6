"""License scans: ordered signature rules with a keyword prefilter.

Each known license has a name pattern and keywords; a rule is one of these in
one of the phrasings in which licenses are declared. Other rules know license
texts by their wording, which needn't name the license, and SPDX identifiers
are looked up. Any white space may stand between words. Only rules whose
keywords occur in a text are tried on it. Overlapping finds are settled in rule order: a
find inside the span of one with a higher priority, or of a longer one with the
same priority, is dropped.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import read_corpus_table

#: Label, pattern of the license's name, keywords of which any mention holds one. All in lower case, with single spaces.
LICENSES = [
    ("0bsd", r"(?:zero[- ]clause bsd|0bsd)", "bsd"),
    ("afl", r"academic free licen[cs]e", "academic free"),
    ("agpl", r"(?:gnu )?(?:affero general public licen[cs]e|agpl)", "affero|agpl"),
    ("apache", r"apache(?: software)? licen[cs]e", "apache"),
    ("artistic", r"(?:perl )?artistic licen[cs]e", "artistic licen"),
    ("boost", r"boost software licen[cs]e", "boost software"),
    ("bsd", r"(?:(?:modified|simplified|revised|new|[234][- ]clause) )?bsd(?:[- ][234][- ]clause)?(?: licen[cs]e)?", "bsd"),
    ("cc-by", r"(?:creative commons attribution|cc[- ]by)(?! ?-?(?:nc|nd|sa|non|no|share))", "creative commons|cc by|cc-by"),
    ("cc-by-nc", r"(?:creative commons attribution[- ]non-?commercial|cc[- ]by[- ]nc)(?![- ](?:nd|sa|no|share))", "creative commons|cc by|cc-by"),
    ("cc-by-nc-nd", r"(?:creative commons attribution[- ]non-?commercial[- ]no ?deriv\w*|cc[- ]by[- ]nc[- ]nd)", "creative commons|cc by|cc-by"),
    ("cc-by-nc-sa", r"(?:creative commons attribution[- ]non-?commercial[- ]share ?-?alike|cc[- ]by[- ]nc[- ]sa)", "creative commons|cc by|cc-by"),
    ("cc-by-nd", r"(?:creative commons attribution[- ]no ?deriv\w*|cc[- ]by[- ]nd)", "creative commons|cc by|cc-by"),
    ("cc-by-sa", r"(?:creative commons attribution[- ]share ?-?alike|cc[- ]by[- ]sa)", "creative commons|cc by|cc-by"),
    ("cc0", r"(?:cc0|creative commons zero)", "cc0|creative commons"),
    ("cddl", r"(?:common development and distribution licen[cs]e|cddl)", "cddl|common development"),
    ("cecill", r"cecill(?: free software licen[cs]e)?", "cecill"),
    ("epl", r"(?:eclipse public licen[cs]e|epl)", "epl|eclipse public"),
    ("eupl", r"(?:european union public licen[cs]e|eupl)", "eupl|european union"),
    ("gfdl", r"(?:gnu free documentation licen[cs]e|gfdl)", "gfdl|gnu free"),
    ("gpl", r"(?<!lesser )(?<!affero )(?<!library )(?:(?:gnu )?general public licen[cs]e|(?:gnu )?gpl)", "gpl|general public"),
    ("isc", r"isc licen[cs]e", "isc licen"),
    ("lgpl", r"(?:(?:gnu )?(?:lesser|library) general public licen[cs]e|lgpl)", "lgpl|general public"),
    ("mit", r"mit licen[cs]e", "mit licen"),
    ("mpl", r"(?:mozilla public licen[cs]e|mpl)", "mpl|mozilla public"),
    ("ms-pl", r"(?:microsoft public licen[cs]e|ms-pl)", "ms-pl|microsoft public"),
    ("odbl", r"(?:open database licen[cs]e|odbl)", "odbl|open database"),
    ("ofl", r"(?:sil )?open font licen[cs]e", "open font"),
    ("openssl", r"openssl licen[cs]e", "openssl licen"),
    ("postgresql", r"postgresql licen[cs]e", "postgresql licen"),
    ("psf", r"(?:python software foundation|psf) licen[cs]e", "python software|psf licen"),
    ("unlicense", r"(?:the )?unlicense", "unlicense"),
    ("wtfpl", r"(?:do what the fuck you want to public licen[cs]e|wtfpl)", "wtfpl|what the fuck"),
    ("zlib", r"zlib licen[cs]e", "zlib licen"),
]

#: Priority order: kind, pattern around a name, certainty of the find, keyword.
PHRASINGS = [
    ("identifier", r"spdx-license-identifier:\s*{name}", 1.0, "spdx"),
    ("grant", r"(?:is|are)?\s*licen[cs]ed (?:to you )?under (?:the )?(?:terms of (?:the )?)?{name}", 0.95, "licen"),
    ("release", r"(?:released|published|distributed|available|provided) under (?:the )?(?:terms of (?:the )?)?{name}", 0.95, "under"),
    ("terms", r"(?:subject to|governed by|pursuant to|in compliance with) (?:the )?(?:terms of (?:the )?)?{name}", 0.9, "t"),
    ("permission", r"permission is (?:hereby )?granted under (?:the )?{name}", 0.9, "permission"),
    ("field", r"\blicen[cs]e\s*[:=]\s*[\"']?{name}", 0.85, "licen"),
    ("file", r"see (?:the )?(?:file )?(?:licen[cs]e|copying)[^.\n]{{0,40}} {name}", 0.8, "see"),
    ("mention", r"{name}", 0.6, ""),
]

#: Wording that only one license's text has, or one family's: label, pattern, keyword.
TEXTS = [
    ("0bsd", r"permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted\.", "with or without fee"),
    ("apache", r"grants to you a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable (?:copyright|\(except as stated in this section\) patent) license", "no-charge"),
    ("artistic", r"the intent of this document is to state the conditions under which a package may be copied", "the intent of this document"),
    ("boost", r"permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software", "person or organization obtaining"),
    ("bsd", r"redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution and use"),
    ("bsd", r"redistributions of source code must retain the above copyright notice", "redistributions of source"),
    ("bsd", r"redistributions in binary form must reproduce the above copyright notice", "redistributions in binary"),
    ("isc", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee is hereby granted, provided that", "with or without fee"),
    ("mit", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "obtaining a copy of this software"),
    ("mit", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", "this permission notice"),
    ("ofl", r"permission is hereby granted, free of charge, to any person obtaining a copy of the font software", "copy of the font software"),
    ("postgresql", r"permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted", "without a written agreement"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered software"),
    ("wtfpl", r"you just do what the fuck you want to", "what the fuck"),
    ("zlib", r"in no event will the authors be held liable for any damages arising from the use of this software", "will the authors be held liable"),
]

#: SPDX identifiers of each label, in lower case.
IDENTIFIERS = {
    "0bsd": "0bsd",
    "afl": "afl-1.1 afl-1.2 afl-2.0 afl-2.1 afl-3.0",
    "agpl": "agpl-1.0 agpl-1.0-only agpl-1.0-or-later agpl-3.0 agpl-3.0-only agpl-3.0-or-later",
    "apache": "apache-1.0 apache-1.1 apache-2.0",
    "artistic": "artistic-1.0 artistic-1.0-cl8 artistic-1.0-perl artistic-2.0",
    "boost": "bsl-1.0",
    "bsd": "bsd-1-clause bsd-2-clause bsd-2-clause-patent bsd-2-clause-views bsd-3-clause bsd-3-clause-clear bsd-3-clause-lbnl bsd-4-clause bsd-4-clause-uc",
    **{f"cc-by{kind}": " ".join(f"cc-by{kind}-{version}" for version in ("1.0", "2.0", "2.5", "3.0", "4.0")) for kind in ("", "-nc", "-nc-nd", "-nc-sa", "-nd", "-sa")},
    "cc0": "cc0-1.0",
    "cddl": "cddl-1.0 cddl-1.1",
    "cecill": "cecill-1.0 cecill-1.1 cecill-2.0 cecill-2.1 cecill-b cecill-c",
    "epl": "epl-1.0 epl-2.0",
    "eupl": "eupl-1.0 eupl-1.1 eupl-1.2",
    "gfdl": " ".join(f"gfdl-{version}{kind}" for version in ("1.1", "1.2", "1.3") for kind in ("", "-only", "-or-later")),
    "gpl": " ".join(f"gpl-{version}{kind}" for version in ("1.0", "2.0", "3.0") for kind in ("", "-only", "-or-later")),
    "isc": "isc",
    "lgpl": " ".join(f"lgpl-{version}{kind}" for version in ("2.0", "2.1", "3.0") for kind in ("", "-only", "-or-later")),
    "mit": "mit mit-0",
    "mpl": "mpl-1.0 mpl-1.1 mpl-2.0 mpl-2.0-no-copyleft-exception",
    "ms-pl": "ms-pl",
    "odbl": "odbl-1.0",
    "ofl": "ofl-1.0 ofl-1.1",
    "openssl": "openssl",
    "postgresql": "postgresql",
    "psf": "psf-2.0 python-2.0",
    "unlicense": "unlicense",
    "wtfpl": "wtfpl",
    "zlib": "zlib",
}
LABELS = {identifier: label for label, identifiers in IDENTIFIERS.items() for identifier in identifiers.split()}
#: A tag with its license expression, such as ``(mit or apache-2.0)``, and an identifier in it.
TAG = re.compile(r"spdx-license-identifier:([^\n]*)")
IDENTIFIER = re.compile(r"[a-z0-9][a-z0-9.-]*")
#: Abbreviations with other meanings too: alone, they name a license only near a word about licensing.
AMBIGUOUS = re.compile(r"(?:bsd|epl|mpl)(?!\w)")
LICENSING, NEARBY = re.compile(r"licen[cs]|spdx|copyright"), 80
VERSION = r"(?:,?\s*(?:version|v\.?)?\s*\d+(?:\.\d+)*)?"

#: Phrases that always give their label, as runs of words.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Bytes that aren't part of a word become spaces: all but digits, letters and those above 0x7F.
WORD_BYTES = bytes(b if chr(b).isascii() and chr(b).isalnum() or b > 0x7F else 0x20 for b in range(256))


@dataclass(frozen=True)
class Rule:
    priority: int
    label: str
    certainty: float
    keywords: tuple[tuple[str, ...], ...]
    pattern: str

    def applies(self, text: str) -> bool:
        """Whether every group of keywords has one in the text."""
        return all(any(word in text for word in group) for group in self.keywords)


def _spaced(pattern: str) -> str:
    """The pattern with any white space where it has a space; look-behinds have a fixed width and take one character."""
    pattern = re.sub(r"(\(\?<!\w+) \)", r"\1\\s)", pattern)
    return pattern.replace("[- ]", r"(?:-|\s+)").replace(" ?", r"\s*").replace(" ", r"\s+")


@functools.cache
def rules() -> list[Rule]:
    """The wording of license texts, then every license in every phrasing, the surest phrasing first."""
    return [Rule(0, label, 1.0, ((keyword,),), rf"(?<!\w){_spaced(pattern)}") for label, pattern, keyword in TEXTS] + [
        Rule(priority, label, certainty, (tuple(keyword.split("|")), (gate,)), rf"(?<!\w){_spaced(phrasing.format(name=name))}(?!\w){VERSION}")
        for priority, (_, phrasing, certainty, gate) in enumerate(PHRASINGS)
        for label, name, keyword in LICENSES
    ]


@dataclass(frozen=True)
class Find:
    start: int
    end: int
    label: str
    priority: int
    certainty: float


@functools.cache
def _compiled(pattern: str) -> re.Pattern:
    return re.compile(pattern)


@functools.cache
def keywords() -> list[str]:
    """Words of which a text has one if any rule applies to it."""
    return sorted({"spdx"} | {word for rule in rules() for word in rule.keywords[0]})


def identifiers(text: str) -> Iterator[Find]:
    """Known identifiers in SPDX tags; the first of a tag takes in the tag itself."""
    for tag in TAG.finditer(text):
        start = tag.start()
        for match in IDENTIFIER.finditer(text, *tag.span(1)):
            if match[0] in LABELS:
                yield Find(start if start >= 0 else match.start(), match.end(), LABELS[match[0]], 0, 1.0)
            start = -1


def scan(text: str) -> list[Find]:
    """License finds in a lower-cased text, by position, none inside one that goes before it."""
    plain = " ".join(text.split())
    if not any(word in plain for word in keywords()):
        return []
    found = [
        Find(*match.span(), rule.label, rule.priority, rule.certainty)
        for rule in rules()
        if rule.applies(plain)
        for match in _compiled(rule.pattern).finditer(text)
        if not AMBIGUOUS.match(match[0]) or LICENSING.search(text, max(match.start() - NEARBY, 0), match.end() + NEARBY)
    ]
    return uncontained(found + list(identifiers(text)))


def uncontained(found: list[Find]) -> list[Find]:
    """Finds by position, without those inside one of a higher priority or a longer one of the same priority.

    Of finds with equal spans and priority, the first label stays. One pass
    suffices: what could hold a find comes before it in the order by start and
    falling end, so only the farthest end of each priority is remembered.
    """
    kept: list[Find] = []
    reach: dict[int, int] = {}
    for find in sorted(found, key=lambda f: (f.start, -f.end, f.priority, f.label)):
        if not any(priority <= find.priority and find.end <= end for priority, end in reach.items()):
            kept.append(find)
        reach[find.priority] = max(reach.get(find.priority, 0), find.end)
    return sorted(kept, key=lambda f: (f.start, f.end, f.label))


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """Where the base phrases begin, counted in words, with their labels."""
    line = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in BASE_PHRASES.items():
        wanted, at, counted, word = f" {phrase} ".encode(), -1, 0, 0
        while (at := line.find(wanted, at + 1)) >= 0:
            word += line.count(b" ", counted, at)
            places.append((word, label))
            counted = at
    return sorted(places)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and finds per document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Columns:
    ``n_words``, places of the base phrases (``n_base``, ``first_word``,
    ``last_word``, ``base_labels``), all ``labels``, the ``score`` of the surest
    find (0 without any) and the ``finds`` with their spans in the lower-cased
    text. Null and empty texts have no words and no finds.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "finds"]
    find_type = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())])
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(find_type)]

    def describe(text: bytes) -> tuple:
        lower = text.lower()
        words = lower.translate(WORD_BYTES).split()
        places = phrase_places(words) if b"license" in lower or b"cc" in lower else []
        finds = scan(lower.decode("utf-8", "replace"))
        base = {label for _, label in places}
        labels = base | {f.label for f in finds}
        score = max([f.certainty for f in finds] + [0.6] * bool(places), default=0.0)
        spans = [{"start": f.start, "end": f.end, "label": f.label} for f in finds]
        first, last = (places[0][0], places[-1][0]) if places else (None, None)
        return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score, spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [describe(text or b"") for text in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, finds array<struct<start: long, end: long, label: string>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License scan of all documents of a data folder."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))
