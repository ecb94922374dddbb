"""Finds licence notices by the sentences they are made of.

A text is cut into sentences. Each is normalised and searched for known licence
sentences, which may be wrapped over several lines and start at any line. This
turns a notice into a sequence of sentence identifiers. A licence is recognised
where the identifiers of one of its rules follow each other in order, with at
most a few other sentences between them. SPDX lines name their licences
themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from textloom.llm.tables import map_batches

#: Creative Commons licences: versions, and the words for each element of a name.
CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")
CC_ELEMENTS = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(ative)?s( works)?",
               "sa": "share ?alike"}
CC_LICENSES = tuple((kind, version) for version in CC_VERSIONS
                    for kind in ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by"))


def _cc_notice(kind: str, version: str) -> str:
    elements = kind.split("-")
    return (r"((licensed|released|distributed|published|available) under (a |the )?(terms of the )?)?"
            rf"(cc {' '.join(elements)}|creative commons {' '.join(map(CC_ELEMENTS.get, elements))})"
            rf" {re.escape(version)}( (international|unported|generic))?( public)?( license)?")


#: Identifier and pattern of each known sentence, after normalisation:
#: lower case, letters, digits and dots only, "license" for "licence", and
#: without an opening such as "this software is". A space also stands for a line
#: break.
SENTENCES = (
    ("apache-2.0-title", r"apache license version 2\.0( january 2004)?( http .*)?"),
    ("apache-2.0-notice", r"licensed under (the )?apache license( version)? 2\.0( the license)?"),
    ("apache-2.0-use", r"you may not use this file except in compliance with the license"),
    ("apache-2.0-copy", r"you may obtain a copy of the license at.*"),
    ("as-is-basis", r"unless required by applicable law .* as is basis .*"),
    ("bsl-1.0-title", r"boost software license version 1\.0( august 17th 2003)?"),
    ("bsl-1.0-notice", r"(licensed|released|distributed) under (the )?boost software license"
                       r"( version)? 1\.0"),
    ("bsl-1.0-grant", r"permission is hereby granted free of charge to any person or organization"
                      r" obtaining a copy .*"),
    ("zlib-grant", r"permission is granted to anyone to use this software for any purpose .*"),
    ("unlicense-notice", r"(this is )?free and unencumbered software released into the public"
                         r" domain"),
    ("mit-notice", r"(licensed|released|distributed|available) under (the )?(terms of the )?"
                   r"mit license"),
    ("mit-title", r"(the )?mit license( mit)?"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy .*"),
    ("mit-condition", r"the above copyright notice and this permission notice .* be included .*"),
    ("as-is", r".*provided as is .*warrant.*"),
    ("bsd-grant", r"redistribution and use in source and binary forms .*"),
    ("bsd-source", r"(\d )?redistributions of source code must retain .*"),
    ("bsd-binary", r"(\d )?redistributions in binary form must reproduce .*"),
    ("bsd-names", r"(\d )?neither the name of .* may be used to endorse .*"),
    ("bsd-notice", r"(licensed|released|distributed) under (the )?(\d clause )?bsd license"),
    ("isc-grant", r"permission to use copy modify and or distribute this software .*"),
    ("agpl-3.0-title", r"gnu affero general public license version 3( 19 november 2007)?"),
    ("gpl-3.0-title", r"gnu general public license version 3( 29 june 2007)?"),
    ("gpl-2.0-title", r"gnu general public license version 2( june 1991)?"),
    ("agpl-3.0-notice", r"(licensed|released|distributed) under (the )?gnu affero general public"
                        r" license( version)? ?v?3(\.0)?( or later)?"),
    ("agpl-3.0-grant", r"you can redistribute it and or modify it under .* gnu affero general"
                       r" public license.*"),
    ("gpl-3.0-notice", r"(licensed|released|distributed) under (the )?gnu general public license"
                       r"( version)? ?v?3(\.0)?( or later)?"),
    ("gpl-2.0-notice", r"(licensed|released|distributed) under (the )?gnu general public license"
                       r"( version)? ?v?2(\.0)?( or later)?"),
    ("gpl-3.0-grant", r"you can redistribute it and or modify it under .* gnu general public"
                      r" license .*version 3 .*"),
    ("gpl-2.0-grant", r"you can redistribute it and or modify it under .* gnu general public"
                      r" license .*version 2 .*"),
    ("gpl-grant", r"you can redistribute it and or modify it under .* gnu general public license"
                  r".*"),
    ("lgpl-grant", r"you can redistribute it and or modify it under .* gnu (lesser|library) general"
                   r" public license.*"),
    ("version-3", r"either version 3 of the license.*"),
    ("version-2", r"either version 2 of the license.*"),
    ("gpl-warranty", r".*distributed in the hope that it will be useful .*"),
    ("lgpl-notice", r"(licensed|released|distributed) under (the )?gnu lesser general public .*"),
    ("epl-2.0-notice", r"(.* )?(under|under the|terms of the) eclipse public license( version| v)?"
                       r" ?2\.0.*"),
    ("epl-1.0-notice", r"(.* )?(under|under the|terms of the) eclipse public license( version| v)?"
                       r" ?1\.0.*"),
    ("mpl-2.0-notice", r".*subject to the terms of the mozilla public license v\.? ?2\.0"),
    *((f"cc-{kind}-{version}-notice", _cc_notice(kind, version)) for kind, version in CC_LICENSES),
    ("cc0-notice", r".*(cc0 1\.0|dedicated to the public domain).*"),
    ("all-rights", r"(.* )?all rights reserved"),
)

#: Each rule: the licence and the sentences that make it up, in order. A rule
#: with more sentences wins over the shorter ones it contains.
RULES = (
    ("Apache-2.0", ("apache-2.0-notice", "apache-2.0-use", "apache-2.0-copy", "as-is-basis")),
    ("Apache-2.0", ("apache-2.0-notice",)),
    ("Apache-2.0", ("apache-2.0-title",)),
    ("BSL-1.0", ("bsl-1.0-title", "bsl-1.0-grant", "as-is")),
    ("BSL-1.0", ("bsl-1.0-grant",)),
    ("BSL-1.0", ("bsl-1.0-notice",)),
    ("BSL-1.0", ("bsl-1.0-title",)),
    ("Zlib", ("as-is", "zlib-grant")),
    ("Zlib", ("zlib-grant",)),
    ("Unlicense", ("unlicense-notice", "as-is")),
    ("Unlicense", ("unlicense-notice",)),
    ("MIT", ("mit-title", "mit-grant", "mit-condition", "as-is")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD", ("bsd-notice",)),
    ("ISC", ("isc-grant",)),
    ("AGPL-3.0", ("agpl-3.0-grant", "gpl-warranty")),
    ("AGPL-3.0", ("agpl-3.0-grant",)),
    ("AGPL-3.0", ("agpl-3.0-notice",)),
    ("AGPL-3.0", ("agpl-3.0-title",)),
    ("GPL-3.0", ("gpl-3.0-title",)),
    ("GPL-2.0", ("gpl-2.0-title",)),
    ("GPL-3.0", ("gpl-3.0-notice",)),
    ("GPL-2.0", ("gpl-2.0-notice",)),
    ("GPL-3.0", ("gpl-grant", "version-3", "gpl-warranty")),
    ("GPL-2.0", ("gpl-grant", "version-2", "gpl-warranty")),
    ("GPL-3.0", ("gpl-3.0-grant", "gpl-warranty")),
    ("GPL-2.0", ("gpl-2.0-grant", "gpl-warranty")),
    ("GPL-3.0", ("gpl-3.0-grant",)),
    ("GPL-2.0", ("gpl-2.0-grant",)),
    ("GPL-3.0", ("gpl-grant", "version-3")),
    ("GPL-2.0", ("gpl-grant", "version-2")),
    ("GPL", ("gpl-grant", "gpl-warranty")),
    ("GPL", ("gpl-grant",)),
    ("LGPL", ("lgpl-grant", "gpl-warranty")),
    ("LGPL", ("lgpl-grant",)),
    ("LGPL", ("lgpl-notice",)),
    ("EPL-2.0", ("epl-2.0-notice",)),
    ("EPL-1.0", ("epl-1.0-notice",)),
    ("MPL-2.0", ("mpl-2.0-notice",)),
    *((f"CC-{kind.upper()}-{version}", (f"cc-{kind}-{version}-notice",))
      for kind, version in CC_LICENSES),
    ("CC0-1.0", ("cc0-notice",)),
    ("all rights reserved", ("all-rights",)),
)
#: Other sentences allowed between two sentences of a rule.
GAP = 3

#: A sentence without one of these cannot be a licence sentence.
_SIGNS = ("licen", "permission", "redistribut", "copyright", "rights reserved", "endorse",
          "warrant", "public domain", "cc0", "as is", "as-is", "cc by", "cc-by", "creative commons")
_LINE = r"(?>\r\n?|\n)"
#: Sentences end at punctuation, at lines without a word and before list items.
_BREAK = re.compile(rf"(?<=[.!?;:])(?<! [vV]\.)\s+|{_LINE}(?:[^\w\r\n]*+{_LINE})+"
                    rf"|{_LINE}(?=[^\w\r\n]*+(?:\d+|[A-Za-z])[.)]\s|[ \t]*+[-+•]\s)"
                    r"|\*\*\*|###|%%%|&&&|\$\$\$|!!")
_LINES = re.compile(r"[^\r\n]+")
_COMMENT = re.compile(r"\s*(?:dnl|rem)\s", re.IGNORECASE)
_OPENING = r"^(?:(?:this|the|all)\s(?:\w+\s){1,4}?(?:is|are)\s)?"
_SPDX_ID = r"\(*[A-Za-z0-9][\w.+-]*\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}"
                   rf"(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)", re.IGNORECASE)


def _known(pattern: str) -> re.Pattern:
    # What comes before the telling words must be on their line.
    for start in (".*", "(.* )?"):
        if pattern.startswith(start):
            pattern = start.replace(".", r"[^\n]") + pattern[len(start):]
    return re.compile(f"{_OPENING}(?:{pattern.replace(' ', r'\s')})$", re.MULTILINE | re.DOTALL)


_KNOWN = [(name, _known(pattern)) for name, pattern in SENTENCES]


def normalise(line: str) -> str:
    """A line in the form in which the known sentences are written."""
    mark = _COMMENT.match(line)
    words = re.findall(r"[^\W_]+(?:\.[0-9]+)*", line[mark.end() if mark else 0:].lower())
    return " ".join(words).replace("licence", "license")


def _identify(lines: list[str]) -> list[tuple[int, int, str]]:
    """First and last-plus-one line, and name, of the known sentences in some lines."""
    found, free = [], [(0, len(lines))]
    for name, pattern in _KNOWN:
        rest = []
        for start, end in free:
            plain, seen = "\n".join(lines[start:end]), 0
            for hit in pattern.finditer(plain):
                first = start + plain.count("\n", seen, hit.start())
                last = first + hit[0].count("\n") + 1
                found.append((first, last, name))
                rest.append((start, first))
                start, seen = last, hit.end() + 1
            rest.append((start, end))
        free = [(start, end) for start, end in rest if start < end]
    return sorted(found)


def sentences(text: str) -> Iterator[tuple[int, int]]:
    """First and last-plus-one character of every sentence."""
    start = 0
    for gap in _BREAK.finditer(text):
        if gap.start() > start:
            yield start, gap.start()
        start = gap.end()
    if start < len(text):
        yield start, len(text)


def _known_sentences(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Number of the sentence, first and last-plus-one character, and name."""
    for n, (start, end) in enumerate(sentences(text)):
        lowered = text[start:end].lower()
        if any(sign in lowered for sign in _SIGNS):
            spans = [m.span() for m in _LINES.finditer(text, start, end)]
            for first, last, name in _identify([normalise(text[a:b]) for a, b in spans]):
                yield n, spans[first][0], spans[last - 1][1], name


def _spdx_licenses(text: str) -> Iterator[tuple[str, int, int, list[str]]]:
    for line in _SPDX.finditer(text):
        words = re.findall(r"[\w.+-]+", line[1])
        for before, word in zip(["", *words], words):
            if word.upper() not in ("AND", "OR", "WITH") and before.upper() != "WITH":
                yield re.sub(r"(-only|-or-later|\+)$", "", word), *line.span(), ["spdx"]


def find_licenses(text: str | None) -> list[tuple[str, int, int, list[str]]]:
    """Licence, first and last-plus-one character, and sentences of each notice.

    Long rules are matched first and use up their sentences, so one notice is
    reported once.
    """
    if not text or not any(sign in text.lower() for sign in _SIGNS):
        return []
    known = list(_known_sentences(text))
    found, used = list(_spdx_licenses(text)), set()
    for license_id, rule in sorted(RULES, key=lambda r: -len(r[1])):
        for first in range(len(known)):
            picked = []
            for at in range(first, len(known)):
                if at in used or picked and known[at][0] - known[picked[-1]][0] > GAP + 1:
                    break
                if known[at][3] == rule[len(picked)]:
                    picked.append(at)
                    if len(picked) == len(rule):
                        break
                elif not picked:
                    break
            if len(picked) == len(rule):
                used.update(picked)
                found.append((license_id, known[picked[0]][1], known[picked[-1]][2], list(rule)))
    return sorted(found, key=lambda f: f[1])


def _scanner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(doc, *hit) for doc, text in zip(*(c.to_pylist() for c in batch.columns),
                                                 strict=True) for hit in find_licenses(text)]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, (
                pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())),
                strict=True)], ["doc_id", "license", "start", "end", "sentences"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each licence notice in the whole texts of ``docs``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Texts that are
    null, empty or without notice give no row; repeated rows give repeated
    results. An empty table gives an empty result.

    Columns: doc_id, license, start and end (characters, end not included),
    sentences (identifiers in order).
    """
    return map_batches(docs.select("doc_id", "text"), _scanner,
                       "doc_id long, license string, start long, end long,"
                       " sentences array<string>")
