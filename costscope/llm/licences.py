"""Licence scans: known licence sentences, and licences as ordered rules over them.

A text is cut into sentences. Each is reduced to its words in lower case and
looked up among the sentences that licences are written in, which turns a
document into a short sequence of sentence identifiers. A licence is found
where that sequence runs through one of its rules in order. The longest rule
wins, so the three-clause BSD licence is not also reported as the two-clause
one.

Short notices ("This project is licensed under the MIT License") and licence
fields (``SPDX-License-Identifier: MIT``) are read by the names in them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import dropwhile, islice

import pandas as pd
from pyspark.sql import DataFrame

from costscope.llm.tables import read

# Sentences of common licences and licence notices, by identifier.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0",
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-use": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is '
                    'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "mit-short": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and '
                 'associated documentation files (the "Software"), to deal in the Software without restriction, including '
                 'without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell '
                 'copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the '
                 'following conditions',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software",
    "mit-as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
                 'LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT',
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                 "that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the distribution",
    # This sentence begins "Neither the name of", followed by any name.
    "bsd-names": "nor the names of its contributors may be used to endorse or promote products derived from this software "
                 "without specific prior written permission",
    "bsd-names-old": "nor the names of contributors may be used to endorse or promote products derived from this software "
                     "without specific prior written permission",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without "
                  "specific prior written permission",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
                  "and to alter it and redistribute it freely, subject to the following restrictions",
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the '
                   'software and accompanying documentation covered by this license (the "Software") to use, reproduce, '
                   'display, distribute, execute, and transmit the Software, and to prepare derivative works of the '
                   'Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the '
                   'following',
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl21-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "epl1-title": "Eclipse Public License - v 1.0",
    "epl2-title": "Eclipse Public License - v 2.0",
    "epl-terms": 'THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT")',
    "gpl2-short": "This work is licensed under the GNU General Public License, version 2",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                  "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                  "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc0": "Licensed under CC0 1.0",
}

# The legal codes of Creative Commons, which name themselves in their first sentence.
CC_NAMES = {"CC-BY": "", "CC-BY-SA": "-ShareAlike", "CC-BY-ND": "-NoDerivatives", "CC-BY-NC": "-NonCommercial",
            "CC-BY-NC-SA": "-NonCommercial-ShareAlike", "CC-BY-NC-ND": "-NonCommercial-NoDerivatives"}
SENTENCES |= {f"{licence}-4.0": "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms "
                                f"and conditions of this Creative Commons Attribution{name} 4.0 International Public License "
                                '("Public License")' for licence, name in CC_NAMES.items()}

# The GNU notices, in which the version follows a comma or a semicolon.
GNU_TERMS = {
    f"{short}-{version}-or-later": [
        f"you can redistribute it and/or modify it under the terms of the GNU {name}General Public License as published by "
        f"the Free Software Foundation{mark} either version {version.removesuffix('.0')} of the License, or (at your option) "
        "any later version" for mark in ",;"]
    for short, name, versions in (("GPL", "", ("2.0", "3.0")), ("LGPL", "Lesser ", ("2.1", "3.0")),
                                  ("LGPL", "Library ", ("2.0",)), ("AGPL", "Affero ", ("3.0",)))
    for version in versions
}
SENTENCES |= {f"{licence}{k}": text for licence, texts in GNU_TERMS.items() for k, text in enumerate(texts)}

# Licences by SPDX identifier, each with the sentence sequences that state it.
RULES = {
    "Apache-2.0": [["apache-short"], ["apache-notice"], ["apache-notice", "apache-use"],
                   ["apache-notice", "apache-use", "apache-copy", "apache-as-is"]],
    "MIT": [["mit-short"], ["mit-licensed"], ["mit-grant", "mit-notice"], ["mit-grant", "mit-notice", "mit-as-is"]],
    "ISC": [["isc-grant"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", last] for last in ("bsd-names", "bsd-names-old", "bsd-author")],
    "0BSD": [["0bsd-grant"]],
    "Zlib": [["zlib-grant"]],
    "BSL-1.0": [["boost-grant"]],
    "EPL-1.0": [["epl1-title", "epl-terms"]],
    "EPL-2.0": [["epl2-title", "epl-terms"]],
    "LGPL-2.1": [["lgpl21-title"]],
    "LGPL-3.0": [["lgpl3-title"]],
    "AGPL-3.0": [["agpl3-title"]],
    "GPL-2.0": [["gpl2-short"], ["gpl2-title"]],
    "GPL-2.0-or-later": [["gpl2-terms"]],
    "GPL-3.0": [["gpl3-short"], ["gpl3-title"]],
    "GPL-3.0-or-later": [["gpl3-terms"]],
    "MPL-2.0": [["mpl-notice"]],
    "Unlicense": [["unlicense"]],
    "CC-BY-4.0": [["cc-by"]],
    "CC-BY-SA-4.0": [["cc-by-sa"]],
    "CC-BY-NC-4.0": [["cc-by-nc"]],
    "CC0-1.0": [["cc0"]],
}
for _licence in CC_NAMES:
    RULES[f"{_licence}-4.0"] = RULES.get(f"{_licence}-4.0", []) + [[f"{_licence}-4.0"]]
for _licence, _texts in GNU_TERMS.items():
    RULES[_licence] = RULES.get(_licence, []) + [[f"{_licence}{k}"] for k in range(len(_texts))]

# Names of licences in notices, as lower-case words without marks. The first that fits counts.
NAMES = {
    "AGPL": "(?:gnu )?(?:affero general public licen[sc]e|affero gpl|agpl)",
    "LGPL": "(?:gnu )?(?:(?:lesser|library) general public licen[sc]e|lesser gpl|lgpl)",
    "GPL": "(?:gnu )?(?:general public licen[sc]e|gpl)",
    "Apache": "apache(?: software)?",
    "MPL": "mozilla public licen[sc]e|mpl",
    "EPL": "eclipse public licen[sc]e|epl",
    "CC0": "cc ?0|creative commons (?:zero|cc0|0)",
    "CC-BY-NC-SA": "(?:cc|creative commons) (?:by nc sa|attribution non ?commercial share ?alike)",
    "CC-BY-NC-ND": "(?:cc|creative commons) (?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?)",
    "CC-BY-NC": "(?:cc|creative commons) (?:by nc|attribution non ?commercial)",
    "CC-BY-SA": "(?:cc|creative commons) (?:by sa|attribution share ?alike)",
    "CC-BY-ND": "(?:cc|creative commons) (?:by nd|attribution no ?deriv(?:ative)?s?(?: works)?)",
    "CC-BY": "(?:cc|creative commons) (?:by|attribution)",
    "BSD-3-Clause": "(?:3|three) clause bsd|bsd (?:3|three) clause|(?:new|modified|revised) bsd",
    "BSD-2-Clause": "(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd|freebsd",
    "BSD": "bsd",
    "MIT": "mit|expat",
    "ISC": "isc",
    "BSL": "boost software licen[sc]e",
    "Zlib": "zlib",
    "Unlicense": "(?:the )?unlicense",
}
UNVERSIONED = {"BSD-3-Clause", "BSD-2-Clause", "BSD", "MIT", "ISC", "Zlib", "Unlicense"}
# Words before a name, and between the names of a choice of licences.
FILLING = ("the|a|an|terms|conditions|of|and|or|either|both|one|following|at|your|option|licen[sc]es?|international|"
           "unported|public|permissive|free|open|source|standard|v|version")
NAME = re.compile(rf"(?:(?:{FILLING}) )*?(?:{'|'.join(f'({n})' for n in NAMES.values())})(?![a-uw-z])"
                  r"(?:(?: licen[sc]e| public| international| version)* ?v?(?P<major>\d)(?: (?P<minor>\d))?\b(?! clause))?"
                  r"(?P<later>(?: of the licen[sc]e)? or (?:at your option )?(?:any )?(?:later|newer))?\b ?")
FILLED = re.compile(rf"(?:(?:{FILLING}) )*")
# A gap between two words of a sentence: white space, quotes, brackets and comment marks.
GAP = r"[^\w.!?;:]{1,40}"
VERBS = ("(?:re)?licen[sc]ed|released|(?:re)?distributed?|available|published|provided|shared|offered|covered|governed|"
         "modify")
NOTICE = re.compile(rf"(?:covered|governed){GAP}by\b|(?:{VERBS})(?:{GAP}\w+){{0,4}}?{GAP}under\b")
DENIED = re.compile(r"(?:\bnot|n['’]t|\bnever|\bno longer|\bpreviously|\bformerly)\s+(?:be\s+|been\s+)?$")
FIELD = re.compile(r"\b(spdx-license-identifier|licen[sc]e)[ \t\"'*]*:[ \t\"'*]*([^\n]+)")
# An SPDX expression, and the identifiers in it. What follows WITH is an exception, not a licence.
EXPRESSION = re.compile(r"[( ]*[\w.+-]+[) ]*(?:\b(?:and|or|with) [( ]*[\w.+-]+[) ]*)*")
SPDX = re.compile(r"(?<![\w.+-])(?<!with )(?!(?:and|or|with)\b)[a-z0-9][\w.+-]*")

# A sentence ends at . ! ? ; or : before white space, or at an empty line. Single line breaks lie within sentences.
SENTENCE = re.compile(r"(?:[^.!?;:\n]|[.!?;:](?!\s|$)|\n(?!\s*\n))+")
WORD = re.compile(r"\w+")


def normalised(text: str, start: int, end: int, most: int | None = None) -> str:
    """The first ``most`` words from ``start`` to ``end`` in lower case, without marks and the number of a clause."""
    words = (m[0].lower() for m in WORD.finditer(text, start, end))
    return " ".join(islice(dropwhile(str.isdigit, words), most))


def named(words: str) -> tuple[list[str], int]:
    """The licences that ``words`` begin with, and where they end.

    One whose version is left open goes by the name of its family.
    """
    out, at = [], 0
    while found := NAME.match(words, at):
        name = list(NAMES)[next(k for k in range(len(NAMES)) if found[k + 1])]
        major = found["major"] or ("1" if name in ("CC0", "BSL") else None)
        if major and name not in UNVERSIONED:
            name += f"-{major}.{found['minor'] or 0}" + ("-or-later" if found["later"] and "GPL" in name else "")
        out.append(name)
        at = found.end()
    return out, at


def named_from(text: str, start: int, end: int) -> list[str]:
    """The licences that a part of a lower-case text begins with; it is read in growing pieces, as far as they go."""
    size = 400
    while True:
        stop = min(end, start + size)
        words = " ".join(WORD.findall(re.sub(r"(?<=\d)\+", " or later ", text[start:stop]))) + " "
        licences, used = named(words)
        # A name, or the words before one, may go on beyond the piece.
        if stop == end or FILLED.match(words, used).end() + 100 < len(words):
            return licences
        size *= 2


class Recogniser:
    """Licence rules, ready to be looked for in texts."""

    def __init__(self, sentences: dict[str, str] = SENTENCES, rules: dict[str, list[list[str]]] = RULES):
        parts = {name: [w for m in SENTENCE.finditer(text) if (w := normalised(text, *m.span()))]
                 for name, text in sentences.items()}
        self.known = {words for whole in parts.values() for words in whole}
        self.rules = defaultdict(list)
        for licence, ways in rules.items():
            for way in ways:
                sequence = tuple(words for name in way for words in parts[name])
                self.rules[sequence[0]].append((sequence, licence))
        for ways in self.rules.values():
            ways.sort(key=lambda r: (-len(r[0]), r[1]))
        openings = {GAP.join(map(re.escape, words.split(" ")[:2])) for words in self.known}
        self.opening = re.compile(rf"\b(?=(?:{'|'.join(sorted(openings))}|{VERBS})\b)")
        self.longest = max((words.count(" ") + 1 for words in self.known), default=0)
        self.spdx = {licence.lower(): licence for licence in [*rules, *UNVERSIONED]}

    def sequence(self, text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int, int]]]:
        """``words, start, end`` of each known sentence, and ``licence, start, end, 1`` of each short notice.

        Both may begin after other words of a sentence.
        """
        sentences, notices = [], []
        low = text.replace("İ", "i").lower()
        end = done = 0
        for found in self.opening.finditer(low):
            start = found.start()
            if start < done or DENIED.search(low, max(0, start - 30), start):
                continue
            if start >= end:
                end = SENTENCE.match(low, start).end()
            words = normalised(low, start, end, self.longest + 1)
            if words in self.known:
                sentences.append((words, start, end))
                done = end
            elif notice := NOTICE.match(low, start, end):
                licences = named_from(low, notice.end(), end)
                notices += [(licence, start, end, 1) for licence in licences]
                done = end if licences else done
        return sentences, notices + list(self.fields(text, low))

    def fields(self, text: str, low: str) -> Iterator[tuple[str, int, int, int]]:
        """``licence, start, end, 1`` of each licence in an SPDX line or a field named licence."""
        for field in FIELD.finditer(low):
            if field[1].startswith("spdx"):
                expression = EXPRESSION.match(low, field.start(2), field.end(2))
                for name in SPDX.finditer(low, *expression.span()) if expression else ():
                    written = re.sub(r"(?i)-only$", "", re.sub(r"\+$", "-or-later", text[name.start():name.end()]))
                    yield self.spdx.get(written.lower(), written), field.start(), name.end(), 1
            else:
                for licence in named_from(low, field.start(2), field.end(2)):
                    yield licence, field.start(), field.end(), 1

    def licences(self, text: str | None) -> Iterator[tuple[str, int, int, int]]:
        """``licence, start, end, sentences`` of each rule that the text runs through and of each notice, by place."""
        found, hits = self.sequence(text or "")
        names = tuple(f[0] for f in found)
        at = 0
        while at < len(names):
            for sequence, licence in self.rules.get(names[at], ()):
                if names[at:at + len(sequence)] == sequence:
                    hits.append((licence, found[at][1], found[at + len(sequence) - 1][2], len(sequence)))
                    at += len(sequence)
                    break
            else:
                at += 1
        yield from sorted(hits, key=lambda hit: hit[1])


def find_licences(documents: DataFrame, recogniser: Recogniser | None = None) -> DataFrame:
    """``doc_id, licence, start, end, sentences``: every licence statement in the whole texts.

    ``start`` and ``end`` count characters from 0. Sentences unknown to the
    rules may lie between those of a licence, as copyright lines do. Null and
    empty texts have no licences; a licence stated twice has two rows.
    """
    recogniser = recogniser or Recogniser()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(k, *hit) for k, text in enumerate(batch["text"]) for hit in recogniser.licences(text)]
            out = pd.DataFrame(rows, columns=["row", "licence", "start", "end", "sentences"])
            out["doc_id"] = batch["doc_id"].take(out.pop("row").astype(int)).array
            yield out

    return documents.select("doc_id", "text").mapInPandas(
        run, "doc_id long, licence string, start long, end long, sentences int")


def licence_statements(spark, folder: str) -> DataFrame:
    """Licence statements in the corpus."""
    return find_licences(read(spark, folder, "documents"))
