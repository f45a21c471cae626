"""Licence statements: every rule is found in its own text, whole and odd texts included."""

from __future__ import annotations

import pytest

from costscope.llm import licences

RECOGNISER = licences.Recogniser()


@pytest.mark.parametrize("licence", licences.RULES)
def test_each_rule_is_found_in_its_text(licence):
    for rule in licences.RULES[licence]:
        text = "Some words before.\n\n" + ".\n".join(licences.SENTENCES[s] for s in rule) + ".\n\nAnd after it."
        found = list(RECOGNISER.licences(text))
        assert [f[0] for f in found] == [licence]
        assert text[found[0][1]:].startswith(licences.SENTENCES[rule[0]][:20])


@pytest.mark.parametrize("text, licences", [
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("Foo is licensed under the [MIT License](LICENSE) - see the file for details.", ["MIT"]),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("All texts are available under the Creative Commons Attribution-ShareAlike License 3.0; see there.", ["CC-BY-SA-3.0"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("The code is distributed under the terms of the GNU LGPL v2.1 or later.", ["LGPL-2.1-or-later"]),
    ("It is released under the AGPLv3.", ["AGPL-3.0"]), ("It is released under the GPL-3.0+.", ["GPL-3.0-or-later"]),
    ("Distributed under the 3-clause BSD license.", ["BSD-3-Clause"]), ("It is available under the GPL.", ["GPL"]),
    ("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR mit */", ["GPL-2.0", "MIT"]),
    ("# SPDX-License-Identifier: LGPL-2.1+\nimport os", ["LGPL-2.1-or-later"]),
    ("Name: foo\nLicense: Apache 2.0\nAuthor: MIT", ["Apache-2.0"]),
    ("Copyright 2020 A. Person " + licences.SENTENCES["isc-grant"] + ".", ["ISC"]),
    ("licensed under " + "the terms and conditions of " * 40 + "the MIT License.", ["MIT"]),
    ("License: " + "MIT or " * 100 + "Apache 2.0", ["MIT"] * 100 + ["Apache-2.0"]),
    ("It is not licensed under the MIT License.", []), ("The report was published by MIT Press under the title X.", []),
    ("It was provided by Apache helicopters.", []), ("The driver lost his license: points mean a ban.", []),
])
def test_usual_wordings(text, licences):
    assert [f[0] for f in RECOGNISER.licences(text)] == licences


def test_layout_does_not_matter():
    text = ("Copyright 2020 A. Person\n * Redistribution  and use in source and binary\n * forms, with or without modification,"
            " are permitted provided that\n * the following conditions are met:\n * 1. Redistributions of source code must"
            " retain the above copyright notice, this list of conditions and the following disclaimer.\n * 2. Redistributions"
            " in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
            " in the documentation and/or other materials provided with the distribution.")
    assert [f[0] for f in RECOGNISER.licences(text)] == ["BSD-2-Clause"]


BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
       "conditions are met:\n\n   * Redistributions of source code must retain the above copyright notice, this list of conditions and "
       "the following disclaimer.\n   * Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
       "and the following disclaimer\nin the documentation and/or other materials provided with the distribution.\n   * {} may be used to "
       "endorse or promote products derived from\nthis software without specific prior written permission.\n")


@pytest.mark.parametrize("text, licence", [
    (BSD.format("Neither the name of Google Inc. nor the names of its\ncontributors"), "BSD-3-Clause"),
    (BSD.format("Neither the name of the University nor the names of its contributors"), "BSD-3-Clause"),
    (BSD.split("   * {}")[0], "BSD-2-Clause"),
    ("zlib License\n\nThis software is provided 'as-is', without any express or implied warranty.\n\nPermission is granted to anyone to use this "
     "software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\nfreely, subject to the following "
     "restrictions:\n\n1. The origin", "Zlib"),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.\n\nTHE SOFTWARE", "0BSD"),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007", "GPL-3.0"),
    ("Creative Commons Attribution 4.0 International Public License\n\nBy exercising the Licensed Rights (defined below), You accept\nand agree to be "
     'bound by the terms and conditions of this Creative\nCommons Attribution 4.0 International Public License ("Public License"). To', "CC-BY-4.0"),
    ('Eclipse Public License - v 2.0\n\n    THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE\n    PUBLIC LICENSE ("AGREEMENT"). ANY USE',
     "EPL-2.0")])
def test_openings_of_full_texts(text, licence):
    assert [f[0] for f in RECOGNISER.licences(text)] == [licence]


def test_order_matters_and_parts_are_no_licence():
    s = licences.SENTENCES
    assert not list(RECOGNISER.licences(f"{s['bsd-binary']}. {s['bsd-source']}. {s['bsd-grant']}."))
    assert not list(RECOGNISER.licences("The licence of this work is unknown. Permission is hereby granted."))


def test_documents(spark):
    short = "Released under the MIT License."
    rows = [(1, f"words that\ngo on and on\n{short}\nmore. {short}", "x"), (2, None, "x"), (3, "", None), (4, "." * 50_000, "x"),
            (5, "a\n" * 50_000, "x"), (None, short, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, licence string")
    got = licences.find_licences(df).collect()
    assert sorted((r.doc_id or 0, r.licence) for r in got) == [(0, "MIT"), (1, "MIT"), (1, "MIT")]
    assert licences.find_licences(df.limit(0)).collect() == []


def test_long_text_of_almost_licences_takes_no_longer_than_its_length():
    assert not list(RECOGNISER.licences("Released under the\n" * 30_000))
