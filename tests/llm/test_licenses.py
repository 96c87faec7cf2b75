"""License phrases against a plain count, and signature rules on license notices."""

import re

import numpy as np

from zonecast.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_scan(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    first = [i for i, _ in places]
    return len(words), len(places), min(first, default=None), max(first, default=None), sorted({label for _, label in places})


def test_phrases_equal_a_plain_count(spark):
    rng = np.random.default_rng(4)
    parts = ["CC", "by", "cc-BY", "General Public", "License.", "all", "rights\nreserved", "reserved", "é", "x9", "--", "İ", "\x00"]
    texts = [None, "", "--", "cc by", "xcc by", "cc byé"] + [" ".join(rng.choice(parts, rng.integers(1, 30))) for _ in range(300)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    for r in licenses.scan_licenses(frame).collect():
        assert (r.n_words, r.n_phrases, r.first_phrase, r.last_phrase, r.phrase_labels) == plain_scan(texts[r.doc_id]), texts[r.doc_id]


def test_every_rule_passes_the_stem_gate_and_has_its_own_name():
    rules = licenses.signature_rules()
    assert len({r.name for r in rules}) == len(rules) > 200
    for r in rules:
        assert any(s.strip() in r.pattern.replace("licen[sc]e", "license") or s == r.keyword for s in licenses.STEMS), r


def test_overlapping_detections(spark):
    notices = {
        "Licensed under the GNU Lesser General Public License, version 2.1 or later.": ["lgpl-2.1"],
        "SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
        "Apache License, Version 2.0; parts under the MIT License": ["apache-2.0", "mit"],
        "This work is licensed under CC BY-SA 4.0": ["cc-by-sa-4.0"],
        "see creativecommons.org/licenses/by-nc/3.0/": ["cc-by-nc-3.0"],
        "Copyright (c) 2020 Some Company. All rights reserved.": ["reserved"],
        "I have a driving license": [],
    }
    frame = spark.createDataFrame([(t,) for t in notices], "text string").selectExpr("text", "text as notice")
    out = {r.notice: [d.label for d in r.detections] for r in licenses.scan_licenses(frame).collect()}
    assert out == notices


def test_notices_as_projects_write_them(spark):
    notices = {
        "Released under BSD-3-Clause.": ["bsd-3-clause"],
        "the 2-clause BSD license": ["bsd-2-clause"],
        "Code: Apache-2.0": ["apache-2.0"],
        "MIT/X11 license": ["mit"],
        "CC0 1.0 Universal": ["cc0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "Attribution-ShareAlike 4.0 International": ["cc-by-sa-4.0"],
        "http://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
        "see https://opensource.org/licenses/MIT.": ["mit"],
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version": ["gpl-3"],
        "the GNU Lesser General Public License as published by the Free Software Foundation; version 2.1": ["lgpl-2.1"],
        "released into the public domain": ["public-domain"],
        "released into the public domain of debate": [],
        "Apache 2.0.52 server": [],
        "She studied at MIT, with attribution 4.0": [],
    }
    frame = spark.createDataFrame([(t,) for t in notices], "text string").selectExpr("text", "text as notice")
    assert {r.notice: [d.label for d in r.detections] for r in licenses.scan_licenses(frame).collect()} == notices


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""


def test_whole_license_texts_and_versions_in_one_word(spark):
    expected = {
        MIT: ["mit"],
        BSD: ["bsd"],
        ISC: ["isc"],
        ISC.replace("and/or", "and"): ["isc"],
        "GPLv3, LGPLv2.1 or AGPL3": ["gpl-3", "lgpl-2.1", "agpl-3"],
        "under the GNU GPLv2+": ["gpl-2"],
    }
    frame = spark.createDataFrame([(t,) for t in expected], "text string").selectExpr("text", "text as source")
    assert {r.source: [d.label for d in r.detections] for r in licenses.scan_licenses(frame).collect()} == expected


def test_long_text_and_empty_table(spark):
    line = "Licensed under the Apache License, Version 2.0.\n"
    r = licenses.scan_licenses(spark.createDataFrame([(line * 3000,)], "text string")).first()
    assert r.n_words == 8 * 3000 and [d.first for d in r.detections] == list(range(3, 24_000, 8))
    assert licenses.scan_licenses(spark.createDataFrame([], "text string")).count() == 0
