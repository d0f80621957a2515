"""Tests for license detection on hand-labeled texts and notices, including modified ones."""

import re
import textwrap
from pathlib import Path
from random import Random

import pytest

from homeledger.llm.license_catalog import PASSAGES, RULES, Passage
from homeledger.llm.licenses import scan_licenses
from tests.llm.support import create_documents_df, generate_words
from tests.support.frames import get_physical_plan

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:\n\n"""
MIT_NOTICE = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.\n\n"""
MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. """
MIT_LIABILITY = """IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.\n"""
MIT_TERMS = MIT_GRANT + MIT_NOTICE + MIT_DISCLAIMER + MIT_LIABILITY
MIT = f"Copyright (c) 2020 A. Nobody. All rights reserved.\n\n{MIT_TERMS}"
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:\n"""
BSD_SOURCE_CLAUSE = """1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.\n"""
BSD_BINARY_CLAUSE = """2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.\n"""
BSD_ENDORSEMENT_CLAUSE = """3. Neither the name of the holder nor those of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.\n"""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.\n"""
LESSER_GPL = """This library is free software: you can redistribute it and/or modify it under the
terms of the GNU Lesser General Public License as published by the Free Software Foundation, either
version 2.1 of the License, or (at your option) any later version. This library is distributed in
the hope that it will be useful, but WITHOUT ANY WARRANTY."""
MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0."
UNLICENSE = "This is free and unencumbered software released into the public\ndomain."
GPL_2_OR_LATER = "GPL-2.0-or-later"

CASES = [
    (MIT, ["MIT"], "permissive"),
    (textwrap.indent(MIT, " * ", lambda line: True), ["MIT"], "permissive"),
    (
        MIT.replace("of the Software.", "of the Software. Use it for good only."),
        None,
        "restricted",
    ),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + BSD_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_DISCLAIMER, [], "unknown"),
    (LESSER_GPL, ["LGPL-2.1-or-later"], "copyleft"),
    (f"{MOZILLA}\n\n{MIT}\n\n{MIT}", ["MIT", "MPL-2.0"], "copyleft"),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    ("no stop ###\nLicenced under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        ". ".join(generate_words(1, 20_000)) + ".\nReleased under the GPLv3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Tous droits réservés.", None, "restricted"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    (
        "Sie kam mit dem Zug. The software works under load. We reserved a table.",
        [],
        "unstated",
    ),
    (
        f"{BSD_GRANT}{BSD_SOURCE_CLAUSE[:-2]} and must not be used commercially. {BSD_BINARY_CLAUSE}{BSD_DISCLAIMER}",
        [],
        "unknown",
    ),
    (
        "Copyright 2020 Acme. All rights reserved. It is governed by MIT rules.",
        None,
        "restricted",
    ),
    (f"{MIT_TERMS}It must not be sold or used for profit.", ["MIT"], "unknown"),
    ("SPDX-License-Identifier: MIT AND BUSL-1.1", [], "unknown"),
    ("# SPDX-License-Identifier: (MIT\n# AND BUSL-1.1)", [], "unknown"),
    (
        "SPDX-License-Identifier: GPL-2.0+ WITH Linux-syscall-note\nint a",
        [GPL_2_OR_LATER],
        "copyleft",
    ),
    ("Released under\nMIT.", ["MIT"], "permissive"),
    (UNLICENSE, ["Unlicense"], "public_domain"),
    ("You must not use the lift.", [], "unstated"),
    *[(text, [], "unstated") for text in (None, "", " ".join(generate_words(2, 50)))],
]


def test_detects_licenses_by_sentence_sequence(spark):
    scanned_df = scan_licenses(
        create_documents_df(spark, [(None, text) for text, _, _ in CASES + CASES[:1]])
    )
    actual = scanned_df.collect()
    all_rights_reserved = ["All-Rights-Reserved"]
    expected = [
        (all_rights_reserved if licenses is None else licenses, usage)
        for _, licenses, usage in CASES
    ]
    assert [(row.licenses, row.usage) for row in actual] == expected + expected[:1]
    assert (
        actual[4].sentences
        == "bsd_grant bsd_source bsd_binary bsd_endorsement bsd_as_is".split()
    )
    assert [row.n_unexplained for row in actual[:7]] == [0, 0, 4, 0, 0, 4, 0]
    assert "Exchange" not in get_physical_plan(scanned_df)


def classify_texts(spark, texts: list[str]) -> list[tuple]:
    scanned_df = scan_licenses(create_documents_df(spark, enumerate(texts)))
    return [(row.licenses, row.usage) for row in sorted(scanned_df.collect())]


def test_classification_is_invariant_to_line_wrapping(spark):
    texts = [
        text
        for text, _, _ in CASES
        if text and len(text) < 5_000 and "SPDX" not in text
    ]
    wrapped = [
        textwrap.fill(text, width) for width in (25, 60, 5_000) for text in texts
    ]
    actual = classify_texts(spark, texts + wrapped)
    assert actual == actual[: len(texts)] * 4


def test_identifies_full_license_texts_unless_wording_is_modified(spark):
    usage_by_license = {
        "Apache-2.0": "permissive",
        "CC0-1.0": "public_domain",
        "MPL-2.0": "copyleft",
    }
    usage_by_license |= dict.fromkeys(["GPL-3.0-only", "LGPL-3.0-only"], "copyleft")
    files = [
        Path("/usr/share/common-licenses", name.removesuffix(".0-only"))
        for name in usage_by_license
    ]
    if not all(map(Path.exists, files)):
        pytest.skip("This system has no copies of the common licences")
    texts = [file.read_text() for file in files]
    assert Passage.of(texts[3]) == PASSAGES["text:GPL-3.0-only"]
    modified = [" may not ".join(text.rsplit(" may ", 1)) for text in texts]
    actual = classify_texts(
        spark, [*texts, *(" ".join(text.split()) for text in texts), *modified]
    )
    assert (
        actual[:10] == [([name], usage) for name, usage in usage_by_license.items()] * 2
    )
    assert [usage for _, usage in actual[10:]] == ["unknown"] * 5


def match_licenses_reference(sentence_ids: list[str]) -> tuple[list[str], int]:
    """Return the licenses matching the sentence IDs and the count of unmatched non-prose IDs."""
    licenses, n_unmatched, position = set(), 0, 0
    while position < len(sentence_ids):
        for rule in RULES:
            end = position
            for step in rule.sentences.split():
                if sentence_ids[end : end + 1] == [step.rstrip("?")]:
                    end += 1
                elif not step.endswith("?"):
                    break
            else:
                licenses.add(rule.license)
                position = end
                break
        else:
            n_unmatched = n_unmatched + (sentence_ids[position] != "prose")
            position = position + 1
    return sorted(licenses), n_unmatched


def test_scan_matches_reference_on_randomly_mutated_licenses(spark):
    bsd = dict(
        grant=BSD_GRANT,
        source=BSD_SOURCE_CLAUSE,
        binary=BSD_BINARY_CLAUSE,
        endorsement=BSD_ENDORSEMENT_CLAUSE,
        as_is=BSD_DISCLAIMER,
    )
    mit = dict(
        grant=MIT_GRANT,
        notice=MIT_NOTICE,
        as_is=MIT_DISCLAIMER,
        liability=MIT_LIABILITY,
    )
    known_sentences = [(f"bsd_{name}", text) for name, text in bsd.items()]
    known_sentences += [(f"mit_{name}", text) for name, text in mit.items()]
    rng, texts, expected = Random(5), [], []
    for _ in range(300):
        sentences = list(known_sentences)
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(sentences))
            clause = re.sub(
                r"(?=[.:]\s*\Z)", ", but never on Sundays", sentences[index][1]
            )
            mutations = [
                [],
                [rng.choice(known_sentences)],
                [("unknown", clause)],
                [("prose", "Oh well. ")],
            ]
            if sentences[index][0] != "prose":
                sentences[index : index + rng.randrange(2)] = rng.choice(mutations)
        texts.append("".join(text for _, text in sentences))
        legal_pattern = re.compile("licens|copyright|redistribut", re.IGNORECASE)
        sentence_ids = [
            name if name != "unknown" or legal_pattern.search(text) else "prose"
            for name, text in sentences
        ]
        expected.append(match_licenses_reference(sentence_ids))
    actual = sorted(
        scan_licenses(create_documents_df(spark, enumerate(texts))).collect()
    )
    for row, (licenses, n_unmatched) in zip(actual, expected, strict=True):
        assert row.licenses == licenses
        assert row.n_unexplained >= n_unmatched
        assert (row.usage == "unknown") == (row.n_unexplained > 0)
