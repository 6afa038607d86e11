"""Test licence detection on synthetic notices built from standard licence wording."""

import pytest

from cityreach.llm.license_rules import LICENSE_RULES, SENTENCE_PATTERNS
from cityreach.llm.licenses import scan_licenses
from cityreach.llm.queries import document_licenses
from tests.llm.support import documents, edge_case_rows
from tests.support import read_table

GRANT_CLAUSE = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted if:\n"
SOURCE_CLAUSE = " * 1. Redistributions of source code must retain this notice.\n"
BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce this notice.\n"
NO_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this\n * software without permission.\n"
MIT = "Permission is hereby granted, free of charge, to any person obtaining\na copy of it. "
NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies."
GNU = "You can redistribute it under the terms of the GNU {}General Public License as published by\n# the Free "
OR_LATER_CLAUSE = "Software Foundation; either version {} of the License, or\n# (at your option) any later version."

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    ("LICENCED UNDER THE APACHE LICENCE, VERSION 2.0!", ["Apache-2.0"], "permissive"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "noncommercial"),
    (
        "Offered under a Creative Commons Attribution-ShareAlike 3.0 licence",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        GRANT_CLAUSE + SOURCE_CLAUSE + BINARY_CLAUSE + NO_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (GRANT_CLAUSE + SOURCE_CLAUSE + BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (GRANT_CLAUSE + BINARY_CLAUSE + SOURCE_CLAUSE, [], "unknown"),
    (
        GRANT_CLAUSE
        + SOURCE_CLAUSE
        + "Redistribution for money is forbidden.\n"
        + BINARY_CLAUSE,
        [],
        "unknown",
    ),
    (MIT + NOTICE_CLAUSE, ["MIT"], "permissive"),
    (MIT + 'IT IS PROVIDED "AS IS", WITHOUT WARRANTY.', ["MIT-0"], "permissive"),
    ((GNU + OR_LATER_CLAUSE).format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    ((GNU + OR_LATER_CLAUSE).format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("License: AGPLv3+", ["AGPL-3.0-or-later"], "copyleft"),
    ("# SPDX-License-Identifier: MIT\nimport this", ["MIT"], "permissive"),
    (
        "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0. Enjoy.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public_domain",
    ),
    (
        "Code under the MIT license. Data under CC BY-ND 4.0.",
        ["CC-BY-ND-4.0", "MIT"],
        "no_derivatives",
    ),
    (
        "All rights reserved. Released under the MIT License. " * 2,
        ["MIT"],
        "permissive",
    ),
    ("Copyright 2001 Nobody. All rights reserved.", [], "proprietary"),
    ("This is not released under the MIT License.", [], "unknown"),
    ("Licensed under the Apache License, Version 2.1.", [], "unknown"),
    ("She studied under the MIT professor.", [], "none"),
    (
        "Filler words here. " * 50_000 + "Licensed under CC BY 4.0.",
        ["CC-BY-4.0"],
        "permissive",
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)]
    )
    return {row.doc_id: row for row in scan_licenses(docs).collect()}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(scanned, number):
    assert (scanned[number].licenses, scanned[number].category) == CASES[number][1:]


def test_preserves_sentence_id_order(scanned):
    assert scanned[7].sentence_ids == [
        "bsd-grant",
        "bsd-source",
        "unknown",
        "bsd-binary",
    ]


def test_rules_use_known_sentences_and_do_not_shadow_later_rules():
    for index, rule in enumerate(LICENSE_RULES):
        assert set(rule.sentences) <= SENTENCE_PATTERNS.keys()
        assert not any(
            set(earlier_rule.sentences) <= set(rule.sentences)
            for earlier_rule in LICENSE_RULES[:index]
        )


def test_detects_all_license_lines_in_corpus(spark, sample_dir):
    license_markers = {
        "Apache-2.0": "Apache",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0-only": "GNU General",
        "MIT": "MIT Lic",
    }
    actual = (
        document_licenses(spark, sample_dir)
        .toPandas()
        .merge(read_table(sample_dir, "documents"))
    )
    expected = [
        [spdx_id for spdx_id, marker in license_markers.items() if marker in text]
        for text in actual.text
    ]
    assert list(map(list, actual.licenses)) == expected and any(expected)


def test_detects_no_licenses_in_edge_case_rows_or_empty_tables(spark):
    actual = scan_licenses(documents(spark, edge_case_rows())).collect()
    assert [row[1:] for row in actual] == [([], "none", [])] * len(edge_case_rows())
    assert scan_licenses(documents(spark, [])).collect() == []
