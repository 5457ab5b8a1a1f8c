"""Tests for license detection on hand-labeled notices, license texts and near misses."""

import random

import pandas as pd

from oncoweave.llm.license_rules import LICENSE_NAMES, RULES, SENTENCE_PATTERNS
from oncoweave.llm.license_scan import scan_licenses
from oncoweave.llm.queries import document_licenses
from tests.comparison import assert_rows
from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    physical_plan,
    random_text,
    with_conflicting_columns,
)

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice."
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software say so."
BSD_ENDORSEMENT_CLAUSE = """ * 4. No name may be used to endorse or promote products
 * derived from this software."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of it:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
ZLIB_TEXT = """Permission is granted to anyone to use this software for any purpose.
1. The origin of this software must not be misrepresented."""
GNU = """# This program is free software: you can redistribute it and/or modify it under
# the terms of the GNU {}General Public License as published by the Free Software
# Foundation, either version {} of the License, or (at your option) any later version."""
GNU_TEXT = """GNU {}GENERAL PUBLIC LICENSE
Version {}

Copyright (C) Free Software Foundation, Inc.
Everyone is permitted to copy and distribute verbatim copies
of this license document, but changing it is not allowed."""
APACHE_TEXT = """Apache License
Version 2.0, January 2004

TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""
MOZILLA_TEXT = """Mozilla Public License Version 2.0
==================================

1. Definitions
--------------

1.1. "Contributor"
    means each individual or legal entity that creates, contributes to
    the creation of, or owns Covered Software."""
BOOST_TEXT = """Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software, all subject to the following:

The copyright notices in the Software and this entire statement must be included."""


def lines(*parts: str) -> str:
    return "\n".join(parts)


# The copyright holders in these notices are fictional.
CASES = {
    "Released under the MIT Licence.": ("MIT", "permissive"),
    'Licensed under the Apache License, Version 2.0 (the "License");': (
        "Apache-2.0",
        "permissive",
    ),
    "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": (
        "GPL-2.0-or-later",
        "copyleft",
    ),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0. Hi": (
        "MPL-2.0",
        "copyleft",
    ),
    "Distributed under GPLv3": ("GPL-3.0", "copyleft"),
    GNU.format("", 3): ("GPL-3.0-or-later", "copyleft"),
    GNU.format("Lesser ", 2.1): ("LGPL-2.1-or-later", "copyleft"),
    GNU.format("Affero ", 3): ("AGPL-3.0-or-later", "copyleft"),
    "Licensed under CC BY 4.0.": ("CC-BY-4.0", "permissive"),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "restricted"),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": (
        "CC-BY-NC-SA-4.0",
        "restricted",
    ),
    "This is free and unencumbered software released into the public domain.": (
        "Unlicense",
        "public_domain",
    ),
    "Copyright 2020 Example Ltd. All Rights Reserved.": (
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
    ),
    "Available under the Creative Commons Attribution-ShareAlike License 3.0": (
        "CC-BY-SA-3.0",
        "copyleft",
    ),
    "SPDX-License-Identifier: (MIT AND GPL-3.0-only)": ("GPL-3.0-only,MIT", "copyleft"),
    "SPDX-License-Identifier: GPL-2.0+ OR CC0-1.0 OR MIT": (
        "CC0-1.0,GPL-2.0-or-later,MIT",
        "copyleft",
    ),
    "Licensed under either the MIT License or the Apache License 2.0.": (
        "Apache-2.0,MIT",
        "permissive",
    ),
    "Released under the MIT License, unlike its GPLv3 rival.": ("MIT", "permissive"),
    '{\n  "name": "example",\n  "license": "ISC"\n}': ("ISC", "permissive"),
    "Her driving license: MIT paid for it.": ("", "none"),
    "MIT or GPLv3 software. Permission GRANTED mit.": ("", "none"),
    GNU_TEXT.format("", "2, June 1991"): ("GPL-2.0", "copyleft"),
    GNU_TEXT.format("LESSER ", "3, 29 June 2007"): ("LGPL-3.0", "copyleft"),
    APACHE_TEXT: ("Apache-2.0", "permissive"),
    MOZILLA_TEXT: ("MPL-2.0", "copyleft"),
    BOOST_TEXT: ("BSL-1.0", "permissive"),
    lines(MIT, "The Software shall be used for Good, not Evil."): (
        "JSON",
        "restricted",
    ),
    lines(MIT, "The License does not grant to you, the right to Sell the Software."): (
        "LicenseRef-Commons-Clause,MIT",
        "restricted",
    ),
    MIT: ("MIT", "permissive"),
    ZLIB_TEXT: ("Zlib", "permissive"),
    lines(
        "(c) Example. All rights reserved.",
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
    ): ("BSD-2-Clause", "permissive"),
    lines(BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE, BSD_ENDORSEMENT_CLAUSE): (
        "BSD-3-Clause",
        "permissive",
    ),
    lines(
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_ADVERTISING_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE,
    ): ("BSD-4-Clause", "permissive"),
    lines(
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE,
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
    ): (
        "BSD-2-Clause,BSD-3-Clause",
        "permissive",
    ),
    lines(MIT, MIT, "Parts are licensed under GPL v2."): ("GPL-2.0,MIT", "copyleft"),
    lines(BSD_GRANT, BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE): ("", "unknown"),
    lines(BSD_GRANT, BSD_SOURCE_CLAUSE, "One. Two. Three.", BSD_BINARY_CLAUSE): (
        "",
        "unknown",
    ),
    "This is not licensed under the MIT License.": ("", "none"),
    "Released under mitigating circumstances. The MIT license is short.": ("", "none"),
    "Licensed under the Apache License, Version 1.1.": ("", "none"),
    "": ("", "none"),
    None: ("", "none"),
}


def test_classifies_notices_license_texts_and_near_misses(spark):
    cases = CASES | {
        random_text(random.Random(1), 200_000)
        + " Available under CC0": ("CC0-1.0", "public_domain")
    }
    rows = [*enumerate(cases), (None, MIT), (None, MIT)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scanned_df = scan_licenses(docs_df)
    assert scanned_df.columns == [*docs_df.columns, "license_category"]
    actual_df = scanned_df.selectExpr(
        "doc_id", "array_join(licenses, ',')", "license_category"
    )
    assert_rows(actual_df, [(doc_id, *cases[text]) for doc_id, text in rows])


def test_each_spdx_identifier_matches_only_its_own_license(spark):
    rows = [
        (n, f"SPDX-License-Identifier: {name}")
        for n, (name, _, _) in enumerate(LICENSE_NAMES)
    ]
    scanned_df = scan_licenses(documents(spark, rows))
    actual_df = scanned_df.selectExpr(
        "doc_id", "array_join(licenses, ',')", "license_category"
    )
    assert_rows(
        actual_df,
        [(n, name, category) for n, (name, category, _) in enumerate(LICENSE_NAMES)],
    )


def test_sentence_ids_are_in_text_order(spark):
    scanned_df = scan_licenses(
        documents(
            spark, [(1, lines(BSD_BINARY_CLAUSE, "Other words.", BSD_SOURCE_CLAUSE))]
        )
    )
    assert scanned_df.first().sentence_ids == ["bsd_binary", "bsd_source"]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {
        name for rule in RULES for name in rule.sentences
    } == SENTENCE_PATTERNS.keys()


def test_sample_corpus_matches_substring_search(spark, samples):
    notices = {
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    docs = pd.read_parquet(samples / "sf0.01" / "documents.parquet")
    expected = [
        ",".join(name for phrase, name in notices.items() if phrase in text)
        for text in docs.text
    ]
    actual_df = document_licenses(spark, str(samples / "sf0.01")).select(
        "doc_id", "licenses"
    )
    assert any(expected)
    assert_rows(actual_df, zip(docs.doc_id, expected))


def test_plan_has_no_python_udfs_or_shuffle(spark):
    scanned_df = scan_licenses(spark.range(3).selectExpr("string(id) AS text"))
    assert_no_python_udfs(scanned_df)
    assert "Exchange" not in physical_plan(scanned_df)
